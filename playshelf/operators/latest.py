"""Deduplicate by key, keeping the last row in sort order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key; nulls sort lowest.

    Spark applies the one-row limit in every task before the shuffle (WindowGroupLimit), so even a
    hot key shuffles only one row per task.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        rows.withColumn("_age", F.row_number().over(window))
        .where("_age = 1")
        .drop("_age")
    )


def drop_sorted_repeats(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `value`, which must not be null.

    Use this when another window partitions by a subset of `keys` and sorts in key order. It reuses
    that shuffle and sort, whereas a groupBy would add hash tables to the task.
    """
    next_value = F.lead(value).over(Window.partitionBy(*keys).orderBy(value))
    return rows.withColumn("_next", next_value).where("_next IS NULL").drop("_next")
