"""Freshness checks for landed tables. A resource that stops loading silently goes stale."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.dates import load_timestamp
from playshelf.plans.games import resolve_report_date
from playshelf.schemas import RESOURCES
from playshelf.sources.constants import constant_rows
from playshelf.sources.inputs import read_table


def source_freshness(
    spark: SparkSession, data_dir: str, today: date | None = None, max_age_days: int = 1
) -> DataFrame:
    """Report when each of the eight source tables was last loaded and whether it is stale."""
    tables = {name: read_table(spark, data_dir, name) for name in RESOURCES}
    return measure_freshness(tables, resolve_report_date(today), max_age_days)


def measure_freshness(
    tables: Mapping[str, DataFrame], today: date, max_age_days: int
) -> DataFrame:
    """Return each table's row count, undated row count, latest load timestamp and age in days.

    A row is undated if its load id contains no timestamp. The state is 'fresh', 'stale', or
    'unknown' if no row has a timestamp.
    """
    load_id_dfs = [df.select(F.lit(name), "load_id") for name, df in tables.items()]
    table_stats = (
        reduce(DataFrame.union, load_id_dfs)
        .toDF("table_name", "load_id")
        .groupBy("table_name", "load_id")
        .agg(
            F.count("*").alias("row_count"),
            load_timestamp("load_id").alias("loaded_at"),
        )
        .groupBy("table_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(row_count) FILTER (WHERE loaded_at IS NULL) AS undated_rows"),
            F.expr("max(loaded_at) AS loaded_at"),
        )
    )
    table_names = constant_rows(
        table_stats.sparkSession, [(name,) for name in tables], table_name="string"
    )
    age = F.datediff(F.lit(today), F.col("loaded_at").cast("date"))
    state = (
        F.when(age <= max_age_days, "fresh")
        .when(age.isNotNull(), "stale")
        .otherwise("unknown")
    )
    return (
        table_names.join(table_stats, "table_name", "left")
        .fillna(0)
        .withColumns({"age_days": age, "state": state})
    )
