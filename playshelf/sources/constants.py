"""Embed small constants, such as table names or metric pairs, in a query plan as literals."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal column from one JSON string, which Spark parses at planning time."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Build a DataFrame from literal rows. Unlike createDataFrame, this needs no Python worker."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(F.inline(constant(records, f"array<struct<{fields}>>")))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
