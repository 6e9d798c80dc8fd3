"""Shuffles that scale the task count with the input to bound task size in any session."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.operators.hot_keys import estimate_rows_and_hot_keys

# Hashing or sorting this many narrow numeric rows takes a few hundred megabytes per task.
ROWS_PER_TASK = 500_000


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and caps tasks near `ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def aggregate_in_bounded_tasks(
    df: DataFrame,
    keys: Sequence[Column | str],
    agg_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a high-cardinality aggregation by `keys` while bounding the size of each task.

    By default, Spark hashes a whole input split before the shuffle and a fixed fraction of all
    groups after it. Range partitioning gives each task a narrow key range, and so few values of the
    first key. Only hot keys are aggregated before their shuffle, so they never overload one task.
    """
    key_hash = F.xxhash64(*keys)
    n_rows, hot_hashes = estimate_rows_and_hot_keys(
        df.select(key_hash.alias("group")), "group"
    )
    if n_rows <= ROWS_PER_TASK:
        return agg_func(df)
    num_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    if not hot_hashes:
        return agg_func(df.repartitionByRange(num_partitions, *keys))
    is_hot_key = key_hash.isin(hot_hashes)
    non_hot_df = df.where(~is_hot_key).repartitionByRange(num_partitions, *keys)
    return agg_func(non_hot_df).union(agg_func(df.where(is_hot_key)))
