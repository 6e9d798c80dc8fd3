"""Detect hot keys (keys with too many rows for one task) and distribute their rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this never need skew handling.
MIN_HOT_ROWS = 50_000

# Expected number of sampled rows for a key with `MIN_HOT_ROWS` rows.
_HOT_KEY_SAMPLE_COUNT = 50


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return the values of `key` that would each fill half an average shuffle partition.

    Counts are estimated from a small sample. Sampling error affects load balancing, never results.
    """
    return estimate_rows_and_hot_keys(df, key)[1]


def estimate_rows_and_hot_keys(df: DataFrame, key: str) -> tuple[int, list[int]]:
    """Estimate the row count (0 if negligible) and the hot keys in a single scan."""
    max_keys = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rate = _HOT_KEY_SAMPLE_COUNT / max(MIN_HOT_ROWS, _HOT_KEY_SAMPLE_COUNT)
    counts = df.select(key).sample(rate, seed=0).rollup(key).count()
    # The first row is the rollup's grand total.
    top = (
        counts.where(F.col("count") > MIN_HOT_ROWS * rate)
        .orderBy(F.desc("count"))
        .take(max_keys + 1)
    )
    total = top[0]["count"] if top else 0
    hot_keys = [
        value for value, count in top if value is not None and count * max_keys > total
    ]
    return round(total / rate), hot_keys


def is_hot(key: str, hot_keys: Sequence[int]) -> Column:
    """Return whether a row's key is one of `hot_keys`; never null."""
    return F.col(key).isNotNull() & F.col(key).isin(*hot_keys)


def aggregate_by_key(
    df: DataFrame,
    key: str,
    hot_keys: Sequence[int],
    agg_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a chain of aggregations whose grouping keys all include `key`, using one shuffle.

    Hot keys are shuffled once per aggregation instead, so their rows never all land in one task.
    """
    if not hot_keys:
        return agg_func(df.repartition(key))
    is_hot_key = is_hot(key, hot_keys)
    return agg_func(df.where(~is_hot_key).repartition(key)).union(
        agg_func(df.where(is_hot_key))
    )


def join_hot_rows(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join the rows of a few hot keys to `lookup` (one row per key), salting across all tasks.

    A lookup row may be too large to broadcast and can make the result far larger than `df`, so the
    partition count is fixed and small partitions are never coalesced.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(num_salts)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted, replicated = (
        side.repartitionById(num_salts, "_salt") for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")
