"""Prune skewed groups before a shuffle when only each group's maximum value is needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.sources.scratch import materialize

# Sample one row in this many. About this many rows per group survive pruning, whatever its size.
_ONE_IN = 100

# Caps the broadcast list of groups. Any excluded group holds at most about 1/10,000 of the rows.
MAX_SKEWED_GROUPS = 10_000


def prune_skewed_groups(
    df: DataFrame, keys: list[str], value: str
) -> tuple[int, DataFrame]:
    """Return the estimated input row count and the candidates for each group's maximum `value`.

    A small sample identifies the large groups and sets a threshold for each: its sampled maximum.
    Rows at or below the threshold are replaced by a single row with that value. Sampling affects
    only load balancing, never a group's maximum.
    """
    sample = df.sample(fraction=1 / _ONE_IN, seed=0).groupBy(*keys)
    stats = materialize(
        sample.agg(F.max(value).alias("_bar"), F.count("*").alias("_seen")), "bars"
    )
    n_rows = _ONE_IN * (stats.agg(F.sum("_seen")).first()[0] or 0)
    largest_groups = stats.where("_seen > 1").orderBy(F.desc("_seen"), *keys)
    cutoffs = largest_groups.limit(MAX_SKEWED_GROUPS).drop("_seen")
    pruned = df.join(F.broadcast(cutoffs), keys, "left").where(
        f"_bar IS NULL OR `{value}` > _bar"
    )
    return n_rows, pruned.select(*keys, value).union(cutoffs)
