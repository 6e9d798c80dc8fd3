"""Lookups against tables that are usually small enough to broadcast or inline.

The lookup's size is checked first. Within the threshold, the large side is not shuffled. Above it,
a shuffle join gives the same result and lets Spark split hot keys.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.sources.constants import constant
from playshelf.sources.folder import Folder
from playshelf.sources.scratch import materialize

# A lookup with up to this many rows is inlined into the query plan as a literal.
MAX_INLINED_ROWS = 1_000

# Parquet files of this size with one row per key are still small once decompressed.
MAX_BROADCAST_BYTES = 4 * 1024**2

# A hash table of this many bigints takes a few hundred megabytes.
MAX_BROADCAST_IDS = 10_000_000

# A composite numeric key is hashed as a whole row of up to 200 bytes and counts as this many ids.
_IDS_PER_COMPOSITE_KEY = 10


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is read from files that are small enough to broadcast."""
    total_bytes = 0
    for file in df.inputFiles():
        total_bytes += Folder(df.sparkSession, unquote(file)).size()
        if total_bytes > MAX_BROADCAST_BYTES:
            return False
    return total_bytes > 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its input files are small enough."""
    return F.broadcast(df) if is_broadcastable(df) else df


def has_broadcastable_keys(df: DataFrame) -> bool:
    """Return whether a materialized table has few enough rows to broadcast a composite key."""
    return df.count() * _IDS_PER_COMPOSITE_KEY <= MAX_BROADCAST_IDS


def broadcast_if_few_rows(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table with few rows, for a semi or anti join on an id.

    Only the ids are broadcast. Spark's own threshold would shuffle a huge table for a million ids.
    """
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def map_array_ids(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Map the ids in an array `column` to their values in `lookup` (id, value) and sort the result.

    Ids without a non-null value are dropped, and a null array becomes empty.
    """
    entries = lookup.toDF("id", "value").where("id IS NOT NULL AND value IS NOT NULL")
    rows = entries.take(MAX_INLINED_ROWS + 1)
    if len(rows) > MAX_INLINED_ROWS or len(dict(rows)) < len(rows):
        return _map_array_ids_by_join(df, column, entries)
    entry_type = entries.schema.simpleString()
    mapping = F.map_from_entries(
        constant([row.asDict() for row in rows], f"array<{entry_type}>")
    )
    mapped_values = F.array_compact(F.transform(column, lambda id: mapping[id]))
    return df.withColumn(column, F.coalesce(F.sort_array(mapped_values), F.array()))


def _map_array_ids_by_join(df: DataFrame, column: str, entries: DataFrame) -> DataFrame:
    """Map each distinct array once with a join, so no group is larger than one array."""
    mapped_arrays = (
        df.select(column)
        .distinct()
        .withColumn("id", F.explode(column))
        .join(entries, "id")
        .groupBy(column)
        .agg(F.sort_array(F.collect_list("value")).alias("_values"))
    )
    return (
        df.join(materialize(mapped_arrays, "translated-arrays"), column, "left")
        .withColumn(column, F.coalesce("_values", F.array()))
        .select(*df.columns)
    )
