"""A merge-on-read table that supports upserts and deletes by key, writing only changed rows.

Changes are appended alongside the base rows and supersede those with the same key at read time.
Once enough accumulate, the next update compacts the table, choosing the bucket count by its size.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.operators.lookups import broadcast_if_few_rows
from playshelf.sources.partitioned import Partitioning
from playshelf.sources.scratch import materialize
from playshelf.sources.stored import StoredTable

# Records arrive in pages of adjacent ids. Co-locating them in one bucket means a small update reads
# only a few buckets.
KEYS_PER_BLOCK = 4096

ROWS_PER_BUCKET = 20_000_000

# Compact the table when pending changes exceed MAX_CHANGED_SHARE of the base rows. Consolidate the
# change directories into one when there are more than MAX_CHANGE_FOLDERS.
MAX_CHANGED_SHARE = 0.25
MAX_CHANGE_FOLDERS = 16

_CHANGES = "changes"
_METADATA_COLUMNS = ("_update", "_deleted")


class KeyedTable:
    """A table at `path` with non-null `keys`, the last of which is an integer."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = StoredTable(spark, path, Partitioning("bucket", F.lit(_CHANGES)))

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        return self._read_buckets(set(self.table.partitions()) - {_CHANGES})

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows matching the materialized `keys_df`, pruning other buckets."""
        num_buckets = self.table.properties()["buckets"]
        if num_buckets > 1:
            matching_buckets = (
                keys_df.selectExpr(self._bucket(num_buckets)).distinct().collect()
            )
            candidates_df = self._read_buckets(bucket for (bucket,) in matching_buckets)
        else:
            candidates_df = self.read()
        return self._join(candidates_df, keys_df, "left_semi")

    def create(self, df: DataFrame, properties: Mapping | None = None) -> None:
        """Create the table from `df` if it does not exist."""
        if not self.exists():
            self._settle(df, 0, properties)

    def replace_keys(
        self, changed: DataFrame, df: DataFrame, properties: Mapping | None = None
    ) -> None:
        """Upsert each key in the materialized `changed` from `df`, or delete it if not in `df`."""
        if changed.isEmpty():
            self.table.set_properties(properties or {})
            return
        upserts_df = self._join(df, changed, "left_semi")
        metadata = self.table.properties()
        base_count = (
            metadata["settled_rows"]
            if metadata["updates"]
            else self.table.read().count()
        )
        pending_count = (
            self.table.read([_CHANGES]).count() if metadata["updates"] else 0
        )
        needs_rebucketing = base_count > 2 * ROWS_PER_BUCKET * metadata["buckets"]
        if needs_rebucketing or pending_count > MAX_CHANGED_SHARE * base_count:
            unchanged_df = self._join(self.read(), changed, "left_anti")
            updated_df = unchanged_df.unionByName(upserts_df, allowMissingColumns=True)
            self._settle(updated_df, base_count + pending_count, properties)
            return
        deletes_df = changed.select(*self.keys).join(upserts_df, self.keys, "left_anti")
        changes_df = (
            upserts_df.withColumn("_deleted", F.lit(False))
            .unionByName(
                deletes_df.withColumn("_deleted", F.lit(True)), allowMissingColumns=True
            )
            .withColumn("_update", F.lit(metadata["updates"]))
        )
        counts = {"updates": metadata["updates"] + 1, "settled_rows": base_count}
        self.table.append(changes_df, {**(properties or {}), **counts})
        if len(self.table.folders([_CHANGES])) > MAX_CHANGE_FOLDERS:
            self.table.replace_partitions(self._latest_changes())

    def merge(self, df: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert `df`. `fold` reduces existing or new rows to one per key, keeping the schema."""
        if not self.exists():
            self.create(fold(df))
            return
        incoming_df = materialize(fold(df), "incoming")
        stored_df = materialize(self.read_keys(incoming_df), "stored")
        changed_df = materialize(
            fold(stored_df.unionByName(incoming_df)).subtract(stored_df), "changed"
        )
        self.replace_keys(changed_df, changed_df)

    def _read_buckets(self, buckets: Iterable) -> DataFrame:
        base_df = self.table.read(buckets)
        if _CHANGES not in self.table.partitions():
            return base_df
        unchanged_df = self._join(base_df, self.table.read([_CHANGES]), "left_anti")
        return unchanged_df.union(self._latest_changes().where("NOT _deleted")).drop(
            *_METADATA_COLUMNS
        )

    def _latest_changes(self) -> DataFrame:
        changes_df = self.table.read([_CHANGES])
        if len(self.table.folders([_CHANGES])) == 1:
            return changes_df
        latest_df = changes_df.groupBy(*self.keys).agg(
            F.max("_update").alias("_update")
        )
        return changes_df.join(latest_df, latest_df.columns, "left_semi").select(
            *changes_df.columns
        )

    def _settle(
        self, df: DataFrame, expected_rows: int, properties: Mapping | None
    ) -> None:
        num_buckets = max(1, math.ceil(expected_rows / ROWS_PER_BUCKET))
        partitioning = Partitioning(
            "bucket", self._bucket(num_buckets), gather=num_buckets > 1
        )
        metadata = {
            **(properties or {}),
            "keys": self.keys,
            "buckets": num_buckets,
            "updates": 0,
        }
        StoredTable(self.table.spark, self.table.path, partitioning).replace(
            df, metadata
        )

    def _bucket(self, buckets: int) -> str:
        block_key = ", ".join(
            [*self.keys[:-1], f"{self.keys[-1]} div {KEYS_PER_BLOCK}"]
        )
        return f"pmod(xxhash64({block_key}), {buckets})" if buckets > 1 else "0"

    def _join(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = broadcast_if_few_rows(other_df.select(*self.keys))
        return df.join(keys_df, self.keys, how).select(*df.columns)
