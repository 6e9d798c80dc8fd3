"""A large string lookup table stored as memory-mapped, sorted arrays of 64-bit xxhash digests.

Spark partitions the entries into shards of bounded size and copies each shard once to every
executor. Tasks on the same machine share the mapped pages, and only accessed pages are loaded.
"""

import math
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.llm.ragged import RaggedArray
from playshelf.llm.tasks import with_arrow_columns, prepare_executors, write_shared_file
from playshelf.operators.lookups import map_array_ids
from playshelf.sources.scratch import materialize

SHARD_BYTES = 32 * 1024**2

# Per-executor disk limit for one lookup table, enough for tens of millions of entries.
MAX_MAPPED_BYTES = 4 * 1024**3


class DigestArray:
    """A shard, laid out as entry count, sorted digests, then key and value offsets and bytes."""

    def __init__(self, path: str):
        mapped = np.memmap(path, np.uint8, mode="r")
        self._count = int(mapped[:8].view("<i8")[0])
        digests, offsets, data = np.split(
            mapped[8:], [8 * self._count, 24 * self._count + 8]
        )
        self._digests = digests.view("<i8")
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        self._strings = pa.Array.from_buffers(
            pa.large_string(), 2 * self._count, buffers
        )

    @staticmethod
    def pack(entries: pa.Table) -> bytes:
        """Serialize a table of (digest, key, value) to the shard file format."""
        entries = entries.sort_by("digest")
        strings = RaggedArray.of_bytes(
            pa.concat_arrays(entries["key"].chunks + entries["value"].chunks)
        )
        header = np.concatenate(
            [[len(entries)], entries["digest"].to_numpy(), strings.offsets]
        )
        return header.astype("<i8").tobytes() + strings.values.tobytes()

    def find(self, keys: pa.Array, digests: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the `keys` present in this shard, and their values.

        To handle hash collisions, entries with a matching digest are compared by their full key.
        """
        entry_indices = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        pos = np.searchsorted(self._digests, digests)
        while len(pending):
            hit = (pos < self._count) & (
                self._digests.take(pos, mode="clip") == digests[pending]
            )
            pending, pos = pending[hit], pos[hit]
            key_matches = np.asarray(
                pc.equal(self._strings.take(pos), keys.take(pending)), bool
            )
            entry_indices[pending[key_matches]] = pos[key_matches]
            pending = pending[~key_matches]
            pos = pos[~key_matches] + 1
        found = np.flatnonzero(entry_indices >= 0)
        return found, self._strings.take(entry_indices[found] + self._count)


def lookup_array_values(df: DataFrame, column: str, entries: DataFrame) -> DataFrame:
    """Replace the keys in an array `column` with their values in `entries` (unique key, value).

    Unmatched keys are dropped. `df` is not shuffled unless the entries exceed `MAX_MAPPED_BYTES`,
    in which case the lookup falls back to an equivalent join.
    """
    entries = materialize(entries.toDF("key", "value"), "map-entries")
    n_bytes = (
        entries.agg(
            F.sum(F.octet_length("key") + F.octet_length("value") + 24)
        ).first()[0]
        or 0
    )
    if n_bytes > MAX_MAPPED_BYTES:
        return map_array_ids(df, column, entries)
    n_shards = max(1, math.ceil(n_bytes / SHARD_BYTES))
    files = _publish_shards(entries, n_shards)

    def probe(keys: pa.Array, digests: pa.Array):
        keys = keys.flatten()
        digests = RaggedArray.of_lists(digests)
        positions = [np.empty(0, np.int64)]
        values = [pa.array([], pa.large_string())]
        shard_ids = digests.values % n_shards
        for shard, name in files.items():
            key_indices = np.flatnonzero(shard_ids == shard)
            array = DigestArray(SparkFiles.get(name))
            found, found_values = array.find(
                keys.take(key_indices), digests.values[key_indices]
            )
            positions.append(key_indices[found])
            values.append(found_values)
        positions = np.concatenate(positions)
        sort_order = np.argsort(positions)
        offsets = np.searchsorted(positions[sort_order], digests.offsets)
        return [
            pa.LargeListArray.from_arrays(
                offsets, pa.concat_arrays(values).take(sort_order)
            )
        ]

    digests = F.transform(column, lambda key: F.xxhash64(key))
    return with_arrow_columns(
        df, probe, f"{column} array<string>", F.col(column), digests
    )


def _publish_shards(entries: DataFrame, n_shards: int) -> dict[int, str]:
    """Build the shards on executors, publish them one at a time and return their file names."""
    spark = entries.sparkSession
    prepare_executors(spark)

    def build_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": shard["shard"][:1], "content": [DigestArray.pack(shard)]}
        )

    shards = (
        entries.withColumn("digest", F.xxhash64("key"))
        .withColumn("shard", F.pmod("digest", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(build_shard, "shard long, content binary")
    )
    shards = materialize(shards, "digest-shards")
    files = {}
    for shard in range(n_shards):
        for row in shards.where(F.col("shard") == shard).collect():
            files[shard] = f"{uuid.uuid4().hex}.digests"
            spark.sparkContext.addFile(
                write_shared_file(spark, files[shard], bytes(row.content))
            )
    return files
