"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature has m chunks. By the pigeonhole principle, two signatures that differ in fewer than 2m
symbols have a chunk with at most one mismatch. Each chunk is indexed once per possible mismatch
position, so all such pairs are guaranteed to share a key (Norouzi, Punjani and Fleet 2012). More
distant pairs that share a key are also candidates. Matches are verified on the full shingle sets.

The list of candidate pairs is never materialized:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Documents that share a key are assigned to the bucket (cell) of their smallest node, the leader.
   Buckets are split into slightly overlapping blocks of bounded size, and each block returns a
   spanning forest of its matches.
3. In buckets with multiple blocks, the largest group needs no further internal comparisons. Only
   members outside that group are compared with the rest of the bucket, one block pair at a time.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playshelf.llm import minhash
from playshelf.llm.joins import document_join_condition, text_variant_hash
from playshelf.llm.ragged import RaggedArray
from playshelf.llm.tasks import with_arrow_columns, sanitize_utf8
from playshelf.operators.components import find_connected_components
from playshelf.operators.lookups import broadcast_if_few_rows, broadcast_if_small
from playshelf.operators.spread import MAX_SALTED_KEYS, ROWS_PER_SALT, skew_join
from playshelf.sources.scratch import materialize

# Target documents per block. Blocks hold fewer if their total shingles would exceed BLOCK_SHINGLES.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 512 * 1024

# Members per block that are replicated to a second block, to connect large groups across blocks.
BRIDGES_PER_BLOCK = 16

# Sampling one in this many signatures is enough to detect frequent half-chunks.
_PEEK_AT = 128

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Texts match if their shingle sets have a Jaccard similarity of at least `threshold`. Words are
    split on ASCII whitespace, and only A-Z are lowercased. The signature length is chosen to give
    a false negative rate of `miss_rate` at the threshold, and far less for more similar pairs. At
    0.8, signatures have 160 symbols, and every pair within a Hamming distance of 39 is found.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0.5 <= self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "needs 0.5 <= threshold <= 1, shingle_words > 0 and 0 < miss_rate < 1"
            )

    @property
    def chunks(self) -> int:
        return minhash.required_chunk_count(self.threshold, self.miss_rate)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, variant, n_shingles, component_id and kept for each (doc_id, text) row.

    component_id is the smallest doc_id in the connected component, and that document is kept. A
    text shorter than a shingle has one shingle. A null or blank text has none and never matches.
    Matching uses only the text: rows with duplicate or null ids are distinguished by `variant`,
    which also breaks ties, and null ids sort last. Duplicate rows get identical results. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(docs, config), "signatures")
    duplicates = materialize(
        _find_shared_keys(sketches.where("n_shingles > 0"), _DIGEST_COLUMNS),
        "equal-sets",
    )
    with_leaders = skew_join(sketches, duplicates, _DIGEST_COLUMNS, ["node"], "left")
    representatives = with_leaders.where(
        "n_shingles > 0 AND node = coalesce(leader, node)"
    )
    members = assign_lsh_buckets(representatives).join(
        sketches.drop("signature", *_DIGEST_COLUMNS), "node"
    )
    roots = _cluster_bucket_members(docs, materialize(members, "cells"), config)

    duplicates = duplicates.join(roots.toDF("leader", "root"), "leader", "left")
    duplicates = duplicates.select(
        *_DIGEST_COLUMNS, "n_rows", F.coalesce("root", "leader").alias("copied")
    )
    with_roots = sketches.drop("signature").join(
        roots.toDF("node", "root"), "node", "left"
    )
    grouped = skew_join(
        with_roots,
        materialize(duplicates, "copy-groups"),
        _DIGEST_COLUMNS,
        ["node"],
        "left",
    )
    return _assign_component_ids(
        grouped.withColumn("group", F.coalesce("copied", "root", "node"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group, preserving all columns; see `find_near_duplicate_groups`.

    Rows with the same id and text are also deduplicated.
    """
    group_counts = (
        find_near_duplicate_groups(docs, config)
        .groupBy("doc_id", "variant", "kept")
        .count()
    )
    group_counts = materialize(
        group_counts.where("NOT kept OR count > 1"), "surplus-documents"
    )

    def filter_docs(doc_keys: DataFrame, how: str) -> DataFrame:
        doc_keys = broadcast_if_few_rows(doc_keys)
        return docs.join(doc_keys, document_join_condition(docs, doc_keys), how)

    unique_docs = filter_docs(group_counts, "anti")
    duplicate_keys = group_counts.where("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_docs(duplicate_keys, "semi").dropDuplicates(["doc_id", "text"])
    )


def assign_lsh_buckets(signatures: DataFrame) -> DataFrame:
    """Return (leader, node) bucket assignments.

    Any two signatures with a chunk that differs in at most one symbol share a leader. One half of
    such a chunk must match exactly, so halves are matched first. Mismatch positions in the other
    half are then enumerated only for halves shared with another document.
    """
    halves = signatures.select(
        "node", "signature", F.posexplode("signature").alias("at", "half")
    )
    halves = halves.select(
        "node",
        F.xxhash64("at", "half").alias("key"),
        F.expr("signature[at ^ 1]").alias("other"),
    )
    symbol_mask = F.lit(2**minhash.SYMBOL_BITS - 1).cast("long")
    wildcard_keys = [
        F.xxhash64(
            "key",
            F.lit(shift),
            F.col("other").bitwiseOR(F.shiftleft(symbol_mask, shift)),
        )
        for shift in range(0, 64, minhash.SYMBOL_BITS)
    ]
    keys = _filter_shared_halves(halves).select(
        "node", F.explode(F.array(*wildcard_keys)).alias("key")
    )
    keys = materialize(keys, "chunk-keys")
    return _join_bucket_leaders(keys).select("leader", "node").distinct()


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's sketch and assign a `node` id, which is stable only once materialized."""

    def sketch_batch(texts: pa.Array):
        sets = minhash.shingle_sets(texts, config.shingle_words)
        signatures = minhash.compute_signatures(sets, config.chunks)
        return sets.lengths, *minhash.set_digests(sets), signatures.to_lists()

    schema = "n_shingles long, digest_high long, digest_low long, signature array<long>"
    sketches = with_arrow_columns(
        docs.select("*", text_variant_hash("text")),
        sketch_batch,
        schema,
        sanitize_utf8("text"),
    )
    return sketches.drop("text").withColumn("node", F.monotonically_increasing_id())


def _assign_component_ids(df: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "variant")
    group_stats = df.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
    )
    group_stats = materialize(group_stats.where("n_rows > 1"), "group-names")
    min_sort_key = F.coalesce("first", sort_key)
    return skew_join(df, group_stats, ["group"], ["node"], "left").select(
        "doc_id",
        "variant",
        "n_shingles",
        min_sort_key["doc_id"].alias("component_id"),
        (min_sort_key == sort_key).alias("kept"),
    )


def _find_shared_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys shared by multiple documents, each with its smallest node as the leader."""
    node_bounds = F.min("node").alias("leader"), F.max("node").alias("last")
    key_stats = df.groupBy(*keys).agg(*node_bounds, F.count("*").alias("n_rows"))
    return key_stats.where("leader != last").drop("last")


def _filter_shared_halves(halves: DataFrame) -> DataFrame:
    """Keep rows whose key occurs more than once, using a single full shuffle.

    Hot keys found by sampling are already known to be shared, so their rows are salted to avoid
    skew.
    """
    hot_keys = (
        halves.where(F.xxhash64("node") % _PEEK_AT == 0)
        .groupBy("key")
        .count()
        .where(F.col("count") > max(1, ROWS_PER_SALT / _PEEK_AT))
        .orderBy(F.desc("count"), "key")
        .limit(MAX_SALTED_KEYS)
    )
    salt = F.when(F.col("count").isNotNull(), F.col("node")).alias("apart")
    salted = halves.join(F.broadcast(hot_keys), "key", "left").select(
        *halves.columns, salt
    )
    key_count = F.count("*").over(Window.partitionBy("key", "apart"))
    return salted.withColumn("holders", key_count).where(
        "apart IS NOT NULL OR holders > 1"
    )


def _join_bucket_leaders(df: DataFrame) -> DataFrame:
    shared_keys = materialize(_find_shared_keys(df, ["key"]), "shared-keys")
    return skew_join(df, shared_keys, ["key"], ["node"])


def _cluster_bucket_members(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the node and component root of each bucket member connected to a smaller node."""
    block_fraction = F.greatest(
        F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS)
    )
    members = members.withColumn("load", block_fraction)
    bucket_stats = members.groupBy("leader").agg(
        F.count("*").alias("n_rows"),
        F.ceil(F.sum("load")).alias("blocks"),
        F.min("n_shingles").alias("fewest_shingles"),
    )
    large_buckets = materialize(bucket_stats.where("blocks > 1"), "crowded-cells")
    members = skew_join(members, large_buckets, ["leader"], ["node"], "left").fillna(
        1, ["blocks"]
    )
    candidates = materialize(_build_candidates(docs, members, config), "candidate-sets")
    roots = find_connected_components(_confirm(_assign_blocks(candidates), config))
    if large_buckets.isEmpty():
        return roots

    members = materialize(members.where("blocks > 1"), "crowded-members")
    sets = candidates.select("node", "shingles", "signature")
    sets = sets.join(broadcast_if_few_rows(members), "node", "semi")
    members = (
        _prune_by_unique_shingles(members, sets, config)
        .join(roots.toDF("node", "root"), "node", "left")
        .select("leader", "node", "load", F.coalesce("root", "node").alias("group"))
    )
    block_pairs = _block_pairs(materialize(members, "open-members"), sets)
    return find_connected_components(roots.union(_confirm(block_pairs, config)))


def _build_candidates(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per member with its shingles, signature and buckets (at most one per key)."""

    def compute_features(texts: pa.Array):
        sets = minhash.shingle_sets(texts, config.shingle_words)
        shingles = RaggedArray(sets.values.view(np.int64), sets.offsets)
        return (
            shingles.to_lists(),
            minhash.compute_signatures(sets, config.chunks).to_lists(),
        )

    buckets = F.collect_list(F.struct("leader", "blocks")).alias("cells")
    candidates = members.groupBy("node", "doc_id", "variant", "load").agg(buckets)
    candidates = broadcast_if_small(materialize(candidates, "candidates"))
    texts = docs.join(candidates, document_join_condition(docs, candidates)).select(
        "node", "load", "cells", "text"
    )
    schema = "shingles array<long>, signature array<long>"
    return with_arrow_columns(
        texts, compute_features, schema, sanitize_utf8("text")
    ).drop("text")


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to one block per bucket, and replicate a sample to a second block."""
    draw = F.xxhash64("node", "leader", F.lit("bridge")) / 2.0**64 + 0.5
    primary = _block_id(F.col("blocks"))
    secondary = F.pmod(F.xxhash64("node", "leader"), "blocks")
    block_ids = F.array(
        primary,
        F.when(draw < BRIDGES_PER_BLOCK * F.col("load"), secondary).otherwise(primary),
    )
    return (
        candidates.select("*", F.inline("cells"))
        .withColumn("block", F.explode(F.array_distinct(block_ids)))
        .withColumns({"group": F.col("node"), "partner": F.col("block")})
    )


def _prune_by_unique_shingles(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members with too many unique shingles to match anything in their bucket.

    Unique shingles count towards every union but no intersection, which bounds the Jaccard
    similarity. This eliminates large buckets of documents that share only a passage.
    """
    unique_counts = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("node")
        .count()
    )
    n_unique = F.coalesce("count", F.lit(0))
    min_union_size = F.greatest("n_shingles", F.col("fewest_shingles") + n_unique)
    can_match = F.col("n_shingles") - n_unique >= F.floor(
        min_union_size * config.threshold
    )
    return members.join(unique_counts, "node", "left").where(can_match)


def _block_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pair each block of members outside a bucket's largest group with all blocks in the bucket."""
    bucket_stats = (
        members.groupBy("leader", "group")
        .agg(F.count("*").alias("n_rows"), F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max_by("group", F.struct("load", "group")).alias("main_group"),
            F.ceil(F.max("load")).alias("main"),
            F.ceil(F.sum("load") - F.max("load")).alias("loose"),
        )
        .where("loose > 0")
    )
    is_main = F.col("group") == F.col("main_group")
    n_main = F.col("main")
    n_other = F.col("loose")
    block_id = F.when(is_main, n_other + _block_id(n_main)).otherwise(
        _block_id(n_other)
    )
    n_partners = F.when(is_main, n_other).otherwise(n_other + n_main)
    return (
        skew_join(
            members, materialize(bucket_stats, "open-cells"), ["leader"], ["node"]
        )
        .join(sets, "node")
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
    )


def _block_id(blocks: Column) -> Column:
    """Hash-partition a bucket's nodes into blocks.

    Hashing the leader splits each bucket differently, so one bucket's blocks connect another's.
    """
    return F.pmod(F.xxhash64("leader", "node"), blocks)


def _confirm(blocks: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Verify the candidates in each block pair and return edges between matching groups."""
    threshold = Fraction(config.threshold).limit_denominator(10**6)

    def build_spanning_forest(table: pa.Table) -> pa.Table:
        groups = table["group"].to_numpy()
        block_ids = table["block"].to_numpy()
        signatures, sets = (
            RaggedArray.of_lists(table[name].combine_chunks())
            for name in ("signature", "shingles")
        )
        is_candidate = minhash.find_candidate_pairs(signatures) & (
            table["partner"].to_numpy()[:, None] == block_ids
        )
        merged = minhash.merge_groups(groups, sets, is_candidate, threshold)
        return pa.table({"id": groups, "root": merged}).filter(merged != groups)

    return (
        blocks.select("leader", "group", "block", "partner", "shingles", "signature")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(build_spanning_forest, "id long, root long")
    )
