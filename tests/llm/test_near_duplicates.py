"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playshelf.llm import minhash, near_duplicates
from playshelf.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_lsh_buckets,
    find_near_duplicate_groups,
)
from playshelf.llm.queries import document_components
from tests.building import create_df
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    generate_text,
    read_sample_rows,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None) -> set[tuple]:
    tokens = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def reference_components(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in itertools.combinations(shingle_sets, 2):
        small, large = sorted([shingle_sets[left], shingle_sets[right]], key=len)
        if small and 100 * len(small) >= threshold_pct * len(large):
            overlap = len(small & large)
            if 100 * overlap >= threshold_pct * (len(small) + len(large) - overlap):
                low, high = sorted([components[left], components[right]])
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )


def make_variants(
    original: list[str], count: int, edits: range, seed: int
) -> list[str]:
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        variant = list(original)
        for pos in rng.sample(range(len(variant)), rng.choice(edits)):
            variant[pos] = rng.choice(["und", "oder"])
        texts.append(" ".join(variant))
    return texts


def test_signature_agreement_estimates_jaccard_similarity():
    word_lists = [words(seed, 204) for seed in range(200)]
    texts = [
        " ".join(part) for tokens in word_lists for part in (tokens[:-15], tokens[15:])
    ]
    signatures = minhash.compute_signatures(
        minhash.shingle_sets(pa.array(texts), 5), chunks=13
    )
    symbols = signatures.values.view(np.uint16).reshape(200, 2, -1)
    agreement = (symbols[:, 0] == symbols[:, 1]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.85, abs=0.01)
    assert agreement.std() == pytest.approx((0.85 * 0.15 / 104) ** 0.5, rel=0.2)
    assert minhash.find_candidate_pairs(signatures)[::2, 1::2].diagonal().all()


def test_pairs_below_hamming_threshold_share_lsh_bucket(at_scale):
    chunks, rng = 4, np.random.default_rng(0)
    symbols = np.repeat(
        rng.integers(0, 2**16, (150, 8 * chunks), dtype=np.uint16), 2, axis=0
    )
    for pair_idx, signature in enumerate(symbols[::2]):
        # Worst case: two mismatches in every chunk but one, or in every chunk.
        for chunk in range(chunks):
            mismatches = 1 if chunk == pair_idx % (chunks + 1) else 2
            signature[8 * chunk + rng.choice(8, mismatches, replace=False)] ^= 0x8001
    signatures_df = create_df(
        at_scale,
        enumerate(symbols.view(np.int64).tolist()),
        "node bigint, signature array<bigint>",
    )
    buckets = defaultdict(list)
    for leader, node_id in rows_of(assign_lsh_buckets(signatures_df), "leader", "node"):
        buckets[leader].append(node_id)
    distances = (symbols[:, None] != symbols).sum(axis=2)
    assert (
        sorted(buckets.values())
        == np.argwhere(np.triu(distances < 2 * chunks, 1)).tolist()
    )


def test_groups_match_brute_force_with_oversized_buckets(at_scale, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(near_duplicates, "_PEEK_AT", 4)
    monkeypatch.setattr(near_duplicates, "ROWS_PER_SALT", 2)
    chain, passage = words(1, 400), words(2, 100)
    texts = [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += make_variants(words(3, 100), 150, range(3, 5), seed=1)
    texts += make_variants(words(4, 200), 80, range(2), seed=2)
    texts += [" ".join(passage + words(seed, 30)) for seed in range(10, 70)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    groups_df = find_near_duplicate_groups(create_documents_df(at_scale, rows))
    assert rows_of(groups_df, *RESULT_COLUMNS) == reference_components(rows, 80)


def test_near_duplicates_and_shared_passage_produce_no_block_pairs(spark, monkeypatch):
    def assert_no_block_pairs(members_df, shingle_sets):
        pairs_df = original_block_pairs(members_df, shingle_sets)
        assert pairs_df.isEmpty()
        return pairs_df

    original_block_pairs = near_duplicates._block_pairs
    monkeypatch.setattr(near_duplicates, "_block_pairs", assert_no_block_pairs)
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    texts = [generate_text(1), *(f"{generate_text(1)} {i}" for i in range(300))]
    texts += [
        f"{generate_text(2)} {generate_text(seed, 24)}" for seed in range(10, 310)
    ]
    groups_df = find_near_duplicate_groups(create_documents_df(spark, enumerate(texts)))
    assert rows_of(groups_df.where("kept"), "doc_id") == [
        (doc_id,) for doc_id in (0, *range(301, 601))
    ]


def test_threshold_is_inclusive_and_edge_case_texts_are_handled(spark):
    base = words(1, 104)
    other = words(2, 104)
    long_text = generate_text(3, 50_000)
    texts = [base, base[:89], other, other[:88]]
    texts = [
        *map(" ".join, texts),
        "A b\tC",
        "a  B c",
        "a b",
        "É",
        "é",
        long_text,
        long_text + " end",
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], -2))
    groups = rows_of(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), SimilarityConfig(0.85)
        ),
        *RESULT_COLUMNS,
    )
    assert groups == reference_components(rows, 85)
    assert [component for _, _, component, _ in groups[:11]] == [
        -2,
        -2,
        0,
        1,
        2,
        2,
        4,
        5,
        6,
        7,
        7,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second = generate_text(1), generate_text(2)
    rows = [(1, first), (1, first), (2, first + " x"), (2, second), (None, first)]
    rows += [(None, generate_text(3)), (None, generate_text(3)), (3, None), (4, None)]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"kept": F.lit("mine"), "variant": F.lit(0)}
    )
    expected = [(None, generate_text(3)), (1, first), (2, second), (3, None), (4, None)]
    assert rows_of(drop_near_duplicates(docs_df)) == [
        (*row, "mine", 0) for row in expected
    ]


def test_sample_components_match_brute_force(spark, sample_tables, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(sample_tables, "documents")
    ]
    assert rows_of(document_components(spark, sample_dir)) == reference_components(
        rows, 85
    )
