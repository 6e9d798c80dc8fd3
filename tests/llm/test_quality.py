"""Test text statistics and minimum covariance determinant (MCD) fits against local references."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playshelf.llm import mcd, text_statistics
from playshelf.llm.quality import evaluate_quality
from playshelf.llm.queries import document_quality
from playshelf.sources.scratch import materialize
from tests.building import create_df
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    hypothesis_settings,
    generate_text,
    read_sample_rows,
    words,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def plain_counts(text: str | None) -> tuple:
    tokens = WORD_PATTERN.findall(text or "")
    chars = "".join(tokens)
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    return (
        len(tokens),
        len(chars),
        len(re.findall("[#*$%&|<>]", chars)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        len(set(tokens)),
        len(re.findall("[A-Z]", chars)),
        sum(char.isascii() and not char.isalpha() for char in chars),
    )


def counts(texts: list) -> list[tuple]:
    return list(zip(*text_statistics.count_texts(pa.array(texts, pa.string()))))


@hypothesis_settings
@given(st.lists(st.none() | st.text("aAé#  \n\n\r\xa0", max_size=60), max_size=6))
def test_counts_match_reference(texts):
    assert counts(texts) == list(map(plain_counts, texts))


def test_counts_handle_edge_cases_and_long_common_prefixes():
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join("a" * size + suffix for size in range(40) for suffix in "xy"),
    ]
    assert counts(texts) == list(map(plain_counts, texts))


def test_chi_square_quantiles_match_known_values():
    assert mcd.chi_square_quantile(0.975, 8) == pytest.approx(17.5345, abs=1e-3)
    assert mcd.chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


def test_mcd_is_robust_to_one_third_outliers(at_scale):
    rng = np.random.default_rng(0)
    covariance = np.array([[300.0**2, 0.8 * 300 * 200], [0.8 * 300 * 200, 200.0**2]])
    inliers = rng.multivariate_normal([1000, -500], covariance, 2000).round()
    outliers = rng.normal([1900, -1400], 60, (1000, 2)).round()
    rows = [(7, *map(int, point)) for point in [*inliers, *outliers]]
    rows += [(8, 5, 5)] * 10 + [(9, 0, 0)]
    points = materialize(
        create_df(at_scale, rows, "scope bigint, x bigint, y bigint"), "points"
    )
    fits = {
        fit.scope: fit
        for fit in mcd.fit_mcd(points, ["x", "y"], 0.6, min_rows=2).collect()
    }

    assert {scope: fit.n_rows for scope, fit in fits.items()} == {7: 3000, 8: 10}
    assert fits[7].centre == pytest.approx(inliers.mean(axis=0), abs=10)
    whitening = np.reshape(fits[7].whitening, (2, 2))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
        np.cov(inliers.T), rel=0.12
    )
    assert fits[8].centre == pytest.approx([5, 5])
    assert fits[8].whitening == pytest.approx(
        [1 / mcd.MIN_SPREAD, 0, 0, 1 / mcd.MIN_SPREAD]
    )


def test_quality_is_evaluated_per_source_including_edge_cases(spark):
    def generate_table_text(seed: int) -> str:
        return " | ".join(words(seed, 80))

    half_repeated = " ".join(words(1, 15) * 2 + words(2, 30))
    rows = [(id, generate_text(id), "xx", "stories") for id in range(60)]
    rows += [(id, generate_table_text(id), "xx", None) for id in range(100, 155)]
    rows += [(id, generate_text(id), None, f"tiny {id}") for id in range(200, 260)]
    rows += [
        (id, text, "xx", "stories") for id, text in enumerate(EDGE_CASE_TEXTS, 300)
    ]
    rows += [
        (400, generate_table_text(400), "xx", "stories"),
        (401, generate_text(401), "xx", None),
        (402, generate_text(402).upper(), None, "alone"),
        (403, " ".join(words(3, 49)), "xx", "stories"),
        (404, half_repeated.rpartition(" ")[0], "xx", "stories"),
        (500, half_repeated, "xx", "stories"),
        (None, generate_text(501), "xx", "stories"),
        rows[0],
    ]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"kept": F.lit("?"), "group": F.lit(1)}
    )
    results = rows_of(evaluate_quality(docs), "doc_id", "base_failed", "kept")

    assert Counter(id for id, *_ in results) == Counter(id for id, *_ in rows)
    base_failed_ids = {*range(300, 300 + len(EDGE_CASE_TEXTS)), 403, 404}
    assert {id for id, base_failed, _ in results if base_failed} == base_failed_ids
    assert {id for id, _, kept in results if not kept} - {500} == base_failed_ids | {
        400,
        401,
        402,
    }


def test_small_corpus_falls_back_to_base_rules(spark):
    docs = create_df(
        spark,
        [(1, generate_text(1).upper(), "xx", "a"), (2, "short", "xx", "a")],
        DOCUMENT_SCHEMA,
    )
    results = rows_of(evaluate_quality(docs), "doc_id", "kept", "distance")
    assert results == [(1, True, None), (2, False, None)]
    assert evaluate_quality(docs.limit(0)).isEmpty()


def test_sample_matches_reference_counts_and_quality_labels(
    spark, sample_tables, sample_dir
):
    results_by_id = {
        row.doc_id: row for row in document_quality(spark, sample_dir).collect()
    }
    for doc in read_sample_rows(sample_tables, "documents"):
        assert results_by_id[doc["doc_id"]][1:6] == plain_counts(doc["text"])[:5]
    kept_by_label = {0: [], 1: []}
    for label in read_sample_rows(sample_tables, "labels"):
        if not results_by_id[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(results_by_id[label["doc_id"]].kept)
    assert np.mean(kept_by_label[1]) > 0.98 and np.mean(kept_by_label[0]) < 0.1
