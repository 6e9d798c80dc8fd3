"""Test that the q-gram filter finds the same matches as brute-force alignment of every pair."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playshelf.llm import decontamination, qgrams
from playshelf.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contamination,
)
from playshelf.llm.qgrams import PassageIndex, fold
from playshelf.llm.queries import benchmark_contamination
from tests.building import create_df
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)

BENCHMARK_TEXT = generate_text(1000, 48)


def create_benchmark_df(spark, rows):
    return create_df(spark, rows, "item_id bigint, text string")


def min_edit_distance(passage: str, text: str) -> int:
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(row[0] + 1, np.minimum(row[:-1] + (chars != char), row[1:] + 1))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(text: str, edits: int, rng: random.Random, letters: str) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", rng.choice(letters)])
        text = text[:pos] + inserted + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.3])
@pytest.mark.parametrize("letters", ["ab", "abcdeéš日😀"])
def test_search_has_no_false_negatives_or_false_positives(
    monkeypatch, error_rate, letters
):
    monkeypatch.setattr(qgrams, "MAX_STRETCH_CHARS", 700)
    monkeypatch.setattr(qgrams, "MAX_STRETCH_HITS", 300)
    monkeypatch.setattr(qgrams, "ALIGNMENTS_AT_ONCE", 50)
    rng = random.Random(f"{error_rate}{letters}")

    def random_text(min_length: int, max_length: int) -> str:
        return "".join(rng.choices(letters, k=rng.randint(min_length, max_length)))

    passages = [random_text(12, 70) for _ in range(7)] + ["a" * 30]
    texts = ["", "a" * 200]
    for passage in passages * 6:
        edits = rng.randint(0, int(2 * error_rate * len(passage)) + 1)
        variant = apply_random_edits(passage, edits, rng, letters)
        texts.append(
            random_text(0, 30) * rng.randrange(2)
            + variant
            + random_text(0, 30) * rng.randrange(2)
        )
    expected = {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, text))
        <= int(error_rate * len(passage) + 1e-9)
    }
    actual = {}
    for text_idx, passage_idx, start, end, edits in PassageIndex(
        passages, error_rate
    ).search(texts):
        assert (
            min_edit_distance(passages[passage_idx], texts[text_idx][start:end])
            <= edits
        )
        actual[text_idx, passage_idx] = min(
            edits, actual.get((text_idx, passage_idx), edits)
        )
    assert actual == expected


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.2])
@pytest.mark.parametrize("letters", ["ab", "abcdeéš日😀"])
def test_window_search_matches_brute_force_at_any_offset(
    monkeypatch, error_rate, letters
):
    monkeypatch.setattr(qgrams, "MAX_STRETCH_CHARS", 300)
    monkeypatch.setattr(qgrams, "ALIGNMENTS_AT_ONCE", 200)
    rng = random.Random(f"{error_rate}{letters}")
    passages = ["".join(rng.choices(letters, k=length)) for length in (15, 26, 60)]
    texts = [
        apply_random_edits(
            passage[rng.randrange(len(passage) // 2) :][:35], edits, rng, letters
        )
        for passage in passages * 2
        for edits in range(6)
    ]
    expected = {}
    for passage_idx, passage in enumerate(passages):
        for width in (min(len(passage), 20), min(len(passage), 32)):
            for start, text_idx in np.ndindex(len(passage) - width + 1, len(texts)):
                edits = min_edit_distance(
                    passage[start : start + width], texts[text_idx]
                )
                if edits <= int(error_rate * width + 1e-9):
                    expected[text_idx, passage_idx] = min(
                        edits, expected.get((text_idx, passage_idx), edits)
                    )
    matches = PassageIndex(passages, error_rate, (20, 32)).search(texts)
    assert {
        (text_idx, passage_idx): edits for text_idx, passage_idx, _, _, edits in matches
    } == expected


def test_detects_excerpts_at_any_offset(spark):
    item = fold(generate_text(2000, 96))
    excerpts = [
        item[start : start + size]
        for size in (63, 140)
        for start in range(len(item) - size + 1)
    ]
    # Synthetic edits: too dense for the shorter window, but within the longer window's edit budget.
    excerpts.append(item[5:63] + "#" * 12 + item[75:133])
    rows = [(doc_id, f"<<<{excerpt}>>>") for doc_id, excerpt in enumerate(excerpts)]
    docs_df = create_documents_df(spark, [*rows, (-1, item[100:150])])
    assert rows_of(
        drop_contaminated(docs_df, create_benchmark_df(spark, [(1, item)])), "doc_id"
    ) == [(-1,)]


def test_adjacent_texts_on_same_diagonal_match_separately():
    item = fold(generate_text(2000, 96))
    index = PassageIndex([item], 0.1, MatchConfig().windows)
    for step in range(100, 150, 8):
        matches = index.search(
            [item[start : start + 70] for start in (0, step, 2 * step)]
        )
        assert matches.tolist() == [[text_idx, 0, 0, 70, 0] for text_idx in range(3)]


def test_passage_split_across_texts_does_not_match():
    passage = fold(BENCHMARK_TEXT)[:100]
    assert len(PassageIndex([passage], 0.1).search([passage[:50], passage[50:]])) == 0


def test_match_offsets_refer_to_original_text():
    text = (
        "É  \n İ   "
        + BENCHMARK_TEXT[:100].upper().replace(" ", " \t ").strip()
        + "  Ende"
    )
    _, _, start, end, edits = PassageIndex([fold(BENCHMARK_TEXT[:100])], 0).search(
        ["a  b", text]
    )[0]
    assert (start, end, edits) == (9, len(text) - 6, 0)


def test_detects_contamination_with_edge_case_rows_and_multiple_index_blocks(
    at_scale, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, generate_text(1) + BENCHMARK_TEXT.upper()),
        (1, generate_text(1) + BENCHMARK_TEXT.upper()),
        (1, generate_text(2)),
        (2, apply_random_edits(BENCHMARK_TEXT, 15, random.Random(0), "xyz")),
        (3, generate_text(3, 100_000) + " " + BENCHMARK_TEXT[70:270]),
        (4, generate_text(4) + " yes " + BENCHMARK_TEXT[:60]),
        (None, BENCHMARK_TEXT),
        (None, generate_text(5)),
    ]
    docs_df = create_documents_df(at_scale, rows).withColumns(
        {"variant": F.lit(7), "found": F.lit("x")}
    )
    items = [
        (5, BENCHMARK_TEXT),
        (5, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
        (6, None),
        (7, ""),
        (8, "yes"),
    ]
    items = create_benchmark_df(at_scale, items)

    results = flag_contamination(docs_df, items).collect()
    assert len(results) == len(rows)
    contaminated_rows = [row for row in results if row.contaminated]
    assert sorted(row.doc_id or 0 for row in contaminated_rows) == [0, 1, 1, 2, 3]
    assert all(
        [match.item_id for match in row.quotations] == [None, 5]
        for row in contaminated_rows
    )
    assert all(row.n_items == 2 * row.contaminated for row in results)

    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in rows_of(clean_df, "doc_id")] == [
        None,
        1,
        4,
        *range(100, 109),
    ]


def test_short_items_match_verbatim_and_skipped_count_is_logged(spark, caplog):
    texts = [
        "So: WHO  wrote it?",
        "who wrote it",
        "who wrote items",
        "who wrote at",
        "yes",
        None,
    ]
    docs_df = create_documents_df(
        spark, list(enumerate([*texts, "who wrote items, who wrote it"]))
    )
    items_df = create_benchmark_df(
        spark, [(1, "Who wrote it"), (2, "yes"), (3, "of course"), (4, BENCHMARK_TEXT)]
    )
    assert rows_of(drop_contaminated(docs_df, items_df), "doc_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert "2 benchmark items are empty or too short" in caplog.text


def test_respects_min_chars_and_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "Oh YES."), (2, "no")])
    items_df = create_benchmark_df(spark, [(1, "yes")])
    assert rows_of(
        drop_contaminated(docs_df, items_df, MatchConfig(min_chars=1)), "doc_id"
    ) == [(2,)]
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 2
    assert flag_contamination(
        docs_df.limit(0), create_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    ).isEmpty()


def test_sample_contamination_matches_brute_force(spark, sample_tables, sample_dir):
    items = [item["text"] for item in read_sample_rows(sample_tables, "benchmark")]
    items = [" ".join(item.lower().split()) for item in items]
    flagged = dict(
        rows_of(benchmark_contamination(spark, sample_dir), "doc_id", "contaminated")
    )
    assert any(flagged.values())
    for doc in read_sample_rows(sample_tables, "documents"):
        text = " ".join(doc["text"].lower().split())
        if any(item in text for item in items):
            assert flagged[doc["doc_id"]]
        elif flagged[doc["doc_id"]]:
            passages = [
                passage for item in items for passage in MatchConfig().passages(item)
            ]
            assert any(
                min_edit_distance(passage, text) <= len(passage) // 10
                for passage in passages
            )
