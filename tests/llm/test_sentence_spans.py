"""Test sentence span deduplication against a brute-force reference."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from playshelf.llm.queries import documents_without_repeats
from playshelf.llm.sentence_spans import SpanConfig, remove_repeated_spans
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    create_documents_df,
    generate_text,
    read_sample_rows,
)

PASSAGE = generate_text(99, 56)


def sentences_of(text: str) -> list[tuple]:
    sentences = [[]]
    for line in text.split("\n"):
        for word in WORD_PATTERN.findall(line):
            sentences[-1].append(word)
            if re.search(r"""[.!?]["')\]]?$""", word):
                sentences.append([])
        sentences.append([])
    return [tuple(sentence) for sentence in sentences if sentence]


def reference_remaining_words(texts: list[str], config: SpanConfig) -> list[list[str]]:
    """Return each text's words after deduplicating all qualifying spans, not just the shortest."""
    seen_spans, remaining_words = set(), []
    for sentences in map(sentences_of, texts):
        duplicate_indices = set()
        for start, size in itertools.product(
            range(len(sentences)), range(1, config.min_words + 4)
        ):
            span = tuple(sentences[start : start + size])
            word_count = sum(map(len, span))
            meets_min_length = (
                size >= config.sentences and word_count >= config.min_words
            )
            if len(span) == size and (
                meets_min_length or word_count >= config.enough_words
            ):
                if span in seen_spans:
                    duplicate_indices.update(range(start, start + size))
                seen_spans.add(span)
        retained_sentences = (
            words for i, words in enumerate(sentences) if i not in duplicate_indices
        )
        remaining_words.append(list(itertools.chain(*retained_sentences)))
    return remaining_words


@pytest.mark.parametrize("spans", [SpanConfig(3, 1, 99), SpanConfig(3, 6, 9)], ids=str)
def test_random_texts_match_reference(at_scale, spans):
    rng = random.Random(1)
    fragments = [
        "Ja.",
        "Nö!",
        'Er sagt "gut."',
        "a b c d e f g h i?",
        "eine Zeile\n",
        "x y",
    ]
    texts = [
        "".join(
            part + rng.choice([" ", "  ", " \n"])
            for part in rng.choices(fragments, k=size)
        )
        for size in rng.choices(range(12), k=80)
    ]
    docs = create_documents_df(at_scale, enumerate(texts)).repartition(3)
    result = sorted(remove_repeated_spans(docs, spans).collect())
    assert [row.text.split() for row in result] == reference_remaining_words(
        texts, spans
    )
    for text, row in zip(texts, result):
        assert row.n_removed_chars == len(text) - len(row.text)
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text.split() == row.text.split()


def test_keeps_first_occurrences_and_handles_edge_cases(spark):
    long_text = generate_text(5, 80_000)
    cases = [
        *((id, text, text) for id, text in enumerate(EDGE_CASE_TEXTS, 100)),
        (-1, f" {PASSAGE} ", f" {PASSAGE} "),
        (-1, f" {PASSAGE} ", f" {PASSAGE} "),
        (2, PASSAGE, ""),
        (2, f"  Één. {PASSAGE}\n\nTwee.\n", "  Één.\n\nTwee.\n"),
        (
            3,
            f"{generate_text(3, 24)} Again: none.\n{generate_text(3, 24)}",
            f"{generate_text(3, 24)} Again: none.",
        ),
        (4, "Yes. No. Yes. Fine. Yes. No. Yes.", "Yes. No. Yes. Fine. Yes. No. Yes."),
        (5, f"{long_text} {PASSAGE}", long_text),
        (None, f"{PASSAGE} Own end.", "Own end."),
        (None, generate_text(6), generate_text(6)),
    ]
    docs = create_documents_df(spark, [case[:2] for case in cases])
    docs = docs.withColumns(
        {"cuts": F.lit(1), "variant": F.lit(2), "removed": F.lit(3)}
    )
    result = remove_repeated_spans(docs)
    assert result.columns == [
        "doc_id",
        "cuts",
        "variant",
        "text",
        "n_removed_chars",
        "removed",
    ]
    expected = [(id, text, 1) for id, _, text in cases]
    assert sorted(rows_of(result, "doc_id", "text", "cuts"), key=str) == sorted(
        expected, key=str
    )
    assert remove_repeated_spans(docs.limit(0)).isEmpty()


def test_sample_matches_reference(spark, sample_tables):
    docs = sorted(
        read_sample_rows(sample_tables, "documents", "sf0.001"),
        key=lambda doc: doc["doc_id"],
    )
    result = sorted(
        documents_without_repeats(spark, str(sample_tables / "sf0.001")).collect()
    )
    assert any(row.removed for row in result)
    expected = reference_remaining_words([doc["text"] for doc in docs], SpanConfig())
    assert [WORD_PATTERN.findall(row.text) for row in result] == expected
    assert all(
        row.text == doc["text"] for row, doc in zip(result, docs) if not row.removed
    )
