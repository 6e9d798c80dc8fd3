"""Test code lengths against a reference PPM coder, and accuracy on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playshelf.llm import language
from playshelf.llm.language import identify_languages, train_language_model
from playshelf.llm.queries import document_languages
from tests.building import create_df
from tests.comparing import rows_of
from tests.llm.corpus import generate_text, read_sample_rows

SYLLABLES = {"aa": "ka lo mi ne su ta", "bb": "sch ü ber ung ei ch"}


def labelled(spark, rows):
    return create_df(spark, rows, "lang string, text string")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 4 == 2


def reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(content: str):
        data = b" " * order + content.encode()
        for pos in range(order, len(data)):
            yield [data[pos - size : pos] for size in range(order, -1, -1)], data[pos]

    counts = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in iter_contexts(training_text)
    ):
        for context in contexts:
            counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for symbol_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            ) + len(symbol_counts)
            bits -= math.log2(symbol_counts.get(byte, len(symbol_counts)) / total)
            if byte in symbol_counts:
                break
            excluded |= set(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order):
    rng = random.Random(order)
    training_texts = [
        "".join(rng.choices("aab é\x00", k=size)) for size in (1, 50, 400)
    ]
    texts = [
        "",
        "z",
        *training_texts,
        *("".join(rng.choices("ab é\x00z日", k=40)) for _ in range(9)),
    ]
    model = train_language_model(
        labelled(spark, [("xx", text) for text in training_texts]), order
    )
    monkeypatch.setattr(language, "WINDOW_BYTES", 37)
    expected = [reference_bits(training_texts, text, order) for text in texts]
    assert model.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)
    continuations = int.from_bytes(b"ab aab"[:order]) * 256 + np.arange(256)
    assert np.exp2(
        -model.trees["xx"].code_lengths(continuations, order)
    ).sum() == pytest.approx(1)


def test_training_sample_is_bounded_and_includes_rare_languages(at_scale):
    rows = [("big", generate_text(seed, 16)) for seed in range(400)] + [
        ("big", generate_text(0, 16))
    ] * 300
    model = train_language_model(
        labelled(at_scale, [*rows, ("rare", "x" * 9000)]), 0, sample_bytes=8000
    )
    assert list(model.trees) == ["big", "rare"]
    tree = model.trees["big"]
    # The order-0 escape probability is distinct symbols / (total bytes + distinct symbols).
    sampled_bytes = len(tree.nodes) / (1 - np.exp2(-tree.node_bits).sum()) - len(
        tree.nodes
    )
    assert 2000 < sampled_bytes < 4000 + 200


def test_handles_edge_case_rows_ties_and_unknown_scripts(spark):
    rows = [
        (lang, generate_text(seed, syllables=SYLLABLES[lang]))
        for lang in SYLLABLES
        for seed in range(9)
    ]
    rows += [("cc", text) for lang, text in rows if lang == "bb"]
    model = train_language_model(
        labelled(spark, [*rows, (None, "zzz"), ("dd", None), ("ee", "")])
    )
    cases = [
        *((text, "und", 0, False) for text in (None, "", " \n", "12 + 3 😀")),
        *(
            (generate_text(50, size, syllables=SYLLABLES["aa"]), "aa", 1, True)
            for size in (8, 8, 700_000)
        ),
        (generate_text(50, syllables=SYLLABLES["bb"]), "bb", 0.5, True),
    ]
    docs_df = create_df(
        spark,
        [(row[0], "zz", 7) for row in cases],
        "text string, lang string, score int",
    )
    predictions_df = identify_languages(docs_df, model)
    predictions_df = predictions_df.selectExpr(
        "text", "lang_pred", "round(score, 6)", "kept"
    )
    assert list(map(tuple, predictions_df.collect())) == cases
    unknown_script = identify_languages(
        labelled(spark, [(None, "Совсем другой язык")]), model
    ).first()
    assert (
        unknown_script.lang_pred in model.trees
        and unknown_script.score < 0.01
        and not unknown_script.kept
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = labelled(spark, [(None, "some text")])
    model = train_language_model(docs_df)
    assert rows_of(identify_languages(docs_df, model), "lang_pred", "kept") == [
        ("und", False)
    ]
    assert identify_languages(docs_df.limit(0), model).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, sample_tables, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_sample_rows(sample_tables, "documents")
    }
    predictions = document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(labels)
    assert all(row.held_out == is_held_out(row.doc_id) for row in predictions)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id), "leak" if is_held_out(doc_id) else "xx")
        for doc_id in range(20)
    ]
    docs_df = create_df(spark, rows, "doc_id bigint, text string, lang string")
    docs_df.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"xx"}
