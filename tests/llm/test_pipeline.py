"""Test the output of each pipeline stage and its consistency with an end-to-end run."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playshelf.llm.byte_pairs import decode
from playshelf.llm.queries import load_default_tokenizer
from playshelf.sources.scratch import materialize
from tests.building import create_df
from tests.comparing import rows_of
from tests.llm.corpus import generate_text

BENCHMARK_TEXT = generate_text(1000, 40)

# The email address and date are synthetic.
PII_TEXT = "jo@example.com May 1, 1990"


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    texts = [
        *((id, generate_text(id)) for id in (0, 1, 2, 3, 3)),
        (None, generate_text(50)),
        (4, generate_text(4, 30_000)),
        (10, None),
        (11, "12345"),
        (12, "Совсем другой язык"),
        (20, generate_text(1)),
        (21, generate_text(2) + " Kalo."),
        (30, f"{generate_text(30)} {BENCHMARK_TEXT}"),
        (40, f"{generate_text(40)} {PII_TEXT}"),
    ]
    lang_overrides = {0: None, 12: None}
    rows = [
        (id, text, lang_overrides.get(id, "xx"), None, len(text or ""))
        for id, text in texts
    ]
    docs = create_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs = docs.withColumns(
        dict.fromkeys(["kept", "row", "variant", "pseudonyms"], F.lit("mine"))
    )
    docs.coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = create_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stage_outputs_match_expected_rows_and_full_run(spark, corpus):
    docs = input_df = spark.read.parquet(f"{corpus}/documents.parquet")
    expected_ids = {
        "language_id": [None, 0, 1, 2, 3, 3, 4, 20, 21, 30, 40],
        "near_dedup": [None, 0, 1, 2, 3, 4, 30, 40],
        "decontamination": [None, 0, 1, 2, 3, 4, 40],
        "pii": [None, 0, 1, 2, 3, 4, 40],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus), name)
        assert docs.dtypes == input_df.dtypes
        assert [id for (id,) in rows_of(docs, "doc_id")] == expected_ids[name]
    rows = docs.collect()
    input_rows = input_df.collect()
    assert [row.doc_id for row in rows if row not in input_rows] == [40]
    assert all(
        "example" not in row.text and row.n_chars == len(row.text) for row in rows
    )

    decoded_df = decode(
        corpus_pipeline.run(spark, corpus), load_default_tokenizer(spark)
    )
    decoded_text_df = decoded_df.selectExpr("doc_id", "string(decoded)")
    assert rows_of(decoded_text_df) == rows_of(docs, "doc_id", "text")


def test_all_stages_handle_empty_corpus(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus), name)
        assert docs.isEmpty()
