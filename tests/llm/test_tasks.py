"""Test the execution helpers shared by all operators."""

from playshelf.cli import main
from playshelf.llm.__main__ import JOBS
from playshelf.llm.pseudonyms import pseudonymize


def test_filter_on_derived_column_evaluates_udf_once_and_allows_pushdown(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    filtered_df = (
        pseudonymize(docs, b"test")
        .where("n_pseudonyms > 0 AND doc_id > 5")
        .select("text")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert (
        "GreaterThan(doc_id,5)" in plan and "struct<doc_id:bigint,text:string>" in plan
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF31') AS text")
    assert pseudonymize(docs, b"test").first().text == "a\ufffd1"


def test_query_runs_from_cli(spark, sample_dir):
    assert (
        main(["url_verdicts", sample_dir, "--fail-if", "verdict = 'block'"], JOBS) == 1
    )
