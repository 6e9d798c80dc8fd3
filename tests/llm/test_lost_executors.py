"""Test that operators that shuffle return the same results after repeated shuffle output loss."""

from functools import partial

from playshelf.concurrency import run_concurrently
from playshelf.llm import queries
from tests.comparing import rows_of
from tests.running import losing_shuffle_output

SHUFFLE_QUERIES = [
    queries.document_quality,
    queries.page_texts,
    queries.documents_without_repeats,
    queries.document_components,
    queries.archived_pages,
    queries.document_languages,
]


def test_results_are_unaffected_by_shuffle_loss_and_partitioning(
    spark, scattered, sample_tables
):
    def run_query(query, session):
        return rows_of(query(session, str(sample_tables / "sf0.001")))

    expected = run_concurrently(
        spark, [partial(run_query, query, spark) for query in SHUFFLE_QUERIES]
    )
    with losing_shuffle_output(spark):
        actual = run_concurrently(
            spark, [partial(run_query, query, scattered) for query in SHUFFLE_QUERIES]
        )
    assert actual == expected
