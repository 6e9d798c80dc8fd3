"""Test that jobs produce the same results when shuffle output is lost and recomputed."""

import pytest

from playshelf.jobs import JOBS
from tests.comparing import assert_matches_sql
from tests.running import losing_shuffle_output, run_checks_concurrently

# These jobs assign row numbers, iterate or merge, so a recomputed partition is most likely to differ.
RETRY_SENSITIVE_JOBS = [
    "popular_pages_export",
    "most_anticipated_games",
    "store_relative_popularity",
    "game_family_roots",
    "games_upsert",
    "stream_popularity_peaks",
]


@pytest.fixture(scope="module")
def outcomes(request, spark, scattered, sample_tables):
    catalogue = str(sample_tables / "sf0.01")

    def check_job(name):
        assert_matches_sql(JOBS[name](scattered, catalogue), name, catalogue)

    with losing_shuffle_output(spark):
        yield from run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", RETRY_SENSITIVE_JOBS)
def test_job_matches_sql_after_shuffle_output_loss(outcomes, name):
    outcomes(name=name)
