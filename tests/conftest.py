"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from playshelf.jobs import JOBS
from playshelf.plans.games import TODAY_VARIABLE
from playshelf.session import create_session
from tests.building import NOON, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session", autouse=True)
def day_of_the_samples():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(TODAY_VARIABLE, NOON.date().isoformat())
        yield


@pytest.fixture(scope="session")
def spark():
    # Raise the stage retry limit: one test loses shuffle output far more often than a real cluster.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    session = create_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """The folder that holds the sample catalogues sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data_dir(tmp_path) -> str:
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run(spark, data_dir):
    """Run a job by name on the given rows, with all other tables empty, and collect its result."""

    def run_job(job: str, settings: dict | None = None, **tables):
        return JOBS[job](
            spark, write_tables(data_dir, **tables), **(settings or {})
        ).collect()

    return run_job


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session with auto-broadcast and partition coalescing off, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session
