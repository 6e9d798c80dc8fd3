"""Helpers for running test cases concurrently and injecting job failures."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event, Thread

import pytest
from pyspark.sql import DataFrameWriter, SparkSession


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[Callable]:
    """Run `check` in a thread pool for the module's selected tests that use the calling fixture.

    Use as the body of a module-scoped fixture, since a single small case leaves most cores idle.
    Yields a callable that takes a test's parameters, waits for that case, and returns its result
    or raises its exception.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    keys = dict.fromkeys(frozenset(case.items()) for case in cases)
    futures = {key: pool.submit(check, **dict(key)) for key in keys}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def simulate_executor_loss():
        # Back off exponentially so that the job can finish even on a slow machine.
        delay = 0.3
        while not stop_event.wait(delay := delay * 1.1):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_thread = Thread(target=simulate_executor_loss)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()


@contextmanager
def stopping_after_write(place: str) -> Iterator[None]:
    """Raise Stopped right after a Parquet write to a path containing `place`."""
    original_write = DataFrameWriter.parquet

    def write_and_fail(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        if place in path:
            raise Stopped(place)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        yield
