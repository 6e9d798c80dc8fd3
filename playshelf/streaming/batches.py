"""Helpers for micro-batch processing and checkpoint recovery."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.dates import to_epoch_days
from playshelf.sources.constants import empty_dataframe
from playshelf.sources.keyed import KeyedTable
from playshelf.sources.partitioned import Partitioning
from playshelf.sources.scratch import scratch_scope
from playshelf.sources.stored import StoredTable

ApplyBatch = Callable[[DataFrame, int], None]

_LAST_BATCH = "last_batch"


def process_available_batches(
    stream: DataFrame,
    root: str,
    apply_batch: ApplyBatch,
    result_table: StoredTable | KeyedTable,
) -> DataFrame:
    """Process all new data since the checkpoint under `root`, then read `result_table`.

    Spark replays an unfinished batch after a restart, so `apply_batch` must be idempotent.
    """

    def apply_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            apply_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(apply_with_cleanup).trigger(
        availableNow=True
    )
    writer.option("checkpointLocation", f"{root}/checkpoint").start().awaitTermination()
    if not result_table.exists():
        # A stream with no input files produces no batches. Apply an empty one to create the tables.
        apply_with_cleanup(empty_dataframe(stream.sparkSession, stream.schema), -1)
    return result_table.read()


def batch_marker(batch_id: int) -> dict[str, int]:
    """Return table properties that mark a batch as applied, to guard non-idempotent merges."""
    return {_LAST_BATCH: batch_id}


def was_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table's latest batch marker matches `batch_id`."""
    last_batch_id = table.properties().get(_LAST_BATCH)
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of its stream; was the checkpoint lost?"
        )
    return last_batch_id == batch_id


def daily_state_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a large table partitioned by score date and written without an extra shuffle."""
    return StoredTable(spark, path, Partitioning("day", "score_date"))


def daily_result_table(
    spark: SparkSession, path: str, date_column: str = "score_date"
) -> StoredTable:
    """Return a table partitioned by date, with few files per partition."""
    return StoredTable(spark, path, Partitioning("day", date_column, gather=True))


def collect_score_dates(df: DataFrame) -> list[date]:
    """Collect the distinct score dates in `df`."""
    return [day for (day,) in df.select("score_date").distinct().collect()]


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Return a predicate that checks whether a date column's value is in `days`."""
    # Compare epoch days, since converting Python dates to the JVM calendar fails for early years.
    return F.unix_date(column).isin([to_epoch_days(day) for day in days])
