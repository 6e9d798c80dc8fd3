"""Archive tables built from the nightly snapshots of the popularity records."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.dates import utc_date
from playshelf.metrics import SITE, STORE
from playshelf.operators.lookups import broadcast_if_small
from playshelf.plans.games import number_loads
from playshelf.plans.warehouse.popularity import pivot_source_scores
from playshelf.sources.inputs import read_table
from playshelf.sources.partitioned import BY_LOAD, PartitionedTable, Partitioning
from playshelf.sources.scratch import materialize, output_folder
from playshelf.sources.stored import StoredTable

# Each backfill batch scans the history once; an interruption loses only the current batch.
LOADS_PER_STEP = 14

_READING_COLUMNS = (
    "id",
    "game_id",
    "popularity_type",
    "external_popularity_source",
    "value",
    "calculated_at",
)


def popularity_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: Sequence[str] = (),
) -> DataFrame:
    """Backfill the ten scores for past loads that lack them, and for the loads in `rebuild`."""
    path = f"{output_folder(spark, output_dir)}/history/scores_by_load"
    history = read_table(spark, data_dir, "popularity_history")
    return backfill_scores(PartitionedTable(spark, path, BY_LOAD), history, rebuild)


def backfill_scores(
    table: PartitionedTable,
    history: DataFrame,
    rebuild: Collection[str] = (),
    loads_per_step: int = LOADS_PER_STEP,
) -> DataFrame:
    """Write the partitions of pending loads in batches, oldest first, and return the full table."""
    scores = pivot_source_scores(history, STORE, SITE, per=("load_id",))
    finished = set(table.finished()) - set(rebuild)
    load_ids = {
        load_id for (load_id,) in history.select("load_id").distinct().collect()
    }
    pending = sorted(load_ids - finished)
    for start in range(0, len(pending), loads_per_step):
        batch = pending[start : start + loads_per_step]
        table.replace_partitions(scores.where(F.col("load_id").isin(batch)))
        table.mark_finished(batch)
    return table.read(schema=scores.schema)


def popularity_history_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the archive of deduplicated readings, partitioned by day.

    The archive is published only if it accounts for every row of the history.
    """
    history = read_table(spark, data_dir, "popularity_history")
    path = f"{output_folder(spark, output_dir)}/history/popularity_archive"
    table = StoredTable(spark, path, Partitioning("day", "calculated_on", gather=True))
    return table.replace(
        compact_readings(history),
        check=lambda archive: validate_archive_row_count(archive, history),
    )


def compact_readings(history: DataFrame) -> DataFrame:
    """Deduplicate readings, adding each one's date, first and last load, and occurrence count."""
    # Min/max on strings would sort all readings twice; numeric load ids allow hash aggregation.
    load_numbers = broadcast_if_small(materialize(number_loads(history), "loads"))
    return (
        history.join(load_numbers, "load_id")
        .groupBy(*_READING_COLUMNS)
        .agg(
            F.min("load_number").alias("first"),
            F.max("load_number").alias("last"),
            F.count("*").alias("copies"),
        )
        .join(load_numbers.toDF("first_load_id", "first"), "first")
        .join(load_numbers.toDF("last_load_id", "last"), "last")
        .withColumn("calculated_on", utc_date("calculated_at"))
        .select(
            *_READING_COLUMNS,
            "calculated_on",
            "first_load_id",
            "last_load_id",
            "copies",
        )
    )


def validate_archive_row_count(archive: DataFrame, history: DataFrame) -> None:
    """Raise ValueError unless the archive's `copies` sum to the history's row count."""
    archived = archive.agg(F.sum("copies")).first()[0] or 0
    expected = history.count()
    if archived != expected:
        raise ValueError(
            f"the archive accounts for {archived} rows, the history has {expected}"
        )
