"""Streaming ingestion of fetched API pages into landing tables."""

from collections import defaultdict
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.concurrency import run_concurrently
from playshelf.operators.lookups import broadcast_if_few_rows
from playshelf.plans.landing.pages import OFFSET_KEY, describe_pages, set_aside
from playshelf.plans.landing.records import parse_records
from playshelf.sources.inputs import folder_name, stream_table
from playshelf.sources.keyed import KeyedTable
from playshelf.sources.partitioned import Partitioning
from playshelf.sources.scratch import materialize, output_folder
from playshelf.sources.stored import StoredTable
from playshelf.streaming.batches import (
    batch_marker,
    process_available_batches,
    was_applied,
)

# Number of same-tier folders compacted into one, which keeps the folder count logarithmic.
FOLDERS_PER_MERGE = 16

_KEPT_PAGE_COLUMNS = (
    "page_id",
    "resource",
    "load_id",
    "records",
    "min_id",
    "max_id",
    "batch_id",
)


def stream_page_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest incoming pages, keeping and returning the first valid response for each offset."""
    lander = PageLander(
        spark, f"{output_folder(spark, output_dir)}/streams/page_landing"
    )
    stream = stream_table(spark, data_dir, "api_pages", files_per_batch)
    return process_available_batches(
        stream, lander.root, lander.land, lander.kept
    ).drop("batch_id")


class PageLander:
    """Maintains the tables of accepted pages, their records by resource, and quarantined pages.

    Records are partitioned by ingestion batch, and older batches are compacted into progressively
    larger partitions. When an earlier response arrives late, only the partition containing the
    superseded records is rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.kept = KeyedTable(spark, f"{root}/kept_pages", OFFSET_KEY)
        self.set_aside = self._by_batch("set_aside")

    def records(self, resource: str) -> StoredTable:
        return self._by_batch(f"landing/{folder_name(resource)}")

    def land(self, pages: DataFrame, batch_id: int) -> None:
        """Apply a batch. Accepted pages are committed last, so a retry selects the same pages."""
        if was_applied(self.kept.table, batch_id):
            return
        batch_id_col = F.lit(batch_id).cast("bigint")
        annotated_pages = describe_pages(pages).withColumn("batch_id", batch_id_col)
        upserts = materialize(self._winners(annotated_pages), "winners")
        valid_pages = annotated_pages.where("fault IS NULL")
        upsert_lookup = broadcast_if_few_rows(upserts)
        writes = [
            partial(self._land_records, valid_pages, upsert_lookup, batch_id, *rewrite)
            for rewrite in _batches_to_rewrite(upserts).items()
        ]
        quarantined = set_aside(annotated_pages).withColumn("batch_id", batch_id_col)
        if self.set_aside.exists():
            already_quarantined = self.set_aside.read().where(
                F.col("batch_id") < batch_id
            )
            quarantined = quarantined.join(
                broadcast_if_few_rows(already_quarantined), "page_id", "left_anti"
            )
        run_concurrently(
            self.spark,
            [*writes, partial(_write_batch, self.set_aside, quarantined, batch_id)],
        )
        if self.kept.exists():
            self.kept.replace_keys(upserts, upserts.drop("old"), batch_marker(batch_id))
        else:
            self.kept.create(upserts.drop("old"), batch_marker(batch_id))

    def _winners(self, annotated_pages: DataFrame) -> DataFrame:
        """Return each offset's new earliest response, with any page it supersedes in `old`."""
        incoming = _first_page_per_offset(
            annotated_pages.where("element_count IS NOT NULL")
        )
        stored = (
            self.kept.read_keys(annotated_pages)
            if self.kept.exists()
            else incoming.limit(0)
        )
        stored_by_offset = stored.select(
            *OFFSET_KEY, F.struct(*_KEPT_PAGE_COLUMNS).alias("old")
        )
        candidates = incoming.join(stored_by_offset, OFFSET_KEY, "left")
        return candidates.where("old IS NULL OR page_id < old.page_id")

    def _land_records(
        self,
        pages: DataFrame,
        upserts: DataFrame,
        batch_id: int,
        resource: str,
        losing: set[int],
    ) -> None:
        accepted_pages = pages.join(
            upserts.where(F.col("resource") == resource), "page_id", "left_semi"
        )
        records = parse_records(accepted_pages, resource, "page_id", "batch_id")
        superseded_ids = upserts.where(F.col("old.resource") == resource).select(
            "old.page_id"
        )
        _write_batch(self.records(resource), records, batch_id, losing, superseded_ids)

    def _by_batch(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", Partitioning("batch"))


def _write_batch(
    table: StoredTable,
    rows: DataFrame,
    batch_id: int,
    losing: Iterable[int] = (),
    displaced: DataFrame | None = None,
) -> None:
    """Write a batch, delete `displaced` pages from `losing` batches, and compact old partitions."""
    compaction_groups = defaultdict(list)
    for partition in map(int, table.partitions()):
        compaction_groups[_get_folder_start_batch(partition, batch_id)].append(
            partition
        )
    to_rewrite = {_get_folder_start_batch(batch, batch_id) for batch in losing}
    to_rewrite |= {
        start_batch
        for start_batch, partitions in compaction_groups.items()
        if len(partitions) > 1
    }
    rows = rows.withColumn("batch", F.lit(batch_id))
    replaced = []
    for start_batch in to_rewrite:
        retained = table.read(compaction_groups[start_batch]).withColumn(
            "batch", F.lit(start_batch)
        )
        if displaced is not None:
            retained = retained.join(displaced, "page_id", "left_anti")
        rows = rows.unionByName(retained)
        replaced = replaced + compaction_groups[start_batch]
    table.replace_partitions(rows, replaced)


def _get_folder_start_batch(batch_id: int, current_batch_id: int) -> int:
    """Return the first batch ID of the largest completed block containing `batch_id`.

    Block sizes are powers of FOLDERS_PER_MERGE. A block is complete once `current_batch_id` is
    past its end.
    """
    span = 1
    while batch_id // (span * FOLDERS_PER_MERGE) < current_batch_id // (
        span * FOLDERS_PER_MERGE
    ):
        span *= FOLDERS_PER_MERGE
    return batch_id - batch_id % span


def _batches_to_rewrite(upserts: DataFrame) -> dict[str, set[int]]:
    """Map each changed resource to the IDs of earlier batches that contain superseded records."""
    rewrites = {}
    affected = upserts.select("resource", "old.resource", "old.batch_id").distinct()
    for resource, old_resource, old_batch in affected.collect():
        rewrites.setdefault(resource, set())
        if old_resource is not None:
            rewrites.setdefault(old_resource, set()).add(old_batch)
    return rewrites


def _first_page_per_offset(pages: DataFrame) -> DataFrame:
    first_page = F.min_by(F.struct(*_KEPT_PAGE_COLUMNS), "page_id").alias("first")
    return pages.groupBy(*OFFSET_KEY).agg(first_page).select(*OFFSET_KEY, "first.*")
