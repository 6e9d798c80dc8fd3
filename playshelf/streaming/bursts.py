"""Sessionize file arrivals in the landing store into bursts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.plans.landing.inventory import landing_folder
from playshelf.sources.inputs import stream_table
from playshelf.sources.scratch import output_folder
from playshelf.sources.stored import StoredTable
from playshelf.streaming.batches import (
    batch_marker,
    process_available_batches,
    was_applied,
)

# A burst ends when its folder receives no objects for longer than this gap.
SESSION_GAP_MICROSECONDS = 15 * 60 * 1_000_000


def stream_landing_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group incoming files into bursts, so a load can start once its folder is idle."""
    root = f"{output_folder(spark, output_dir)}/streams/landing_bursts"
    bursts = StoredTable(spark, f"{root}/bursts")

    def process_batch(listing: DataFrame, batch_id: int) -> None:
        if not was_applied(bursts, batch_id):
            intervals = aggregate_activity_intervals(listing)
            all_intervals = (
                intervals.unionByName(bursts.read()) if bursts.exists() else intervals
            )
            bursts.replace(merge_intervals(all_intervals), batch_marker(batch_id))

    stream = stream_table(spark, data_dir, "landed_files", files_per_batch)
    return process_available_batches(stream, root, process_batch, bursts)


def aggregate_activity_intervals(listing: DataFrame) -> DataFrame:
    """Aggregate objects by folder and time bucket.

    Each bucket is one session gap wide, so all its objects belong to the same burst.
    """
    time_bucket = F.floor(
        F.unix_micros("modified_at") / SESSION_GAP_MICROSECONDS
    ).alias("slot")
    objects = listing.select(
        landing_folder(),
        time_bucket,
        F.col("modified_at").alias("first_modified"),
        F.col("modified_at").alias("last_modified"),
        F.lit(1).alias("files"),
        F.col("size_bytes").alias("total_bytes"),
    )
    return _combine_intervals(objects.where("folder != ''"), "slot")


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each folder's intervals that overlap or are at most one session gap apart.

    The window holds at most a few rows per time bucket, however many files a folder receives.
    """
    window = Window.partitionBy("folder").orderBy("first_modified", "last_modified")
    previous_max_end = F.max("last_modified").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.unix_micros("first_modified") - F.unix_micros(previous_max_end)
    sessionized = intervals.withColumn(
        "starts", gap > SESSION_GAP_MICROSECONDS
    ).withColumn("burst", F.count_if("starts").over(window))
    return _combine_intervals(sessionized, "burst")


def _combine_intervals(intervals: DataFrame, key: str) -> DataFrame:
    combined = intervals.groupBy("folder", key).agg(
        F.min("first_modified").alias("first_modified"),
        F.max("last_modified").alias("last_modified"),
        F.sum("files").alias("files"),
        F.sum("total_bytes").alias("total_bytes"),
    )
    return combined.drop(key)
