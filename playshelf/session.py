"""Create a SparkSession tuned for these jobs. The jobs also run in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # AQE uses runtime sizes to choose a broadcast or shuffled hash join only when one side is small
    # enough, and otherwise splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # An API response can be several hundred KB, too large for the default batch of 4096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The nightly run alone generates several times the default cache limit of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site per column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local mode handles small tables: use enough partitions to occupy all cores, and small memory pages.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, spark-submit determines it."""
    config = (
        SETTINGS | (LOCAL_SETTINGS if is_local(master) else {}) | dict(settings or {})
    )
    builder = SparkSession.builder.appName("playshelf").config(map=config)
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(master: str | None) -> bool:
    """Return whether `master` selects single-process local mode."""
    return (master or "").partition("[")[0] == "local"
