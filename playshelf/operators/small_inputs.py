"""Parallelize expensive work across all cores when the input is a single small file."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from playshelf.sources.folder import Folder

# Spark reads each Parquet row group in a single task, and a row group can be this large.
ROW_GROUP_BYTES = 128 * 1024**2

LEAST_TASK_BYTES = 512 * 1024


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a single-file input that fits in one row group; leave larger inputs unchanged."""
    spark, files = df.sparkSession, df.inputFiles()
    if (
        len(files) != 1
        or (size := Folder(spark, unquote(files[0])).size()) > ROW_GROUP_BYTES
    ):
        return df
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size // LEAST_TASK_BYTES
    )
    return df.repartition(num_partitions) if num_partitions > 2 else df
