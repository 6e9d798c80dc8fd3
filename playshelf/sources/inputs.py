"""Read input tables from a data directory.

A table is a Parquet file or directory named `<table>.parquet`. The nightly run's output directory
is also a valid data directory: there, a resource's table resolves to its latest landed load, and
its history table to all earlier loads.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from playshelf.schemas import HISTORIES, TABLES
from playshelf.sources.folder import Folder
from playshelf.sources.partitioned import BY_LOAD, PartitionedTable, read_folders
from playshelf.sources.stored import StoredTable

# Process a backlog in micro-batches so that an interruption loses little work. Batch size scales
# with the cluster because each batch also has to read the part of a stored table that it updates.
BATCH_BYTES_PER_CORE = 1024**3

# By default, Spark ignores files over a week older than the latest one, such as restored files.
_UNLIMITED_FILE_AGE = f"{2**62}ms"

# Identifies the current version of a row's source file. Filtering on it prunes files without
# opening them.
FILE_FINGERPRINT = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"

_RESOURCE_BY_HISTORY = {history: resource for resource, history in HISTORIES.items()}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_folders(
        spark, _resolve_table_paths(spark, data_dir, name), TABLES[name]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the merged schema of its files, including undeclared columns."""
    paths = _resolve_table_paths(spark, data_dir, name)
    return read_folders(spark, paths, None if paths else TABLES[name])


def get_file_fingerprints(spark: SparkSession, data_dir: str, name: str) -> set[int]:
    """Return the `FILE_FINGERPRINT` of each file in a table, without opening the files."""
    paths = _resolve_table_paths(spark, data_dir, name)
    if not paths:
        return set()
    files_df = spark.read.format("binaryFile").load(paths)
    return {
        fingerprint
        for (fingerprint,) in files_df.selectExpr(FILE_FINGERPRINT).collect()
    }


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream. A stream of landed loads includes the latest load."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    if name in _RESOURCE_BY_HISTORY and not Folder(spark, data_dir).has(
        f"{name}.parquet"
    ):
        landing = landing_table(spark, data_dir, _RESOURCE_BY_HISTORY[name])
        if landing.partitions():
            return reader.parquet(f"{landing.path}/{BY_LOAD.label}=*")
    (path,) = _resolve_table_paths(spark, data_dir, name)
    parent_dir, _, basename = path.rpartition("/")
    # The file source only accepts a single file as a glob pattern, so wrap the name in braces.
    return reader.parquet(f"{parent_dir}/{{{basename}}}")


def landing_table(spark: SparkSession, root: str, resource: str) -> PartitionedTable:
    """Return a resource's landing table, partitioned by load."""
    return PartitionedTable(spark, f"{root}/landing/{folder_name(resource)}", BY_LOAD)


def source_table(spark: SparkSession, root: str, resource: str) -> StoredTable:
    """Return a resource's warehouse source table, from which the models are built."""
    return StoredTable(spark, f"{root}/source/{resource}")


def folder_name(resource: str) -> str:
    """Return a safe directory name. Resource names come from the data, so hex-encode unsafe ones."""
    is_safe = re.fullmatch("[a-z][a-z0-9_]*", resource)
    return resource if is_safe else f"x-{resource.encode().hex()}"


def _resolve_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    if Folder(spark, data_dir).has(f"{name}.parquet"):
        return [f"{data_dir}/{name}.parquet"]
    landing = landing_table(spark, data_dir, _RESOURCE_BY_HISTORY.get(name, name))
    load_paths = landing.folders(landing.filled())
    if load_paths:
        return load_paths[:-1] if name in _RESOURCE_BY_HISTORY else load_paths[-1:]
    # A lookup with no landed records falls back to its initial source table.
    source_paths = source_table(spark, data_dir, name).folders()
    if not source_paths:
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return source_paths
