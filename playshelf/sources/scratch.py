"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playshelf.session import is_local
from playshelf.sources.folder import Folder
from playshelf.sources.partitioned import PartitionedTable, Partitioning

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the result only if it is small, and can otherwise
    split skewed keys on the other side of the join.
    """
    spark = rows.sparkSession
    path = _scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class MaterializedPartitions:
    """Like `materialize`, but partitioned by the low-cardinality SQL expression `partition_expr`.

    This lets a loop check which partitions still have rows without running another Spark job.
    """

    def __init__(self, rows: DataFrame, label: str, partition_expr: str):
        path = _scratch_path(rows.sparkSession, label)
        self._table = PartitionedTable(
            rows.sparkSession, path, Partitioning("part", partition_expr)
        )
        self._table.create(rows)
        self._names = self._table.partitions()
        self._schema = rows.schema

    def has(self, name: str) -> bool:
        return name in self._names

    def read(self, *names: str) -> DataFrame:
        return self._table.read(names, self._schema)

    def read_all(self) -> DataFrame:
        return self.read(*self._names)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside the block on exit.

    A job's result may read from scratch tables, so it must be consumed inside the block.
    """
    with Folder(spark, _application_folder(spark)).temporary_child() as folder:
        token = _active_scope.set(folder)
        try:
            yield
        finally:
            _active_scope.reset(token)


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output path: `output_dir` if given, else a new path in the shared folder."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{_application_folder(spark)}/output-{uuid.uuid4().hex}"


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is in this application's scratch folder, which has no other readers."""
    return path.startswith(f"{_application_folder(spark)}/")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(context.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_folder().name


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="playshelf-", ignore_cleanup_errors=True)


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/playshelf-{spark.sparkContext.applicationId}"


def _scratch_path(spark: SparkSession, label: str) -> str:
    return f"{_active_scope.get() or _application_folder(spark)}/{label}-{uuid.uuid4().hex}"
