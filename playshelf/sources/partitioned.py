"""Hive-style partitioned tables that any Parquet reader can open."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playshelf.sources.constants import empty_dataframe
from playshelf.sources.folder import Folder

# Spark's directory name for rows whose partition value is null or empty.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SUCCESS_MARKER = "_SUCCESS"
_EMPTY_MARKER = "_EMPTY"


class Partitioning(NamedTuple):
    """Partition spec for `<label>=<value>` directories. `label` is not stored in the data files.

    `value` is a column or SQL expression; if omitted, the input must have a column named `label`.
    `gather` rebalances by the partition column before writing, so each partition gets few files
    while large ones are still split across tasks. This costs a shuffle.
    """

    label: str
    value: Column | str | None = None
    gather: bool = False


# Keep load_id in the data files, because partition type inference would read it as a number.
BY_LOAD = Partitioning("load", "load_id")


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None
) -> DataFrame:
    """Read Parquet directories as one DataFrame, merging the file schemas if `schema` is None."""
    if schema is None:
        return spark.read.option("mergeSchema", True).parquet(*paths)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


class PartitionedTable:
    """A table whose partitions, such as individual loads, can each be rebuilt from the input."""

    def __init__(self, spark: SparkSession, path: str, partitioning: Partitioning):
        self.spark = spark
        self.path = path
        self._partitioning = partitioning

    def folder_names(self) -> dict[str, str]:
        """Map partition values to directory names. Null is represented by an empty string."""
        prefix = f"{self._partitioning.label}="
        names = [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith(prefix)
        ]
        values = [unquote(name.removeprefix(prefix)) for name in names]
        return {
            "" if value == _DEFAULT_PARTITION else value: name
            for value, name in zip(values, names)
        }

    def partitions(self) -> list[str]:
        """Return the existing partition values as sorted strings."""
        return sorted(self.folder_names())

    def filled(self) -> list[str]:
        """Return the non-empty partitions, i.e. those without an `_EMPTY` marker."""
        empty_partitions = set(self._marked(_EMPTY_MARKER))
        return [value for value in self.partitions() if value not in empty_partitions]

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the paths of the given partitions (default: all), sorted by partition value."""
        names = self.folder_names()
        selected = (
            names.keys() if partitions is None else names.keys() & set(partitions)
        )
        return [f"{self.path}/{names[value]}" for value in sorted(selected)]

    def read(
        self, partitions: Iterable[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all), merging file schemas if `schema` is None."""
        return read_folders(self.spark, self.folders(partitions), schema)

    def create(self, df: DataFrame) -> None:
        """Create the table from `df`. The table must not already exist."""
        self._writer(df).parquet(self.path)

    def replace_partitions(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any others in `partitions`."""
        old_files = {
            path: Folder(self.spark, path).names() for path in self.folders(partitions)
        }
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        for path, file_names in old_files.items():
            folder = Folder(self.spark, path)
            if _EMPTY_MARKER not in file_names and folder.names() == file_names:
                empty_dataframe(self.spark, df.schema).write.mode("overwrite").parquet(
                    path
                )
                folder.create_text(_EMPTY_MARKER, "")

    def mark_finished(self, partitions: Iterable[str] | None = None) -> None:
        """Mark the given partitions (default: all) complete. Overwriting one clears its marker."""
        for path in self.folders(partitions):
            folder = Folder(self.spark, path)
            if not folder.has(_SUCCESS_MARKER):
                folder.create_text(_SUCCESS_MARKER, "")

    def finished(self) -> list[str]:
        """Return the partitions with a `_SUCCESS` marker.

        On an object store, an interrupted job can leave any other partition partially written.
        """
        return self._marked(_SUCCESS_MARKER)

    def _marked(self, marker: str) -> list[str]:
        table_dir = Folder(self.spark, self.path)
        names = self.folder_names()
        return [
            value
            for value in sorted(names)
            if table_dir.has(f"{names[value]}/{marker}")
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partition_col, value, rebalance = self._partitioning
        if value is not None:
            if partition_col in df.columns:
                raise ValueError(
                    f"the folder label {partition_col!r} is also a column of {self.path}"
                )
            df = df.withColumn(
                partition_col, F.expr(value) if isinstance(value, str) else value
            )
        return (
            df.hint("rebalance", partition_col) if rebalance else df
        ).write.partitionBy(partition_col)
