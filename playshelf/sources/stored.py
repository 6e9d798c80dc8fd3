"""Parquet tables with atomic commits, so readers never see a partial write.

Spark's built-in overwrite clears the folder first, so a job that fails midway leaves no table, and
a merge cannot read the table it replaces. Here each write goes to a new folder, and a small commit
file then lists the folders that make up the table:

    <table>/write-<id>/[<label>=<value>/]part-*.parquet
    <table>/_commits/<number>.json

Nothing is deleted; `unused_folders` lists what a retention job can remove. Each table supports
a single writer.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playshelf.sources.folder import Folder
from playshelf.sources.partitioned import PartitionedTable, Partitioning, read_folders


@dataclass(frozen=True)
class _Commit:
    """A table snapshot. `folders` maps each data folder to its partition value."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    folders: dict[str, str] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)

    def folders_of(self, partitions: Iterable | None) -> list[str]:
        selected = (
            set(self.folders.values())
            if partitions is None
            else _stringify_partitions(partitions)
        )
        return [name for name, value in self.folders.items() if value in selected]


class StoredTable:
    """A Parquet table at `path`. Each write can commit `properties` atomically with its data."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = path
        self._partitioning = partitioning
        self._commits = Folder(spark, f"{path}/_commits")

    def exists(self) -> bool:
        return self._latest().number > 0

    def properties(self) -> dict:
        return self._latest().properties

    def version(self) -> list[str]:
        """Return the write IDs in the current snapshot. These are unique across tables."""
        return sorted({name.split("/")[0] for name in self._latest().folders})

    def partitions(self) -> list[str]:
        """Return the values of non-empty partitions as sorted strings, with "" for null."""
        return sorted(set(self._latest().folders.values()))

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """Return the current snapshot's plain Parquet folders, optionally filtered by partition."""
        return [f"{self.path}/{name}" for name in self._latest().folders_of(partitions)]

    def unused_folders(self) -> list[str]:
        """Return folders from superseded or uncommitted writes, which contain no current rows."""
        active_writes = set(self.version())
        names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{n}"
            for n in names
            if n.startswith("write-") and n not in active_writes
        ]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, or only its `partitions`. Later writes do not affect it."""
        commit = self._latest()
        if not commit.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._read_folders(commit.schema, commit.folders_of(partitions))

    def replace(
        self,
        df: DataFrame,
        properties: Mapping | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table's data and schema, and return the new contents.

        `check` validates the written data before the commit; if it raises, the table is unchanged.
        """
        base_commit = self._latest()
        schema = self._stored_schema(df)
        folders = self._write_folders(df)
        written_df = self._read_folders(schema, folders)
        if check:
            check(written_df)
        self._commit(base_commit, schema, folders, properties)
        return written_df

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable = (),
        properties: Mapping | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, and clear any others listed in `partitions`."""
        base_commit = self._latest()
        schema = _merge_schemas(base_commit.schema, self._stored_schema(df))
        folders = self._write_folders(df)
        replaced = _stringify_partitions(partitions) | set(folders.values())
        retained = {
            name: value
            for name, value in base_commit.folders.items()
            if value not in replaced
        }
        self._commit(base_commit, schema, retained | folders, properties)

    def append(self, df: DataFrame, properties: Mapping | None = None) -> None:
        """Append without rewriting data. Columns match by name; new ones are null in old rows."""
        base_commit = self._latest()
        schema = _merge_schemas(base_commit.schema, self._stored_schema(df))
        self._commit(
            base_commit,
            schema,
            base_commit.folders | self._write_folders(df),
            properties,
        )

    def set_properties(self, properties: Mapping) -> None:
        """Update table properties without writing data."""
        base_commit = self._latest()
        if {**base_commit.properties, **properties} != base_commit.properties:
            self._commit(
                base_commit, base_commit.schema, base_commit.folders, properties
            )

    def _stored_schema(self, df: DataFrame) -> StructType:
        partition_column = self._partitioning.label if self._partitioning else None
        return StructType(
            [column for column in df.schema if column.name != partition_column]
        )

    def _read_folders(self, schema: StructType, names: Iterable[str]) -> DataFrame:
        return read_folders(
            self.spark, [f"{self.path}/{name}" for name in names], schema
        )

    def _write_folders(self, df: DataFrame) -> dict[str, str]:
        """Write `df` to a new path and return a mapping of data folders to partition values."""
        write_id = f"write-{uuid.uuid4().hex}"
        if not self._partitioning:
            df.write.parquet(f"{self.path}/{write_id}")
            return {write_id: ""}
        target = PartitionedTable(
            self.spark, f"{self.path}/{write_id}", self._partitioning
        )
        target.create(df)
        return {
            f"{write_id}/{name}": value for value, name in target.folder_names().items()
        }

    def _latest(self) -> _Commit:
        # Commit numbers have no gaps, so exponential search avoids listing a stream's many commits.
        number, step = 0, 1
        while step:
            if self._commits.has(_commit_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if not number:
            return _Commit()
        metadata = json.loads(self._commits.read_text(_commit_name(number)))
        return _Commit(**metadata | {"schema": StructType.fromJson(metadata["schema"])})

    def _commit(
        self,
        base_commit: _Commit,
        schema: StructType,
        folders: dict,
        properties: Mapping | None,
    ) -> None:
        number = base_commit.number + 1
        metadata = {
            "number": number,
            "schema": schema.jsonValue(),
            "folders": folders,
            "properties": {**base_commit.properties, **(properties or {})},
        }
        self._commits.create_text(_commit_name(number), json.dumps(metadata))


def _commit_name(number: int) -> str:
    return f"{number:010d}.json"


def _stringify_partitions(partitions: Iterable) -> set[str]:
    return {"" if value is None else str(value) for value in partitions}


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    types = {column.name: column.dataType.simpleString() for column in existing}
    for column in incoming:
        if (
            column.name in types
            and types[column.name] != column.dataType.simpleString()
        ):
            raise TypeError(f"column {column.name} is stored as {types[column.name]}")
    return StructType(
        [*existing, *(column for column in incoming if column.name not in types)]
    )
