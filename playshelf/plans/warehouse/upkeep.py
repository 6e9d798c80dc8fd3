"""Maintenance jobs for stored tables. Here `data_dir` is the table's own directory."""

from pyspark.sql import DataFrame, SparkSession

from playshelf.sources.constants import constant_rows
from playshelf.sources.folder import Folder
from playshelf.sources.keyed import KeyedTable
from playshelf.sources.stored import StoredTable


def stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current rows of a stored table for display or export."""
    table = StoredTable(spark, data_dir)
    keys = table.properties().get("keys")
    return (KeyedTable(spark, data_dir, keys) if keys else table).read()


def unused_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the directories and sizes of a stored table's superseded versions.

    They are safe to delete once no job is reading or writing the table.
    """
    paths = StoredTable(spark, data_dir).unused_folders()
    sizes = [(path, Folder(spark, path).size()) for path in paths]
    return constant_rows(spark, sizes, folder="string", size_bytes="bigint")
