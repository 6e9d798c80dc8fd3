"""Build an inventory of loads from the landing store's file listing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.operators.latest import get_latest_per_key
from playshelf.sources.inputs import read_table

# Data files are named landing/<folder>/<load id>.<file id>.parquet.
_FOLDER_PATTERN = r"\Alanding/([^/]+)/"
_LOAD_ID_PATTERN = r"([0-9]+\.[0-9]+)"
_DATA_FILE_PATTERN = rf"{_FOLDER_PATTERN}{_LOAD_ID_PATTERN}\.[^/]+\.parquet\z"


def landing_load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each folder's loads, and the bytes missed by reading only a load's latest file."""
    return inventory_loads(read_table(spark, data_dir, "landed_files"))


def inventory_loads(listing: DataFrame) -> DataFrame:
    """Return file count, size and modification times per folder and load; load_rank 1 is latest."""
    files = listing.where(F.col("object_path").rlike(_DATA_FILE_PATTERN))
    loads = files.groupBy(
        landing_folder(),
        F.regexp_extract("object_path", _DATA_FILE_PATTERN, 2).alias("load_id"),
    ).agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.min("modified_at").alias("first_modified"),
        F.max(F.struct("modified_at", "object_path", "size_bytes")).alias("newest"),
    )
    latest_first = Window.partitionBy("folder").orderBy(F.desc("load_id"))
    return loads.withColumns(
        {
            "last_modified": F.col("newest.modified_at"),
            "newest_path": F.col("newest.object_path"),
            "bytes_outside_newest": F.col("total_bytes") - F.col("newest.size_bytes"),
            "load_rank": F.row_number().over(latest_first),
        }
    ).drop("newest")


def get_latest_objects(listing: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Return folder, object_path and load_id of the last modified object in each of `folders`.

    Empty folders are omitted. The load id is null if the object's name does not start with one.
    """
    objects = listing.select(landing_folder(), "modified_at", "object_path")
    filtered = objects.where(F.col("folder").isin(*folders))
    load_id = F.regexp_substr(
        F.substring_index("object_path", "/", -1), F.lit(rf"\A{_LOAD_ID_PATTERN}")
    )
    latest = get_latest_per_key(filtered, ["folder"], ["modified_at", "object_path"])
    return latest.select("folder", "object_path", load_id.alias("load_id"))


def landing_folder() -> Column:
    """Extract the folder under landing/ from `object_path`; an empty string if there is none."""
    return F.regexp_extract("object_path", _FOLDER_PATTERN, 1).alias("folder")
