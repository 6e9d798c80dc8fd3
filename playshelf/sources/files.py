"""Readers for raw file inputs: saved API responses and object store listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.sources.folder import Folder


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read responses saved as `<load id>/<resource>/<offset>.json` into the api_pages schema.

    Each (load, resource) pair is one crawl. Page and crawl ids are hashes of the path components.
    """
    path_parts = F.split(F.substring_index("path", "/", -3), "/")
    load_id = path_parts[0]
    resource = path_parts[1]
    file_name = path_parts[2]
    offset = F.regexp_extract(file_name, r"\A([0-9]+)\.json\z", 1)
    pages_df = _files(spark, path).select(
        F.xxhash64(path_parts).alias("page_id"),
        F.xxhash64(load_id, resource).alias("crawl_id"),
        resource.alias("resource"),
        offset.try_cast("bigint").alias("page_offset"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
        load_id.alias("load_id"),
    )
    return pages_df.where("page_offset IS NOT NULL")


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List non-empty files under `root` in the landed_files schema, without opening them."""
    prefix = Folder(spark, root).full_path().rstrip("/") + "/"
    return _files(spark, root).select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("object_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
