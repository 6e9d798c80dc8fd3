"""Publish the nightly models under stable paths and catalog names."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.plans.warehouse.dictionary import default_database, register_warehouse
from playshelf.plans.warehouse.models import (
    MODELS,
    build_models,
    previous_sources,
    profile_model,
    read_sources,
)
from playshelf.sources.scratch import materialize, output_folder

SOURCE_READERS = {"previous": previous_sources, "newest": read_sources}


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    nights: Sequence[str] = tuple(SOURCE_READERS),
) -> DataFrame:
    """Publish each night's models to the same directories and profile the published output.

    In `nights`, 'previous' uses the latest load in the history tables and 'newest' uses the landed
    tables; a nightly schedule needs only the latter. `database` defaults to `playshelf`, or to a
    separate database for a trial run without `output_dir`.
    """
    if not nights or not set(nights) <= set(SOURCE_READERS):
        raise ValueError(
            f"nights must be some of {tuple(SOURCE_READERS)}, not {nights!r}"
        )
    root = output_folder(spark, output_dir)
    database = database or default_database(output_dir)
    reports = []
    for night in nights:
        publish_models(SOURCE_READERS[night](spark, data_dir), root, database)
        profile_df = profile_published_models(spark, root).select(
            F.lit(night).alias("night"), "*"
        )
        # Materialize the profile before the next iteration overwrites the published directories.
        reports.append(materialize(profile_df, night))
    return reduce(DataFrame.union, reports)


def publish_models(sources: Mapping[str, DataFrame], root: str, database: str) -> None:
    """Build and publish one night's models, and register them in the catalog with descriptions.

    A failed model and its downstream models keep their previously published versions.
    """
    build_models(sources, root)
    register_warehouse(sources["games"].sparkSession, root, database)


def profile_published_models(spark: SparkSession, root: str) -> DataFrame:
    """Profile each model by reading its published directory as plain Parquet."""
    profiles = []
    for model in MODELS:
        df = spark.read.parquet(model.folder(root))
        last_loaded = (
            "max(load_timestamp)" if "load_timestamp" in df.columns else "NULL"
        )
        profiles.append(
            profile_model(model, df, f"{last_loaded}::timestamp_ntz AS last_loaded")
        )
    return reduce(DataFrame.union, profiles)
