"""Data quality checks declared by the models: not-null columns and unique keys."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.plans.warehouse.models import Model, get_current_models
from playshelf.sources.scratch import output_folder
from playshelf.sources.stored import StoredTable


def model_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the not-null and uniqueness checks on the three models and write the results."""
    models = get_current_models(spark, data_dir)
    return write_check_results(models, output_folder(spark, output_dir))


def model_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games that fail each check so their records can be corrected."""
    models = get_current_models(spark, data_dir)
    return reduce(
        DataFrame.union, [find_failing_games(model, df) for model, df in models.items()]
    )


def write_check_results(models: Mapping[Model, DataFrame], root: str) -> DataFrame:
    """Overwrite the check results table. Failed checks are recorded as rows and do not raise."""
    results = reduce(
        DataFrame.union, [check_model(model, df) for model, df in models.items()]
    )
    return check_results_table(results.sparkSession, root).replace(results)


def check_results_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, f"{root}/reports/model_checks")


def check_model(model: Model, df: DataFrame) -> DataFrame:
    """Run a model's checks in a single pass and return one row per check.

    `failures` counts null rows for 'not_null' and distinct duplicated non-null keys for 'unique'.
    """
    results = [
        check.labelled(F.coalesce(F.sum(check.failures), F.lit(0)).alias("failures"))
        for check in _build_checks(model)
    ]
    return (
        _count_rows_and_nulls(model, df)
        .agg(F.array(*results).alias("results"))
        .select(F.lit(model.name).alias("model"), F.inline("results"))
        .withColumn("passed", F.col("failures") == 0)
    )


def find_failing_games(model: Model, df: DataFrame) -> DataFrame:
    """Return one row per check and failing game, with the number of affected model rows."""
    results = [
        check.labelled(check.rows.alias("failing_rows"))
        for check in _build_checks(model)
    ]
    id_columns = [F.lit(model.name).alias("model"), F.col(model.key).alias("game_id")]
    return (
        _count_rows_and_nulls(model, df)
        .select(*id_columns, F.inline(F.array(*results)))
        .where("failing_rows > 0")
    )


class _Check(NamedTuple):
    """A check with its failing row count and failure count per row of `_count_rows_and_nulls`."""

    column: str
    name: str
    rows: Column
    failures: Column

    def labelled(self, value: Column) -> Column:
        return F.struct(
            F.lit(self.column).alias("column_name"),
            F.lit(self.name).alias("check_name"),
            value,
        )


def _build_checks(model: Model) -> list[_Check]:
    null_counts = {name: F.col(f"null_{name}") for name in model.filled_columns}
    is_duplicate = (F.col(model.key).isNotNull() & (F.col("copies") > 1)).cast("int")
    return [
        *[
            _Check(name, "not_null", count, count)
            for name, count in null_counts.items()
        ],
        _Check(model.key, "unique", is_duplicate * F.col("copies"), is_duplicate),
    ]


def _count_rows_and_nulls(model: Model, df: DataFrame) -> DataFrame:
    """Return the row count and each required column's null count, grouped by key."""
    null_counts = [
        F.count_if(F.isnull(name)).alias(f"null_{name}")
        for name in model.filled_columns
    ]
    return df.groupBy(model.key).agg(F.count("*").alias("copies"), *null_counts)
