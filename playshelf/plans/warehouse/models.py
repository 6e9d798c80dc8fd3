"""Build the three warehouse models and write them with their table and column descriptions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.concurrency import run_concurrently
from playshelf.metrics import SITE, STORE
from playshelf.plans.games import get_latest_load
from playshelf.plans.warehouse.dashboard import assemble_dashboard
from playshelf.plans.warehouse.descriptions import (
    DASHBOARD_COLUMNS,
    SITE_COLUMNS,
    STORE_COLUMNS,
)
from playshelf.plans.warehouse.popularity import pivot_source_scores
from playshelf.plans.warehouse.source_tables import prepare_source_rows
from playshelf.schemas import HISTORIES
from playshelf.sources.inputs import read_table
from playshelf.sources.published import publish_copy
from playshelf.sources.scratch import is_scratch, output_folder
from playshelf.sources.stored import StoredTable

MODEL_SOURCES = (
    "games",
    "popularity_primitives",
    "game_types",
    "game_statuses",
    "genres",
    "platforms",
)


@dataclass(frozen=True, eq=False)
class Model:
    """A model table. `key` should be unique; `key` and `required` columns should be non-null."""

    name: str
    description: str
    columns: Mapping[str, str]
    key: str
    required: tuple[str, ...] = ()

    @property
    def filled_columns(self) -> tuple[str, ...]:
        return (self.key, *self.required)

    def table(self, spark: SparkSession, root: str) -> StoredTable:
        return StoredTable(spark, f"{root}/versions/models/{self.name}")

    def replace(self, df: DataFrame, root: str) -> DataFrame:
        """Overwrite the table and its descriptions in one commit, and return the written rows.

        The table is then published, unless `root` is a private scratch directory.
        """
        commented_columns = [
            F.col(name).alias(name, metadata={"comment": comment})
            for name, comment in self.columns.items()
        ]
        spark = df.sparkSession
        properties = {"description": self.description}
        written_df = self.table(spark, root).replace(
            df.select(*commented_columns), properties
        )
        if not is_scratch(spark, root):
            self.publish(spark, root)
        return written_df

    def folder(self, root: str) -> str:
        """Return the directory where the model is published as plain Parquet."""
        return f"{root}/models/{self.name}"

    def publish(self, spark: SparkSession, root: str) -> None:
        """Sync the published directory with the table's current version."""
        publish_copy(self.table(spark, root), self.folder(root))


SITE_MODEL = Model(
    "site_popularity_model",
    "The catalogue site's four scores per game.",
    SITE_COLUMNS,
    "game_id",
)
STORE_MODEL = Model(
    "store_popularity_model",
    "The store's six scores per game.",
    STORE_COLUMNS,
    "game_id",
)
DASHBOARD_MODEL = Model(
    "games_dashboard",
    "One wide row per game, for the app and for reports.",
    DASHBOARD_COLUMNS,
    "id",
    required=("name",),
)
MODELS = (SITE_MODEL, STORE_MODEL, DASHBOARD_MODEL)


def site_popularity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the model containing the catalogue site's four scores per game."""
    scores_df = pivot_source_scores(
        read_table(spark, data_dir, "popularity_primitives"), SITE
    )
    return SITE_MODEL.replace(scores_df, output_folder(spark, output_dir))


def store_popularity_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the model containing the store's six scores per game."""
    scores_df = pivot_source_scores(
        read_table(spark, data_dir, "popularity_primitives"), STORE
    )
    return STORE_MODEL.replace(scores_df, output_folder(spark, output_dir))


def games_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dashboard: game details, labels, genre and platform names, and ten scores."""
    dashboard_df = define_dashboard(read_sources(spark, data_dir))
    return DASHBOARD_MODEL.replace(dashboard_df, output_folder(spark, output_dir))


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the three models in dependency order and return a profile of each."""
    models = build_models(
        read_sources(spark, data_dir), output_folder(spark, output_dir)
    )
    return reduce(
        DataFrame.union, [profile_model(model, df) for model, df in models.items()]
    )


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the landed tables the models depend on, converted to their source table schemas."""
    return {
        name: prepare_source_rows(name, read_table(spark, data_dir, name))
        for name in MODEL_SOURCES
    }


def previous_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Like `read_sources`, but use the latest historical load for tables that have a history."""
    return read_sources(spark, data_dir) | {
        name: prepare_source_rows(
            name, get_latest_load(read_table(spark, data_dir, history))
        )
        for name, history in HISTORIES.items()
    }


def define_dashboard(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build the dashboard directly from the source tables, pivoting all ten scores in one pass."""
    return assemble_dashboard(
        sources, pivot_source_scores(sources["popularity_primitives"], SITE, STORE)
    )


def get_current_models(spark: SparkSession, data_dir: str) -> dict[Model, DataFrame]:
    """Read the stored models if they all exist; otherwise derive them from the sources."""
    tables = {model: model.table(spark, data_dir) for model in MODELS}
    if all(table.exists() for table in tables.values()):
        return {model: table.read() for model, table in tables.items()}
    sources = read_sources(spark, data_dir)
    return {
        SITE_MODEL: pivot_source_scores(sources["popularity_primitives"], SITE),
        STORE_MODEL: pivot_source_scores(sources["popularity_primitives"], STORE),
        DASHBOARD_MODEL: define_dashboard(sources),
    }


def build_models(sources: Mapping[str, DataFrame], root: str) -> dict[Model, DataFrame]:
    """Rebuild both popularity models, then build the dashboard from their written output.

    A failed model keeps its previous version. If one popularity model fails, the other is still
    built, but the dashboard is skipped.
    """
    popularity_df = sources["popularity_primitives"]
    site_df, store_df = run_concurrently(
        popularity_df.sparkSession,
        [
            lambda: SITE_MODEL.replace(pivot_source_scores(popularity_df, SITE), root),
            lambda: STORE_MODEL.replace(
                pivot_source_scores(popularity_df, STORE), root
            ),
        ],
    )
    dashboard_df = DASHBOARD_MODEL.replace(
        assemble_dashboard(sources, site_df, store_df), root
    )
    return dict(zip(MODELS, [site_df, store_df, dashboard_df]))


def profile_model(model: Model, df: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return one row with row, game, column and null counts, the score sum and `extra_aggs`."""
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in df.columns)
    score_expr = " + ".join(
        f"coalesce({name}, 0)" for name in df.columns if name.endswith("_score")
    )
    return df.selectExpr(
        f"'{model.name}' AS model",
        "count(*) AS row_count",
        f"count(DISTINCT {model.key}) AS game_count",
        f"{len(df.columns)} AS column_count",
        f"coalesce(sum({null_count_expr}), 0) AS null_cells",
        f"coalesce(sum({score_expr}), 0) AS score_sum",
        *extra_aggs,
    )
