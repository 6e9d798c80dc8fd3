"""Incrementally refresh a stored dashboard, updating only the games that changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.concurrency import run_concurrently
from playshelf.metrics import ALL_METRICS
from playshelf.operators.hot_keys import aggregate_by_key, find_hot_keys
from playshelf.plans.warehouse.models import (
    define_dashboard,
    previous_sources,
    read_sources,
)
from playshelf.sources.keyed import KeyedTable
from playshelf.sources.scratch import materialize, output_folder


def dashboard_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored dashboard from the latest load, and report the action for each game.

    If no dashboard is stored yet, it is first built from the last load of the history.
    """
    old_sources = previous_sources(spark, data_dir)
    new_sources = read_sources(spark, data_dir)
    table = KeyedTable(
        spark, f"{output_folder(spark, output_dir)}/merged/games_dashboard", ["id"]
    )
    _, dashboard = run_concurrently(
        spark,
        [
            lambda: table.create(define_dashboard(old_sources)),
            lambda: materialize(define_dashboard(new_sources), "dashboard"),
        ],
    )
    return refresh_dashboard(table, dashboard)


def refresh_dashboard(table: KeyedTable, dashboard: DataFrame) -> DataFrame:
    """Apply the inserts, replacements and deletions that make `table` equal `dashboard`."""
    actions = materialize(compare_dashboards(table.read(), dashboard), "actions")
    table.replace_keys(actions.where("action != 'kept'"), dashboard)
    return actions


def compare_dashboards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the merge action for each id, and whether any of its scores changed.

    Ignores `load_timestamp`. Name lists are built sorted, so they can be compared as strings.
    """
    compared_columns = [name for name in new.columns if name != "load_timestamp"]
    both = old.selectExpr(*compared_columns, "false AS is_new").union(
        new.selectExpr(*compared_columns, "true AS is_new")
    )
    comparison = aggregate_by_key(
        both, "id", find_hot_keys(both, "id"), _compare_old_and_new
    )
    return comparison.selectExpr(
        "id",
        """CASE WHEN old_rows = 0 THEN 'inserted'
                WHEN new_rows = 0 THEN 'deleted'
                WHEN same_rows THEN 'kept'
                ELSE 'replaced' END AS action""",
        "old_rows",
        "new_rows",
        "if(old_rows > 0 AND new_rows > 0, NOT same_scores, NULL) AS scores_changed",
    )


def _compare_old_and_new(both: DataFrame) -> DataFrame:
    row_counts = both.groupBy(*both.drop("is_new").columns).agg(
        F.expr("count_if(NOT is_new) AS old_rows"),
        F.expr("count_if(is_new) AS new_rows"),
    )
    # On each side, all rows of an id have the same scores.
    same_scores = " AND ".join(
        f"max(if(old_rows > 0, {m.column}, NULL)) <=> max(if(new_rows > 0, {m.column}, NULL))"
        for m in ALL_METRICS
    )
    return row_counts.groupBy("id").agg(
        F.expr("sum(old_rows) AS old_rows"),
        F.expr("sum(new_rows) AS new_rows"),
        F.expr("bool_and(old_rows > 0 AND new_rows > 0) AS same_rows"),
        F.expr(f"{same_scores} AS same_scores"),
    )
