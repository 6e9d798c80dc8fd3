"""Precomputed chart data, so the hosted report never has to scan the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playshelf.metrics import ALL_METRICS
from playshelf.operators.latest import get_latest_per_key
from playshelf.operators.ranking import top_n_per_group
from playshelf.plans.games import rating_band, resolve_report_date, valid_rating
from playshelf.plans.scores import with_scores
from playshelf.plans.warehouse.dashboard import select_game_details, with_labels
from playshelf.plans.warehouse.facets import build_facet_links
from playshelf.plans.warehouse.models import read_sources
from playshelf.sources.scratch import materialize, output_folder
from playshelf.sources.stored import StoredTable

BARS_PER_CHART = 20

# Ratings from fewer users than this are too noisy for the top-rated chart.
MIN_RATINGS_FOR_CHART = 10

_SCORE_COLUMNS = [metric.column for metric in ALL_METRICS]

_CHART_COLUMNS = [
    "rating_count",
    "hypes",
    "rating",
    "first_release_date",
    "name",
    "game_type_name",
    "game_status_name",
]


def hosted_report_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Write the data points for all charts in the hosted report to one small table.

    Games are deduplicated by id, keeping the version with the latest updated_at.
    """
    sources = read_sources(spark, data_dir)
    latest_games = get_latest_per_key(sources["games"], ["id"], ["updated_at"])
    details = with_labels(select_game_details(latest_games), sources)
    dashboard = with_scores(details, sources["popularity_primitives"], ALL_METRICS)
    links = build_facet_links(sources["games"], sources["genres"], sources["platforms"])
    table = StoredTable(
        spark, f"{output_folder(spark, output_dir)}/serving/report_charts"
    )
    return table.replace(
        build_chart_points(dashboard, links, resolve_report_date(today))
    )


def build_chart_points(
    dashboard: DataFrame, links: DataFrame, today: date, top_n: int = BARS_PER_CHART
) -> DataFrame:
    """Return one row per chart data point: chart, position, label, game_id and value.

    Rankings list the top-rated, most rated and most anticipated games, and the top games for each
    score. Breakdowns count all games by release year, rating band, type and status, and by genre
    and platform via `links`; their game_id is null. `dashboard` must have one row per game.
    """
    games = materialize(
        dashboard.select("id", *_CHART_COLUMNS, *_SCORE_COLUMNS), "report-games"
    )
    breakdowns = _build_breakdowns(games, links)
    return _build_rankings(games, today, top_n).unionByName(
        breakdowns, allowMissingColumns=True
    )


def _build_rankings(games: DataFrame, today: date, top_n: int) -> DataFrame:
    measures = {
        "top_rated": F.when(
            F.col("rating_count") >= MIN_RATINGS_FOR_CHART, valid_rating()
        ),
        "most_rated": F.col("rating_count"),
        "most_anticipated": F.when(F.col("first_release_date") > today, F.col("hypes")),
        **{score.removesuffix("_score"): F.col(score) for score in _SCORE_COLUMNS},
    }
    points = games.withColumns(measures).unpivot(
        ["id", "name"], list(measures), "chart", "value"
    )
    ranked = top_n_per_group(
        points.where("value IS NOT NULL"), ["chart"], [F.desc("value"), "id"], top_n
    )
    return ranked.selectExpr(
        "chart", "position", "name AS label", "id AS game_id", "value"
    )


def _build_breakdowns(games: DataFrame, links: DataFrame) -> DataFrame:
    dimensions = {
        "games_by_release_year": F.lpad(
            F.year("first_release_date").cast("string"), 4, "0"
        ),
        "games_by_rating_band": rating_band().cast("string"),
        "games_by_type": F.col("game_type_name"),
        "games_by_status": F.col("game_status_name"),
    }
    # Keep facet_id so that genres or platforms with the same name are counted separately.
    by_facet = links.selectExpr(
        "'games_by_' || facet AS chart", "facet_name AS label", "facet_id"
    )
    window = Window.partitionBy("chart").orderBy(F.asc_nulls_last("label"), "facet_id")
    return (
        games.withColumns(dimensions)
        .unpivot([], list(dimensions), "chart", "label")
        .unionByName(by_facet, allowMissingColumns=True)
        .groupBy("chart", "label", "facet_id")
        .agg(F.count("*").cast("double").alias("value"))
        .select(
            "chart", F.row_number().over(window).alias("position"), "label", "value"
        )
    )
