"""Cluster games into audience segments by how the site's users engage with them."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.metrics import SITE_METRICS
from playshelf.plans.learning.saved import SavedModel
from playshelf.plans.scores import filter_metric_records, pivot_scores
from playshelf.sources.constants import constant_rows
from playshelf.sources.inputs import read_table
from playshelf.sources.scratch import materialize, output_folder

AXES = ("visits", "playing", "want_to_play", "played")

# Scores are tiny fractions; scale them up so that ln(1 + x) separates them.
SCORE_SCALE = 1_000_000

_SEED = 7


def popularity_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, segments: int = 8
) -> DataFrame:
    """Cluster games by their four site scores, and save the segment centroids and sizes."""
    popularity = read_table(spark, data_dir, "popularity_primitives")
    points = materialize(audience_points(popularity), "points")
    centroids = fit_centroids(points, segments)
    assignments = assign_segments(points, centroids)
    centroid_rows = [
        (segment_id, *centroid) for segment_id, centroid in enumerate(centroids)
    ]
    report = (
        constant_rows(
            spark, centroid_rows, segment="int", **dict.fromkeys(AXES, "double")
        )
        .join(
            assignments.groupBy("segment").agg(F.count("*").alias("games")),
            "segment",
            "left",
        )
        .fillna(0, ["games"])
    )
    saved_model = SavedModel(spark, output_folder(spark, output_dir), "segments")
    saved_model.publish({"centres": centroids}, report)
    return assignments


def audience_points(popularity: DataFrame) -> DataFrame:
    """Return the four log-scaled scores for each game with a positive site score."""
    scores = pivot_scores(
        filter_metric_records(popularity.where("value > 0"), SITE_METRICS), SITE_METRICS
    )
    feature_exprs = [
        f"coalesce(ln(1 + {SCORE_SCALE} * {metric.column}), 0) AS {axis}"
        for axis, metric in zip(AXES, SITE_METRICS)
    ]
    return scores.selectExpr("game_id", *feature_exprs)


def fit_centroids(points: DataFrame, segments: int) -> list[list[float]]:
    """Fit k-means centroids, lowest engagement first. The count is capped by the distinct points."""
    distinct_points = materialize(points.groupBy(*AXES).count(), "distinct-points")
    sample = distinct_points.select(*AXES).take(segments + 1)
    if len(sample) <= segments:
        return sorted(map(list, sample), key=sum)
    vectors = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(
        distinct_points
    )
    kmeans = KMeans(k=segments, weightCol="count", seed=_SEED, tol=0.01)
    centroids = kmeans.fit(vectors).clusterCenters()
    if len(centroids) < segments:
        # Unlike random initialization, the default can miss points that are very close together.
        centroids = kmeans.setInitMode("random").fit(vectors).clusterCenters()
    return sorted((centroid.tolist() for centroid in centroids), key=sum)


def assign_segments(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add `segment`, the index of the nearest fitted or saved centroid."""
    distances = ", ".join(
        " + ".join(
            f"pow({axis} - {coordinate!r}D, 2)"
            for axis, coordinate in zip(AXES, centroid)
        )
        for centroid in centroids
    )
    with_distances = points.selectExpr(
        "*", f"cast(array({distances}) AS array<double>) AS distances"
    )
    return with_distances.selectExpr(
        *points.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS segment",
    )
