"""The learned models: held-out accuracy, reuse after saving, and no look at held-out answers."""

from math import exp
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from playshelf.metrics import ALL_METRICS, SITE_METRICS
from playshelf.plans.learning.forecast import (
    forecast_scores,
    popularity_forecast,
    build_score_steps,
)
from playshelf.plans.learning.genres import (
    GenreModel,
    prepare_genre_inputs,
    genre_suggestion,
)
from playshelf.plans.learning.missing_scores import (
    estimate_scores,
    missing_score_estimates,
    pivot_positive_scores,
)
from playshelf.plans.learning.ratings import (
    predict_ratings,
    prepare_rating_inputs,
    rating_prediction,
)
from playshelf.plans.learning.saved import SavedModel
from playshelf.plans.learning.segments import AXES, popularity_segments
from playshelf.sources.inputs import read_table, read_tables
from tests.building import make_game, make_lookup_rows, make_reading, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.odd_catalogue import make_edge_case_tables
from tests.running import run_checks_concurrently


def make_synthetic_tables() -> dict[str, list[dict]]:
    """The odd catalogue, and many made-up games whose columns follow simple rules with noise."""
    random = Random(9)
    tables = make_edge_case_tables(seed=9)
    words = {1: ["tiles", "riddle"], 2: ["sword", "loot"], 4: ["Ähre", "урожай"]}
    for id in range(1000, 6500):
        quality = random.uniform(30, 90)
        level = random.gauss(-9, 2)
        genre = random.choice([*words])
        columns = {
            "rating": quality + random.gauss(0, 2),
            "aggregated_rating": random.choice([quality, quality, None]),
            "genres": f"[{genre}]",
            "summary": f"A game about {random.choice(words[genre])}.",
        }
        tables["games"].append(make_game(id, **columns))
        for metric in ALL_METRICS[3:]:
            tables["popularity_primitives"].append(
                make_reading(id, exp(random.gauss(level, 1)), metric)
            )
        for load_id in ("1.1", "2.1", "3.1", "4.1"):
            value = exp(random.gauss(level, 1))
            metric = SITE_METRICS[id % 4]
            tables["popularity_history"].append(
                make_reading(id, value, metric, load_id=load_id)
            )
    return tables


def root_mean_square(misses) -> float:
    return float(np.sqrt(np.mean(np.square(misses))))


def assert_error_metrics(
    saved: SavedModel, misses, baseline_misses, at_most: float
) -> None:
    error = root_mean_square(misses)
    baseline = root_mean_square(baseline_misses)
    assert len(misses) >= 1000 and error <= at_most * baseline
    assert saved.report().first() == pytest.approx((len(misses), error, baseline))


def check_ratings(spark, catalogue, root):
    result = rating_prediction(spark, catalogue, root)
    assert_matches_sql(result.drop("predicted_rating"), "rating_splits", catalogue)
    games = result.toPandas()
    saved = SavedModel(spark, root, "ratings")
    test = games.query("split == 'test'")
    mean = games.query("split == 'train'").actual_rating.mean()
    assert games.game_id.is_unique and games.predicted_rating.between(0, 100).all()
    assert_error_metrics(
        saved,
        test.predicted_rating - test.actual_rating,
        mean - test.actual_rating,
        0.92,
    )
    inputs = prepare_rating_inputs(
        *read_tables(spark, catalogue, "games", "popularity_primitives")
    )
    assert_same_rows(
        predict_ratings(inputs, saved.parameters()).collect(), result.collect()
    )


def check_forecast(spark, catalogue, root):
    result = popularity_forecast(spark, catalogue, root)
    assert_matches_sql(
        result.drop("predicted_score"), "last_and_actual_scores", catalogue
    )
    series = result.toPandas()
    saved = SavedModel(spark, root, "forecast")
    assert (series.predicted_score > 0).all()
    logs = np.log(series.dropna().filter(like="_score"))
    misses = logs.sub(logs.actual_score, axis="index")
    assert_error_metrics(saved, misses.predicted_score, misses.last_score, 0.95)
    steps = build_score_steps(read_table(spark, catalogue, "popularity_history"))
    again = forecast_scores(steps, saved.parameters())
    assert_same_rows(again.collect(), result.drop("actual_score").collect())


def check_missing_scores(spark, catalogue, root):
    result = missing_score_estimates(spark, catalogue, root)
    assert_matches_sql(result.drop("estimated_score"), "score_splits", catalogue)
    cells = result.toPandas()
    saved = SavedModel(spark, root, "missing_scores")
    assert (cells.estimated_score > 0).all() and (
        cells.game_id.value_counts() == 10
    ).all()
    cells["actual"] = np.log(cells.actual_score)
    train = cells.query("split == 'train'")
    test = cells[(cells.split == "test") & cells.game_id.isin(train.game_id)]
    levels = test.popularity_type.map(train.groupby("popularity_type").actual.mean())
    assert_error_metrics(
        saved, np.log(test.estimated_score) - test.actual, levels - test.actual, 0.8
    )
    games = pivot_positive_scores(read_table(spark, catalogue, "popularity_primitives"))
    again = estimate_scores(games, saved.parameters()).select(*result.columns)
    assert result.exceptAll(again).isEmpty()


def check_genres(spark, catalogue, root):
    result = genre_suggestion(spark, catalogue, root)
    assert_matches_sql(result.drop("suggested_genre_id"), "genre_splits", catalogue)
    described = prepare_genre_inputs(*read_tables(spark, catalogue, "games", "genres"))
    games = result.join(described.select("game_id", "genres"), "game_id").toPandas()
    train = games.query("split == 'train'")
    test = games.query("split == 'test'")
    commonest = train.genres.explode().mode()[0]
    hits = np.mean([row.suggested_genre_id in row.genres for row in test.itertuples()])
    baseline = np.mean([commonest in genres for genres in test.genres])
    assert hits >= baseline + 0.25
    assert games.suggested_genre_id.isin(train.genres.explode()).all()
    saved = SavedModel(spark, root, "genres")
    assert saved.report().first() == pytest.approx((len(test), hits, baseline))
    assert rows_of(
        GenreModel.load(saved).suggest(described), *result.columns
    ) == rows_of(result)


def check_segments(spark, catalogue, root):
    result = popularity_segments(spark, catalogue, root)
    assert_matches_sql(result.drop("segment"), "audience_points", catalogue)
    games = result.toPandas()
    points = games[list(AXES)]
    saved = SavedModel(spark, root, "segments")
    within = np.square(
        points - points.groupby(games.segment).transform("mean")
    ).values.sum()
    assert within <= 0.35 * np.square(points - points.mean()).values.sum()
    centres = np.array(saved.parameters()["centres"])
    nearest = np.square(points.values[:, None] - centres).sum(axis=2).argmin(axis=1)
    assert len(centres) == 8 and (nearest == games.segment).all()
    assert dict(rows_of(saved.report(), "segment", "games")) == dict(
        games.segment.value_counts()
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("learned")
    catalogues = {
        "sample": str(sample_tables / "sf0.1"),
        "planted": write_tables(folder / "data", **make_synthetic_tables()),
    }

    def run(check, catalogue):
        check(spark, catalogues[catalogue], str(folder / catalogue))

    yield from run_checks_concurrently(request, run)


def other_ratings(row: dict) -> dict:
    return {"total_rating": 1.0} | ({"rating": 1.0} if row["id"] % 5 == 0 else {})


def other_genres(row: dict) -> dict:
    return {"genres": "[8]"} if row["id"] % 5 == 0 else {}


def other_newest_values(row: dict) -> dict:
    return {"value": 0.7}


def other_test_values(row: dict) -> dict:
    held_out = ((row["game_id"] or 0) + (row["popularity_type"] or 0)) % 10 == 0
    return {"value": row["value"] * 50} if held_out and row["value"] else {}


# Per job: the table with the held-out answers, how to change them, and what must stay the same.
LABEL_LEAKAGE_CASES = {
    rating_prediction: ("games", other_ratings, "predicted_rating"),
    genre_suggestion: ("games", other_genres, "suggested_genre_id"),
    popularity_forecast: (
        "popularity_primitives",
        other_newest_values,
        "predicted_score",
    ),
    missing_score_estimates: (
        "popularity_primitives",
        other_test_values,
        "estimated_score",
    ),
}


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("blind")

    def predict_twice(job):
        name, change, column = LABEL_LEAKAGE_CASES[job]
        tables = make_edge_case_tables(seed=6)
        changed = tables | {name: [row | change(row) for row in tables[name]]}
        for version, rows in {"original": tables, "changed": changed}.items():
            result = job(spark, write_tables(folder / job.__name__ / version, **rows))
            keys = [
                key for key in ("game_id", "popularity_type") if key in result.columns
            ]
            yield [row[-1] for row in rows_of(result, *keys, column)]

    yield from run_checks_concurrently(request, lambda job: list(predict_twice(job)))


@pytest.mark.parametrize("job", LABEL_LEAKAGE_CASES)
def test_held_out_answers_change_no_prediction(on_odd_rows, job):
    original, changed = on_odd_rows(job=job)
    assert original and None not in original
    assert changed == pytest.approx(original)


def test_one_example_without_words_is_enough_to_learn_from(spark, data_dir):
    games = [
        make_game(1, rating=80.0, genres="[3]", name=None, summary=""),
        make_game(2, summary="Ships"),
    ]
    write_tables(data_dir, games=games, genres=make_lookup_rows({3: "Naval"}))
    assert (
        rows_of(rating_prediction(spark, data_dir), "predicted_rating") == [(80.0,)] * 2
    )
    assert rows_of(genre_suggestion(spark, data_dir)) == [
        (1, "train", 3),
        (2, "unlabelled", 3),
    ]


def test_a_word_of_one_train_game_can_decide_a_suggestion(run):
    games = [
        make_game(5 * n + 1, name=None, summary="A game", genres=f"[{n % 2}]")
        for n in range(400)
    ]
    rare = {
        2: ("Blimp", "[1]"),
        3: ("Blimp", None),
        4: ("Plough", "[0]"),
        7: ("plough", None),
    }
    games += [
        make_game(id, name=None, summary=word, genres=ids)
        for id, (word, ids) in rare.items()
    ]
    suggested = run(
        "genre_suggestion", games=games, genres=make_lookup_rows({0: "Farm", 1: "Air"})
    )
    assert {id: genre for id, split, genre in suggested if split == "unlabelled"} == {
        3: 1,
        7: 0,
    }


def test_an_unknown_genre_id_passes_for_no_other(run):
    games = [
        make_game(5 * n + 1, genres=f"[{n % 2}]", rating=20.0 + n % 2 * 60)
        for n in range(200)
    ]
    games += [make_game(2, genres="[1]"), make_game(3, genres="[41]"), make_game(4)]
    predicted = {
        row.game_id: row.predicted_rating
        for row in run("rating_prediction", games=games)
    }
    assert (predicted[2], predicted[3], predicted[4]) == pytest.approx(
        (80, 50, 50), abs=1
    )


def test_few_different_points_get_a_segment_each(spark, data_dir):
    values = {1: 0.5, 2: 0.5, 3: 0.1, 4: 0.0}
    write_tables(
        data_dir,
        popularity_primitives=[make_reading(*score) for score in values.items()],
    )
    games = popularity_segments(spark, data_dir).select(
        "game_id", F.round("visits"), "segment"
    )
    assert rows_of(games) == [(1, 13, 1), (2, 13, 1), (3, 12, 0)]
