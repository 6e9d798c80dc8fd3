"""Suggest a genre from the words in a game's name and description.

The model is complement naive Bayes (Rennie et al., 2003), which handles class imbalance between
genres. It is stored as a vocabulary table with a row for every word in the training set, however
rare. The table is built with one aggregation and applied with one join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.operators.spread import skew_join
from playshelf.plans.games import get_latest_games, with_known_ids
from playshelf.plans.learning.saved import SavedModel
from playshelf.sources.inputs import read_tables
from playshelf.sources.scratch import materialize, output_folder

# Every fifth game is held out to measure the hit rate.
TEST_SPLIT_MODULUS = 5


@dataclass(frozen=True)
class GenreModel:
    """A fitted classifier: the training genres, most frequent first, and the vocabulary path.

    For each word and genre, `elsewhere` is the complement count with add-one smoothing: the games
    outside the genre that contain the word, plus one. `totals` sums those counts over all words.
    """

    genres: list[int]
    totals: list[float]
    words: str | None

    def suggest(self, games: DataFrame) -> DataFrame:
        """Replace name and summary with `suggested_genre_id`. Requires a unique game_id."""
        passthrough_columns = [
            name for name in games.columns if name not in ("name", "summary")
        ]
        if not self.genres:
            return games.select(
                *passthrough_columns,
                F.lit(None).cast("bigint").alias("suggested_genre_id"),
            )
        # A word scores highest for the genre in whose complement it is least frequent.
        scores = ", ".join(
            f"struct(sum(ln({total!r}D / elsewhere[{i}])), {-i}, {genre}L AS genre)"
            for i, (genre, total) in enumerate(zip(self.genres, self.totals))
        )
        vocabulary = games.sparkSession.read.parquet(self.words)
        return (
            skew_join(
                games.select(*passthrough_columns, _explode_distinct_words()),
                vocabulary,
                ["word"],
                ["game_id"],
            )
            .groupBy(*passthrough_columns)
            .agg(F.expr(f"array_max(array({scores})).genre AS suggested_genre_id"))
        )

    @classmethod
    def load(cls, saved_model: SavedModel) -> "GenreModel":
        return cls(**saved_model.parameters())


def genre_suggestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier and suggest a genre for every game with a description, labelled or not.

    The model is saved with its test hit rate and that of a majority-class baseline.
    """
    inputs = prepare_genre_inputs(*read_tables(spark, data_dir, "games", "genres"))
    games = materialize(inputs, "described-games")
    saved_model = SavedModel(spark, output_folder(spark, output_dir), "genres")
    model = fit_genre_model(games.where("split = 'train'"), saved_model.new_folder())
    suggestions = materialize(model.suggest(games), "suggestions")
    report = suggestions.where("split = 'test'").agg(
        F.count("*").alias("tested"),
        _hit_rate(F.col("suggested_genre_id")).alias("hit_rate"),
        _hit_rate(F.get(F.lit(model.genres).cast("array<bigint>"), 0)).alias(
            "baseline_hit_rate"
        ),
    )
    saved_model.publish(vars(model), report)
    return suggestions.drop("genres")


def prepare_genre_inputs(games: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the latest game records that have a summary, with their known genres and split."""
    latest_games = get_latest_games(games, "name", "summary", "genres").where(
        "summary IS NOT NULL"
    )
    return with_known_ids(latest_games, "genres", genres).selectExpr(
        "id AS game_id",
        f"""CASE WHEN size(genres) = 0 THEN 'unlabelled'
                 WHEN id % {TEST_SPLIT_MODULUS} = 0 THEN 'test'
                 ELSE 'train' END AS split""",
        "genres",
        "name",
        "summary",
    )


def fit_genre_model(train: DataFrame, model_dir: str) -> GenreModel:
    """Fit the model and write it to a new directory. Each game is split evenly among its genres."""
    labels = train.select(F.explode("genres").alias("genre"))
    genre_counts = dict(labels.groupBy("genre").count().collect())
    if not genre_counts:
        return GenreModel([], [], None)
    genres = sorted(genre_counts, key=lambda genre: (-genre_counts[genre], genre))
    genre_indices = range(len(genres))
    complement_weights = [
        f"1 - int(array_contains(genres, {genre}L)) / size(genres) AS outside_{i}"
        for i, genre in enumerate(genres)
    ]
    complement_counts = ", ".join(f"sum(outside_{i}) + 1" for i in genre_indices)
    vocabulary = (
        train.selectExpr("name", "summary", *complement_weights)
        .select("*", _explode_distinct_words())
        .groupBy("word")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"array({complement_counts}) AS elsewhere"),
        )
    )
    vocabulary.write.parquet(model_dir)
    saved_vocabulary = train.sparkSession.read.schema(vocabulary.schema).parquet(
        model_dir
    )
    totals = saved_vocabulary.selectExpr(
        *(f"sum(elsewhere[{i}])" for i in genre_indices)
    ).first()
    return GenreModel(genres, list(totals), model_dir)


def _explode_distinct_words() -> Column:
    # The leading space adds an empty token, so every game has at least one token in the vocabulary.
    text = F.lower(F.concat_ws(" ", F.lit(" "), "name", "summary"))
    return F.explode(F.array_distinct(F.split(text, r"[^\p{L}\p{M}\p{N}]+"))).alias(
        "word"
    )


def _hit_rate(suggested: Column) -> Column:
    return F.avg(F.array_contains("genres", suggested).cast("int"))
