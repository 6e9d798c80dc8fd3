"""Quality filtering: reject documents whose statistics are outliers for their language and source.

The text is scanned once. All later steps run on a narrow table of per-document counts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.llm.mcd import (
    MIN_SPREAD,
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from playshelf.llm.text_statistics import COUNT_COLUMNS, with_text_statistics
from playshelf.operators.lookups import broadcast_if_few_rows
from playshelf.operators.spread import skew_join
from playshelf.sources.scratch import materialize

# Each feature's expression (transformed to be roughly normal) and minimum standard deviation.
# Without this floor, a single symbol would have infinite distance in a source that has none.
FEATURES = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.04),
    "variety": ("ln(n_distinct_words + 1) / ln(n_words + 1)", 0.02),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", 0.03),
    "capitals": ("asin(sqrt(n_capitals / word_chars))", 0.04),
    "marks": ("asin(sqrt(n_marks / word_chars))", 0.06),
    "repeated_lines": ("asin(sqrt(n_dup_lines / n_lines))", 0.2),
    "repeated_words": ("asin(sqrt(n_repeat_words / n_words))", 0.2),
}

_GLOBAL_SCOPE = 0


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and for the outlier test on documents that pass them.

    A document fails the base rules if it has fewer than `min_words` words or more than
    `max_repeat_percent` of them in repeated windows. Other documents are rejected if their
    Mahalanobis distance is above the threshold that normally distributed data exceeds with
    probability `false_alarm_rate`. Each estimate uses the `support` fraction of its group. A source
    with fewer than `min_group` passing documents in a language falls back to the language-level
    estimate, and a language below that size falls back to the corpus-level estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarm_rate: float = 1e-5
    support: float = 0.6
    min_group: int = 50

    def __post_init__(self):
        if not (
            self.min_words > 0
            and 0 < self.false_alarm_rate < 1
            and 0.5 <= self.support < 1
        ):
            raise ValueError(
                "needs min_words > 0, 0 < false_alarm_rate < 1 and 0.5 <= support < 1"
            )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, the count columns, base_failed, kept and distance for each document.

    Reads doc_id, text, lang and source, and ignores other columns. Null or blank text has no words
    and fails the base rules. A null language or source forms its own group. Duplicate rows are all
    counted and returned. The distance is null for rows that fail the base rules. It is also null if
    the corpus is too small for any estimate, in which case only the base rules apply.
    """
    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    counts_df = with_text_statistics(
        docs.select("doc_id", "text", "lang", "source")
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        (too_short | repetitive).alias("base_failed"),
        F.xxhash64(F.to_json(F.array("lang"))).alias("language"),
        F.xxhash64(F.to_json(F.struct("lang", "source"))).alias("group"),
    )
    feature_columns = {
        name: F.expr(
            f"IF(base_failed, NULL, bigint(rint(({expr}) * {MIN_SPREAD / min_stddev}D)))"
        )
        for name, (expr, min_stddev) in FEATURES.items()
    }
    features_df = materialize(counts_df.withColumns(feature_columns), "text-statistics")
    fits = materialize(_fit_per_group(features_df, rules), "quality-fits")
    max_distance = chi_square_quantile(1 - rules.false_alarm_rate, len(FEATURES)) ** 0.5
    is_accepted = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= max_distance, F.lit(True)
    )
    return (
        skew_join(features_df, fits, ["group"], ["doc_id"], "left")
        .withColumn("distance", F.sqrt(squared_mahalanobis_distance(list(FEATURES))))
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            is_accepted.alias("kept"),
            "distance",
        )
    )


def _fit_per_group(features_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the MCD fit of the narrowest scope with enough documents per (language, source)."""
    groups = features_df.groupBy("language", "group").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col("base_failed")).alias("in_group"),
    )
    groups = materialize(groups, "quality-groups")
    language_counts = groups.groupBy("language").agg(
        F.sum("in_group").alias("in_language")
    )
    scope = (
        F.when(F.col("in_group") >= rules.min_group, F.col("group"))
        .when(F.col("in_language") >= rules.min_group, F.col("language"))
        .otherwise(_GLOBAL_SCOPE)
    )
    scopes = skew_join(groups, language_counts, ["language"], ["group"])
    scopes = materialize(
        scopes.select("group", "n_rows", scope.alias("scope")), "quality-scopes"
    )
    enclosing_scopes = F.explode(F.array("group", "language", F.lit(_GLOBAL_SCOPE)))
    points = (
        features_df.where("NOT base_failed")
        .select(enclosing_scopes.alias("scope"), *FEATURES)
        .join(broadcast_if_few_rows(scopes), "scope", "semi")
    )
    fits = fit_mcd(
        materialize(points, "points"), list(FEATURES), rules.support, rules.min_group
    )
    fits = materialize(fits.select("scope", "centre", "whitening"), "mcd-fits")
    return skew_join(scopes, fits, ["scope"], ["group"])
