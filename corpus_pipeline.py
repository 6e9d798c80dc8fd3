"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every
stage except the last preserves its input columns, including any extra ones. Empty input produces
empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.llm.byte_pairs import encode
from playshelf.llm.decontamination import drop_contaminated
from playshelf.llm.language import identify_languages, train_language_model
from playshelf.llm.near_duplicates import drop_near_duplicates
from playshelf.llm.pseudonyms import pseudonymize
from playshelf.llm.queries import (
    load_default_tokenizer,
    is_held_out,
    get_pseudonym_key,
    read_corpus_table,
)
from playshelf.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters or is in a language not labelled in `docs`.

    The `lang` column may be null and is not modified. Duplicate rows are all kept or all dropped.
    """
    model = train_language_model(docs.where(~is_held_out()))
    classified = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    return classified.where("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id per near-duplicate cluster (0.8 similarity on five-word shingles).

    Identical rows are deduplicated. Rows without words are never clustered; null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated by the benchmark table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute n_chars for modified texts. No rows are dropped."""
    metadata = F.struct("*").withField("text", F.lit(""))
    pseudonymized = pseudonymize(
        docs.select(metadata.alias("row"), "text"), get_pseudonym_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_n_chars = F.when(F.col("n_pseudonyms") > 0, F.length("text"))
        row = row.withField("n_chars", F.coalesce(updated_n_chars, "row.n_chars"))
    return pseudonymized.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and round_trip per row. Null text produces no tokens."""
    return encode(docs.select("doc_id", "text"), load_default_tokenizer(spark)).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotations),
    ("pii", replace_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
