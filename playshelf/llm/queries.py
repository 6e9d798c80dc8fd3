"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains documents (doc_id, text, lang, source), pages (page_id, url, html) and
benchmark (item_id, text), each stored as `<table>.parquet`.
"""

import hashlib
import logging
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.llm import archives, byte_pairs
from playshelf.llm.decontamination import flag_contamination
from playshelf.llm.extraction import extract_main_text
from playshelf.llm.language import identify_languages, train_language_model
from playshelf.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from playshelf.llm.pseudonyms import pseudonymize
from playshelf.llm.quality import evaluate_quality
from playshelf.llm.sentence_spans import remove_repeated_spans
from playshelf.llm.tasks import with_arrow_columns, sanitize_utf8
from playshelf.llm.urls import apply_url_rules
from playshelf.operators.small_inputs import repartition_if_small
from playshelf.sources.constants import constant_rows

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Spark redacts config values from its logs when the key contains "secret".
KEY_SETTING = "spark.playshelf.pseudonyms.secret"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key from the session config, falling back to an insecure, public trial key."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key.encode()
    logging.getLogger(__name__).warning(
        "%s is unset: anyone can undo the pseudonyms", KEY_SETTING
    )
    return b"public trial key"


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> byte_pairs.Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir` (default: the local $TOKENIZER_DIR)."""
    if not tokenizer_dir and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    tokenizer_dir = (
        tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    )
    return byte_pairs.load_tokenizer(spark, f"{tokenizer_dir}/{RANK_FILE}")


def is_held_out() -> Column:
    """Flag a 25% holdout set, excluded from training, by doc_id hash. Null IDs are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doc_id, the base-rule counts, base_failed, kept and distance for each document."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doc_id, pseudonymized text, n_pseudonyms and pseudonym spans for each document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doc_id, contaminated, n_items and quotations of benchmark items for each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page_id, url, the extracted main text and n_chars for each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return doc_id, text, n_removed_chars and the removed spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 0.85 similarity; return doc_id, n_shingles, component_id, kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, SimilarityConfig(threshold=0.85))
    return groups.drop("variant").withColumn("kept", F.expr("doc_id <=> component_id"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return doc_id, n_tokens and SHA-256 digests of each document's token IDs and decoded text.

    Token IDs are hashed as little-endian unsigned 32-bit integers.
    """
    broadcast_tokenizer = spark.sparkContext.broadcast(
        load_default_tokenizer(spark, tokenizer_dir)
    )

    def compute_digests(texts: pa.Array):
        token_ids = broadcast_tokenizer.value.encode(texts)
        decoded = broadcast_tokenizer.value.decode(token_ids)
        rows = range(len(texts))
        return (
            token_ids.lengths,
            [
                hashlib.sha256(token_ids.row(row).astype("<u4")).hexdigest()
                for row in rows
            ],
            [hashlib.sha256(decoded.row(row)).hexdigest() for row in rows],
        )

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    text = sanitize_utf8("text")
    return with_arrow_columns(
        docs, compute_digests, schema, text, slice_bytes=byte_pairs.SLICE_BYTES
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` and return page_id, host, path, the matched rule and verdict per page."""
    rules = constant_rows(
        spark, URL_RULES, host="string", path="string", verdict="string"
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages and read them back.

    Returns each record's page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    packages = archives.write_packages(
        read_corpus_table(spark, data_dir, "pages"), output_dir
    )
    records = archives.read_records(
        archives.read_indexes(packages), with_payloads=False
    )
    return archives.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doc_id, held_out, lang_pred, score, bits_per_byte and kept for each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~is_held_out()))
    docs = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(docs, model).drop("text")
