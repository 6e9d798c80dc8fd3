"""Join results back to their source documents, even when ids are duplicated or null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playshelf.llm.tasks import sanitize_utf8


def text_variant_hash(text: Column | str) -> Column:
    """Hash the text to distinguish rows with a duplicate or null doc_id."""
    return F.xxhash64(text).alias("variant")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the join key (doc_id, variant) and sanitized text of each document."""
    text = sanitize_utf8("text").alias("text")
    return docs.select(F.col("doc_id").cast("long"), text_variant_hash("text"), text)


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build the null-safe condition joining documents to results keyed by doc_id and `variant`."""
    same_id = docs["doc_id"].eqNullSafe(results["doc_id"])
    return same_id & (text_variant_hash(docs["text"]) == results["variant"])
