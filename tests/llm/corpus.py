"""Small synthetic corpora for the tests."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from tests.building import create_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "\x00 \x00\x00",
    "a\xa0b\u2003c\x1cd\x85e",
    "日本語のテキスト。😀 İstanbul ǅ ß",
    "line\nline\n\nline\r\nline",
    "w" * 100_000,
]

hypothesis_settings = settings(
    max_examples=120,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def words(
    seed: int, count: int, syllables: str = "ka lo mi ne su ta ri vo pe du sha ben"
) -> list:
    """Generate random words. Outputs for different seeds have no passage in common."""
    rng = random.Random(seed)
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int = 120, **kwargs) -> str:
    """Generate text of `count` random words, grouped into eight-word sentences."""
    tokens = words(seed, count, **kwargs)
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, count, 8)
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def read_sample_rows(
    sample_tables: Path, table_name: str, scale_factor: str = "sf0.01"
) -> list[dict]:
    return pq.read_table(
        sample_tables / scale_factor / f"{table_name}.parquet"
    ).to_pylist()
