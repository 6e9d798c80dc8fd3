"""Language identification using prediction by partial matching (PPM, escape method C).

Each language has a static byte-level context tree, built from n-gram counts aggregated in Spark.
A text is assigned to the language whose tree encodes the full text in the fewest bits.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playshelf.llm.ragged import (
    RaggedArray,
    byte_ngrams,
    factorize,
    concat_ranges,
    row_sums,
)
from playshelf.llm.tasks import (
    with_arrow_columns,
    map_batches,
    iter_slices,
    sanitize_utf8,
)
from playshelf.operators.spread import skew_join
from playshelf.sources.scratch import materialize

UNDETERMINED = "und"

# Each distinct n-gram is scored once per window, so larger windows repeat less work.
WINDOW_BYTES = 2 * 1024**2


class ContextTree:
    """Static PPM statistics for one language.

    A node is a byte string, stored as a big-endian integer with a leading sentinel byte of 1. Given
    a context with N observations and d distinct symbols, a byte seen n times has probability
    n / (N + d). An unseen byte escapes with probability d / (N + d) to the next shorter context,
    where those d symbols are excluded. Escaping the empty context falls back to a uniform
    distribution over the remaining bytes.
    """

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        sort_idx = np.argsort(nodes)
        self.nodes = nodes[sort_idx]
        counts = counts[sort_idx]
        self.contexts, parent_idx, num_symbols = np.unique(
            self.nodes >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(parent_idx, counts) + num_symbols
        self.node_bits = np.log2(totals[parent_idx] / counts)

        # Exclusion rescales the shorter context uniformly, so include it in the escape cost.
        has_context = parent_idx > 0
        suffix_counts = counts[
            np.searchsorted(self.nodes, _drop_first_byte(self.nodes[has_context]))
        ]
        excluded = np.bincount(parent_idx[has_context], suffix_counts, len(totals))[1:]
        suffix_idx = np.searchsorted(self.contexts, _drop_first_byte(self.contexts[1:]))
        remaining = np.concatenate(
            [[256 - num_symbols[0]], 1 - excluded / totals[suffix_idx]]
        )
        self.escape_bits = np.log2(totals / num_symbols * remaining)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the cost in bits of each n-gram's last byte, given the preceding `order` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            nodes = ngrams[pending] % 256**length + 256**length
            found, indices = _search_sorted(self.nodes, nodes)
            bits[pending[found]] += self.node_bits[indices]
            pending = pending[~found]
            found, indices = _search_sorted(self.contexts, nodes[~found] >> 8)
            bits[pending[found]] += self.escape_bits[indices]
        return bits


class LanguageModel(NamedTuple):
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams in _iter_ngrams(texts, self.order):
            distinct, inverse_idx = factorize(ngrams.values)
            sort_idx = np.argsort(distinct)
            lengths = np.empty(len(distinct))
            for column, tree in enumerate(self.trees.values()):
                lengths[sort_idx] = tree.code_lengths(distinct[sort_idx], self.order)
                bits[:, column] += row_sums(lengths[inverse_idx], ngrams.offsets)
        return bits


def train_language_model(
    labelled_df: DataFrame, order: int = 3, sample_bytes: int = 16 * 1024**2
) -> LanguageModel:
    """Train on the `text` of each `lang`, using contexts of up to `order` bytes (at most 6).

    Training uses a hash-based sample of complete, deduplicated texts. The `sample_bytes` budget is
    split evenly across languages, and each may exceed its budget by one text. This bounds the model
    size, which is at most `order` + 1 nodes per sampled byte. Rows without a language or text are
    ignored.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must lie between 0 and 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for text_slice in iter_slices(texts, WINDOW_BYTES):
                    for ngrams in _iter_ngrams(texts[text_slice], order):
                        distinct, counts = np.unique(ngrams.values, return_counts=True)
                        yield pa.repeat(lang, len(distinct)), distinct, counts

    moduli = [256**length for length in range(1, order + 2)]
    counts = (
        map_batches(
            _sample_training_texts(labelled_df, sample_bytes),
            count_ngrams,
            "lang string, gram long, n long",
        )
        .withColumn(
            "node", F.explode(F.array(*(F.col("gram") % mod + mod for mod in moduli)))
        )
        .groupBy("lang", "node")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["node"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add lang_pred, score, bits_per_byte and kept columns, based only on the full `text`.

    The score is the posterior probability of the best language among all trained languages and a
    random-byte baseline, so it is near 0 for a text that no tree compresses. A text is kept if its
    score is at least `min_score`. Ties go to the first language by name. Null texts, texts without
    letters and all texts scored by an empty model get `und`, score 0 and null bits_per_byte, and
    are not kept. Rows are scored independently, including duplicates. Existing columns are
    preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array):
        labels = np.array([*broadcast_model.value.trees, UNDETERMINED], object)
        byte_lengths = RaggedArray.of_bytes(texts).lengths
        bits = np.column_stack(
            [broadcast_model.value.code_lengths(texts), 8.0 * byte_lengths]
        )
        best_lang = np.full(len(texts), -1)
        if broadcast_model.value.trees:
            has_letter = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            best_lang[has_letter] = bits[has_letter, :-1].argmin(axis=1)
        best_idx = (np.arange(len(texts)), best_lang)
        is_unknown = best_lang < 0
        odds = np.exp2(bits.min(axis=1, keepdims=True) - bits)
        scores = np.where(is_unknown, 0.0, odds[best_idx] / odds.sum(axis=1))
        bits_per_byte = pa.array(
            bits[best_idx] / np.maximum(byte_lengths, 1), mask=is_unknown
        )
        return (
            labels[best_lang],
            scores,
            bits_per_byte,
            ~is_unknown & (scores >= min_score),
        )

    schema = "lang_pred string, score double, bits_per_byte double, kept boolean"
    return with_arrow_columns(
        docs, predict, schema, sanitize_utf8("text"), slice_bytes=WINDOW_BYTES
    )


def _sample_training_texts(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct texts in hash order, up to each language's byte budget."""
    rows = (
        labelled_df.select(sanitize_utf8("lang").alias("lang"), "text")
        .where("lang IS NOT NULL AND text != ''")
        .withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    )
    text_bytes = F.octet_length("text")
    lang_stats = rows.groupBy("lang").agg(
        F.count("*").alias("n_rows"),
        F.sum(text_bytes).alias("bytes"),
        F.min("draw").alias("first_draw"),
    )
    lang_stats = materialize(lang_stats, "language-sizes")
    bytes_per_lang = sample_bytes / max(lang_stats.count(), 1)
    lang_window = Window.partitionBy("lang").orderBy("draw", "text")
    return (
        skew_join(rows, lang_stats, ["lang"], ["draw"])
        .where(
            F.col("draw") <= F.col("first_draw") + 2 * bytes_per_lang / F.col("bytes")
        )
        .select("lang", "draw", "text")
        .distinct()
        .withColumn("bytes_before", F.sum(text_bytes).over(lang_window) - text_bytes)
        .where(F.col("bytes_before") < bytes_per_lang)
        .select("lang", sanitize_utf8("text").alias("text"))
    )


def _iter_ngrams(texts: pa.Array, order: int) -> Iterator[RaggedArray]:
    """Yield byte n-grams of length `order` + 1 in windows, each with one row per text.

    Texts are left-padded with spaces so that every byte has a full context.
    """
    data, offsets = RaggedArray.of_bytes(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), 0x20)
    offsets = offsets + order * np.arange(len(offsets))
    is_ngram_start = np.ones(len(padded), bool)
    is_ngram_start[concat_ranges(offsets[1:] - order, np.full(len(texts), order))] = (
        False
    )
    for start in range(0, len(padded), 2 * WINDOW_BYTES):
        end = min(start + 2 * WINDOW_BYTES, len(padded))
        ngrams = byte_ngrams(padded[start : end + order]).view(">u8") >> np.uint64(
            8 * (7 - order)
        )
        window = RaggedArray(ngrams.view(np.int64), offsets.clip(start, end) - start)
        yield window.where(is_ngram_start[start:end])


def _drop_first_byte(nodes: np.ndarray) -> np.ndarray:
    """Remove the first byte of each node, keeping the sentinel."""
    moduli = 256 ** np.arange(8)
    mod = moduli[np.searchsorted(moduli, nodes, side="right") - 2]
    return nodes % mod + mod


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in `sorted_values`, and the indices of those matches."""
    indices = np.searchsorted(sorted_values, keys).clip(max=len(sorted_values) - 1)
    found = sorted_values[indices] == keys
    return found, indices[found]
