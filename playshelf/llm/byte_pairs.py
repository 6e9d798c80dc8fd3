"""Byte-level BPE encoding and decoding that matches the output of the tiktoken library.

The distinct pieces in a slice of texts are bucketed by length into padded matrices. In each round,
every row merges its leftmost lowest-rank pair, shifts the remaining tokens left and looks up the
two new pairs in a hash table. Fully merged rows are removed from the matrix.
"""

import base64
import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.llm.pieces import SPLIT_PATTERN, split
from playshelf.llm.ragged import RaggedArray, concat_ranges
from playshelf.llm.tasks import with_arrow_columns, sanitize_utf8
from playshelf.sources.folder import Folder

# Each merge takes one round, so pieces longer than the widest bucket use a heap instead.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)

# The vocabulary is broadcast to every executor. Public rank files are only a few megabytes.
MAX_RANK_FILE_BYTES = 64 * 1024**2

# Pieces are deduplicated within a slice before merging, so larger slices save work.
SLICE_BYTES = 2 * 1024**2

_NO_RANK = np.iinfo(np.int32).max


class PairTable:
    """An open-addressing hash table from a pair of token ids to the merged token's id (rank)."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = max(4 * len(merged), 2).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            free = self._keys[slots] < 0
            self._keys[slots[free]] = keys[free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left.ravel(), right.ravel())
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = self._next(slots[collisions])
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._keys)


class Tokenizer:
    """A batch BPE tokenizer. `ranks` maps each token, including every single byte, to its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._pattern = pattern
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_id.get, range(max(by_id) + 1)), pa.large_binary()
        )
        pairs = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._pairs = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text has no tokens."""
        pieces, text_offsets = split(texts, self._pattern)
        pieces = pieces.dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices.to_numpy())
        return RaggedArray(ids.values, ids.offsets[text_offsets])

    def decode(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token ids to bytes."""
        in_vocab = np.append(self._tokens.is_valid(), False)
        if not in_vocab[ids.values.clip(-1, len(self._tokens))].all():
            raise ValueError("a token id is not in the vocabulary")
        tokens = RaggedArray.of_bytes(self._tokens.take(ids.values))
        return RaggedArray(tokens.values, tokens.offsets[ids.offsets])

    def _encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        """Write each piece's ids at the start of its byte range, then drop the unused positions."""
        piece_bytes = RaggedArray.of_bytes(pieces)
        starts = piece_bytes.offsets[:-1]
        lengths = piece_bytes.lengths
        ids = np.full(len(piece_bytes.values), _NO_RANK, np.int32)
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        buckets = np.where(
            ids[starts] == _NO_RANK, np.searchsorted(BUCKET_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[piece_indices], lengths[piece_indices])
            mask = np.arange(width + 1) < lengths[piece_indices, None]
            matrix = np.full(mask.shape, _NO_RANK, np.int32)
            matrix[mask] = self._byte_ids[piece_bytes.values[positions]]
            ids[positions] = self._merge_rows(matrix)[mask]
        for piece_index in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long(piece_bytes.row(piece_index).tobytes())
            ids[starts[piece_index] : starts[piece_index] + len(merged)] = merged
        return RaggedArray(ids, piece_bytes.offsets).where(ids != _NO_RANK)

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each row. The last column is padding and never merges."""
        result = np.full_like(tokens, _NO_RANK)
        row_ids = np.arange(len(tokens))
        ranks = self._pairs.ranks(tokens, np.roll(tokens, -1, axis=1))
        while len(row_ids):
            cols = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(cols)), cols]
            active = merged != _NO_RANK
            result[row_ids[~active], : tokens.shape[1]] = tokens[~active]
            keep_mask = active[:, None] & (
                np.arange(tokens.shape[1]) != cols[:, None] + 1
            )
            row_ids = row_ids[active]
            cols = cols[active]
            merged = merged[active]
            shape = (len(row_ids), tokens.shape[1] - 1)
            tokens = tokens[keep_mask].reshape(shape)
            ranks = ranks[keep_mask].reshape(shape)
            rows = np.arange(len(row_ids))
            tokens[rows, cols] = merged
            ranks[rows, cols] = self._pairs.ranks(merged, tokens[rows, cols + 1])
            ranks[rows, cols - 1] = self._pairs.ranks(tokens[rows, cols - 1], merged)
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a long piece in O(n log n) using a heap, in the same order as `_merge_rows`."""
        ends = {start: start + 1 for start in range(len(piece))}
        starts = {end: start for start, end in ends.items()}
        candidates = []

        def push_candidate(middle: int) -> None:
            if middle in starts and middle in ends:
                start, end = starts[middle], ends[middle]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(candidates, (rank, start, middle, end))

        for middle in range(1, len(piece)):
            push_candidate(middle)
        while candidates:
            _, start, middle, end = heapq.heappop(candidates)
            if ends.get(start) == middle and ends[middle] == end:
                del ends[middle], starts[middle]
                ends[start], starts[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in ends.items()]


def load_tokenizer(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Read a rank file, with one base64 token and its rank per line, from any file system."""
    if Folder(spark, path).size() > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large for a rank file")
    folder, _, name = path.rpartition("/")
    fields = Folder(spark, folder or ".").read_text(name).split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    return Tokenizer(ranks, pattern)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize all of `text`, adding token_ids, n_tokens and round_trip (whether it decodes back).

    Special-token strings are encoded as ordinary text. Null text is treated as empty and has no
    tokens. Rows are encoded independently, including duplicates. Existing columns are preserved
    unless they share a name with an output column.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array):
        ids = tokenizer_bc.value.encode(texts)
        decoded = tokenizer_bc.value.decode(ids).to_binary()
        return (
            ids.to_lists(),
            ids.lengths,
            pc.equal(decoded, RaggedArray.of_bytes(texts).to_binary()),
        )

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return with_arrow_columns(
        docs, encode_batch, schema, sanitize_utf8("text"), slice_bytes=SLICE_BYTES
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Null lists give no bytes; unknown ids raise.

    The result is binary because a truncated token list may end inside a multi-byte character.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(ids: pa.Array):
        return [tokenizer_bc.value.decode(RaggedArray.of_lists(ids)).to_binary()]

    return with_arrow_columns(df, decode_batch, "decoded binary", F.col("token_ids"))
