"""Test byte-pair encoding against the tiktoken library."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from playshelf.llm.byte_pairs import BUCKET_WIDTHS, Tokenizer, decode, encode
from playshelf.llm.pieces import SPLIT_PATTERN, split
from playshelf.llm.queries import RANK_FILE, load_default_tokenizer, token_digests
from playshelf.llm.ragged import RaggedArray
from tests.building import create_df
from tests.comparing import rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, hypothesis_settings, read_sample_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\x1c\x85'stmd1²é日😀!",
    " ",
    "'",
    "re",
    "ve",
    "ll",
    "'S",
    "<|endoftext|>",
]
edge_case_text = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_default_tokenizer(spark)


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_same_ids(
    tokenizer: Tokenizer, reference: tiktoken.Encoding, texts: list[str]
) -> None:
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == list(map(reference.encode_ordinary, texts))
    assert tokenizer.decode(ids).to_binary().to_pylist() == list(map(str.encode, texts))


@hypothesis_settings
@given(st.lists(edge_case_text, max_size=6))
def test_split_matches_regex_findall(texts):
    pieces, offsets = split(pa.array(texts, pa.string()))
    actual = pa.LargeListArray.from_arrays(
        offsets, pieces.cast(pa.large_string())
    ).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_matches_tiktoken_on_edge_case_texts(tokenizer, library):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    assert_same_ids(tokenizer, library, texts)


def test_matches_tiktoken_across_unicode_scripts(tokenizer, library):
    assigned_chars = [
        char
        for char in map(chr, range(0x20000))
        if char.isprintable() or char.isspace()
    ]
    assert_same_ids(
        tokenizer, library, [f"a{char}'s {char}1" for char in assigned_chars]
    )


def test_matches_tiktoken_on_ties_bucket_boundaries_and_oversized_pieces(
    tokenizer, library
):
    rng = random.Random(0)
    sizes = [width + delta for width in BUCKET_WIDTHS for delta in (-1, 0, 1)] + [3000]
    texts = [unit * size for size in sizes for unit in ("a", " ", "ab", "=", "é")]
    texts += ["".join(rng.choices("theinr", k=size)) for size in sizes]
    assert_same_ids(tokenizer, library, texts)


def test_matches_tiktoken_with_custom_pattern_and_out_of_order_ranks():
    tokens = [bytes([byte]) for byte in range(256)] + b"abab bab aa ba ab bbbb".split()
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "odd", pat_str=r"\S+|\s", mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices("aaabbb ", k=size)) for size in range(80)]
    texts += ["bbbb", "".join(rng.choices("ab", k=999))]
    assert_same_ids(Tokenizer(ranks, r"\S+|\s"), reference, texts)


@pytest.mark.parametrize("id", [-1, 10**6])
def test_decode_rejects_unknown_token_id(tokenizer, id):
    with pytest.raises(ValueError, match="vocabulary"):
        tokenizer.decode(RaggedArray.of_lengths(np.array([id]), [1]))


def test_edge_case_rows_round_trip(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "x", "many words " * 300_000]
    docs_df = create_df(
        spark, [(text, 7) for text in texts], "text string, n_tokens int"
    ).coalesce(2)
    for row, text in zip(
        decode(encode(docs_df, tokenizer), tokenizer).collect(), texts, strict=True
    ):
        assert (row.text, row.decoded) == (text, (text or "").encode())
        assert row.round_trip and row.n_tokens == len(row.token_ids)
    assert encode(docs_df.limit(0), tokenizer).isEmpty()
    assert (
        decode(create_df(spark, [(None,)], "token_ids array<int>"), tokenizer)
        .first()
        .decoded
        == b""
    )


def test_sample_token_digests_match_tiktoken(spark, sample_tables, sample_dir, library):
    expected = []
    for doc in read_sample_rows(sample_tables, "documents"):
        ids = library.encode_ordinary(doc["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert rows_of(token_digests(spark, sample_dir)) == sorted(expected)
