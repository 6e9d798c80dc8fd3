"""Test URL rule matching against a brute-force reference, and DigestArray collision handling."""

import itertools
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from playshelf.llm import digest_array
from playshelf.llm.digest_array import DigestArray
from playshelf.llm.queries import URL_RULES, url_verdicts
from playshelf.llm.urls import apply_url_rules
from playshelf.plain_sql import read_statement
from tests.building import create_df
from tests.comparing import assert_same_rows

RULE_SCHEMA = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?/es/",
    "HTTP://WWW.Example.ORG/es/x#y",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://É.example.org/en/12?to=http://x.com/de/",
    "http://a..com/de/\nmore",
    "http://" + "a." * 50_000 + "com/de/" + "b" * 100_000,
]


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_digest_collisions_are_resolved_by_key(tmp_path):
    entries = {
        "digest": [7, -3, 7, 7],
        "key": ["a", "é", "b", "c"],
        "value": ["1", "2", "3", ""],
    }
    (tmp_path / "shard").write_bytes(DigestArray.pack(pa.table(entries)))
    keys = ["c", "x", "é", "a", "a", "z", "b"]
    digests = [7, 7, -3, 7, -9, 99, 7]
    matched_indices, values = DigestArray(str(tmp_path / "shard")).find(
        pa.array(keys), np.array(digests)
    )
    assert dict(zip(matched_indices, values.to_pylist())) == {
        0: "",
        2: "2",
        3: "1",
        6: "3",
    }


@pytest.mark.parametrize("limit", ["SHARD_BYTES", "MAX_MAPPED_BYTES"])
def test_sharded_lookup_and_join_fallback_match_longest_rule(spark, monkeypatch, limit):
    monkeypatch.setattr(digest_array, limit, 700)
    rng = random.Random(0)
    hosts = ["a", "b.a", "ab.a", "c.b.a", "b"]
    paths = ["", "/", "/x", "/x/", "/x/é", "/xyz"]
    rule_keys = rng.choices(list(itertools.product(hosts, paths)), k=20)
    rules = [*URL_RULES, *((*key, rng.choice(["allow", "block"])) for key in rule_keys)]
    urls = [
        f"s://{subdomain}{host}{path}"
        for subdomain in ("", "w.")
        for host in hosts
        for path in paths
    ]
    urls += EDGE_CASE_URLS * 2
    pages = create_df(
        spark, [(url, 1, 2) for url in urls], "url string, Rule int, host int"
    )
    incomplete_rules = [(None, "/", "block"), ("", None, "block"), ("a", "/x/é", None)]
    verdicts_df = apply_url_rules(
        pages, create_df(spark, rules + incomplete_rules, RULE_SCHEMA)
    )
    assert verdicts_df.columns == ["url", "host", "path", "rule", "verdict"]
    assert_same_rows(
        verdicts_df.collect(), [reference_verdict(url, rules) for url in urls]
    )


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    pages = create_df(spark, [("http://a/",)], "url string")
    rules = create_df(spark, [("a", "/", "maybe")], RULE_SCHEMA)
    assert (
        apply_url_rules(pages, rules.limit(0), default="block").first().verdict
        == "block"
    )
    assert apply_url_rules(pages.limit(0), rules.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages, rules)


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = conn.execute(read_statement("url_verdicts")).fetchall()
    assert_same_rows(url_verdicts(spark, sample_dir).collect(), expected)
