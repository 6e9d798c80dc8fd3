"""Test lossless archive round trips and compatibility with Python's zipfile and gzip modules."""

import base64
import gzip
import hashlib
import io
import json
import shutil
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from playshelf.llm import warc, zip_directory
from playshelf.llm.archives import (
    read_indexes,
    read_records,
    resolve_revisits,
    write_packages,
)
from playshelf.llm.queries import archived_pages
from playshelf.llm.zip_directory import ZipPackage
from tests.building import create_df
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import generate_text, read_sample_rows

DATE = "2020-01-02T03:04:05Z"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_zip(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            is_stored = name.startswith("archive/")
            package.writestr(
                name, data, zipfile.ZIP_STORED if is_stored else zipfile.ZIP_DEFLATED
            )
    return buffer.getvalue()


def read_members(package: bytes) -> dict[str, bytes]:
    reader = ZipPackage(pa.BufferReader(package))
    return {
        name: b"".join(reader.chunks(member)) for name, member in reader.members.items()
    }


@pytest.mark.parametrize("zip64_from", [2**31, 2000, 9])
@pytest.mark.parametrize(
    "comment", [b"", b"PK\x05\x06" + b"a decoy in the comment " * 9]
)
def test_reads_zip_and_zip64_central_directories(monkeypatch, zip64_from, comment):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    monkeypatch.setattr(zip_directory, "READ_BYTES", 100)
    members = {
        "archive/a.warc": b"x" * 999,
        "é.txt": generate_text(1, 999).encode(),
        "empty": b"",
    }
    package = build_zip(members, comment)
    assert (b"PK\x06\x06" in package) == (zip64_from < 2**31)
    assert read_members(package) == members
    assert read_members(build_zip({}, comment)) == {}


def test_rejects_corrupt_packages():
    # The packages are corrupted on purpose.
    package = build_zip({"archive/a.warc": b"payload"})
    for corrupted in (
        b"",
        package[:-1],
        package[9:],
        package.replace(b"payload", b"PAYLOAD"),
    ):
        with pytest.raises(ValueError):
            read_members(corrupted)


def test_package_stops_at_record_limit_and_is_readable_by_stdlib(monkeypatch):
    monkeypatch.setattr(warc, "PACKAGE_RECORDS", 2)
    captures = [
        warc.Capture(page_id, f"http://{name}.test/a b")
        for page_id, name in enumerate("zyx")
    ]
    entries = (
        warc.make_entry(capture, b"<p>", digest(b"<p>"), DATE, None)
        for capture in captures
    )
    buffer = io.BytesIO()
    assert warc.write_package(buffer, entries, DATE) == 2
    assert [entry.url for entry in entries] == ["http://x.test/a%20b"]
    with zipfile.ZipFile(buffer) as package:
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            checksum = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{checksum}"
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(b"WARC/1.1\r\n")
            == 2
        )
        assert package.read("indexes/index.cdxj").startswith(
            b"test,y)/a%20b 20200102030405 {"
        )


def test_reads_third_party_zip64_package_by_byte_range(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 0)
    fields = b"warc-type: resource\r\nWARC-Target-URI:\r\n a:b\r\nContent-Length: 2"
    record = b"WARC/1.0\r\n" + fields + b"\r\n\r\nhi"
    # This byte range is deliberately not a valid record, so reading it raises an error.
    junk = b"?" * 100_000
    byte_ranges = {"junk": (0, len(junk)), "a:b": (len(junk), len(record))}
    lines = [
        f'k 1 {{"url": "{url}", "filename": "x.warc", "offset": "{offset}", "length": "{size}"}}\n'
        for url, (offset, size) in byte_ranges.items()
    ]
    index = b"".join(gzip.compress(line.encode()) for line in lines)
    path = tmp_path / "foreign.wacz"
    path.write_bytes(
        build_zip({"indexes/index.cdx.gz": index, "archive/x.warc": junk + record})
    )
    entries_df = read_indexes(
        create_df(spark, [(str(path),), (str(path),), (None,)], "package string")
    )

    selected_df = read_records(entries_df.where("url = 'a:b'"))
    assert rows_of(selected_df, "url", "record_type", "payload") == [
        ("a:b", "resource", b"hi")
    ]
    with pytest.raises(PythonException, match="foreign.wacz is damaged"):
        read_records(entries_df).collect()


def test_edge_case_pages_round_trip(at_scale, tmp_path):
    tricky_text = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_text = generate_text(1, 300_000)
    cases = [
        (5, "http://a/\r\nWARC-Type: x", tricky_text, "response", None),
        (5, "http://a/\r\nWARC-Type: x", tricky_text, "response", None),
        *(
            (page_id, None, tricky_text, "revisit", 5)
            for page_id in [None, *range(6, 30)]
        ),
        (-1, "http://b/", None, "response", None),
        (2, "http://b/", "", "revisit", -1),
        (None, "日本", long_text, "response", None),
    ]
    pages_df = create_df(
        at_scale,
        [case[:3] for case in cases],
        "page_id bigint, url string, html string",
    )
    output_dir = tmp_path / "with space"
    packages_df = write_packages(
        pages_df.withColumn("payload", F.lit(0)), str(output_dir)
    )
    # Simulate an orphan file left by a task attempt on a lost executor.
    shutil.copy(next(output_dir.glob("*.wacz")), output_dir / "orphan.wacz")

    records_df = resolve_revisits(read_records(read_indexes(packages_df)))
    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    expected = [
        (
            page_id,
            payload := (text or "").encode(),
            len(payload),
            digest(payload),
            *record_fields,
        )
        for page_id, _, text, *record_fields in cases
    ]
    assert_same_rows(records_df.select(*columns).collect(), expected)


def test_respects_min_revisit_bytes_and_handles_empty_input(spark):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    pages_df = create_df(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(1)
    records_df = read_records(
        read_indexes(write_packages(pages_df, min_revisit_bytes=3))
    )
    assert rows_of(records_df.where("record_type = 'revisit'"), "page_id") == [(4,)]
    assert resolve_revisits(
        read_records(read_indexes(write_packages(pages_df.limit(0))))
    ).isEmpty()


def test_sample_pages_round_trip(spark, sample_tables, sample_dir):
    expected, first_id_by_payload = [], {}
    for page in sorted(
        read_sample_rows(sample_tables, "pages"), key=lambda page: page["page_id"]
    ):
        payload = page["html"].encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        record_fields = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        expected.append(
            (page["page_id"], len(payload), digest(payload), *record_fields)
        )
    assert rows_of(archived_pages(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "coding, body, payload",
    [
        (
            b"Chunked",
            b"3\r\n<p>\r\nA;x=1\r\n0\r\n\r\n12345\r\n0\r\n\r\n",
            b"<p>0\r\n\r\n12345",
        ),
        (b"chunked", b"<p>already joined", b"<p>already joined"),
        (b"chunked", b"ff\r\ncut off", b"ff\r\ncut off"),
        (b"identity", b"1\r\na\r\n0\r\n\r\n", b"1\r\na\r\n0\r\n\r\n"),
    ],
)
def test_parse_record_decodes_chunked_transfer_encoding(coding, body, payload):
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: %b\r\n\r\n%b" % (coding, body)
    header = b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: %d" % len(
        block
    )
    assert warc.parse_record(b"%b\r\n\r\n%b\r\n\r\n" % (header, block))[1] == payload
