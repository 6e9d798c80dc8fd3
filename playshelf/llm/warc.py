"""Build and parse WARC 1.1 records, and write them to indexed ZIP packages (WACZ)."""

import base64
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

GZIP_WBITS = 16 + zlib.MAX_WBITS
ARCHIVE_FOLDER = "archive/"
INDEX_FOLDER = "indexes/"

# A package is closed once it reaches either limit. Its index is sorted in memory.
PACKAGE_BYTES = 1024**3
PACKAGE_RECORDS = 100_000

_ARCHIVE_NAME = "data.warc.gz"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_CHUNKED_ENCODING_HEADER = re.compile(
    rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE
)
_CHUNK_SIZE = re.compile(rb"(?:\A|\r\n)([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\r\n]*)?\r\n")


class Capture(NamedTuple):
    """The id and URL of a fetched page."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        return _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), self.url or "about:blank"
        )

    def record_id(self, digest: str) -> str:
        name = f"{self.page_id} {self.url!r} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Entry(NamedTuple):
    """An individually compressed WARC record and its index metadata."""

    url: str
    mime: str
    digest: str
    record: bytes


def base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def make_entry(
    capture: Capture, payload: bytes, digest: str, date: str, original: Capture | None
) -> Entry:
    """Build a response record, or a revisit record if `original` already stores the payload."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": (target := capture.target),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d%b" % (len(payload), _BLANK_LINE)
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in non_null_fields.items()),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    mime = "warc/revisit" if original else "text/html"
    return Entry(target, mime, f"sha1:{digest}", zlib.compress(record, 1, GZIP_WBITS))


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into header fields (keyed by lowercase name) and payload."""
    if record.startswith(b"\x1f\x8b"):
        record = zlib.decompress(record, GZIP_WBITS)
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))
    parts = (line.partition(":") for line in lines)
    fields = {
        name.lower(): value.replace("\r\n", "").strip(" \t") for name, _, value in parts
    }
    length = fields.get("content-length", "")
    if not (
        version.startswith("WARC/") and length.isdecimal() and int(length) <= len(rest)
    ):
        raise ValueError("not a whole WARC record")
    block = rest[: int(length)]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, block
    http_headers, _, body = block.partition(_BLANK_LINE)
    return fields, (
        _decode_chunked_body(body)
        if _CHUNKED_ENCODING_HEADER.search(http_headers)
        else body
    )


def write_package(file: BinaryIO, entries: Iterator[Entry], date: str) -> int:
    """Write entries until the package is full or none remain. Return the number written."""
    timestamp = re.sub(r"\D", "", date)
    index = []
    pages = [json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "Pages"})]
    checksum, size = hashlib.sha256(), 0
    with zipfile.ZipFile(file, "w") as package:
        with package.open(
            ARCHIVE_FOLDER + _ARCHIVE_NAME, "w", force_zip64=True
        ) as archive:
            for url, mime, digest, record in entries:
                metadata = {"url": url, "mime": mime, "status": 200, "digest": digest}
                location = {
                    "filename": _ARCHIVE_NAME,
                    "offset": size,
                    "length": len(record),
                }
                index.append(
                    f"{_sort_key(url)} {timestamp} {json.dumps(metadata | location)}"
                )
                pages.append(json.dumps({"url": url, "ts": date}))
                checksum.update(record)
                size += archive.write(record)
                if size >= PACKAGE_BYTES or len(index) >= PACKAGE_RECORDS:
                    break
        resources = [
            _build_resource_descriptor(
                ARCHIVE_FOLDER + _ARCHIVE_NAME, checksum.hexdigest(), size
            )
        ]
        lines_by_path = {
            f"{INDEX_FOLDER}index.cdxj": sorted(index),
            "pages/pages.jsonl": pages,
        }
        for path, lines in lines_by_path.items():
            content = "\n".join([*lines, ""]).encode()
            package.writestr(zipfile.ZipInfo(path), content, zipfile.ZIP_DEFLATED, 1)
            resources.append(
                _build_resource_descriptor(
                    path, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))
    return len(index)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is not validly chunked.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        pos = size_match.end() + size
        chunks.append(body[size_match.end() : pos])
    return body


def _sort_key(url: str) -> str:
    """Return a SURT-style key with the host labels reversed, so a site's pages sort together."""
    host, _, rest = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{rest.partition('#')[0]}"


def _build_resource_descriptor(path: str, sha256: str, size: int) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": size}
