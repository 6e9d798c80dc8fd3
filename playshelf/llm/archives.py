"""Write web pages to ZIP-packaged WARC archives, and read records back by byte range.

Packages are read without extraction. Their indexes are loaded into a filterable DataFrame, and
the selected records are fetched by parallel tasks, even within a single large package.
Tasks access packages through PyArrow file systems: shared mounts, HDFS, S3 and GCS.
"""

import itertools
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.llm import warc
from playshelf.llm.tasks import map_rows, sanitize_utf8
from playshelf.llm.zip_directory import STORED, ZipPackage, inflate
from playshelf.operators.spread import skew_join
from playshelf.sources.folder import Folder
from playshelf.sources.scratch import materialize, output_folder

# Records starting in the same byte range of this size go to one task, which coalesces nearby reads.
READ_RANGE_BYTES = 1024**2
TASK_BYTES = 64 * 1024**2

# Reading through a gap of up to this size is cheaper than issuing another request.
MAX_GAP_BYTES = 64 * 1024

_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, original_id string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def write_packages(
    pages: DataFrame,
    output_dir: str | None = None,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return each package's path and n_records.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest
    page_id (nulls last, ties broken by URL) becomes a response record, and the rest become revisit
    records. Exact duplicates of that row are also responses. Null html is written as an empty
    payload and a null URL as about:blank. Other columns are ignored. Empty input yields no packages.

    Each task attempt writes uniquely named files, and only those from successful attempts are
    returned. Use the returned paths: the folder may also contain orphan files from lost executors.
    """
    spark = pages.sparkSession
    output_path = Folder(spark, output_folder(spark, output_dir)).full_path()
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.unhex(F.sha1(payload)).alias("sha1"),
        F.col("page_id").cast("long"),
        sanitize_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    first_page = F.min(F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url"))
    originals = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(first_page.alias("first"), F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    rows = skew_join(
        rows, materialize(originals, "originals"), ["sha1"], ["page_id"], "left"
    )

    def build_entry(
        digest: bytes,
        page_id: int | None,
        url: str | None,
        body: bytes,
        first_page: dict | None,
    ):
        capture = warc.Capture(page_id, url)
        original = first_page and warc.Capture(first_page["page_id"], first_page["url"])
        original = None if original == capture else original
        return warc.make_entry(capture, body, warc.base32(digest), warc_date, original)

    def write_partition(partition: Iterator[tuple]):
        entries = itertools.starmap(build_entry, partition)
        for first_entry in entries:
            fs, path = _resolve_filesystem(output_path)
            filename = f"{uuid.uuid4().hex}.wacz"
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{filename}", buffer_size=READ_RANGE_BYTES
            ) as file:
                count = warc.write_package(
                    file, itertools.chain([first_entry], entries), warc_date
                )
            yield f"{output_path}/{filename}", count

    rows = rows.select("sha1", "page_id", "url", "payload", "first")
    return materialize(
        map_rows(rows, write_partition, "package string, n_records long"), "packages"
    )


def read_indexes(packages: DataFrame) -> DataFrame:
    """Return one row per record in each `package`: package, url, mime, digest, offset and length.

    Offsets are relative to the start of the package. Indexes are the plain or gzipped CDXJ files
    in its index folder. Null paths are skipped and duplicate paths are read once. Raises an error
    with the package path if a package is corrupt, has no index or has a compressed archive member.
    """

    def read_partition(paths: Iterator[tuple]):
        for (path,) in paths:
            with _open_input_file(path) as file:
                try:
                    yield from (
                        (path, *entry)
                        for entry in _iter_index_entries(ZipPackage(file))
                    )
                except (ValueError, KeyError, zlib.error) as error:
                    raise ValueError(f"{path} cannot be read: {error!r}") from error

    parallelism = packages.sparkSession.sparkContext.defaultParallelism
    paths = (
        packages.select("package")
        .dropna()
        .repartition(2 * parallelism, "package")
        .distinct()
    )
    schema = "package string, url string, mime string, digest string, offset long, length long"
    return materialize(map_rows(paths, read_partition, schema), "archive-index")


def read_records(index: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Fetch the records referenced by index rows from `read_indexes`.

    Returns page_id, url, record_id, record_type, original_id (the id of the record a revisit refers
    to), payload_bytes, payload_digest (base32 SHA-1) and, optionally, payload. The last three
    describe the bytes actually read and are null for revisits; see `resolve_revisits`. A corrupt
    record raises an error with its package path and byte offset.
    """

    def read_partition(locations: Iterator[tuple]):
        for path, package_rows in itertools.groupby(locations, itemgetter(0)):
            with _open_input_file(path) as file:
                for offset, record in _read_byte_ranges(
                    file, (row[1:] for row in package_rows)
                ):
                    try:
                        yield _build_record_row(
                            *warc.parse_record(record), with_payloads
                        )
                    except (ValueError, zlib.error) as error:
                        raise ValueError(
                            f"{path} is damaged at byte {offset}: {error}"
                        ) from error

    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(total_bytes / TASK_BYTES),
        min(2 * parallelism, total_bytes // READ_RANGE_BYTES + 1),
    )
    locations = (
        index.select("package", "offset", "length")
        .repartition(n_partitions, "package", F.expr(f"offset DIV {READ_RANGE_BYTES}"))
        .sortWithinPartitions("package", "offset")
    )
    records = map_rows(locations, read_partition, _RECORD_SCHEMA)
    return records if with_payloads else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its original to fill in the payload columns and refers_to (its page_id).

    These columns remain null if the original is not in `records`.
    """
    records = materialize(records, "records")
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    is_revisit = F.col("original_id").isNotNull()
    revisits = records.where(is_revisit).drop(*payload_cols)
    revisit_counts = revisits.groupBy("original_id").agg(F.count("*").alias("n_rows"))
    originals = (
        records.selectExpr(
            "record_id AS original_id", "page_id AS refers_to", *payload_cols
        )
        .join(revisit_counts, "original_id")
        .dropDuplicates(["original_id"])
    )
    originals = materialize(originals, "revisited")
    resolved = skew_join(revisits, originals, ["original_id"], ["record_id"], "left")
    return records.where(~is_revisit).unionByName(
        resolved.drop("n_rows"), allowMissingColumns=True
    )


def _iter_index_entries(package: ZipPackage) -> Iterator[tuple]:
    indexes = [
        member
        for name, member in package.members.items()
        if re.fullmatch(rf"{warc.INDEX_FOLDER}.*\.cdxj?(\.gz)?", name)
    ]
    if not indexes:
        raise ValueError("it has no index")
    data_offsets = {}
    for index in indexes:
        chunks = package.chunks(index)
        for line in _iter_lines(
            inflate(chunks, warc.GZIP_WBITS) if index.name.endswith(".gz") else chunks
        ):
            if not line.strip() or line.startswith(b"!meta "):
                continue
            entry = json.loads(line.split(b" ", 2)[-1].decode())
            archive = package.members[warc.ARCHIVE_FOLDER + entry["filename"]]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if (
                archive.method != STORED
                or not 0 <= offset <= archive.stored_bytes - length
            ):
                raise ValueError(
                    f"{archive.name} is compressed or lacks bytes {offset}+{length}"
                )
            if archive not in data_offsets:
                data_offsets[archive] = package.data_offset(archive)
            yield *map(entry.get, ("url", "mime", "digest")), data_offsets[
                archive
            ] + offset, length


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _read_byte_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, bytes) for ascending (offset, length) ranges, coalescing nearby reads."""
    for _, bucket in itertools.groupby(
        ranges, lambda byte_range: byte_range[0] // READ_RANGE_BYTES
    ):
        batches = []
        for offset, length in bucket:
            if not batches or offset - sum(batches[-1][-1]) > MAX_GAP_BYTES:
                batches.append([])
            batches[-1].append((offset, length))
        for batch in batches:
            start = batch[0][0]
            data = file.read_at(max(map(sum, batch)) - start, start)
            for offset, length in batch:
                yield offset, data[offset - start : offset - start + length]


def _build_record_row(
    headers: dict[str, str], payload: bytes, with_payload: bool
) -> tuple:
    page_id = int(headers["page-id"]) if "page-id" in headers else None
    metadata = page_id, *map(
        headers.get, ("warc-target-uri", "warc-record-id", "warc-type")
    )
    if headers.get("warc-type") == "revisit":
        return *metadata, headers.get("warc-refers-to"), None, None, None
    digest = warc.base32(sha1(payload).digest())
    return *metadata, None, len(payload), digest, payload if with_payload else None


def _open_input_file(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the file system for `path` and the path within it.

    Local paths are handled separately: Hadoop's unescaped, single-slash form is not a valid URI.
    """
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path)
