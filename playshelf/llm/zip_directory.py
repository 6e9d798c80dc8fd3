"""Locate and read the members of a ZIP or ZIP64 file by byte ranges, without extracting them.

Record layouts follow PKWARE's APPNOTE, sections 4.3 and 4.5.3.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
READ_BYTES = 1024**2

# Signature and struct layout of each record type. Unused fields are skipped.
_END = b"PK\x05\x06", struct.Struct("<10xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_END = b"PK\x06\x06", struct.Struct("<32xQQQ")
_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_ZIP64_FIELD = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800


class Member(NamedTuple):
    name: str
    method: int
    crc: int
    stored_bytes: int
    header_offset: int


class ZipPackage:
    """ZIP reader that reads only the file's tail, central directory and requested members."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        count, size, offset = self._directory_place()
        directory = file.read_at(size, offset)
        self.members = {
            member.name: member for member in _parse_directory_entries(directory, count)
        }

    def data_offset(self, member: Member) -> int:
        """Return the data offset from the local header, which may differ from the directory."""
        size = _LOCAL_HEADER[1].size
        header = self._file.read_at(size, member.header_offset)
        return member.header_offset + size + sum(_unpack(_LOCAL_HEADER, header))

    def chunks(self, member: Member) -> Iterator[bytes]:
        """Yield a member's content in chunks, then verify its checksum."""
        if member.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{member.name} is compressed by the unknown method {member.method}"
            )
        start = self.data_offset(member)
        end = start + member.stored_bytes
        raw_chunks = (
            self._file.read_at(min(READ_BYTES, end - offset), offset)
            for offset in range(start, end, READ_BYTES)
        )
        crc = 0
        for chunk in (
            inflate(raw_chunks, -zlib.MAX_WBITS)
            if member.method == DEFLATED
            else raw_chunks
        ):
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != member.crc:
            raise ValueError(f"{member.name} does not match its checksum")

    def _directory_place(self) -> tuple[int, int, int]:
        """Read the entry count, size and offset from the end of central directory record."""
        (signature, layout), locator_size = _END, _ZIP64_LOCATOR[1].size
        length = min(self._file.size(), locator_size + layout.size + 0xFFFF)
        tail = self._file.read_at(length, self._file.size() - length)
        pos = len(tail) - layout.size
        while pos >= 0 and (pos := tail.rfind(signature, 0, pos + len(signature))) >= 0:
            *directory_info, comment_bytes = layout.unpack_from(tail, pos)
            if pos + layout.size + comment_bytes == len(tail):
                if pos >= locator_size and tail.startswith(
                    _ZIP64_LOCATOR[0], pos - locator_size
                ):
                    (offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_size)
                    directory_info = _unpack(
                        _ZIP64_END, self._file.read_at(_ZIP64_END[1].size, offset)
                    )
                return tuple(directory_info)
            pos -= 1
        raise ValueError("no ZIP directory: the file is cut off or of another kind")


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, READ_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def _parse_directory_entries(directory: bytes, count: int) -> Iterator[Member]:
    pos = 0
    for _ in range(count):
        flags, method, crc, stored_bytes, size, *lengths, offset = _unpack(
            _ENTRY, directory, pos
        )
        name_start = pos + _ENTRY[1].size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, stored_bytes, offset = _resolve_zip64_values(
            [size, stored_bytes, offset], extra
        )
        yield Member(name, method, crc, stored_bytes, offset)
        pos = name_start + sum(lengths)


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    if not (n_sentinels := values.count(_ZIP64_SENTINEL)):
        return values
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD and 8 * n_sentinels <= length <= len(extra) - 4:
            zip64_values = iter(struct.unpack_from(f"<{n_sentinels}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    raise ValueError("a ZIP entry lacks its ZIP64 field")


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if len(data) < offset + layout.size or not data.startswith(signature, offset):
        raise ValueError(
            f"a ZIP record that should start with {signature!r} is damaged"
        )
    return layout.unpack_from(data, offset)
