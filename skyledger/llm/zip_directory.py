"""List the members of a ZIP file from its central directory using byte-range reads.

Record layouts follow PKWARE's APPNOTE, including the ZIP64 extensions for large files.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """A record's signature and the struct format of its fixed-size part, skipping unused fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, pos: int = 0) -> tuple[tuple, int]:
        """Return the fields of the record at ``pos`` and the end offset of its fixed-size part."""
        if not data.startswith(self.signature, pos) or pos + self.size > len(data):
            raise ValueError(f"the ZIP record {self.signature!r} is missing or cut")
        return struct.unpack_from(self.layout, data, pos), pos + self.size


_EOCD = _RecordLayout(b"PK\5\6", "<4xHH2xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\6\7", "<4x4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\6\6", "<4x12xII8xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\1\2", "<4x4xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\3\4", "<4x22xHH")
_EXTRA_HEADER = _RecordLayout(b"", "<HH")
_ZIP64_EXTRA_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_CHUNK_BYTES = 1 << 20


class Member(NamedTuple):
    name: str
    method: int
    encrypted: bool
    crc: int
    size: int
    stored_size: int
    header_offset: int


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes from ``file``, starting at ``offset``."""
    if min(offset, length) < 0 or offset + length > file.size():
        raise ValueError(f"{length} bytes at {offset} lie outside the file")
    return file.read_at(length, offset)


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members in directory order. Raises ValueError if the directory is corrupt."""
    entry_count, size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = []
    for _ in range(entry_count):
        fields, pos = _DIRECTORY_ENTRY.unpack(directory, pos)
        (
            flags,
            method,
            crc,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_pos,
        ) = fields
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        extra = directory[pos + name_len : pos + name_len + extra_len]
        resolved_fields = _resolve_zip64_fields([size, stored_size, header_pos], extra)
        members.append(
            Member(name, method, bool(flags & _ENCRYPTED), crc, *resolved_fields)
        )
        pos += name_len + extra_len + comment_len
    return members


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the member's data offset. Its local header and directory entry may differ in size."""
    header = read_range(file, member.header_offset, _LOCAL_HEADER.size)
    (name_len, extra_len), fixed_len = _LOCAL_HEADER.unpack(header)
    return member.header_offset + fixed_len + name_len + extra_len


def stream_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a stored or deflated member's content in chunks, verifying its CRC at the end."""
    if member.encrypted or member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} is encrypted or packed by an unknown method")
    start = read_data_offset(file, member)
    end, crc = start + member.stored_size, 0
    chunk_offsets = range(start, end, _CHUNK_BYTES)
    chunks = (
        read_range(file, pos, min(_CHUNK_BYTES, end - pos)) for pos in chunk_offsets
    )
    for chunk in (
        inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} fails its checksum")


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated streams into chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Read the central directory's entry count, size and offset from the EOCD records."""
    locator_len = _ZIP64_EOCD_LOCATOR.size
    tail_len = min(file.size(), locator_len + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_len, tail_len)
    pos = len(tail) - _EOCD.size + 1
    # The archive comment may contain the signature too; the real record's comment ends at EOF.
    while (
        pos > 0
        and (pos := tail.rfind(_EOCD.signature, 0, pos + len(_EOCD.signature) - 1)) >= 0
    ):
        (*fields, comment_len), end = _EOCD.unpack(tail, pos)
        if end + comment_len != len(tail):
            continue
        if pos >= locator_len and tail.startswith(
            _ZIP64_EOCD_LOCATOR[0], pos - locator_len
        ):
            (offset,), _ = _ZIP64_EOCD_LOCATOR.unpack(tail, pos - locator_len)
            fields, _ = _ZIP64_EOCD.unpack(read_range(file, offset, _ZIP64_EOCD.size))
        disk, directory_disk, entry_count, size, offset = fields
        if disk or directory_disk:
            raise ValueError("the ZIP file spans several disks")
        return entry_count, size, offset
    raise ValueError("no ZIP directory at the end of the file")


def _resolve_zip64_fields(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    pos = 0
    if not overflow_count:
        return values
    while pos + _EXTRA_HEADER.size <= len(extra):
        (tag, length), pos = _EXTRA_HEADER.unpack(extra, pos)
        if tag == _ZIP64_EXTRA_ID and 8 * overflow_count <= length <= len(extra) - pos:
            zip64_values = iter(struct.unpack_from(f"<{overflow_count}Q", extra, pos))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += length
    raise ValueError("a ZIP64 entry lacks its sizes")
