"""Serialise and parse individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import json
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

GZIP_WINDOW_BITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_HOST_AND_REST = re.compile(r"[a-z]+://(?:www\.)?([^/?#]*)/?([^#]*)")


class Record(NamedTuple):
    """A parsed WARC record. Header names are lower-cased and ``payload`` excludes HTTP headers."""

    headers: dict[str, str]
    payload: bytes


def pack_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialise a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        GZIP_WINDOW_BITS,
    )


def unpack_record(data: bytes) -> Record:
    """Parse a plain or gzipped record. Raises ValueError or zlib.error if it is corrupt."""
    if data.startswith(_GZIP_MAGIC):
        data = zlib.decompress(data, GZIP_WINDOW_BITS)
    header_bytes, _, body = data.partition(_BLANK_LINE)
    version, *lines = _FOLDED_LINE.sub(
        " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not 0 <= length <= len(body):
        raise ValueError("the record is cut or has no length")
    payload_start = 0
    if headers.get("content-type", "").startswith("application/http"):
        http_header_end = _HTTP_HEAD_END.search(body, 0, length)
        payload_start = http_header_end.end() if http_header_end else length
    return Record(headers, body[payload_start:length])


def format_index_line(url: str, timestamp: str, fields: Mapping[str, object]) -> str:
    """Format a CDXJ line. The SURT-style key reverses the host so that a site's URLs sort together."""
    key = url.lower()
    if parts := _HOST_AND_REST.match(key):
        key = f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}"
    return f"{key} {timestamp} {json.dumps({'url': url, **fields})}\n"


def parse_index_line(line: bytes) -> tuple[str, str, int, int]:
    """Parse a CDXJ line into (url, filename, offset, length). Raises ValueError if any is missing."""
    try:
        fields = json.loads(line.split(b" ", 2)[2])
        url = str(fields["url"])
        filename = str(fields["filename"])
        return url, filename, int(fields["offset"]), int(fields["length"])
    except (LookupError, TypeError, OverflowError) as error:
        raise ValueError(
            "not a CDXJ line with url, filename, offset and length"
        ) from error
