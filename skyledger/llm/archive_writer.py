"""Write pages to ZIP-packaged web archives (WACZ), each a stored WARC file with its CDXJ index.

Each task streams its archives to the shared folder under names unique to the task attempt, and
Spark commits a manifest listing them. Orphaned files from failed or duplicate attempts are not in
the manifest, so they are never read.

Null html is written as an empty payload. A null or empty URL becomes ``urn:page:{page_id}``, and
characters that are invalid in a header are percent-encoded. Every row produces a record, including
duplicate rows.
"""

import hashlib
import json
import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sha1

from skyledger.llm.archive_reader import MANIFEST, resolve_filesystem, list_archives
from skyledger.llm.warc import format_index_line, pack_record
from skyledger.operators.lookup import lookup
from skyledger.sources.folders import Folder
from skyledger.sources.formats import write_files
from skyledger.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000
ARCHIVE_RECORDS = 100_000

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BATCH_ROWS = 256


def write_archives(
    pages_df: DataFrame,
    target: Folder,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_records: int = ARCHIVE_RECORDS,
    gzip_level: int = 1,
) -> DataFrame:
    """Write (page_id, url, html) rows to the new folder ``target`` and return the archive URIs.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets
    the response record, and the others get revisit records that refer to it. Pages are shuffled
    only if there are too many duplicated payloads to broadcast their digests.
    """
    payloads_df = pages_df.selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", sha1("payload"))
    originals_df = materialize(
        payloads_df.filter(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(expr("count(*) AS copies"), expr("max(page_id) AS original_id"))
        .filter("copies > 1")
        .drop("copies")
    )
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    writer = _ArchiveWriter(
        target.make().encoded_uri, captured_at_utc, archive_records, gzip_level
    )
    records_df = lookup(
        payloads_df, originals_df, ["digest"], spread_by="page_id", how="left"
    )
    write_files(records_df.mapInArrow(writer.pack, "archive string"), target / MANIFEST)
    return list_archives(target)


@dataclass(frozen=True)
class _ArchiveWriter:
    folder_uri: str
    captured_at: datetime
    archive_records: int
    gzip_level: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for page in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        for first_page in pages:
            uri = f"{self.folder_uri}/{uuid4().hex}.wacz"
            fs, path = resolve_filesystem(uri)
            with fs.open_output_stream(path, buffer_size=1 << 20) as file:
                with zipfile.ZipFile(file, "w") as archive:
                    self._fill(archive, chain([first_page], pages))
            yield pa.record_batch({"archive": [uri]})

    def _fill(self, archive: zipfile.ZipFile, pages: Iterator[dict]) -> None:
        """Write up to ``archive_records`` pages, followed by the index and package metadata."""
        date = f"{self.captured_at:%Y-%m-%dT%H:%M:%SZ}"
        timestamp = f"{self.captured_at:%Y%m%d%H%M%S}"
        index_lines = []
        offset = 0
        checksum = hashlib.sha256()
        with archive.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for _, page in zip(range(self.archive_records), pages):
                headers, block = _build_warc_record(page, date)
                record = pack_record(headers, block, self.gzip_level)
                entry = {
                    "mime": (
                        "warc/revisit" if headers["WARC-Refers-To"] else "text/html"
                    ),
                    "status": 200,
                    "digest": headers["WARC-Payload-Digest"],
                    "filename": _WARC_NAME,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    format_index_line(headers["WARC-Target-URI"], timestamp, entry)
                )
                checksum.update(record)
                offset += warc.write(record)
        index = "".join(sorted(index_lines)).encode()
        archive.writestr(
            "indexes/index.cdx", index, zipfile.ZIP_DEFLATED, self.gzip_level
        )
        resources = [
            _build_resource_entry(
                f"archive/{_WARC_NAME}", checksum.hexdigest(), offset
            ),
            _build_resource_entry(
                "indexes/index.cdx", hashlib.sha256(index).hexdigest(), len(index)
            ),
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(metadata))


def _build_warc_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a page."""

    def make_record_id(page_id: object) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'urn:page:{page_id}:' + page['digest']).urn}>"

    is_revisit = page["original_id"] not in (None, page["page_id"])
    url = page["url"] or f"urn:page:{page['page_id']}"
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Refers-To": make_record_id(page["original_id"]) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return headers, _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": size}
