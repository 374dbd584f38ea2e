"""Read WARC records directly from ZIP-packaged web archives (WACZ) without extracting them.

``locate_records`` reads each archive's ZIP directory and indexes and returns every record's byte
range. The result can be filtered, for example by URL. ``read_records`` distributes the ranges
across tasks, so a large archive is read in parallel, and fetches nearby records in one request.

Corrupt data never fails the job and is never silently dropped: an unreadable archive, index line
or record produces a row with an ``error``. Storage errors are raised so that Spark can retry.
Null and duplicate archive names are ignored.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha1
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.warc import GZIP_WINDOW_BITS, parse_index_line, unpack_record
from skyledger.llm.zip_directory import (
    STORED,
    Member,
    read_data_offset,
    inflate,
    read_directory,
    stream_member,
)
from skyledger.operators.lookup import lookup
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import materialize

MANIFEST = "manifest"
RANGE_BYTES = 2 << 20

_WARC_MEMBER_PATTERN = re.compile(r"(?:archive/)?(.*\.warc(?:\.gz)?)")
_INDEX_MEMBER_PATTERN = re.compile(r".*\.cdxj?(\.gz)?")
_BATCH_ROWS, _BATCH_BYTES = 4096, 8 << 20
# Maps output columns to the WARC headers they are read from.
_HEADER_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
    "declared_digest": "warc-payload-digest",
}
_LOCATION_FIELDS = {
    "archive": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "url": pa.string(),
}
_LOCATION_SCHEMA = pa.schema({**_LOCATION_FIELDS, "error": pa.string()})
_RECORD_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        **dict.fromkeys(_HEADER_BY_COLUMN, pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def list_archives(folder: Folder) -> DataFrame:
    """List ``archive`` URIs from the folder's manifest, falling back to a recursive listing."""
    reader = folder.spark.read
    if (folder / MANIFEST).exists():
        return reader.schema("archive string").parquet((folder / MANIFEST).uri)
    files_df = reader.load(
        folder.uri, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select(col("_metadata.file_path").alias("archive"))


def locate_records(archives_df: DataFrame) -> DataFrame:
    """Return (archive, offset, length, url, error) for every index entry of each ``archive``."""
    uris_df = archives_df.select("archive").dropna()
    partitioned_df = uris_df.repartition(
        _num_partitions(archives_df), "archive"
    ).distinct()
    return partitioned_df.mapInArrow(
        _locate_partition_records, from_arrow_schema(_LOCATION_SCHEMA)
    )


def read_records(locations_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the main headers and ``payload`` at each location. Revisits have an empty payload.

    Records that start in the same ``range_bytes``-sized range of an archive are fetched together.
    """
    return (
        locations_df.select(
            *_LOCATION_SCHEMA.names, expr(f"offset DIV {range_bytes} AS stretch")
        )
        .repartition(_num_partitions(locations_df), "archive", "stretch")
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(_read_partition_records, from_arrow_schema(_RECORD_SCHEMA))
    )


def summarize_payloads(records_df: DataFrame) -> DataFrame:
    """Replace each payload with ``payload_bytes`` and ``payload_sha1``, resolving revisits.

    A revisit gets both columns, plus ``original_page_id``, from the record it refers to. They are
    null if that record is not in ``records_df``.
    """
    payload = expr("if(record_type = 'revisit', NULL, payload)")
    summary_df = materialize(
        records_df.select(
            *(name for name in _RECORD_SCHEMA.names if name != "payload"),
            F.length(payload).cast("long").alias("payload_bytes"),
            sha1(payload).alias("payload_sha1"),
        )
    )
    is_revisit = expr("record_type <=> 'revisit'")
    originals_df = summary_df.where(~is_revisit).selectExpr(
        "record_id AS refers_to",
        "payload_bytes",
        "payload_sha1",
        "page_id AS original_page_id",
    )
    revisits_df = summary_df.where(is_revisit).drop("payload_bytes", "payload_sha1")
    resolved_df = lookup(
        revisits_df,
        originals_df.distinct(),
        ["refers_to"],
        spread_by="offset",
        how="left",
    )
    return summary_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _num_partitions(df: DataFrame) -> int:
    """Return a fixed partition count, since AQE would coalesce by data size, not by workload."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _locate_partition_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["archive"].to_pylist()):
        fs, path = resolve_filesystem(uri)
        with fs.open_input_file(path) as file:
            yield from _to_record_batches(
                ({"archive": uri, **row} for row in _locate_archive_records(file)),
                _LOCATION_SCHEMA,
            )


def _locate_archive_records(file: pa.NativeFile) -> Iterator[dict]:
    try:
        members, extents = read_directory(file), {}
        for member in members:
            if not (warc_match := _WARC_MEMBER_PATTERN.fullmatch(member.name)):
                continue
            if member.method == STORED and not member.encrypted:
                extents[warc_match[1]] = read_data_offset(file, member), member.size
            else:
                yield {"error": f"{member.name} is not stored as it is"}
        unindexed = {name for name, (_, size) in extents.items() if size}
        for line in _read_index_lines(file, members):
            try:
                url, name, offset, length = parse_index_line(line)
                start, size = extents.get(name, (0, 0))
                if not 0 <= offset < offset + length <= size:
                    raise ValueError(f"{url} lies in no stored WARC member")
                unindexed.discard(name)
                yield {"offset": start + offset, "length": length, "url": url}
            except ValueError as error:
                yield {"error": str(error)}
        yield from ({"error": f"{name} is in no index"} for name in sorted(unindexed))
    except (ValueError, zlib.error) as error:
        yield {"error": str(error)}


def _read_index_lines(file: pa.NativeFile, members: list[Member]) -> Iterator[bytes]:
    for member in members:
        if index_match := _INDEX_MEMBER_PATTERN.fullmatch(member.name):
            chunks = stream_member(file, member)
            partial_line = b""
            for chunk in (
                inflate(chunks, GZIP_WINDOW_BITS) if index_match[1] else chunks
            ):
                *lines, partial_line = (partial_line + chunk).split(b"\n")
                yield from filter(_is_index_entry, lines)
            yield from filter(_is_index_entry, [partial_line])


def _is_index_entry(line: bytes) -> bool:
    return bool(line.strip()) and not line.startswith(b"!")


def _read_partition_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    locations = (location for batch in batches for location in batch.to_pylist())
    for uri, archive_rows in groupby(locations, itemgetter("archive")):
        fs, path = resolve_filesystem(uri)
        with fs.open_input_file(path) as file:
            for range_id, range_rows in groupby(archive_rows, itemgetter("stretch")):
                records = (
                    range_rows
                    if range_id is None
                    else _read_byte_range(file, list(range_rows))
                )
                yield from _to_record_batches(records, _RECORD_SCHEMA)


def _read_byte_range(file: pa.NativeFile, locations: list[dict]) -> Iterator[dict]:
    range_start = locations[0]["offset"]
    range_end = max(location["offset"] + location["length"] for location in locations)
    data = file.read_at(range_end - range_start, range_start)
    for location in locations:
        start = location["offset"] - range_start
        try:
            headers, payload = unpack_record(data[start : start + location["length"]])
            fields = {
                column: headers.get(header)
                for column, header in _HEADER_BY_COLUMN.items()
            }
            yield {**location, **fields, "payload": payload}
        except (ValueError, zlib.error) as error:
            yield {**location, "error": str(error)}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b""))
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
