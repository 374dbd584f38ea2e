"""Landing directory tree with one multi-line JSON document per file, as written by simple fetchers.

Files are listed and read on the executors. Spark's built-in readers would hold the entire file
index on the driver, and skip empty files and names that start with a dot or an underscore.
"""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    replace,
    url_decode,
)

from skyledger.functions.paths import (
    CITIES_FOLDER,
    parse_path_city,
    parse_path_date,
    parse_path_timestamp,
)
from skyledger.functions.times import date_array
from skyledger.sources import documents
from skyledger.sources.feed import distinct_dates
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Escaped names too long for one path segment are split across several: "first part+/+the rest".
_LONG_NAME = re.compile("[^/]{250}(?=[^/])")
_NAME_SPLIT_MARKER = "+/+"
_FILES_PER_BATCH = 256


@dataclass(frozen=True)
class TreeScan:
    """A summary of each well-typed document, plus the path and ``reason`` for unreadable files."""

    documents: DataFrame
    unreadable: DataFrame


@dataclass(frozen=True)
class LandingTree:
    """Reader for the landing files under ``root``. Missing folders are treated as empty.

    Names are percent-encoded on disk so that spaces and accents are safe on any file system. Set
    ``escaped`` to false for a tree whose names are not encoded.
    """

    root: Folder
    escaped: bool = True

    def files(self) -> DataFrame:
        """Read all files into the schema expected by the load jobs."""
        root_df = self.root.spark.range(1).select(lit(CITIES_FOLDER).alias("path"))
        city_folders_df = self._list(root_df, recursive=False).filter("NOT is_file")
        return self._read(self._list(city_folders_df, recursive=True))

    def files_of(self, cities_df: DataFrame, dates: Sequence[date]) -> DataFrame:
        """Read the files for the given cities and logical dates without listing other folders."""
        city_dates_df = _city_folders(cities_df).select(
            "path", explode(date_array(dates)).alias("day")
        )
        folders_df = city_dates_df.select(concat_ws("/", "path", "day").alias("path"))
        return self._read(
            self._list(
                folders_df, recursive=True, spell=_make_path_encoder(self.escaped)
            )
        )

    def dates_of(self, cities_df: DataFrame) -> list[date]:
        """Return the logical dates for which any of the given cities has a folder."""
        entries_df = self._list(
            _city_folders(cities_df),
            recursive=False,
            spell=_make_path_encoder(self.escaped),
        )
        folders_df = entries_df.select(
            concat(self._unescaped(), lit("/")).alias("folder")
        )
        return distinct_dates(folders_df, parse_path_date("folder"))

    def scan(self) -> TreeScan:
        """Summarize each document and report unreadable files, reading every file once."""
        summaries_df = documents.parse(self.files()).select(
            "file_path",
            parse_path_city("file_path").alias("city"),
            parse_path_date("file_path").alias("logical_date"),
            parse_path_timestamp("file_path").alias("file_stamp"),
            col("stated_latitude").alias("latitude"),
            col("stated_longitude").alias("longitude"),
            expr("bigint(size(times)) AS hour_count"),
            documents.parse_envelope("content", "city STRING")["city"].alias(
                "envelope_city"
            ),
            "defect",
        )
        scanned_df, metrics = materialize_with_metrics(
            summaries_df, unreadable="count(defect)"
        )
        if metrics["unreadable"]:
            log.warning(
                "%d unreadable files under %s", metrics["unreadable"], self.root.uri
            )
        return TreeScan(
            scanned_df.filter("defect IS NULL").drop("defect"),
            scanned_df.filter("defect IS NOT NULL").selectExpr(
                "file_path", "defect AS reason"
            ),
        )

    def _list(
        self, folders_df: DataFrame, recursive: bool, spell: Callable[[str], str] = str
    ) -> DataFrame:
        """List each folder's entries by on-disk ``path``. ``spell`` encodes the input paths."""
        root_uri = _to_arrow_uri(self.root)
        entry_schema = pa.schema(
            {"path": pa.string(), "is_file": pa.bool_(), "modified": pa.int64()}
        )

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base = FileSystem.from_uri(root_uri)
            for batch in batches:
                for folder in (
                    f"{base}/{spell(path)}" for path in batch["path"].to_pylist()
                ):
                    if fs.get_file_info(folder).type == FileType.Directory:
                        entries = fs.get_file_info(
                            FileSelector(folder, recursive=recursive)
                        )
                        rows = [
                            (e.path[len(base) + 1 :], e.is_file, e.mtime_ns)
                            for e in entries
                        ]
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(rows, pa.struct(entry_schema))
                        )

        paths_df = _repartition_across_cores(folders_df.select("path"))
        return paths_df.mapInArrow(
            list_folders, "path STRING, is_file BOOLEAN, modified BIGINT"
        )

    def _read(self, entries_df: DataFrame) -> DataFrame:
        """Read the listed files, repartitioning first to avoid skew from large folders."""
        root_uri = _to_arrow_uri(self.root)

        def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base = FileSystem.from_uri(root_uri)

            def read_file(path: str) -> bytes:
                with fs.open_input_file(f"{base}/{path}") as file:
                    return file.read()

            for batch in batches:
                for start in range(0, len(batch), _FILES_PER_BATCH):
                    chunk = batch.slice(start, _FILES_PER_BATCH)
                    contents = pa.array(
                        map(read_file, chunk["path"].to_pylist()), pa.binary()
                    )
                    yield chunk.append_column("content", contents)

        files_df = _repartition_across_cores(
            entries_df.filter("is_file").select("path", "modified")
        )
        return files_df.mapInArrow(
            read_batches, "path STRING, modified BIGINT, content BINARY"
        ).select(
            self._unescaped().alias("file_path"),
            expr("make_valid_utf8(string(content)) AS content"),
            expr("timestamp_micros(modified DIV 1000) AS landed_at"),
        )

    def _unescaped(self) -> Column:
        if not self.escaped:
            return col("path")
        return url_decode(
            replace(replace("path", lit(_NAME_SPLIT_MARKER)), lit("+"), lit("%2B"))
        )


def write_tree(files_df: DataFrame, root: Folder) -> None:
    """Write one file per row from the executors. Task retries are idempotent."""
    root_uri = _to_arrow_uri(root)
    encode_path = _make_path_encoder(escaped=True)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(root_uri)
        for batch in batches:
            for file in batch.to_pylist():
                if {"", ".", ".."} & set(file["file_path"].split("/")):
                    raise ValueError(
                        f"{file['file_path']!r} is not a path below the root"
                    )
                path = f"{base}/{encode_path(file['file_path'])}"
                fs.create_dir(path.rpartition("/")[0])
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(file["content"].encode())
            yield batch.select(["file_path"])

    rebalanced_df = files_df.select("file_path", "content").hint("rebalance")
    rebalanced_df.mapInArrow(write_batches, "file_path STRING").write.format(
        "noop"
    ).mode("append").save()


def _city_folders(cities_df: DataFrame) -> DataFrame:
    valid_df = cities_df.filter("city RLIKE '^[^/]+$'")
    return valid_df.select(concat(lit(f"{CITIES_FOLDER}/"), "city").alias("path"))


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition across all cores, since Spark would coalesce tasks by the small size of paths."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "path")


def _make_path_encoder(escaped: bool) -> Callable[[str], str]:
    """Return a self-contained on-disk path encoder that can be serialized to the executors."""
    return (
        (lambda path: _LONG_NAME.sub(rf"\g<0>{_NAME_SPLIT_MARKER}", quote(path)))
        if escaped
        else str
    )


def _to_arrow_uri(folder: Folder) -> str:
    return folder.encoded_uri.replace("s3a://", "s3://", 1)
