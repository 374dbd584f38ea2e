"""File-backed catalog tables for each write pattern that the jobs use.

Every write is staged in a new folder and renamed into place when complete, and only then is the
catalog updated. An interrupted job therefore leaves the previous state readable, and a write whose
name already exists is known to be committed. Files are never overwritten or deleted. Each table
supports only one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, struct, to_json
from pyspark.sql.types import StructType

from skyledger.schemas import conform_to_schema
from skyledger.sources.folders import Folder
from skyledger.sources.formats import (
    OPTIONS,
    cluster_for_write,
    create_local_df,
    read_folders,
    read_parquet,
    write_files,
    write_observing,
)

# Stores a relation's folder as hex, since Spark redacts values that look like a URL or secret.
_FOLDER_PROPERTY = "skyledger.folder"
_SOURCES_FILE = "_sources.json"
_PATCHES_DIR = "_patches"
_SLICE_COLUMN = "slice"


class ForeignTableError(RuntimeError):
    """A relation with the requested name exists but was not created by this warehouse."""


def quote(text: object) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_table_folder(spark: SparkSession, name: str) -> Folder | None:
    """Return an existing relation's folder, or None if this library did not create it."""
    hex_uri = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
        _FOLDER_PROPERTY
    )
    return Folder(spark, bytes.fromhex(hex_uri).decode()) if hex_uri else None


def _write_sources_manifest(staging_dir: Folder, sources: Collection[str]) -> None:
    staging_dir.write_text_in_place(_SOURCES_FILE, json.dumps(sorted(sources)))


@dataclass
class Table:
    """Base class for a catalog table with a declared schema and a storage folder."""

    name: str
    schema: StructType
    folder: Folder
    description: str | None = field(default=None, kw_only=True)

    def __post_init__(self) -> None:
        if self.exists() and get_table_folder(self.spark, self.name) != self.folder:
            raise ForeignTableError(
                f"{self.name} exists already; choose another database"
            )
        self._declared: set[str] = set()
        self._publish()

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def superseded(self) -> list[Folder]:
        """Return folders that new readers no longer use, for cleanup by storage retention rules."""
        return []

    def _publish(self) -> None:
        """Sync the catalog with the current contents of the table's folder."""

    @property
    def _properties(self) -> str:
        comment = f"COMMENT {quote(self.description)} " if self.description else ""
        return f"{comment}TBLPROPERTIES ('{_FOLDER_PROPERTY}' = '{self.folder.uri.encode().hex()}')"

    def _point_table(
        self,
        name: str,
        location: Folder,
        file_format: str = "parquet",
        schema: StructType | None = None,
    ) -> None:
        """Create a table at ``location``, or update its location and add any missing columns."""
        schema, sql = schema or self.schema, self.spark.sql
        if name in self._declared or self.spark.catalog.tableExists(name):
            sql(f"ALTER TABLE {name} SET LOCATION {quote(location.uri)}")
            existing_cols = (
                schema.names
                if name in self._declared
                else self.spark.table(name).columns
            )
            if missing_cols := [
                column for column in schema if column.name not in existing_cols
            ]:
                sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({StructType(missing_cols).toDDL()})"
                )
        else:
            sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING {file_format} {self._properties} "
                f"OPTIONS (recursiveFileLookup 'true') LOCATION {quote(location.uri)}"
            )
        self._declared.add(name)

    def _replace_view(self, query: str) -> None:
        columns = ", ".join(
            f"{column.name} COMMENT {quote(column.metadata.get('comment', ''))}"
            for column in self.schema
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} ({columns}) {self._properties} AS {query}"
        )


@dataclass
class View(Table):
    """A SQL view, which stores no data and is registered in the catalog by ``define``."""

    def define(self, query: str) -> None:
        self._replace_view(query)


@dataclass
class AppendTable(Table):
    """An append-only table. Each named part is added under ``parts`` atomically, at most once."""

    def __post_init__(self) -> None:
        self.parts = (
            self.folder.newest_version() or self.folder.next_version("parts").make()
        )
        super().__post_init__()

    def has(self, part: str) -> bool:
        return (self.parts / part).exists()

    def append(self, df: DataFrame, part: str) -> int:
        """Append ``df`` unless ``part`` already exists, and return the number of rows written."""
        df, row_count = self.as_stored(df), 0
        if not self.has(part):
            with (self.parts / part).staged() as staging_dir:
                row_count = write_observing(df, staging_dir, added="count(*)")["added"]
        self._publish()
        return row_count

    def append_unseen(self, df: DataFrame, part: str) -> int:
        """Deduplicate ``df`` against the existing parts by row hash, then ``append`` it."""
        if self.parts.names():
            row_hash = sha2(to_json(struct(*self.schema.names), OPTIONS["json"]), 256)
            existing_hashes_df = self.read().select(row_hash.alias("seen"))
            df = df.join(existing_hashes_df, row_hash == F.col("seen"), "left_anti")
        return self.append(df, part)

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema of the table's files."""
        return conform_to_schema(df, self.schema)

    def read_part(self, *parts: str) -> DataFrame:
        return read_folders(
            self.spark, (self.parts / part for part in parts), self.schema
        )

    @contextmanager
    def rewritten(self, label: str) -> Iterator[Folder]:
        """Yield a staging folder whose parts replace all existing ones if the block succeeds.

        Concurrent appends are not allowed. Existing part names are kept so appends stay idempotent.
        """
        version = self.folder.next_version(label)
        with version.staged() as staging_dir:
            yield staging_dir.make()
            for part in self.parts.names():
                (staging_dir / part).make()
        self.parts = version
        self._publish()

    def superseded(self) -> list[Folder]:
        old_versions = [self.folder / version for version in self.folder.names()[:-1]]
        return [version / part for version in old_versions for part in version.names()]

    def _publish(self) -> None:
        self._point_table(self.name, self.parts)


class StagedWrite(NamedTuple):
    """Data that has been written for a table but not yet published."""

    folder: Folder
    rows: DataFrame
    row_count: int


@dataclass
class SnapshotTable(Table):
    """A table that is replaced in full, and registered in the catalog on its first write.

    A snapshot partitioned into slices can also be patched, a few slices at a time. Each patch is
    written in full and then swapped in. If the swap is interrupted, the next writer completes it.
    """

    def has(self, label: str) -> bool:
        return self.folder.has_version(label)

    def is_built(self) -> bool:
        return self.folder.newest_version() is not None

    def read(self) -> DataFrame:
        return (
            super().read()
            if self.is_built()
            else create_local_df(self.spark, [], self.schema)
        )

    def replace(
        self,
        df: DataFrame,
        label: str = "rebuild",
        audit: Callable[[DataFrame], object] | None = None,
        sources: Collection[str] | None = None,
    ) -> int:
        """Replace the snapshot with ``df``, record its ``sources`` and return the row count.

        ``audit`` runs on the staged data before it is published and may raise to abort the write.
        """
        with self.folder.next_version(label).staged() as staging_dir:
            metrics = write_observing(
                conform_to_schema(df, self.schema), staging_dir, written="count(*)"
            )
            if audit:
                audit(read_parquet(staging_dir, self.schema))
            if sources is not None:
                _write_sources_manifest(staging_dir, sources)
        self._publish()
        return metrics["written"]

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage ``df``, unpublished, until the application ends. Extra columns are allowed."""
        conform_to_schema(df.select(*self.schema.names), self.schema)
        staging_dir = (self.folder / "_drafts").make_temporary() / "rows"
        metrics = write_observing(df, staging_dir, written="count(*)")
        return StagedWrite(
            staging_dir, read_parquet(staging_dir, df.schema), metrics["written"]
        )

    def adopt(self, staged_write: StagedWrite) -> int:
        """Publish a staged write as the snapshot without rewriting it, and return its row count."""
        staged_write.folder.move_to(self.folder.next_version("rebuild"))
        self._publish()
        return staged_write.row_count

    def replace_in_slices(
        self, df: DataFrame, partition_by: str, sources: Collection[str]
    ) -> None:
        """Replace the snapshot with one slice per ``partition_by`` value and record ``sources``."""
        with self.folder.next_version("sliced").staged() as staging_dir:
            self._write_slices(df, partition_by, staging_dir)
            _write_sources_manifest(staging_dir, sources)
        self._publish()

    def patch(self, df: DataFrame, partition_by: str, sources: Collection[str]) -> None:
        """Replace the slices present in ``df``, leaving the files of other slices unchanged."""
        with (self.folder.newest_version() / _PATCHES_DIR).next_version(
            "patch"
        ).staged() as staging_dir:
            self._write_slices(df, partition_by, staging_dir / "new")
            _write_sources_manifest(staging_dir, sources)
        self._publish()

    def sources(self) -> set[str] | None:
        """Return the sources of the current snapshot, or None if they were not recorded."""
        self._publish()
        version = self.folder.newest_version()
        if not version or not (version / _SOURCES_FILE).exists():
            return None
        manifest_dir = (version / _PATCHES_DIR).newest_version() or version
        return set(json.loads(manifest_dir.read_text(_SOURCES_FILE)))

    def read_slices(self, values: Iterable[object]) -> DataFrame:
        version = self.folder.newest_version()
        slices = (version / f"{_SLICE_COLUMN}={value}" for value in values)
        return read_folders(self.spark, slices, self.schema)

    def superseded(self) -> list[Folder]:
        versions = [self.folder / version for version in self.folder.names()]
        patch_roots = [version / _PATCHES_DIR for version in versions[-1:]]
        return versions[:-1] + [
            root / name / "old" for root in patch_roots for name in root.names()
        ]

    def _write_slices(self, df: DataFrame, partition_by: str, target: Folder) -> None:
        sliced_df = conform_to_schema(df, self.schema).withColumn(
            _SLICE_COLUMN, F.col(partition_by)
        )
        write_files(
            cluster_for_write(sliced_df, _SLICE_COLUMN),
            target,
            partition_by=_SLICE_COLUMN,
        )

    def _publish(self) -> None:
        if latest_version := self.folder.newest_version():
            if patch := (latest_version / _PATCHES_DIR).newest_version():
                patch.swap_into(latest_version)
            self._point_table(self.name, latest_version)


@dataclass
class PartitionedTable(Table):
    """A table that supports replacing multiple partitions atomically.

    The files belong to the table ``{name}_versions``, partitioned by version and ``partition_by``.
    ``name`` is a view over the latest version of each partition. It derives the ``implied`` columns
    (named SQL expressions) from the partition value, so filters on them also prune partitions.
    """

    partition_by: str
    file_format: str = "parquet"
    sort_by: tuple[str, ...] = ()
    implied: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._values_by_version: dict[str, list[str]] = {}
        self._registered: set[tuple[str, str]] = set()
        options = {"mode": "FAILFAST", **OPTIONS[self.file_format]}
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name}_versions "
            f"({self.schema.toDDL()}, version STRING) USING {self.file_format} "
            f"OPTIONS ({', '.join(f'{key} {quote(value)}' for key, value in options.items())}) "
            f"PARTITIONED BY (version, {self.partition_by}) LOCATION {quote(self.folder.uri)}"
        )
        super().__post_init__()

    def has(self, label: str) -> bool:
        return self.folder.has_version(label)

    def partitions(self) -> dict[str, str]:
        """Map each partition value, as a string, to its current version."""
        return dict(self._stored())

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        return self.read().filter(self._among(values))

    def replace(
        self,
        df: DataFrame,
        label: str,
        *,
        arranged: bool = False,
        carried: DataFrame | None = None,
        also_empty: Iterable[object] = (),
    ) -> None:
        """Replace the partitions present in ``df`` and truncate any others in ``also_empty``.

        ``carried`` holds extra rows already clustered by partition, such as rows read from storage.
        They are written without a shuffle. Set ``arranged`` if ``df`` is already clustered too.
        """
        df = conform_to_schema(df, self.schema)
        if not arranged:
            df = cluster_for_write(df, self.partition_by, self.sort_by)
        if carried is not None:
            df = df.unionByName(carried)
        with self.folder.next_version(label).staged() as staging_dir:
            write_files(
                df,
                staging_dir,
                self.file_format,
                self.partition_by,
                **self.write_options,
            )
            for value in also_empty:
                (staging_dir / f"{self.partition_by}={value}").make()
        self._publish()

    def superseded(self) -> list[Folder]:
        current = self.partitions().items()
        return [
            self._location(*entry) for entry in self._stored() if entry not in current
        ]

    def _among(self, values: Iterable[object]) -> str:
        literals = ", ".join(map(quote, values))
        return f"{self.partition_by} IN ({literals})" if literals else "false"

    def _location(self, value: str, version: str) -> Folder:
        return self.folder / version / f"{self.partition_by}={value}"

    def _stored(self) -> list[tuple[str, str]]:
        """List (value, version) pairs on disk, oldest first. Cached, as versions are immutable."""
        versions = self.folder.names()
        cache = self._values_by_version
        for version in set(versions) - set(cache):
            cache[version] = [
                name.partition("=")[2] for name in (self.folder / version).names()
            ]
        return [(value, version) for version in versions for value in cache[version]]

    def _publish(self) -> None:
        current = self.partitions().items()
        partition_specs = " ".join(
            f"PARTITION (version = {quote(version)}, {self.partition_by} = {quote(value)}) "
            f"LOCATION {quote(self._location(value, version).uri)}"
            for value, version in current - self._registered
        )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.name}_versions ADD IF NOT EXISTS {partition_specs}"
            )
        self._registered = set(current)

        current_values_by_version = defaultdict(list)
        for value, version in current:
            current_values_by_version[version].append(value)
        is_current = " OR ".join(
            f"version = {quote(version)} AND {self._among(values)}"
            for version, values in current_values_by_version.items()
        )
        columns = ", ".join(
            f"{self.implied.get(col, col)} AS {col}" for col in self.schema.names
        )
        self._replace_view(
            f"SELECT {columns} FROM {self.name}_versions WHERE {is_current or 'false'}"
        )


@dataclass
class LogTable(Table):
    """A metadata log with one small JSON file per record, written without starting a Spark job."""

    def record(self, section: str, entry: Mapping[str, Any]) -> None:
        folder = self.folder / section
        folder.write_text(
            f"{len(folder.names()):09d}.json", json.dumps(entry, default=str)
        )

    def entries(self, section: str) -> list[dict[str, Any]]:
        """Return the records in a section, oldest first."""
        folder = self.folder / section
        return [json.loads(folder.read_text(name)) for name in folder.names()]

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return super().read()

    def read_section(self, section: str) -> DataFrame:
        return self.spark.read.schema(self.schema).json((self.folder / section).uri)

    def _publish(self) -> None:
        self._point_table(self.name, self.folder, "json")
