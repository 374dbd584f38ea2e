"""Warehouse databases, tables and their storage locations."""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.schemas import Measure
from skyledger.sources.bronze_table import HISTORY_POINTER, BronzeTable
from skyledger.sources.feed import HISTORY, Feed
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import output_folder
from skyledger.sources.tables import SnapshotTable, Table, View, get_table_folder, quote

LAYERS = ("bronze", "silver", "gold")

# The relation names that dashboards and analysts use to query each layer.
RELATIONS = {
    "bronze": "raw_weather_hourly",
    "silver": "stg_weather_hourly",
    "gold": "mart_weather_daily",
}

_COLUMN_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")

Kind = TypeVar("Kind", bound=Table)


@dataclass(frozen=True)
class Databases:
    """Database names by layer. A layer set to ``None`` falls back to ``default``."""

    default: str = "weather_raw"
    bronze: str | None = None
    silver: str | None = "weather_staging"
    gold: str | None = "weather_marts"

    def of(self, layer: str) -> str:
        """Return the layer's configured database name, trimmed and with no prefix added."""
        name = (getattr(self, layer) or "").strip() or self.default.strip()
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"{name!r} is not a valid database name for {layer}")
        return name


class Warehouse:
    """Opens the warehouse under ``root``, creating any missing databases and tables.

    All state is stored in files, so a session with an empty catalog can fully recover it.
    """

    def __init__(
        self, spark: SparkSession, root: str, databases: Databases = Databases()
    ):
        self.spark = spark
        self.root = Folder.at(spark, root)
        self.databases = databases
        self._tables: dict[str, Table] = {}
        for layer in LAYERS:
            location = quote((self.root / layer).uri)
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {databases.of(layer)} LOCATION {location}"
            )

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, temporary warehouse with unique database names."""
        suffix = uuid4().hex[:12]
        names = {layer: f"{Databases().of(layer)}_{suffix}" for layer in LAYERS}
        return cls(spark, output_folder(spark).uri, Databases(**names))

    @classmethod
    def named(cls, spark: SparkSession, databases: Databases) -> "Warehouse":
        """Open the warehouse registered in the catalog under ``databases``, or create a new one."""
        bronze_name = f"{databases.of('bronze')}.{RELATIONS['bronze']}"
        bronze_dir = spark.catalog.tableExists(bronze_name) and get_table_folder(
            spark, bronze_name
        )
        return cls(
            spark,
            (bronze_dir.parent.parent if bronze_dir else output_folder(spark)).uri,
            databases,
        )

    @classmethod
    def over_history(cls, feed: Feed) -> "Warehouse":
        """Create a temporary warehouse with its bronze table seeded from the feed's history."""
        warehouse = cls.fresh(feed.spark)
        warehouse.adopt_history(feed.path(HISTORY))
        return warehouse

    def relation(self, layer: str) -> str:
        """Return the qualified name of a layer's main table or view."""
        return f"{self.databases.of(layer)}.{RELATIONS[layer]}"

    def table(
        self,
        kind: type[Kind],
        layer: str,
        name: str,
        schema: StructType,
        **table_options: object,
    ) -> Kind:
        """Return the table ``name`` in a layer's database, opening it on first use."""
        if name not in self._tables:
            qualified_name = f"{self.databases.of(layer)}.{name}"
            folder = self.root / layer / name
            self._tables[name] = kind(
                qualified_name, schema, folder.make(), **table_options
            )
        return self._tables[name]

    def adopt_history(self, path: str) -> None:
        """Seed the bronze table from the Parquet data at ``path`` without copying it.

        An existing bronze table is left unchanged.
        """
        history_dir = Folder.at(self.spark, path)
        bronze_dir = self.root / "bronze" / RELATIONS["bronze"]
        if not history_dir.exists():
            raise FileNotFoundError(path)
        if not bronze_dir.newest_version():
            with bronze_dir.next_version("adopted").staged() as staging_dir:
                staging_dir.write_text_in_place(HISTORY_POINTER, history_dir.uri)

    @cached_property
    def measures(self) -> list[Measure]:
        """The measures beyond temperature and humidity, in the order they were added."""
        folder = self.root / "measures"
        return [Measure(*json.loads(folder.read_text(name))) for name in folder.names()]

    @property
    def measure_names(self) -> list[str]:
        return [measure.name for measure in self.measures]

    def add_measure(self, measure: Measure) -> None:
        """Add columns for ``measure`` to each layer's schema if missing. No files are rewritten."""
        if measure in self.measures:
            return
        for layer in LAYERS:
            names = schemas.get_layer_schema(layer, [*self.measures, measure]).names
            if len(set(names)) < len(names) or not all(
                map(_COLUMN_NAME_PATTERN.fullmatch, names)
            ):
                raise ValueError(
                    f"{measure} gives {layer} a repeated or unusable column name"
                )
        measure_path = (
            (self.root / "measures").make().next_version(f"{measure.name}.json")
        )
        measure_path.parent.write_text(measure_path.name, json.dumps(measure))
        self.measures.append(measure)
        self._tables.clear()

    @property
    def bronze(self) -> BronzeTable:
        return self._layer(BronzeTable, "bronze")

    @property
    def silver(self) -> View:
        return self._layer(View, "silver")

    @property
    def gold(self) -> SnapshotTable:
        return self._layer(SnapshotTable, "gold")

    def _layer(self, kind: type[Kind], layer: str) -> Kind:
        schema = schemas.get_layer_schema(layer, self.measures)
        description = schemas.DESCRIPTIONS[layer]
        return self.table(
            kind, layer, RELATIONS[layer], schema, description=description
        )

    def artifacts(self, name: str) -> Folder:
        """Return the folder holding numbered versions of a non-table artifact, such as a model."""
        return self.root / "artifacts" / name
