"""Bronze table storage: appended loads, history read in place, and the compaction archive."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from skyledger import schemas
from skyledger.sources.folders import Folder
from skyledger.sources.formats import read_folders
from skyledger.sources.tables import AppendTable

WEATHER_DATE = "try_cast(time AS DATE)"
HISTORY_POINTER = "_history.txt"
COMPACTED = "compacted"
# Spark ignores folders that start with an underscore, so the archive is not part of the table.
ARCHIVE = "_archive/rows"

_COPIES_PER_ARRAY = 1 << 16


@dataclass
class BronzeTable(AppendTable):
    """Append-only table of flattened readings.

    The data files also store each row's weather date, exposed by the ``dated_name`` view. Filters
    on that column are pushed down to Parquet, so reading one day skips unrelated loads.

    The table can be initialized from historical Parquet data, which is read in place. A catalog
    table has a single location, so if both history and loads exist, it is published as a union view.
    """

    def __post_init__(self) -> None:
        self._shown: list[str] | None = None
        super().__post_init__()

    @property
    def dated_name(self) -> str:
        return f"{self.name}_dated"

    @property
    def history(self) -> Folder | None:
        if (self.parts / HISTORY_POINTER).exists():
            return Folder(self.spark, self.parts.read_text(HISTORY_POINTER))
        return None

    def sources(self) -> set[str]:
        """Return the names of all loads, plus the version name, which identifies the history.

        Appending only adds names. A rewrite changes the version, so no earlier set is a subset.
        """
        return {self.parts.name, *self.parts.names()}

    def read_sources(self, names: Iterable[str]) -> DataFrame:
        """Read only the named ``sources``, ignoring any loads appended since they were listed."""
        folders = (
            self.history if name == self.parts.name else self.parts / name
            for name in names
        )
        return read_folders(self.spark, filter(None, folders), self.schema)

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Prepare rows for storage: add missing optional measures as nulls and ``weather_date``."""
        missing_measures = (
            set(self.schema.names) - set(schemas.BRONZE.names) - set(df.columns)
        )
        padded_df = df.withColumns(
            {name: lit(None).cast("double") for name in missing_measures}
        )
        return (
            super().as_stored(padded_df).withColumn("weather_date", expr(WEATHER_DATE))
        )

    def archived(self) -> DataFrame:
        """Read rows removed by compaction, with duplicates collapsed and counted in ``copies``.

        Any rewrite other than a compaction restores the archived rows to the table.
        """
        versions = takewhile(
            lambda name: name.endswith(COMPACTED), reversed(self.folder.names())
        )
        archives = (self.folder / version / ARCHIVE for version in versions)
        return read_folders(
            self.spark, archives, schemas.table(*self.schema, schemas.COPIES)
        )

    def read_with_archive(self) -> DataFrame:
        """Read the table including archived rows, as if it had never been compacted."""
        if not self.parts.name.endswith(COMPACTED):
            return self.read()
        archived_df = (
            self.archived()
            .selectExpr("*", f"explode(sequence(1, copies, {_COPIES_PER_ARRAY})) AS n")
            .selectExpr(
                "*", f"explode(sequence(n, least(n + {_COPIES_PER_ARRAY - 1}, copies)))"
            )
        )
        return self.read().union(archived_df.select(*self.schema.names))

    def _publish(self) -> None:
        history = self.history
        columns = ", ".join(self.schema.names)
        queries = []
        if history:
            self._point_table(f"{self.name}_history", history)
            queries.append(
                f"SELECT {columns}, {WEATHER_DATE} weather_date FROM {self.name}_history"
            )
        if not history or self.parts.names():
            dated_schema = schemas.table(*self.schema, schemas.SILVER["weather_date"])
            self._point_table(f"{self.name}_loads", self.parts, schema=dated_schema)
            queries.append(f"SELECT {columns}, weather_date FROM {self.name}_loads")
        is_union = len(queries) > 1
        if queries != self._shown:
            union_sql = " UNION ALL ".join(queries)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.dated_name} AS {union_sql}")
            self._forget_unless("VIEW" if is_union else "TABLE")
            if is_union:
                self._replace_view(f"SELECT {columns} FROM {self.dated_name}")
            self._shown = queries
        if not is_union:
            self._point_table(self.name, history or self.parts)

    def _forget_unless(self, expected_type: str) -> None:
        """Drop the catalog entry unless it is of ``expected_type``. Data files are not deleted."""
        if self.exists():
            is_view = self.spark.catalog.getTable(self.name).tableType == "VIEW"
            if (actual_type := "VIEW" if is_view else "TABLE") != expected_type:
                self.spark.sql(f"DROP {actual_type} {self.name}")
                self._declared.discard(self.name)
