"""Store bronze and gold on storage that does not support atomic renames.

A publication is a gold snapshot plus the list of bronze loads it was built from. Readers use the
latest committed publication, so a batch and its gold snapshot become visible atomically.
"""

from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros, to_date

from skyledger import schemas
from skyledger.layers import gold, silver
from skyledger.layers.city_days import CityDays
from skyledger.plans.batches import INITIAL_BATCH, Batch
from skyledger.schemas import BIGINT, INT, TEXT, column
from skyledger.sources.feed import Feed, distinct_dates
from skyledger.sources.folders import Folder
from skyledger.sources.formats import (
    create_local_df,
    read_folders,
    read_parquet,
    write_files,
)
from skyledger.sources.marked_writes import IdempotentWrites, CommittedWrite
from skyledger.sources.scratch import output_folder
from skyledger.sources.sizing import sized_tasks

_GOLD_METRICS = {
    "gold_rows": "count(*)",
    "gold_records": "coalesce(sum(record_count), 0)",
    "last_ingested_at": "unix_micros(max(last_ingested_at))",
}
_PUBLICATION_LOG_SCHEMA = schemas.table(
    column("publication_no", INT),
    column("batch_date", TEXT),
    *(column(name, BIGINT) for name in ("bronze_rows", *_GOLD_METRICS)),
)


class ObjectStoreWarehouse:
    """Stateless access to bronze and gold under ``root``. Only one job may publish at a time."""

    def __init__(self, root: Folder):
        self.spark = root.spark
        self._loads = IdempotentWrites(root / "bronze")
        self._publications = IdempotentWrites(root / "gold")

    def bronze(self) -> DataFrame:
        return self._read_loads(self._published_loads())

    def gold(self) -> DataFrame:
        return read_folders(
            self.spark, (latest.data for latest in self._newest()), schemas.GOLD
        )

    def log(self) -> DataFrame:
        """Return one row per publication, with metrics computed by reading its files back."""
        entries = [
            publication.facts()
            for publication in self._publications.finished().values()
        ]
        return create_local_df(
            self.spark, entries, _PUBLICATION_LOG_SCHEMA
        ).withColumns(
            {
                "batch_date": to_date("batch_date"),
                "last_ingested_at": timestamp_micros("last_ingested_at"),
            }
        )

    def publish(self, batch: Batch, batch_date: date | None = None) -> None:
        """Append a batch and publish gold for all of bronze, skipping already committed writes.

        Only the batch's city-days are recomputed; the rest come from the previous gold snapshot.
        """
        published_loads = self._published_loads()
        if batch.name in published_loads:
            return
        batch_df = schemas.conform_to_schema(batch.rows, schemas.BRONZE)
        load_names = [*published_loads, batch.name]
        # Each task writes one file, which bounds how much a downstream task must read at once.
        with sized_tasks(batch_df):
            self._loads.once(batch.name, partial(write_files, batch_df))
        bronze_df = self._read_loads(load_names)
        if published_loads:
            affected_days = CityDays.of(silver.usable(self._read_loads([batch.name])))
            recomputed_df = gold.daily(
                affected_days.inside(silver.hourly(affected_days.narrow(bronze_df)))
            )
            gold_df = recomputed_df.unionByName(affected_days.outside(self.gold()))
        else:
            gold_df = gold.daily(silver.hourly(bronze_df))

        def write_gold(target: Folder) -> dict[str, Any]:
            with sized_tasks(bronze_df):
                write_files(gold_df, target)
            metrics = (
                read_parquet(target, schemas.GOLD)
                .selectExpr(*_GOLD_METRICS.values())
                .first()
            )
            return {
                "publication_no": len(published_loads),
                "batch_date": batch_date,
                "loads": load_names,
                "bronze_rows": bronze_df.count(),
                **dict(zip(_GOLD_METRICS, metrics)),
            }

        self._publications.once(f"{len(published_loads):09d}", write_gold)

    def _newest(self) -> list[CommittedWrite]:
        return list(self._publications.finished().values())[-1:]

    def _published_loads(self) -> list[str]:
        return [load for latest in self._newest() for load in latest.facts()["loads"]]

    def _read_loads(self, load_names: list[str]) -> DataFrame:
        committed_loads = self._loads.finished()
        return read_folders(
            self.spark,
            (committed_loads[name].data for name in load_names),
            schemas.BRONZE,
        )


def object_store_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the history and then each pending batch without renames, and return the log."""
    feed = Feed(spark, data_dir)
    store = ObjectStoreWarehouse(
        Folder.at(spark, root) if root else output_folder(spark)
    )
    store.publish(Batch(feed.history, INITIAL_BATCH))
    for batch_date in distinct_dates(feed.arrivals, "batch_date"):
        store.publish(Batch.delivered_on(batch_date, feed.arrivals), batch_date)
    return store.log()
