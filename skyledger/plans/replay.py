"""Reprocess only the quarantined files after a repair, such as a new city or a replaced file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.layers import bronze
from skyledger.operators.latest import keep_latest
from skyledger.sources.feed import CITY_ADDITIONS, LANDING_REPAIRS, Feed
from skyledger.sources.formats import read_folders, write_files
from skyledger.sources.scratch import materialize_with_metrics
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FIRST_LOAD = "first-load"
_WRITE_LABEL = "replayed"
# Hidden folder in a rewritten quarantine version that stores the rows of the released files.
_RELEASED_ROWS_PATH = "_released/rows"


@dataclass(frozen=True)
class ReplayReport:
    """Replay result. ``rows`` holds the rows appended to bronze and their quarantine ``reason``."""

    rows: DataFrame
    files_released: int
    files_held: int


def add_new_cities(cities: DataFrame, additions: DataFrame) -> DataFrame:
    """Return the configured cities plus any additions whose names are not already present."""
    return cities.unionByName(additions.join(cities, "city", "left_anti"))


def replay(warehouse: Warehouse, cities: DataFrame, repairs: DataFrame) -> ReplayReport:
    """Load the quarantined files that pass validation with the given cities and repairs.

    Each file uses its latest repair, even an invalid one. Files that still fail stay quarantined,
    deduplicated and with their current reason. A single rename releases the valid files and stages
    their rows for bronze, so after an interruption the next replay appends them exactly once.
    """
    quarantine_table = bronze.quarantine(warehouse)
    added_measures = warehouse.measure_names
    quarantined_df = keep_latest(quarantine_table.read(), ["file_path"], ["content"])
    latest_repairs_df = keep_latest(
        repairs, ["file_path"], ["repaired_at", "repair_id"]
    )
    joined_df = quarantined_df.join(
        latest_repairs_df.selectExpr("file_path", "content AS repair"),
        "file_path",
        "left",
    )
    files = joined_df.selectExpr(
        "file_path", "coalesce(repair, content) AS content", "reason"
    )
    validated_df, metrics = materialize_with_metrics(
        bronze.validate_files(files, cities, added_measures),
        files_released="count_if(defect IS NULL)",
        files_held="count(defect)",
    )
    with quarantine_table.rewritten(_WRITE_LABEL) as staging_dir:
        invalid_df = validated_df.filter("defect IS NOT NULL")
        write_files(
            invalid_df.selectExpr("file_path", "content", "defect AS reason"),
            staging_dir / "held",
        )
        valid_df = validated_df.filter("defect IS NULL").withColumn(
            "ingested_at", bronze.current_load_timestamp()
        )
        write_files(
            bronze.flatten(valid_df, "reason", added=added_measures),
            staging_dir / _RELEASED_ROWS_PATH,
        )
    log.info("%(files_released)d files released, %(files_held)d still held", metrics)
    return ReplayReport(_append_released(warehouse), **metrics)


def _append_released(warehouse: Warehouse) -> DataFrame:
    """Append and return the released rows of every replay not yet loaded into bronze."""
    bronze_table = warehouse.bronze
    versions_dir = bronze.quarantine(warehouse).folder
    schema = schemas.table(*bronze_table.schema, schemas.QUARANTINED_FILES["reason"])

    def read_released_rows(*replays: str) -> DataFrame:
        return read_folders(
            bronze_table.spark,
            (versions_dir / name / _RELEASED_ROWS_PATH for name in replays),
            schema,
        )

    pending = [
        name
        for name in versions_dir.names()
        if name.endswith(_WRITE_LABEL) and not bronze_table.has(name)
    ]
    for name in pending:
        bronze_table.append(read_released_rows(name).drop("reason"), name)
    return read_released_rows(*pending)


def quarantine_replay(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all landing files once, apply repairs, and return the rows released from quarantine."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    if not warehouse.bronze.has(_FIRST_LOAD):
        bronze.load(
            warehouse, feed.landing_files, feed.cities, _FIRST_LOAD, hold_strays=True
        )
    cities = add_new_cities(feed.cities, feed.read(CITY_ADDITIONS))
    return replay(warehouse, cities, feed.read(LANDING_REPAIRS)).rows
