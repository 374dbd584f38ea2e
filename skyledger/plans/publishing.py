"""Publish gold with invalid bronze rows quarantined, and export it as CSV for reporting tools."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions.times import format_feed_time
from skyledger.layers import gold, silver
from skyledger.sources.feed import Feed
from skyledger.sources.folders import Folder
from skyledger.sources.formats import OPTIONS, cluster_for_write, write_files
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_with_quarantine(warehouse: Warehouse, cities: DataFrame) -> None:
    """Quarantine invalid rows, validate the rest, and replace gold once it passes its own checks.

    Silver is materialized once, so the quarantine, the checks and gold see the same rows.
    """
    listed_cities_df = cities.select("city", lit(True).alias("listed"))
    silver_df = materialize(
        silver.publish_view(warehouse).join(listed_cities_df, "city", "left")
    )

    quarantine_table = silver.quarantine(warehouse)
    unmatched_df = _to_quarantine_rows(silver_df.filter("listed IS NULL"))
    if quarantined_count := quarantine_table.replace(
        silver.malformed(warehouse.bronze.read()).union(unmatched_df)
    ):
        log.warning(
            "%d rows set aside; see %s", quarantined_count, quarantine_table.name
        )

    matched_df = silver_df.filter("listed")
    silver.check(matched_df, cities).enforce()
    gold_df = gold.daily(matched_df, **gold.added_measure_aggregates(warehouse))
    warehouse.gold.replace(
        gold_df, audit=lambda staged_df: gold.check(staged_df).enforce()
    )


def _to_quarantine_rows(unmatched_df: DataFrame) -> DataFrame:
    """Convert silver rows with a null or unlisted city to the bronze schema plus a reason."""
    reason = when(col("city").isNull(), "null_city").otherwise("unlisted_city")
    return (
        unmatched_df.withColumnsRenamed(silver.BRONZE_COLUMN_NAMES)
        .withColumns({"time": format_feed_time("recorded_at"), "reason": reason})
        .select(*schemas.QUARANTINED_READINGS.names)
    )


def export_csv(gold_df: DataFrame, target: Folder) -> None:
    """Export gold to ``target`` as CSV, partitioned by month.

    The export is fully staged next to ``target`` and then swapped in, so reporting tools find a
    single export at a fixed path. The previous export moves to ``export_versions_folder``.
    """
    month = col("weather_date").cast("string").substr(1, len("yyyy-MM"))
    clustered_df = cluster_for_write(
        gold_df.withColumn("report_month", month), "report_month", gold.GRAIN
    )
    version = export_versions_folder(target).next_version("export")
    with version.staged() as staging_dir:
        write_files(
            clustered_df, staging_dir / "new" / target.name, "csv", "report_month"
        )
    version.swap_into(target.parent)


def export_versions_folder(target: Folder) -> Folder:
    """Return the hidden sibling folder that stores previous versions of an export."""
    return target.parent / f"_{target.name}_versions"


def read_export(folder: Folder, schema: StructType = schemas.GOLD) -> DataFrame:
    """Read a CSV export, preserving every value exactly as it was written."""
    export_schema = schemas.table(*schema, schemas.column("report_month", schemas.TEXT))
    # Unquoted empty fields are always null. The default nullValue would also read "" as null.
    options = OPTIONS["csv"] | {
        "nullValue": uuid4().hex,
        "multiLine": "true",
        "mode": "FAILFAST",
    }
    return folder.spark.read.schema(export_schema).options(**options).csv(folder.uri)


def report_folder(warehouse: Warehouse) -> Folder:
    """Return the gold export folder that reporting tools read."""
    return warehouse.root / "exports" / "gold"


def gold_publish_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish and return validated gold for the configured cities, quarantining invalid rows."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.over_history(feed)
    publish_with_quarantine(warehouse, feed.cities)
    return warehouse.gold.read()


def gold_report_export(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export gold as CSV partitioned by month, then read the export back and return it."""
    warehouse = warehouse or Warehouse.over_history(Feed(spark, data_dir))
    export_csv(gold.stored(warehouse), report_folder(warehouse))
    return read_export(report_folder(warehouse), warehouse.gold.schema)
