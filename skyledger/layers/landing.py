"""Landing layer: API responses as JSON documents, keyed by a path of city, date and timestamp.

One file per document would mean billions of small files, so the table uses line-delimited JSON
partitioned by logical date: one document per line with its path, sorted by path and thus by city.
"""

import logging
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_json

from skyledger import schemas
from skyledger.functions.binding import once
from skyledger.functions.json_text import parse_fields, upsert_member
from skyledger.functions.paths import (
    build_landing_path,
    parse_path_city,
    parse_path_date,
)
from skyledger.operators.latest import keep_latest
from skyledger.operators.lookup import lookup
from skyledger.sources import documents
from skyledger.sources.feed import Feed
from skyledger.sources.forecast_service import SERVICE_URL, response_defect
from skyledger.sources.formats import OPTIONS
from skyledger.sources.scratch import cached
from skyledger.sources.tables import AppendTable, PartitionedTable
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UNDATED_PARTITION = "undated"
_STORE_SCHEMA = schemas.table(
    *schemas.LANDING_FILES, schemas.column("logical_date", schemas.TEXT)
)


@dataclass(frozen=True)
class LandingReport:
    """The paths of the landed documents and the number of newly quarantined responses."""

    paths: DataFrame
    answers_rejected: int


def store(warehouse: Warehouse) -> PartitionedTable:
    """Return the date-partitioned landing table; invalid paths go to ``UNDATED_PARTITION``."""
    return warehouse.table(
        PartitionedTable,
        "bronze",
        "landing",
        _STORE_SCHEMA,
        partition_by="logical_date",
        file_format="json",
        sort_by=("file_path",),
    )


def quarantine(warehouse: Warehouse) -> AppendTable:
    """Return the quarantine table for rejected responses."""
    schema = schemas.QUARANTINED_RESPONSES
    return warehouse.table(AppendTable, "bronze", "quarantined_responses", schema)


def read_landed_files(
    warehouse: Warehouse, logical_date: date | None = None, city: str | None = None
) -> DataFrame:
    """Read landed files, optionally for one city; ``logical_date`` prunes to a single partition."""
    table = store(warehouse)
    files = table.read_partitions([logical_date]) if logical_date else table.read()
    if city is not None:
        files = files.filter(parse_path_city("file_path") == city)
    return files.drop("logical_date")


def upsert_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Upsert files with distinct paths into the landing table, writing only changed partitions.

    A changed file replaces the existing one at the same path unless the existing one landed later.
    """
    table = store(warehouse)
    partition_value = coalesce(
        parse_path_date("file_path").cast("string"), lit(UNDATED_PARTITION)
    )
    incoming = files.withColumn("logical_date", partition_value)
    stored_dates = set(table.partitions())
    overlapping_dates = stored_dates and stored_dates & _collect_logical_dates(incoming)
    if not overlapping_dates:
        table.replace(incoming, "landed")
        return
    with cached(
        _filter_new_or_changed(incoming, table.read_partitions(overlapping_dates))
    ) as changes:
        if changed_dates := _collect_logical_dates(changes):
            unchanged = table.read_partitions(changed_dates).join(
                changes, "file_path", "left_anti"
            )
            table.replace(unchanged.unionByName(changes), "landed")


def _collect_logical_dates(files: DataFrame) -> set[str]:
    return {
        row.logical_date for row in files.select("logical_date").distinct().collect()
    }


def _filter_new_or_changed(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    existing = stored.selectExpr(
        "file_path AS stored_path",
        "landed_at AS stored_at",
        "sha2(content, 256) AS digest",
    )
    is_stale_or_duplicate = """file_path = stored_path
        AND (stored_at > landed_at OR stored_at = landed_at AND digest = sha2(content, 256))"""
    return incoming.join(existing, expr(is_stale_or_duplicate), "left_anti")


def validate_responses(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the configured coordinates and a rejection ``reason``, null for valid responses."""
    known_cities = cities.withColumn("listed", lit(True))
    enriched = lookup(
        responses, known_cities, ["city"], spread_by="response_id", how="left"
    )
    reason = coalesce(response_defect(), expr("if(listed, NULL, 'unknown_city')"))
    return enriched.withColumn("reason", once(reason)).drop("listed")


def build_landing_files(
    valid_responses: DataFrame, source_url: str = SERVICE_URL
) -> DataFrame:
    """Convert valid responses to files, keeping the latest per city, date and fetch second."""
    path = build_landing_path("city", "execution_date", "fetched_at")
    with_paths = valid_responses.withColumn("file_path", path)
    envelope = struct(
        "city",
        "latitude",
        "longitude",
        col("fetched_at").alias("ingested_at"),
        lit(source_url).alias("source_url"),
        "execution_date",
    )
    content = upsert_member(
        "body", documents.ENVELOPE_KEY, to_json(envelope, OPTIONS["json"])
    )
    return keep_latest(with_paths, ["file_path"], ["fetched_at", "response_id"]).select(
        "file_path", content.alias("content"), col("fetched_at").alias("landed_at")
    )


def land(
    warehouse: Warehouse,
    responses: DataFrame,
    cities: DataFrame,
    name: str,
    source_url: str = SERVICE_URL,
) -> LandingReport:
    """Store valid responses as documents and quarantine the rest under ``name``."""
    with cached(validate_responses(responses, cities)) as validated:
        rejected = validated.filter("reason IS NOT NULL").drop("latitude", "longitude")
        if rejected_count := quarantine(warehouse).append_unseen(rejected, name):
            log.warning(
                "%d answers landed nothing; see %s",
                rejected_count,
                quarantine(warehouse).name,
            )
        files = build_landing_files(
            validated.filter("reason IS NULL").drop("reason", "status_code"), source_url
        )
        upsert_files(warehouse, files)
    return LandingReport(files.select("file_path"), rejected_count)


def list_envelopes(files: DataFrame) -> DataFrame:
    """Return each document's path, envelope fields and hour count."""
    envelope = documents.parse_envelope(
        "content",
        "city STRING, latitude DOUBLE, longitude DOUBLE, "
        "ingested_at TIMESTAMP, source_url STRING, execution_date DATE",
    )
    hourly = parse_fields("content", "hourly STRUCT<time ARRAY<STRING>>")["hourly"]
    return files.select(
        "file_path", envelope.alias("envelope"), hourly.alias("hourly")
    ).selectExpr(
        "file_path",
        "envelope.*",
        "bigint(coalesce(array_size(hourly.time), 0)) AS hour_count",
    )


def landing_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest all API responses and return the envelopes read back from the landing table."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    land(warehouse, feed.responses, feed.cities, f"ingest-{uuid4().hex}")
    return list_envelopes(read_landed_files(warehouse))
