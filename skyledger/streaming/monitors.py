"""Streaming monitors for bronze rows: hourly data quality, load bursts and day completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    floor,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import HOURS_PER_DAY, hour_bitmask, utc_date
from skyledger.layers import silver
from skyledger.operators.spans import merge_spans
from skyledger.schemas import BIGINT, DATE, TIMESTAMP, TEXT, column, table
from skyledger.session import session_settings
from skyledger.sources.feed import ARRIVALS, HISTORY, Feed, distinct_dates
from skyledger.sources.scratch import cached
from skyledger.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import micro_batches

BURST_GAP_SECONDS = 600

_COUNT_COLUMNS = ("row_count", "incomplete_rows", "bad_time_rows", "bad_city_rows")
_HOURLY_COUNTS_SCHEMA = table(
    column("window_start", TIMESTAMP),
    *(column(name, BIGINT) for name in _COUNT_COLUMNS),
)
_SESSIONS_SCHEMA = table(
    column("city", TEXT),
    column("first_at", TIMESTAMP),
    column("last_at", TIMESTAMP),
    column("row_count", BIGINT),
    column("last_date", DATE, "UTC date of last_at"),
)
_ANNOUNCEMENTS_SCHEMA = table(
    column("city", TEXT),
    column("weather_date", DATE),
    column("announced_at", TIMESTAMP),
)

# Use RocksDB because the state has one entry per city-day and can exceed executor memory.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def hourly_counts(warehouse: Warehouse) -> SnapshotTable:
    """Return the table of cumulative total and invalid row counts per UTC ingestion hour."""
    return warehouse.table(
        SnapshotTable, "bronze", "hourly_load_counts", _HOURLY_COUNTS_SCHEMA
    )


def load_sessions(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of load sessions.

    Single-load sessions are included because a late load can still extend or merge any session.
    """
    return warehouse.table(
        PartitionedTable,
        "bronze",
        "load_sessions",
        _SESSIONS_SCHEMA,
        partition_by="last_date",
    )


def announcements(warehouse: Warehouse) -> AppendTable:
    """Return the table of city-days with all 24 hours, for consumers that need complete days."""
    return warehouse.table(
        AppendTable, "silver", "completed_days", _ANNOUNCEMENTS_SCHEMA
    )


def count_invalid_rows(df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Count total rows and each category of invalid row per UTC ingestion hour and city."""
    return (
        df.groupBy(window("ingested_at", "1 hour").start.alias("window_start"), "city")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count_if(NOT {silver.IS_COMPLETE_SQL}) AS incomplete_rows"),
            expr(
                f"count_if(time IS NOT NULL AND NOT {silver.HAS_VALID_TIME_SQL}) AS bad_time_rows"
            ),
        )
        .join(cities_df.selectExpr("city", "true AS listed"), "city", "left")
        .withColumn("bad_city_rows", expr("if(listed, 0, row_count)"))
        .drop("listed")
    )


def monitor_loads(
    warehouse: Warehouse,
    stream_df: DataFrame,
    cities_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Add each micro-batch to the stored counts, which have one row per hour."""
    counts_table = hourly_counts(warehouse)

    def update_counts(batch: DataFrame, name: str) -> None:
        if not counts_table.has(name):
            combined_df = (
                count_invalid_rows(batch, cities_df)
                .drop("city")
                .unionByName(counts_table.read())
            )
            totals = (F.sum(col_name).alias(col_name) for col_name in _COUNT_COLUMNS)
            counts_table.replace(combined_df.groupBy("window_start").agg(*totals), name)

    return micro_batches.start(stream_df, warehouse, "monitor", update_counts, every)


def track_load_sessions(
    warehouse: Warehouse,
    stream_df: DataFrame,
    gap_seconds: int = BURST_GAP_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each city's loads, grouping those at most ``gap_seconds`` apart.

    Loads in the same ``gap_seconds`` time bucket always share a session, so each micro-batch is
    pre-aggregated to one span per city and bucket, however often a city is polled. The spans are
    then merged with the stored sessions that end late enough to be affected.
    """
    sessions_table = load_sessions(warehouse)
    gap = f"INTERVAL {gap_seconds} SECONDS"
    time_bucket = floor(unix_seconds("ingested_at") / gap_seconds).alias("slot")

    def update_sessions(batch: DataFrame, name: str) -> None:
        if sessions_table.has(name):
            return
        spans_df = batch.groupBy("city", time_bucket).agg(
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
            count("*").alias("row_count"),
        )
        with cached(spans_df):
            (cutoff_date,) = spans_df.agg(F.min(utc_date(f"first_at - {gap}"))).first()
            if cutoff_date is None:
                return
            dates = [
                day
                for day in sessions_table.partitions()
                if day >= cutoff_date.isoformat()
            ]
            merged_df = merge_spans(
                spans_df.drop("slot").unionByName(
                    sessions_table.read_partitions(dates).drop("last_date")
                ),
                ["city"],
                F.sum("row_count").alias("row_count"),
                max_step=gap,
            ).withColumn("last_date", utc_date("last_at"))
            sessions_table.replace(merged_df, name, also_empty=dates)

    loads_df = stream_df.select("city", "ingested_at").dropna()
    return micro_batches.start(loads_df, warehouse, "sessions", update_sessions, every)


def get_burst_sessions(warehouse: Warehouse) -> DataFrame:
    """Return sessions with more than one load, which indicate retry storms or runaway polling."""
    return (
        load_sessions(warehouse).read().filter("first_at < last_at").drop("last_date")
    )


def announce_complete_days(
    warehouse: Warehouse, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Announce each city-day once, in the micro-batch that completes its 24 hours.

    The state is a bitmask of hours per city-day. Further rows for a complete day re-emit it, so
    each batch is deduplicated against existing announcements for the same dates.
    """
    announcements_table = announcements(warehouse)
    complete_days_df = (
        silver.usable(stream_df.filter("city IS NOT NULL"))
        .groupBy(*silver.CITY_DAY_KEY)
        .agg(hour_bitmask("recorded_at").alias("hours"))
        .filter(f"bit_count(hours) = {HOURS_PER_DAY}")
        .drop("hours")
    )

    def announce_new_days(batch: DataFrame, name: str) -> None:
        with cached(batch):
            dates = distinct_dates(batch, "weather_date")
            existing_df = announcements_table.read().filter(
                col("weather_date").isin(dates)
            )
            new_df = batch.join(existing_df, list(silver.CITY_DAY_KEY), "left_anti")
            announcements_table.append(
                new_df.withColumn("announced_at", current_timestamp()), name
            )

    with session_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        return micro_batches.start(
            complete_days_df,
            warehouse,
            "completion",
            announce_new_days,
            every,
            "update",
        )


def stream_load_monitor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the history and return total and invalid row counts per ingestion hour."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    monitor_loads(warehouse, feed.stream(HISTORY), feed.cities).awaitTermination()
    return hourly_counts(warehouse).read()


def stream_load_bursts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the arrivals and return the bursts of closely spaced loads."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    track_load_sessions(warehouse, feed.stream(ARRIVALS)).awaitTermination()
    return get_burst_sessions(warehouse)


def stream_day_completion(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the arrivals and return the city-days that were announced as complete."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    announce_complete_days(warehouse, feed.stream(ARRIVALS)).awaitTermination()
    return announcements(warehouse).read()
