"""Streaming jobs that incrementally update the bronze, silver and gold layers.

Corrections can arrive weeks late and must still take precedence, which rules out watermarks. To
avoid an unbounded state store, the stored tables serve as state: each micro-batch reads only the
dates it affects.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions.times import date_ranges, utc_date
from skyledger.layers import bronze, gold
from skyledger.plans import batches
from skyledger.plans.rollback import withdrawn_rows
from skyledger.sources.feed import (
    ARRIVALS,
    HISTORY,
    LANDING_FILES,
    Feed,
    distinct_dates,
)
from skyledger.sources.sizing import sized_tasks
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import micro_batches


def load_continuously(
    warehouse: Warehouse,
    files_df: DataFrame,
    cities_df: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each landing file to bronze exactly once, quarantining unreadable files."""

    def load_batch(batch: DataFrame, name: str) -> None:
        bronze.load(warehouse, batch, cities_df, name)

    return micro_batches.start(files_df, warehouse, "landing", load_batch, every)


def upsert_silver_continuously(
    warehouse: Warehouse, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert bronze rows into silver, keeping the latest load regardless of arrival order."""

    def upsert_batch(batch: DataFrame, name: str) -> None:
        batches.merge_into_silver(warehouse, batch, name)

    return micro_batches.start(stream_df, warehouse, "silver", upsert_batch, every)


def refresh_gold_continuously(
    warehouse: Warehouse, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append new rows to bronze and recompute the affected city-days in the gold table.

    Min and max aggregates cannot be retracted, so those days are recomputed from all of bronze.
    """

    def refresh_gold(batch: DataFrame, name: str) -> None:
        _append_new_rows(warehouse, batch, name)
        gold.refresh_incremental(warehouse)

    return micro_batches.start(stream_df, warehouse, "gold", refresh_gold, every)


def deduplicate_against_stored(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``stored_df``, treating nulls as equal.

    Duplicates share an ingestion timestamp, so only stored rows from the same ingestion dates are
    read. Unlike an anti-join, the aggregation partially deduplicates both sides before its single
    shuffle.
    """
    date_predicates = (
        f"ingested_at BETWEEN TIMESTAMP'{first} 00:00:00Z' AND TIMESTAMP'{last} 23:59:59.999999Z'"
        for first, last in date_ranges(distinct_dates(df, utc_date("ingested_at")))
    )
    existing_df = stored_df.filter(
        " OR ".join(["ingested_at IS NULL", *date_predicates])
    )
    combined_df = df.withColumn("new", lit(True)).unionByName(
        existing_df.withColumn("new", lit(False))
    )
    return (
        combined_df.groupBy(*df.columns)
        .agg(F.every("new").alias("new"))
        .filter("new")
        .drop("new")
    )


def filter_replays(
    warehouse: Warehouse, stream_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append rows to bronze, skipping redelivered duplicates. True reloads differ and are kept."""
    append_batch = partial(_append_new_rows, warehouse)
    return micro_batches.start(stream_df, warehouse, "deliveries", append_batch, every)


def _append_new_rows(warehouse: Warehouse, batch: DataFrame, name: str) -> None:
    delivered_df = warehouse.bronze.read_with_archive().union(
        withdrawn_rows(warehouse).read()
    )
    columns = schemas.BRONZE.names
    new_df = deduplicate_against_stored(
        batch.select(columns), delivered_df.select(columns)
    )
    warehouse.bronze.append(new_df, name)


def stream_landing_to_bronze(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream each landing file into bronze exactly once and return the bronze table."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    load_continuously(
        warehouse, feed.stream(LANDING_FILES), feed.cities
    ).awaitTermination()
    return warehouse.bronze.read()


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the history stream into silver and return the silver table."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    # Size tasks up front: a micro-batch's files are assigned to tasks before the merge runs.
    with sized_tasks(feed.history):
        upsert_silver_continuously(warehouse, feed.stream(HISTORY)).awaitTermination()
    return batches.stored_silver(warehouse).read().select(*schemas.SILVER.names)


def stream_gold_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the arrivals into bronze and gold and return the gold table."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    refresh_gold_continuously(warehouse, feed.stream(ARRIVALS)).awaitTermination()
    return warehouse.gold.read()


def stream_replay_filter(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the arrivals into bronze, dropping replayed rows, and return the bronze table."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    filter_replays(warehouse, feed.stream(ARRIVALS)).awaitTermination()
    return warehouse.bronze.read()
