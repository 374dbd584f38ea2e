"""Daily batches of flat rows: append to bronze, upsert into stored silver and refresh gold.

Each batch is identified by name and applied to each table atomically and exactly once, so an
interrupted job can be resumed by repeating the same call.
"""

from datetime import date
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    expr,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from skyledger import schemas
from skyledger.layers import gold, silver
from skyledger.layers.city_days import CityDays
from skyledger.operators.latest import greatest_row
from skyledger.schemas import BIGINT, DATE, TEXT, column
from skyledger.sources.bronze_table import WEATHER_DATE
from skyledger.sources.feed import ARRIVALS, Feed, distinct_dates
from skyledger.sources.scratch import materialize_with_metrics
from skyledger.sources.sizing import sized_tasks
from skyledger.sources.tables import AppendTable, LogTable, PartitionedTable
from skyledger.sources.warehouse import Warehouse

INITIAL_BATCH = "history"
SLICE_ROWS = 2_000_000
MAX_SLICES_PER_DATE = 256

_LOAD_LOG_SCHEMA = schemas.table(
    column("batch_date", DATE),
    column("rows_appended", BIGINT),
    column("files", BIGINT),
    column("cities", BIGINT),
    column("table_rows", BIGINT, "Rows in bronze after the batch"),
)
_STORED_SILVER_SCHEMA = schemas.table(
    *schemas.SILVER,
    column("inserted_by", TEXT, "Batch that first brought this city and time"),
    column("written_by", TEXT, "Batch that brought the current values"),
    column(
        "slice",
        TEXT,
        "Date and share of the cities that are stored together: date_n_of_m",
    ),
)


class Batch(NamedTuple):
    """A batch of bronze rows and the name used as its idempotency key."""

    rows: DataFrame
    name: str

    @classmethod
    def delivered_on(cls, day: date, arrivals: DataFrame) -> "Batch":
        return cls(
            arrivals.filter(col("batch_date") == day).drop("batch_date"), f"batch-{day}"
        )


def split_daily_batches(arrivals: DataFrame) -> list[Batch]:
    """Split ``arrivals`` into one batch per delivery date, oldest first."""
    return [
        Batch.delivered_on(day, arrivals)
        for day in distinct_dates(arrivals, "batch_date")
    ]


def load_log(warehouse: Warehouse) -> LogTable:
    """Return the log table with one record per batch appended to bronze."""
    return warehouse.table(LogTable, "bronze", "load_log", _LOAD_LOG_SCHEMA)


def stored_silver(warehouse: Warehouse) -> PartitionedTable:
    """Return silver materialized by date and city, for warehouses too large to use the view."""
    return warehouse.table(
        PartitionedTable,
        "silver",
        "stg_weather_hourly_by_date",
        _STORED_SILVER_SCHEMA,
        partition_by="slice",
        implied={"weather_date": "to_date(substring_index(slice, '_', 1))"},
        write_options={"compression": "zstd"},
    )


def merge_quarantine(warehouse: Warehouse) -> AppendTable:
    """Return the quarantine table for rows rejected by merges into stored silver."""
    schema = schemas.QUARANTINED_READINGS
    return warehouse.table(AppendTable, "silver", "quarantined_arrivals", schema)


def append_batches(warehouse: Warehouse, arrivals: DataFrame) -> None:
    """Append and log batches not yet in the load log. A schema mismatch fails the job."""
    arrivals = schemas.conform_to_schema(arrivals, schemas.ARRIVALS)
    log = load_log(warehouse)
    logged_dates = [
        date.fromisoformat(entry["batch_date"]) for entry in log.entries("batches")
    ]
    pending_batches = (
        arrivals.filter(~col("batch_date").isin(logged_dates))
        .groupBy("batch_date", "city", "source_file")
        .count()
        .groupBy("batch_date")
        .agg(
            F.sum("count").alias("rows_appended"),
            count_distinct("source_file").alias("files"),
            count_distinct("city").alias("cities"),
        )
    )
    table_rows = warehouse.bronze.read().count()
    for summary in sorted(pending_batches.collect()):
        table_rows += warehouse.bronze.append(
            *Batch.delivered_on(summary.batch_date, arrivals)
        )
        log.record("batches", summary.asDict() | {"table_rows": table_rows})


def merge_into_silver(
    warehouse: Warehouse, rows: DataFrame, name: str, slice_rows: int = SLICE_ROWS
) -> None:
    """Upsert bronze rows into stored silver; only a strictly higher-ranked row causes an update.

    Each date is hash-partitioned by city into slices of about ``slice_rows`` rows. Only the batch's
    city-days are deduplicated again, and only slices with inserts or updates are rewritten.
    """
    table = stored_silver(warehouse)
    if not table.has(name):
        # A micro-batch DataFrame belongs to a different SparkSession than the table.
        with sized_tasks(table.read()), sized_tasks(rows):
            _merge_batch(warehouse, rows, name, slice_rows)


def _merge_batch(
    warehouse: Warehouse, rows: DataFrame, name: str, slice_rows: int
) -> None:
    table = stored_silver(warehouse)
    merge_quarantine(warehouse).append(silver.malformed(rows), name)
    stored_slices = {
        value[:10]: int(value.rpartition("_")[2]) for value in table.partitions()
    }
    slice_col = _assign_slice(_count_slices_per_date(rows, stored_slices, slice_rows))
    metadata_cols = {
        "inserted_by": lit(name),
        "written_by": lit(name),
        "slice": slice_col,
    }
    if not stored_slices:
        readings = silver.hourly(rows, together_by=slice_col)
        table.replace(readings.withColumns(metadata_cols), name, arranged=True)
        return

    incoming = silver.usable(rows).withColumns(metadata_cols | {"stored": lit(False)})
    affected_days = CityDays.of(
        incoming.filter(col("weather_date") <= max(stored_slices))
    )
    existing = table.read().filter(col("weather_date").isin(affected_days.dates))
    merged = silver.per_reading(
        affected_days.inside(existing)
        .withColumn("stored", lit(True))
        .unionByName(incoming),
        greatest_row([*silver.DEDUP_ORDER, "stored", "written_by"]).alias("latest"),
        max_by("inserted_by", "stored").alias("inserted_by"),
    ).selectExpr(
        *silver.LATEST_ROW_EXPRS, "inserted_by", "latest.written_by", "latest.stored"
    )
    merged, stats = materialize_with_metrics(
        merged.withColumn("slice", slice_col),
        changed="collect_set(if(stored, NULL, slice))",
    )
    rewritten = merged.filter(col("slice").isin(stats["changed"])).drop("stored")
    unaffected = affected_days.outside(table.read_partitions(stats["changed"]))
    table.replace(rewritten, name, carried=unaffected)


def _count_slices_per_date(
    rows: DataFrame, stored: dict[str, int], slice_rows: int
) -> dict[str, int]:
    """Return the slice count for each date in ``rows``. Existing dates keep their count.

    New dates are sized for the largest date, since their first rows may be just a few forecasts.
    """
    row_counts = dict(
        rows.groupBy(expr(f"string({WEATHER_DATE})")).count().dropna().collect()
    )
    required = min(
        ceil(max(row_counts.values(), default=1) / slice_rows), MAX_SLICES_PER_DATE
    )
    default_slices = max([required, *stored.values()])
    return {day: stored.get(day, default_slices) for day in row_counts}


def _assign_slice(slices_per_date: dict[str, int]) -> Column:
    """Build the expression for a silver row's ``slice`` partition value."""
    count = lit(1)
    for n_slices in set(slices_per_date.values()) - {1}:
        dates = [day for day, slices in slices_per_date.items() if slices == n_slices]
        count = when(
            col("weather_date").cast("string").isin(dates), n_slices
        ).otherwise(count)
    return concat_ws(
        "_", "weather_date", pmod(xxhash64("city"), count), lit("of"), count
    )


def upsert_silver(
    warehouse: Warehouse, history: DataFrame, arrivals: DataFrame
) -> None:
    """Load ``history`` into stored silver if needed, then merge each batch of ``arrivals``."""
    for rows, name in [Batch(history, INITIAL_BATCH), *split_daily_batches(arrivals)]:
        merge_into_silver(warehouse, rows, name)


def refresh_gold_by_batch(warehouse: Warehouse, arrivals: DataFrame) -> None:
    """Sync published gold with bronze, then append each batch and refresh gold incrementally."""
    gold.refresh_incremental(warehouse)
    for rows, name in split_daily_batches(arrivals):
        warehouse.bronze.append(rows, name)
        gold.refresh_incremental(warehouse)


def bronze_append_batches(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each pending batch to bronze exactly once and return the load log."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.over_history(feed)
    append_batches(warehouse, feed.read_as_delivered(ARRIVALS))
    return load_log(warehouse).read()


def silver_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert pending batches into stored silver and return each row with its merge outcome."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    upsert_silver(warehouse, feed.history, feed.arrivals)
    outcome = (
        when(col("inserted_by") != INITIAL_BATCH, "inserted")
        .when(col("written_by") != INITIAL_BATCH, "updated")
        .otherwise("unchanged")
    )
    return (
        stored_silver(warehouse)
        .read()
        .select(*schemas.SILVER.names, outcome.alias("outcome"))
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh gold incrementally from the pending batches and flag the recomputed rows."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.over_history(feed)
    refresh_gold_by_batch(warehouse, feed.arrivals)
    affected_days = CityDays.of(silver.usable(feed.arrivals))
    gold_df = warehouse.gold.read()
    return affected_days.marked(gold_df, "refreshed")
