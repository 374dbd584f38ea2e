"""Maintenance jobs: compact small landing files, and compact bronze without changing silver."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    rank,
    row_number,
)

from skyledger.functions.times import utc_midnight
from skyledger.layers import landing, silver
from skyledger.layers.city_days import HOT_DAY_ROWS, CityDays
from skyledger.operators.latest import keep_latest
from skyledger.sources.bronze_table import ARCHIVE, COMPACTED, WEATHER_DATE
from skyledger.sources.feed import Feed
from skyledger.sources.formats import write_files
from skyledger.sources.warehouse import Warehouse

_READING_KEYS = ("weather_date", "city", "time")
_VALID_ROW_FILTER = f"{silver.IS_COMPLETE_SQL} AND {silver.HAS_VALID_TIME_SQL}"
# Placeholder date for rows whose time cannot be parsed to a date.
_NULL_DATE_SENTINEL = "DATE'9999-12-31'"


class ArchiveMismatchError(RuntimeError):
    """Raised when files read back from the archive do not match the originals."""


def fingerprint_files(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Replace each file's content with its size in bytes and SHA-256 digest."""
    return files.selectExpr(
        "file_path",
        *extra_cols,
        "landed_at",
        "bigint(octet_length(content)) AS content_bytes",
        "sha2(content, 256) AS content_sha256",
    )


def pack_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Upsert files of any format into the landing store and verify their checksums."""
    landing.upsert_files(warehouse, files)
    expected = fingerprint_files(files)
    archived = fingerprint_files(landing.read_landed_files(warehouse))
    if mismatches := expected.join(archived, expected.columns, "left_anti").count():
        raise ArchiveMismatchError(
            f"{mismatches} files are missing from the archive or differ there"
        )


def deduplicate_rows(df: DataFrame, hot_day_rows: int = HOT_DAY_ROWS) -> DataFrame:
    """Return distinct bronze rows with their date, ``copies`` count and ``wins`` (in silver) flag.

    Unskewed days need one shuffle and one sort, which also orders them by date. City-days with
    more than ``hot_day_rows`` rows use aggregation instead, so no task processes a whole hot key.
    """
    precedence = [
        silver.BRONZE_COLUMN_NAMES.get(name, name) for name in silver.DEDUP_ORDER
    ]
    precedence += [
        name for name in df.columns if name not in (*_READING_KEYS, *precedence)
    ]
    dated = df.withColumn(
        "weather_date", expr(f"coalesce({WEATHER_DATE}, {_NULL_DATE_SENTINEL})")
    )
    hot_days = CityDays.of(
        dated.groupBy(*silver.CITY_DAY_KEY).count().filter(f"count > {hot_day_rows}")
    )
    if not hot_days.dates:
        return _deduplicate_by_sorting(dated, precedence)
    return _deduplicate_by_sorting(hot_days.outside(dated), precedence).unionByName(
        _deduplicate_by_aggregation(hot_days.inside(dated), precedence)
    )


def _deduplicate_by_sorting(df: DataFrame, precedence: list[str]) -> DataFrame:
    rank_window = Window.partitionBy(*_READING_KEYS).orderBy(
        *map(desc, ["usable", *precedence])
    )
    duplicates_window = rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        df.repartitionByRange(*_READING_KEYS)
        .withColumn("usable", expr(_VALID_ROW_FILTER))
        .select(
            "*",
            row_number().over(rank_window).alias("place"),
            rank().over(rank_window).alias("first_place"),
            count("*").over(duplicates_window).alias("copies"),
        )
        .filter("place = first_place")
        .selectExpr(*df.columns, "copies", "usable AND place = 1 AS wins")
    )


def _deduplicate_by_aggregation(df: DataFrame, precedence: list[str]) -> DataFrame:
    latest = keep_latest(
        df.filter(_VALID_ROW_FILTER), _READING_KEYS, precedence
    ).withColumn("wins", lit(True))
    return (
        latest.union(df.withColumn("wins", lit(False)))
        .groupBy(*df.columns)
        .agg(expr("count_if(NOT wins) AS copies"), expr("any(wins) AS wins"))
        .hint("rebalance", "weather_date")
    )


def compact_bronze(
    warehouse: Warehouse, cutoff: datetime, hot_day_rows: int = HOT_DAY_ROWS
) -> None:
    """Rewrite bronze partitioned by weather date and archive the rows it no longer needs.

    Keeps one copy of each row that is in silver or was loaded at or after ``cutoff``. The new table
    and its archive are written in one pass and committed with a single rename; until then readers
    see the old table. Loads must not run concurrently.
    """
    table = warehouse.bronze
    is_retained = col("wins") | coalesce(col("ingested_at") >= cutoff, lit(False))
    routing_expr = "stack(2, string(weather_date), kept, 'archive', copies - kept) AS (day, copies)"
    routed = (
        deduplicate_rows(table.read(), hot_day_rows)
        .withColumn("kept", is_retained.cast("bigint"))
        .selectExpr(
            *table.schema.names, f"{WEATHER_DATE} AS weather_date", routing_expr
        )
        .filter("copies > 0")
        .sortWithinPartitions("day", "city", "time")
    )
    with table.rewritten(COMPACTED) as staging_dir:
        write_files(routed, staging_dir / COMPACTED, partition_by="day")
        (staging_dir / ARCHIVE).parent.make()
        (staging_dir / COMPACTED / "day=archive").make().move_to(staging_dir / ARCHIVE)


def read_compacted_day(warehouse: Warehouse, weather_date: date) -> DataFrame:
    """Read the rows the last compaction retained for a date, scanning only that partition."""
    return warehouse.bronze.read_part(f"{COMPACTED}/day={weather_date}")


def landing_compaction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compact all landed files into the landing store and fingerprint the stored copies."""
    warehouse = warehouse or Warehouse.fresh(spark)
    pack_files(warehouse, Feed(spark, data_dir).landing_files)
    archive = landing.store(warehouse).read()
    return fingerprint_files(archive, "try_cast(logical_date AS DATE) AS logical_date")


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    keep_loads_from: date = date(2024, 3, 18),
) -> DataFrame:
    """Archive bronze's exact duplicates and old superseded rows and return the compacted table."""
    warehouse = warehouse or Warehouse.over_history(Feed(spark, data_dir))
    compact_bronze(warehouse, utc_midnight(keep_loads_from))
    return warehouse.bronze.read()
