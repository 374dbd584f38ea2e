"""Bronze: the landed documents flattened to one row per hour, append-only and uncleaned."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set, expr, lit

from skyledger import schemas
from skyledger.functions.paths import (
    extract_date_folder,
    parse_path_city,
    parse_path_date,
)
from skyledger.operators.checks import BadDataError
from skyledger.operators.lookup import lookup
from skyledger.sources import documents
from skyledger.sources.feed import Feed, distinct_dates
from skyledger.sources.scratch import cached
from skyledger.sources.tables import AppendTable
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class UnreadableFilesError(BadDataError):
    """Raised when a strict load encounters files that fail validation."""


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one load; ``name`` identifies the bronze part that holds its rows."""

    name: str
    files_processed: int
    files_rejected: int
    rows_inserted: int
    cities_without_files: int


def quarantine(warehouse: Warehouse) -> AppendTable:
    """Return the quarantine table, which stores rejected files and their content."""
    return warehouse.table(
        AppendTable, "bronze", "quarantined_files", schemas.QUARANTINED_FILES
    )


def with_path_columns(files: DataFrame) -> DataFrame:
    """Add ``city`` and ``logical_date`` from the path; both are null if it is not valid."""
    return files.withColumns(
        {
            "city": parse_path_city("file_path"),
            "logical_date": parse_path_date("file_path"),
        }
    )


def filter_configured_files(files: DataFrame, cities: DataFrame) -> DataFrame:
    """Keep files in a date folder of a configured city and add that city's coordinates."""
    return lookup(with_path_columns(files), cities, ["city"], spread_by="file_path")


def validate_files(
    files: DataFrame, cities: DataFrame, added: Sequence[str] = ()
) -> DataFrame:
    """Parse all files, also flagging 'bad_path' and 'unknown_city' in the ``defect`` column."""
    cities_df = cities.withColumn("listed", lit(True))
    joined_df = lookup(
        with_path_columns(files), cities_df, ["city"], spread_by="file_path", how="left"
    )
    defect = """CASE WHEN logical_date IS NULL THEN 'bad_path'
                     WHEN listed IS NULL THEN 'unknown_city' ELSE defect END"""
    return (
        documents.parse(joined_df, added=added)
        .withColumn("defect", expr(defect))
        .drop("listed")
    )


def filter_files_by_dates(files: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter files to the given logical dates, using predicates that allow data skipping.

    The landing store uses partition pruning. Other tables get a path predicate that can be pushed
    down to Parquet, ahead of the exact date check.
    """
    if "logical_date" in files.columns:
        return files.filter(col("logical_date").isin([str(day) for day in dates]))
    path_filters = (col("file_path").contains(f"/{day}/") for day in dates)
    return files.filter(
        reduce(or_, path_filters) & parse_path_date("file_path").isin(list(dates))
    )


def filter_files_by_runs(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter files to the logical dates requested by the load runs."""
    dates = runs.agg(collect_set("logical_date")).scalar()
    return files.filter(array_contains(dates, parse_path_date("file_path")))


def prune_to_file_dates(bronze_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Keep bronze rows whose source file has the same date folder as one of ``files``.

    Landing holds a few days and bronze the full history, so this avoids shuffling most of bronze.
    """
    date_folders = [
        f"{day}/" for day in distinct_dates(files, parse_path_date("file_path"))
    ]
    return bronze_rows.filter(extract_date_folder("source_file").isin(date_folders))


def get_loadable_documents(files: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the valid parsed documents of the configured cities."""
    return documents.parse_valid_documents(filter_configured_files(files, cities))


def flatten(parsed_df: DataFrame, *kept: str, added: Sequence[str] = ()) -> DataFrame:
    """Flatten ``get_loadable_documents`` output, with ``ingested_at`` added, into bronze rows.

    A missing coordinate defaults to the configured one; an explicit null stays null.
    """
    return documents.explode_hourly_rows(
        parsed_df,
        "city",
        "if(states_latitude, stated_latitude, latitude) AS latitude",
        "if(states_longitude, stated_longitude, longitude) AS longitude",
        "ingested_at",
        "file_path AS source_file",
        *kept,
        added=added,
    ).select(*schemas.BRONZE.names, *added, *kept)


def current_load_timestamp() -> Column:
    """Return the current time as a literal, so every task and retry writes the same value."""
    return lit(datetime.now(timezone.utc))


def load(
    warehouse: Warehouse,
    files: DataFrame,
    cities: DataFrame,
    name: str | None = None,
    strict: bool = False,
    *,
    hold_strays: bool = False,
    clock: Column | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    on_tally: Callable[[DataFrame], object] | None = None,
) -> LoadReport:
    """Atomically append the configured cities' files to bronze.

    Unreadable files are quarantined; ``hold_strays`` also quarantines files with a bad path or an
    unknown city. If ``strict`` is set, any rejected file fails the load. Passing a ``name`` makes
    the load idempotent. ``clock`` overrides the load timestamp, ``keep`` filters the flattened
    rows, and ``on_tally`` is called with the file and row counts of each configured city.
    """
    name = name or f"load-{uuid4().hex}"
    added_measures = warehouse.measure_names
    if hold_strays:
        parsed_df = validate_files(files, cities, added_measures)
    else:
        parsed_df = documents.parse(
            filter_configured_files(files, cities), added=added_measures
        )
    parsed_df = parsed_df.withColumn(
        "content", expr("if(defect IS NULL, NULL, content)")
    )
    with cached(parsed_df):
        city_counts_df = _count_by_city(parsed_df, cities)
        files_loaded, files_rejected, cities_without_files = city_counts_df.selectExpr(
            "coalesce(sum(files_loaded), 0)",
            "coalesce(sum(files_rejected), 0)",
            "count_if(files_loaded + files_rejected = 0)",
        ).first()
        if files_rejected:
            table = quarantine(warehouse)
            rejected_df = parsed_df.filter("defect IS NOT NULL")
            table.append_unseen(
                rejected_df.selectExpr("file_path", "content", "defect reason"), name
            )
            if strict:
                raise UnreadableFilesError(
                    f"{files_rejected} files cannot be loaded; see {table.name}"
                )
            log.warning("%d files cannot be loaded; see %s", files_rejected, table.name)
        if on_tally:
            on_tally(city_counts_df.join(cities, "city", "left_semi"))
        timestamped_df = parsed_df.withColumn(
            "ingested_at", current_load_timestamp() if clock is None else clock
        )
        bronze_rows = flatten(
            timestamped_df.filter("defect IS NULL"), added=added_measures
        )
        rows_inserted = warehouse.bronze.append(
            keep(bronze_rows) if keep else bronze_rows, name
        )
    report = LoadReport(
        name, files_loaded, files_rejected, rows_inserted, cities_without_files
    )
    log.info("%s", report)
    return report


def _count_by_city(parsed_df: DataFrame, cities: DataFrame) -> DataFrame:
    """Count files and rows per city, including configured cities with no files."""
    files = parsed_df.selectExpr(
        "city", "file_path", "isnull(defect) AS sound", "size(times) hours"
    )
    return (
        files.unionByName(cities.select("city"), allowMissingColumns=True)
        .groupBy("city")
        .agg(
            expr("count_if(sound) AS files_loaded"),
            expr("count_if(NOT sound) AS files_rejected"),
            expr("sum(if(sound, hours, 0)) AS rows_inserted"),
            expr("max(file_path) FILTER (WHERE sound AND hours > 0) AS last_file"),
        )
    )


def load_day(
    warehouse: Warehouse,
    files: DataFrame,
    cities: DataFrame,
    logical_date: date,
    name: str | None = None,
    strict: bool = False,
    on_tally: Callable[[DataFrame], object] | None = None,
) -> LoadReport:
    """Load one logical date without parsing other dates. Missing files only log a warning."""
    files = filter_files_by_dates(files, [logical_date])
    report = load(warehouse, files, cities, name, strict, on_tally=on_tally)
    if report.cities_without_files:
        log.warning(
            "%d cities have no files for %s", report.cities_without_files, logical_date
        )
    if not report.files_processed:
        log.warning("nothing to load for %s", logical_date)
    return report


def read(feed: Feed, warehouse: Warehouse | None) -> DataFrame:
    """Read bronze without added measures, or the feed's history if there is no warehouse."""
    return (
        warehouse.bronze.read().select(*schemas.BRONZE.names)
        if warehouse
        else feed.history
    )


def read_with_archive(feed: Feed, warehouse: Warehouse | None) -> DataFrame:
    """Like ``read``, but include the compaction archive, for jobs that need superseded rows."""
    bronze_rows = warehouse.bronze.read_with_archive() if warehouse else feed.history
    return bronze_rows.select(*schemas.BRONZE.names)


def bronze_load_day(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    logical_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Load one logical date of the landed files and return the appended rows."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    report = load_day(warehouse, feed.landing_files, feed.cities, logical_date)
    return warehouse.bronze.read_part(report.name)
