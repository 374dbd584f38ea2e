"""Loads outside the daily schedule: backfills, re-triggered runs and resumed partial loads."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from skyledger.functions.numbers import finite_sql
from skyledger.functions.paths import parse_path_date
from skyledger.functions.times import dates_between
from skyledger.layers import bronze, silver
from skyledger.operators.latest import greatest_row
from skyledger.operators.lookup import lookup
from skyledger.plans.refresh import build_refresh_steps
from skyledger.plans.rollback import withdrawn_rows
from skyledger.plans.steps import Run, Step
from skyledger.sources.feed import Feed, distinct_dates
from skyledger.sources.landing_tree import LandingTree
from skyledger.sources.warehouse import Warehouse


def build_backfill_run(
    warehouse: Warehouse,
    source: DataFrame | LandingTree,
    cities: DataFrame,
    start_date: date = date.min,
    end_date: date = date.max,
    strict: bool = False,
    dates_per_load: int = 31,
) -> Run:
    """Build a run that loads logical dates ``start_date`` through ``end_date``, then refreshes.

    ``source`` is a table of files, the landing store or a landing tree; file contents are read
    only for the requested dates. Dates are loaded oldest first, ``dates_per_load`` at a time, so a
    later file never has an earlier ingestion timestamp. A resumed backfill skips completed loads.
    """

    def list_candidate_dates() -> list[date]:
        if (end_date - start_date).days < dates_per_load:
            return dates_between(start_date, end_date)
        if isinstance(source, LandingTree):
            return source.dates_of(cities)
        if "logical_date" in source.columns:
            in_range_df = source.filter(
                col("logical_date").between(str(start_date), str(end_date))
            )
            return distinct_dates(in_range_df, col("logical_date").try_cast("date"))
        return distinct_dates(source, parse_path_date("file_path"))

    def get_files_for_dates(dates: list[date]) -> DataFrame:
        if isinstance(source, LandingTree):
            return source.files_of(cities, dates)
        return bronze.filter_files_by_dates(source, dates)

    def load_bronze(attempt_id: str) -> int:
        dates = [day for day in list_candidate_dates() if start_date <= day <= end_date]
        rows_inserted = 0
        for offset in range(0, len(dates), dates_per_load):
            chunk = dates[offset : offset + dates_per_load]
            load_name = f"{attempt_id}-{chunk[0]}-{chunk[-1]}-{len(chunk)}"
            if not warehouse.bronze.has(load_name):
                report = bronze.load(
                    warehouse, get_files_for_dates(chunk), cities, load_name, strict
                )
                rows_inserted += report.rows_inserted
        return rows_inserted

    steps = [
        Step("build", "bronze", load_bronze),
        *build_refresh_steps(warehouse, cities, strict),
    ]
    return Run(warehouse, f"backfill-{start_date}-{end_date}", steps)


def execute_load_runs(
    warehouse: Warehouse,
    runs: DataFrame,
    files: DataFrame,
    cities: DataFrame,
    load_name: str | None = None,
) -> int:
    """For each load run, append the files for its date that had landed by its start time.

    Each file is parsed once, even if several runs load it. Returns the number of rows appended.
    """
    requests_df = runs.selectExpr("logical_date", "started_at AS ingested_at")
    parsed_df = bronze.get_loadable_documents(
        bronze.filter_files_by_runs(files, runs), cities
    )
    joined_df = lookup(parsed_df, requests_df, ["logical_date"], spread_by="file_path")
    bronze_df = bronze.flatten(joined_df.filter("landed_at <= ingested_at"))
    return warehouse.bronze.append(bronze_df, load_name or f"runs-{uuid4().hex}")


def build_silver_with_duplicate_counts(bronze_rows: DataFrame) -> DataFrame:
    """Build silver with a count of bronze rows per city and time, including incomplete rows."""
    is_complete = finite_sql(*silver.MEASURES)
    aggregated_df = silver.per_reading(
        silver.to_typed_readings(bronze_rows),
        greatest_row(silver.DEDUP_ORDER, where=is_complete).alias("latest"),
        count("*").alias("bronze_copies"),
    )
    return aggregated_df.filter("latest IS NOT NULL").selectExpr(
        *silver.LATEST_ROW_EXPRS, "bronze_copies"
    )


def load_missing_rows(
    warehouse: Warehouse, files: DataFrame, cities: DataFrame
) -> bronze.LoadReport:
    """Append the landed rows whose (source file, time) key has never been loaded.

    Rows that have since been archived or withdrawn count as loaded.
    """
    all_loaded_df = warehouse.bronze.read_with_archive().union(
        withdrawn_rows(warehouse).read()
    )
    loaded_keys_df = (
        bronze.prune_to_file_dates(all_loaded_df, files)
        .selectExpr("source_file AS loaded_file", "time AS loaded_time")
        .distinct()
    )
    join_condition = expr("source_file = loaded_file AND time <=> loaded_time")
    return bronze.load(
        warehouse,
        files,
        cities,
        keep=lambda df: df.join(loaded_keys_df, join_condition, "left_anti"),
    )


def landing_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reprocess all landing files into bronze, silver and gold, and return gold."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    build_backfill_run(warehouse, feed.landing_files, feed.cities).execute()
    return warehouse.gold.read()


def retriggered_loads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Execute every requested load and return silver with its bronze duplicate counts."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.fresh(spark)
    execute_load_runs(warehouse, feed.load_runs, feed.landing_files, feed.cities)
    silver.publish_view(warehouse)
    return build_silver_with_duplicate_counts(warehouse.bronze.read())


def bronze_load_resume(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load missing rows from the landing files into bronze and return the appended rows."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.over_history(feed)
    report = load_missing_rows(warehouse, feed.landing_files, feed.cities)
    return warehouse.bronze.read_part(report.name)
