"""Gold layer: daily aggregates for dashboards, one row per city, date and reported coordinates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from skyledger.functions.numbers import exact_mean
from skyledger.functions.times import utc_midnight
from skyledger.layers import bronze, silver
from skyledger.layers.city_days import CityDays
from skyledger.operators.checks import (
    Check,
    Verdict,
    run_checks,
    build_check_aggregates,
)
from skyledger.sources.feed import Feed
from skyledger.sources.sizing import sized_tasks
from skyledger.sources.tables import StagedWrite
from skyledger.sources.warehouse import Warehouse

GRAIN = ("city", "weather_date", "latitude", "longitude")

CHECKS = (
    Check("not_null", "city"),
    Check("not_null", "weather_date"),
    Check("not_null", "record_count"),
)


def daily(
    readings: DataFrame, *extra_keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate silver readings by day. Coordinates that change mid-day produce separate rows."""
    return readings.groupBy(*GRAIN, *extra_keys).agg(
        F.min("temperature_celsius").alias("min_temp_celsius"),
        F.max("temperature_celsius").alias("max_temp_celsius"),
        exact_mean("temperature_celsius").alias("avg_temp_celsius"),
        F.min("relative_humidity_pct").alias("min_humidity_pct"),
        F.max("relative_humidity_pct").alias("max_humidity_pct"),
        exact_mean("relative_humidity_pct").alias("avg_humidity_pct"),
        count("*").alias("record_count"),
        F.max("ingested_at").alias("last_ingested_at"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def added_measure_aggregates(warehouse: Warehouse) -> dict[str, Column]:
    """Return the aggregates for the warehouse's added measures, keyed by gold column name."""
    return {
        column.name: aggregate(measure.name)
        for measure in warehouse.measures
        for column, aggregate in zip(
            measure.daily_columns, (F.min, F.max, exact_mean, count)
        )
    }


def aggregate_by_city_day(readings: DataFrame) -> DataFrame:
    """Compute unrounded daily metrics per non-null city, ignoring coordinates, for analysis."""
    return (
        readings.filter("city IS NOT NULL")
        .groupBy(*silver.CITY_DAY_KEY)
        .agg(
            F.min("temperature_celsius").alias("min_temp"),
            F.max("temperature_celsius").alias("max_temp"),
            avg("temperature_celsius").alias("mean_temp"),
            avg("relative_humidity_pct").alias("mean_humidity"),
        )
    )


def build_snapshot_before(bronze_rows: DataFrame, day: date) -> DataFrame:
    """Build gold from rows whose ``ingested_at`` is null or before the start of ``day`` in UTC."""
    ingested_at = col("ingested_at")
    return daily(
        silver.hourly(
            bronze_rows.filter(ingested_at.isNull() | (ingested_at < utc_midnight(day)))
        )
    )


def build_from_silver_view(
    warehouse: Warehouse, **extra_aggregates: Column
) -> DataFrame:
    """Compute gold from the silver view without writing it."""
    return daily(
        silver.published(warehouse),
        **added_measure_aggregates(warehouse),
        **extra_aggregates,
    )


def build(warehouse: Warehouse, operation: str = "rebuild") -> int:
    """Overwrite the gold table from the silver view and return its row count."""
    days = build_from_silver_view(warehouse)
    with sized_tasks(days):
        return warehouse.gold.replace(days, operation)


def draft_checking_silver(
    warehouse: Warehouse, cities: DataFrame
) -> tuple[StagedWrite, Verdict]:
    """Stage the next gold version and validate the exact silver rows it was built from.

    The counts for silver's checks are part of the gold aggregation, so silver is computed once.
    """
    days = build_from_silver_view(warehouse, **build_check_aggregates(silver.CHECKS))
    with sized_tasks(days):
        staged = warehouse.gold.draft(days)
    return staged, run_checks(
        staged.rows, silver.CHECKS, cities.select("city"), tallied=True
    )


def refresh_incremental(warehouse: Warehouse) -> None:
    """Refresh gold by recomputing the city-days affected by unprocessed bronze loads.

    Coordinates with no remaining readings are removed, and unaffected dates keep their files. The
    first call, and the first after gold or bronze is overwritten, rewrites all of gold by date.
    """
    gold_table = warehouse.gold
    bronze_table = warehouse.bronze
    loads = bronze_table.sources()
    processed_loads = gold_table.sources()
    if processed_loads is None or not processed_loads <= loads:
        with sized_tasks(bronze_table.read()):
            gold_table.replace_in_slices(
                build_from_silver_view(warehouse), "weather_date", loads
            )
    elif processed_loads < loads:
        affected = CityDays.of(
            silver.usable(bronze_table.read_sources(loads - processed_loads))
        )
        readings = silver.hourly(
            affected.narrow(bronze_table.read()), warehouse.measure_names
        )
        recomputed = daily(
            affected.inside(readings), **added_measure_aggregates(warehouse)
        )
        unchanged = affected.outside(gold_table.read_slices(affected.dates))
        with sized_tasks(readings):
            gold_table.patch(recomputed.unionByName(unchanged), "weather_date", loads)


def stored(warehouse: Warehouse) -> DataFrame:
    """Read the gold table, building it first if it has not been built yet."""
    if not warehouse.gold.is_built():
        build(warehouse)
    return warehouse.gold.read()


def check(days: DataFrame) -> Verdict:
    """Run the gold data quality checks."""
    return run_checks(days, CHECKS)


def gold_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the gold table from the silver view without running checks, and return it."""
    warehouse = warehouse or Warehouse.over_history(Feed(spark, data_dir))
    build(warehouse)
    return warehouse.gold.read()


def gold_as_of(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    day: date = date(2024, 3, 18),
) -> DataFrame:
    """Return a point-in-time snapshot of gold as of the start of ``day`` in UTC."""
    return build_snapshot_before(
        bronze.read_with_archive(Feed(spark, data_dir), warehouse), day
    )
