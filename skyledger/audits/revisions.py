"""Audits of data revised by later loads: version history, restatements and forecast error."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, sqrt, struct, when

from skyledger.functions.times import utc_date
from skyledger.layers import bronze, gold, silver
from skyledger.layers.city_days import HOT_DAY_ROWS, CityDays, prune_to_city_days
from skyledger.operators.latest import greatest_row
from skyledger.operators.lookup import lookup
from skyledger.operators.versions import (
    VersionSpec,
    build_versions,
    build_versions_in_blocks,
)
from skyledger.sources.feed import Feed
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

_READING_KEY = ("city", "recorded_at")


def _with_lead_days(readings: DataFrame) -> DataFrame:
    """Add ``lead_days``, the number of days from the UTC ingestion date to the weather date."""
    return readings.withColumn(
        "lead_days", datediff("weather_date", utc_date("ingested_at"))
    )


def build_version_history(
    bronze_df: DataFrame, skew_threshold: int = HOT_DAY_ROWS
) -> DataFrame:
    """Build the SCD Type 2 history of each reading, with a validity interval per version.

    Normal days use one window partition per reading. A city-day with more than ``skew_threshold``
    rows may have too many reloads of an hour to sort in one task, so it is split by load minute.
    """
    skewed_days = CityDays.of(
        bronze_df.groupBy("city", expr("try_cast(time AS DATE) AS weather_date"))
        .count()
        .filter(f"count > {skew_threshold} AND weather_date IS NOT NULL")
    )
    spec = VersionSpec(
        _READING_KEY, "ingested_at", silver.MEASURES, tie_breakers=("source_file",)
    )
    readings = silver.usable(
        bronze_df.filter("city IS NOT NULL AND ingested_at IS NOT NULL")
    )
    if not skewed_days.dates:
        return build_versions(readings, spec)
    return build_versions(skewed_days.outside(readings), spec).unionByName(
        build_versions_in_blocks(skewed_days.inside(readings), spec, block_seconds=60)
    )


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Filter ``build_version_history`` output to the versions valid at ``as_of``."""
    still_valid = col("valid_to").isNull() | (col("valid_to") > as_of)
    return history.filter((col("valid_from") <= as_of) & still_valid)


def find_restated_days(bronze_df: DataFrame) -> DataFrame:
    """Find gold rows that differ from their state at the end of their weather date, in UTC.

    Only days with late-arriving data can differ. One aggregation produces the old and new state of
    each reading, so both versions of gold share a single shuffle.
    """
    late_readings = _with_lead_days(silver.usable(bronze_df)).filter("lead_days < 0")
    states = silver.per_reading(
        _with_lead_days(silver.usable(prune_to_city_days(late_readings, bronze_df))),
        greatest_row(silver.DEDUP_ORDER, where="coalesce(lead_days, 0) >= 0").alias(
            "old"
        ),
        greatest_row(silver.DEDUP_ORDER, where="lead_days < 0").alias("late"),
    )
    # A late load is newer than any on-time load, so it is the current state when present.
    unpivot_sql = "stack(2, 'old', old, 'new', coalesce(late, old)) AS (side, reading)"
    readings = states.selectExpr(*silver.CITY_DAY_KEY, unpivot_sql).filter(
        "reading IS NOT NULL"
    )
    gold_df = gold.daily(
        readings.select(*silver.CITY_DAY_KEY, "side", "reading.*"), "side"
    )

    metric_cols = gold_df.drop(*gold.GRAIN, "side", "last_ingested_at").columns
    comparison = gold_df.groupBy(*gold.GRAIN).agg(
        greatest_row(metric_cols, where="side = 'old'").alias("old"),
        greatest_row(metric_cols, where="side = 'new'").alias("new"),
    )
    old, new = comparison["old"], comparison["new"]
    outcome = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return comparison.filter(~old.eqNullSafe(new)).select(
        *gold.GRAIN,
        outcome.alias("outcome"),
        old["record_count"].alias("old_record_count"),
        new["record_count"].alias("new_record_count"),
        old["avg_temp_celsius"].alias("old_avg_temp_celsius"),
        new["avg_temp_celsius"].alias("new_avg_temp_celsius"),
    )


def compute_forecast_errors(bronze_df: DataFrame) -> DataFrame:
    """Compute forecast error by lead time. Actuals are readings loaded on or after their date."""
    valid_df = bronze_df.filter("city IS NOT NULL AND ingested_at IS NOT NULL")
    forecasts = materialize(
        _with_lead_days(silver.usable(valid_df))
        .filter("lead_days >= 1")
        .select(
            *silver.CITY_DAY_KEY,
            "recorded_at",
            "ingested_at",
            "lead_days",
            *silver.MEASURES,
        )
        .distinct()
    )
    actuals = materialize(
        _with_lead_days(silver.hourly(prune_to_city_days(forecasts, valid_df)))
        .filter("lead_days <= 0")
        .select(*_READING_KEY, struct(*silver.MEASURES).alias("actual"))
    )
    temp_error, humidity_error = (
        col(name) - col("actual")[name] for name in silver.MEASURES
    )
    return (
        lookup(forecasts, actuals, _READING_KEY, spread_by="ingested_at")
        .groupBy("lead_days")
        .agg(
            count("*").alias("pairs"),
            avg(temp_error).alias("temp_bias"),
            avg(F.abs(temp_error)).alias("temp_mae"),
            sqrt(avg(temp_error * temp_error)).alias("temp_rmse"),
            avg(F.abs(humidity_error)).alias("humidity_mae"),
        )
    )


def reading_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the version history of every reading, for point-in-time queries of silver."""
    return build_version_history(
        bronze.read_with_archive(Feed(spark, data_dir), warehouse)
    )


def gold_restatements(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the daily aggregates restated by late-arriving data."""
    return find_restated_days(
        bronze.read_with_archive(Feed(spark, data_dir), warehouse)
    )


def forecast_drift_by_lead(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Measure how forecast error grows with each day of lead time."""
    return compute_forecast_errors(
        bronze.read_with_archive(Feed(spark, data_dir), warehouse)
    )
