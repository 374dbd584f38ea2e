"""Impute humidity from temperature, city and hour for rows silver drops for missing humidity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, greatest, least, lit, when, zeroifnull

from skyledger.functions.numbers import finite_sql
from skyledger.functions.times import daily_harmonics
from skyledger.layers import silver
from skyledger.learning import corrections
from skyledger.operators.latest import greatest_row
from skyledger.sources.feed import Feed
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

# As air warms during the day its moisture content stays the same, so relative humidity falls.
FEATURES = ("above_day", "day_above_city", "cosine", "sine")

# Larger deviations from the daily or city mean are faults that add no signal, so they are clipped.
_MAX_ANOMALY_CELSIUS = 12


def get_hourly_temperatures(bronze_rows: DataFrame) -> DataFrame:
    """Return the silver row per city and time, falling back to the latest with a temperature."""
    readings = silver.to_typed_readings(
        bronze_rows.filter(f"city IS NOT NULL AND {finite_sql('temperature_2m')}")
    )
    flagged = readings.withColumn("complete", expr(finite_sql("relative_humidity_pct")))
    preferred_row = greatest_row(
        ["complete", "ingested_at", "source_file", *silver.MEASURES]
    )
    plausible_temp_sql = f"if({silver.plausible_range_sql('temperature_celsius')}, temperature_celsius, NULL)"
    return (
        silver.per_reading(flagged, preferred_row.alias("best"))
        .selectExpr(
            *silver.CITY_DAY_KEY,
            "recorded_at",
            "best.temperature_celsius",
            "if(best.complete, best.relative_humidity_pct, NULL) AS relative_humidity_pct",
        )
        .selectExpr(
            "*",
            f"avg({plausible_temp_sql}) OVER (PARTITION BY city, weather_date) AS day_temp",
        )
    )


def with_features(readings: DataFrame, city_means: DataFrame) -> DataFrame:
    """Join the city means and add ``FEATURES``, dropping cities absent from ``city_means``."""

    def clipped_anomaly(value_col: str, baseline_col: str) -> Column:
        difference = zeroifnull(col(value_col) - col(baseline_col))
        return _clamp(difference, -_MAX_ANOMALY_CELSIUS, _MAX_ANOMALY_CELSIUS)

    return readings.join(city_means, "city").withColumns(
        {
            "above_day": clipped_anomaly("temperature_celsius", "day_temp"),
            "day_above_city": clipped_anomaly("day_temp", "city_temp"),
            **daily_harmonics("hour(recorded_at) / 24"),
        }
    )


def impute(
    bronze_rows: DataFrame, first_test_date: date, folder: Folder
) -> corrections.Estimates:
    """Train on data before ``first_test_date``; predict later ('test') and missing ('gap') values.

    The baseline is the city's mean humidity in the training set. Predictions are written to
    ``folder``, never to silver.
    """
    is_plausible = expr(silver.plausible_range_sql(*silver.MEASURES))
    split = (
        when(col("relative_humidity_pct").isNull(), "gap")
        .when(is_plausible & (col("weather_date") < first_test_date), "train")
        .when(is_plausible, "test")
    )
    readings = materialize(
        get_hourly_temperatures(bronze_rows).withColumn("role", split)
    )
    training_rows = readings.filter("role = 'train'")
    scoring_rows = readings.filter("role <> 'train'")
    city_means = materialize(
        training_rows.groupBy("city").agg(
            avg("temperature_celsius").alias("city_temp"),
            avg("relative_humidity_pct").alias("city_humidity"),
        )
    )
    label_sql = "relative_humidity_pct - city_humidity"
    corrections.train(
        with_features(training_rows, city_means), FEATURES, label_sql, folder
    )

    corrected = corrections.with_correction(
        with_features(scoring_rows, city_means), FEATURES, folder
    )
    predictions = corrected.select(
        "city",
        "recorded_at",
        "role",
        "temperature_celsius",
        col("relative_humidity_pct").alias("actual_humidity"),
        _clamp(col("city_humidity") + col("correction"), 0, 100).alias(
            "predicted_humidity"
        ),
        "city_humidity",
    )
    return corrections.write_estimates(
        predictions, "actual_humidity", "predicted_humidity", "city_humidity", folder
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(lit(low), least(lit(high), value))


def humidity_imputation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_test_date: date = date(2024, 3, 18),
) -> DataFrame:
    """Train and save the humidity model and return predictions for held-out and missing values."""
    warehouse = warehouse or Warehouse.over_history(Feed(spark, data_dir))
    folder = warehouse.artifacts("humidity").next_version("model")
    bronze_rows = warehouse.bronze.read_with_archive()
    return impute(bronze_rows, first_test_date, folder).rows.drop("city_humidity")
