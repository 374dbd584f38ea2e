"""Forecast a city's next-day mean temperature from its history as a fallback for failed fetches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, expr, unix_date

from skyledger.functions.times import HOURS_PER_DAY, hour_bitmask
from skyledger.layers import silver
from skyledger.learning import corrections
from skyledger.sources.feed import Feed
from skyledger.sources.folders import Folder
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

# Capture the intraday trend and mean reversion toward the 7-day and 28-day rolling averages.
FEATURES = ("evening_minus_night", "week_minus_day", "month_minus_day")


def build_daily_features(readings: DataFrame) -> DataFrame:
    """Build end-of-day features and the next day's mean for each city-day with all 24 hours."""
    complete_days = (
        readings.filter(
            f"city IS NOT NULL AND {silver.plausible_range_sql('temperature_celsius')}"
        )
        .groupBy(*silver.CITY_DAY_KEY)
        .agg(
            expr("avg(temperature_celsius) AS day_mean"),
            expr("avg(temperature_celsius) FILTER (WHERE weather_hour < 3) AS night"),
            expr(
                "avg(temperature_celsius) FILTER (WHERE weather_hour >= 21) AS evening"
            ),
            hour_bitmask("recorded_at").alias("hours"),
        )
        .filter(f"bit_count(hours) = {HOURS_PER_DAY}")
    )
    city_window = Window.partitionBy("city").orderBy(unix_date("weather_date"))
    mean = col("day_mean")
    return complete_days.select(
        "city",
        date_add("weather_date", 1).alias("next_date"),
        mean,
        expr("evening - night AS evening_minus_night"),
        (avg(mean).over(city_window.rangeBetween(-6, 0)) - mean).alias(
            "week_minus_day"
        ),
        (avg(mean).over(city_window.rangeBetween(-27, 0)) - mean).alias(
            "month_minus_day"
        ),
        F.max(mean).over(city_window.rangeBetween(1, 1)).alias("next_mean"),
    )


def predict(daily_features: DataFrame, folder: Folder) -> DataFrame:
    """Forecast the next day for each row of ``build_daily_features`` using the saved model."""
    return corrections.with_correction(daily_features, FEATURES, folder).selectExpr(
        "city",
        "next_date AS weather_date",
        "next_mean AS actual_mean",
        "day_mean AS previous_mean",
        "day_mean + correction AS predicted_mean",
    )


def backtest(
    readings: DataFrame, first_test_date: date, folder: Folder
) -> corrections.Estimates:
    """Train on the days before ``first_test_date`` and forecast the later ones whose mean is known.

    The baseline is a persistence forecast: tomorrow's mean equals today's.
    """
    daily_features = materialize(
        build_daily_features(readings).filter("next_mean IS NOT NULL")
    )
    is_test = col("next_date") >= first_test_date
    corrections.train(
        daily_features.filter(~is_test), FEATURES, "next_mean - day_mean", folder
    )
    forecasts = predict(daily_features.filter(is_test), folder)
    return corrections.write_estimates(
        forecasts, "actual_mean", "predicted_mean", "previous_mean", folder
    )


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first_test_date: date = date(2024, 3, 11),
) -> DataFrame:
    """Train and save the next-day model and return its forecasts for the held-out days."""
    warehouse = warehouse or Warehouse.over_history(Feed(spark, data_dir))
    folder = warehouse.artifacts("next_day").next_version("model")
    return backtest(silver.published(warehouse), first_test_date, folder).rows
