"""Per-city trends: weekly averages, hourly profiles, heat spells, dew points and degree days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    stddev_samp,
    trunc,
    unix_date,
)

from skyledger.layers import bronze, gold, silver
from skyledger.layers.city_days import prune_to_city_days
from skyledger.operators.spans import merge_spans
from skyledger.sources.feed import Feed
from skyledger.sources.sizing import materialize_with_sized_tasks
from skyledger.sources.warehouse import Warehouse

HOT_CELSIUS = 32

# Coefficients of the Magnus formula over water, for degrees Celsius.
_MAGNUS_B = 17.62
_MAGNUS_C = 243.12


def weekly_trend(readings: DataFrame) -> DataFrame:
    """Compute daily mean temperature, its 7-calendar-day rolling mean and day-over-day change."""
    city_window = Window.partitionBy("city").orderBy(unix_date("weather_date"))
    week_window = city_window.rangeBetween(-6, 0)
    prev_day_window = city_window.rangeBetween(-1, -1)
    return gold.aggregate_by_city_day(readings).select(
        *silver.CITY_DAY_KEY,
        col("mean_temp").alias("day_mean"),
        count("*").over(week_window).alias("week_days"),
        avg("mean_temp").over(week_window).alias("week_mean"),
        (col("mean_temp") - F.max("mean_temp").over(prev_day_window)).alias(
            "day_change"
        ),
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and offset from the city mean per city and hour."""
    city_window = Window.partitionBy("city")
    hourly_mean = col("mean_temp")
    city_mean = F.sum(hourly_mean * col("readings")).over(city_window) / F.sum(
        "readings"
    ).over(city_window)
    return (
        readings.filter("city IS NOT NULL")
        .groupBy("city", "weather_hour")
        .agg(
            count("*").alias("readings"),
            avg("temperature_celsius").alias("mean_temp"),
            stddev_samp("temperature_celsius").alias("sd_temp"),
            avg("relative_humidity_pct").alias("mean_humidity"),
        )
        .withColumn("temp_offset", hourly_mean - city_mean)
    )


def hot_spells(
    readings: DataFrame, threshold_celsius: float = HOT_CELSIUS, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days that reach ``threshold_celsius``."""
    hot_days = (
        gold.aggregate_by_city_day(readings)
        .filter(f"max_temp >= {threshold_celsius}")
        .selectExpr(
            "city", "weather_date AS first_at", "weather_date AS last_at", "max_temp"
        )
    )
    spells = merge_spans(
        hot_days,
        ["city"],
        expr("count(*) AS day_count"),
        expr("max(max_temp) AS peak_temp"),
        expr("min(struct(-max_temp, first_at)).first_at AS peak_date"),
        max_step="1",
    )
    return spells.filter(f"day_count >= {min_days}").withColumnsRenamed(
        {"first_at": "start_date", "last_at": "end_date"}
    )


def dew_points(readings: DataFrame, muggy_celsius: float = 20) -> DataFrame:
    """Compute daily dew points from plausible readings; count those reaching ``muggy_celsius``."""
    gamma_sql = (
        "ln(relative_humidity_pct / 100) "
        f"+ {_MAGNUS_B} * temperature_celsius / ({_MAGNUS_C} + temperature_celsius)"
    )
    return (
        readings.filter("city IS NOT NULL AND relative_humidity_pct > 0")
        .filter(silver.plausible_range_sql(*silver.MEASURES))
        .selectExpr(*silver.CITY_DAY_KEY, f"{gamma_sql} AS gamma")
        .selectExpr(
            *silver.CITY_DAY_KEY,
            f"{_MAGNUS_C} * gamma / ({_MAGNUS_B} - gamma) AS dew_point",
        )
        .groupBy(*silver.CITY_DAY_KEY)
        .agg(
            count("*").alias("readings"),
            avg("dew_point").alias("mean_dew_point"),
            F.max("dew_point").alias("max_dew_point"),
            # Compare to six decimal places so that saturated air at the threshold is counted.
            count_if(col("dew_point") >= muggy_celsius - 0.5e-6).alias(
                "muggy_readings"
            ),
        )
    )


def degree_days(readings: DataFrame, base_celsius: float = 18) -> DataFrame:
    """Sum heating and cooling degree days per city and month, relative to ``base_celsius``.

    Daily temperature is the midpoint of the min and max, so implausible readings are excluded.
    """
    daily_stats = gold.aggregate_by_city_day(
        readings.filter(silver.plausible_range_sql("temperature_celsius"))
    )
    temp_delta = (daily_stats.min_temp + daily_stats.max_temp) / 2 - base_celsius
    return daily_stats.groupBy(
        "city", trunc("weather_date", "month").alias("month_start")
    ).agg(
        count("*").alias("day_count"),
        F.sum(greatest(-temp_delta, lit(0))).alias("heating_degree_days"),
        F.sum(greatest(temp_delta, lit(0))).alias("cooling_degree_days"),
    )


def rolling_week_trend(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each city's daily mean temperature with its seven-day rolling average."""
    return materialize_with_sized_tasks(
        weekly_trend(silver.read(Feed(spark, data_dir), warehouse))
    )


def diurnal_profile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each city's average conditions by hour of day."""
    readings = silver.read(Feed(spark, data_dir), warehouse, together_by="city")
    return materialize_with_sized_tasks(hourly_profile(readings))


def heat_spells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find runs of three or more consecutive days that reach 32 degrees Celsius."""
    history = bronze.read(Feed(spark, data_dir), warehouse)
    hot_readings = silver.usable(history).filter(
        col("temperature_celsius") >= HOT_CELSIUS
    )
    return hot_spells(silver.hourly(prune_to_city_days(hot_readings, history)))


def dew_point_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each city's daily dew point statistics and count of muggy readings."""
    return materialize_with_sized_tasks(
        dew_points(silver.read(Feed(spark, data_dir), warehouse))
    )


def monthly_degree_days(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each city's monthly heating and cooling degree days, for energy demand analysis."""
    return materialize_with_sized_tasks(
        degree_days(silver.read(Feed(spark, data_dir), warehouse))
    )
