"""Time series audits per city: gaps, spikes, flatlines and coordinate changes.

Windows partition silver by city, so partition size is bounded by the date range, not by reloads.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    inline,
    lag,
    lead,
    lit,
    when,
)

from skyledger.functions.geo import distance_km
from skyledger.functions.numbers import finite_sql
from skyledger.functions.times import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    decode_hour_bitmask,
    hour_bitmask,
    seconds_between,
)
from skyledger.layers import bronze, silver
from skyledger.operators.spans import merge_spans
from skyledger.sources.feed import Feed
from skyledger.sources.scratch import materialize_with_metrics
from skyledger.sources.sizing import materialize_with_sized_tasks
from skyledger.sources.warehouse import Warehouse

_ONE_HOUR_SQL = "INTERVAL 1 HOUR"

# Far below any reading's precision, but above the floating-point error that makes 16.1 - 8.1 > 8.
_FLOAT_TOLERANCE = 1e-10


def find_hourly_gaps(readings: DataFrame) -> DataFrame:
    """Find ranges of missing hours between each city's first and last reading.

    ``readings`` may contain duplicates. Each day is aggregated into a bitmask, so only contiguous
    ranges of present hours, usually one per day, need to be sorted.
    """
    daily_masks = (
        readings.filter("city IS NOT NULL")
        .groupBy(*silver.CITY_DAY_KEY)
        .agg(hour_bitmask("recorded_at").alias("hours"))
    )
    span_bounds = arrays_zip(
        decode_hour_bitmask("hours & ~shiftleft(hours, 1)").alias("first_hour"),
        decode_hour_bitmask("hours & ~shiftright(hours, 1)").alias("last_hour"),
    )
    midnight = "CAST(weather_date AS TIMESTAMP_NTZ)"
    spans = daily_masks.select(*silver.CITY_DAY_KEY, inline(span_bounds)).selectExpr(
        "city",
        f"{midnight} + (last_hour + 1) * {_ONE_HOUR_SQL} AS hour_after",
        f"{midnight} + (first_hour - 1) * {_ONE_HOUR_SQL} AS gap_end",
    )
    gap_start = lag("hour_after").over(Window.partitionBy("city").orderBy("gap_end"))
    missing_hours = seconds_between("gap_start", "gap_end") / SECONDS_PER_HOUR + 1
    return (
        spans.select("city", gap_start.alias("gap_start"), "gap_end")
        .filter("gap_start <= gap_end")
        .withColumn("missing_hours", missing_hours.cast("bigint"))
    )


def find_incomplete_periods(
    bronze_df: DataFrame,
    cities: DataFrame,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Find ranges of consecutive dates with some or all hours missing, per configured city.

    Every date from ``first`` to ``last`` is expected. The bounds default to the earliest and latest
    weather dates across configured cities, regardless of load time, so cities that started late,
    stopped reporting or never reported are included. Ranges are derived from the gaps between
    complete days, without generating a row for each missing date.
    """
    hour_counts, metrics = materialize_with_metrics(
        silver.usable(bronze_df)
        .groupBy(*silver.CITY_DAY_KEY)
        .agg(bit_count(hour_bitmask("recorded_at")).alias("hours"))
        .join(cities, "city", "left_semi"),
        dates="collect_set(weather_date)",
    )
    start = first or min(metrics["dates"], default=None)
    end = last or max(metrics["dates"], default=None)
    days_in_range = hour_counts.filter(col("weather_date").between(start, end))
    # A complete sentinel day just after the end date closes each city's last range.
    sentinel_days = cities.select("city", date_add(lit(end), 1), lit(HOURS_PER_DAY))

    city_window = Window.partitionBy("city").orderBy("weather_date")
    period_start = date_add(lag("weather_date").over(city_window), 1)
    hours_present = col("odd_hours") - lag("odd_hours", default=0).over(city_window)
    day_count = datediff("weather_date", "first_date").cast("bigint")
    return (
        days_in_range.union(sentinel_days)
        .withColumn("odd_hours", F.sum(col("hours") % HOURS_PER_DAY).over(city_window))
        .filter(col("hours") == HOURS_PER_DAY)
        .withColumn("first_date", coalesce(period_start, lit(start)))
        .select(
            "city",
            "first_date",
            date_sub("weather_date", 1).alias("last_date"),
            day_count.alias("day_count"),
            (day_count * HOURS_PER_DAY - hours_present).alias("missing_hours"),
        )
        .filter("day_count > 0")
    )


def find_spikes_and_flatlines(
    readings: DataFrame, spike_threshold: float = 8, min_flatline_hours: int = 6
) -> DataFrame:
    """Find one-hour spikes exceeding ``spike_threshold`` degrees and flatlines of both measures."""
    series = silver.filter_on_the_hour(readings).select(
        "city",
        col("recorded_at").alias("first_at"),
        col("recorded_at").alias("last_at"),
        *silver.MEASURES,
        *(
            _diff_at_offset(-1, name).alias(f"{name}_before")
            for name in silver.MEASURES
        ),
        *(_diff_at_offset(+1, name).alias(f"{name}_after") for name in silver.MEASURES),
    )
    prev_diff = series.temperature_celsius_before
    next_diff = series.temperature_celsius_after
    limit = spike_threshold + _FLOAT_TOLERANCE
    is_spike = (prev_diff > limit) & (next_diff > limit) | (prev_diff < -limit) & (
        next_diff < -limit
    )
    equals_prev = (prev_diff == 0) & (series.relative_humidity_pct_before == 0)
    equals_next = (next_diff == 0) & (series.relative_humidity_pct_after == 0)
    kind = when(is_spike, "spike").when(equals_prev | equals_next, "flatline")

    spans = merge_spans(
        series.withColumn("kind", kind).filter("kind IS NOT NULL"),
        ["city", "kind"],
        count("*").alias("readings"),
        same=silver.MEASURES,
        max_step=_ONE_HOUR_SQL,
    )
    return spans.filter(f"kind = 'spike' OR readings >= {min_flatline_hours}").select(
        "city", "kind", "first_at", "last_at", "readings", "temperature_celsius"
    )


def _diff_at_offset(offset_hours: int, measure: str) -> Column:
    """Return an hourly measure minus its value ``offset_hours`` later, or null across a gap."""
    city_window = Window.partitionBy("city").orderBy("recorded_at")
    expected_at = expr(f"recorded_at + INTERVAL {offset_hours} HOURS")
    is_contiguous = lead("recorded_at", offset_hours).over(city_window) == expected_at
    return when(
        is_contiguous, col(measure) - lead(measure, offset_hours).over(city_window)
    )


def build_position_history(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each city's spans of constant position, with the distance from the configured one.

    Spans are first merged per city-day, reusing silver's partitioning, to reduce the shuffle.
    """
    coord_cols = ("latitude", "longitude")
    spans = readings.filter(
        f"city IS NOT NULL AND {finite_sql(*coord_cols)}"
    ).selectExpr(
        *silver.CITY_DAY_KEY,
        *coord_cols,
        "recorded_at AS first_at",
        "recorded_at AS last_at",
        "1 AS readings",
    )
    for keys in (silver.CITY_DAY_KEY, ["city"]):
        spans = merge_spans(
            spans, keys, F.sum("readings").alias("readings"), same=coord_cols
        )
    configured_coords = cities.selectExpr(
        "city", "latitude AS home_latitude", "longitude AS home_longitude"
    )
    offset_km = distance_km(*coord_cols, "home_latitude", "home_longitude")
    return spans.join(configured_coords, "city", "left").select(
        "city",
        "first_at",
        "last_at",
        *coord_cols,
        "readings",
        offset_km.alias("offset_km"),
    )


def hourly_gaps(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the hours missing from silver, for planning backfills."""
    return find_hourly_gaps(
        silver.usable(bronze.read(Feed(spark, data_dir), warehouse))
    )


def refetch_plan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """List the date ranges to refetch from the service to backfill all incomplete days."""
    feed = Feed(spark, data_dir)
    return find_incomplete_periods(
        bronze.read(feed, warehouse), feed.cities, first, last
    )


def spikes_and_flatlines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flag spikes and flatlines that pass the quality checks but distort daily aggregates."""
    readings = silver.read(Feed(spark, data_dir), warehouse, together_by="city")
    return materialize_with_sized_tasks(find_spikes_and_flatlines(readings))


def coordinate_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the history of each city's reported coordinates. Changes in these split gold rows."""
    feed = Feed(spark, data_dir)
    return build_position_history(silver.read(feed, warehouse), feed.cities)
