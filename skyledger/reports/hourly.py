"""Hourly time series reports: gap interpolation, UTC conversion and a union of all feeds."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, explode, lead, lit, sequence, struct, when

from skyledger.functions.json_text import parse_fields
from skyledger.functions.times import SECONDS_PER_HOUR, seconds_between, to_instant
from skyledger.layers import bronze, silver
from skyledger.operators.latest import greatest_row, keep_latest
from skyledger.sources import documents
from skyledger.sources.feed import Feed
from skyledger.sources.sizing import materialize_with_sized_tasks
from skyledger.sources.warehouse import Warehouse

_MAX_UTC_OFFSET_SECONDS = 18 * SECONDS_PER_HOUR


def interpolate_gaps(readings: DataFrame, max_missing_hours: int = 6) -> DataFrame:
    """Return on-the-hour readings, linearly interpolating gaps of up to ``max_missing_hours``."""
    next_reading = lead(struct("recorded_at", *silver.MEASURES)).over(
        Window.partitionBy("city").orderBy("recorded_at")
    )
    hours_to_next = (
        seconds_between("recorded_at", "next.recorded_at") / SECONDS_PER_HOUR
    )
    span, step = col("span"), col("step")

    def interpolate(name: str) -> Column:
        start, end = col(name), col("next")[name]
        return (
            when(step == 0, start)
            .otherwise(start + (end - start) * step / span)
            .alias(name)
        )

    hours_to_fill = when(span <= max_missing_hours + 1, span - 1).otherwise(0)
    return (
        silver.filter_on_the_hour(readings)
        .withColumn("next", next_reading)
        .withColumn("span", hours_to_next.cast("int"))
        .withColumn("step", explode(sequence(lit(0), hours_to_fill)))
        .select(
            "city",
            *map(interpolate, ("recorded_at", *silver.MEASURES)),
            (step > 0).alias("filled"),
        )
    )


def _clean_readings(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Apply silver's filters and column names to rows with a subset of the bronze columns."""
    return df.filter(
        f"{silver.IS_COMPLETE_SQL} AND {silver.HAS_VALID_TIME_SQL}"
    ).selectExpr(
        "city",
        "CAST(time AS TIMESTAMP_NTZ) AS recorded_at",
        *(
            f"{bronze_name} AS {name}"
            for name, bronze_name in silver.BRONZE_COLUMN_NAMES.items()
        ),
        *extra_exprs,
    )


def get_landed_readings_utc(files: DataFrame, cities: DataFrame) -> DataFrame:
    """Convert the latest landed reading per city and time to UTC using its document's offset."""
    offset_sql = f"""if(schema_of_variant(stated) = 'BIGINT'
                    AND abs(try_cast(stated AS DOUBLE)) <= {_MAX_UTC_OFFSET_SECONDS},
                    try_cast(stated AS INT), NULL) AS utc_offset_seconds"""
    raw_offset = parse_fields("content", "utc_offset_seconds VARIANT")[
        "utc_offset_seconds"
    ]
    parsed = bronze.get_loadable_documents(files, cities).withColumn(
        "stated", raw_offset
    )
    hourly_rows = documents.explode_hourly_rows(parsed, "city", "file_path", offset_sql)
    readings = _clean_readings(hourly_rows, "file_path", "utc_offset_seconds")
    return keep_latest(
        readings, ["city", "recorded_at"], ["file_path", *silver.MEASURES]
    ).select(
        "city",
        "recorded_at",
        "utc_offset_seconds",
        to_instant("recorded_at", "utc_offset_seconds").alias("recorded_utc"),
        *silver.MEASURES,
    )


def get_latest_readings(
    history: DataFrame,
    arrivals: DataFrame,
    files: DataFrame,
    responses: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """Return the most recently seen reading per configured city and time across all feeds."""
    landed_docs = documents.parse_valid_documents(
        bronze.with_path_columns(files).filter("city IS NOT NULL")
    )
    response_docs = documents.parse_valid_documents(
        responses.filter("status_code BETWEEN 200 AND 299"), "body"
    )
    feeds = {
        "history": history.withColumnRenamed("ingested_at", "seen_at"),
        "arrivals": arrivals.withColumnRenamed("ingested_at", "seen_at"),
        "landing": documents.explode_hourly_rows(
            landed_docs, "city", "landed_at AS seen_at"
        ),
        "responses": documents.explode_hourly_rows(
            response_docs, "city", "fetched_at AS seen_at"
        ),
    }
    candidates = (
        _clean_readings(df, f"'{feed}' AS feed", "seen_at")
        for feed, df in feeds.items()
    )
    return (
        reduce(DataFrame.union, candidates)
        .groupBy("city", "recorded_at")
        .agg(
            greatest_row(["seen_at", "feed", *silver.MEASURES]).alias("latest"),
            count("*").alias("candidates"),
        )
        .join(cities, "city", "left_semi")
        .select(
            "city",
            "recorded_at",
            *(f"latest.{name}" for name in (*silver.MEASURES, "feed", "seen_at")),
            "candidates",
        )
    )


def gap_filled_hours(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return a regular hourly series for charts, interpolating gaps of up to six hours."""
    readings = silver.read(Feed(spark, data_dir), warehouse, together_by="city")
    return materialize_with_sized_tasks(interpolate_gaps(readings))


def readings_in_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert landed readings to UTC so that cities in different time zones can be compared."""
    feed = Feed(spark, data_dir)
    return get_landed_readings_utc(feed.landing_files, feed.cities)


def union_feeds(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the latest readings across history, batches, landed files and API responses."""
    feed = Feed(spark, data_dir)
    return get_latest_readings(
        bronze.read(feed, warehouse),
        feed.arrivals,
        feed.landing_files,
        feed.responses,
        feed.cities,
    )
