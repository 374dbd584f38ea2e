"""Approximate distinct counts of loaded files and city-hours, using compact mergeable sketches.

A theta sketch retains the smallest hashes of its values. It is exact at low cardinality, and its
estimate depends only on the set of values, not on their order or on duplicates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, theta_sketch_agg
from pyspark.sql.types import BinaryType

from skyledger.functions.times import utc_date
from skyledger.schemas import BIGINT, DATE, column, table
from skyledger.sources.feed import Feed
from skyledger.sources.tables import SnapshotTable
from skyledger.sources.warehouse import Warehouse

# 2**14 hashes per sketch give a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14

_SKETCH_SCHEMA = table(
    column("load_date", DATE, "UTC date of ingested_at"),
    column("row_count", BIGINT),
    column("files", BinaryType(), "Theta sketch of source_file"),
    column("city_hours", BinaryType(), "Theta sketch of (city, time)"),
)


def stored_sketches(warehouse: Warehouse) -> SnapshotTable:
    """Return the table that stores ``build_load_sketches`` output, up to 0.25 MB per load date."""
    return warehouse.table(SnapshotTable, "bronze", "load_sketches", _SKETCH_SCHEMA)


def build_load_sketches(bronze_df: DataFrame) -> DataFrame:
    """Aggregate bronze into one row of theta sketches per load date."""
    hashed = bronze_df.filter("ingested_at IS NOT NULL").select(
        utc_date("ingested_at").alias("load_date"),
        expr("if(source_file IS NULL, NULL, xxhash64(source_file))").alias("file"),
        expr("if(city IS NULL OR time IS NULL, NULL, xxhash64(city, time))").alias(
            "city_hour"
        ),
    )
    return hashed.groupBy("load_date").agg(
        count("*").alias("row_count"),
        theta_sketch_agg("file", _SKETCH_LG_CONFIG_K).alias("files"),
        theta_sketch_agg("city_hour", _SKETCH_LG_CONFIG_K).alias("city_hours"),
    )


def estimate_daily_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts. The window has one row per load date."""
    cumulative_sql = (
        f"theta_union_agg(city_hours, {_SKETCH_LG_CONFIG_K}) OVER (ORDER BY load_date)"
    )
    return sketches.selectExpr(
        "load_date",
        "row_count",
        "theta_sketch_estimate(files) AS files",
        "theta_sketch_estimate(city_hours) AS city_hours",
        f"theta_sketch_estimate({cumulative_sql}) AS city_hours_to_date",
    )


def estimate_range_coverage(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row of estimates for an inclusive load date range, without scanning bronze."""
    estimate_exprs = (
        f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_LG_CONFIG_K})) AS {name}"
        for name in ("files", "city_hours")
    )
    sketches_in_range = sketches.filter(col("load_date").between(start_date, end_date))
    return sketches_in_range.selectExpr(
        "coalesce(sum(row_count), 0) AS row_count", *estimate_exprs
    )


def approx_load_coverage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the sketches for each load date and return the daily coverage estimates."""
    warehouse = warehouse or Warehouse.over_history(Feed(spark, data_dir))
    sketch_table = stored_sketches(warehouse)
    sketch_table.replace(build_load_sketches(warehouse.bronze.read_with_archive()))
    return estimate_daily_coverage(sketch_table.read())
