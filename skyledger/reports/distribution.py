"""Approximate quantiles and deterministic sampling of silver readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
    year,
)

from skyledger.layers import bronze, silver
from skyledger.sources.feed import Feed
from skyledger.sources.sizing import materialize_with_sized_tasks
from skyledger.sources.warehouse import Warehouse

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each measure's 5th, 50th and 95th percentiles per date and overall (null date).

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    measure_cols = dict(zip(("temperature", "humidity"), silver.MEASURES))
    percentile_exprs = (
        percentile_approx(column, list(_QUANTILES.values()), accuracy).alias(measure)
        for measure, column in measure_cols.items()
    )
    return (
        readings.rollup("weather_date")
        .agg(count("*").alias("readings"), *percentile_exprs)
        .unpivot(["weather_date", "readings"], list(measure_cols), "measure", "at")
        .select(
            "measure",
            "weather_date",
            "readings",
            *(col("at")[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def sample_per_city(
    bronze_df: DataFrame, sample_size: int = 24, seed: int = 1
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` silver rows per city and add the city's row count.

    Rows are ranked by a hash of their key, so the sample is independent of order and partitioning.
    Each task shuffles at most ``sample_size`` rows per city, and the count needs no silver values.
    Rows are partitioned by city and year, because a partition with only a day or two per city
    would have nothing to prune before the shuffle.
    """
    rows_with_city = bronze_df.filter("city IS NOT NULL")
    key_hash = xxhash64(lit(seed), "city", "recorded_at")
    sample_rank = row_number().over(
        Window.partitionBy("city").orderBy(key_hash, "recorded_at")
    )
    reading_count = F.sum(bit_count("hours")).alias("city_readings")
    return (
        silver.hourly(
            rows_with_city, together_by=xxhash64("city", year("weather_date"))
        )
        .withColumn("draw", sample_rank)
        .filter(f"draw <= {sample_size}")
        .join(
            silver.compute_hour_bitmasks(rows_with_city)
            .groupBy("city")
            .agg(reading_count),
            "city",
        )
        .select("city", "recorded_at", *silver.MEASURES, "source_file", "city_readings")
    )


def approx_reading_quantiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate quantiles of each measure, for colour scales and alert thresholds."""
    return materialize_with_sized_tasks(
        quantiles(silver.read(Feed(spark, data_dir), warehouse))
    )


def audit_sample(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sample up to 24 readings per city for manual verification against their source files."""
    return materialize_with_sized_tasks(
        sample_per_city(bronze.read(Feed(spark, data_dir), warehouse))
    )
