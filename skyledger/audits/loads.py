"""Ingestion audits: fetch retries, load metrics, lateness and landing-to-bronze reconciliation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, row_number

from skyledger.functions.times import SECONDS_PER_DAY, utc_date
from skyledger.layers import bronze, silver
from skyledger.operators.lookup import lookup
from skyledger.sources import documents
from skyledger.sources.feed import Feed
from skyledger.sources.forecast_service import ForecastService, response_defect
from skyledger.sources.scratch import materialize_with_metrics
from skyledger.sources.warehouse import Warehouse


def classify_retry_outcomes(
    responses: DataFrame, max_retries: int = ForecastService.retries
) -> DataFrame:
    """Classify each city and logical date by the attempt on which its fetch succeeded, if any.

    Only the first ``1 + max_retries`` attempts need ranking, so each task emits at most that many
    per key, regardless of how often a city was polled.
    """
    keys = ["city", "execution_date"]
    # Both aggregations reuse this exchange, so response bodies are scanned and parsed only once.
    attempts = responses.select(
        *keys, "fetched_at", "response_id", response_defect().isNull().alias("good")
    ).repartition("response_id")
    totals = attempts.groupBy(*keys).agg(
        expr("count(*) AS attempts"),
        expr("count_if(NOT good) AS failures"),
        expr("min(fetched_at) FILTER (WHERE good) AS first_success_at"),
    )
    attempt_num = row_number().over(
        Window.partitionBy(*keys).orderBy("fetched_at", "response_id")
    )
    first_successes = (
        attempts.withColumn("attempt", attempt_num)
        .filter(f"attempt <= {1 + max_retries}")
        .groupBy(*keys)
        .agg(expr("min(attempt) FILTER (WHERE good) AS first_good"))
    )
    outcome = """CASE WHEN first_success_at IS NULL THEN 'never'
                      WHEN first_good = 1 THEN 'first_try'
                      WHEN first_good > 1 THEN 'retried'
                      ELSE 'after_retries' END"""
    return (
        totals.join(first_successes, keys)
        .withColumn("outcome", expr(outcome))
        .drop("first_good")
    )


def compute_run_metrics(
    runs: DataFrame, files: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count processed, rejected and late files, inserted rows and cities without files per run."""
    parsed = documents.parse(
        bronze.filter_configured_files(bronze.filter_files_by_runs(files, runs), cities)
    )
    file_stats = parsed.selectExpr(
        "file_path",
        "city",
        "logical_date",
        "landed_at",
        "defect",
        "size(times) AS hours",
    )
    per_city = (
        lookup(file_stats, runs, ["logical_date"], spread_by="file_path")
        .withColumn("seen", expr("landed_at <= started_at"))
        .groupBy("run_id", "city")
        .agg(
            expr("count_if(seen AND defect IS NULL) AS files_processed"),
            expr("count_if(seen AND defect IS NOT NULL) AS files_rejected"),
            expr("count_if(NOT seen) AS files_late"),
            expr("sum(if(seen AND defect IS NULL, hours, 0)) AS rows_inserted"),
            expr("max(int(seen)) AS cities_seen"),
        )
    )
    metric_cols = per_city.columns[2:]
    per_run = per_city.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    city_count = cities.agg(count("*")).scalar()
    return (
        runs.select("run_id", "logical_date")
        .join(per_run, "run_id", "left")
        .fillna(0, metric_cols)
        .withColumn("cities_without_files", city_count - col("cities_seen"))
        .drop("cities_seen")
    )


def reconcile_row_counts(
    files: DataFrame, cities: DataFrame, bronze_df: DataFrame
) -> DataFrame:
    """Compare each loadable file's expected row count with its row count in bronze."""
    expected = bronze.get_loadable_documents(files, cities).selectExpr(
        "file_path", "bigint(size(times)) AS expected_rows"
    )
    loaded = (
        bronze.prune_to_file_dates(bronze_df, files)
        .groupBy(col("source_file").alias("file_path"), "ingested_at")
        .count()
        .groupBy("file_path")
        .agg(F.sum("count").alias("loaded_rows"), count("ingested_at").alias("loads"))
    )
    status = """CASE WHEN loaded_rows = expected_rows THEN 'complete'
                     WHEN loaded_rows = 0 THEN 'missing'
                     WHEN loaded_rows < expected_rows THEN 'partial'
                     ELSE 'repeated' END"""
    return (
        expected.join(loaded, "file_path", "left")
        .fillna(0)
        .withColumn("status", expr(status))
    )


def count_rows_per_file(bronze_df: DataFrame) -> DataFrame:
    """Return the bronze and silver row counts and the silver date range for each source file."""
    bronze_stats = bronze_df.groupBy("source_file").agg(
        count("*").alias("bronze_rows"), F.max("ingested_at").alias("last_ingested_at")
    )
    silver_stats = (
        silver.hourly(bronze_df)
        .groupBy("source_file")
        .agg(
            count("*").alias("silver_rows"),
            F.min("weather_date").alias("first_date"),
            F.max("weather_date").alias("last_date"),
        )
    )
    return (
        bronze_stats.filter("source_file IS NOT NULL")
        .join(silver_stats, "source_file", "left")
        .fillna(0)
    )


def compute_freshness(
    bronze_df: DataFrame, cities: DataFrame, max_lag_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute the lag between each configured city's latest usable load and the latest overall.

    The latest usable row always reaches silver, so this does not need to build silver.
    """
    latest_loads = (
        silver.usable(bronze_df)
        .groupBy("city")
        .agg(
            F.max("ingested_at").alias("last_ingested_at"),
            F.max("weather_date").alias("last_weather_date"),
        )
    )
    latest_loads, metrics = materialize_with_metrics(
        latest_loads, now="max(unix_micros(last_ingested_at))"
    )
    lag = f"({metrics['now'] or 0} - unix_micros(last_ingested_at)) DIV 1000000"
    status = f"""CASE WHEN last_weather_date IS NULL THEN 'never'
                      WHEN lag_seconds <= {max_lag_seconds} THEN 'fresh'
                      ELSE 'stale' END"""
    return (
        cities.select("city")
        .join(latest_loads, "city", "left")
        .withColumn("lag_seconds", expr(lag))
        .withColumn("status", expr(status))
    )


def summarize_late_arrivals(bronze_df: DataFrame) -> DataFrame:
    """Count the cities whose first usable row arrived before, on or after each weather date."""
    return (
        silver.usable(bronze_df.filter("city IS NOT NULL AND ingested_at IS NOT NULL"))
        .groupBy(*silver.CITY_DAY_KEY)
        .agg(datediff(utc_date("min(ingested_at)"), "weather_date").alias("lag_days"))
        .groupBy("weather_date")
        .agg(
            expr("count_if(lag_days < 0) AS early_cities"),
            expr("count_if(lag_days = 0) AS on_time_cities"),
            expr("count_if(lag_days > 0) AS late_cities"),
            expr("max(lag_days) AS max_lag_days"),
        )
    )


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of attempts and the outcome of each city's fetch."""
    return classify_retry_outcomes(Feed(spark, data_dir).responses)


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file and row counts for each load run."""
    feed = Feed(spark, data_dir)
    return compute_run_metrics(feed.load_runs, feed.landing_files, feed.cities)


def landing_bronze_reconcile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile landed files with bronze to detect missing, partial and duplicate loads."""
    feed = Feed(spark, data_dir)
    return reconcile_row_counts(
        feed.landing_files, feed.cities, bronze.read_with_archive(feed, warehouse)
    )


def file_lineage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report file-to-silver lineage, to assess the impact of bad files and find expirable ones."""
    return count_rows_per_file(
        bronze.read_with_archive(Feed(spark, data_dir), warehouse)
    )


def city_freshness(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report whether each configured city's data is fresh, stale or has never arrived."""
    feed = Feed(spark, data_dir)
    return compute_freshness(bronze.read_with_archive(feed, warehouse), feed.cities)


def load_lateness(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report early, on-time and late arrivals for each weather date."""
    return summarize_late_arrivals(
        bronze.read_with_archive(Feed(spark, data_dir), warehouse)
    )
