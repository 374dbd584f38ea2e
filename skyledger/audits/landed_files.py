"""Landing zone audits: file validation, missing partitions and schema drift."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    collect_set,
    expr,
)

from skyledger.functions.binding import once
from skyledger.functions.json_text import infer_field_types
from skyledger.functions.times import valid_time_sql
from skyledger.layers import bronze
from skyledger.sources import documents
from skyledger.sources.feed import Feed
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

_STATUS_SQL = """CASE WHEN defect IS NOT NULL THEN defect
                  WHEN size(times) = 0 THEN 'empty'
                  WHEN size(temperatures) <> size(times) OR size(humidities) <> size(times)
                       THEN 'ragged'
                  ELSE 'ok' END"""
_IS_UNREADABLE_SQL = "status IN ('malformed', 'mistyped')"


def audit_files(warehouse: Warehouse, files: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each file's status and expected row count, and quarantine unreadable files."""
    validated = materialize(
        bronze.validate_files(files, cities)
        .withColumn("status", expr(_STATUS_SQL))
        .selectExpr(
            "file_path",
            "city",
            "logical_date",
            "status",
            "bigint(if(status IN ('ragged', 'ok'), size(times), 0)) AS row_count",
            f"if({_IS_UNREADABLE_SQL}, content, NULL) AS content",
        )
    )
    unreadable = validated.filter(_IS_UNREADABLE_SQL).selectExpr(
        "file_path", "content", "status AS reason"
    )
    bronze.quarantine(warehouse).append_unseen(unreadable, f"audit-{uuid4().hex}")
    return validated.drop("content")


def find_missing_partitions(
    files: DataFrame, cities: DataFrame, runs: DataFrame
) -> DataFrame:
    """Find the combinations of configured city and run date that have no landed files.

    Each city's dates are collected into an array, bounded by the number of calendar days, and
    compared with the run dates. Only missing dates are exploded, which avoids a cross join.
    """
    landed_partitions = (
        bronze.with_path_columns(files)
        .select("city", "logical_date")
        .distinct()
        .join(cities, "city", "left_semi")
    )
    run_dates = runs.agg(collect_set("logical_date")).scalar()
    landed_dates = landed_partitions.agg(collect_set("logical_date")).scalar()
    dates_per_city = landed_partitions.groupBy("city").agg(
        collect_list("logical_date").alias("dates")
    )
    missing_dates = array_except(run_dates, expr("coalesce(dates, array())"))
    return (
        cities.join(dates_per_city, "city", "left")
        .select("city", "dates", missing_dates.alias("absent"))
        .selectExpr("city", "dates", "explode(absent) AS logical_date")
        .select(
            "city",
            "logical_date",
            expr(
                "array_max(filter(dates, day -> day < logical_date)) AS last_landed_date"
            ),
            (~array_contains(landed_dates, col("logical_date"))).alias(
                "whole_date_missing"
            ),
        )
    )


def find_envelope_mismatches(files: DataFrame, cities: DataFrame) -> DataFrame:
    """Find loadable documents whose envelope or reading dates do not match the file path."""
    parsed = bronze.get_loadable_documents(files, cities).select(
        "file_path",
        "city",
        expr("string(logical_date) AS folder_date"),
        expr(
            f"transform(filter(times, t -> {valid_time_sql('t')}), t -> left(t, 10)) AS dates"
        ),
        documents.parse_envelope("content", "city STRING, execution_date STRING").alias(
            "envelope"
        ),
    )
    findings_sql = """stack(4,
        'no_envelope', envelope IS NULL, string(NULL), string(NULL),
        'city', envelope IS NOT NULL AND NOT envelope.city <=> city, city, envelope.city,
        'execution_date', envelope IS NOT NULL AND NOT envelope.execution_date <=> folder_date,
            folder_date, envelope.execution_date,
        'data_date', size(dates) > 0 AND NOT array_contains(dates, folder_date),
            folder_date, array_min(dates)
    ) AS (finding, applies, expected, found)"""
    return (
        parsed.selectExpr("file_path", findings_sql).filter("applies").drop("applies")
    )


def count_field_usage(files: DataFrame) -> DataFrame:
    """Count documents by logical date, field and JSON type.

    Most documents share a few schemas, so aggregate by schema before exploding the fields.
    """
    schema_counts = (
        bronze.with_path_columns(files)
        .filter("logical_date IS NOT NULL")
        .select("logical_date", once(infer_field_types("content")).alias("shape"))
        .filter("shape IS NOT NULL")
        .groupBy("logical_date", "shape")
        .count()
    )
    # Append a null sentinel to every schema; its count is the total number of documents per date.
    return (
        schema_counts.selectExpr(
            "logical_date", "count", "explode(array_append(shape, NULL)) AS member"
        )
        .groupBy("logical_date", "member.field", "member.json_type")
        .agg(F.sum("count").alias("files"))
        .selectExpr("*", "files / max(files) OVER (PARTITION BY logical_date) AS share")
        .filter("field IS NOT NULL")
    )


def landing_file_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report whether each landed file can be loaded, with the reason if it cannot."""
    feed = Feed(spark, data_dir)
    return audit_files(
        warehouse or Warehouse.fresh(spark), feed.landing_files, feed.cities
    )


def landing_missing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the city partitions expected by load runs but missing from the landing zone."""
    feed = Feed(spark, data_dir)
    return find_missing_partitions(feed.landing_files, feed.cities, feed.load_runs)


def envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed documents that appear to be in the wrong partition."""
    feed = Feed(spark, data_dir)
    return find_envelope_mismatches(feed.landing_files, feed.cities)


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields and types per date to detect upstream schema drift."""
    return count_field_usage(Feed(spark, data_dir).landing_files)
