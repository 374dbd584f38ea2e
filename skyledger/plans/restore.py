"""Convert silver back to landing-format documents, to restore files or feed another warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, sort_array, struct, to_json

from skyledger.functions.numbers import finite_sql
from skyledger.functions.paths import build_landing_path
from skyledger.functions.times import format_feed_time, to_instant
from skyledger.layers import gold, silver
from skyledger.operators.proximity import POSITION
from skyledger.sources.documents import ENVELOPE_KEY
from skyledger.sources.feed import Feed
from skyledger.sources.folders import Folder
from skyledger.sources.formats import OPTIONS, cluster_for_write, write_files
from skyledger.sources.sizing import sized_tasks
from skyledger.sources.warehouse import Warehouse

_DOCUMENT_SCHEMA = f"""
    latitude DOUBLE,
    longitude DOUBLE,
    hourly STRUCT<
        time ARRAY<STRING>, temperature_2m ARRAY<DOUBLE>, relative_humidity_2m ARRAY<DOUBLE>
    >,
    {ENVELOPE_KEY} STRUCT<city STRING, execution_date DATE>,
    weather_date DATE"""


def to_documents(silver_df: DataFrame) -> DataFrame:
    """Build one document per city, date and position, with at most one entry per minute.

    Non-finite coordinates become null because JSON cannot represent NaN or infinity.
    """
    coordinates = {
        name: expr(f"if({finite_sql(name)}, {name}, NULL)") for name in POSITION
    }
    entry = struct(format_feed_time("recorded_at").alias("time"), *silver.MEASURES)
    grouped = (
        silver_df.filter("city IS NOT NULL")
        .withColumns(coordinates)
        .groupBy(*gold.GRAIN)
    )
    return grouped.agg(sort_array(collect_list(entry)).alias("hours")).selectExpr(
        "latitude",
        "longitude",
        """struct(hours.time AS time,
                  hours.temperature_celsius AS temperature_2m,
                  hours.relative_humidity_pct AS relative_humidity_2m) AS hourly""",
        f"struct(city, weather_date AS execution_date) AS {ENVELOPE_KEY}",
        "weather_date",
    )


def write_documents(documents: DataFrame, target: Folder) -> None:
    """Write documents as gzipped JSON Lines, partitioned by date and sorted by city."""
    clustered_df = cluster_for_write(
        documents, "weather_date", sort_by=[f"{ENVELOPE_KEY}.city"]
    )
    with sized_tasks(documents), target.staged() as staging_dir:
        write_files(
            clustered_df, staging_dir, "json", "weather_date", compression="gzip"
        )


def read_documents(folder: Folder) -> DataFrame:
    """Read the documents in ``folder``. Filtering on ``weather_date`` prunes partitions."""
    return (
        folder.spark.read.schema(_DOCUMENT_SCHEMA)
        .option("mode", "FAILFAST")
        .json(folder.uri)
    )


def to_landing_files(documents: DataFrame) -> DataFrame:
    """Convert documents to loadable files, setting ``landed_at`` to the first reading's time."""
    document = struct("latitude", "longitude", "hourly", ENVELOPE_KEY)
    timestamped_df = documents.withColumn(
        "landed_at", to_instant("CAST(hourly.time[0] AS TIMESTAMP_NTZ)")
    )
    return timestamped_df.select(
        build_landing_path(f"{ENVELOPE_KEY}.city", "weather_date", "landed_at").alias(
            "file_path"
        ),
        to_json(document, OPTIONS["json"]).alias("content"),
        "landed_at",
    )


def silver_to_documents(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write silver as landing-format documents, then read them back and return them."""
    warehouse = warehouse or Warehouse.over_history(Feed(spark, data_dir))
    folder = warehouse.artifacts("documents").next_version("silver")
    write_documents(to_documents(silver.published(warehouse)), folder)
    return read_documents(folder).selectExpr(
        f"{ENVELOPE_KEY}.city",
        "weather_date",
        "latitude",
        "longitude",
        "hourly.time AS times",
        "hourly.temperature_2m AS temperatures",
        "hourly.relative_humidity_2m AS humidities",
    )
