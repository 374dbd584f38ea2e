"""Add an hourly measure to a populated warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.layers import bronze, gold, silver
from skyledger.schemas import Measure
from skyledger.sources.feed import Feed
from skyledger.sources.warehouse import Warehouse

CLOUD_COVER = Measure("cloud_cover", label="cloud", unit="pct")


def roll_out(
    warehouse: Warehouse, measure: Measure, files: DataFrame, cities: DataFrame
) -> None:
    """Evolve each layer's schema, reload ``files`` with the new measure, and rebuild gold.

    Existing rows are not rewritten and have null for the measure; later loads populate it. The
    files use ``landed_at`` as their ingestion timestamp, so they do not supersede newer readings.
    """
    warehouse.add_measure(measure)
    silver.publish_view(warehouse)
    if not warehouse.bronze.has(load_name := f"rollout-{measure.name}"):
        bronze.load(warehouse, files, cities, load_name, clock=col("landed_at"))
    gold.build(warehouse)


def new_measure_rollout(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    measure: Measure = CLOUD_COVER,
) -> DataFrame:
    """Add a measure (cloud cover by default) to all layers and return gold with the new schema."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.over_history(feed)
    roll_out(warehouse, measure, feed.landing_files, feed.cities)
    return warehouse.gold.read()
