"""Bootstrap a warehouse from existing bronze data and list the resulting catalog entries."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from skyledger import schemas
from skyledger.layers import gold, silver
from skyledger.sources.bronze_table import WEATHER_DATE
from skyledger.sources.feed import HISTORY, Feed
from skyledger.sources.sizing import materialize_with_sized_tasks, sized_tasks
from skyledger.sources.warehouse import LAYERS, Databases, Warehouse

log = logging.getLogger(__name__)


def bootstrap(warehouse: Warehouse, history_path: str | None = None) -> None:
    """Create bronze if missing, and replace silver and gold.

    If bronze has never been loaded, it is seeded from the Parquet data at ``history_path``. Each
    file is sorted by date so that date filters can skip unrelated Parquet pages.
    """
    table = warehouse.bronze
    if history_path and (table.history or table.parts.names()):
        log.warning(
            "%s exists and keeps its rows; %s is not loaded", table.name, history_path
        )
    elif history_path:
        history = warehouse.spark.read.schema(schemas.BRONZE).parquet(history_path)
        with sized_tasks(history):
            table.append(_sort_by_date(history), "history")
    silver.publish_view(warehouse)
    gold.build(warehouse)


def _sort_by_date(df: DataFrame) -> DataFrame:
    with_date = df.withColumn("day", expr(WEATHER_DATE))
    return with_date.sortWithinPartitions("day", "city", "time").drop("day")


def list_layers(warehouse: Warehouse) -> DataFrame:
    """Return the catalog metadata and row count of each layer's table or view."""

    def describe_layer(layer: str) -> DataFrame:
        name = warehouse.relation(layer)
        metadata = warehouse.spark.catalog.getTable(name)
        df = warehouse.spark.table(name)
        return df.agg(
            lit(layer).alias("layer"),
            lit(metadata.database).alias("database_name"),
            lit(metadata.name).alias("relation_name"),
            lit("view" if metadata.tableType == "VIEW" else "table").alias("kind"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )

    return materialize_with_sized_tasks(
        reduce(DataFrame.unionByName, map(describe_layer, LAYERS))
    )


def warehouse_bootstrap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the three layers from the feed's history under their default names and list them.

    If those names are already in the catalog, that warehouse is reused and bronze is preserved.
    """
    databases = Databases(bronze=None, silver=" weather_staging ", gold="weather_marts")
    warehouse = warehouse or Warehouse.named(spark, databases)
    bootstrap(warehouse, Feed(spark, data_dir).path(HISTORY))
    return list_layers(warehouse)
