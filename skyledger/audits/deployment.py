"""Schema validation, data quality checks and a data dictionary for the published warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from skyledger import schemas
from skyledger.layers import gold, silver
from skyledger.operators.checks import evaluate_checks
from skyledger.schemas import BIGINT, INT, TEXT, column
from skyledger.sources.feed import Feed
from skyledger.sources.sizing import materialize_with_sized_tasks, sized_tasks
from skyledger.sources.tables import SnapshotTable
from skyledger.sources.warehouse import LAYERS, Warehouse

CHECKS_BY_LAYER = {"bronze": (), "silver": silver.CHECKS, "gold": gold.CHECKS}

# With 2**15 registers, a 5% error is nine standard errors of the HLL estimate.
_SKETCH_LG_CONFIG_K = 15
_DATA_DICTIONARY_SCHEMA = schemas.table(
    column("layer", TEXT),
    column(
        "position", INT, "Counts a relation's columns from 1; 0 is the relation itself"
    ),
    column("relation_name", TEXT),
    column("row_count", BIGINT),
    column("description", TEXT),
    column("column_name", TEXT),
    column("data_type", TEXT),
    column("check_count", INT),
    column("null_rows", BIGINT),
    column("distinct_values", BIGINT, "An estimate"),
)


class NotDeployedError(RuntimeError):
    """The warehouse has no gold table to check."""


def validate_schemas(warehouse: Warehouse) -> None:
    """Raise unless silver and gold resolve against the catalog to their declared schemas.

    No data is read.
    """
    if not warehouse.gold.is_built():
        raise NotDeployedError(f"{warehouse.gold.name} has not been built")
    silver_sql = silver.hourly_sql(warehouse.bronze.dated_name, warehouse.measure_names)
    for silver_df in (warehouse.spark.sql(silver_sql), silver.published(warehouse)):
        schemas.conform_to_schema(silver_df, warehouse.silver.schema)
    for gold_df in (gold.build_from_silver_view(warehouse), warehouse.gold.read()):
        schemas.conform_to_schema(gold_df, warehouse.gold.schema)


def run_all_checks(warehouse: Warehouse, cities: DataFrame) -> DataFrame:
    """Run every check on the current silver and gold data, without rebuilding either layer."""
    validate_schemas(warehouse)
    layer_dfs = {"silver": silver.published(warehouse), "gold": warehouse.gold.read()}
    results = (
        evaluate_checks(df, CHECKS_BY_LAYER[layer], cities.select("city")).withColumn(
            "layer", lit(layer)
        )
        for layer, df in layer_dfs.items()
    )
    return materialize_with_sized_tasks(reduce(DataFrame.union, results)).select(
        "layer", "check_name", "column_name", "checked_rows", "failures", "passed"
    )


def stored_dictionary(warehouse: Warehouse) -> SnapshotTable:
    """Return the table that stores the latest data dictionary for bronze, silver and gold."""
    return warehouse.table(
        SnapshotTable, "gold", "data_dictionary", _DATA_DICTIONARY_SCHEMA
    )


def profile_layer(warehouse: Warehouse, layer: str) -> DataFrame:
    """Return catalog metadata and single-pass statistics for a layer's relation and its columns."""
    catalog = warehouse.spark.catalog
    name = warehouse.relation(layer)
    relation = catalog.getTable(name)

    def build_entry(**values: Column | str | int) -> Column:
        values |= {
            "layer": layer,
            "relation_name": relation.name,
            "row_count": count("*"),
        }
        fields = (
            lit(values.get(f.name)).cast(f.dataType).alias(f.name)
            for f in _DATA_DICTIONARY_SCHEMA
        )
        return struct(*fields)

    entries = [build_entry(position=0, description=relation.description)]
    for position, col_info in enumerate(catalog.listColumns(name), start=1):
        value = col(col_info.name)
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), _SKETCH_LG_CONFIG_K
        )
        entries.append(
            build_entry(
                position=position,
                description=col_info.description,
                column_name=col_info.name,
                data_type=col_info.dataType,
                check_count=sum(
                    check.column == col_info.name for check in CHECKS_BY_LAYER[layer]
                ),
                null_rows=count_if(value.isNull()),
                distinct_values=hll_sketch_estimate(sketch),
            )
        )
    profile = warehouse.spark.table(name).agg(array(*entries).alias("entries"))
    return profile.select(inline("entries"))


def full_check_suite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run all nine checks on the current warehouse, for example before a release.

    If no warehouse is given, build one from the historical data, then append the pending batches.
    """
    feed = Feed(spark, data_dir)
    if warehouse is None:
        warehouse = Warehouse.over_history(feed)
        gold.build(warehouse)
        warehouse.bronze.append(feed.arrivals.drop("batch_date"), "arrivals")
    return run_all_checks(warehouse, feed.cities)


def data_dictionary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store and return descriptions, check counts and statistics for all relations and columns."""
    warehouse = warehouse or Warehouse.over_history(Feed(spark, data_dir))
    silver.published(warehouse)
    gold.stored(warehouse)
    table = stored_dictionary(warehouse)
    entries = reduce(
        DataFrame.union, (profile_layer(warehouse, layer) for layer in LAYERS)
    )
    with sized_tasks(warehouse.bronze.read()):
        table.replace(entries)
    return table.read()
