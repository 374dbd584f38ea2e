"""User-defined data quality checks, configured in a rules table and run against any layer."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from skyledger.layers import gold, silver
from skyledger.operators.checks import Check, evaluate_checks
from skyledger.schemas import BIGINT, TEXT, column, table
from skyledger.sources.feed import Feed
from skyledger.sources.formats import create_local_df
from skyledger.sources.tables import SnapshotTable
from skyledger.sources.warehouse import Warehouse

_FAILURES_SCHEMA = table(column("rule_id", BIGINT), column("failures", BIGINT))
_REPORT_SCHEMA = table(
    column("rule_id", BIGINT),
    column("layer", TEXT),
    column("column_name", TEXT),
    column("kind", TEXT),
    column("failures", BIGINT),
    column(
        "status", TEXT, "pass, warn, fail, or invalid for a rule that cannot be run"
    ),
)


def stored_report(warehouse: Warehouse) -> SnapshotTable:
    """Return the table that stores the results of the latest rule evaluation."""
    return warehouse.table(SnapshotTable, "gold", "rule_report", _REPORT_SCHEMA)


def run_rules(
    rules: DataFrame, layer_dfs: Mapping[str, DataFrame], accepted_values: DataFrame
) -> DataFrame:
    """Return one result per rule, scanning each layer once. Invalid rules do not block the rest.

    The rules are hand-written configuration, collected to the driver to build the expressions.
    """
    checks_by_layer: dict[str, dict[int, Check]] = defaultdict(dict)
    for rule in rules.collect():
        check = Check(rule.kind, rule.column_name, rule.min_value, rule.max_value)
        if rule.layer in layer_dfs and check.applies_to(layer_dfs[rule.layer].schema):
            checks_by_layer[rule.layer][rule.rule_id] = check

    failures = create_local_df(rules.sparkSession, [], _FAILURES_SCHEMA)
    for layer, checks in checks_by_layer.items():
        results = evaluate_checks(
            layer_dfs[layer], list(checks.values()), accepted_values
        )
        rule_id = lit(list(checks))[col("check_no")]
        failures = failures.union(results.select(rule_id, "failures"))

    status = (
        when(col("failures").isNull(), "invalid")
        .when(col("failures") == 0, "pass")
        .when(col("severity") == "warn", "warn")
        .otherwise("fail")
    )
    report = rules.join(failures, "rule_id", "left").withColumn("status", status)
    return report.select(*_REPORT_SCHEMA.names)


def declared_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the configured rules against all three layers, then store and return the report."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.over_history(feed)
    readings = silver.published(warehouse)
    report_table = stored_report(warehouse)
    layer_dfs = {
        "bronze": warehouse.bronze.read(),
        "silver": readings,
        "gold": gold.daily(readings),
    }
    report_table.replace(
        run_rules(feed.check_rules, layer_dfs, feed.cities.select("city"))
    )
    return report_table.read()
