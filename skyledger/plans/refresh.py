"""Refresh silver and gold from existing bronze data, gated by data quality checks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline

from skyledger.layers import gold, silver
from skyledger.layers.city_days import CityDays
from skyledger.operators.checks import DataQualityError, Verdict
from skyledger.plans.steps import Run, Step
from skyledger.sources.feed import Feed
from skyledger.sources.tables import StagedWrite
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def build_refresh_steps(
    warehouse: Warehouse, cities: DataFrame, strict: bool = False
) -> list[Step]:
    """Return steps that build and check silver, then gold. Gold is unchanged if silver fails.

    The silver check stages the next gold version, which the following step publishes. Rows loaded
    between the two steps therefore wait for the next refresh instead of bypassing the checks.
    """
    staged_writes: dict[str, StagedWrite] = {}

    def build_silver(_: str) -> None:
        silver.build(warehouse, strict)

    def check_silver(attempt_id: str) -> Verdict:
        staged_writes[attempt_id], verdict = gold.draft_checking_silver(
            warehouse, cities
        )
        return verdict

    def build_gold(attempt_id: str) -> int:
        staged_write = staged_writes.pop(attempt_id, None)
        return (
            warehouse.gold.adopt(staged_write)
            if staged_write
            else gold.build(warehouse)
        )

    return [
        Step("build", "silver", build_silver),
        Step("check", "silver", check_silver),
        Step("build", "gold", build_gold),
        Step("check", "gold", lambda _: gold.check(gold.stored(warehouse))),
    ]


def build_refresh_run(
    warehouse: Warehouse, cities: DataFrame, strict: bool = False
) -> Run:
    """Build a standalone run from the refresh steps."""
    return Run(warehouse, "refresh", build_refresh_steps(warehouse, cities, strict))


def execute_and_get_states(run: Run) -> DataFrame:
    """Execute a run and return its step states. Data quality errors are logged, not raised."""
    try:
        run.execute()
    except DataQualityError as error:
        log.error("%s stopped: %s", run.name, error)
    return run.states()


def find_stale_days(silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Return city-days where gold and silver differ in record count or latest ingestion time."""
    gold_stats_df = gold_df.selectExpr(
        *silver.CITY_DAY_KEY,
        "record_count AS gold_records",
        "last_ingested_at AS gold_ingested_at"
    )
    silver_stats_df = silver_df.groupBy(*silver.CITY_DAY_KEY).agg(
        count("*").alias("silver_records"),
        F.max("ingested_at").alias("silver_ingested_at"),
    )
    return (
        gold_stats_df.unionByName(silver_stats_df, allowMissingColumns=True)
        .groupBy(*silver.CITY_DAY_KEY)
        .agg(
            expr("coalesce(sum(gold_records), 0) AS gold_records"),
            expr("max(gold_ingested_at) AS gold_ingested_at"),
            expr("coalesce(sum(silver_records), 0) AS silver_records"),
            expr("max(silver_ingested_at) AS silver_ingested_at"),
        )
        .filter(
            "gold_records <> silver_records OR NOT gold_ingested_at <=> silver_ingested_at"
        )
    )


def gated_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh silver and gold, gated by data quality checks, and return each step's status."""
    feed = Feed(spark, data_dir)
    run = build_refresh_run(warehouse or Warehouse.over_history(feed), feed.cities)
    return execute_and_get_states(run).select(
        "step_no", "step", "status", "row_count", "failed_checks"
    )


def gold_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the stored gold table, building it first if missing, and return the results."""
    feed = Feed(spark, data_dir)
    run = build_refresh_run(warehouse or Warehouse.over_history(feed), feed.cities)
    states_df = execute_and_get_states(run.only(layers=["gold"], actions=["check"]))
    return states_df.select(inline("checks")).drop("failing_rows")


def silver_only_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both layers, append arrivals, refresh only silver and return stale gold city-days."""
    feed = Feed(spark, data_dir)
    warehouse = Warehouse.over_history(feed)
    arrivals_df = feed.arrivals.drop("batch_date")
    gold.build(warehouse)
    warehouse.bronze.append(arrivals_df, "arrivals")
    build_refresh_run(warehouse, feed.cities).only(
        layers=["silver"], actions=["build"]
    ).execute()
    affected_days = CityDays.of(silver.usable(arrivals_df))
    silver_df = silver.hourly(affected_days.narrow(warehouse.bronze.read()))
    return find_stale_days(
        affected_days.inside(silver_df), affected_days.inside(warehouse.gold.read())
    )
