"""The daily job: land the API responses, load them into bronze, then refresh silver and gold."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.layers import bronze, landing
from skyledger.plans.refresh import build_refresh_steps
from skyledger.plans.steps import Run, Step, get_pending_runs
from skyledger.sources.feed import Feed, distinct_dates
from skyledger.sources.forecast_service import ForecastService
from skyledger.sources.warehouse import Warehouse


def day_run(
    warehouse: Warehouse,
    source: ForecastService | DataFrame,
    cities: DataFrame,
    logical_date: date,
    strict: bool = False,
) -> Run:
    """Build the run that processes one logical date through landing, bronze, silver and gold.

    ``source`` is the forecast service to call, or a DataFrame of prefetched responses. Rerunning
    after a success reloads the date, which appends duplicates to bronze and changes only the load
    timestamps in silver and gold.
    """

    def land_responses(name: str) -> None:
        if isinstance(source, ForecastService):
            landing.land(
                warehouse, source.fetch(cities, logical_date), cities, name, source.url
            )
        else:
            responses = source.filter(col("execution_date") == logical_date)
            landing.land(warehouse, responses, cities, name)

    def load_bronze(name: str) -> int:
        files = landing.store(warehouse).read()
        return bronze.load_day(
            warehouse, files, cities, logical_date, name, strict
        ).rows_inserted

    steps = [
        Step("build", "landing", land_responses),
        Step("build", "bronze", load_bronze),
        *build_refresh_steps(warehouse, cities, strict),
    ]
    return Run(warehouse, f"daily-{logical_date}", steps)


def daily_run(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the pipeline for each logical date with responses, oldest first, and return gold.

    Dates completed by an earlier call are skipped.
    """
    feed, warehouse = Feed(spark, data_dir), warehouse or Warehouse.fresh(spark)
    responses, cities = feed.responses, feed.cities
    dates = distinct_dates(responses, "execution_date")
    for run in get_pending_runs(
        day_run(warehouse, responses, cities, day) for day in dates
    ):
        run.execute()
    return warehouse.gold.read()
