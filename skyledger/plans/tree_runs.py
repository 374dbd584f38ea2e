"""Daily job that ingests documents written to a landing directory tree by an external process."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from skyledger import schemas
from skyledger.layers import bronze
from skyledger.plans.refresh import build_refresh_steps
from skyledger.plans.steps import Run, Step, get_pending_runs
from skyledger.schemas import BIGINT, DATE, TEXT, column
from skyledger.sources.landing_tree import LandingTree
from skyledger.sources.tables import AppendTable, PartitionedTable
from skyledger.sources.warehouse import Warehouse

_LOAD_COUNTS_SCHEMA = schemas.table(
    column("city", TEXT),
    column("files_loaded", BIGINT, "Well-typed files, also those without hours"),
    column("files_rejected", BIGINT),
    column("rows_inserted", BIGINT),
    column("last_file", TEXT, "Greatest path among the inserted rows"),
)
_OUTCOME_SCHEMA = schemas.table(
    column("logical_date", DATE),
    *_LOAD_COUNTS_SCHEMA,
    column("gold_records", BIGINT, "The city's readings in gold after the run"),
)


def load_tallies(warehouse: Warehouse) -> AppendTable:
    """Return the table of file and row counts per landing tree load and configured city."""
    return warehouse.table(
        AppendTable, "bronze", "tree_load_tallies", _LOAD_COUNTS_SCHEMA
    )


def city_outcomes(warehouse: Warehouse) -> PartitionedTable:
    """Return the table of load and gold counts per configured city for each date's latest run."""
    table_name = "tree_run_outcomes"
    return warehouse.table(
        PartitionedTable,
        "bronze",
        table_name,
        _OUTCOME_SCHEMA,
        partition_by="logical_date",
    )


def tree_day_run(
    warehouse: Warehouse,
    tree: LandingTree,
    cities: DataFrame,
    logical_date: date,
    strict: bool = False,
) -> Run:
    """Build a run that loads one date's folders, refreshes silver and gold, and reports by city."""

    def load_bronze(attempt_id: str) -> int:
        def save_load_counts(counts_df: DataFrame) -> None:
            load_tallies(warehouse).append(counts_df, attempt_id)

        files = tree.files_of(cities, [logical_date])
        report = bronze.load_day(
            warehouse, files, cities, logical_date, attempt_id, strict, save_load_counts
        )
        return report.rows_inserted

    def build_report(attempt_id: str) -> None:
        gold_counts_df = (
            warehouse.gold.read()
            .groupBy("city")
            .agg(F.sum("record_count").alias("records"))
        )
        outcomes_df = (
            load_tallies(warehouse)
            .read_part(attempt_id)
            .join(gold_counts_df, "city", "left")
        )
        report_columns = {
            "logical_date": lit(logical_date),
            "gold_records": zeroifnull("records"),
        }
        city_outcomes(warehouse).replace(
            outcomes_df.withColumns(report_columns).drop("records"), attempt_id
        )

    steps = [
        Step("build", "bronze", load_bronze),
        *build_refresh_steps(warehouse, cities, strict),
        Step("build", "report", build_report),
    ]
    return Run(warehouse, f"tree-{logical_date}", steps)


def run_tree_dates(
    warehouse: Warehouse, tree: LandingTree, cities: DataFrame, dates: Iterable[date]
) -> DataFrame:
    """Process dates oldest first, from the first unfinished run, and return ``city_outcomes``."""
    for run in get_pending_runs(
        tree_day_run(warehouse, tree, cities, day) for day in sorted(set(dates))
    ):
        run.execute()
    return city_outcomes(warehouse).read()
