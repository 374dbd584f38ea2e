"""Run the weather warehouse from a shell or a scheduler.

The exit status is 0 on success and 3 when the data failed a check or a strict step.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger import catalog
from skyledger.audits import deployment
from skyledger.functions.times import dates_between
from skyledger.jobs import FAILURE_CONDITIONS, GROUPS, JOBS
from skyledger.layers import landing
from skyledger.operators.checks import BadDataError
from skyledger.plans import daily, refresh, reloads, tree_runs
from skyledger.plans.steps import ACTIONS, Run, get_pending_runs
from skyledger.session import build_session, local_settings
from skyledger.sources.feed import Feed, default_cities
from skyledger.sources.folders import Folder
from skyledger.sources.forecast_service import ForecastService
from skyledger.sources.formats import OPTIONS, write_files
from skyledger.sources.landing_tree import LandingTree
from skyledger.sources.scratch import cached
from skyledger.sources.warehouse import LAYERS, Databases, Warehouse

log = logging.getLogger(__name__)

EXIT_BAD_DATA = 3

_STEP_COLUMNS = ("step_no", "step", "status", "row_count", "failed_checks")


class UsageError(ValueError):
    """Raised when the options are invalid for the command."""


class Commands:
    """CLI handlers, one method per command. The Spark session is created lazily."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    @cached_property
    def spark(self) -> SparkSession:
        cores = self.options.local_cores
        memory = self.options.local_memory
        return build_session(local_settings(cores, memory) if cores else None)

    @cached_property
    def feed(self) -> Feed:
        if not self.options.data:
            raise UsageError("this command needs --data")
        return Feed(self.spark, self.options.data)

    @cached_property
    def warehouse(self) -> Warehouse:
        if not self.options.warehouse:
            raise UsageError("this command needs --warehouse")
        db_names = {
            layer: getattr(self.options, f"{layer}_database") for layer in LAYERS
        }
        return Warehouse(self.spark, self.options.warehouse, Databases(**db_names))

    @property
    def cities(self) -> DataFrame:
        return self.feed.cities if self.options.data else default_cities(self.spark)

    @property
    def tree(self) -> LandingTree:
        return LandingTree(
            Folder.at(self.spark, self.options.tree), self.options.escaped_names
        )

    def daily(self) -> None:
        """Run the pipeline for a logical date or date range, from API responses or a --tree."""
        options = self.options
        if options.tree:
            build_run, source = tree_runs.tree_day_run, self.tree
        else:
            source = (
                ForecastService(options.fetch) if options.fetch else self.feed.responses
            )
            build_run = daily.day_run
        full_runs = (
            build_run(self.warehouse, source, self.cities, day, options.strict)
            for day in dates_between(options.date, options.last or options.date)
        )
        runs = [run.only(options.layers, options.actions) for run in full_runs]
        for run in (
            get_pending_runs(runs) if options.last and not options.from_start else runs
        ):
            self._execute(run)

    def refresh(self) -> None:
        """Build and validate silver and gold from the existing bronze data."""
        run = refresh.build_refresh_run(
            self.warehouse, self.cities, self.options.strict
        )
        self._execute(run.only(self.options.layers, self.options.actions))

    def backfill(self) -> None:
        """Load a range of logical dates from --tree, falling back to --data, then landing."""
        options = self.options
        if options.tree:
            files = self.tree
        elif options.data:
            files = self.feed.landing_files
        else:
            files = landing.store(self.warehouse).read()
        run = reloads.build_backfill_run(
            self.warehouse,
            files,
            self.cities,
            options.first,
            options.last,
            options.strict,
        )
        self._execute(run.only(options.layers, options.actions))

    def check(self) -> None:
        """Run all nine data quality checks on silver and gold without rebuilding them."""
        self._deliver_verdict(
            deployment.run_all_checks(self.warehouse, self.cities), "NOT passed"
        )

    def job(self) -> None:
        """Run a job by name and show or write its result."""
        job, kwargs = JOBS[self.options.name], {}
        parameters = inspect.signature(job).parameters
        if "root" in parameters:
            kwargs["root"] = self.options.warehouse
        elif self.options.warehouse:
            if "warehouse" not in parameters:
                raise UsageError(
                    f"{job.__name__} reads only --data and takes no --warehouse"
                )
            kwargs["warehouse"] = self.warehouse
        if self.options.date:
            date_params = [
                name for name, param in parameters.items() if param.annotation is date
            ]
            if not date_params:
                raise UsageError(f"{job.__name__} takes no --date")
            kwargs[date_params[0]] = self.options.date
        for name in ("first", "last"):
            if day := getattr(self.options, name):
                if name not in parameters:
                    raise UsageError(f"{job.__name__} takes no --{name}")
                kwargs[name] = day
        result_df = job(self.spark, self.feed.data_dir, **kwargs)
        if job in FAILURE_CONDITIONS:
            self._deliver_verdict(result_df, FAILURE_CONDITIONS[job])
        else:
            self._deliver(result_df)

    def jobs(self) -> None:
        """List the jobs that can be run by name."""
        for group, jobs in GROUPS.items():
            print(group)
            for job in jobs:
                print(f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}")

    def sql(self) -> None:
        """Run Spark SQL against the warehouse's tables."""
        catalog.register_all(self.warehouse)
        self._deliver(self.spark.sql(self.options.query))

    def superseded(self) -> None:
        """List the folders whose files are no longer read and may be removed."""
        for folder in catalog.list_superseded_folders(self.warehouse):
            print(folder.uri)

    def _execute(self, run: Run) -> None:
        try:
            run.execute(resume=not self.options.from_start)
        finally:
            run.states().select(*_STEP_COLUMNS).orderBy("step_no").show()

    def _deliver_verdict(self, df: DataFrame, failure_condition: str) -> None:
        with cached(df):
            self._deliver(df)
            if failure_count := df.filter(failure_condition).count():
                raise BadDataError(
                    f"{failure_count} of the reported checks or steps failed"
                )

    def _deliver(self, df: DataFrame) -> None:
        if self.options.output:
            write_files(
                df, Folder.at(self.spark, self.options.output), self.options.format
            )
        else:
            df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("skyledger", description=__doc__)
    parser.add_argument("--data", help="folder of the input tables")
    parser.add_argument("--warehouse", help="root folder of the warehouse")
    for layer in LAYERS:
        parser.add_argument(
            f"--{layer}-database", default=Databases().of(layer), metavar="NAME"
        )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument("--local-memory", default="4g")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = getattr(Commands, name).__doc__
        return subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )

    step_args = argparse.ArgumentParser(add_help=False)
    step_args.add_argument("--layers", nargs="+", choices=("landing", *LAYERS))
    step_args.add_argument("--actions", nargs="+", choices=ACTIONS)
    step_args.add_argument(
        "--strict", action="store_true", help="fail instead of setting rows aside"
    )
    step_args.add_argument(
        "--from-start", action="store_true", help="do not resume a stopped run"
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new folder for the whole result; else a few rows show"
    )
    output_args.add_argument("--format", choices=OPTIONS, default="parquet")

    tree_args = argparse.ArgumentParser(add_help=False)
    tree_args.add_argument(
        "--tree", help="root of a folder tree with one JSON document per file"
    )
    tree_args.add_argument(
        "--escaped-names", action="store_true", help="they are percent-encoded"
    )

    daily_cmd = add_command("daily", step_args, tree_args)
    daily_cmd.add_argument(
        "--date", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    daily_cmd.add_argument(
        "--last", type=date.fromisoformat, help="go on to here; skips finished dates"
    )
    daily_cmd.add_argument(
        "--fetch", metavar="URL", help="ask this service instead of reading --data"
    )

    add_command("refresh", step_args)

    backfill_cmd = add_command("backfill", step_args, tree_args)
    backfill_cmd.add_argument("--first", type=date.fromisoformat, default=date.min)
    backfill_cmd.add_argument("--last", type=date.fromisoformat, default=date.max)

    add_command("check", output_args)

    job_cmd = add_command("job", output_args)
    job_cmd.add_argument("name", choices=JOBS, metavar="NAME")
    job_cmd.add_argument(
        "--date", type=date.fromisoformat, help="for a job that takes a date"
    )
    for flag in ("--first", "--last"):
        job_cmd.add_argument(
            flag, type=date.fromisoformat, help="for a job that takes a period"
        )

    add_command("jobs")
    add_command("sql", output_args).add_argument("query")
    add_command("superseded")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        getattr(Commands(options), options.command)()
    except UsageError as error:
        parser.error(str(error))
    except BadDataError as error:
        log.error("%s", error)
        return EXIT_BAD_DATA
    return 0
