"""Run a job as a sequence of logged steps, so that it can resume after an interruption."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BooleanType

from skyledger.operators.checks import Verdict
from skyledger.operators.latest import keep_latest
from skyledger.schemas import BIGINT, TIMESTAMP, INT, TEXT, column, table
from skyledger.sources.tables import LogTable
from skyledger.sources.warehouse import Warehouse

ACTIONS = ("build", "check")

_CHECK_RESULT_SCHEMA = table(
    column("check_name", TEXT),
    column("column_name", TEXT),
    column("checked_rows", BIGINT),
    column("failures", BIGINT),
    column("failing_rows", BIGINT),
    column("passed", BooleanType()),
)
_STEP_RECORD_SCHEMA = table(
    column("run", TEXT),
    column(
        "attempt",
        INT,
        "Counts starts from the first step; a resumed run keeps its number",
    ),
    column("step_no", INT),
    column("step", TEXT),
    column("layer", TEXT),
    column("status", TEXT, "succeeded, failed or skipped"),
    column("row_count", BIGINT, "Rows written or checked"),
    column("failed_checks", BIGINT),
    column("checks", ArrayType(_CHECK_RESULT_SCHEMA)),
    column("error", TEXT),
    column("logged_at", TIMESTAMP),
)


@dataclass(frozen=True)
class Step:
    """A job step that builds or checks one layer.

    ``work`` receives an attempt ID that is stable across resumes and can serve as an idempotency
    key for its writes. It returns a row count, a ``Verdict`` or ``None``.
    """

    action: str
    layer: str
    work: Callable[[str], int | Verdict | None]

    @property
    def name(self) -> str:
        return f"{self.action}_{self.layer}"


def run_log(warehouse: Warehouse) -> LogTable:
    """Return the table that logs the status and check results of every step of every run."""
    return warehouse.table(LogTable, "bronze", "run_log", _STEP_RECORD_SCHEMA)


@dataclass(frozen=True)
class Run:
    """The steps of a job, logged in the warehouse under ``name``."""

    warehouse: Warehouse
    name: str
    steps: Sequence[Step]

    @property
    def log(self) -> LogTable:
        return run_log(self.warehouse)

    def only(
        self,
        layers: Collection[str] | None = None,
        actions: Collection[str] | None = None,
    ) -> "Run":
        """Return a run filtered by layer and action. Each selection resumes independently."""
        known_layers = {step.layer for step in self.steps}
        layers, actions = set(layers or known_layers), set(actions or ACTIONS)
        selected_steps = [
            step
            for step in self.steps
            if step.layer in layers and step.action in actions
        ]
        if not selected_steps or layers - known_layers or actions - set(ACTIONS):
            raise ValueError(
                f"{self.name} has no steps to {sorted(actions)} {sorted(layers)}"
            )
        if len(selected_steps) == len(self.steps):
            return self
        return Run(
            self.warehouse,
            "-".join([self.name, *(step.name for step in selected_steps)]),
            selected_steps,
        )

    def execute(self, resume: bool = True) -> None:
        """Run the steps in order. On the first failure, skip the remaining steps and re-raise.

        An unfinished last attempt resumes where it stopped, unless ``resume`` is false.
        Failed checks raise ``DataQualityError``.
        """
        attempt = self._last_attempt()
        start_index = self._resume_point(attempt) if resume and attempt else None
        if start_index is None:
            attempt, start_index = attempt + 1, 0
        for index in range(start_index, len(self.steps)):
            outcome = None
            try:
                outcome = self.steps[index].work(f"{self.name}-{attempt}")
                if isinstance(outcome, Verdict):
                    outcome.enforce()
            except Exception as error:
                self._record(
                    attempt,
                    index,
                    "failed",
                    error=str(error),
                    **_outcome_to_metrics(outcome),
                )
                for skipped_index in range(index + 1, len(self.steps)):
                    self._record(attempt, skipped_index, "skipped")
                raise
            self._record(attempt, index, "succeeded", **_outcome_to_metrics(outcome))

    def is_finished(self) -> bool:
        """Return whether every step of the last attempt succeeded."""
        attempt = self._last_attempt()
        return attempt > 0 and self._resume_point(attempt) is None

    def states(self) -> DataFrame:
        """Return the latest log record for each step of the last attempt.

        Publishing a view produces no row count, so that step uses the count from its layer's check.
        """
        records_df = self.log.read_section(self._section(self._last_attempt()))
        row_count_sql = "coalesce(row_count, max(row_count) OVER (PARTITION BY layer))"
        return keep_latest(records_df, ["step_no"], ["logged_at"]).withColumn(
            "row_count", expr(f"if(status = 'skipped', NULL, {row_count_sql})")
        )

    def _resume_point(self, attempt: int) -> int | None:
        """Return the index of the attempt's first unfinished step, or ``None`` if all succeeded.

        If a check directly precedes that step, return the check's index instead, since rows may
        have been loaded after it passed.
        """
        records = self.log.entries(self._section(attempt))
        status = {record["step"]: record["status"] for record in records}
        for index, step in enumerate(self.steps):
            if status.get(step.name) != "succeeded":
                follows_check = index > 0 and self.steps[index - 1].action == "check"
                return index - 1 if follows_check else index
        return None

    def _last_attempt(self) -> int:
        return max(map(int, (self.log.folder / self.name).names()), default=0)

    def _section(self, attempt: int) -> str:
        return f"{self.name}/{attempt}"

    def _record(self, attempt: int, index: int, status: str, **details: object) -> None:
        step = self.steps[index]
        entry = {
            "run": self.name,
            "attempt": attempt,
            "step_no": index + 1,
            "step": step.name,
            "layer": step.layer,
            "status": status,
            "logged_at": datetime.now(timezone.utc).isoformat(),
        }
        self.log.record(self._section(attempt), entry | details)


def get_pending_runs(runs: Iterable[Run]) -> list[Run]:
    """Return the runs to execute on restart: the first unfinished run and all runs after it.

    Repeating an earlier run would reload its older files with a newer ingestion timestamp, so they
    would supersede newer data.
    """
    return list(dropwhile(Run.is_finished, runs))


def _outcome_to_metrics(outcome: int | Verdict | None) -> dict[str, object]:
    if isinstance(outcome, Verdict):
        return {
            "row_count": outcome.checked_rows,
            "failed_checks": len(outcome.failed),
            "checks": [result.asDict() for result in outcome.results],
        }
    return {"row_count": outcome, "failed_checks": 0}
