"""Declarative data quality checks, evaluated in a single pass over the table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructType

_COLUMN_TYPES = {
    "not_null": DataType,
    "in_range": NumericType,
    "accepted_values": StringType,
}


@dataclass(frozen=True)
class Check:
    """A data quality check on a single column.

    ``not_null`` and ``in_range`` count failing rows; an omitted bound is not enforced.
    ``accepted_values`` counts distinct invalid values. Nulls fail only ``not_null``.
    """

    kind: str
    column: str
    min_value: float | None = None
    max_value: float | None = None

    def applies_to(self, schema: StructType) -> bool:
        """Return whether the kind is known and the column (case-sensitive) has a supported type."""
        return (
            self.kind in _COLUMN_TYPES
            and self.column in schema.names
            and isinstance(schema[self.column].dataType, _COLUMN_TYPES[self.kind])
        )

    def violated(self) -> Column:
        """Return a predicate matching rows that fail a ``not_null`` or ``in_range`` check."""
        value = col(self.column)
        if self.kind == "not_null":
            return value.isNull()
        return (value < lit(self.min_value)) | (value > lit(self.max_value))


@dataclass(frozen=True)
class Verdict:
    """The outcome of all checks on a table; ``results`` holds the rows from ``evaluate_checks``."""

    results: Sequence[Row]

    @property
    def failed(self) -> list[Row]:
        return [result for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failed

    @property
    def checked_rows(self) -> int:
        return self.results[0].checked_rows

    def enforce(self) -> "Verdict":
        if not self.passed:
            raise DataQualityError(self)
        return self


class BadDataError(RuntimeError):
    """A non-retryable job failure caused by invalid data."""


class DataQualityError(BadDataError):
    """Raised when a table fails required data quality checks."""

    def __init__(self, verdict: Verdict):
        details = (
            f"{row.check_name}({row.column_name}): {row.failures}"
            for row in verdict.failed
        )
        super().__init__(f"failed checks: {', '.join(details)}")
        self.verdict = verdict


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    accepted: DataFrame | None = None,
    tallied: bool = False,
) -> Verdict:
    """Evaluate the checks eagerly and collect the results into a ``Verdict``."""
    return Verdict(evaluate_checks(df, checks, accepted, tallied).collect())


def build_check_aggregates(checks: Sequence[Check]) -> dict[str, Column]:
    """Build the named aggregates needed to evaluate the checks without the source rows.

    They can be added to any aggregation that groups by the ``accepted_values`` columns.
    """
    return {"_rows": count("*")} | {
        f"_violations_{index}": count_if(check.violated())
        for index, check in enumerate(checks)
        if check.kind != "accepted_values"
    }


def evaluate_checks(
    df: DataFrame,
    checks: Sequence[Check],
    accepted: DataFrame | None = None,
    tallied: bool = False,
) -> DataFrame:
    """Return one result row per check; ``check_no`` is its index in ``checks``.

    ``accepted`` is the single-column reference table for ``accepted_values``. Rows are counted per
    value before the join, so it can be any size and frequent values cause no skew. If ``tallied``
    is true, ``df`` is pre-aggregated and has the columns from ``build_check_aggregates``.
    """
    lookup_cols = sorted(
        {check.column for check in checks if check.kind == "accepted_values"}
    )
    if lookup_cols and accepted is None:
        raise ValueError("an accepted_values check needs the table of accepted values")
    counts = [
        (F.sum(name) if tallied else agg).alias(name)
        for name, agg in build_check_aggregates(checks).items()
    ]
    if lookup_cols:
        accepted_values = (
            accepted.toDF("_value").distinct().withColumn("_known", lit(True))
        )
        groups = (
            df.select("*", posexplode(array(*lookup_cols)).alias("_slot", "_value"))
            .groupBy("_slot", "_value")
            .agg(*counts)
            .join(accepted_values, "_value", "left")
        )
    else:
        groups = df.agg(lit(0).alias("_slot"), *counts)

    def sum_where(count_expr: str, where: str = "_slot = 0") -> Column:
        return expr(f"coalesce(sum({count_expr}) FILTER (WHERE {where}), 0)")

    def build_result(index: int, check: Check) -> Column:
        if check.kind == "accepted_values":
            col_index = lookup_cols.index(check.column)
            is_unmatched = (
                f"_slot = {col_index} AND _value IS NOT NULL AND _known IS NULL"
            )
            failures = sum_where("1", is_unmatched)
            failing_rows = sum_where("_rows", is_unmatched)
        else:
            failures = failing_rows = sum_where(f"_violations_{index}")
        return struct(
            lit(index).alias("check_no"),
            lit(check.kind).alias("check_name"),
            lit(check.column).alias("column_name"),
            sum_where("_rows").alias("checked_rows"),
            failures.alias("failures"),
            failing_rows.alias("failing_rows"),
        )

    results = array(*(build_result(index, check) for index, check in enumerate(checks)))
    report = groups.agg(results.alias("outcomes")).select(inline("outcomes"))
    return report.withColumn("passed", expr("failures = 0"))
