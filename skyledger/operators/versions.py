"""Build numbered versions with validity intervals (SCD Type 2) from observations of each key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    unix_seconds,
)

from skyledger.operators.latest import keep_latest


@dataclass(frozen=True)
class VersionSpec:
    """Columns used for versioning: ``keys``, tracked ``values`` and the non-null timestamp ``at``.

    Among rows sharing a key and timestamp, the highest by ``tie_breakers``, then values, is kept.
    """

    keys: Sequence[str]
    at: str
    values: Sequence[str]
    tie_breakers: Sequence[str] = ()

    def in_order(self, *extra_keys: str) -> WindowSpec:
        window = Window.partitionBy(*self.keys, *extra_keys)
        return window.orderBy(self.at, *self.tie_breakers, *self.values)


def build_versions(df: DataFrame, spec: VersionSpec) -> DataFrame:
    """Emit a version whenever a key's values change. Shuffles once; sorts each key in one task."""
    window = spec.in_order()
    return _detect_changes(df, spec, window).select(
        *spec.keys,
        row_number().over(window).cast("bigint").alias("version_no"),
        *spec.values,
        col(spec.at).alias("valid_from"),
        lead(spec.at).over(window).alias("valid_to"),
    )


def build_versions_in_blocks(
    df: DataFrame, spec: VersionSpec, block_seconds: int
) -> DataFrame:
    """Compute the same result as ``build_versions`` for keys too large for a single task.

    Rows are deduplicated per key and timestamp before any shuffle, and changes are detected within
    time blocks. One summary row per block then determines whether its first row continues the
    previous version, how many versions precede the block and when the next version starts.
    """
    block_keys = [*spec.keys, "_block"]
    window = spec.in_order("_block")
    dedup_keys = [*spec.keys, spec.at]
    precedence = [*spec.tie_breakers, *spec.values]
    deduped = keep_latest(df.select(*dedup_keys, *precedence), dedup_keys, precedence)
    with_block = deduped.withColumn(
        "_block", floor(unix_seconds(spec.at) / block_seconds)
    )
    changes = _detect_changes(with_block, spec, window).withColumns(
        {"_number": row_number().over(window), "_until": lead(spec.at).over(window)}
    )

    asc_window = Window.partitionBy(*spec.keys).orderBy("_block")
    desc_window = Window.partitionBy(*spec.keys).orderBy(desc("_block"))
    earlier_blocks = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_version = (
        col("first").eqNullSafe(lag("last").over(asc_window)).cast("int")
    )
    summaries = (
        changes.groupBy(*block_keys)
        .agg(
            count("*").alias("changes"),
            min_by(struct(*spec.values), "_number").alias("first"),
            max_by(struct(*spec.values), "_number").alias("last"),
            F.min(spec.at).alias("first_at"),
            F.min("_until").alias("second_at"),
        )
        .withColumn("_skip", continues_version)
        .select(
            *block_keys,
            "_skip",
            expr("sum(changes - _skip)").over(earlier_blocks).alias("_before"),
            expr("min(if(_skip = 1, second_at, first_at))")
            .over(later_blocks)
            .alias("_next"),
        )
    )
    return (
        changes.join(summaries, block_keys)
        .filter("_number > _skip")
        .selectExpr(
            *spec.keys,
            "coalesce(_before, 0) + _number - _skip AS version_no",
            *spec.values,
            f"{spec.at} AS valid_from",
            "coalesce(_until, _next) AS valid_to",
        )
    )


def _detect_changes(df: DataFrame, spec: VersionSpec, window: WindowSpec) -> DataFrame:
    """Keep the last row per timestamp if its values differ from the previous timestamp's."""
    is_unchanged = lag(spec.at).over(window).isNotNull()
    for name in spec.values:
        is_unchanged &= col(name).eqNullSafe(lag(name).over(window))
    return (
        df.withColumn("_outranked", col(spec.at).eqNullSafe(lead(spec.at).over(window)))
        .filter("NOT _outranked")
        .withColumn("_unchanged", is_unchanged)
        .filter("NOT _unchanged")
        .drop("_outranked", "_unchanged")
    )
