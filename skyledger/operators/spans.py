"""Merge adjacent time spans into maximal runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, when


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    same: Sequence[str] = (),
    max_step: str | None = None,
) -> DataFrame:
    """Merge consecutive spans, bounded by ``first_at`` and ``last_at``, into one row per run.

    Within a key, a span extends the previous run if the ``same`` columns are unchanged and it
    starts at most ``max_step`` (SQL, such as ``INTERVAL 1 HOUR``) after that run's end. Each key is
    sorted in a single task. The output rows are also spans, so a large key can be merged in two
    stages: first by finer-grained keys, then as a whole.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    continues_run = lit(True)
    for name in same:
        continues_run &= col(name) == lag(name).over(window)
    if max_step:
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_run &= col("first_at") <= previous_end + expr(max_step)
    return (
        spans.withColumn("_starts", when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_starts").over(window))
        .groupBy(*keys, *same, "_run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *aggregates,
        )
        .drop("_run")
    )
