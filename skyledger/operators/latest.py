"""Deduplicate by keeping the highest-ranked row per key.

These use aggregates instead of ranking windows to avoid skew: each task reduces a key to one row
before the shuffle, so a hot key with a third of all rows shuffles no more data than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr


def greatest_row(order_by: Sequence[str], where: str | None = None) -> Column:
    """Aggregate to the maximum ``order_by`` struct, with nulls sorting lowest and NaN highest."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return expr(f"max(struct({', '.join(order_by)})){filter_clause}")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, breaking ties on the other columns."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        greatest_row([*order_by, *other_cols]).alias("_latest")
    )
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def timestamp_group_sql(ts_col: str) -> str:
    """Return SQL that groups by each value of ``ts_col``; see ``aggregate_per_timestamp``."""
    return f"session_window({ts_col}, '1 second')"


def aggregate_per_timestamp(
    df: DataFrame, keys: Sequence[str], ts_col: str, *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(*keys, ts_col).agg(...)`` with the result partitioned by ``keys`` only.

    ``ts_col`` must hold non-null whole minutes, so each one-second session has exactly one value.
    Spark pre-aggregates by keys and session and then shuffles by the keys only. A downstream
    aggregate or window over the keys therefore needs no extra shuffle.
    """
    grouped = df.groupBy(*keys, expr(timestamp_group_sql(ts_col))).agg(*aggregates)
    return grouped.withColumn(ts_col, col("session_window.start")).drop(
        "session_window"
    )
