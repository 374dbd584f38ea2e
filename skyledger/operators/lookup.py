"""Skew-resistant joins between a large table and a dimension table of any size."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from skyledger.session import session_settings


def without_broadcasts(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable automatic broadcast joins, which collect a table on the driver.

    Spark estimates a table's size from storage, even if its rows are exploded before the join.
    """
    keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    return session_settings(spark, dict.fromkeys(keys, "-1"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join without sending all rows of a join key to a single task.

    A small enough dimension is broadcast. Otherwise the rows are salted by ``spread_by``, a column
    with high cardinality per key, and each dimension row is replicated only for the salts its key
    uses. This spreads hot keys across all tasks without needlessly replicating rare keys.
    """
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), list(on), how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(4 * num_partitions))
    )
    salted_dimension = salted.select(*on, "_salt").distinct().join(dimension, list(on))
    return salted.join(salted_dimension, [*on, "_salt"], how).drop("_salt")
