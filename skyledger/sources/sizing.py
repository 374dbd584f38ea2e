"""Keep task sizes fixed for jobs over hourly readings, regardless of the size of the history.

A reading takes about three bytes in Parquet and two hundred in a sort. Spark sizes tasks by bytes
on disk, so by default they get more rows than fit in memory and every sort spills to disk.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame

from skyledger.session import session_settings
from skyledger.sources.scratch import materialize

# A little over a million readings.
TASK_BYTES = 4 << 20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_UNKNOWN_SIZE_BYTES = 1 << 56


@contextmanager
def sized_tasks(rows: DataFrame) -> Iterator[None]:
    """Scale scan and shuffle parallelism to the input size of ``rows`` within the block.

    Smaller task sizes already configured on the session are preserved.
    """
    conf = rows.sparkSession.conf
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 16,
        # Readings take three to four times their on-disk size in a shuffle.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 3 * TASK_BYTES,
    }
    settings = {
        key: str(min(limit, _parse_bytes(conf.get(key, str(limit)))))
        for key, limit in limits.items()
    }
    num_tasks = _estimate_task_count(rows)
    if num_tasks > int(
        conf.get(_INITIAL_PARTITIONS_KEY, conf.get("spark.sql.shuffle.partitions"))
    ):
        settings[_INITIAL_PARTITIONS_KEY] = str(num_tasks)
    with session_settings(rows.sparkSession, settings):
        yield


def materialize_with_sized_tasks(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` under ``sized_tasks``, unless the current parallelism is sufficient."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if _estimate_task_count(rows) <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions
    ):
        return rows
    with sized_tasks(rows):
        return materialize(rows)


def _estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count from the sizes of the plan's leaf nodes, ignoring unknown sizes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return ceil(sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES) / TASK_BYTES)


def _parse_bytes(setting: str) -> int:
    """Convert a size string such as ``16m`` to bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
