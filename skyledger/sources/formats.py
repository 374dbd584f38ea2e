"""File readers and writers, with format options that let values round-trip unchanged."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.session import session_settings
from skyledger.sources.folders import Folder

_UTC_MICROSECONDS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

OPTIONS = {
    "parquet": {},
    "json": {**_UTC_MICROSECONDS, "ignoreNullFields": "false"},
    "csv": {
        **_UTC_MICROSECONDS,
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Spark's default, INT96, has no min/max statistics, which prevents data skipping on timestamps.
_PARQUET_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def cluster_for_write(
    rows: DataFrame, partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort ``rows`` for a write partitioned by ``partition_by``.

    Small partitions get one file each, and large ones are split across tasks according to size.
    """
    return rows.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, *sort_by
    )


def write_files(
    rows: DataFrame,
    target: Folder,
    file_format: str = "parquet",
    partition_by: str | None = None,
    **more_options: str,
) -> None:
    """Write ``rows`` to a folder that does not exist yet."""
    options = OPTIONS[file_format] | more_options
    with session_settings(rows.sparkSession, _PARQUET_TIMESTAMPS):
        rows.write.save(target.uri, file_format, partitionBy=partition_by, **options)


def write_observing(rows: DataFrame, target: Folder, **metrics: str) -> dict[str, Any]:
    """Write Parquet and return ``metrics`` (small named SQL aggregates) from the same pass."""
    observation = Observation()
    aggregates = (expr(sql).alias(name) for name, sql in metrics.items())
    write_files(rows.observe(observation, *aggregates), target)
    return observation.get


def read_parquet(folder: Folder, schema: StructType) -> DataFrame:
    """Recursively read all Parquet files under ``folder``."""
    return folder.spark.read.schema(schema).parquet(
        folder.uri, recursiveFileLookup=True
    )


def read_folders(
    spark: SparkSession, folders: Iterable[Folder], schema: StructType
) -> DataFrame:
    """Recursively read Parquet files from zero or more folders, skipping missing folders."""
    existing_uris = (folder.uri for folder in folders if folder.exists())
    return spark.read.schema(schema).parquet(*existing_uris, recursiveFileLookup=True)


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from ``records``, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
