"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.folders import Folder
from skyledger.sources.formats import read_parquet, write_files, write_observing


def shared_root(spark: SparkSession) -> Folder:
    """Return the scratch root in the checkpoint directory, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder.at(spark, checkpoint_dir) / "skyledger"


def output_folder(spark: SparkSession) -> Folder:
    """Return a unique default output path for a job. It is removed when the application ends."""
    return (shared_root(spark) / "outputs").make_temporary() / "output"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics.
    The files are removed when the application ends.
    """
    target = _create_intermediate_folder(rows.sparkSession)
    write_files(rows, target)
    return read_parquet(target, rows.schema)


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute ``metrics`` (small named SQL aggregates) in one pass."""
    target = _create_intermediate_folder(rows.sparkSession)
    observed_metrics = write_observing(rows, target, **metrics)
    return read_parquet(target, rows.schema), observed_metrics


def share(rows: DataFrame) -> list[str]:
    """Materialize ``rows`` and return file URIs for tasks to pass to ``read_shared_batches``."""
    return sorted(materialize(rows).inputFiles())


def read_shared_batches(uri: str) -> Iterator[pa.RecordBatch]:
    """Yield record batches from a shared file. Needs no SparkSession, so tasks can call it."""
    fs, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    with fs.open_input_file(path) as file:
        yield from ParquetFile(file).iter_batches(use_threads=False)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_intermediate_folder(spark: SparkSession) -> Folder:
    return (shared_root(spark) / "intermediate").make_temporary() / "rows"
