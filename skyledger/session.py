"""Spark session settings. These affect performance only, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run reuses the same few hundred generated classes for every date or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Hourly readings compress to about three bytes per row in Parquet and expand 50x when read, so
# Spark's default split sizes would leave most cores idle on a single machine.
_LOCAL_SPLIT_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, using defaults for keys not set by ``settings`` or the cluster."""
    builder = SparkSession.builder.appName("skyledger")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, DEFAULT_SETTINGS)
    return spark


def local_settings(cores: int, memory: str) -> dict[str, str]:
    """Return local-mode settings for ``build_session``."""
    return {
        **_LOCAL_SPLIT_SIZES,
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": f"-Xms{memory} -XX:+UseParallelGC -XX:MetaspaceSize=512m",
        # Avoid writing a .crc checksum file for every local file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing thousands of date partitions on local disk is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` only for keys that the cluster or caller has not already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
