"""Silver layer: typed readings, deduplicated to the latest complete row per city and timestamp.

Silver needs one shuffle, which partitions it by city and date, so gold and other daily aggregates
need no further shuffle. However often a city is reloaded, it has at most one silver row per minute,
normally one per hour, so the size of a per-city window is bounded by the date range.

For the shuffle, each city-day is packed into one row with a column per hour. Readings that are not
on the hour get an additional packed row for each distinct minute offset.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, minute

from skyledger import schemas
from skyledger.functions.numbers import finite_sql
from skyledger.functions.times import (
    HOURS_PER_DAY,
    hour_bitmask,
    parsed_time_sql,
    time_within_sql,
    valid_time_sql,
)
from skyledger.layers import bronze
from skyledger.operators.checks import (
    BadDataError,
    Check,
    Verdict,
    evaluate_checks,
    run_checks,
)
from skyledger.operators.latest import (
    greatest_row,
    timestamp_group_sql,
    aggregate_per_timestamp,
)
from skyledger.sources.bronze_table import WEATHER_DATE
from skyledger.sources.feed import Feed
from skyledger.sources.sizing import materialize_with_sized_tasks
from skyledger.sources.tables import SnapshotTable
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CITY_DAY_KEY = ("city", "weather_date")
BRONZE_COLUMN_NAMES = {
    "temperature_celsius": "temperature_2m",
    "relative_humidity_pct": "relative_humidity_2m",
}
MEASURES = tuple(BRONZE_COLUMN_NAMES)

# Keep the latest load; the other columns are tiebreakers that make deduplication deterministic.
DEDUP_ORDER = ("ingested_at", "source_file", *MEASURES, "latitude", "longitude")

CHECKS = (
    Check("not_null", "city"),
    Check("accepted_values", "city"),
    Check("not_null", "recorded_at"),
    Check("not_null", "temperature_celsius"),
    Check("not_null", "relative_humidity_pct"),
    Check("not_null", "weather_date"),
)

# Values outside these bounds are reported and excluded from models, but remain in silver.
PLAUSIBLE_RANGES = {
    "temperature_celsius": (-90, 60),
    "relative_humidity_pct": (0, 100),
    "weather_hour": (0, 23),
}

# Predicates on bronze rows; neither evaluates to null.
IS_COMPLETE_SQL = (
    f"(time IS NOT NULL AND {finite_sql('temperature_2m', 'relative_humidity_2m')})"
)
HAS_VALID_TIME_SQL = valid_time_sql("time")

# The generator makes Spark parse the time once per row instead of in every filter that uses it.
_RECORDED_AT_SQL = f"explode(array({parsed_time_sql('time')})) AS recorded_at"
_TYPED_EXPRS = (
    "city",
    "latitude",
    "longitude",
    "recorded_at",
    *(f"{bronze_name} AS {name}" for name, bronze_name in BRONZE_COLUMN_NAMES.items()),
    "ingested_at",
    "source_file",
    "weather_date",
    "bigint(hour(recorded_at)) AS weather_hour",
)

# Project silver's columns from a ``per_reading`` aggregate with the selected row in ``latest``.
_DERIVED_EXPRS = {
    "weather_hour": "bigint(hour(recorded_at))",
    **{name: f"latest.{name}" for name in DEDUP_ORDER},
}
LATEST_ROW_EXPRS = tuple(
    f"{_DERIVED_EXPRS.get(name, name)} AS {name}" for name in schemas.SILVER.names
)

# Grouping key for packed rows: the reading's timestamp with its hour set to 0.
_PACKED_AT_SQL = "recorded_at - weather_hour * INTERVAL 1 HOUR AS packed_at"


class MalformedTimesError(BadDataError):
    """Raised when a strict build finds complete rows with an unparseable timestamp."""


def to_typed_readings(bronze_rows: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Map rows with a valid time to silver's columns, including incomplete and superseded rows."""
    parsed = bronze_rows.selectExpr("*", _RECORDED_AT_SQL).filter(
        "recorded_at IS NOT NULL"
    )
    return parsed.withColumn("weather_date", expr(WEATHER_DATE)).selectExpr(
        *_TYPED_EXPRS, *added
    )


def usable(bronze_rows: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Return the complete, typed readings before deduplication."""
    return to_typed_readings(bronze_rows.filter(IS_COMPLETE_SQL), added)


def per_reading(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate the output of ``to_typed_readings`` by city and timestamp."""
    return aggregate_per_timestamp(readings, CITY_DAY_KEY, "recorded_at", *aggregates)


def hourly(
    bronze_rows: DataFrame,
    added: Sequence[str] = (),
    together_by: Column | str | None = None,
) -> DataFrame:
    """Filter, then deduplicate into silver, so incomplete reloads never replace valid readings.

    The ``added`` measures come from the selected row, even if null, and are the final tiebreakers.

    ``together_by`` repartitions the output by city, date or an expression of them. Rows are
    shuffled while still packed, which is much cheaper than shuffling the result.
    """
    readings = usable(bronze_rows, added).selectExpr("*", _PACKED_AT_SQL)
    packed = aggregate_per_timestamp(
        readings, CITY_DAY_KEY, "packed_at", *map(expr, _latest_per_hour_exprs(added))
    )
    if isinstance(together_by, Column):
        packed = packed.withColumn("_place", together_by).hint("rebalance", "_place")
    elif together_by:
        packed = packed.repartition(together_by)
    return packed.selectExpr(*CITY_DAY_KEY, _unpack_hours_sql()).selectExpr(
        *_latest_row_exprs(added)
    )


def hourly_sql(bronze_table_name: str, added: Sequence[str] = ()) -> str:
    """Return the view SQL equivalent of ``hourly``; the source must have ``weather_date``."""
    return f"""
        WITH complete AS (SELECT *, {_RECORDED_AT_SQL} FROM {bronze_table_name} WHERE {IS_COMPLETE_SQL}),
        usable AS (
            SELECT {", ".join([*_TYPED_EXPRS, *added])} FROM complete WHERE recorded_at IS NOT NULL
        ),
        days AS (
            SELECT city, weather_date, session_window.start AS packed_at,
                   {", ".join(_latest_per_hour_exprs(added))}
            FROM (SELECT *, {_PACKED_AT_SQL} FROM usable)
            GROUP BY city, weather_date, {timestamp_group_sql("packed_at")}
        ),
        per_reading AS (SELECT city, weather_date, {_unpack_hours_sql()} FROM days)
        SELECT {", ".join(_latest_row_exprs(added))} FROM per_reading"""


def _latest_per_hour_exprs(added: Sequence[str]) -> list[str]:
    row = f"struct({', '.join([*DEDUP_ORDER, *added])})"
    return [
        f"max({row}) FILTER (WHERE weather_hour = {hour}) AS hour_{hour}"
        for hour in range(HOURS_PER_DAY)
    ]


def _unpack_hours_sql() -> str:
    """Return SQL that explodes a packed day into ``recorded_at``, ``latest`` per hour present."""
    hour_structs = (
        f"named_struct('at', packed_at + INTERVAL {hour} HOURS, 'latest', hour_{hour})"
        for hour in range(HOURS_PER_DAY)
    )
    non_null_hours = (
        f"filter(array({', '.join(hour_structs)}), slot -> slot.latest IS NOT NULL)"
    )
    return f"inline({non_null_hours}) AS (recorded_at, latest)"


def _latest_row_exprs(added: Sequence[str]) -> list[str]:
    return [*LATEST_ROW_EXPRS, *(f"latest.{name} AS {name}" for name in added)]


def compute_hour_bitmasks(bronze_rows: DataFrame) -> DataFrame:
    """Compute a bitmask of the ``hours`` present in silver for each city, date and minute offset.

    A day's rows and their duplicates are shuffled as one row, so jobs that only count rows or
    detect gaps cost a fraction of ``hourly``.
    """
    per_minute = usable(bronze_rows).groupBy(
        *CITY_DAY_KEY, minute("recorded_at").alias("minute")
    )
    return per_minute.agg(hour_bitmask("recorded_at").alias("hours"))


def malformed(bronze_rows: DataFrame) -> DataFrame:
    """Return complete rows with a malformed timestamp, adding the quarantine ``reason``."""
    return bronze_rows.filter(
        f"{IS_COMPLETE_SQL} AND NOT {HAS_VALID_TIME_SQL}"
    ).selectExpr(*schemas.BRONZE.names, "'malformed_time' AS reason")


def filter_on_the_hour(readings: DataFrame) -> DataFrame:
    """Keep readings at minute 00 that have a non-null city."""
    return readings.filter("city IS NOT NULL AND minute(recorded_at) = 0")


def plausible_range_sql(*columns: str) -> str:
    """Return a SQL predicate that checks all columns against their ``PLAUSIBLE_RANGES``."""
    return " AND ".join(
        "{} BETWEEN {} AND {}".format(name, *PLAUSIBLE_RANGES[name]) for name in columns
    )


def quarantine(warehouse: Warehouse) -> SnapshotTable:
    """Return the table of bronze rows quarantined as of the last build."""
    schema = schemas.QUARANTINED_READINGS
    return warehouse.table(SnapshotTable, "silver", "quarantined_readings", schema)


def quarantine_malformed(warehouse: Warehouse) -> int:
    """Refresh the quarantine table from bronze and return its row count.

    Only new loads are read, unless bronze or the quarantine was rewritten since the last call.
    """
    quarantine_table = quarantine(warehouse)
    bronze_table = warehouse.bronze
    loads = bronze_table.sources()
    processed_loads = quarantine_table.sources()
    if processed_loads is None or not processed_loads <= loads:
        return quarantine_table.replace(
            malformed(bronze_table.read_sources(loads)), sources=loads
        )
    if processed_loads == loads:
        return quarantine_table.read().count()
    new_malformed = malformed(bronze_table.read_sources(loads - processed_loads))
    return quarantine_table.replace(
        quarantine_table.read().unionByName(new_malformed), sources=loads
    )


def publish_view(warehouse: Warehouse) -> DataFrame:
    """Create or replace the silver view. It is not materialized, so bronze appends show at once."""
    warehouse.silver.define(
        hourly_sql(warehouse.bronze.dated_name, warehouse.measure_names)
    )
    return warehouse.silver.read()


def build(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Quarantine malformed timestamps and publish the view; if ``strict``, fail when any exist."""
    table = quarantine(warehouse)
    if malformed_count := quarantine_malformed(warehouse):
        if strict:
            raise MalformedTimesError(
                f"{malformed_count} rows with a malformed time; see {table.name}"
            )
        log.warning(
            "%d rows with a malformed time; see %s", malformed_count, table.name
        )
    return publish_view(warehouse)


def published(warehouse: Warehouse) -> DataFrame:
    """Read the silver view, recreating it if missing, as happens with a session-scoped catalog."""
    return (
        warehouse.silver.read()
        if warehouse.silver.exists()
        else publish_view(warehouse)
    )


def check(readings: DataFrame, cities: DataFrame) -> Verdict:
    """Run the silver data quality checks."""
    return run_checks(readings, CHECKS, cities.select("city"))


def read(
    feed: Feed, warehouse: Warehouse | None, together_by: str | None = None
) -> DataFrame:
    """Compute silver from the warehouse's bronze, or from the feed's history if none is given."""
    return hourly(bronze.read(feed, warehouse), together_by=together_by)


def silver_hourly(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Publish the silver view and return it.

    With ``first`` or ``last``, nothing is published and only that weather date range is read.
    """
    warehouse = warehouse or Warehouse.over_history(Feed(spark, data_dir))
    if not first and not last:
        return build(warehouse)
    in_period = time_within_sql("time", first or date.min, last or date.max)
    return hourly(warehouse.bronze.read().filter(in_period), warehouse.measure_names)


def silver_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the result of each silver data quality check."""
    feed = Feed(spark, data_dir)
    results = materialize_with_sized_tasks(
        evaluate_checks(read(feed, warehouse), CHECKS, feed.cities.select("city"))
    )
    return results.select(
        "check_name", "column_name", "failures", "failing_rows", "passed"
    )
