"""Schemas for the input tables and layers. Descriptions are stored as catalog comments."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the declared schema."""


def column(
    name: str, data_type: DataType, description: str | None = None
) -> StructField:
    return StructField(
        name, data_type, metadata={"comment": description} if description else None
    )


def table(*columns: StructField) -> StructType:
    return StructType(list(columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``; raise on missing or extra columns or type mismatches."""
    expected = {(field.name, field.dataType.simpleString()) for field in schema}
    actual = set(df.dtypes)
    if actual != expected:
        raise SchemaMismatchError(
            f"missing columns {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
    return df if df.columns == schema.names else df.select(*schema.names)


CITIES = table(
    column("city", TEXT), column("latitude", DOUBLE), column("longitude", DOUBLE)
)

RESPONSES = table(
    column("response_id", BIGINT),
    column("city", TEXT),
    column("execution_date", DATE, "Logical date of the run that asked"),
    column("fetched_at", TIMESTAMP, "When the request ended"),
    column("status_code", INT, "HTTP status; null when no answer came"),
    column("body", TEXT),
)

LANDING_FILES = table(
    column("file_path", TEXT, "Path below the landing root"),
    column("content", TEXT, "The file's text, unchanged"),
    column("landed_at", TIMESTAMP),
)

LANDING_REPAIRS = table(
    column("repair_id", BIGINT),
    column("file_path", TEXT, "The landed file to replace"),
    column("content", TEXT, "Its whole new text"),
    column("repaired_at", TIMESTAMP),
)

LOAD_RUNS = table(
    column("run_id", BIGINT),
    column("logical_date", DATE),
    column("started_at", TIMESTAMP),
    column("run_type", TEXT),
)

CHECK_RULES = table(
    column("rule_id", BIGINT),
    column("layer", TEXT),
    column("column_name", TEXT),
    column("kind", TEXT),
    column("min_value", DOUBLE),
    column("max_value", DOUBLE),
    column("severity", TEXT),
)

_CITY = column("city", TEXT, "Name of the city folder that the document landed in")
_LATITUDE = column("latitude", DOUBLE, "Degrees north as delivered, else as configured")
_LONGITUDE = column(
    "longitude", DOUBLE, "Degrees east as delivered, else as configured"
)
_INGESTED_AT = column(
    "ingested_at", TIMESTAMP, "Clock of the load that brought the row"
)
_SOURCE_FILE = column("source_file", TEXT, "Landed file that the row came from")
_WEATHER_DATE = column("weather_date", DATE, "Local calendar day of the weather")

BRONZE = table(
    _CITY,
    _LATITUDE,
    _LONGITUDE,
    column("time", TEXT, "Local wall-clock time as delivered"),
    column("temperature_2m", DOUBLE, "Degrees Celsius, two metres above ground"),
    column("relative_humidity_2m", DOUBLE, "Percent, two metres above ground"),
    _INGESTED_AT,
    _SOURCE_FILE,
)

ARRIVALS = table(
    column("batch_date", DATE, "Day on which the batch was delivered"), *BRONZE
)

SILVER = table(
    _CITY,
    _LATITUDE,
    _LONGITUDE,
    column("recorded_at", TIMESTAMP_NTZ, "Local wall-clock time, never shifted"),
    column("temperature_celsius", DOUBLE, "Air temperature; always finite"),
    column(
        "relative_humidity_pct",
        DOUBLE,
        "Relative humidity; always finite, normally 0 to 100",
    ),
    _INGESTED_AT,
    _SOURCE_FILE,
    _WEATHER_DATE,
    column("weather_hour", BIGINT, "Local clock hour, 0 to 23"),
)

GOLD = table(
    _CITY,
    _WEATHER_DATE,
    _LATITUDE,
    _LONGITUDE,
    column("min_temp_celsius", DOUBLE, "Coldest reading"),
    column("max_temp_celsius", DOUBLE, "Warmest reading"),
    column("avg_temp_celsius", DOUBLE, "Exact mean temperature, to two places"),
    column("min_humidity_pct", DOUBLE, "Driest reading"),
    column("max_humidity_pct", DOUBLE, "Dampest reading"),
    column("avg_humidity_pct", DOUBLE, "Exact mean humidity, to two places"),
    column("record_count", BIGINT, "Silver rows behind the figures; 24 on a whole day"),
    column("last_ingested_at", TIMESTAMP, "Newest load among those rows"),
)

_REASON = column("reason", TEXT, "Why it was set aside")
QUARANTINED_RESPONSES = table(*RESPONSES, _REASON)
QUARANTINED_FILES = table(column("file_path", TEXT), column("content", TEXT), _REASON)
QUARANTINED_READINGS = table(*BRONZE, _REASON)

COPIES = column("copies", BIGINT, "How many equal rows were removed")

DESCRIPTIONS = {
    "bronze": "One row per load of a landed document and hour in it; append-only and uncleaned",
    "silver": "One row per city and local time: the latest complete reading, typed",
    "gold": "One row per city, local date and reported position: that day's figures",
}


class Measure(NamedTuple):
    """An optional hourly measure in addition to temperature and humidity.

    ``name`` is the array field in the source documents and the column name in bronze and silver.
    Gold column names are derived from ``label`` and ``unit``.
    """

    name: str
    label: str
    unit: str

    @property
    def hourly_column(self) -> StructField:
        return column(
            self.name, DOUBLE, f"Hourly {self.name}; null unless delivered as a number"
        )

    @property
    def daily_columns(self) -> list[StructField]:
        suffix = f"{self.label}_{self.unit}"
        return [
            column(f"min_{suffix}", DOUBLE, f"Lowest {self.name}"),
            column(f"max_{suffix}", DOUBLE, f"Highest {self.name}"),
            column(f"avg_{suffix}", DOUBLE, f"Exact mean {self.name}, to two places"),
            column(
                f"{self.label}_count", BIGINT, f"Silver rows that have a {self.name}"
            ),
        ]


def get_layer_schema(layer: str, added: Sequence[Measure] = ()) -> StructType:
    """Return a layer's base schema with columns for the ``added`` measures appended."""
    if layer == "gold":
        return table(
            *GOLD, *(field for measure in added for field in measure.daily_columns)
        )
    base_schema = {"bronze": BRONZE, "silver": SILVER}[layer]
    return table(*base_schema, *(measure.hourly_column for measure in added))
