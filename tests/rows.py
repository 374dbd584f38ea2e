"""Builders for small test inputs. All cities, readings and malformed payloads are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas
from skyledger.sources.feed import SCHEMAS
from skyledger.sources.formats import create_local_df
from tests.compare import sorted_rows

DAY = date(2024, 3, 31)
MIDNIGHT = f"{DAY}T00:00"


def parse_utc(value):
    return datetime.fromisoformat(f"{value}+00:00") if isinstance(value, str) else value


def reading(
    time=MIDNIGHT,
    temp=20.0,
    humidity=50.0,
    city="alder",
    loaded=f"{DAY} 00:30",
    **other,
):
    """Build a bronze row for one weather reading."""
    return {
        "city": city,
        "latitude": 10.0,
        "longitude": 20.0,
        "time": time,
        "temperature_2m": temp,
        "relative_humidity_2m": humidity,
        "ingested_at": parse_utc(loaded),
        "source_file": "a.json",
    } | other


def make_hourly_times(day=DAY, count=24):
    return [f"{day}T{hour:02d}:00" for hour in range(count)]


def make_weather_json(times=(MIDNIGHT,), temps=None, humidities=None, **other):
    hourly = {
        "time": list(times),
        "temperature_2m": [20.5] * len(times) if temps is None else temps,
        "relative_humidity_2m": [50] * len(times) if humidities is None else humidities,
    }
    return json.dumps({"hourly": hourly} | other, indent=2)


def make_landing_file(
    content, city="alder", day=DAY, stamp="20240331T000000", at="2024-03-31 00:10"
):
    path = f"weather/raw/{city}/{day}/weather_{stamp}.json"
    return {"file_path": path, "content": content, "landed_at": parse_utc(at)}


def make_response(
    response_id, body, city="alder", day=DAY, at="2024-03-31 00:05:00", status=200
):
    return {
        "response_id": response_id,
        "city": city,
        "execution_date": day,
        "fetched_at": parse_utc(at),
        "status_code": status,
        "body": body,
    }


def city(name, latitude=10.0, longitude=20.0):
    return {"city": name, "latitude": latitude, "longitude": longitude}


def make_df(spark, column_names, *rows):
    """Create a DataFrame with space-separated ``column_names``, inferring types from ``rows``."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names.split())
    )


def make_bronze_df(spark, rows):
    return create_local_df(spark, rows, schemas.BRONZE)


def make_arrivals_df(spark, rows):
    return create_local_df(spark, rows, schemas.ARRIVALS)


def files_of(spark, rows):
    return create_local_df(spark, rows, schemas.LANDING_FILES)


def make_responses_df(spark, rows):
    return create_local_df(spark, rows, schemas.RESPONSES)


def make_cities_df(spark, *cities):
    return create_local_df(
        spark, [city(c) if isinstance(c, str) else c for c in cities], schemas.CITIES
    )


def values(df, *columns):
    """Return sorted values for one column, or sorted tuples for several, with nulls first."""
    rows = sorted_rows(df.selectExpr(*columns).toArrow(), floats_last=False)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_table(path: Path, table_name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_feed(feed_dir: Path, **tables) -> Path:
    """Write all input tables as Parquet; any not in ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            feed_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return feed_dir
