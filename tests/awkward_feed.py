"""A small test feed covering many edge cases. All data is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.rows import (
    make_response,
    city,
    make_weather_json,
    make_hourly_times,
    make_landing_file,
    reading,
    parse_utc,
)

NAN, INF = math.nan, math.inf

CITIES = [
    city("alder"),
    city("alder east", 10.1, 20.1),
    city("twin of alder"),
    city("bjørk's + 50%", 10.2, 20.0),
    city('quote, "comma"', 10.4, 20.0),
    city("silent", 10.6, 20.0),
    city("silent too", 10.8, 20.0),
    city("dateline west", -0.1, 179.95),
    city("dateline east", -0.1, -179.95),
    city("𝔷enith", 90.0, 0.0),
    city("ｚenith", 89.9, 135.0),
    city("nowhere", NAN, 0.0),
]
CITIES_WITH_DATA = [
    row["city"] for row in CITIES if not row["city"].startswith("silent")
]
UNMATCHED_CITY_NAMES = [
    None,
    "",
    " alder ",
    "ALDER",
    "BJØRK'S + 50%",
    "two\nlines\r\n",
    "\\N",
    "#1\\",
    '""',
]

# Synthetic timestamps that are intentionally invalid.
INVALID_TIMES = [
    None,
    "",
    "n/a",
    "2024-02-30T01:00",
    "2023-02-29T01:00",
    "2024-03-10T24:00",
    "2024-03-10T1:00",
    "2024-03-10 01:00",
    "2024-03-10T01:00:00",
    "2024-03-10T01:00Z",
    " 2024-03-10T01:00",
    "2024-03-10T01:00\n",
    "2024-03-10T01:60",
    "2024-03-10",
]

EDGE_CASE_OFFSETS = [
    None,
    "3600",
    -18000,
    3600.0,
    64800,
    64801,
    -64800,
    True,
    10**30,
    0,
]

# Synthetic documents that are intentionally malformed or unusual.
EDGE_CASE_CONTENTS = [
    "",
    "null",
    "12",
    '"text"',
    "[]",
    "[{}]",
    "{}",
    " {\n} ",
    "<html>busy</html>",
    "{'hourly': {}}",
    make_weather_json()[:40],
    make_weather_json() + " junk",
    make_weather_json() + make_weather_json(),
    f"{make_weather_json()},{make_weather_json()}",
    '{"hourly": null}',
    '{"hourly": []}',
    '{"hourly": {"time": null}}',
    '{"hourly": {"time": "x"}}',
    '{"Hourly": {"time": ["2024-03-31T00:00"]}}',
    '{"a": {"b": 1, "b": "2"}, "a.b": "3", "c": 1, "c": []}',
    '{"note": "say \\"hi\\" \\\\", "nested": {"deep": {"deeper": true}, "off": false}, "n": "12"}',
    make_weather_json([1]),
    make_weather_json(temps=["n/a"]),
    make_weather_json(temps=["20.5"]),
    make_weather_json(temps=["NaN"]),
    make_weather_json(humidities=[[50]]),
    make_weather_json(humidities=[True]),
    make_weather_json(humidities=7),
    make_weather_json(latitude="10"),
    make_weather_json(longitude={}),
    make_weather_json([]),
    make_weather_json([None, None]),
    make_weather_json(
        make_hourly_times(count=4), temps=[1.5], humidities=[1, None, 3, 4, 5, 6]
    ),
    make_weather_json(["2024-03-31T05:00"] * 2, temps=[1.0, 2.0]),
    make_weather_json(INVALID_TIMES),
    make_weather_json(latitude=None),
    make_weather_json(latitude=1, longitude=-0.125),
    make_weather_json(
        make_hourly_times("2024-03-30", 2) + make_hourly_times("2024-03-29", 2)
    ),
    *(
        make_weather_json(_metadata=metadata)
        for metadata in [
            None,
            [],
            "{}",
            {},
            {"city": 7},
            {"city": None, "execution_date": "2024-03-31"},
            {"city": "alder", "execution_date": "2024-03-31"},
        ]
    ),
    *(
        make_weather_json([f"2024-03-10T{hour:02d}:30"], utc_offset_seconds=offset)
        for hour, offset in enumerate(EDGE_CASE_OFFSETS)
    ),
]

EDGE_CASE_PATHS = [
    "weather/tmp/alder/2024-03-31/weather_20240331T000000.json",
    "weather/raw//2024-03-31/weather_20240331T000000.json",
    "weather/raw/alder/2024-02-30/weather_20240331T000000.json",
    "weather/raw/alder/2024-3-31/weather_20240331T000000.json",
    "weather/raw/alder/2024-03-31",
    "weather/raw/alder/2024-03-31/deeper/weather_20240331T000000.json",
    "weather/raw/alder/2024-03-31/weather_20240331T000000_copy.json",
    "weather/raw/alder/2024-03-31/weather_20240331T250000.json",
    "weather/raw/_alder/2024-03-31/weather_20240331T000000.json",
    "weather/raw/Alder/2024-03-28/weather_20240310T023000.json",
    "old/weather/raw/alder/2024-03-31/weather_20240331T000000.json",
]

RUNS = [
    (date(2024, 3, 31), "2024-03-31 00:10"),
    (date(2024, 3, 31), "2024-03-31 00:10"),
    (date(2024, 3, 31), "2024-03-31 09:00"),
    (date(2024, 3, 30), "2024-03-31 00:00"),
    (date(2024, 4, 9), "2024-03-31 00:00"),
]

RULES = [
    ("bronze", "time", "not_null", None, None, "warn"),
    ("bronze", "temperature_2m", "in_range", None, 60.0, None),
    ("bronze", "relative_humidity_2m", "in_range", 0.0, None, "error"),
    ("bronze", "latitude", "in_range", None, None, "warn"),
    ("bronze", "city", "accepted_values", None, None, "Warn"),
    ("bronze", "source_file", "accepted_values", None, None, "warn"),
    ("bronze", "ingested_at", "in_range", 0.0, 1.0, "warn"),
    ("silver", "weather_hour", "in_range", 1.0, 22.0, "warn"),
    ("silver", "City", "not_null", None, None, "error"),
    ("silver", "latitude", "accepted_values", None, None, "error"),
    ("silver", "city", "unique", None, None, "error"),
    ("gold", "record_count", "in_range", 24.0, 24.0, "warn"),
    ("gold", "longitude", "not_null", None, None, "error"),
    ("platinum", "city", "not_null", None, None, "error"),
]


def build_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    history = _generate_patterned_rows() + _generate_random_rows(
        rng, 2500, date(2024, 3, 9)
    )
    arrivals = (
        _generate_random_rows(rng, 900, date(2024, 3, 10))
        + rng.sample(history, 100) * 2
    )
    arrivals += [
        reading(time, loaded=f"2024-03-31 0{n % 3}:00")
        for n, time in enumerate(make_hourly_times())
    ]
    rule_columns = (
        "layer",
        "column_name",
        "kind",
        "min_value",
        "max_value",
        "severity",
    )
    return {
        "cities": CITIES,
        "raw_weather_hourly": history + history[::50],
        "raw_weather_arrivals": [
            row | {"batch_date": date(2024, 3, rng.choice([25, 26]))}
            for row in arrivals
        ],
        "landing_files": _build_landing_files(),
        "city_additions": [
            city("Alder", 1.0, 2.0),
            city("alder", 3.0, 4.0),
            city("no files"),
        ],
        "landing_repairs": _build_repairs(),
        "forecast_responses": _build_responses(rng),
        "load_runs": [
            {
                "run_id": n,
                "logical_date": day,
                "started_at": parse_utc(started_at),
                "run_type": "manual",
            }
            for n, (day, started_at) in enumerate(RUNS)
        ],
        "check_rules": [
            dict(zip(rule_columns, rule), rule_id=n) for n, rule in enumerate(RULES)
        ],
    }


def _generate_random_rows(rng, count, start_date):
    """Generate low-cardinality rows with duplicate keys and ties, spanning a DST transition."""
    temps = [-27.25, -27.0, 8.1, 16.1, 20.0, 32.0]

    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    def generate_row():
        offset = timedelta(hours=rng.randrange(72), minutes=sample_value(0, 30, 59))
        recorded_at = datetime.fromordinal(start_date.toordinal()) + offset
        ingested_at = parse_utc("2024-03-08 23:40") + timedelta(
            days=rng.choice([0, 1, 2, 9]),
            minutes=10 * rng.randrange(4),
            microseconds=sample_value(0, 1),
        )
        return reading(
            sample_value(f"{recorded_at:%Y-%m-%dT%H:%M}", *INVALID_TIMES),
            sample_value(rng.choice(temps), None, NAN, INF, -INF, -99.9, 0.0, 1.23456),
            sample_value(rng.choice([50.0, 100.0]), None, NAN, INF, -1.0, 0.0, 110.0),
            sample_value(rng.choice(CITIES_WITH_DATA), *UNMATCHED_CITY_NAMES),
            sample_value(ingested_at, None),
            source_file=sample_value("a.json", None, "", "é.json", "z.json"),
            latitude=sample_value(10.0, None, NAN, 10.125),
            longitude=sample_value(20.0, None, -INF),
        )

    return [generate_row() for _ in range(count)]


def _generate_patterned_rows():
    """Generate rows with known anomalies.

    Covers stuck values across midnight, spikes at and above the threshold, heat waves, outliers
    and a partial load.
    """
    temps = [8.1, 16.1, 8.1, 16.2, 8.1, 0.0, 9.0] + [5.0] * 5 + [6.0] * 6
    temps += [1.0, 2.0, 3.0] + [7.0] * 27
    times = make_hourly_times("2024-02-29") + make_hourly_times("2024-03-01")
    rows = [
        reading(time, temp)
        for time, temp in zip(times, temps)
        if time != "2024-03-01T04:00"
    ]
    daily_temps = (
        [32.0, 35.0, 35.0, 31.9, 33.0, 33.0, None, 33.0]
        + [20.0, 20.1] * 10
        + [59.0, 900.0]
    )
    rows += [
        reading(f"2024-01-{day + 1:02d}T14:00", temp)
        for day, temp in enumerate(daily_temps)
    ]
    loaded_file = make_landing_file("", "alder east")["file_path"]
    partial_load_times = [None, *make_hourly_times(count=5)]
    return rows + [
        reading(time, city="alder east", source_file=loaded_file)
        for time in partial_load_times
    ]


def _build_landing_files():
    files = [
        make_landing_file(text, stamp=f"20240331T01{n:02d}00")
        for n, text in enumerate(EDGE_CASE_CONTENTS)
    ]
    files += [
        make_landing_file(make_weather_json([None, *make_hourly_times()]), name)
        for name in CITIES_WITH_DATA[1:5]
    ]
    previous_day = "2024-03-30"
    files += [
        make_landing_file(
            make_weather_json(make_hourly_times(previous_day)),
            "dateline west",
            previous_day,
            at="2024-03-31 05:00",
        )
    ]
    return files + [
        make_landing_file(make_weather_json()) | {"file_path": path}
        for path in EDGE_CASE_PATHS
    ]


def _build_repairs():
    """Build repair uploads for the first files: valid, malformed after valid, and tied on time."""
    valid_json = make_weather_json(make_hourly_times(count=2))
    uploads = [
        (0, valid_json, 1),
        (1, valid_json, 1),
        (1, "{", 2),
        (2, "{", 1),
        (2, valid_json, 1),
        (6, valid_json, 1),
    ]
    return [
        {
            "repair_id": repair_id,
            "file_path": _build_landing_files()[file_index]["file_path"],
            "content": content,
            "repaired_at": parse_utc(f"2024-04-0{day} 00:00"),
        }
        for repair_id, (file_index, content, day) in enumerate(uploads)
    ]


def _build_responses(rng):
    rows = [
        make_response(
            response_id, body, at=f"2024-03-10 02:{response_id:02d}:00.000123"
        )
        for response_id, body in enumerate(EDGE_CASE_CONTENTS)
    ]
    for response_id in range(100, 190):
        body = make_weather_json(
            make_hourly_times(count=3), temps=[rng.randrange(300) / 10] * 3
        )
        rows.append(
            make_response(
                response_id,
                rng.choice([body, body, body, None, json.dumps("busy")]),
                rng.choice([*CITIES_WITH_DATA, "retired"]),
                rng.choice([date(2024, 3, 31), date(2024, 4, 1)]),
                f"2024-04-01 00:0{rng.randrange(2)}:00.00000{rng.randrange(2)}",
                rng.choice([200, 299, 300, 500, None]),
            )
        )
    return rows
