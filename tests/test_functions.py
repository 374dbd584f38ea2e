"""Tests for column expressions against hand-computed or standard library results."""

import json
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, map_from_entries

from skyledger.functions import json_text, numbers, paths, times
from tests.awkward_feed import INVALID_TIMES, EDGE_CASE_CONTENTS
from tests.rows import parse_utc, values


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column ``x`` for each input, in order."""

    def run(expression, inputs):
        df = spark.createDataFrame(pa.table({"n": range(len(inputs)), "x": inputs}))
        return [
            result for _, result in values(df.withColumn("y", expression), "n", "y")
        ]

    return run


def test_time_parsing_requires_valid_time_in_exact_format(evaluate):
    parsed = evaluate(
        expr(times.parsed_time_sql("x")), ["2024-02-29T23:59", *INVALID_TIMES]
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59)] + [None] * len(INVALID_TIMES)


def test_time_in_session_timezone_dst_gap_is_not_shifted(evaluate):
    dst_gap_time = "2024-03-10T02:30"
    ntz_expr = "CAST(x AS TIMESTAMP_NTZ)"
    assert evaluate(times.format_feed_time(ntz_expr), [dst_gap_time]) == [dst_gap_time]
    assert evaluate(times.to_instant(ntz_expr, "3600"), [dst_gap_time]) == [
        parse_utc("2024-03-10 01:30")
    ]


def test_date_extraction_and_timestamp_formatting_use_utc(evaluate):
    instants = [parse_utc("2024-03-10 02:30:05.9"), parse_utc("1969-12-31 23:59:59.5")]
    assert evaluate(times.utc_date("x"), instants) == [
        date(2024, 3, 10),
        date(1969, 12, 31),
    ]
    assert evaluate(times.format_utc_timestamp("x"), instants) == [
        "20240310T023005",
        "19691231T235959",
    ]


@given(st.lists(st.dates(date(2024, 2, 20), date(2024, 3, 10))))
def test_date_ranges_cover_input_exactly_and_are_not_adjacent(dates):
    ranges = [
        (start.toordinal(), end.toordinal()) for start, end in times.date_ranges(dates)
    ]
    covered = [day for start, end in ranges for day in range(start, end + 1)]
    assert covered == sorted({day.toordinal() for day in dates})
    assert all(
        next_start - end > 1 for (_, end), (next_start, _) in zip(ranges, ranges[1:])
    )


def test_exact_mean_matches_decimal_mean_regardless_of_partitioning(spark):
    rng = random.Random(1)
    groups = [[27.0, 27.25], [-27.0, -27.25], [1.005], [0.00495]]
    groups += [[rng.randrange(-400, 500) / 10 for _ in range(24)] for _ in range(400)]
    df = spark.createDataFrame(pa.table({"n": range(len(groups)), "xs": groups}))

    def decimal_mean(group):
        total = sum(
            Decimal(str(x)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for x in group
        )
        return float((total / len(group)).quantize(Decimal("0.01"), ROUND_HALF_UP))

    for num_partitions in (1, 7):
        exploded_df = df.selectExpr("n", "explode(xs) AS x").repartition(num_partitions)
        means_df = exploded_df.groupBy("n").agg(numbers.exact_mean("x").alias("mean"))
        assert values(means_df, "n", "mean") == list(
            enumerate(map(decimal_mean, groups))
        )


def test_landing_path_round_trips_city_date_and_timestamp(spark):
    parts = ("são tomé-o'x", date(2024, 3, 9), parse_utc("2024-03-10 02:30:05"))
    path_df = spark.createDataFrame(
        [parts], "city STRING, day DATE, at TIMESTAMP"
    ).select(paths.build_landing_path("city", "day", "at").alias("path"))
    assert values(path_df, "path") == [
        "weather/raw/são tomé-o'x/2024-03-09/weather_20240310T023005.json"
    ]
    parsed_df = path_df.select(
        paths.parse_path_city("path"),
        paths.parse_path_date("path"),
        paths.parse_path_timestamp("path"),
    )
    assert values(parsed_df.toDF("city", "day", "at"), "city", "day", "at") == [parts]


def test_is_object_matches_strict_json_parser(evaluate):
    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except (TypeError, ValueError):
            return False

    # Synthetic malformed inputs that try to close the parser's JSON wrapper early.
    inputs = [
        *EDGE_CASE_CONTENTS,
        None,
        "{}]",
        '{}],"closed":true}',
        '{}],"other":[1',
        "{},",
    ]
    assert evaluate(json_text.is_object("x"), inputs) == list(map(is_object, inputs))


def test_upsert_member_preserves_other_members(evaluate):
    inputs = [
        "{}",
        " {\n} ",
        '{"a": null, "b": {"k": 1}}',
        '{"k": 0, "é": [1.5, null], "z": null}',
    ]
    results = evaluate(json_text.upsert_member("x", "k", lit('{"new":true}')), inputs)
    for before, after in zip(inputs, results):
        assert json.loads(after) == json.loads(before) | {"k": {"new": True}}
        assert [key for key, _ in json.loads(after, object_pairs_hook=list)].count(
            "k"
        ) == 1


def test_upsert_member_replaces_existing_key_without_reserializing(evaluate):
    cases = {
        ' { "k" : [1, {"a": ","}] } ': '{"k":1}',
        '{"a": {"b": 1, "b": 2},"k":0,"c": 1e400}': '{"a": {"b": 1, "b": 2},"c": 1e400,"k":1}',
        r'{"k":0,"s":"\",}\\","\u006b":2}': r'{"s":"\",}\\","k":1}',
    }
    results = evaluate(json_text.upsert_member("x", "k", lit("1")), list(cases))
    assert results == list(cases.values())


def test_infer_field_types_does_not_coerce_strings(evaluate):
    text = '{"a": "12", "b": 12, "c": "{}", "d": {"e": null, "f": {"g": 1}}, "b": true}'
    (field_types,) = evaluate(
        map_from_entries(json_text.infer_field_types("x")), [text]
    )
    assert dict(field_types) == {
        "a": "string",
        "b": "boolean",
        "c": "string",
        "d": "object",
        "d.e": "null",
        "d.f": "object",
    }
