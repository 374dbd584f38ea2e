"""Tests for ingestion from the forecast API into the landing store or a directory tree."""

import io
import json
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError

import pytest

from skyledger.layers import bronze, landing
from skyledger.plans import compaction
from skyledger.sources import forecast_service
from skyledger.sources.folders import Folder
from skyledger.sources.forecast_service import ForecastService
from skyledger.sources.landing_tree import LandingTree, write_tree
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    make_response,
    make_cities_df,
    city,
    make_weather_json,
    files_of,
    make_hourly_times,
    make_landing_file,
    make_responses_df,
    parse_utc,
    values,
)

NEXT_DAY = date(2024, 4, 1)


def test_fetch_retries_only_failed_cities_at_most_twice(spark, tmp_path):
    # Synthetic API responses for each city, indexed by attempt.
    stub_responses = {
        "prompt": [(200, "{}")],
        "flaky": [(None, None), (200, "<html>"), (200, "{}")],
        "down": [(503, "busy")] * 9,
    }

    def transport(request, timeout_seconds):
        with open(tmp_path / request["city"], "a") as call_log:
            call_log.write(f"{timeout_seconds} ")
        return stub_responses[request["city"]][request["attempt"]]

    with mock.patch.object(forecast_service, "time") as mock_time:
        responses_df = ForecastService(transport=transport).fetch(
            make_cities_df(spark, *stub_responses), DAY
        )

    assert values(responses_df, "city") == ["down"] * 3 + ["flaky"] * 3 + ["prompt"]
    assert len(set(values(responses_df, "response_id"))) == 7
    assert mock_time.sleep.call_args_list == [mock.call(300)] * 2
    assert [(tmp_path / name).read_text() for name in stub_responses] == [
        "30 ",
        "30 " * 3,
        "30 " * 3,
    ]


def test_request_url_specifies_coordinates_measures_and_one_forecast_day(spark):
    service = ForecastService(transport=lambda request, _: (200, json.dumps(request)))
    responses_df = service.fetch(
        make_cities_df(spark, city("alder", 0.0001, -72.88)), DAY
    )
    assert json.loads(responses_df.first().body)["url"] == (
        "https://forecast.example/hourly?latitude=0.000100&longitude=-72.880000"
        "&hourly=temperature_2m,relative_humidity_2m&forecast_days=1&timezone=auto"
    )


@pytest.mark.parametrize(
    "failure, expected",
    [
        (TimeoutError(), (None, None)),
        (HTTPError("", 429, "", {}, io.BytesIO(b"slow down")), (429, "slow down")),
    ],
)
def test_failed_request_returns_response_instead_of_raising(failure, expected):
    with mock.patch.object(forecast_service, "urlopen", side_effect=failure):
        assert (
            forecast_service.http_get({"url": "https://forecast.example"}, 30)
            == expected
        )


def test_landed_document_contains_response_body_and_metadata(spark, warehouse):
    body = {"latitude": None, "extra": {"kept": [1, None]}, "_metadata": "replaced"}
    responses_df = make_responses_df(
        spark, [make_response(1, json.dumps(body), at="2024-04-02 03:04:05.000006")]
    )
    report = landing.land(
        warehouse, responses_df, make_cities_df(spark, "alder"), "run"
    )

    (file,) = landing.read_landed_files(warehouse, DAY, "alder").collect()
    assert values(report.paths, "file_path") == [file.file_path]
    assert file.file_path == "weather/raw/alder/2024-03-31/weather_20240402T030405.json"
    assert json.loads(file.content) == body | {
        "_metadata": {
            "city": "alder",
            "latitude": 10.0,
            "longitude": 20.0,
            "ingested_at": "2024-04-02T03:04:05.000006+00:00",
            "source_url": "https://forecast.example/hourly",
            "execution_date": "2024-03-31",
        }
    }


def test_rejected_responses_are_quarantined_with_reason(spark, warehouse):
    responses = [
        make_response(1, "{}", status=500),
        make_response(2, "[]"),
        make_response(3, "{}", city="Alder"),
    ]
    report = landing.land(
        warehouse,
        make_responses_df(spark, responses),
        make_cities_df(spark, "alder"),
        "run",
    )
    assert report.answers_rejected == 3
    assert values(landing.quarantine(warehouse).read(), "response_id", "reason") == [
        (1, "failed"),
        (2, "malformed"),
        (3, "unknown_city"),
    ]
    assert landing.read_landed_files(warehouse).isEmpty()


def test_upsert_files_is_idempotent_and_preserves_other_documents(spark, warehouse):
    initial_df = files_of(
        spark,
        [
            make_landing_file("a"),
            make_landing_file("b", "birch"),
            make_landing_file("c", day=NEXT_DAY),
        ],
    )
    landing.upsert_files(warehouse, initial_df)
    partitions_before = landing.store(warehouse).partitions()
    landing.upsert_files(warehouse, initial_df)
    assert landing.store(warehouse).partitions() == partitions_before

    newer = make_landing_file("new", at="2024-04-01 00:00")
    stale = make_landing_file("", "birch", at="2024-01-01 00:00")
    landing.upsert_files(warehouse, files_of(spark, [newer, stale]))
    assert values(landing.read_landed_files(warehouse), "content") == ["b", "c", "new"]
    assert (
        landing.store(warehouse).partitions()[str(NEXT_DAY)]
        == partitions_before[str(NEXT_DAY)]
    )


def test_compaction_preserves_file_contents_exactly(spark, warehouse):
    # Synthetic, deliberately malformed file contents.
    contents = ["", " ", "\r\n\t", "\x00\u2028", '{"cut": "𝔷', "\ufeff{}", "\\u00e9"]
    rows = [make_landing_file(text, stamp=str(i)) for i, text in enumerate(contents)]
    files_df = files_of(
        spark, [*rows, make_landing_file("{}") | {"file_path": "elsewhere.json"}]
    )
    compaction.pack_files(warehouse, files_df)
    assert_same_rows(landing.read_landed_files(warehouse), files_df)
    assert set(landing.store(warehouse).partitions()) == {
        str(DAY),
        landing.UNDATED_PARTITION,
    }


def test_compaction_raises_on_archive_mismatch(spark, warehouse):
    landing.upsert_files(
        warehouse, files_of(spark, [make_landing_file("newer", at="2024-04-01 00:00")])
    )
    with pytest.raises(compaction.ArchiveMismatchError):
        compaction.pack_files(warehouse, files_of(spark, [make_landing_file("older")]))


def test_tree_scan_round_trips_city_names_and_reports_unreadable_files(spark, folder):
    name = "são tomé's + 50%: [x]"
    valid_file = make_landing_file(
        make_weather_json(
            make_hourly_times(), latitude=1.5, _metadata={"city": "other"}
        ),
        name,
    )
    # Synthetic, deliberately invalid file contents.
    invalid_files = [
        make_landing_file("", "empty"),
        make_landing_file("{", "cut"),
        make_landing_file(make_weather_json([1]), "numbers"),
    ]
    write_tree(files_of(spark, [valid_file, *invalid_files]), folder)

    scan = LandingTree(folder).scan()
    assert values(scan.documents, *scan.documents.columns) == [
        (
            valid_file["file_path"],
            name,
            DAY,
            parse_utc("2024-03-31 00:00"),
            1.5,
            None,
            24,
            "other",
        )
    ]
    assert values(scan.unreadable, "split(file_path, '/')[2]", "reason") == [
        ("cut", "malformed"),
        ("empty", "malformed"),
        ("numbers", "mistyped"),
    ]


def test_single_date_from_unescaped_tree_loads_into_bronze(spark, warehouse, tmp_path):
    for file in (
        make_landing_file(make_weather_json(), "são tomé"),
        make_landing_file(make_weather_json(), "são tomé", NEXT_DAY),
    ):
        path = Path(tmp_path, file["file_path"])
        path.parent.mkdir(parents=True)
        path.write_text(file["content"])
    tree = LandingTree(Folder.at(spark, tmp_path), escaped=False)
    cities_df = make_cities_df(spark, "são tomé")
    bronze.load(warehouse, tree.files_of(cities_df, [DAY]), cities_df)
    assert values(warehouse.bronze.read(), "source_file") == [
        make_landing_file("", "são tomé")["file_path"]
    ]


def test_tree_supports_long_non_ascii_city_name(spark, folder):
    name = "é" * 80
    write_tree(
        files_of(
            spark,
            [make_landing_file("{}", name), make_landing_file("", name, NEXT_DAY)],
        ),
        folder,
    )
    assert values(LandingTree(folder).scan().documents, "city") == [name]
    empty_file_df = LandingTree(folder).files_of(
        make_cities_df(spark, name), [NEXT_DAY]
    )
    assert values(empty_file_df, "content") == [""]
    assert LandingTree(folder).dates_of(make_cities_df(spark, name)) == [DAY, NEXT_DAY]


def test_missing_or_empty_tree_returns_no_files(spark, folder):
    assert LandingTree(folder).scan().documents.isEmpty()
    assert (
        LandingTree(folder.make())
        .files_of(make_cities_df(spark, "alder"), [DAY])
        .isEmpty()
    )


def test_write_tree_rejects_path_traversal(spark, folder):
    with pytest.raises(Exception, match="not a path below the root"):
        write_tree(
            files_of(
                spark, [make_landing_file("{}") | {"file_path": "../outside.json"}]
            ),
            folder,
        )
