"""Test the daily run, quality gate and backfills, including reruns and failure recovery."""

import json
from datetime import date
from unittest import mock

import pytest

from skyledger.audits import landed_files
from skyledger.layers import bronze, gold, landing, silver
from skyledger.operators.checks import DataQualityError
from skyledger.plans import reloads, tree_runs
from skyledger.plans.daily import daily_run, day_run
from skyledger.plans.refresh import build_refresh_run
from skyledger.sources.forecast_service import ForecastService
from skyledger.sources.landing_tree import LandingTree, write_tree
from skyledger.sources.tables import LogTable, SnapshotTable
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    make_response,
    make_bronze_df,
    make_cities_df,
    city,
    make_weather_json,
    files_of,
    make_hourly_times,
    make_landing_file,
    reading,
    make_responses_df,
    values,
    write_feed,
)
from tests.stops import stopped_at

DATES = [date(2024, 4, day) for day in (1, 2, 3)]


@pytest.fixture
def cities(spark):
    return make_cities_df(spark, "alder")


@pytest.fixture
def daily(spark, warehouse, cities):
    return day_run(
        warehouse,
        make_responses_df(
            spark, [make_response(1, make_weather_json(make_hourly_times()))]
        ),
        cities,
        DAY,
    )


def get_step_statuses(run):
    return [status for _, status in values(run.states(), "step_no", "status")]


def test_daily_run_builds_validated_gold_from_forecast_service(warehouse, cities):
    body = make_weather_json(make_hourly_times(), temps=list(range(24)))
    service = ForecastService("https://other.example", transport=lambda *_: (200, body))
    run = day_run(warehouse, service, cities, DAY)
    run.execute()

    assert get_step_statuses(run) == ["succeeded"] * 6
    assert values(warehouse.gold.read(), "avg_temp_celsius", "record_count") == [
        (11.5, 24)
    ]
    metadata = json.loads(landing.read_landed_files(warehouse).first().content)[
        "_metadata"
    ]
    assert metadata["source_url"] == service.url


def test_rerun_duplicates_bronze_and_changes_only_ingestion_time_in_gold(
    warehouse, daily
):
    daily.execute()
    gold_before = warehouse.gold.read().toArrow()
    daily.execute()

    assert warehouse.bronze.read().count() == 48
    assert_same_rows(
        warehouse.gold.read(), gold_before.drop_columns("last_ingested_at")
    )
    (last_ingested_at,) = values(warehouse.gold.read(), "last_ingested_at")
    assert last_ingested_at > gold_before["last_ingested_at"][0].as_py()


def test_committed_but_unlogged_load_is_not_repeated(warehouse, daily):
    with stopped_at(LogTable, "record", call=2):
        daily.execute()
    assert warehouse.bronze.read().count() == 24
    daily.execute()

    assert warehouse.bronze.read().count() == 24
    assert values(daily.states(), "attempt", "status") == [(1, "succeeded")] * 6


def test_layers_can_be_run_one_at_a_time(warehouse, daily):
    daily.only(layers=["landing", "bronze"]).execute()
    daily.only(layers=["silver"]).execute()
    assert silver.published(warehouse).count() == 24 and not warehouse.gold.is_built()
    daily.only(layers=["gold"], actions=["build"]).execute()
    assert warehouse.gold.read().count() == 1
    with pytest.raises(ValueError):
        daily.only(layers=["gold", "platinum"])


def test_quality_gate_keeps_previous_gold_until_checks_pass(spark, warehouse, cities):
    warehouse.bronze.append(make_bronze_df(spark, [reading()]), "clean")
    run = build_refresh_run(warehouse, cities)
    run.execute()

    warehouse.bronze.append(make_bronze_df(spark, [reading(city="birch")]), "stray")
    with pytest.raises(DataQualityError, match=r"accepted_values\(city\): 1"):
        run.execute()
    assert get_step_statuses(run) == ["succeeded", "failed", "skipped", "skipped"]
    assert values(warehouse.gold.read(), "city") == ["alder"]

    build_refresh_run(warehouse, make_cities_df(spark, "alder", "birch")).execute()
    assert values(warehouse.gold.read(), "city") == ["alder", "birch"]
    assert values(run.log.read().filter("step = 'build_silver'"), "attempt") == [1, 2]


def test_failed_gold_check_fails_run_without_rolling_back_gold(
    spark, warehouse, cities
):
    warehouse.bronze.append(make_bronze_df(spark, [reading(city=None)]), "nameless")
    run = build_refresh_run(warehouse, cities).only(layers=["gold"])
    with pytest.raises(DataQualityError):
        run.execute()
    assert get_step_statuses(run) == ["succeeded", "failed"]
    assert values(warehouse.gold.read(), "city") == [None]


def test_resumed_run_validates_rows_loaded_since_interruption(spark, warehouse, cities):
    run = build_refresh_run(warehouse, cities)
    with stopped_at(SnapshotTable, "adopt"):
        run.execute()
    warehouse.bronze.append(make_bronze_df(spark, [reading(city="birch")]), "stray")
    with pytest.raises(DataQualityError):
        run.execute()
    assert not warehouse.gold.is_built()


def test_interrupted_backfill_loads_each_date_exactly_once(spark, warehouse, cities):
    days = [date(2024, 3, day) for day in range(1, 6)]
    files_df = files_of(
        spark,
        [
            make_landing_file(make_weather_json(temps=[day.day]), day=day)
            for day in days
        ],
    )
    run = reloads.build_backfill_run(
        warehouse, files_df, cities, days[1], days[3], dates_per_load=1
    )
    with stopped_at(bronze, "load", call=2):
        run.execute()
    run.execute()

    assert values(warehouse.bronze.read(), "temperature_2m") == [2.0, 3.0, 4.0]
    assert values(warehouse.gold.read(), "avg_temp_celsius") == [4.0]


def test_load_missing_rows_completes_partial_load_and_is_idempotent(
    spark, warehouse, cities
):
    file = make_landing_file(make_weather_json([None, "a", "b", "b"]))
    loaded_rows = [reading(time, source_file=file["file_path"]) for time in (None, "a")]
    warehouse.bronze.append(
        make_bronze_df(spark, [*loaded_rows, reading("b", source_file=None)]), "stopped"
    )

    first_report = reloads.load_missing_rows(warehouse, files_of(spark, [file]), cities)
    second_report = reloads.load_missing_rows(
        warehouse, files_of(spark, [file]), cities
    )
    assert values(warehouse.bronze.read_part(first_report.name), "time") == ["b", "b"]
    assert second_report.rows_inserted == 0


def test_restart_at_any_step_of_last_date_preserves_its_readings(
    spark, warehouse, tmp_path
):
    # Every response also forecasts the last date, so repeating an older load would
    # supersede that date's readings.
    responses = [
        make_response(
            day.day,
            make_weather_json(
                make_hourly_times(day) + make_hourly_times(DATES[-1]),
                temps=[day.day] * 48,
            ),
            day=day,
        )
        for day in DATES
    ]
    data_dir = str(
        write_feed(tmp_path, cities=[city("alder")], forecast_responses=responses)
    )
    crash_points = [
        (landing, "land", 3),
        (bronze, "load_day", 1),
        (silver, "build", 1),
        (gold, "draft_checking_silver", 1),
        (SnapshotTable, "adopt", 1),
        (gold, "check", 1),
    ]
    for crash_point in crash_points:
        with stopped_at(*crash_point):
            daily_run(spark, data_dir, warehouse)
    for _ in range(2):
        daily_temps = values(
            daily_run(spark, data_dir, warehouse), "weather_date", "avg_temp_celsius"
        )
        assert daily_temps == [(day, day.day) for day in DATES]
        assert warehouse.bronze.read().count() == 3 * 48


def test_refresh_computes_silver_once_and_publishes_validated_snapshot(
    spark, warehouse, cities, monkeypatch
):
    warehouse.bronze.append(make_bronze_df(spark, [reading()]), "clean")
    published_spy = mock.Mock(wraps=silver.published)
    original_adopt = SnapshotTable.adopt

    def adopt_after_concurrent_load(table, draft):
        warehouse.bronze.append(make_bronze_df(spark, [reading(city="birch")]), "stray")
        return original_adopt(table, draft)

    monkeypatch.setattr(silver, "published", published_spy)
    monkeypatch.setattr(SnapshotTable, "adopt", adopt_after_concurrent_load)
    build_refresh_run(warehouse, cities).execute()
    assert published_spy.call_count == 1 and values(warehouse.gold.read(), "city") == [
        "alder"
    ]


def test_interrupted_landing_tree_run_resumes_from_failed_date(
    spark, warehouse, folder
):
    first_date, _, last_date = DATES
    files = [
        make_landing_file(
            make_weather_json(make_hourly_times(count=2)), day=first_date
        ),
        make_landing_file("", day=first_date, stamp="empty"),
        make_landing_file(make_weather_json(make_hourly_times(count=3)), day=last_date)
        | {"file_path": f"weather/raw/alder/{last_date}/_x"},
        make_landing_file(make_weather_json(), day=DAY),
    ]
    write_tree(files_of(spark, files), folder)
    run_args = (
        warehouse,
        LandingTree(folder),
        make_cities_df(spark, "alder", "birch"),
        [last_date, first_date],
    )
    with stopped_at(silver, "build", call=2):
        tree_runs.run_tree_dates(*run_args)
    result_df = tree_runs.run_tree_dates(*run_args)

    assert values(result_df, *result_df.columns) == [
        (first_date, "alder", 1, 1, 2, files[0]["file_path"], 2),
        (first_date, "birch", 0, 0, 0, None, 0),
        (last_date, "alder", 1, 0, 3, files[2]["file_path"], 3),
        (last_date, "birch", 0, 0, 0, None, 0),
    ]
    assert warehouse.bronze.read().count() == 5
    assert values(bronze.quarantine(warehouse).read(), "content", "reason") == [
        ("", "malformed")
    ]


def test_reruns_do_not_duplicate_quarantine_records(spark, warehouse, tmp_path):
    tables = {
        "forecast_responses": [make_response(1, None, status=None)],
        "landing_files": [make_landing_file("")],
    }
    data_dir = str(write_feed(tmp_path, cities=[city("alder")], **tables))
    for job in (landing.landing_ingest, landed_files.landing_file_audit) * 2:
        job(spark, data_dir, warehouse)
    assert landing.quarantine(warehouse).read().count() == 1
    assert bronze.quarantine(warehouse).read().count() == 1
