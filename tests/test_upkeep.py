"""Test that compaction, publishing, export and restore preserve data and keep it readable."""

import csv
import io
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from skyledger import catalog
from skyledger.audits import loads, revisions
from skyledger.layers import bronze, gold, silver
from skyledger.plans import compaction, publishing, reloads, restore
from skyledger.sources.folders import Folder
from skyledger.sources.warehouse import Warehouse
from tests import awkward_feed
from tests.compare import assert_same_rows
from tests.rows import (
    make_bronze_df,
    make_cities_df,
    reading,
    parse_utc,
    values,
    write_feed,
)
from tests.stops import stopped_at

CUTOFF = parse_utc("2024-03-11 00:00")


@pytest.fixture(scope="module")
def history(spark):
    return make_bronze_df(spark, awkward_feed.build_tables()["raw_weather_hourly"])


@pytest.mark.parametrize("hot_day_rows", [revisions.HOT_DAY_ROWS, 50])
def test_compaction_preserves_silver_and_archives_removed_rows(
    warehouse, history, hot_day_rows
):
    warehouse.bronze.append(history, "history")
    silver.publish_view(warehouse)
    compaction.compact_bronze(warehouse, CUTOFF, hot_day_rows)
    compacted = warehouse.bronze.read().toArrow()
    assert compacted.num_rows < history.count()
    assert_same_rows(silver.published(warehouse), silver.hourly(history))
    cutoff_day_df = warehouse.bronze.read().filter("time LIKE '2024-03-11T%'")
    assert_same_rows(
        compaction.read_compacted_day(warehouse, CUTOFF.date()), cutoff_day_df
    )

    compaction.compact_bronze(warehouse, CUTOFF)
    assert_same_rows(warehouse.bronze.read(), compacted)
    assert_same_rows(warehouse.bronze.read_with_archive(), history)


def test_compaction_does_not_change_historical_job_results(
    spark, warehouse, history, tmp_path
):
    jobs = [
        partial(gold.gold_as_of, day=CUTOFF.date()),
        revisions.reading_versions,
        revisions.gold_restatements,
        revisions.forecast_drift_by_lead,
        loads.landing_bronze_reconcile,
    ]
    feed_dir = str(write_feed(tmp_path, **awkward_feed.build_tables()))
    warehouse.bronze.append(history, "history")
    reloads.bronze_load_resume(spark, feed_dir, warehouse)
    results_before = [job(spark, feed_dir, warehouse).toArrow() for job in jobs]

    compaction.compact_bronze(warehouse, parse_utc("2999-01-01 00:00"))
    assert reloads.bronze_load_resume(spark, feed_dir, warehouse).isEmpty()
    for job, expected in zip(jobs, results_before):
        assert expected.num_rows
        assert_same_rows(job(spark, feed_dir, warehouse), expected, tolerance=1e-9)


def test_interrupted_compaction_preserves_original_table(spark, warehouse, history):
    warehouse.bronze.append(history, "history")
    with stopped_at(Folder, "move_to", call=2):
        compaction.compact_bronze(warehouse, CUTOFF)
    reopened = Warehouse(spark, warehouse.root.uri, warehouse.databases)
    assert_same_rows(reopened.bronze.read(), history)


def test_deleting_superseded_files_preserves_data_and_load_idempotency(
    spark, warehouse
):
    duplicates_df = make_bronze_df(spark, [reading()] * 2)
    warehouse.bronze.append(duplicates_df, "load")
    gold.build(warehouse)
    compaction.compact_bronze(warehouse, CUTOFF)
    gold.build(warehouse)

    superseded = catalog.list_superseded_folders(warehouse)
    assert len(superseded) == 2
    for folder in superseded:
        for file in Path(urlparse(folder.uri).path).rglob("*.parquet"):
            file.unlink()
    assert warehouse.bronze.append(duplicates_df, "load") == 0
    assert warehouse.bronze.read().count() == warehouse.gold.read().count() == 1


def test_publishing_quarantines_rows_that_would_fail_quality_checks(spark, warehouse):
    rows = [reading(), reading("noon"), reading(city=None), reading(city="Alder")]
    warehouse.bronze.append(make_bronze_df(spark, rows), "dirty")
    publishing.publish_with_quarantine(warehouse, make_cities_df(spark, "alder"))
    assert values(silver.quarantine(warehouse).read(), "city", "reason") == [
        (None, "null_city"),
        ("Alder", "unlisted_city"),
        ("alder", "malformed_time"),
    ]

    with stopped_at(gold, "check"):
        publishing.publish_with_quarantine(warehouse, make_cities_df(spark, "Alder"))
    assert values(warehouse.gold.read(), "city") == ["alder"]


def test_csv_export_round_trips_and_overwrites_previous_export(spark, history, folder):
    publishing.export_csv(
        gold.daily(silver.hourly(make_bronze_df(spark, [reading()]))), folder
    )
    daily_df = gold.daily(silver.hourly(history))
    publishing.export_csv(daily_df, folder)

    assert folder.names() == [f"report_month=2024-0{month}" for month in (1, 2, 3)]
    assert_same_rows(publishing.read_export(folder), daily_df)
    csv_files = Path(urlparse(folder.uri).path).rglob("*.csv")
    rows_per_file = [
        list(csv.DictReader(io.StringIO(file.read_text()))) for file in csv_files
    ]
    assert sum(map(len, rows_per_file)) == daily_df.count()


def test_restored_documents_round_trip_to_original_readings(
    spark, warehouse, history, folder
):
    cities_df = make_cities_df(spark, *awkward_feed.CITIES)
    readings_df = silver.hourly(history).join(cities_df, "city", "left_semi")
    restore.write_documents(restore.to_documents(readings_df), folder)
    bronze.load(
        warehouse, restore.to_landing_files(restore.read_documents(folder)), cities_df
    )
    # JSON cannot represent NaN or infinite coordinates.
    expected_df = readings_df.replace(
        [float("nan"), float("-inf")], None, ["latitude", "longitude"]
    )
    assert_same_rows(
        silver.published(warehouse), expected_df.drop("ingested_at", "source_file")
    )


@pytest.mark.parametrize("hot_day_rows", [revisions.HOT_DAY_ROWS, 50])
def test_version_history_reconstructs_point_in_time_silver(history, hot_day_rows):
    as_of = parse_utc("2024-03-10 00:00")
    bronze_as_of_df = history.filter(
        (history.ingested_at <= as_of) & history.city.isNotNull()
    )
    assert_same_rows(
        revisions.get_snapshot_as_of(
            revisions.build_version_history(history, hot_day_rows), as_of
        ),
        silver.hourly(bronze_as_of_df).select("city", "recorded_at", *silver.MEASURES),
    )


def test_only_new_loads_are_checked_for_malformed_times(spark, warehouse, monkeypatch):
    checked_times = []
    original_malformed = silver.malformed

    def spy_malformed(df):
        checked_times.append(values(df, "time"))
        return original_malformed(df)

    assert silver.quarantine_malformed(warehouse) == 0
    monkeypatch.setattr(silver, "malformed", spy_malformed)
    warehouse.bronze.append(make_bronze_df(spark, [reading("noon")] * 2), "first")
    assert silver.quarantine_malformed(warehouse) == 2
    warehouse.bronze.append(make_bronze_df(spark, [reading("dusk")]), "second")
    assert [silver.quarantine_malformed(warehouse) for _ in range(2)] == [3, 3]
    assert checked_times == [["noon", "noon"], ["dusk"]]

    compaction.bronze_compaction(spark, "unused", warehouse)
    silver.quarantine_malformed(warehouse)
    assert values(silver.quarantine(warehouse).read(), "time") == ["dusk", "noon"]
