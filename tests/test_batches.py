"""Tests that incremental jobs match a full rebuild after interruptions and reruns."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from skyledger.layers import city_days, gold, silver
from skyledger.plans import batches, publishing
from skyledger.reports.dashboards import gold_newest_first
from skyledger.schemas import SchemaMismatchError
from skyledger.sources.folders import Folder
from skyledger.sources.tables import LogTable, PartitionedTable, SnapshotTable
from skyledger.streaming.layers import stream_gold_daily
from tests import awkward_feed
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    MIDNIGHT,
    make_arrivals_df,
    make_bronze_df,
    reading,
    values,
    write_feed,
)
from tests.stops import stopped_at

MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)
PREVIOUS_MIDNIGHT = "2024-03-30T00:00"
LATER = "2024-04-01 00:00"


@pytest.fixture(scope="module")
def history(spark):
    return make_bronze_df(spark, awkward_feed.build_tables()["raw_weather_hourly"])


@pytest.fixture(scope="module")
def arrivals(spark):
    return make_arrivals_df(spark, awkward_feed.build_tables()["raw_weather_arrivals"])


def test_appended_but_unlogged_batch_is_not_duplicated_on_retry(spark, warehouse):
    pending_df = make_arrivals_df(
        spark, [reading(batch_date=day) for day in (MONDAY, TUESDAY, TUESDAY)]
    )
    with stopped_at(LogTable, "record", call=2):
        batches.append_batches(warehouse, pending_df)
    for _ in range(2):
        batches.append_batches(warehouse, pending_df)

    log = values(
        batches.load_log(warehouse).read(), "batch_date", "rows_appended", "table_rows"
    )
    assert log == [(MONDAY, 1, 1), (TUESDAY, 2, 3)]
    assert warehouse.bronze.read().count() == 3


def test_batch_with_column_type_mismatch_is_rejected(warehouse, arrivals):
    mistyped_df = arrivals.withColumn(
        "temperature_2m", col("temperature_2m").cast("string")
    )
    with pytest.raises(SchemaMismatchError, match="temperature_2m"):
        batches.append_batches(warehouse, mistyped_df)
    assert warehouse.bronze.read().isEmpty()


def test_merge_updates_only_when_incoming_row_ranks_strictly_higher(spark, warehouse):
    existing_rows = [
        reading(city=name) for name in ("corrected", "repeated", "stale")
    ] + [reading(PREVIOUS_MIDNIGHT)]
    batch = [
        reading(city="corrected", temp=1.0, loaded=LATER),
        reading(city="new"),
        reading(city="repeated"),
        reading(city="stale", temp=99.0, loaded=None),
        reading("noon"),
    ]
    batches.merge_into_silver(warehouse, make_bronze_df(spark, existing_rows), "start")
    table = batches.stored_silver(warehouse)
    partitions_before = table.partitions()
    batches.merge_into_silver(warehouse, make_bronze_df(spark, batch), "batch")

    merged_df = table.read().filter(col("weather_date") == DAY)
    assert values(
        merged_df, "city", "temperature_celsius", "inserted_by", "written_by"
    ) == [
        ("corrected", 1.0, "start", "batch"),
        ("new", 20.0, "batch", "batch"),
        ("repeated", 20.0, "start", "start"),
        ("stale", 20.0, "start", "start"),
    ]
    assert (
        table.partitions()["2024-03-30_0_of_1"]
        == partitions_before["2024-03-30_0_of_1"]
    )
    assert values(batches.merge_quarantine(warehouse).read(), "time") == ["noon"]


@pytest.mark.usefixtures("without_broadcast")
def test_interrupted_reverse_order_merge_matches_full_rebuild(
    warehouse, history, arrivals
):
    reversed_batches = [
        *reversed(batches.split_daily_batches(arrivals)),
        (history, "history"),
    ]

    def merge_all():
        for batch_df, name in reversed_batches:
            batches.merge_into_silver(warehouse, batch_df, name, slice_rows=300)

    with stopped_at(PartitionedTable, "replace", call=2):
        merge_all()
    merge_all()

    combined_df = history.union(arrivals.drop("batch_date"))
    assert_same_rows(
        batches.stored_silver(warehouse).read(), silver.hourly(combined_df)
    )
    assert_same_rows(
        batches.merge_quarantine(warehouse).read(), silver.malformed(combined_df)
    )


def test_merge_rewrites_only_slices_with_changed_rows(spark, warehouse):
    initial_df = make_bronze_df(spark, [reading(city=str(i)) for i in range(40)])
    batches.merge_into_silver(warehouse, initial_df, "start", slice_rows=10)
    table = batches.stored_silver(warehouse)
    files_before = set(table.read().inputFiles())
    batches.merge_into_silver(warehouse, initial_df, "repeats")
    assert len(files_before) == 4 and set(table.read().inputFiles()) == files_before

    batches.merge_into_silver(
        warehouse, make_bronze_df(spark, [reading(city="7", loaded=LATER)]), "one"
    )
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert values(table.read(), "written_by") == ["one"] + ["start"] * 39


def test_city_days_over_broadcast_limit_still_filter_bronze(spark, monkeypatch):
    monkeypatch.setattr(city_days, "MAX_BROADCAST_BYTES", 3000)
    names = [None, *map(str, range(1000))]
    df = make_bronze_df(
        spark,
        [
            reading(time, city=n)
            for n in names
            for time in (PREVIOUS_MIDNIGHT, MIDNIGHT)
        ],
    )
    predicate = f"(time = '{MIDNIGHT}' OR city IS NULL OR city LIKE '%7')"
    affected_keys = city_days.CityDays.of(silver.usable(df.filter(predicate)))

    assert not affected_keys.small
    assert_same_rows(affected_keys.narrow(df).filter(predicate), df.filter(predicate))
    assert affected_keys.narrow(df).filter(f"NOT {predicate}").count() < 90


def test_refresh_removes_superseded_coordinates_from_gold(spark, warehouse):
    warehouse.bronze.append(
        make_bronze_df(spark, [reading(city=None), reading(PREVIOUS_MIDNIGHT)]), "start"
    )
    gold.refresh_incremental(warehouse)
    files_before = warehouse.gold.read().inputFiles()
    relocated_row = reading(city=None, latitude=11.0, loaded=LATER, batch_date=MONDAY)
    batches.refresh_gold_by_batch(warehouse, make_arrivals_df(spark, [relocated_row]))

    assert values(warehouse.gold.read(), "city", "latitude") == [
        (None, 11.0),
        ("alder", 10.0),
    ]
    (unchanged_file,) = set(files_before) & set(warehouse.gold.read().inputFiles())
    assert "2024-03-30" in unchanged_file
    assert spark.catalog.getTable(warehouse.gold.name).tableType != "VIEW"


@pytest.mark.usefixtures("without_broadcast")
def test_gold_matches_full_rebuild_after_failures_before_and_during_refresh(
    warehouse, history, arrivals
):
    warehouse.bronze.append(history, "history")
    with stopped_at(SnapshotTable, "patch"):
        batches.refresh_gold_by_batch(warehouse, arrivals)
    with stopped_at(Folder, "move_to", call=3):
        batches.refresh_gold_by_batch(warehouse, arrivals)
    for _ in range(2):
        batches.refresh_gold_by_batch(warehouse, arrivals)

    combined_df = history.union(arrivals.drop("batch_date"))
    assert_same_rows(warehouse.bronze.read(), combined_df)
    assert_same_rows(warehouse.gold.read(), gold.daily(silver.hourly(combined_df)))


def test_all_writers_and_readers_share_one_gold_table(
    spark, warehouse, history, arrivals, tmp_path
):
    feed_dir = str(write_feed(tmp_path, **awkward_feed.build_tables()))
    combined_df = history.union(arrivals.drop("batch_date"))
    expected = gold.daily(silver.hourly(combined_df)).toArrow()
    warehouse.bronze.append(history, "history")
    gold.build(warehouse)

    for writer in (batches.gold_incremental_refresh, stream_gold_daily):
        assert_same_rows(writer(spark, feed_dir, warehouse), expected)
        for reader in (gold_newest_first, publishing.gold_report_export):
            assert_same_rows(reader(spark, feed_dir, warehouse), expected)
    assert_same_rows(warehouse.bronze.read(), combined_df)
