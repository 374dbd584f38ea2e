"""Test the physical plan properties that the jobs need in order to scale."""

import io
import re
from contextlib import redirect_stdout
from datetime import timedelta
from unittest import mock

import pytest

from skyledger.layers import bronze, gold, landing, silver
from skyledger.layers.city_days import CityDays
from skyledger.plans import batches, compaction
from skyledger.plans.bootstrap import bootstrap
from skyledger.plans.reloads import build_backfill_run
from skyledger.reports import dashboards, distribution
from skyledger.session import session_settings
from skyledger.sources.feed import HISTORY, Feed
from skyledger.sources.warehouse import Warehouse
from tests.rows import DAY, make_bronze_df, reading, parse_utc


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return Feed(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def view(feed):
    return silver.published(Warehouse.over_history(feed))


def get_physical_plan(df):
    """Return the physical plan as text, with the final operator listed first."""
    explain_config = {"spark.sql.maxMetadataStringLength": "10000"}
    with session_settings(df.sparkSession, explain_config), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def test_gold_partially_deduplicates_before_its_only_shuffle(view):
    _, before_shuffle = get_physical_plan(gold.daily(view)).split("Exchange")
    assert "partial_max(struct(" in before_shuffle


def test_city_and_date_filters_run_before_shuffle(view):
    plan = get_physical_plan(view.filter(f"city = 'alder' AND weather_date = '{DAY}'"))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "Filter" not in after_shuffle and str(DAY) in before_shuffle
    assert re.search(
        r"PushedFilters: .*IsNotNull\(temperature_2m\).*EqualTo\(city,alder\)", plan
    )


def test_flatten_avoids_shuffle_and_parses_each_document_once(feed):
    documents_df = bronze.get_loadable_documents(feed.landing_files, feed.cities)
    plan = get_physical_plan(
        bronze.flatten(documents_df.withColumnRenamed("landed_at", "ingested_at"))
    )
    assert "hashpartitioning" not in plan and "Python" not in plan
    assert len(re.findall(r"from_json\([^ ]*relative_humidity_2m", plan)) == 1


@pytest.mark.usefixtures("without_broadcast")
def test_joins_respect_broadcast_threshold(feed, view):
    affected_days = CityDays.of(silver.usable(feed.arrivals))
    assert "Broadcast" not in get_physical_plan(
        bronze.get_loadable_documents(feed.landing_files, feed.cities)
    )
    assert "Broadcast" not in get_physical_plan(
        affected_days.inside(view)
    ) + get_physical_plan(affected_days.narrow(feed.history))


def test_refresh_pushes_down_affected_date_range(spark, feed):
    affected_days = CityDays.of(silver.usable(make_bronze_df(spark, [reading()])))
    plan = get_physical_plan(silver.hourly(affected_days.narrow(feed.history)))
    assert f"GreaterThanOrEqual(time,{DAY}), LessThanOrEqual(time,{DAY}~)" in plan


def test_logical_date_filter_prunes_landing_partitions(feed, warehouse):
    landing.upsert_files(warehouse, feed.landing_files)
    filtered_df = bronze.filter_files_by_dates(landing.store(warehouse).read(), [DAY])
    for files_df in (landing.read_landed_files(warehouse, DAY), filtered_df):
        assert re.search(
            rf"\(1 paths\)\[\S*/logical_date={DAY}\]", get_physical_plan(files_df)
        )


def test_daily_load_and_backfill_push_down_date_filters(feed, warehouse, monkeypatch):
    mock_load = mock.Mock(return_value=bronze.LoadReport("load", 1, 0, 1, 0))
    monkeypatch.setattr(bronze, "load", mock_load)
    bronze.load_day(warehouse, feed.landing_files, feed.cities, DAY)
    backfill = build_backfill_run(
        warehouse, feed.landing_files, feed.cities, DAY - timedelta(1), DAY
    )
    backfill.only(layers=["bronze"]).execute()

    assert mock_load.call_count == 2
    for call in mock_load.call_args_list:
        assert re.search(
            rf"PushedFilters: .*Contains\(file_path,/{DAY}/\)",
            get_physical_plan(call.args[1]),
        )


def test_silver_date_filter_is_pushed_down_before_and_after_compaction(feed, warehouse):
    def assert_filter_pushed_down():
        day_df = silver.published(warehouse).filter(f"weather_date = '{DAY}'")
        assert re.search(
            rf"PushedFilters: .*EqualTo\(weather_date,{DAY}\)",
            get_physical_plan(day_df),
        )

    bootstrap(warehouse, feed.path(HISTORY))
    assert_filter_pushed_down()
    compaction.compact_bronze(warehouse, parse_utc("2024-03-18 00:00"))
    assert_filter_pushed_down()


def test_date_range_is_pushed_down_when_reading_history_in_place(spark, feed, view):
    day = DAY - timedelta(20)
    readings_df = silver.silver_hourly(spark, feed.data_dir, first=day, last=day)
    assert (
        f"GreaterThanOrEqual(time,{day}), LessThanOrEqual(time,{day}~)"
        in get_physical_plan(readings_df)
    )
    assert readings_df.count() == view.filter(f"weather_date = '{day}'").count() > 0


def test_date_filter_prunes_stored_silver_partitions(spark, warehouse):
    two_days_df = make_bronze_df(spark, [reading(), reading("2024-01-01T00:00")])
    batches.merge_into_silver(warehouse, two_days_df, "start")
    plan = get_physical_plan(
        batches.stored_silver(warehouse).read().filter(f"weather_date = '{DAY}'")
    )
    assert re.search(rf"\(1 paths\)\[\S*/slice={DAY}_0_of_1\]", plan)


def test_sample_per_city_applies_group_limit_before_shuffle(feed):
    plan = get_physical_plan(distribution.sample_per_city(feed.history))
    assert re.search(r"WindowGroupLimit .* 24, Partial", plan)


def test_leader_boards_apply_group_limit_before_shuffle(feed, view):
    plan = get_physical_plan(dashboards.leader_boards(view, feed.cities))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
