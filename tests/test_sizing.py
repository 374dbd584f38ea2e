"""Test that large bronze scans scale task count, not task size, and shuffle rows packed by day."""

import time
from functools import partial
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pytest

from skyledger import crosscheck
from skyledger.audits import deployment, series
from skyledger.layers import gold, silver
from skyledger.plans import batches, bootstrap, object_store, restore, rollback
from skyledger.reports import dashboards, distribution, hourly, trends
from skyledger.session import session_settings
from skyledger.sources import sizing, tables
from skyledger.sources.feed import HISTORY, Feed
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.layers import stream_silver_upsert
from tests import awkward_feed
from tests.compare import assert_same_rows, run_sql
from tests.rows import DAY, make_bronze_df, reading, values, write_feed
from tests.test_query_plans import get_physical_plan

EXPECTED_TASKS = 16


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a synthetic feed whose history needs ``EXPECTED_TASKS`` tasks (two per core)."""
    data_dir = write_feed(tmp_path, **awkward_feed.build_tables())
    history_bytes = (data_dir / f"{HISTORY}.parquet").stat().st_size
    monkeypatch.setattr(sizing, "TASK_BYTES", history_bytes // EXPECTED_TASKS)
    return Feed(spark, str(data_dir))


def run_marker_stage(spark):
    """Run a marker stage and return its ID once the status tracker has recorded it.

    By then, all earlier stages have been recorded too.
    """
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.range(1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    for _ in range(600):
        if job_ids := sc.statusTracker().getJobIdsForGroup(job_group):
            return max(sc.statusTracker().getJobInfo(job_ids[0]).stageIds)
        time.sleep(0.05)
    raise TimeoutError(job_group)


def run_and_check_parallelism(job, feed, stages=1):
    """Run the job and return its result as an Arrow table.

    Assert that at least ``stages`` stages completed ``EXPECTED_TASKS`` or more tasks.
    """
    start_stage_id = run_marker_stage(feed.spark)
    result = job(feed.spark, feed.data_dir).toArrow()
    tracker = feed.spark.sparkContext.statusTracker()
    stage_infos = filter(
        None,
        map(tracker.getStageInfo, range(start_stage_id, run_marker_stage(feed.spark))),
    )
    assert (
        sum(stage.numCompletedTasks >= EXPECTED_TASKS for stage in stage_infos)
        >= stages
    )
    return result


def assert_parallelism_and_result(job, feed, stages=1, statement=None):
    expected = run_sql(
        crosscheck.load_sql(statement or job.__name__), Path(feed.data_dir)
    )
    assert_same_rows(
        run_and_check_parallelism(job, feed, stages), expected, tolerance=1e-9
    )


def count_shuffles_after_unpacking(df):
    after_unpacking, _ = get_physical_plan(df).split("Generate inline(filter(")
    return after_unpacking.count("Exchange")


def assert_no_shuffle_after_unpacking(job, feed):
    assert_parallelism_and_result(job, feed)
    with mock.patch.object(sizing, "TASK_BYTES", 1 << 30):
        assert count_shuffles_after_unpacking(job(feed.spark, feed.data_dir)) == 0


def test_sized_tasks_scales_with_input_keeps_smaller_splits_and_restores_config(
    spark, feed
):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    num_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    original_config = spark.conf.getAll
    with sizing.sized_tasks(feed.history.select("city")):
        assert int(spark.conf.get(split_size_key)) == sizing.TASK_BYTES
        assert int(spark.conf.get(num_partitions_key)) in (
            EXPECTED_TASKS,
            EXPECTED_TASKS + 1,
        )
    with session_settings(spark, {split_size_key: "7b"}), sizing.sized_tasks(
        feed.history
    ):
        assert spark.conf.get(split_size_key) == "7"
    assert spark.conf.getAll == original_config


def test_packing_preserves_one_reading_per_minute(spark):
    minutes = range(24 * 60)
    rows = [reading(f"{DAY}T{n // 60:02d}:{n % 60:02d}", float(n)) for n in minutes]
    stale_rows = [row | {"ingested_at": None, "temperature_2m": 9999.0} for row in rows]
    readings_df = silver.hourly(make_bronze_df(spark, rows + stale_rows))
    actual = values(
        readings_df, "weather_hour * 60 + minute(recorded_at)", "temperature_celsius"
    )
    assert actual == [(n, n) for n in minutes]


def test_initial_merge_has_no_shuffle_after_unpacking(feed, warehouse):
    with mock.patch.object(
        tables, "write_files", wraps=tables.write_files
    ) as write_spy:
        batches.merge_into_silver(warehouse, feed.history, "start")
    assert count_shuffles_after_unpacking(write_spy.call_args.args[0]) == 0


def test_silver_upsert_scales_task_count(feed):
    assert_parallelism_and_result(batches.silver_upsert, feed)


def test_object_store_publish_scales_task_count(feed):
    assert_parallelism_and_result(object_store.object_store_publish, feed, stages=2)


@pytest.mark.usefixtures("without_broadcast")
def test_large_rollback_scales_task_count_and_shuffles_only_candidate_rows(feed):
    with mock.patch.object(rollback, "lookup", wraps=rollback.lookup) as lookup_spy:
        assert_parallelism_and_result(rollback.bad_file_rollback, feed, stages=2)
    assert 0 < lookup_spy.call_args.args[0].count() < feed.history.count()


@pytest.mark.usefixtures("usual_names")
def test_bootstrap_scales_task_count_and_copies_history_without_shuffle(feed):
    with mock.patch.object(
        tables, "write_observing", wraps=tables.write_observing
    ) as write_spy:
        assert_parallelism_and_result(bootstrap.warehouse_bootstrap, feed)
    copy_plan = get_physical_plan(write_spy.call_args_list[0].args[0])
    assert "Sort [day" in copy_plan and "Exchange" not in copy_plan


def test_quality_checks_and_preceding_build_scale_task_count(feed):
    assert_parallelism_and_result(deployment.full_check_suite, feed, stages=2)
    assert_parallelism_and_result(silver.silver_checks, feed)


def test_data_dictionary_profiling_scales_task_count(feed):
    warehouse = Warehouse.over_history(feed)
    gold.build(warehouse)
    entries = run_and_check_parallelism(
        partial(deployment.data_dictionary, warehouse=warehouse), feed, stages=2
    )
    row_counts = {entry["layer"]: entry["row_count"] for entry in entries.to_pylist()}
    assert row_counts["bronze"] == feed.history.count()
    assert row_counts["silver"] == silver.hourly(feed.history).count()


def test_diurnal_profile_has_no_shuffle_after_unpacking(feed):
    assert_no_shuffle_after_unpacking(trends.diurnal_profile, feed)


def test_sample_is_hash_partitioned_and_independent_of_task_count(feed):
    expected_df = distribution.sample_per_city(feed.history)
    assert "hashpartitioning(_place" in get_physical_plan(expected_df)
    assert_same_rows(
        run_and_check_parallelism(distribution.audit_sample, feed), expected_df
    )


def test_document_export_scales_task_count_and_compresses_output(feed, folder):
    assert_parallelism_and_result(restore.silver_to_documents, feed)
    readings_df = silver.hourly(make_bronze_df(feed.spark, [reading()]))
    restore.write_documents(restore.to_documents(readings_df), folder)
    (output_path,) = restore.read_documents(folder).inputFiles()
    assert output_path.endswith(".json.gz")


def test_city_scorecard_has_no_shuffle_after_unpacking(feed):
    assert_no_shuffle_after_unpacking(dashboards.city_scorecard, feed)


def test_micro_batch_is_partitioned_by_size_before_merge(feed):
    with mock.patch.object(
        batches, "merge_into_silver", wraps=batches.merge_into_silver
    ) as merge_spy:
        assert_parallelism_and_result(
            stream_silver_upsert, feed, statement="silver_hourly"
        )
    assert merge_spy.call_args.args[1].rdd.getNumPartitions() >= EXPECTED_TASKS


@pytest.mark.parametrize(
    "job", ["monthly_rollup", "daily_city_ranking", "map_grid_daily"]
)
def test_dashboards_over_daily_aggregates_scale_task_count(feed, job):
    assert_parallelism_and_result(getattr(dashboards, job), feed)


def test_gap_filling_has_no_shuffle_after_unpacking(feed):
    assert_no_shuffle_after_unpacking(hourly.gap_filled_hours, feed)


@pytest.mark.parametrize(
    "job", ["monthly_degree_days", "rolling_week_trend", "dew_point_daily"]
)
def test_trends_over_daily_aggregates_scale_task_count(feed, job):
    assert_parallelism_and_result(getattr(trends, job), feed)


def test_spike_detection_has_no_shuffle_after_unpacking(feed):
    assert_no_shuffle_after_unpacking(series.spikes_and_flatlines, feed)


def test_gold_incremental_refresh_scales_task_count(feed):
    assert_parallelism_and_result(batches.gold_incremental_refresh, feed, stages=2)


def test_quantiles_count_every_reading_across_tasks(feed):
    rows = run_and_check_parallelism(
        distribution.approx_reading_quantiles, feed
    ).to_pylist()
    overall_counts = [row["readings"] for row in rows if row["weather_date"] is None]
    assert overall_counts == [silver.hourly(feed.history).count()] * 2
