"""Test that streams match their batch results despite out-of-order data, crashes and restarts."""

import random
from datetime import date
from functools import partialmethod

import pytest

from skyledger import crosscheck
from skyledger.sources.feed import ARRIVALS, HISTORY, LANDING_FILES, Feed
from skyledger.streaming import layers, micro_batches, monitors
from tests import awkward_feed
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    DAY,
    make_hourly_times,
    reading,
    parse_utc,
    values,
    write_feed,
    write_table,
)
from tests.stops import SimulatedCrashError

STREAMS = [
    (layers.stream_landing_to_bronze, LANDING_FILES, "flattened_documents"),
    (layers.stream_silver_upsert, HISTORY, "silver_hourly"),
    (layers.stream_gold_daily, ARRIVALS, "stream_gold_daily"),
    (layers.stream_replay_filter, ARRIVALS, "stream_replay_filter"),
    (monitors.stream_load_monitor, HISTORY, "stream_load_monitor"),
    (monitors.stream_load_bursts, ARRIVALS, "stream_load_bursts"),
    (monitors.stream_day_completion, ARRIVALS, "stream_day_completion"),
]


@pytest.fixture
def deliver(tmp_path):
    """Return a function that appends one Parquet file to a feed table in ``tmp_path``."""

    def append_file(table, rows):
        table_dir = tmp_path / f"{table}.parquet"
        write_table(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows
        )

    return append_file


def crash_after_first_batch(monkeypatch):
    """Make the stream crash after its first micro-batch is applied but before it is committed."""
    original_start = micro_batches.start

    def start_with_crash(stream, warehouse, job, apply_batch, *options):
        def apply_and_crash(batch_df, batch_name):
            apply_batch(batch_df, batch_name)
            raise SimulatedCrashError("stopped on purpose")

        return original_start(stream, warehouse, job, apply_and_crash, *options)

    monkeypatch.setattr(micro_batches, "start", start_with_crash)


@pytest.mark.parametrize(
    "job, table, statement", STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_stream_matches_batch_result_with_out_of_order_and_replayed_input(
    spark, warehouse, tmp_path, deliver, monkeypatch, job, table, statement
):
    tables = awkward_feed.build_tables()
    rows = random.Random(8).sample(tables[table], len(tables[table]))
    monkeypatch.setattr(Feed, "stream", partialmethod(Feed.stream, batch_bytes=1))
    deliver("cities", tables["cities"])

    deliver(table, rows[0::3])
    job(spark, str(tmp_path), warehouse)
    deliver(table, rows[1::3])
    with monkeypatch.context() as crash_patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        crash_after_first_batch(crash_patch)
        job(spark, str(tmp_path), warehouse)
    deliver(table, rows[2::3])

    expected = run_sql(
        crosscheck.load_sql(statement), write_feed(tmp_path / "all", **tables)
    )
    assert expected.num_rows
    assert_same_rows(job(spark, str(tmp_path), warehouse), expected)


def test_late_load_merges_two_sessions_across_midnight(
    spark, warehouse, tmp_path, deliver
):
    def ingest_and_get_bursts(*load_times):
        deliver(
            ARRIVALS,
            [reading(loaded=load_time, batch_date=DAY) for load_time in load_times],
        )
        bursts_df = monitors.stream_load_bursts(spark, str(tmp_path), warehouse)
        return values(bursts_df, "first_at", "last_at", "row_count")

    first_at = parse_utc("2024-03-30 23:50")
    last_at = parse_utc("2024-03-31 00:10")
    assert ingest_and_get_bursts(first_at, first_at, last_at) == []
    assert ingest_and_get_bursts("2024-03-31 00:00", "2024-03-31 00:20:00.000001") == [
        (first_at, last_at, 4)
    ]


def test_day_completion_is_emitted_once_when_last_hour_arrives(
    spark, warehouse, tmp_path, deliver
):
    def ingest_and_get_completions(times):
        deliver(
            ARRIVALS, [reading(time, batch_date=date(2024, 4, 1)) for time in times]
        )
        completions_df = monitors.stream_day_completion(spark, str(tmp_path), warehouse)
        return values(completions_df, "weather_date", "announced_at")

    assert ingest_and_get_completions(make_hourly_times(count=23) * 2) == []
    (completion,) = ingest_and_get_completions([f"{DAY}T23:30"])
    assert ingest_and_get_completions(make_hourly_times()) == [completion]
