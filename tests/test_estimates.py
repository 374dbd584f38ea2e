"""Tests that validate sketches and samples against exact results."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from skyledger import crosscheck
from skyledger.audits import coverage
from skyledger.layers import silver
from skyledger.reports import distribution
from skyledger.sources.feed import Feed
from tests.compare import assert_same_rows, run_sql, sorted_rows
from tests.rows import make_bronze_df, make_hourly_times, reading, values


@pytest.fixture(scope="module")
def exact_silver(data_dir):
    return run_sql(crosscheck.load_sql("silver_hourly"), data_dir)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, exact_silver
):
    silver_pdf = exact_silver.to_pandas()
    measure_columns = dict(zip(("temperature", "humidity"), silver.MEASURES))
    estimates = distribution.approx_reading_quantiles(spark, str(data_dir)).collect()

    assert len(estimates) == 2 * (
        silver_pdf.weather_date.nunique() + (len(silver_pdf) > 0)
    )
    for row in estimates:
        group_pdf = (
            silver_pdf[silver_pdf.weather_date == row.weather_date]
            if row.weather_date
            else silver_pdf
        )
        sorted_values = np.sort(group_pdf[measure_columns[row.measure]])
        ranks = np.arange(1, len(sorted_values) + 1)
        count = len(sorted_values)
        assert row.readings == count
        for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert (
                estimate
                in sorted_values[abs(ranks - quantile * count) <= 0.01 * count + 1]
            )


def test_approx_coverage_is_within_five_percent(spark, data_dir):
    exact = run_sql(crosscheck.load_sql("exact_load_coverage"), data_dir)
    estimated = coverage.approx_load_coverage(spark, str(data_dir)).toArrow()
    assert estimated.column_names == exact.column_names
    for actual, expected in zip(
        sorted_rows(estimated), sorted_rows(exact), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_high_cardinality_sketch_is_accurate_and_ignores_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "string(id DIV 24) AS city",
        "string(id % 24) AS time",
        "timestamp_seconds(0) AS ingested_at",
        "'a.json' AS source_file",
    )
    without_duplicates, with_duplicates = (
        values(
            coverage.estimate_daily_coverage(coverage.build_load_sketches(input_df)),
            "city_hours",
        )
        for input_df in (df, df.union(df).repartition(5))
    )
    assert without_duplicates == with_duplicates == pytest.approx([200_000], rel=0.05)


def test_range_coverage_counts_reloaded_hours_once(spark):
    load_counts = {"2024-04-01 00:00": 24, "2024-04-02 00:00": 5, "2024-04-03 23:59": 7}
    rows = [
        reading(time, loaded=ts)
        for ts, count in load_counts.items()
        for time in make_hourly_times(count=count)
    ]
    sketches_df = coverage.build_load_sketches(make_bronze_df(spark, rows))
    estimate_df = coverage.estimate_range_coverage(
        sketches_df, date(2024, 4, 2), date(2024, 4, 3)
    )
    assert values(estimate_df, "row_count", "files", "city_hours") == [(12, 1, 7)]


def test_audit_sample_is_stratified_unbiased_and_deterministic(
    spark, data_dir, exact_silver
):
    sample = distribution.audit_sample(spark, str(data_dir)).toArrow()
    projected = exact_silver.select(sample.column_names[:-1])
    population = [row for row in sorted_rows(projected) if row[0] is not None]
    city_counts = Counter(row[0] for row in population)
    seen = Counter()
    percentile_ranks = {}
    for row in population:
        percentile_ranks[(*row, city_counts[row[0]])] = (
            seen[row[0]] + 0.5
        ) / city_counts[row[0]]
        seen[row[0]] += 1

    sampled_rows = set(sorted_rows(sample))
    assert Counter(row[0] for row in sampled_rows) == {
        city: min(24, n) for city, n in city_counts.items()
    }
    assert abs(
        sum(percentile_ranks[row] - 0.5 for row in sampled_rows)
    ) <= 1.5 * math.sqrt(len(sampled_rows))

    history_df = Feed(spark, str(data_dir)).history
    duplicated_df = history_df.union(history_df).repartition(7)
    assert_same_rows(distribution.sample_per_city(duplicated_df), sample)
