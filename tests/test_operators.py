"""Test the generic operators against hand-written or brute-force expected results."""

import math
import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from skyledger.operators.aligned import explode_aligned
from skyledger.operators.checks import (
    Check,
    DataQualityError,
    evaluate_checks,
    run_checks,
)
from skyledger.operators.components import connected_components
from skyledger.operators.latest import keep_latest
from skyledger.operators.lookup import lookup
from skyledger.operators.numbering import number_rows
from skyledger.operators.spans import merge_spans
from skyledger.operators.versions import (
    VersionSpec,
    build_versions,
    build_versions_in_blocks,
)
from skyledger.session import session_settings
from tests.compare import assert_same_rows
from tests.rows import make_df, parse_utc, values

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_explode_aligned_takes_row_count_from_first_array(spark):
    df = make_df(
        spark,
        "id times xs",
        (1, ["a", None], [1]),
        (2, ["b"], [2, 3]),
        (3, [], [4]),
        (4, None, [5]),
        (5, ["c"], None),
    )
    exploded_df = explode_aligned(df, {"times": "time", "xs": "x"})
    assert values(exploded_df, "id", "time", "x") == [
        (1, None, None),
        (1, "a", 1),
        (2, "b", 2),
        (5, "c", None),
    ]


def test_keep_latest_ranks_nulls_lowest_and_breaks_ties_by_remaining_columns(spark):
    df = make_df(
        spark,
        "key at note",
        ("a", None, "z"),
        ("a", 1, "b"),
        ("a", 1, "c"),
        (None, None, "n"),
    )
    latest_df = keep_latest(df, ["key"], ["at"])
    assert values(latest_df, "key", "at", "note") == [(None, None, "n"), ("a", 1, "c")]


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_on_large_dimension_spreads_skewed_key_across_partitions(spark, how):
    fact_df = spark.range(3000).selectExpr(
        "id", "nullif(if(id < 2000, 0, id % 50), 7) AS key"
    )
    dimension_df = spark.range(40).selectExpr("id AS key", "id * 10 AS detail")
    with session_settings(spark, NO_COALESCE_CONFIG):
        joined_df = lookup(fact_df, dimension_df, ["key"], spread_by="id", how=how)
        assert_same_rows(joined_df, fact_df.join(dimension_df, "key", how))
        partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
        assert max(values(partition_counts_df, "count")) < 1000


def test_row_numbers_are_consecutive_across_partitions(spark):
    with session_settings(spark, NO_COALESCE_CONFIG):
        numbered_df = number_rows(spark.range(1000), [desc("id")], "n")
    assert values(numbered_df, "n", "id") == [(n, 1000 - n) for n in range(1, 1001)]


def test_merge_spans_merges_within_max_step_of_any_earlier_span(spark):
    spans_df = make_df(
        spark, "key first_at last_at", (1, 0, 9), (1, 1, 2), (1, 11, 11), (1, 14, 15)
    )
    merged_df = merge_spans(spans_df, ["key"], count("*").alias("n"), max_step="2")
    assert values(merged_df, "first_at", "last_at", "n") == [(0, 11, 3), (14, 15, 1)]


def test_reverting_to_earlier_value_creates_new_version(spark):
    times = [parse_utc(f"2024-03-31 0{hour}:00") for hour in range(4)]
    observations = zip(
        [times[0], times[1], times[2], times[2], times[3]], "aaaba", [5, 5, 9, 6, 5]
    )
    df = make_df(spark, "key at file x", *(("k", *row) for row in observations))
    versions_df = build_versions(
        df, VersionSpec(["key"], "at", ["x"], tie_breakers=["file"])
    )
    assert values(versions_df, "version_no", "x", "valid_from", "valid_to") == [
        (1, 5, times[0], times[2]),
        (2, 6, times[2], times[3]),
        (3, 5, times[3], None),
    ]


@pytest.mark.parametrize("block_seconds", [1, 7, 1000])
def test_build_versions_in_blocks_matches_build_versions(spark, block_seconds):
    rng = random.Random(2)
    start = parse_utc("2024-03-31 00:00")

    def make_observation():
        observed_at = start + timedelta(seconds=rng.randrange(120))
        return (
            rng.randrange(5),
            observed_at,
            rng.choice("ab"),
            rng.choice([1, 1, 1, 1, 2, None]),
        )

    df = make_df(spark, "key at file x", *(make_observation() for _ in range(600)))
    spec = VersionSpec(["key"], "at", ["x"], tie_breakers=["file"])
    assert_same_rows(
        build_versions_in_blocks(df, spec, block_seconds), build_versions(df, spec)
    )


def test_evaluate_checks_counts_failures_for_each_check_type(spark):
    df = make_df(
        spark,
        "name x",
        ("ok", 0.0),
        ("OK", 5.0),
        ("OK", math.nan),
        (None, None),
        ("new", -1.0),
    )
    checks = [
        Check("not_null", "name"),
        Check("accepted_values", "name"),
        Check("in_range", "x", 0, 5),
        Check("in_range", "x", min_value=-1),
    ]
    report_df = evaluate_checks(
        df, checks, accepted=make_df(spark, "name", ("ok",), ("ok",))
    )
    assert values(
        report_df, "check_no", "checked_rows", "failures", "failing_rows", "passed"
    ) == [
        (0, 5, 1, 1, False),
        (1, 5, 2, 3, False),
        (2, 5, 2, 2, False),
        (3, 5, 0, 0, True),
    ]


def test_data_quality_error_lists_every_failed_check(spark):
    df = make_df(spark, "a b", (None, 1), (1, None))
    with pytest.raises(DataQualityError, match=r"not_null\(a\): 1, not_null\(b\): 1"):
        run_checks(df, [Check("not_null", "a"), Check("not_null", "b")]).enforce()


def test_connected_components_separates_long_chain_and_star(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges_df = make_df(spark, "a b", *chain, *star, *star, (5000, 5000))
    components = connected_components(edges_df).groupBy("component")
    summary_df = components.agg(F.min("node").alias("first"), count("*").alias("nodes"))
    assert values(summary_df, "first", "nodes") == [(0, 201), (1000, 100)]
