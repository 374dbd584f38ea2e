"""Tests for the bronze, silver and gold layers against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from skyledger import schemas
from skyledger.layers import bronze, gold, silver
from tests import awkward_feed
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    MIDNIGHT,
    make_bronze_df,
    make_cities_df,
    make_weather_json,
    files_of,
    make_hourly_times,
    make_landing_file,
    reading,
    parse_utc,
    values,
)

LATER = "2024-04-01 00:00"


@pytest.fixture
def load(spark, warehouse):
    """Return a helper that loads files for ``DAY`` into bronze for cities alder and birch."""

    def run(*files, **options):
        cities_df = make_cities_df(spark, "alder", "birch")
        return bronze.load_day(
            warehouse, files_of(spark, files), cities_df, DAY, **options
        )

    return run


@pytest.fixture
def silver_of(spark):
    return lambda *rows: silver.hourly(make_bronze_df(spark, rows))


class TestBronze:
    def test_emits_one_row_per_time_regardless_of_measure_array_lengths(
        self, load, warehouse
    ):
        times = ["a", None, "a"]
        report = load(
            make_landing_file(
                make_weather_json(times, temps=[1.5], humidities=[10, 20, 30, 40])
            )
        )
        rows = values(
            warehouse.bronze.read(), "relative_humidity_2m", "time", "temperature_2m"
        )
        assert rows == [(10.0, "a", 1.5), (20.0, None, None), (30.0, "a", None)]
        assert (report.files_processed, report.rows_inserted) == (1, 3)

    def test_missing_coordinate_defaults_to_config_and_explicit_null_is_preserved(
        self, load, warehouse
    ):
        load(
            make_landing_file(make_weather_json(latitude=None)),
            make_landing_file(make_weather_json(longitude=3), "birch"),
        )
        assert values(warehouse.bronze.read(), "city", "latitude", "longitude") == [
            ("alder", None, 20.0),
            ("birch", 10.0, 3.0),
        ]

    def test_city_and_date_are_derived_from_file_path(self, load, warehouse):
        content = make_weather_json(["2020-01-01T00:00"], _metadata={"city": "birch"})
        expected_file = make_landing_file(content)
        other_files = [
            make_landing_file(content, "Alder"),
            make_landing_file(content, "alders"),
        ]
        load(
            expected_file,
            *other_files,
            make_landing_file(content, day=date(2024, 3, 30))
        )
        rows = values(warehouse.bronze.read(), "city", "source_file")
        assert rows == [("alder", expected_file["file_path"])]

    def test_reload_appends_with_later_ingestion_timestamp(self, load, warehouse):
        load(make_landing_file(make_weather_json()))
        load(make_landing_file(make_weather_json()))
        first, second = values(warehouse.bronze.read(), "ingested_at")
        assert first < second

    def test_quarantines_unreadable_files_and_loads_valid_files(self, load, warehouse):
        # The truncated and mistyped documents are synthetic test data.
        mistyped_file = make_landing_file(make_weather_json(temps=["warm"]), stamp="2")
        report = load(
            make_landing_file(make_weather_json()),
            make_landing_file("{", stamp="1"),
            mistyped_file,
        )
        assert (
            report.files_processed,
            report.files_rejected,
            report.rows_inserted,
        ) == (1, 2, 1)
        assert values(bronze.quarantine(warehouse).read(), "reason", "content") == [
            ("malformed", "{"),
            ("mistyped", mistyped_file["content"]),
        ]

    def test_strict_load_fails_before_appending(self, load, warehouse):
        with pytest.raises(bronze.UnreadableFilesError):
            load(
                make_landing_file(make_weather_json()),
                make_landing_file("", "birch"),
                strict=True,
            )
        assert warehouse.bronze.read().isEmpty()

    def test_date_without_files_only_logs_warning(self, load, warehouse, caplog):
        assert load().rows_inserted == 0
        assert "2 cities" in caplog.text and "nothing to load" in caplog.text
        assert warehouse.bronze.read().columns == schemas.BRONZE.names


class TestSilver:
    def test_deduplication_prefers_latest_ingestion_then_source_file(self, silver_of):
        silver_df = silver_of(
            reading(temp=9.0, loaded=None, source_file="z"),
            reading(temp=8.0, source_file="z"),
            reading(temp=7.0, loaded=LATER, source_file="a"),
            reading(temp=1.0, loaded=LATER, source_file="b"),
        )
        assert values(silver_df, "temperature_celsius") == [1.0]

    def test_incomplete_reload_does_not_overwrite_valid_reading(self, silver_of):
        reloads = [
            reading(temp=temp, loaded=LATER) for temp in (None, math.nan, -math.inf)
        ]
        silver_df = silver_of(
            reading(), *reloads, reading(temp=5.0, humidity=None, loaded=LATER)
        )
        assert values(silver_df, *silver.MEASURES) == [(20.0, 50.0)]

    def test_city_key_comparison_is_exact_and_null_safe(self, silver_of):
        names = [None, "Alder", "alder", "alder "]
        assert (
            values(silver_of(*(reading(city=name) for name in names * 2)), "city")
            == names
        )

    def test_date_and_hour_use_local_time(self, silver_of):
        times = ["2024-03-09T23:59", "2024-03-10T00:00", "2024-03-10T02:30"]
        silver_df = silver_of(*map(reading, times))
        assert values(silver_df, "recorded_at", "weather_date", "weather_hour") == [
            (datetime(2024, 3, 9, 23, 59), date(2024, 3, 9), 23),
            (datetime(2024, 3, 10, 0, 0), date(2024, 3, 10), 0),
            (datetime(2024, 3, 10, 2, 30), date(2024, 3, 10), 2),
        ]

    def test_view_matches_dataframe_transformation(self, spark, warehouse):
        bronze_df = make_bronze_df(
            spark, awkward_feed.build_tables()["raw_weather_hourly"]
        )
        warehouse.bronze.append(bronze_df.repartition(5), "all")
        view_df = silver.publish_view(warehouse)
        assert view_df.dtypes == silver.hourly(bronze_df).dtypes
        assert_same_rows(
            schemas.conform_to_schema(view_df, schemas.SILVER), silver.hourly(bronze_df)
        )

    def test_malformed_times_are_quarantined_or_fail_strict_build(
        self, spark, warehouse
    ):
        rows = [reading(), reading("noon"), reading("dusk", temp=None), reading(None)]
        warehouse.bronze.append(make_bronze_df(spark, rows), "all")
        with pytest.raises(silver.MalformedTimesError):
            silver.build(warehouse, strict=True)
        assert not spark.catalog.tableExists(warehouse.relation("silver"))

        assert silver.build(warehouse).count() == 1
        quarantined_rows = values(silver.quarantine(warehouse).read(), "time", "reason")
        assert quarantined_rows == [("noon", "malformed_time")]

    @pytest.mark.parametrize(
        "name, failed",
        [("alder", []), (None, ["not_null"]), ("Alder", ["accepted_values"])],
    )
    def test_null_and_unknown_cities_fail_different_checks(
        self, spark, silver_of, name, failed
    ):
        report = silver.check(
            silver_of(reading(city=name)), make_cities_df(spark, "alder")
        )
        assert len(report.results) == 6
        assert [result.check_name for result in report.failed] == failed


class TestGold:
    def test_daily_aggregates_use_only_valid_deduplicated_readings(self, silver_of):
        first, second, third = make_hourly_times(count=3)
        silver_df = silver_of(
            reading(first, 99.0, 1.0),
            reading(first, -27.0, 40.0, loaded=LATER),
            reading(second, -27.25, 61.0),
            reading(third, None, 5.0, loaded="2024-05-01 00:00"),
        )
        assert values(gold.daily(silver_df), *schemas.GOLD.names) == [
            (
                "alder",
                DAY,
                10.0,
                20.0,
                -27.25,
                -27.0,
                -27.13,
                40.0,
                61.0,
                50.5,
                2,
                parse_utc(LATER),
            )
        ]

    def test_mean_of_extreme_values_does_not_overflow(self, silver_of):
        silver_df = silver_of(
            *(reading(time, 1.7e308, 1e305) for time in make_hourly_times(count=3))
        )
        means = values(gold.daily(silver_df), "avg_temp_celsius", "avg_humidity_pct")
        assert means == [pytest.approx((1.7e308, 1e305))]

    def test_daily_aggregates_are_grouped_by_coordinates(self, silver_of):
        latitudes = [10.0, None, None, 10.5]
        silver_df = silver_of(
            *(
                reading(time, latitude=lat)
                for time, lat in zip(make_hourly_times(), latitudes)
            )
        )
        daily_rows = values(gold.daily(silver_df), "latitude", "record_count")
        assert daily_rows == [(None, 2), (10.0, 1), (10.5, 1)]

    def test_append_is_visible_in_silver_immediately_and_in_gold_after_rebuild(
        self, spark, warehouse
    ):
        warehouse.bronze.append(make_bronze_df(spark, [reading()]), "first")
        gold.build(warehouse)
        warehouse.bronze.append(
            make_bronze_df(spark, [reading(MIDNIGHT, 5.0, loaded=LATER)]), "second"
        )

        assert values(
            spark.table(warehouse.relation("silver")), "temperature_celsius"
        ) == [5.0]
        assert values(warehouse.gold.read(), "avg_temp_celsius") == [20.0]
        gold.build(warehouse)
        assert values(warehouse.gold.read(), "avg_temp_celsius") == [5.0]
