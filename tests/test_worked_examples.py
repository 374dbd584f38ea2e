"""End-to-end job tests on small inputs, with results computed by hand from the job requirements."""

from datetime import date, datetime

import pytest

from skyledger.audits import landed_files, loads, revisions, rules, series
from skyledger.layers import gold
from skyledger.plans import refresh, reloads
from skyledger.reports import dashboards, hourly, trends
from tests.rows import (
    DAY,
    make_response,
    city,
    make_weather_json,
    make_hourly_times,
    make_landing_file,
    reading,
    parse_utc,
    values,
    write_feed,
)

HOURLY_TIMES = make_hourly_times()
EVE = date(2024, 3, 30)
NEXT_DAY = date(2024, 4, 1)
LOADED = parse_utc(f"{DAY} 00:30")
LATER = parse_utc("2024-04-01 00:00")
LATEST = parse_utc("2024-04-20 00:00")


def at(hour, minute=0):
    return datetime(2024, 3, 31, hour, minute)


def march_date(day):
    return date(2024, 3, day)


def make_noon_reading(day, temp=20.0, **overrides):
    return reading(f"{day}T12:00", temp, **overrides)


def make_load_run(run_id, started_at, day=DAY):
    return {
        "run_id": run_id,
        "logical_date": day,
        "started_at": parse_utc(started_at),
        "run_type": "retry",
    }


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on input tables and collects the given columns (default: all)."""

    def run_job(job, history=(), columns=None, options=None, **tables):
        tables = {
            "cities": [city("alder"), city("birch")],
            "raw_weather_hourly": history,
        } | tables
        result_df = job(spark, str(write_feed(tmp_path, **tables)), **options or {})
        return values(result_df, *(columns.split() if columns else result_df.columns))

    return run_job


class TestLoads:
    def test_retry_duplicates_bronze_rows_and_loads_newly_landed_files(self, run):
        files = [
            make_landing_file(make_weather_json(HOURLY_TIMES[:2], temps=[1, 2])),
            make_landing_file(
                make_weather_json(HOURLY_TIMES[:2], temps=[7, None]),
                stamp="20240331T020000",
                at=f"{DAY} 02:00",
            ),
        ]
        runs = [
            make_load_run(1, f"{DAY} 01:00"),
            make_load_run(2, f"{DAY} 02:00"),
            make_load_run(3, LATER, EVE),
        ]
        columns = "recorded_at temperature_celsius ingested_at bronze_copies"
        assert run(
            reloads.retriggered_loads, [], columns, landing_files=files, load_runs=runs
        ) == [
            (at(0), 7.0, parse_utc(f"{DAY} 02:00"), 3),
            (at(1), 2.0, parse_utc(f"{DAY} 02:00"), 3),
        ]

    def test_load_metrics(self, run):
        files = [
            make_landing_file(make_weather_json([None, *HOURLY_TIMES[:2]])),
            make_landing_file("", stamp="1"),
        ]
        files += [
            make_landing_file("{}", "birch", at=LATER),
            make_landing_file("", "elm"),
        ]
        runs = [
            make_load_run(1, LOADED),
            make_load_run(2, LATER),
            make_load_run(3, LATER, EVE),
        ]
        assert run(loads.load_metrics, landing_files=files, load_runs=runs) == [
            (1, DAY, 1, 1, 1, 3, 1),
            (2, DAY, 2, 1, 0, 3, 0),
            (3, EVE, 0, 0, 0, 0, 2),
        ]

    def test_only_arrivals_retained_after_deduplication_make_gold_stale(self, run):
        new_readings = [reading(HOURLY_TIMES[1]), reading(city="birch", loaded=None)]
        new_readings += [reading(city=None, loaded=LATER)]
        history = [reading(), reading(city="birch")]
        arrivals = [row | {"batch_date": DAY} for row in new_readings]
        assert run(
            refresh.silver_only_refresh, history, raw_weather_arrivals=arrivals
        ) == [
            (None, DAY, 0, None, 1, LATER),
            ("alder", DAY, 1, LOADED, 2, LOADED),
        ]

    def test_union_feeds_keeps_latest_record_and_breaks_ties_by_feed_name(self, run):
        feeds = {
            "raw_weather_arrivals": [reading(temp=2.0, batch_date=DAY)],
            "landing_files": [
                make_landing_file(make_weather_json(HOURLY_TIMES[:2], temps=[3, 3]))
            ],
            "forecast_responses": [
                make_response(1, make_weather_json(HOURLY_TIMES[1:3])),
                make_response(2, make_weather_json(HOURLY_TIMES), status=500),
            ],
        }
        assert run(
            hourly.union_feeds, [reading(temp=1.0), reading(city="elm")], **feeds
        ) == [
            ("alder", at(0), 1.0, 50.0, "history", LOADED, 3),
            ("alder", at(1), 3.0, 50.0, "landing", parse_utc(f"{DAY} 00:10"), 2),
            ("alder", at(2), 20.5, 50.0, "responses", parse_utc(f"{DAY} 00:05"), 1),
        ]

    def test_file_lineage(self, run):
        file_b_rows = [
            reading(loaded=LATER, source_file="b"),
            make_noon_reading(EVE, source_file="b"),
        ]
        history = [
            reading(),
            reading(),
            *file_b_rows,
            reading(HOURLY_TIMES[1], source_file=None),
        ]
        assert run(loads.file_lineage, history) == [
            ("a.json", 2, LOADED, 0, None, None),
            ("b", 2, LATER, 2, EVE, DAY),
        ]

    def test_landing_files_are_reconciled_with_bronze_row_counts(self, run):
        files = [
            make_landing_file(make_weather_json(HOURLY_TIMES[:2]), stamp=str(count))
            for count in range(4)
        ]
        history = [
            reading(source_file=files[n]["file_path"]) for n in (1, 2, 2, 3, 3, 3)
        ]
        job = loads.landing_bronze_reconcile
        actual = run(job, history, "loaded_rows status", landing_files=files)
        assert actual == [
            (0, "missing"),
            (1, "partial"),
            (2, "complete"),
            (3, "repeated"),
        ]

    def test_city_freshness_threshold_is_24_hours_inclusive(self, run):
        history = [
            reading(city="unlisted", loaded="2024-04-01 00:30"),
            reading(),
            reading(city="birch", loaded=f"{DAY} 00:29:59"),
        ]
        cities = list(map(city, ["alder", "birch", "elm"]))
        assert run(
            loads.city_freshness, history, "city lag_seconds status", cities=cities
        ) == [
            ("alder", 86400, "fresh"),
            ("birch", 86401, "stale"),
            ("elm", None, "never"),
        ]

    def test_lateness_uses_first_load_per_city(self, run):
        history = [
            reading(),
            reading(loaded=LATEST),
            reading(city="birch", loaded=LATER),
        ]
        history += [reading(city="elm", loaded=f"{EVE} 23:59")]
        assert run(loads.load_lateness, history) == [(DAY, 1, 1, 1, 1)]

    def test_fetch_outcomes(self, run):
        statuses = {
            "a": [200, 500],
            "b": [None, 500, 200],
            "c": [500, 500, 500, 200],
            "d": [404],
        }
        responses = [
            make_response(10 * ord(name) + n, "{}", name, status=status)
            for name, attempts in statuses.items()
            for n, status in enumerate(attempts)
        ]
        columns = "city failures outcome"
        assert run(
            loads.fetch_retry_outcomes, [], columns, forecast_responses=responses
        ) == [
            ("a", 1, "first_try"),
            ("b", 2, "retried"),
            ("c", 3, "after_retries"),
            ("d", 1, "never"),
        ]


class TestLandedFiles:
    def test_missing_partitions(self, run):
        runs = [make_load_run(1, LATER, EVE), make_load_run(2, LATER)]
        tables = {"landing_files": [make_landing_file("", day=EVE)], "load_runs": runs}
        assert run(landed_files.landing_missing_partitions, **tables) == [
            ("alder", DAY, EVE, True),
            ("birch", EVE, None, False),
            ("birch", DAY, None, True),
        ]

    def test_envelope_findings(self, run):
        envelope = {"city": "alder", "execution_date": str(DAY)}
        files = [
            make_landing_file(make_weather_json(_metadata=envelope), name)
            for name in ("alder", "birch")
        ]
        files += [
            make_landing_file(make_weather_json(make_hourly_times(EVE)), stamp="1")
        ]
        columns = "finding expected found"
        assert run(landed_files.envelope_audit, [], columns, landing_files=files) == [
            ("city", "birch", "alder"),
            ("data_date", str(DAY), str(EVE)),
            ("no_envelope", None, None),
        ]

    def test_schema_drift(self, run):
        files = [
            make_landing_file('{"a": {"b": "1"}}'),
            make_landing_file('{"a": null}', "elm"),
            make_landing_file("[]", "birch"),
        ]
        columns = "field json_type share"
        assert run(
            landed_files.landing_schema_drift, [], columns, landing_files=files
        ) == [
            ("a", "null", 0.5),
            ("a", "object", 0.5),
            ("a.b", "string", 0.5),
        ]

    def test_positive_utc_offset_gives_earlier_utc_timestamp(self, run):
        files = [
            make_landing_file(make_weather_json(utc_offset_seconds=19800)),
            make_landing_file(make_weather_json(), "birch"),
        ]
        actual = run(
            hourly.readings_in_utc, [], "city recorded_utc", landing_files=files
        )
        assert actual == [("alder", parse_utc(f"{EVE} 18:30")), ("birch", None)]


class TestReadings:

    def test_declared_checks(self, run):
        rule_definitions = [
            {
                "layer": "bronze",
                "column_name": "city",
                "kind": "not_null",
                "severity": "warn",
            },
            {
                "layer": "silver",
                "column_name": "weather_hour",
                "kind": "in_range",
                "min_value": 1,
            },
            {"layer": "gold", "column_name": "city", "kind": "accepted_values"},
            {"layer": "gold", "column_name": "city", "kind": "in_range"},
        ]
        check_rules = [rule | {"rule_id": n} for n, rule in enumerate(rule_definitions)]
        history = [reading(city=None)] * 2
        actual = run(
            rules.declared_checks,
            history,
            "rule_id failures status",
            check_rules=check_rules,
        )
        assert actual == [
            (0, 2, "warn"),
            (1, 1, "fail"),
            (2, 0, "pass"),
            (3, None, "invalid"),
        ]


class TestSeries:
    def test_refetch_plan_covers_gaps_in_backfilled_days(self, run):
        times = (
            make_hourly_times(march_date(1))
            + make_hourly_times(march_date(2), 5)
            + make_hourly_times(march_date(4))
        )
        history = [reading(time, loaded=LATEST) for time in times]
        assert run(series.refetch_plan, history) == [
            ("alder", march_date(2), march_date(3), 2, 43),
            ("birch", march_date(1), march_date(4), 4, 96),
        ]
        assert run(
            series.refetch_plan,
            history,
            options={"first": march_date(3), "last": march_date(6)},
        ) == [
            ("alder", march_date(3), march_date(3), 1, 24),
            ("alder", march_date(5), march_date(6), 2, 48),
            ("birch", march_date(3), march_date(6), 4, 96),
        ]

    def test_hourly_gap_spans_midnight(self, run):
        history = [
            reading(f"{EVE}T21:45"),
            reading(HOURLY_TIMES[2]),
            reading(f"{DAY}T03:59"),
        ]
        assert run(series.hourly_gaps, history) == [
            ("alder", datetime(2024, 3, 30, 22), at(1), 4)
        ]

    def test_gaps_of_up_to_six_hours_are_interpolated(self, run):
        history = [
            reading(HOURLY_TIMES[0], 0.0),
            reading(HOURLY_TIMES[4], 8.0),
            reading(HOURLY_TIMES[12], 9.0),
        ]
        actual = run(hourly.gap_filled_hours, history, "temperature_celsius filled")
        assert actual == [
            (0, False),
            (2, True),
            (4, True),
            (6, True),
            (8, False),
            (9, False),
        ]

    def test_spikes_and_flatlines(self, run):
        temps = [8.1, 16.1, 8.1, 16.2] + [5.0] * 6 + [6.0] * 5
        assert run(
            series.spikes_and_flatlines, list(map(reading, HOURLY_TIMES, temps))
        ) == [
            ("alder", "flatline", at(4), at(9), 6, 5.0),
            ("alder", "spike", at(3), at(3), 1, 16.2),
        ]

    def test_returning_to_previous_coordinates_starts_new_interval(self, run):
        history = [
            reading(time, latitude=11.0 if time == HOURLY_TIMES[2] else 10.0)
            for time in HOURLY_TIMES[:4]
        ]
        assert run(
            series.coordinate_history, history, "first_at readings round(offset_km,1)"
        ) == [
            (at(0), 2, 0.0),
            (at(2), 1, 111.2),
            (at(3), 1, 0.0),
        ]


class TestRevisions:
    def test_gold_as_of_includes_only_earlier_or_null_ingestion_times(self, run):
        history = [
            reading(HOURLY_TIMES[0], 1.0),
            reading(HOURLY_TIMES[0], 9.0, loaded=LATER),
        ]
        history += [reading(HOURLY_TIMES[1], 2.0, loaded=None)]
        actual = run(
            gold.gold_as_of, history, "avg_temp_celsius record_count", {"day": NEXT_DAY}
        )
        assert actual == [(1.5, 2)]

    def test_late_coordinate_change_restates_day_but_identical_reload_does_not(
        self, run
    ):
        history = [reading(), reading(temp=5.0, loaded=LATER, latitude=11.0)]
        history += [reading(city="birch"), reading(city="birch", loaded=LATER)]
        assert run(revisions.gold_restatements, history) == [
            ("alder", DAY, 10.0, 20.0, "removed", 1, None, 20.0, None),
            ("alder", DAY, 11.0, 20.0, "added", None, 1, None, 5.0),
        ]

    def test_new_version_is_created_only_when_value_changes(self, run):
        history = [reading(), reading(loaded=LATER), reading(temp=5.0, loaded=LATEST)]
        actual = run(
            revisions.reading_versions, history, "version_no valid_from valid_to"
        )
        assert actual == [(1, LOADED, LATEST), (2, LATEST, None)]

    def test_forecast_drift(self, run):
        forecasts = zip(HOURLY_TIMES, [21.0, 13.0, 0.0])
        forecast_rows = [
            reading(time, temp, 54.0, loaded=f"{EVE} 09:00") for time, temp in forecasts
        ]
        history = [
            *forecast_rows,
            *forecast_rows,
            reading(HOURLY_TIMES[0]),
            reading(HOURLY_TIMES[1]),
        ]
        assert run(revisions.forecast_drift_by_lead, history) == [
            (1, 2, -3.0, 4.0, 5.0, 4.0)
        ]


class TestReports:
    def test_gold_is_numbered_newest_first_with_nulls_last(self, run):
        history = [
            make_noon_reading(EVE),
            *(reading(city=name) for name in (None, "alder", "Zed")),
        ]
        assert run(
            dashboards.gold_newest_first, history, "row_no weather_date city"
        ) == [
            (1, DAY, "Zed"),
            (2, DAY, "alder"),
            (3, DAY, None),
            (4, EVE, "alder"),
        ]

    def test_degree_days_use_min_and_max_of_plausible_temperatures(self, run):
        history = [
            *map(reading, HOURLY_TIMES, [4.0, 5.0, 16.0, -99.9]),
            make_noon_reading(EVE, 21.0),
            make_noon_reading(NEXT_DAY, 18.0),
        ]
        assert run(trends.monthly_degree_days, history) == [
            ("alder", march_date(1), 2, 8.0, 3.0),
            ("alder", NEXT_DAY, 1, 0.0, 0.0),
        ]

    def test_rollup_average_is_weighted_by_record_count(self, run):
        history = [
            reading(HOURLY_TIMES[0], 1.0),
            reading(HOURLY_TIMES[1], 1.0),
            make_noon_reading(NEXT_DAY, 2.0),
            reading(city=None),
        ]
        columns = "grain record_count city_days avg_temp_celsius"
        actual = run(dashboards.monthly_rollup, history, columns)
        assert (
            actual[:2] == [("all", 3, 2, 1.33), ("city", 3, 2, 1.33)]
            and len(actual) == 6
        )

    def test_scorecard_reports_earliest_time_of_each_temperature_extreme(self, run):
        history = list(map(reading, HOURLY_TIMES, [9.0, 1.0, 9.0, 2.0]))
        expected_row = ("alder", 4, at(3), 2.0, 50.0, 9.0, at(0), 1.0, at(1), 5.5)
        assert run(dashboards.city_scorecard, history) == [expected_row]

    def test_rankings_break_ties_by_name(self, run):
        history = [reading(city=name) for name in ("alder", "birch", "a stray")]
        history += [reading(HOURLY_TIMES[1], 3.0, city="birch")]
        assert run(dashboards.daily_city_ranking, history, "board place city") == [
            ("coldest", 1, "birch"),
            ("coldest", 2, "alder"),
            ("hottest", 1, "alder"),
            ("hottest", 2, "birch"),
        ]

    def test_cities_are_weighted_equally_within_grid_cell(self, run):
        history = [
            reading(HOURLY_TIMES[0], 0.0),
            reading(HOURLY_TIMES[1], 2.0),
            reading(temp=9.0, city="birch"),
        ]
        cities = [city("alder", -0.1, 5.0), city("birch", -5.0, 9.9)]
        actual = run(dashboards.map_grid_daily, history, cities=cities)
        assert actual == [(DAY, -5, 5, 2, 0.0, 9.0, 5.0, 50.0)]

    def test_missing_days_do_not_extend_rolling_window(self, run):
        history = [
            make_noon_reading(march_date(1), 2.0),
            make_noon_reading(march_date(7), 4.0),
            make_noon_reading(march_date(8), 8.0),
        ]
        actual = run(
            trends.rolling_week_trend,
            history,
            "day_mean week_days week_mean day_change",
        )
        assert actual == [(2, 1, 2, None), (4, 2, 3, None), (8, 2, 6, 4)]

    def test_diurnal_profile(self, run):
        history = [
            reading(temp=-1.0),
            *(make_noon_reading(march_date(day), float(day)) for day in (1, 3, 5)),
        ]
        assert run(trends.diurnal_profile, history) == [
            ("alder", 0, 1, -1.0, None, 50.0, -3.0),
            ("alder", 12, 3, 3.0, 2.0, 50.0, 1.0),
        ]

    def test_day_without_readings_ends_heat_spell(self, run):
        temps = {1: 32.0, 2: 35.0, 3: 35.0, 5: 40.0, 6: 40.0, 7: 31.9}
        actual = run(
            trends.heat_spells,
            [make_noon_reading(march_date(day), temp) for day, temp in temps.items()],
        )
        assert actual == [
            ("alder", march_date(1), march_date(3), 3, 35.0, march_date(2))
        ]

    def test_dew_point_equals_temperature_at_saturation(self, run):
        history = [
            reading(HOURLY_TIMES[0], 20.0, 100.0),
            reading(HOURLY_TIMES[1], 10.0, 100.0),
            reading(HOURLY_TIMES[2], 30.0, 0.0),
        ]
        columns = "readings mean_dew_point max_dew_point muggy_readings"
        actual = run(trends.dew_point_daily, history, columns)
        assert actual == [pytest.approx((2, 15, 20, 1))]
