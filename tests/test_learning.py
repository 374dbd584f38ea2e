"""Model tests on synthetic weather with known patterns: holdout accuracy, leakage, injected anomalies."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from skyledger import crosscheck
from skyledger.layers import silver
from skyledger.learning import humidity, next_day, odd_days, zones
from skyledger.learning.corrections import Accuracy
from skyledger.sources.feed import Feed
from skyledger.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.rows import city, make_hourly_times, reading, make_df, values, write_feed

FIRST_DATE = date(2024, 2, 1)
FIRST_TEST_DATE = date(2024, 3, 1)
TOWNS = [f"town {i}" for i in range(18)]


def generate_weather(town, rng):
    """Yield readings for one of six climates: daily cycle, AR(1) noise, higher humidity when cool."""
    climate, anomaly = TOWNS.index(town) % 6, 0.0
    for day in range(45):
        for hour, time in enumerate(make_hourly_times(FIRST_DATE + timedelta(day))):
            anomaly = 0.98 * anomaly + rng.gauss(0, 0.3)
            temp_offset = anomaly + (2 + 2 * (climate % 3)) * math.sin(
                2 * math.pi * (hour - 9) / 24
            )
            humidity_pct = 40 + 30 * (climate % 2) - 2 * temp_offset + rng.gauss(0, 2)
            yield reading(
                time,
                round(5 * climate + temp_offset, 1),
                float(round(humidity_pct)),
                town,
            )


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    rng = random.Random(9)
    tables = {
        "cities": list(map(city, TOWNS)),
        "raw_weather_hourly": [
            row for town in TOWNS for row in generate_weather(town, rng)
        ],
    }
    return Feed(spark, str(write_feed(tmp_path_factory.mktemp("weather"), **tables)))


def update_where(df, condition, **assignments):
    """Return ``df`` with the SQL ``assignments`` applied to rows matching ``condition``."""
    return df.withColumns(
        {
            name: F.expr(f"if({condition}, {expr}, {name})")
            for name, expr in assignments.items()
        }
    )


def test_forecast_beats_persistence_baseline_without_leakage(feed, folder):
    result = next_day.backtest(
        silver.hourly(feed.history), FIRST_TEST_DATE, folder / "true"
    )
    assert result.accuracy == Accuracy.load(folder / "true")
    assert result.accuracy.test_rows == 16 * len(TOWNS)
    assert result.accuracy.model_error < 0.95 * result.accuracy.baseline_error

    perturbed_df = update_where(
        feed.history, f"time >= '{FIRST_TEST_DATE}'", temperature_2m="55"
    )
    perturbed_result = next_day.backtest(
        silver.hourly(perturbed_df), FIRST_TEST_DATE, folder / "other"
    )
    first_day_filter = f"weather_date = '{FIRST_TEST_DATE}'"
    expected_df = result.rows.where(first_day_filter).drop("actual_mean")
    assert_same_rows(
        perturbed_result.rows.where(first_day_filter), expected_df, tolerance=1e-9
    )


def test_humidity_imputation_beats_city_mean_without_leakage(feed, folder):
    result = humidity.impute(feed.history, FIRST_TEST_DATE, folder / "true")
    assert result.accuracy.model_error < 0.85 * result.accuracy.baseline_error

    masked_df = update_where(
        feed.history, f"time >= '{FIRST_TEST_DATE}'", relative_humidity_2m="NULL"
    )
    imputed_df = humidity.impute(
        masked_df, FIRST_TEST_DATE, folder / "other"
    ).rows.where("role = 'gap'")
    expected_df = result.rows.select("city", "recorded_at", "predicted_humidity")
    assert_same_rows(imputed_df, expected_df, tolerance=1e-9)


def test_zones_are_compact_and_saved_model_reproduces_assignments(
    spark, feed, warehouse
):
    warehouse.bronze.append(feed.history, "history")
    zones_df = zones.climate_zones(spark, feed.data_dir, warehouse)
    zones_pdf = zones_df.toPandas()
    features = zones_pdf[list(zones.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(zones_pdf.zone).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )

    assert list(centroids.index) == list(range(6))
    assert list(sq_distances.argmin(axis=1)) == list(zones_pdf.zone)
    assert sq_distances.min(axis=1).sum() < 0.5 * (scaled**2).to_numpy().sum()
    saved_model = zones.ZoneModel.load(
        warehouse.artifacts("climate_zones").newest_version()
    )
    assert_same_rows(saved_model.place(zones_df.drop("zone")), zones_df)


@pytest.mark.parametrize("kinds", [1, 2, 6])
def test_up_to_six_distinct_climates_get_separate_zones(spark, kinds):
    rows = [(0.0, 1.0, 50.0)] * 300 + [
        (float(4**n), 1.0, 50.0) for n in range(1, kinds)
    ]
    features_df = make_df(spark, " ".join(zones.FEATURES), *rows)
    zones_df = zones.fit_zones(features_df).place(features_df).distinct()
    assert values(zones_df, "zone") == list(range(kinds))


def test_injected_anomalies_rank_highest(feed):
    def city_day_filter(town):
        return f"city = 'town {town}' AND time LIKE '2024-02-20%'"

    df = update_where(
        feed.history, city_day_filter(1), temperature_2m="temperature_2m + 25"
    )
    df = update_where(
        df, city_day_filter(2), temperature_2m="10", relative_humidity_2m="40"
    )
    df = update_where(
        df, f"{city_day_filter(3)} AND time LIKE '%T12:00'", temperature_2m="-99.9"
    )
    deviations_df = materialize(
        odd_days.compute_deviations(silver.hourly(df), feed.cities)
    )
    ranked_df = odd_days.rank_anomalous_days(
        deviations_df, odd_days.fit_baseline(deviations_df)
    )

    injected_anomalies = [(f"town {town}", date(2024, 2, 20)) for town in (1, 2, 3)]
    assert (
        values(ranked_df.where("rank <= 3"), "city", "weather_date")
        == injected_anomalies
    )
    assert ranked_df.count() < 0.02 * deviations_df.count()


@pytest.mark.parametrize(
    "job, cases, estimate, bounds",
    [
        (next_day.next_day_forecast, "forecast_cases", "predicted_mean", (-200, 200)),
        (
            humidity.humidity_imputation,
            "humidity_cases",
            "predicted_humidity",
            (0, 100),
        ),
        (zones.climate_zones, "city_climates", "zone", (0, 5)),
    ],
)
def test_each_case_gets_one_prediction_within_bounds(
    spark, data_dir, job, cases, estimate, bounds
):
    predictions = job(spark, str(data_dir)).toArrow()
    assert_same_rows(
        predictions, run_sql(crosscheck.load_sql(cases), data_dir), tolerance=1e-9
    )
    assert all(
        bounds[0] <= value <= bounds[1] for value in predictions[estimate].to_pylist()
    )


def test_anomalous_days_are_ranked_by_descending_score(spark, data_dir):
    anomalies = values(
        odd_days.odd_day_detection(spark, str(data_dir)), "rank", "score", "cause"
    )
    ranked = [(rank, score) for rank, score, _ in anomalies]
    scores = sorted((score for _, score in ranked), reverse=True)
    assert ranked == list(enumerate(scores, start=1))
    scores_with_baseline = [
        score for _, score, cause in anomalies if cause != odd_days.NO_BASELINE
    ]
    assert all(
        odd_days.ANOMALY_THRESHOLD <= score < math.inf for score in scores_with_baseline
    )


def test_anomaly_detection_includes_partial_days(feed):
    partial_day_filter = "time LIKE '2024-02-20%' OR city = 'town 5'"
    df = feed.history.where(f"NOT ({partial_day_filter}) OR substr(time, 12) < '10'")
    df = update_where(
        df, "city = 'town 3' AND time = '2024-02-20T04:00'", temperature_2m="-99.9"
    )
    deviations_df = materialize(
        odd_days.compute_deviations(silver.hourly(df), feed.cities)
    )
    ranked_df = odd_days.rank_anomalous_days(
        deviations_df, odd_days.fit_baseline(deviations_df)
    )

    assert deviations_df.count() == 45 * len(TOWNS)
    with_baseline_df = ranked_df.where("readings = 10 AND city <> 'town 5'")
    assert values(with_baseline_df, "rank", "city") == [(1, "town 3")]
    assert (
        values(ranked_df.where("city = 'town 5'"), "cause")
        == [odd_days.NO_BASELINE] * 45
    )


def test_fit_zones_reports_and_logs_empty_zones(spark, caplog):
    features_df = make_df(
        spark, " ".join(zones.FEATURES), (0.0, 1.0, 50.0), (9.0, 1.0, 50.0)
    )
    assert zones.fit_zones(features_df, starts=1).shortcomings == [
        "4 of 6 zones are empty"
    ]
    assert "zones are empty" in caplog.text


def test_models_beat_baselines_on_sample_dataset(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    forecast_pdf = next_day.next_day_forecast(spark, sample_dir).toPandas()
    mae = (
        forecast_pdf[["predicted_mean", "previous_mean"]]
        .sub(forecast_pdf.actual_mean, axis=0)
        .abs()
        .mean()
    )
    assert len(forecast_pdf) >= 1000 and mae.predicted_mean <= 0.95 * mae.previous_mean

    train_filter = f"weather_date < '2024-03-18' AND {silver.plausible_range_sql(*silver.MEASURES)}"
    train_by_city = (
        silver.hourly(Feed(spark, sample_dir).history)
        .where(train_filter)
        .groupBy("city")
    )
    test_df = humidity.humidity_imputation(spark, sample_dir).where("role = 'test'")
    mae_ratio_expr = "avg(abs(predicted_humidity - actual_humidity)) / avg(abs(usual - actual_humidity))"
    baseline_df = train_by_city.agg(avg("relative_humidity_pct").alias("usual"))
    assert values(test_df.join(baseline_df, "city"), mae_ratio_expr)[0] <= 0.85

    zones_pdf = zones.climate_zones(spark, sample_dir).toPandas()
    scaled = zones_pdf[list(zones.FEATURES)].apply(
        lambda col: (col - col.mean()) / col.std(ddof=0)
    )
    centroids = scaled.groupby(zones_pdf.zone).mean().to_numpy()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 6
        and (sq_distances.argmin(axis=1) == zones_pdf.zone).mean() >= 0.98
    )
    assert sq_distances[zones_pdf.index, zones_pdf.zone].sum() <= scaled.size / 2
