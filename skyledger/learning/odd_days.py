"""Anomaly detection: fit a baseline of daily weather profiles and rank anomalous city-days.

Each day's temperature and humidity are decomposed into a level, a daily harmonic and residual
noise. Each feature is compared with the city's own median to remove climate and seasonality. The
covariance of these deviations is estimated across all cities; a day's score is its Mahalanobis
distance, so multivariate outliers are detected too.

Every day is scored. A day with too few hours to fit its own harmonic is compared with the city's
median harmonic, which still yields its level and any excess residual noise.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    count,
    covar_pop,
    desc,
    greatest,
    lit,
    log,
    percentile,
    percentile_approx,
    sqrt,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from skyledger.functions.times import daily_harmonics, days_since_epoch, hour_bitmask
from skyledger.layers import silver
from skyledger.learning.parameters import Parameters
from skyledger.operators.numbering import number_rows
from skyledger.operators.regression import least_squares
from skyledger.sources.feed import Feed
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

_MEASURE_COLUMNS = dict(zip(("temperature", "humidity"), silver.MEASURES))
_FEATURE_KINDS = ("level", "swing", "timing", "roughness")
FEATURES = tuple(
    f"{measure}_{kind}" for measure in _MEASURE_COLUMNS for kind in _FEATURE_KINDS
)

# One normal day in 10,000 exceeds this distance (chi-square with eight degrees of freedom).
ANOMALY_THRESHOLD = 5.64
# Reported as ``cause`` when a city has no day with enough hours to form a baseline.
NO_BASELINE = "no_usual_day"

_MAD_TO_SD = 1.4826
_MIN_SCALE = 0.01
_MAX_INLIER_DEVIATIONS = 4
_SHRINKAGE = 0.1


@dataclass(frozen=True)
class BaselineModel(Parameters):
    """Robust scales of the feature deviations and a whitening matrix that decorrelates them."""

    scales: list[float]
    whitening: list[list[float]]

    def score(self, deviations: DataFrame) -> DataFrame:
        """Replace the deviations with ``score`` and ``cause``, the feature that deviates most."""
        scaled = _scale_features(self.scales)
        whitened = (
            sum(weight * z for weight, z in zip(row, scaled)) for row in self.whitening
        )
        magnitudes = (
            struct(F.abs(z).alias("size"), lit(name).alias("descriptor"))
            for z, name in zip(scaled, FEATURES)
        )
        top_feature = greatest(*magnitudes)["descriptor"]
        return (
            deviations.withColumn(
                "score", F.round(sqrt(sum(component**2 for component in whitened)), 3)
            )
            .withColumn(
                "cause",
                when(~deviations.comparable, NO_BASELINE).otherwise(top_feature),
            )
            .drop(*FEATURES, "comparable", "shows_wave")
        )


def _scale_features(scales: list[float]) -> list[Column]:
    return [col(name) / scale for name, scale in zip(FEATURES, scales)]


def compute_deviations(
    readings: DataFrame, cities: DataFrame, min_hours: int = 18
) -> DataFrame:
    """Compute feature deviations per configured city and day, using 0 where undefined.

    ``shows_wave`` flags days with at least ``min_hours`` distinct hours, and ``comparable`` flags
    days whose city has such a day. Because weather drifts, levels are compared with a centered
    7-day median; the other features use the median over the city's full history.
    """
    daily_fits = (
        readings.withColumn("days", days_since_epoch("recorded_at"))
        .withColumns(daily_harmonics("days"))
        .groupBy(*silver.CITY_DAY_KEY)
        .agg(
            count("*").alias("readings"),
            (bit_count(hour_bitmask("recorded_at")) >= min_hours).alias("shows_wave"),
            *(
                _harmonic_fit_and_moments(name).alias(measure)
                for measure, name in _MEASURE_COLUMNS.items()
            ),
        )
        .join(cities, "city", "left_semi")
    )
    city_window = Window.partitionBy("city").orderBy(unix_date("weather_date"))
    week_window = city_window.rangeBetween(-3, 3)
    history_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_enough_hours = col("shows_wave")

    def median_fit(measure: str) -> Column:
        fitted = {
            n: when(has_enough_hours, col(measure)[n])
            for n in ("cosine", "sine", "rmse")
        }
        return struct(
            *(
                percentile(v, 0.5).over(history_window).alias(n)
                for n, v in fitted.items()
            )
        )

    baselines = {
        f"usual_{measure}": median_fit(measure) for measure in _MEASURE_COLUMNS
    }
    daily_fits = daily_fits.withColumns(
        baselines | {"comparable": F.max(has_enough_hours).over(history_window)}
    )
    columns = []
    for measure in _MEASURE_COLUMNS:
        fit = col(measure)
        baseline = col(f"usual_{measure}")
        residual_mean, residual_std = _harmonic_residual_stats(
            fit, zeroifnull(baseline.cosine), zeroifnull(baseline.sine)
        )
        level = when(has_enough_hours, fit.intercept).otherwise(residual_mean)
        rmse = when(has_enough_hours, fit.rmse).otherwise(
            greatest(residual_std, baseline.rmse)
        )
        deviations = (
            level - percentile(level, 0.5).over(week_window),
            when(has_enough_hours, fit.cosine - baseline.cosine),
            when(has_enough_hours, fit.sine - baseline.sine),
            log((rmse + 0.1) / (baseline.rmse + 0.1)),
        )
        for kind, deviation in zip(_FEATURE_KINDS, deviations):
            columns.append(zeroifnull(deviation).alias(f"{measure}_{kind}"))
    return daily_fits.select(
        *silver.CITY_DAY_KEY, "readings", "shows_wave", "comparable", *columns
    )


def _harmonic_fit_and_moments(measure: str) -> Column:
    """Aggregate a day's harmonic fit with the means and covariances of measure, cosine and sine."""
    terms = (measure, "cosine", "sine")
    covariances = array(
        *(array(*(covar_pop(*sorted((a, b))) for b in terms)) for a in terms)
    )
    fit = least_squares(measure, terms[1:])
    return fit.withField("means", array(*map(avg, terms))).withField(
        "covariances", covariances
    )


def _harmonic_residual_stats(
    day: Column, cosine: Column, sine: Column
) -> tuple[Column, Column]:
    """Return the mean and standard deviation of the day's residuals from the given harmonic."""
    weights = list(enumerate([lit(1.0), -cosine, -sine]))
    variance = sum(
        a * b * day.covariances[i][j] for i, a in weights for j, b in weights
    )
    return sum(weight * day.means[i] for i, weight in weights), sqrt(F.abs(variance))


def fit_baseline(deviations: DataFrame) -> BaselineModel:
    """Estimate outlier-robust scales and covariance from the output of ``compute_deviations``."""
    deviations = deviations.filter("shows_wave")
    medians = deviations.agg(
        *(percentile_approx(F.abs(name), 0.5) for name in FEATURES)
    ).first()
    scales = [max(_MAD_TO_SD * (median or 0), _MIN_SCALE) for median in medians]
    scaled = _scale_features(scales)
    pairs = list(combinations_with_replacement(range(len(scaled)), 2))
    inliers = deviations.filter(greatest(*map(F.abs, scaled)) < _MAX_INLIER_DEVIATIONS)
    moments = inliers.agg(*(avg(scaled[i] * scaled[j]) for i, j in pairs)).first()
    covariance = np.zeros((len(scaled), len(scaled)))
    for (i, j), moment in zip(pairs, moments):
        covariance[i, j] = covariance[j, i] = moment or 0
    shrunk_covariance = (1 - _SHRINKAGE) * covariance + _SHRINKAGE * np.eye(len(scaled))
    return BaselineModel(
        scales, np.linalg.inv(np.linalg.cholesky(shrunk_covariance)).tolist()
    )


def rank_anomalous_days(
    deviations: DataFrame, model: BaselineModel, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Rank days that score at least ``min_score`` or have no baseline, highest score first."""
    anomalies = model.score(deviations).filter(
        (col("score") >= min_score) | (col("cause") == NO_BASELINE)
    )
    return number_rows(
        anomalies, [desc("score"), *map(col, silver.CITY_DAY_KEY)], "rank"
    )


def odd_day_detection(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    min_score: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Fit and save the baseline model, then rank the anomalous days.

    A ``min_score`` of 0 ranks every day of every configured city.
    """
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.over_history(feed)
    deviations = materialize(
        compute_deviations(silver.published(warehouse), feed.cities)
    )
    model = fit_baseline(deviations)
    model.save(warehouse.artifacts("normal_day").next_version("model"))
    return rank_anomalous_days(deviations, model, min_score)
