"""Cluster cities into climate zones for dashboard filters."""

import logging
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    lit,
    stddev_pop,
    struct,
    zeroifnull,
)

from skyledger.layers import silver
from skyledger.learning.parameters import Parameters
from skyledger.sources.feed import Feed
from skyledger.sources.scratch import materialize
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEATURES = ("mean_temp", "sd_temp", "mean_humidity")

_ZERO_SPREAD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ZoneModel(Parameters):
    """Per-feature means and scale factors, plus the zone centroids in scaled feature space.

    ``shortcomings`` lists the quality checks that the best k-means run failed.
    """

    means: list[float]
    factors: list[float]
    centres: list[list[float]]
    shortcomings: list[str]

    def scaled_features(self) -> list[Column]:
        scaling = zip(FEATURES, self.means, self.factors)
        return [(col(name) - mean) * factor for name, mean, factor in scaling]

    def place(self, features_df: DataFrame) -> DataFrame:
        """Add ``zone``, the index of the nearest centroid. Also works for unseen cities."""
        scaled = self.scaled_features()
        distances = (
            struct(
                sum((feature - c) ** 2 for feature, c in zip(scaled, centroid)).alias(
                    "distance"
                ),
                lit(zone).alias("zone"),
            )
            for zone, centroid in enumerate(self.centres)
        )
        return features_df.withColumn("zone", array_min(array(*distances))["zone"])


def city_climates(readings_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Compute climate features for each configured city that has readings."""
    return (
        readings_df.groupBy("city")
        .agg(
            avg("temperature_celsius").alias("mean_temp"),
            stddev_pop("temperature_celsius").alias("sd_temp"),
            avg("relative_humidity_pct").alias("mean_humidity"),
        )
        .join(cities_df, "city", "left_semi")
    )


def fit_zones(
    features_df: DataFrame,
    num_zones: int = 6,
    starts: int = 5,
    max_iterations: int = 200,
) -> ZoneModel:
    """Fit k-means on standardised features. ``features_df`` is scanned several times.

    Retries with a new seed if a run leaves a zone empty, explains less than half of the variance
    or does not converge. If all ``starts`` runs fail a check, logs a warning and returns the best
    model with its failed checks in ``shortcomings``.
    """
    num_cities, num_distinct, means, stddevs = features_df.agg(
        count("*"),
        count_distinct(*FEATURES),
        array(*(zeroifnull(avg(name)) for name in FEATURES)),
        array(*(zeroifnull(stddev_pop(name)) for name in FEATURES)),
    ).first()
    factors = [
        1 / stddev if stddev > _ZERO_SPREAD_TOLERANCE else 0.0 for stddev in stddevs
    ]
    zone_model = ZoneModel(
        means, factors, centres=[[0.0] * len(FEATURES)], shortcomings=[]
    )
    variance = num_cities * sum(factor > 0 for factor in factors)
    if not variance:
        return zone_model

    vectors_df = features_df.select(
        array_to_vector(array(*zone_model.scaled_features())).alias("features")
    )
    runs = []
    for seed in range(starts):
        # With a few extreme outliers, each initialisation step may find only one new centroid.
        kmeans = KMeans(
            initSteps=num_zones, seed=seed, maxIter=max_iterations, tol=1e-3
        )
        model = kmeans.setK(min(num_zones, num_distinct)).fit(vectors_df)
        num_empty = num_zones - sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        checks = {
            f"{num_empty} of {num_zones} zones are empty": num_empty,
            f"{cost / variance:.0%} of the variance is unexplained": cost
            > variance / 2,
            f"all {max_iterations} iterations were used": model.summary.numIter
            >= max_iterations,
        }
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        failed_checks = [message for message, failed in checks.items() if failed]
        runs.append((num_empty, len(failed_checks), cost, centroids, failed_checks))
        if not failed_checks:
            break
    *_, centroids, failed_checks = min(runs)
    if failed_checks:
        log.warning("in the best of %d starts, %s", starts, " and ".join(failed_checks))
    return replace(zone_model, centres=centroids, shortcomings=failed_checks)


def climate_zones(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save a six-zone climate model, then assign each configured city to a zone."""
    feed = Feed(spark, data_dir)
    warehouse = warehouse or Warehouse.over_history(feed)
    features_df = materialize(city_climates(silver.published(warehouse), feed.cities))
    zone_model = fit_zones(features_df)
    zone_model.save(warehouse.artifacts("climate_zones").next_version("model"))
    return zone_model.place(features_df)
