"""Cluster listings into submarkets by location and rent, as an alternative to postal areas."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    lit,
    log,
    max_by,
    stddev_pop,
    struct,
)

from rentloom.plans.history import History
from rentloom.session import checkpoint

logger = logging.getLogger(__name__)

Centroid = Sequence[float]

_MAX_ITERATIONS = 100


def cluster_submarkets(
    listings: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each listing a ``submarket`` using k-means on standardised latitude, longitude and log rent.

    Submarkets are numbered from 0 in order of rent. No cluster is empty if there are enough distinct listings.
    """
    points = _standardise_features(
        checkpoint(listings.select("prop_id", "price", "latitude", "longitude"))
    )
    if points.isEmpty():
        return points.select("prop_id", "price", lit(0).alias("submarket"))
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3).fit(
        vectors
    )
    if model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning(
            "The submarkets' centres were still moving after %d iterations",
            _MAX_ITERATIONS,
        )
    centroids = _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_clusters
    )
    return points.select(
        "prop_id", "price", _nearest_centroid(centroids)["number"].alias("submarket")
    )


def submarket_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster the current listings into eight submarkets by location and rent."""
    return cluster_submarkets(
        History.open(spark, location).latest().with_real_rents().listings
    )


def _standardise_features(listings: DataFrame) -> DataFrame:
    features = [
        col("latitude").cast("double"),
        col("longitude").cast("double"),
        log("price"),
    ]
    stats = listings.agg(
        *(struct(avg(f), stddev_pop(f), F.min(f) < F.max(f)) for f in features)
    ).first()
    scaled = (
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats)
    )
    return listings.select("prop_id", "price", array(*scaled).alias("point"))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Reseed missing or empty clusters with the points farthest from their nearest centroid."""
    while True:
        centroids = sorted(centroids, key=lambda centroid: centroid[::-1])
        assigned_ids, farthest_point, max_distance = (
            points.select("point", _nearest_centroid(centroids).alias("nearest"))
            .agg(
                collect_set("nearest.number"),
                max_by("point", "nearest.distance"),
                F.max("nearest.distance"),
            )
            .first()
        )
        if len(assigned_ids) == num_clusters or max_distance == 0:
            return [centroids[cluster_id] for cluster_id in sorted(assigned_ids)]
        centroids = [centroids[cluster_id] for cluster_id in assigned_ids] + [
            farthest_point
        ]


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the squared ``distance`` and index (``number``) of the centroid nearest to each row's ``point``."""

    def squared_distance(centroid: Centroid) -> Column:
        offsets = [col("point")[axis] - value for axis, value in enumerate(centroid)]
        return sum(offset * offset for offset in offsets)

    candidates = (
        struct(squared_distance(c).alias("distance"), lit(i).alias("number"))
        for i, c in enumerate(centroids)
    )
    return array_min(array(*candidates))
