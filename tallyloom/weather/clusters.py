"""K-means clustering of cities by climate profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.workspace import checkpoint

PROFILE = ("q1_peak", "q2_peak", "q3_peak", "q4_peak")

# Centroids have converged when they move less than this many degrees in every dimension.
_CONVERGENCE_TOLERANCE = 1e-4

Centroid = tuple[float, ...]


def city_climate_clusters(
    peaks: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Compute each city's mean peak per quarter and assign a ``cluster`` by k-means on those four features.

    Cities missing a quarter are excluded. Clusters are numbered from 0, coldest first. No cluster is
    empty, so there are fewer than ``n_clusters`` only if there are fewer distinct profiles.
    """
    quarterly_means = [
        F.avg(F.when(F.quarter("observed_on") == quarter, F.col("peak"))).alias(name)
        for quarter, name in enumerate(PROFILE, start=1)
    ]
    profiles = checkpoint(peaks.groupBy("city_code").agg(*quarterly_means).dropna())
    k = min(n_clusters, profiles.select(*PROFILE).distinct().count())
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.select(array_to_vector(F.array(*PROFILE)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=_CONVERGENCE_TOLERANCE).fit(vectors)
    centroids = _refine_centroids(
        profiles, [tuple(centroid.tolist()) for centroid in model.clusterCenters()], k
    )
    return _assign_clusters(profiles, centroids).drop("distance")


def _refine_centroids(
    profiles: DataFrame, centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Run Lloyd's algorithm until ``k`` non-empty clusters converge, which MLlib does not guarantee."""
    while True:
        centroids = sorted(centroids, key=sum)
        assigned = _assign_clusters(profiles, centroids)
        means = [
            tuple(row[1:])
            for row in sorted(assigned.groupBy("cluster").avg(*PROFILE).collect())
        ]
        if len(means) < k:
            farthest = (
                assigned.orderBy(F.desc("distance"), "city_code")
                .select(*PROFILE)
                .first()
            )
            means.append(tuple(farthest))
        elif max(map(_centroid_shift, centroids, means)) < _CONVERGENCE_TOLERANCE:
            return centroids
        centroids = means


def _assign_clusters(profiles: DataFrame, centroids: list[Centroid]) -> DataFrame:
    candidates = []
    for cluster, centroid in enumerate(centroids):
        distance = sum(
            (F.col(name) - value) ** 2
            for name, value in zip(PROFILE, centroid, strict=True)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(cluster).alias("cluster"))
        )
    nearest = profiles.withColumn("nearest", F.array_min(F.array(*candidates)))
    return nearest.select(*profiles.columns, "nearest.*")


def _centroid_shift(old: Centroid, new: Centroid) -> float:
    return max(abs(a - b) for a, b in zip(old, new, strict=True))
