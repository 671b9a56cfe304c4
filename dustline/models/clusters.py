"""K-means clustering of stations by their standardised pollutant means."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.functions.stats import exact_mean, varies
from dustline.operators.cleaning import with_readings
from dustline.operators.selection import with_station_key
from dustline.schema import POLLUTANTS, STATION_COLUMNS
from dustline.sources.workspace import materialize

_FEATURE_INDICES = range(len(POLLUTANTS))
_MAX_STEPS = 500

Centroids = list[list[float]]


def _centroid_distances(centroids: Centroids) -> Column:
    # A single literal keeps the centroids out of the generated code, so it is compiled only once.
    squared_distance = " + ".join(
        f"pow(point[{i}] - centre[{i}], 2)" for i in _FEATURE_INDICES
    )
    centroids_literal = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    return F.expr(f"transform({centroids_literal}, centre -> sqrt({squared_distance}))")


def _nearest_centroid(centroids: Centroids) -> Column:
    indexed_distances = F.transform(
        _centroid_distances(centroids),
        lambda distance, i: F.struct(distance, i.alias("id")),
    )
    return F.array_min(indexed_distances)["id"]


def _standardise_features(station_means: DataFrame) -> tuple[DataFrame, int]:
    """Add the z-scored feature vector ``point``; return the DataFrame and the station count."""
    stat_exprs = [
        F.struct(varies(name), F.avg(name), F.stddev_pop(name)) for name in POLLUTANTS
    ]
    station_count, *stats = station_means.agg(F.count("*"), *stat_exprs).first()
    features = [
        (F.col(name) - mean) / stddev if has_variance and stddev > 0 else F.lit(0.0)
        for name, (has_variance, mean, stddev) in zip(POLLUTANTS, stats)
    ]
    return station_means.withColumn("point", F.array(*features)), station_count


def _init_centroids(
    points: DataFrame, centroids: Centroids, num_clusters: int, seed: int
) -> Centroids:
    """Extend ``centroids`` with k-means++, stopping early if every station coincides with one.

    Stations are sampled in proportion to their squared distance using exponential sort keys. Each
    key is derived from a hash of the station name, so sampling does not depend on partitioning.
    """
    while len(centroids) < num_clusters:
        uniform = (
            F.xxhash64(*STATION_COLUMNS, F.lit(seed), F.lit(len(centroids))) / 2.0**63
            + 1
        ) / 2
        weight = (
            F.array_min(_centroid_distances(centroids)) ** 2
            if centroids
            else F.lit(1.0)
        )
        sampled = (
            points.filter(weight > 0)
            .orderBy(-F.log(uniform) / weight, *STATION_COLUMNS)
            .first()
        )
        if sampled is None:
            break
        centroids = [*centroids, sampled.point]
    return centroids


def _run_kmeans(
    points: DataFrame, num_clusters: int, seed: int, max_reassignments: float
) -> DataFrame:
    """Run k-means until at most ``max_reassignments`` stations would change cluster.

    Each iteration is a single aggregation that collects one row per cluster.
    """
    mean_point = F.array(*(F.avg(F.col("point")[i]) for i in _FEATURE_INDICES))
    centroids = _init_centroids(points, [], num_clusters, seed)
    previous_assignment = F.lit(-1)
    for _ in range(_MAX_STEPS):
        assigned = points.withColumns(
            {"cluster_id": previous_assignment, "nearest": _nearest_centroid(centroids)}
        )
        reassigned_count = F.count_if(F.col("nearest") != F.col("cluster_id"))
        cluster_stats = sorted(
            assigned.groupBy("nearest").agg(mean_point, reassigned_count).collect()
        )
        if (
            sum(reassignments for _, _, reassignments in cluster_stats)
            <= max_reassignments
        ):
            distance = _centroid_distances(centroids)[F.col("cluster_id")]
            return assigned.withColumn("distance", distance).drop("nearest")
        # Reseed any empty clusters.
        previous_assignment = (
            _nearest_centroid(centroids)
            if len(cluster_stats) == len(centroids)
            else F.lit(-1)
        )
        centroids = _init_centroids(
            points, [mean for _, mean, _ in cluster_stats], len(centroids), seed
        )
    raise RuntimeError(f"the clusters did not settle in {_MAX_STEPS} steps")


def station_clusters(
    measurements: DataFrame,
    num_clusters: int = 4,
    seed: int = 7,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return each station's six pollutant means, ``cluster_id`` and ``distance`` to its centroid.

    Stations that never reported one of the pollutants are excluded. ``tolerance`` is the maximum
    fraction of stations that may end up closer to another centroid than to their own.
    """
    station_means = materialize(
        with_readings(with_station_key(measurements), STATION_COLUMNS)
        .groupBy(*STATION_COLUMNS)
        .agg(*(exact_mean(name).alias(name) for name in POLLUTANTS))
        .dropna()
    )
    points, station_count = _standardise_features(station_means)
    if not station_count:
        return station_means.withColumns(
            {"cluster_id": F.lit(0), "distance": F.lit(0.0)}
        )
    return _run_kmeans(points, num_clusters, seed, tolerance * station_count).drop(
        "point"
    )
