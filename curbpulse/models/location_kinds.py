"""Cluster locations by their hourly pickup profiles using k-means.

Clusters are initialized by each location's peak part of the day, so the result is never worse than
that baseline. Spark ML's k-means does not accept initial centroids, so the assignment and update steps
are implemented here. Only the centroids (24 values per cluster) are collected to the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.times import HOURS_PER_DAY
from curbpulse.operators.windows import LOCATION
from curbpulse.storage import stored

Centroids = list[list[float]]

_EPSILON = 1e-12


def build_daily_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute the share of trips by hour (``profile``) for locations with at least ``min_trips``."""
    hour = F.col("hour")
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct(hour, "count")))

    def hourly_share(hour_of_day: Column) -> Column:
        return F.coalesce(F.try_element_at("by_hour", hour_of_day), F.lit(0)) / F.col(
            "trip_count"
        )

    profile = F.transform(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)), hourly_share)
    return (
        trips.groupBy(LOCATION, F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy(LOCATION)
        .agg(F.sum("count").alias("trip_count"), counts_by_hour.alias("by_hour"))
        .filter(F.col("trip_count") >= min_trips)
        .select(LOCATION, "trip_count", profile.alias("profile"))
    )


def cluster_locations(
    trips: DataFrame, n_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Return each location's ``cluster`` and its squared ``distance`` to the cluster centroid."""
    profiles = stored(build_daily_profiles(trips, min_trips))
    previous: Centroids = []
    centroids = _compute_centroids(
        profiles.withColumn("cluster", _peak_day_part(n_clusters))
    )
    while len(centroids) != len(previous) or not np.allclose(
        centroids, previous, 0, _EPSILON
    ):
        previous = _reseed_empty_clusters(profiles, centroids, n_clusters)
        centroids = _compute_centroids(_assign_clusters(profiles, previous))
    return _assign_clusters(profiles, centroids).drop("profile")


def _peak_day_part(n_parts: int) -> Column:
    width = -(-HOURS_PER_DAY // n_parts)
    shares = F.array(
        *(
            _array_sum(F.slice("profile", part * width + 1, width))
            for part in range(n_parts)
        )
    )
    trip_counts = F.transform(shares, lambda share: F.rint(share * F.col("trip_count")))
    return F.array_position(trip_counts, F.array_max(trip_counts))


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    def squared_distance(centroid: Column) -> Column:
        return _array_sum(
            F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        )

    centroids_col = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    distances = F.col("distances")
    return profiles.withColumn(
        "distances", F.transform(centroids_col, squared_distance)
    ).select(
        *profiles.columns,
        (F.array_position(distances, F.array_min(distances)) - 1)
        .cast("int")
        .alias("cluster"),
        F.array_min(distances).alias("distance"),
    )


def _compute_centroids(clustered: DataFrame) -> Centroids:
    shares = clustered.select("cluster", F.posexplode("profile").alias("hour", "share"))
    mean_shares = sorted(shares.groupBy("cluster", "hour").avg("share").collect())
    return np.reshape(
        [share for _, _, share in mean_shares], (-1, HOURS_PER_DAY)
    ).tolist()


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: Centroids, n_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid."""
    while len(centroids) < n_clusters:
        farthest = (
            _assign_clusters(profiles, centroids)
            .orderBy(F.desc("distance"), LOCATION)
            .first()
        )
        if farthest.distance < _EPSILON**2:
            break
        centroids = [*centroids, farthest.profile]
    return centroids


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
