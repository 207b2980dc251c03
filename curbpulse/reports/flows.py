"""Reports on origin-destination flows, durations and concurrency of typed trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.functions.times import SECOND, slot_index, slot_start, start_of_hour
from curbpulse.graphs.communities import find_communities
from curbpulse.graphs.pagerank import page_rank
from curbpulse.operators.ordered import aggregate_preceding
from curbpulse.operators.trips import duration_seconds
from curbpulse.operators.windows import LOCATION

DESTINATION = "dropoff_location_id"


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Count trips per pickup location and non-null drop-off location."""
    trips_with_destination = trips.filter(F.col(DESTINATION).isNotNull())
    return trips_with_destination.groupBy(LOCATION, DESTINATION).agg(
        F.count("*").alias("trip_count")
    )


def find_top_destinations(trips: DataFrame, places: int) -> DataFrame:
    """Return each pickup location's top ``places`` destinations and their share of its trips.

    Ties are broken by destination id.
    """
    origin_window = Window.partitionBy(LOCATION)
    rank = F.row_number().over(origin_window.orderBy(F.desc("trip_count"), DESTINATION))
    share = F.col("trip_count") / F.sum("trip_count").over(origin_window)
    return (
        count_trips_by_route(trips)
        .select(
            LOCATION,
            rank.alias("place"),
            DESTINATION,
            "trip_count",
            share.alias("share"),
        )
        .filter(F.col("place") <= places)
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute drop-offs minus pickups per location and hour, and the daily running total."""
    day_window = Window.partitionBy(
        "location_id", F.col("hour_start").cast("date")
    ).orderBy("hour_start")
    return (
        _explode_trip_events(trips.filter(F.col(DESTINATION).isNotNull()))
        .groupBy("location_id", start_of_hour(F.col("time")).alias("hour_start"))
        .agg(
            F.count_if(F.col("is_pickup")).alias("pickup_count"),
            F.count_if(~F.col("is_pickup")).alias("dropoff_count"),
        )
        .withColumn("net_flow", F.col("dropoff_count") - F.col("pickup_count"))
        .withColumn("day_balance", F.sum("net_flow").over(day_window))
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per feed and hour, and when it was first reached.

    Concurrency is the per-second running total of pickups minus drop-offs, measured at pickups.
    """
    second = F.col("second")
    net_change = F.col("pickups") - F.col("ends")
    # Block totals and per-second rows need the same two counts, so they share one scan and shuffle.
    events_per_second = (
        _explode_trip_events(trips)
        .groupBy("feed", slot_index(F.col("time"), SECOND).alias("second"))
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS ends"),
        )
        .withColumn("before", net_change)
    )
    concurrency = F.zeroifnull("before") + net_change
    peak_second = F.max_by(
        second, F.struct(concurrency.alias("count"), (-second).alias("earliness"))
    )
    return (
        aggregate_preceding(
            events_per_second, ["feed"], "second", {"before": F.sum}, block_bits=(15,)
        )
        .filter("pickups > 0")
        .groupBy("feed", start_of_hour(slot_start(second, SECOND)).alias("hour_start"))
        .agg(
            F.max(concurrency).alias("peak_count"),
            slot_start(peak_second, SECOND).alias("peak_at"),
        )
    )


def estimate_duration_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95),
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles of positive trip durations per feed and pickup location."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.col("seconds").cast("double"), fractions, int(1 / relative_error)
    )
    quantile_columns = [
        F.col("estimates")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    ]
    return (
        trips.withColumn("seconds", duration_seconds())
        .filter(_ends_after_start())
        .groupBy("feed", LOCATION)
        .agg(F.count("*").alias("trip_count"), estimates.alias("estimates"))
        .select("feed", LOCATION, "trip_count", *quantile_columns)
    )


def compute_location_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each location's PageRank, treating every trip as an edge from pickup to drop-off."""
    scores = page_rank(count_trips_by_route(trips).toDF("source", "target", "weight"))
    return scores.toDF("location_id", "out_count", "in_count", "score")


def detect_service_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Group locations by running community detection on the trip graph, seeded by district."""
    seeds = zones.select(
        F.col("location_id").alias("node"), F.col("district").alias("seed")
    )
    communities = find_communities(
        count_trips_by_route(trips).toDF("source", "target", "weight"), seeds
    )
    return communities.toDF("location_id", "trip_count", "community_id", "modularity")


def _ends_after_start() -> Column:
    return F.col("dropoff_datetime") > F.col("pickup_datetime")


def _explode_trip_events(trips: DataFrame) -> DataFrame:
    """Explode each trip with a positive duration into a pickup event and a drop-off event."""
    events = [
        F.struct(
            F.col(f"{event_type}_location_id").alias("location_id"),
            F.col(f"{event_type}_datetime").alias("time"),
            F.lit(event_type == "pickup").alias("is_pickup"),
        )
        for event_type in ("pickup", "dropoff")
    ]
    return trips.filter(_ends_after_start()).select("feed", F.inline(F.array(*events)))
