"""Rank locations by pickup count. Only aggregated counts are sorted, never individual trips."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.operators.windows import (
    LOCATION,
    window_bounds,
    aggregate_tumbling_windows,
)


def top_locations(counts: DataFrame, places: int) -> DataFrame:
    """Return each window's top locations with their rank (``place``) and ``share`` of its pickups.

    Ties are broken by ascending location id, with nulls last.
    """
    window = Window.partitionBy("window_start")
    rank_window = window.orderBy(F.desc("pickup_count"), F.asc_nulls_last(LOCATION))
    return counts.select(
        "window_start",
        "window_end",
        F.row_number().over(rank_window).alias("place"),
        LOCATION,
        "pickup_count",
        (F.col("pickup_count") / F.sum("pickup_count").over(window)).alias("share"),
    ).filter(F.col("place") <= places)


def keep_max_count_per_location(counts: DataFrame) -> DataFrame:
    """Keep the row with the highest count per window *and location*, adding ``row_num``.

    Ranking is within each location. This deduplicates counts from multiple producers and keeps every
    row of a single ``count_pickups`` result. Use ``top_locations`` to rank across locations.
    """
    rank_window = Window.partitionBy("window_start", LOCATION).orderBy(
        F.desc("pickup_count")
    )
    return counts.withColumn("row_num", F.row_number().over(rank_window)).filter(
        F.col("row_num") == 1
    )


def busiest_location(trips: DataFrame, window_duration: timedelta) -> DataFrame:
    """Compute rank 1 of ``top_locations`` from timed trips, as a streaming-compatible aggregation."""
    # Nulls sort first within a struct, so the null location ranks last in a tie.
    sort_key = F.struct(
        "record_count", (-F.col(LOCATION).cast("bigint")).alias("tie_break")
    )
    return (
        aggregate_tumbling_windows(trips, window_duration, [LOCATION])
        .groupBy("window")
        .agg(
            F.max_by(LOCATION, sort_key).alias(LOCATION),
            F.max("record_count").alias("pickup_count"),
        )
        .select(*window_bounds(), LOCATION, "pickup_count")
    )


def with_share_and_rank(counts: DataFrame) -> DataFrame:
    """Add each ``pickup_count``'s ``share`` of the total and its ``popularity_rank``.

    Only distinct counts are sorted. Since they sum to at most the number of trips N, there are
    fewer than ``sqrt(2 N) + 1`` of them, regardless of the number of locations.
    """
    count = F.col("pickup_count")
    tie_count = F.col("tied")
    rank_window = Window.orderBy(count.desc())
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = (
        counts.groupBy("pickup_count")
        .agg(F.count("*").alias("tied"))
        .select(
            "pickup_count",
            F.try_divide(count, F.sum(count * tie_count).over(unbounded_window)).alias(
                "share"
            ),
            (F.sum(tie_count).over(rank_window) - tie_count + 1)
            .cast("int")
            .alias("popularity_rank"),
        )
    )
    return counts.join(ranks, "pickup_count").select(
        *counts.columns, "share", "popularity_rank"
    )
