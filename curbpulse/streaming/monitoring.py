"""Streaming metrics beyond pickup counts: feed health, feed shares, districts, revenue and bases."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.feeds import FHV, GREEN
from curbpulse.functions import csv_values
from curbpulse.functions.times import MICROSECOND, format_interval
from curbpulse.operators.combine import with_feed
from curbpulse.operators.messages import (
    LOCATION_SCHEMA,
    decode,
    parse_records,
    feed_schema,
)
from curbpulse.operators.windows import (
    TIME_COLUMN,
    LOCATION,
    window_bounds,
    aggregate_tumbling_windows,
)
from curbpulse.sinks.segments import SegmentStore
from curbpulse.sinks.snapshots import SnapshotStore
from curbpulse.sources.topics import Topic
from curbpulse.streaming.job import StreamJob
from curbpulse.streaming.popularity import TripTopics, trip_streams

HEAVY_HITTERS_SCHEMA = """
    base_code STRING, pickup_location_id INT, estimated_count BIGINT, total_count BIGINT"""

# Partial sketches are first merged into this many shards to avoid a single-task bottleneck.
_SKETCH_SHARDS = 64
_REVENUE_MEASURES = {
    "passengers": "passenger_count",
    "miles": "trip_distance",
    "fares": "fare_amount",
    "tips": "tip_amount",
}


def start_topic_health(
    job: StreamJob, topics: TripTopics, window_length: timedelta, folder: str
) -> SegmentStore:
    """Report volume, redeliveries, and records dropped or nulled by lenient parsing per feed and window.

    Distinct offsets are counted exactly with a bitmap, where each word covers 64 consecutive offsets.
    ``redelivered_count`` is null for topics without offsets.
    """
    offset = F.col("msg_offset")
    is_message = F.col("is_message")
    feeds = [
        with_feed(
            parse_records(topic.read_stream(job.pace), LOCATION_SCHEMA), feed
        ).select(
            "feed",
            "arrived_at",
            F.shiftright(offset, 6).alias("word"),
            F.expr("shiftleft(1L, CAST(msg_offset & 63 AS INT))").alias("bit"),
            (~is_message).alias("is_dropped"),
            (is_message & F.col(LOCATION).isNull()).alias("is_unlocated"),
            F.coalesce(F.octet_length("payload"), F.lit(0))
            .cast("bigint")
            .alias("size"),
        )
        for feed, topic in topics.items()
    ]
    partial_metrics = aggregate_tumbling_windows(
        job.clock("health", window_length).stamp(feeds),
        window_length,
        ["feed", "word"],
        F.bit_count(F.bit_or("bit")).alias("offsets"),
        F.count_if("is_dropped").alias("dropped_count"),
        F.count_if("is_unlocated").alias("null_location_count"),
        F.sum("size").alias("payload_bytes"),
        F.max("size").alias("max_payload_bytes"),
    )
    metrics = {
        "row_count": F.sum("record_count"),
        "redelivered_count": F.sum(F.col("record_count") - F.col("offsets")),
        "dropped_count": F.sum("dropped_count"),
        "null_location_count": F.sum("null_location_count"),
        "payload_bytes": F.sum("payload_bytes"),
        "max_payload_bytes": F.max("max_payload_bytes"),
    }
    health = (
        partial_metrics.groupBy("window", "feed")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("feed", *window_bounds(), *metrics)
    )
    return job.append_to("health", health, folder, large_state=True)


def start_feed_shares(
    job: StreamJob, topics: TripTopics, window_length: timedelta, folder: str
) -> SegmentStore:
    """Report each feed's pickup count and the green taxi share per window and location."""
    streams = trip_streams(job, topics, LOCATION_SCHEMA)
    trips = job.clock("shares", window_length).stamp(streams)
    counts = [
        F.count_if(F.col("feed") == f.name).alias(f"{f.name}_count")
        for f in (FHV, GREEN)
    ]
    shares = aggregate_tumbling_windows(
        trips, window_length, [LOCATION], *counts
    ).select(
        *window_bounds(),
        LOCATION,
        "fhv_count",
        "green_count",
        (F.col("green_count") / F.col("record_count")).alias("green_share"),
    )
    return job.append_to("shares", shares, folder)


def start_district_counts(
    job: StreamJob,
    topics: TripTopics,
    zones: DataFrame,
    window_length: timedelta,
    folder: str,
) -> SegmentStore:
    """Count pickups and distinct pickup locations per window and district.

    Trips are pre-aggregated by location, so only the counts are joined with the zones. This also
    avoids a distinct aggregation, which Structured Streaming does not support.
    """
    streams = trip_streams(job, topics, LOCATION_SCHEMA)
    trips = job.clock("districts", window_length).stamp(streams)
    districts = (
        aggregate_tumbling_windows(trips, window_length, [LOCATION])
        .join(zones, F.col(LOCATION) == F.col("location_id"), "left")
        .groupBy("window", "district")
        .agg(
            F.sum("record_count").alias("pickup_count"),
            F.count(LOCATION).alias("location_count"),
        )
        .select(*window_bounds(), "district", "pickup_count", "location_count")
    )
    return job.append_to("districts", districts, folder)


def start_green_revenue(
    job: StreamJob, green_topic: Topic, window_length: timedelta, folder: str
) -> SegmentStore:
    """Sum green taxi pickups, passengers, miles, fares and tips per window and location."""
    messages = decode(
        green_topic.read_stream(job.pace),
        feed_schema(GREEN, LOCATION, *_REVENUE_MEASURES.values()),
    )
    sums = [F.sum(field).alias(name) for name, field in _REVENUE_MEASURES.items()]
    revenue = aggregate_tumbling_windows(
        job.clock("takings", window_length).stamp([messages]),
        window_length,
        [LOCATION],
        *sums,
    )
    pickups = F.col("record_count").alias("pickup_count")
    return job.append_to(
        "takings",
        revenue.select(*window_bounds(), LOCATION, pickups, *_REVENUE_MEASURES),
        folder,
    )


def start_base_sessions(
    job: StreamJob, fhv_topic: Topic, session_gap: timedelta, folder: str
) -> SegmentStore:
    """Sessionize each base's trips, starting a new session after a gap longer than ``session_gap``.

    A late trip goes to the side output. If other trips link it to an open session, it may count there too.
    """
    end = F.unix_micros(TIME_COLUMN) + session_gap // MICROSECOND
    trips = job.clock("sessions", session_gap, window_end=end).stamp(
        [_dispatched_trips(job, fhv_topic)]
    )
    sessions = (
        trips.groupBy(
            F.session_window(TIME_COLUMN, format_interval(session_gap)), "base_code"
        )
        .agg(
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            F.count("*").alias("trip_count"),
        )
        .drop("session_window")
    )
    return job.append_to("sessions", sessions, folder, large_state=True)


def start_heavy_hitters(
    job: StreamJob, fhv_topic: Topic, folder: str, min_share: float = 0.002
) -> SnapshotStore:
    """Track the (base, location) pairs that account for at least ``min_share`` of all trips.

    Every such pair is reported, and none below half that share. State is a fixed number of
    frequent-items sketches, sized to bound the count error at a quarter of ``min_share``.
    """
    # A sketch's error is at most 3.5 / slots of its total count. It retains every item whose count
    # exceeds twice that error, and has a load factor of 0.75.
    max_items_tracked = math.ceil(2 * 3.5 / (min_share / 4) * 0.75)
    sketches = (
        _dispatched_trips(job, fhv_topic)
        .filter(F.col(LOCATION).isNotNull())
        .select(
            F.concat_ws(" ", "base_code", LOCATION).alias("pair"),
            (F.spark_partition_id() % _SKETCH_SHARDS).alias("shard"),
        )
        .groupBy("shard")
        .agg(
            F.expr(
                f"approx_top_k(pair, {max_items_tracked}, {max_items_tracked}) AS pairs"
            ),
            F.expr("count(*) AS n"),
        )
    )
    snapshots = SnapshotStore(job.spark, folder, HEAVY_HITTERS_SCHEMA)

    def write_snapshot(shards: DataFrame, label: str) -> None:
        heavy_hitters = (
            shards.selectExpr("pairs", "sum(n) OVER () AS total_count")
            .selectExpr("inline(pairs)", "total_count")
            .groupBy("item", "total_count")
            .agg(F.sum("count").alias("estimated_count"))
            .filter(
                F.col("estimated_count") >= F.col("total_count") * (0.75 * min_share)
            )
            .selectExpr(
                "split_part(item, ' ', 1) AS base_code",
                f"int(split_part(item, ' ', 2)) AS {LOCATION}",
                "estimated_count",
                "total_count",
            )
        )
        snapshots.replace(heavy_hitters, label)

    job.start("heavy-pairs", sketches, write_snapshot, mode="complete")
    return snapshots


def _dispatched_trips(job: StreamJob, fhv_topic: Topic) -> DataFrame:
    """Return the for-hire messages that have a valid ``base_code``."""
    messages = decode(
        fhv_topic.read_stream(job.pace), feed_schema(FHV, LOCATION, "dispatch_num")
    )
    base_code = F.expr(csv_values.base_code("dispatch_num")).alias("base_code")
    return messages.select("arrived_at", LOCATION, base_code).filter(
        F.col("base_code").isNotNull()
    )
