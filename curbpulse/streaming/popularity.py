"""Streaming pickup counts per location: cascading aggregation stages and related views."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import Feed
from curbpulse.operators import ranking, windows
from curbpulse.operators.combine import union_all, union_feeds, with_feed
from curbpulse.operators.messages import (
    COUNT_SCHEMA,
    LOCATION_SCHEMA,
    POPULAR_SCHEMA,
    TRIP_SCHEMA,
    DecodePolicy,
    Schema,
    decode,
    encode,
)
from curbpulse.operators.windows import LOCATION
from curbpulse.sinks.csv_files import RollingCountsSink
from curbpulse.sinks.segments import SegmentStore
from curbpulse.sinks.snapshots import SnapshotStore
from curbpulse.sinks.tables import PartitionedTable, hash_bucket
from curbpulse.sources.pace import RateLimit
from curbpulse.sources.topics import Topic
from curbpulse.streaming.job import BatchWriter, StreamJob

TripTopics = Mapping[Feed, Topic]

TOTALS_SCHEMA = "pickup_location_id INT, total_pickup_count BIGINT"
TOP_LOCATIONS_SCHEMA = """
    window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, place INT, pickup_location_id INT,
    pickup_count BIGINT, share DOUBLE"""
FEED_TOTALS_SCHEMA = (
    "feed STRING, pickup_location_id INT, start_offset BIGINT, pickup_count BIGINT"
)


def make_topic_writer(topic: Topic) -> BatchWriter:
    """Return a batch writer that appends each row to the topic as one JSON message."""
    return lambda batch_df, label: topic.append(encode(batch_df), label)


def trip_streams(
    job: StreamJob,
    topics: TripTopics,
    schema: Schema,
    policy: DecodePolicy = DecodePolicy.LENIENT,
) -> list[DataFrame]:
    """Return one stream of decoded messages per feed, each with a ``feed`` column."""
    streams = (
        with_feed(topic.read_stream(job.pace), feed) for feed, topic in topics.items()
    )
    return [decode(stream, schema, policy) for stream in streams]


def start_pickup_counts(
    job: StreamJob,
    topics: TripTopics,
    window: timedelta,
    writer: BatchWriter,
    policy: DecodePolicy = DecodePolicy.LENIENT,
) -> None:
    """Count trips per window and location, writing each count when its window closes."""
    schema = LOCATION_SCHEMA if policy is DecodePolicy.LENIENT else TRIP_SCHEMA
    trips = job.clock("counts", window).stamp(trip_streams(job, topics, schema, policy))
    job.start("counts", windows.count_pickups(trips, window), writer)


def start_count_sums(
    job: StreamJob, topic: Topic, window: timedelta, writer: BatchWriter
) -> None:
    """Sum a topic's counts from any producer, per location and arrival-time window."""
    messages = decode(topic.read_stream(job.pace), COUNT_SCHEMA)
    timestamped_df = job.clock("sums", window).stamp([messages])
    job.start("sums", windows.sum_counts(timestamped_df, window), writer)


def start_emitted_sums(
    job: StreamJob, topic: Topic, window: timedelta, writer: BatchWriter
) -> None:
    """Sum the counts that this job writes to a topic, per location and emission-time window.

    A count is emitted when its own window ends, so [12:50, 13:00) belongs to the hour from 13:00.
    """
    messages = decode(
        topic.read_stream(RateLimit(unread_since=job.pace.unread_since)), POPULAR_SCHEMA
    )
    timestamped_df = job.clock("sums", window, derived=True).stamp(
        [messages], "window_end"
    )
    job.start("sums", windows.sum_counts(timestamped_df, window), writer)


class TotalsStore:
    """Running totals per location, stored in one folder as a table and a headerless CSV."""

    def __init__(self, spark: SparkSession, output_dir: str, buckets: int = 4) -> None:
        self._bucket = hash_bucket(buckets, LOCATION)
        self._table = PartitionedTable(
            spark, f"{output_dir}/table", f"{TOTALS_SCHEMA}, bucket INT", ["bucket"]
        )
        self.csv = SnapshotStore(spark, f"{output_dir}/csv", TOTALS_SCHEMA, "csv")

    def update(self, updates_df: DataFrame, label: str) -> None:
        if self._table.upsert(updates_df.select("*", self._bucket), [LOCATION], label):
            self.csv.replace(self.read(), label)

    def read(self) -> DataFrame:
        return self._table.read().drop("bucket")


def start_totals(job: StreamJob, topic: Topic, output_dir: str) -> TotalsStore:
    """Maintain a running total of a topic's counts per location. Totals never expire."""
    store = TotalsStore(job.spark, output_dir)
    totals_df = windows.sum_location_totals(
        decode(topic.read_stream(job.pace), COUNT_SCHEMA)
    )
    job.start("totals", totals_df, store.update, mode="update")
    return store


def start_rolling_csv(
    job: StreamJob, topics: TripTopics, window: timedelta, sink: RollingCountsSink
) -> None:
    """Write the counts per window and location to rolling CSV files."""
    if job.pace.interval > sink.max_age:
        raise ValueError(
            f"files must end every {sink.max_age}; use a shorter batch interval"
        )
    sink.create()
    start_pickup_counts(job, topics, window, sink.append)


def start_busiest_location(
    job: StreamJob, topics: TripTopics, window: timedelta, output_dir: str
) -> SegmentStore:
    """Emit each window's busiest location once the window has closed."""
    trips = job.clock("busiest", window).stamp(
        trip_streams(job, topics, LOCATION_SCHEMA)
    )
    return job.append_to("busiest", ranking.busiest_location(trips, window), output_dir)


def start_top_locations(
    job: StreamJob, topics: TripTopics, window: timedelta, top_n: int, output_dir: str
) -> SegmentStore:
    """Emit each window's ``top_n`` busiest locations once the window has closed.

    Streaming DataFrames cannot be ranked, so rank per micro-batch: a window's counts share a batch.
    """
    output = SegmentStore(job.spark, output_dir, TOP_LOCATIONS_SCHEMA)

    def write_top_locations(counts_df: DataFrame, label: str) -> None:
        output.append(ranking.top_locations(counts_df, top_n), label)

    start_pickup_counts(job, topics, window, write_top_locations)
    return output


def start_sliding_counts(
    job: StreamJob, topics: TripTopics, step: timedelta, n_steps: int, output_dir: str
) -> SegmentStore:
    """Count pickups per location over a ``step * n_steps`` window that slides by ``step``."""
    streams = trip_streams(job, topics, LOCATION_SCHEMA)
    trips = job.clock(
        "sliding", step * n_steps, window_end=windows.tumbling_window_end(step)
    ).stamp(streams)
    return job.append_to(
        "sliding", windows.count_sliding_pickups(trips, step, n_steps), output_dir
    )


def start_surge_alerts(
    job: StreamJob,
    topics: TripTopics,
    output_dir: str,
    window: timedelta = timedelta(minutes=30),
    lookback: int = 4,
    factor: int = 3,
    min_pickups: int = 3,
) -> SegmentStore:
    """Alert when pickups reach ``factor`` times a location's mean in ``lookback`` prior windows."""
    streams = trip_streams(job, topics, LOCATION_SCHEMA)
    trips = job.clock("surges", window).stamp(
        s.filter(F.col(LOCATION).isNotNull()) for s in streams
    )
    count = F.col("pickup_count")
    alerts = windows.count_with_history(trips, window, lookback).filter(
        (count >= min_pickups) & (count * lookback >= F.col("previous_count") * factor)
    )
    return job.append_to("surges", alerts, output_dir)


def start_event_time_counts(
    job: StreamJob,
    topics: TripTopics,
    window: timedelta,
    writer: BatchWriter,
    side_output_dir: str,
    allowed_lag: timedelta = timedelta(hours=2),
) -> SegmentStore:
    """Count on-time trips by event time (pickup) and return the side output of all other trips.

    A trip is on time if it arrives at most ``allowed_lag`` after its pickup, and not before it.
    Only these trips advance the watermark, so an outlier pickup time cannot make other trips late.
    A trip that is read after its window was written also goes to the side output.
    """
    if job.wall_clock:
        raise ValueError("windows of pickup time cannot follow the wall clock")
    pickup = F.col("pickup_datetime")
    is_on_time = (
        F.col("arrived_at")
        .between(pickup, pickup + F.lit(allowed_lag))
        .eqNullSafe(True)
    )
    streams = trip_streams(job, topics, TRIP_SCHEMA)
    clock = job.clock(
        "event-counts", window, lag=allowed_lag, late_folder=side_output_dir
    )
    trips = clock.stamp(
        [stream.filter(is_on_time) for stream in streams], "pickup_datetime"
    )
    job.start("event-counts", windows.count_pickups(trips, window), writer)
    return job.append_to(
        "not-on-time", union_all(streams).filter(~is_on_time), side_output_dir
    )


def earliest_retained_offsets(
    records: DataFrame, retention: timedelta
) -> dict[str, int]:
    """Return each feed's smallest offset within ``retention`` of its latest arrival time."""
    last_arrivals = (
        records.groupBy("feed").agg(F.max("arrived_at").cast("string")).collect()
    )
    is_retained = F.lit(False)
    for feed, last_arrival in last_arrivals:
        cutoff = F.lit(last_arrival).cast("timestamp_ntz") - F.lit(retention)
        is_retained |= (F.col("feed") == feed) & (F.col("arrived_at") >= cutoff)
    return dict(
        records.filter(is_retained).groupBy("feed").agg(F.min("msg_offset")).collect()
    )


def start_feed_totals(
    job: StreamJob,
    topics: TripTopics,
    start_offsets: Mapping[str, int | None],
    output_dir: str,
) -> PartitionedTable:
    """Count each feed's trips per location from its start offset (the earliest if unspecified).

    The offsets apply only to the first run. A restarted job resumes from its checkpoint.
    """
    saved_offsets = job.remember("feed-totals", "start-offsets", dict(start_offsets))
    streams = {}
    for feed, topic in topics.items():
        start_offset = saved_offsets.get(feed.name)
        trips = decode(topic.read_stream(job.pace, start_offset), LOCATION_SCHEMA)
        streams[feed] = trips.withColumn(
            "start_offset", F.lit(start_offset).cast("bigint")
        )
    keys = ["feed", LOCATION, "start_offset"]
    counts = union_feeds(streams).groupBy(*keys).agg(F.count("*").alias("pickup_count"))
    table = PartitionedTable(job.spark, output_dir, FEED_TOTALS_SCHEMA, ["feed"])
    job.start(
        "feed-totals",
        counts,
        lambda df, label: table.upsert(df, keys, label),
        mode="update",
    )
    return table
