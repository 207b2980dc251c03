"""Maintain tables and topics that handle late, duplicate and superseded input correctly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import FEEDS
from curbpulse.functions.times import MINUTE
from curbpulse.jobs import count_history, hourly_counts
from curbpulse.jobs.flow_release import release_flows
from curbpulse.operators.messages import TRIP_SCHEMA, decode
from curbpulse.sources.tables import TripTables
from curbpulse.sources.topics import RecordedTopic, read_feeds
from curbpulse.storage import new_folder
from curbpulse.streaming import merging
from curbpulse.streaming.archiving import start_archiving
from curbpulse.streaming.distinct import start_trip_deduplication
from curbpulse.streaming.job import replay

_AGEING_CUTS = (
    (date(2024, 2, 28), datetime(2024, 3, 1, 16)),
    (date(2024, 3, 1), datetime(2024, 3, 3, 16)),
)


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feeds into new topics, dropping redelivered and resent messages."""
    with replay(spark) as job:
        deduped_topics = {
            f: RecordedTopic(spark, job.path(f"clean-{f.topic}")).create()
            for f in FEEDS
        }
        start_trip_deduplication(
            job, TripTables(spark, data_dir).trip_topics(), deduped_topics
        )
    trips = decode(read_feeds(deduped_topics), TRIP_SCHEMA)
    return trips.select("feed", "payload", *TRIP_SCHEMA, "msg_offset")


def stream_archive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each record from both trip topics exactly once, then compact the archive."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        archive = start_archiving(job, topics, job.path("archive"))
    archive.compact()
    return archive.read()


def stream_merge_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of counts per pickup hour, merging in trips however late they arrive."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        table = merging.start_pickup_hours(job, topics, job.path("hours"))
    return table.read().drop("pickup_date")


def stream_merge_count_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge counts from multiple producers into one table, deduplicating redeliveries."""
    count_topic = TripTables(spark, data_dir).count_topic()
    with replay(spark) as job:
        table = merging.start_count_merge(
            job, count_topic, job.path("counts"), job.path("quarantine")
        )
    return table.read().drop("window_date")


def stream_latest_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest reported pickup for each location."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        table = merging.start_latest_pickups(job, topics, job.path("latest"))
    return table.read().drop("bucket")


def stream_merge_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files as they arrive, keep the latest version of each and count the stored trips."""
    with replay(spark) as job:
        deliveries = TripTables(spark, data_dir).delivery_stream(job.pace)
        table = merging.start_file_merge(
            job, deliveries, job.path("trips"), job.path("quarantine")
        )
    return (
        table.read()
        .groupBy("file_name", "pickup_location_id", "delivery_id")
        .agg(F.count("*").alias("pickup_count"))
    )


def backfill_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 2, 24),
    last: date = date(2024, 2, 28),
) -> DataFrame:
    """Store hourly counts from the topics, then backfill a date range from the CSV rows."""
    tables = TripTables(spark, data_dir)
    table = hourly_counts.open_hourly_counts(spark, new_folder(spark, "hourly-counts"))
    hourly_counts.store_topic_counts(table, tables.trip_records())
    hourly_counts.backfill(table, tables.raw_feeds(), first, last)
    return table.read().drop("pickup_date")


def age_count_history(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[tuple[date, datetime]] = _AGEING_CUTS,
) -> DataFrame:
    """Store 10-minute counts, then roll up older ones to hourly and daily grain at each cutoff."""
    history = count_history.open_history(spark, new_folder(spark, "count-history"))
    count_history.store_counts(
        history, TripTables(spark, data_dir).trip_records(), 10 * MINUTE
    )
    for daily_cutoff, hourly_cutoff in cuts:
        count_history.roll_up_history(history, daily_cutoff, hourly_cutoff)
    return history.read().drop("window_date")


def release_trip_flows(
    spark: SparkSession, data_dir: str, min_trips: int = 5
) -> DataFrame:
    """Export origin-destination counts, generalized to at least ``min_trips`` trips per group."""
    tables = TripTables(spark, data_dir)
    return release_flows(
        tables.trips(), tables.zones(), new_folder(spark, "release"), min_trips
    )
