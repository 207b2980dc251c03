"""Validate, load and publish raw CSV rows and delivered files."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import FEEDS, Feed
from curbpulse.functions import json_values
from curbpulse.jobs.quarantine import quarantine_rows, validate_deliveries
from curbpulse.jobs.replay import replay_rows
from curbpulse.jobs.trip_archive import upsert_trips, open_trip_archive
from curbpulse.operators.combine import union_feeds
from curbpulse.operators.deliveries import check_headers
from curbpulse.operators.messages import (
    LOCATION_SCHEMA,
    TOP_SCHEMA,
    TRIP_SCHEMA,
    decode,
    feed_schema,
)
from curbpulse.reports import row_quality
from curbpulse.sinks.segments import SegmentStore, new_batch_label
from curbpulse.sources.pace import RateLimit
from curbpulse.sources.tables import TripTables
from curbpulse.sources.topics import Topic, open_trip_topics
from curbpulse.sources.trip_csv import IngestSource
from curbpulse.storage import new_folder
from curbpulse.streaming.job import StreamJob, replay
from curbpulse.streaming.publishing import (
    audit_delivery,
    start_delivery_publishing,
    start_publishing,
)


def stream_publish_both_feeds(
    spark: SparkSession, data_dir: str, pace: RateLimit = RateLimit(max_records=250_000)
) -> DataFrame:
    """Publish both feeds concurrently under a rate limit and reconcile the row counts."""
    with replay(spark, pace=pace) as job:
        ledger, topics = _start_feed_publishers(job, TripTables(spark, data_dir))
    return audit_delivery(ledger.read(), topics)


def stream_paced_replay(
    spark: SparkSession,
    data_dir: str,
    batches: int = 5,
    interval: timedelta = timedelta(0),
) -> DataFrame:
    """Replay each feed in file order in equal-sized batches and summarize each by location."""
    tables = TripTables(spark, data_dir)
    accepted_counts = dict(tables.trips().groupBy("feed").count().collect())
    batch_sizes = {
        feed: math.ceil(accepted_counts.get(feed.name, 1) / batches) for feed in FEEDS
    }
    with replay(spark, pace=RateLimit(interval)) as job:
        _, topics = _start_feed_publishers(job, tables, batch_sizes)
    published = union_feeds(
        {feed: topic.read_batches() for feed, topic in topics.items()}
    )
    batch_no = F.substring_index("label", "-", -1).cast("bigint").alias("batch_no")
    return (
        decode(published, TRIP_SCHEMA)
        .groupBy("feed", batch_no, "pickup_location_id")
        .agg(
            F.count("*").alias("message_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def stream_publish_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each incoming file using its own header, publish its rows and return the messages."""
    with replay(spark) as job:
        topics = open_trip_topics(spark, job.path("topics"))
        deliveries = TripTables(spark, data_dir).delivery_stream(job.pace)
        start_delivery_publishing(job, deliveries, topics, job.path("quarantine"))
    time_fields = dict.fromkeys(
        ("pickup_datetime", "dropoff_datetime"), json_values.text
    )
    schemas = {
        feed: LOCATION_SCHEMA | time_fields | feed_schema(feed) | time_fields
        for feed in FEEDS
    }
    return union_feeds(
        {f: decode(topics[f].read(), s).select(*s) for f, s in schemas.items()}
    )


def replay_files_to_popularity(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Simulate publishing each feed at one message per second and return the 20-minute rollups."""
    feeds = TripTables(spark, data_dir).raw_feeds()
    top_topic = replay_rows(spark, feeds, new_folder(spark, "replay"), start)
    return decode(top_topic.read(), TOP_SCHEMA).select(*TOP_SCHEMA)


def load_trip_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both feeds into one typed table, verify that no rows were lost and return it."""
    archive = open_trip_archive(spark, new_folder(spark, "trip-archive"))
    upsert_trips(archive, TripTables(spark, data_dir).raw_feeds())
    return archive.read()


def quarantine_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that cannot be published and report the field that failed validation."""
    feeds = TripTables(spark, data_dir).raw_feeds()
    quarantine = quarantine_rows(
        feeds, new_folder(spark, "quarantine"), new_batch_label()
    )
    return quarantine.read().select(
        "feed", "row_no", "bad_field", "raw_value", "bad_field_count"
    )


def profile_trip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, valid and invalid values of each field that the publisher converts."""
    return row_quality.profile_fields(TripTables(spark, data_dir).raw_feeds())


def find_repeated_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows that duplicate an earlier row and therefore inflate the counts."""
    return row_quality.find_duplicate_rows(TripTables(spark, data_dir).raw_feeds())


def flag_implausible_trips(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 12),
    last_day: date = date(2024, 3, 3),
) -> DataFrame:
    """Flag trips that are accepted for publishing but fail plausibility checks."""
    tables = TripTables(spark, data_dir)
    return row_quality.find_implausible_trips(
        tables.trips(), tables.zones(), first_day, last_day
    )


def check_trip_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header for schema drift before loading."""
    return check_headers(TripTables(spark, data_dir).deliveries())


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered files into typed trips, quarantining unusable files and rejected records."""
    deliveries = TripTables(spark, data_dir).deliveries()
    return validate_deliveries(
        deliveries, new_folder(spark, "quarantine"), new_batch_label()
    ).select(
        "delivery_id",
        "feed",
        "pickup_location_id",
        "pickup_datetime",
        "dropoff_datetime",
    )


def _start_feed_publishers(
    job: StreamJob, tables: TripTables, batch_sizes: dict[Feed, int] | None = None
) -> tuple[SegmentStore, dict[Feed, Topic]]:
    sources = {
        feed: IngestSource(tables.raw_row_stream(feed, job.pace.in_files()))
        for feed in FEEDS
    }
    topics = open_trip_topics(job.spark, job.path("topics"))
    output_dirs = job.path("quarantine"), job.path("ledger")
    return start_publishing(job, sources, topics, *output_dirs, batch_sizes), topics
