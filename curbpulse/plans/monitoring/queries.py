"""Monitor topic contents, message delivery and live metrics that supplement the pickup counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbpulse.feeds import FHV, GREEN
from curbpulse.functions.times import HOUR, MINUTE
from curbpulse.jobs.publishing import republish_missing
from curbpulse.jobs.quarantine import dead_letter_records
from curbpulse.operators.messages import TRIP_SCHEMA, decode
from curbpulse.reports import delivery
from curbpulse.sinks.segments import new_batch_label
from curbpulse.sources.tables import TripTables
from curbpulse.sources.topics import open_trip_topics, read_feeds
from curbpulse.storage import new_folder
from curbpulse.streaming import monitoring
from curbpulse.streaming.job import replay

_RETAINED_FROM = datetime(2024, 2, 26)


def decode_trips_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and union both trip topics, nulling invalid fields and dropping malformed records."""
    return decode(TripTables(spark, data_dir).trip_records(), TRIP_SCHEMA).drop(
        "payload"
    )


def check_trips_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records that fail strict decoding to a dead-letter directory and return them."""
    records = TripTables(spark, data_dir).trip_records()
    dead_letters = dead_letter_records(
        records, new_folder(spark, "dead-letters"), new_batch_label()
    )
    return dead_letters.read().select(
        "feed", "msg_offset", "reason", "payload", "deliveries"
    )


def compare_timestamp_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickup timestamps each format parses; the wrong format silently yields nulls."""
    return delivery.profile_time_formats(TripTables(spark, data_dir).trip_records())


def scan_count_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the count topic as a typed table, including each count's emission delay."""
    return delivery.compute_emission_delays(
        TripTables(spark, data_dir).count_topic().read()
    )


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pickup-to-arrival lag percentiles to help choose a watermark delay."""
    return delivery.compute_lag_percentiles(TripTables(spark, data_dir).trip_records())


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed outages and the catch-up bursts that distort the counts."""
    return delivery.detect_outages(TripTables(spark, data_dir).trip_records())


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records that arrive out of order by more than 0, 1, 5, 15 or 30 minutes."""
    thresholds = [minutes * MINUTE for minutes in (0, 1, 5, 15, 30)]
    return delivery.count_out_of_order_records(
        TripTables(spark, data_dir).trip_records(), thresholds
    )


def trip_delivery_receipts(
    spark: SparkSession, data_dir: str, retained_from: datetime = _RETAINED_FROM
) -> DataFrame:
    """Return each CSV trip's topic offset, or the reason it was not delivered."""
    tables = TripTables(spark, data_dir)
    return delivery.match_delivery_receipts(
        tables.trips(), tables.trip_records(), retained_from
    )


def republish_lost_trips(
    spark: SparkSession, data_dir: str, retained_from: datetime = _RETAINED_FROM
) -> DataFrame:
    """Republish trips that never reached their topic and return the republished messages."""
    tables = TripTables(spark, data_dir)
    topics = open_trip_topics(spark, new_folder(spark, "republished"))
    republish_missing(tables.raw_feeds(), tables.trip_records(), retained_from, topics)
    schema = delivery.IDENTITY_SCHEMA
    return decode(read_feeds(topics), schema).select("feed", *schema)


def reconcile_files_with_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV trips that are missing from or duplicated in the topics."""
    tables = TripTables(spark, data_dir)
    return delivery.reconcile_trip_counts(tables.trips(), tables.trip_records())


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each feed's hourly volume, redeliveries and errors masked by lenient decoding."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        health = monitoring.start_topic_health(job, topics, HOUR, job.path("health"))
    return health.read().drop("window_end")


def stream_feed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the green taxi share of each location's hourly pickups across both feeds."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        shares = monitoring.start_feed_shares(job, topics, HOUR, job.path("shares"))
    return shares.read().drop("window_end")


def stream_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming pickups per district in 20-minute windows."""
    tables = TripTables(spark, data_dir)
    with replay(spark) as job:
        counts = monitoring.start_district_counts(
            job,
            tables.trip_topics(),
            tables.zones(),
            20 * MINUTE,
            job.path("districts"),
        )
    return counts.read()


def stream_green_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum green taxi passengers, miles, fares and tips per location and hour."""
    green_topic = TripTables(spark, data_dir).trip_topics()[GREEN]
    with replay(spark) as job:
        revenue = monitoring.start_green_revenue(
            job, green_topic, HOUR, job.path("takings")
        )
    return revenue.read().drop("window_end")


def stream_base_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each base's trips, starting a new session after a gap of over 30 minutes."""
    fhv_topic = TripTables(spark, data_dir).trip_topics()[FHV]
    with replay(spark) as job:
        sessions = monitoring.start_base_sessions(
            job, fhv_topic, 30 * MINUTE, job.path("sessions")
        )
    return sessions.read()


def stream_heavy_base_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-hitter (base, location) pairs without keeping a count for every pair."""
    fhv_topic = TripTables(spark, data_dir).trip_topics()[FHV]
    with replay(spark) as job:
        heavy_hitters = monitoring.start_heavy_hitters(
            job, fhv_topic, job.path("pairs")
        )
    return heavy_hitters.read()
