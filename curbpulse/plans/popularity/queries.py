"""Windowed pickup counts per location, from the initial aggregation to running totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import FHV, POPULAR_TOPIC, TOP_TOPIC
from curbpulse.functions.times import HOUR, MINUTE, SECOND
from curbpulse.jobs.sql_counts import rebuild_count_table
from curbpulse.operators import ranking, windows
from curbpulse.operators.combine import union_all
from curbpulse.operators.messages import (
    LOCATION_SCHEMA,
    POPULAR_SCHEMA,
    TOP_SCHEMA,
    Schema,
    decode,
)
from curbpulse.operators.windows import LOCATION
from curbpulse.sinks.csv_files import RollingCountsSink
from curbpulse.sources.catalog import Catalog
from curbpulse.sources.tables import TripTables
from curbpulse.sources.topics import Topic, open_topic
from curbpulse.storage import new_folder
from curbpulse.streaming import cascade, popularity
from curbpulse.streaming.job import replay
from curbpulse.streaming.popularity import make_topic_writer
from curbpulse.streaming.sql import LiveSql

_COUNT_WINDOWS_SQL = """
    SELECT window.start AS window_start, window.end AS window_end, pickup_location_id,
        count(*) AS pickup_count
    FROM (TABLE fhv_trips UNION ALL TABLE green_trips)
    GROUP BY window(clock, '10 minutes'), pickup_location_id"""
_SUM_WINDOWS_SQL = """
    SELECT pickup_location_id, sum(pickup_count) AS total_pickup_count, count(*) AS window_count,
        max(window_end) AS last_window_end
    FROM popular_pickup_location
    GROUP BY pickup_location_id"""


def stream_popular_pickups_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first stage: publish both feeds' 3-minute pickup counts per location."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        popular_topic = open_topic(spark, job.path("topics"), POPULAR_TOPIC)
        popularity.start_pickup_counts(
            job, topics, 3 * MINUTE, make_topic_writer(popular_topic)
        )
    return _read_decoded_topic(popular_topic, POPULAR_SCHEMA)


def stream_rollup_counts_20m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the second stage: publish 20-minute rollups of incoming counts per location."""
    count_topic = TripTables(spark, data_dir).count_topic()
    with replay(spark) as job:
        top_topic = open_topic(spark, job.path("topics"), TOP_TOPIC)
        popularity.start_count_sums(
            job, count_topic, 20 * MINUTE, make_topic_writer(top_topic)
        )
    return _read_decoded_topic(top_topic, TOP_SCHEMA)


def stream_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the final stage: maintain a running total of incoming counts per location."""
    count_topic = TripTables(spark, data_dir).count_topic()
    with replay(spark) as job:
        totals = popularity.start_totals(job, count_topic, job.path("totals"))
    return totals.read()


def stream_cascade_3m_20m_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lenient pipeline and return its 3-minute counts, 20-minute rollups and totals."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        catalog = Catalog(spark, "lenient_trips", job.path("database"))
        totals = cascade.start_lenient_cascade(
            job, topics, job.path("topics"), catalog, job.path("totals")
        )
    stages = {
        "popular": catalog.read(cascade.POPULAR_TABLE),
        "top": catalog.read(cascade.TOP_TABLE),
        "total": totals.csv.read().withColumnRenamed(
            "total_pickup_count", "pickup_count"
        ),
    }
    combined = union_all(
        df.withColumn("stage", F.lit(stage)) for stage, df in stages.items()
    )
    return combined.select("stage", *POPULAR_SCHEMA)


def stream_cascade_10m_60m_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict pipeline and return the hourly rollups of its 10-minute counts."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        catalog = Catalog(spark, "strict_trips", job.path("database"))
        cascade.start_strict_cascade(
            job, topics, job.path("topics"), catalog, job.path("quarantine")
        )
    return catalog.read(cascade.TOP_TABLE).select(*TOP_SCHEMA)


def stream_fhv_counts_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per location in 1-minute windows for the for-hire feed only."""
    topics = {FHV: TripTables(spark, data_dir).trip_topics()[FHV]}
    with replay(spark) as job:
        popular_topic = open_topic(spark, job.path("topics"), POPULAR_TOPIC)
        popularity.start_pickup_counts(
            job, topics, MINUTE, make_topic_writer(popular_topic)
        )
    return _read_decoded_topic(popular_topic, POPULAR_SCHEMA).drop("window_end")


def stream_rolling_csv_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 10-minute counts to rolling CSV files for consumers that do not read the topics."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        sink = RollingCountsSink(spark, job.path("counts"))
        popularity.start_rolling_csv(job, topics, 10 * MINUTE, sink)
    return sink.read()


def stream_busiest_location_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest location in each 30-minute window of the trip streams."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        busiest = popularity.start_busiest_location(
            job, topics, 30 * MINUTE, job.path("winners")
        )
    return busiest.read()


def stream_top_locations_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest locations in each hourly window of the trip streams."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        top_locations = popularity.start_top_locations(
            job, topics, HOUR, 10, job.path("leaders")
        )
    return top_locations.read()


def stream_sliding_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per location in a 1-hour window that slides every 10 minutes."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        counts = popularity.start_sliding_counts(
            job, topics, 10 * MINUTE, 6, job.path("counts")
        )
    return counts.read()


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a location's 30-minute count reaches three times its prior 2-hour average."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        alerts = popularity.start_surge_alerts(job, topics, job.path("alerts"))
    return alerts.read()


def stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups by event time, routing trips over two hours late to a side output."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark) as job:
        popular_topic = open_topic(spark, job.path("topics"), POPULAR_TOPIC)
        popularity.start_event_time_counts(
            job,
            topics,
            10 * MINUTE,
            make_topic_writer(popular_topic),
            job.path("not-on-time"),
        )
    return _read_decoded_topic(popular_topic, POPULAR_SCHEMA)


def stream_wall_clock_counts(
    spark: SparkSession, data_dir: str, length: timedelta = SECOND
) -> DataFrame:
    """Count pickups in wall-clock windows and sum the published counts per location."""
    topics = TripTables(spark, data_dir).trip_topics()
    with replay(spark, wall_clock=True) as job:
        popular_topic = open_topic(spark, job.path("topics"), POPULAR_TOPIC)
        popularity.start_pickup_counts(
            job, topics, length, make_topic_writer(popular_topic)
        )
    return (
        _read_decoded_topic(popular_topic, POPULAR_SCHEMA)
        .groupBy(LOCATION)
        .agg(
            F.sum("pickup_count").alias("pickup_count"),
            F.count("*").alias("window_count"),
        )
    )


def stream_counts_from_start_offset(
    spark: SparkSession, data_dir: str, retention: timedelta = 8 * HOUR
) -> DataFrame:
    """Count the trips a new consumer reads when starting from the earliest retained offsets."""
    tables = TripTables(spark, data_dir)
    start_offsets = popularity.earliest_retained_offsets(
        tables.trip_records(), retention
    )
    with replay(spark) as job:
        totals = popularity.start_feed_totals(
            job, tables.trip_topics(), start_offsets, job.path("totals")
        )
    return totals.read()


def stream_sql_live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert 10-minute counts into a topic with SQL and maintain a live view of location totals."""
    with replay(spark) as job:
        popular_topic = open_topic(spark, job.path("topics"), POPULAR_TOPIC)
        session = LiveSql(job)
        topics = TripTables(spark, data_dir).trip_topics()
        session.declare_feeds(topics, strict=True, quarantine=job.path("quarantine"))
        session.declare(cascade.POPULAR_TABLE, popular_topic, POPULAR_SCHEMA)
        session.insert("counts", popular_topic, _COUNT_WINDOWS_SQL, window=10 * MINUTE)
        read_totals = session.watch("totals", _SUM_WINDOWS_SQL, keys=[LOCATION])
    return read_totals()


def catalog_counts_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feeds as SQL tables and build a table of per-minute counts from them."""
    catalog = Catalog(spark, "trips", new_folder(spark, "database"))
    rebuild_count_table(
        catalog, TripTables(spark, data_dir).trip_topics(), "pickup_counts", MINUTE
    )
    return catalog.read("pickup_counts")


def top_locations_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest locations per 30-minute window, with their share of pickups."""
    return ranking.top_locations(_batch_counts(spark, data_dir, 30 * MINUTE), places=5)


def rank_as_written_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 30-minute counts partitioned by window and location, which keeps every location."""
    return ranking.keep_max_count_per_location(
        _batch_counts(spark, data_dir, 30 * MINUTE)
    )


def compare_rollup_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly counts rolled up by emission time with those rolled up by calendar hour."""
    return windows.compare_window_assignments(
        _batch_counts(spark, data_dir, 10 * MINUTE), 60 * MINUTE
    )


def _batch_counts(spark: SparkSession, data_dir: str, length: timedelta) -> DataFrame:
    trips = decode(TripTables(spark, data_dir).trip_records(), LOCATION_SCHEMA)
    return windows.count_pickups(windows.with_window_time(trips), length)


def _read_decoded_topic(topic: Topic, schema: Schema) -> DataFrame:
    return decode(topic.read(), schema).select(*schema)
