"""Streaming upserts that keep a table up to date despite late or out-of-order input.

Each micro-batch is reduced to one row per key and merged into the affected partitions. The table
itself holds the state, so no watermark is needed and no row is dropped as late.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.functions.times import start_of_hour
from curbpulse.jobs.quarantine import validate_deliveries
from curbpulse.operators.combine import union_all
from curbpulse.operators.deliveries import DELIVERY_COLUMNS, filter_usable_deliveries
from curbpulse.operators.messages import POPULAR_SCHEMA, TRIP_SCHEMA, parse_records
from curbpulse.operators.ordered import Aggregations, merged
from curbpulse.operators.windows import LOCATION
from curbpulse.sinks.segments import SegmentStore, write_segment
from curbpulse.sinks.tables import PartitionedTable, hash_bucket
from curbpulse.sources.topics import Topic
from curbpulse.storage import cached
from curbpulse.streaming.distinct import start_deduplication
from curbpulse.streaming.job import StreamJob
from curbpulse.streaming.popularity import TripTopics, trip_streams

PICKUP_HOURS_SCHEMA = """
    pickup_hour TIMESTAMP_NTZ, pickup_location_id INT, pickup_count BIGINT, late_count BIGINT,
    last_arrived_at TIMESTAMP_NTZ, pickup_date DATE"""
MERGED_COUNTS_SCHEMA = """
    window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, pickup_location_id INT,
    pickup_count BIGINT, message_count BIGINT, last_offset BIGINT, window_date DATE"""
LATEST_PICKUPS_SCHEMA = """
    pickup_location_id INT, feed STRING, msg_offset BIGINT, arrived_at TIMESTAMP_NTZ,
    pickup_datetime TIMESTAMP_NTZ, bucket INT"""
FILE_TRIPS_SCHEMA = """
    file_name STRING, delivery_id BIGINT, delivered_at TIMESTAMP_NTZ, record_no INT, feed STRING,
    pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ,
    pickup_location_id INT, dropoff_location_id INT, base_code STRING,
    passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, tip_amount DOUBLE,
    batch STRING"""
_VERSIONS_SCHEMA = "delivery_id BIGINT, file_name STRING, delivered_at TIMESTAMP_NTZ"


def start_pickup_hours(
    job: StreamJob,
    topics: TripTopics,
    path: str,
    late_after: timedelta = timedelta(hours=2),
) -> PartitionedTable:
    """Maintain total and late-arriving trip counts per pickup hour and location."""
    table = PartitionedTable(job.spark, path, PICKUP_HOURS_SCHEMA, ["pickup_date"])
    pickup_time = F.col("pickup_datetime")
    trips = union_all(trip_streams(job, topics, TRIP_SCHEMA)).filter(
        pickup_time.isNotNull()
    )
    increments = trips.select(
        start_of_hour(pickup_time).alias("pickup_hour"),
        LOCATION,
        pickup_time.cast("date").alias("pickup_date"),
        F.lit(1).alias("pickup_count"),
        (F.col("arrived_at") > pickup_time + F.lit(late_after))
        .cast("int")
        .alias("late_count"),
        F.col("arrived_at").alias("last_arrived_at"),
    )
    aggs = {"pickup_count": F.sum, "late_count": F.sum, "last_arrived_at": F.max}
    job.start(
        "pickup-hours",
        increments,
        lambda batch, label: _upsert_aggregates(table, batch, aggs, label),
    )
    return table


def start_count_merge(
    job: StreamJob, counts_topic: Topic, path: str, quarantine_path: str
) -> PartitionedTable:
    """Sum counts from multiple producers by window and location, deduplicating by offset.

    Records missing either window bound or the count are written to ``quarantine_path``.
    """
    counts_topic.require_offsets()
    table = PartitionedTable(job.spark, path, MERGED_COUNTS_SCHEMA, ["window_date"])
    reason = F.when(~F.col("is_message"), "not_object")
    for required_col in ("window_start", "window_end", "pickup_count"):
        reason = reason.when(F.col(required_col).isNull(), f"no_{required_col}")
    aggs = {"pickup_count": F.sum, "message_count": F.sum, "last_offset": F.max}

    def merge_batch(records: DataFrame, label: str) -> None:
        quarantine_cols = {
            "reason": reason,
            "payload": F.nvl2(reason, "payload", F.lit(None)),
        }
        validated = parse_records(records, POPULAR_SCHEMA).withColumns(quarantine_cols)
        rejected = validated.filter("reason IS NOT NULL").select(
            *records.columns, "reason"
        )
        increments = validated.filter("reason IS NULL").select(
            *POPULAR_SCHEMA,
            F.lit(1).alias("message_count"),
            F.col("msg_offset").alias("last_offset"),
            F.col("window_start").cast("date").alias("window_date"),
        )
        with cached(validated):
            write_segment(rejected, quarantine_path, label)
            _upsert_aggregates(table, increments, aggs, label)

    stream = counts_topic.read_stream(job.pace)
    start_deduplication(job, "count-merge", stream, F.col("msg_offset"), merge_batch)
    return table


def start_latest_pickups(
    job: StreamJob, topics: TripTopics, path: str, buckets: int = 4
) -> PartitionedTable:
    """Maintain the latest message per location, ordered by arrival time, feed name, then offset."""
    table = PartitionedTable(job.spark, path, LATEST_PICKUPS_SCHEMA, ["bucket"])

    def select_latest(df: DataFrame) -> DataFrame:
        latest_message = F.max(
            F.struct("arrived_at", "feed", "msg_offset", "pickup_datetime")
        ).alias("last")
        latest_by_location = df.groupBy(LOCATION).agg(latest_message)
        return latest_by_location.select(
            LOCATION, "last.*", hash_bucket(buckets, LOCATION)
        )

    def merge_batch(batch: DataFrame, label: str) -> None:
        table.merge(
            select_latest(batch),
            lambda existing, new: select_latest(union_all([existing, new])),
            label,
        )

    trips = union_all(trip_streams(job, topics, TRIP_SCHEMA))
    job.start("latest-pickups", trips.filter(F.col(LOCATION).isNotNull()), merge_batch)
    return table


class VersionedTripStore:
    """Stores trips under one folder and exposes the latest usable delivery for each file name.

    Each batch appends only its own trips, then commits them by adding one row per delivery to the
    version log. Write cost is independent of table size, and files are replaced atomically.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._trips = PartitionedTable(
            spark, f"{folder}/trips", FILE_TRIPS_SCHEMA, ["batch"]
        )
        self._versions = SegmentStore(spark, f"{folder}/versions", _VERSIONS_SCHEMA)

    def add(self, deliveries: DataFrame, trips: DataFrame, label: str) -> None:
        self._trips.replace_partitions(trips.withColumn("batch", F.lit(label)))
        self._versions.append(deliveries.select(*DELIVERY_COLUMNS), label)

    def read(self) -> DataFrame:
        return (
            self._trips.read()
            .join(self._newest(), "delivery_id", "left_semi")
            .drop("batch")
        )

    def compact(self) -> None:
        """Delete superseded trips to reclaim space. Call this only while the job is stopped."""
        self._trips.remove(
            self._versions.read().select("delivery_id").subtract(self._newest())
        )

    def _newest(self) -> DataFrame:
        latest_id = F.max_by("delivery_id", F.struct("delivered_at", "delivery_id"))
        latest_deliveries = (
            self._versions.read()
            .groupBy("file_name")
            .agg(latest_id.alias("delivery_id"))
        )
        return latest_deliveries.select("delivery_id")


def start_file_merge(
    job: StreamJob, deliveries: DataFrame, path: str, quarantine_path: str
) -> VersionedTripStore:
    """Ingest deliveries as they arrive, quarantining unusable deliveries and rejected records."""
    table = VersionedTripStore(job.spark, path)

    def merge_batch(batch: DataFrame, label: str) -> None:
        table.add(
            filter_usable_deliveries(batch),
            validate_deliveries(batch, quarantine_path, label),
            label,
        )

    job.start("file-merge", deliveries, merge_batch)
    return table


def _upsert_aggregates(
    table: PartitionedTable, increments: DataFrame, aggs: Aggregations, label: str
) -> None:
    """Upsert rows into the table. Columns in ``aggs`` are aggregated; the rest form the merge key."""
    keys = [column for column in table.schema.names if column not in aggs]

    def aggregate_by_key(*dfs: DataFrame) -> DataFrame:
        return merged(union_all(dfs), keys, aggs)

    table.merge(aggregate_by_key(increments), aggregate_by_key, label)
