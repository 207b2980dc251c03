"""Hourly pickup counts per location, loaded from topics and backfilled from CSV files.

Topics can drop, duplicate and expire messages, so the CSV files are the source of truth.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import Feed
from curbpulse.functions.times import start_of_hour
from curbpulse.operators.combine import union_all
from curbpulse.operators.messages import TRIP_SCHEMA, decode
from curbpulse.operators.trips import to_typed_trips
from curbpulse.sinks.tables import PartitionedTable
from curbpulse.storage import SharedPath, stored

HOURLY_COUNTS_SCHEMA = """
    pickup_hour TIMESTAMP_NTZ, pickup_location_id INT, pickup_count BIGINT, source STRING,
    pickup_date DATE"""


def open_hourly_counts(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, HOURLY_COUNTS_SCHEMA, ["pickup_date"])


def store_topic_counts(table: PartitionedTable, records: DataFrame) -> None:
    """Write hourly counts of trip messages that have a pickup time, skipping backfilled dates."""
    trips = decode(records, TRIP_SCHEMA).filter(F.col("pickup_datetime").isNotNull())
    counts = _count_hourly_pickups(trips, "topic")
    for marker in _backfill_markers_path(table).children():
        start_date, end_date = map(date.fromisoformat, marker.read_text().split())
        counts = counts.filter(~F.col("pickup_date").between(start_date, end_date))
    table.replace_partitions(counts)


def backfill(
    table: PartitionedTable,
    feeds: Mapping[Feed, DataFrame],
    start_date: date,
    end_date: date,
) -> None:
    """Rebuild the partitions from ``start_date`` to ``end_date`` (inclusive) from the raw rows.

    Dates in the range that have no trips are cleared. Files outside the range are not modified.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    trips = union_all(
        to_typed_trips(_filter_by_pickup_date(rows, feed, start_date, end_date), feed)
        for feed, rows in feeds.items()
    )
    counts = stored(_count_hourly_pickups(trips, "file"))
    _backfill_markers_path(table).add_text(
        f"{start_date}-to-{end_date}", f"{start_date} {end_date}"
    )
    table.replace_partitions(counts)
    written_dates = {
        row.pickup_date for row in counts.select("pickup_date").distinct().collect()
    }
    for day in {
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    } - written_dates:
        table.empty_partition(pickup_date=day)


def _backfill_markers_path(table: PartitionedTable) -> SharedPath:
    """Return the backfill marker directory. Markers are needed as a backfilled date may be empty."""
    return SharedPath(table.spark, table.path) / "_backfills"


def _filter_by_pickup_date(
    rows: DataFrame, feed: Feed, start_date: date, end_date: date
) -> DataFrame:
    # Valid timestamps sort lexicographically, and filtering the string allows predicate pushdown.
    raw_pickup_time = F.col(feed.field("pickup_datetime").column)
    return rows.filter(
        raw_pickup_time.between(f"{start_date} 00:00:00", f"{end_date} 23:59:59")
    )


def _count_hourly_pickups(trips: DataFrame, source: str) -> DataFrame:
    hour = start_of_hour(F.col("pickup_datetime")).alias("pickup_hour")
    return (
        trips.groupBy(hour, "pickup_location_id")
        .agg(F.count("*").alias("pickup_count"))
        .withColumns(
            {"source": F.lit(source), "pickup_date": F.col("pickup_hour").cast("date")}
        )
    )
