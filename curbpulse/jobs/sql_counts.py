"""Compute windowed pickup counts in Spark SQL over feeds registered as catalog tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from curbpulse.feeds import Feed
from curbpulse.functions.times import format_interval
from curbpulse.sources.catalog import Catalog, table_name
from curbpulse.sources.topics import Topic

COUNT_TABLE_SCHEMA = """
    window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ,
    pickup_location_id INT, pickup_count BIGINT"""


def rebuild_count_table(
    catalog: Catalog,
    topics: Mapping[Feed, Topic],
    table: str,
    window_duration: timedelta,
) -> None:
    """Recreate the feed tables and ``table``, then insert the counts per window and location."""
    catalog.declare_feeds(topics)
    catalog.declare_empty_table(table, COUNT_TABLE_SCHEMA)
    trips_sql = " UNION ALL ".join(
        f"TABLE {catalog.full_name(table_name(f.topic))}" for f in topics
    )
    catalog.spark.sql(f"""
        INSERT INTO {catalog.full_name(table)}
        SELECT window.start, window.end, pickup_location_id, count(*)
        FROM ({trips_sql})
        GROUP BY window(arrived_at, '{format_interval(window_duration)}'), pickup_location_id
        """)
