"""Read the Parquet tables in a data directory with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbpulse.feeds import FEEDS, Feed
from curbpulse.operators.combine import union_all
from curbpulse.operators.trips import to_typed_trips
from curbpulse.sources.pace import RateLimit
from curbpulse.sources.topics import RecordedTopic, Topic, read_feeds

DELIVERY_SCHEMA = """
    delivery_id BIGINT, file_name STRING, feed STRING, delivered_at TIMESTAMP_NTZ, content STRING"""
ZONE_SCHEMA = "location_id BIGINT, district STRING, zone_name STRING"


def raw_schema(feed: Feed) -> str:
    """Return a feed's raw DDL schema: ``row_no`` (read order), then the CSV fields as strings."""
    return ", ".join(
        ["row_no BIGINT", *(f"{column} STRING" for column in feed.columns)]
    )


@dataclass(frozen=True)
class TripTables:
    """Reader for a directory that stores each table as a ``<name>.parquet`` file or subdirectory."""

    spark: SparkSession
    folder: str

    def raw_rows(self, feed: Feed) -> DataFrame:
        """Read the raw rows ingested from a feed's CSV files."""
        return self._read(f"{feed.name}_tripdata", raw_schema(feed))

    def raw_feeds(self) -> dict[Feed, DataFrame]:
        return {feed: self.raw_rows(feed) for feed in FEEDS}

    def raw_row_stream(self, feed: Feed, pace: RateLimit = RateLimit()) -> DataFrame:
        return self._stream(f"{feed.name}_tripdata", raw_schema(feed), pace)

    def feed_trips(self, feed: Feed, *extra_columns: str) -> DataFrame:
        """Return a feed's valid rows as typed trips, with ``row_no`` and the raw ``extra_columns``."""
        return to_typed_trips(self.raw_rows(feed), feed, "row_no", *extra_columns)

    def trips(self) -> DataFrame:
        """Return the typed trips from both feeds."""
        return union_all(self.feed_trips(feed) for feed in FEEDS)

    def trip_topics(self) -> dict[Feed, Topic]:
        return {
            f: RecordedTopic(self.spark, self._path(f"{f.name}_messages"))
            for f in FEEDS
        }

    def trip_records(self) -> DataFrame:
        """Read the records from both trip topics, with a ``feed`` column."""
        return read_feeds(self.trip_topics())

    def count_topic(self) -> Topic:
        """Return the topic of windowed counts sent by other deployments."""
        return RecordedTopic(self.spark, self._path("count_messages"))

    def deliveries(self) -> DataFrame:
        """Read the CSV files delivered by small operators, one row per file."""
        return self._read("trip_files", DELIVERY_SCHEMA)

    def delivery_stream(self, pace: RateLimit = RateLimit()) -> DataFrame:
        return self._stream("trip_files", DELIVERY_SCHEMA, pace)

    def zones(self) -> DataFrame:
        """Read the lookup table that maps location IDs to zone names and districts."""
        return self._read("taxi_zones", ZONE_SCHEMA)

    def _path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _stream(self, table: str, schema: str, pace: RateLimit) -> DataFrame:
        reader = self.spark.readStream.schema(schema).options(**pace.file_options())
        return reader.parquet(self._path(table), recursiveFileLookup=True)
