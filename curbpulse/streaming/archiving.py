"""Archive every record in the trip topics before its retention period expires."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import Feed
from curbpulse.sinks.tables import PartitionedTable
from curbpulse.sources.topics import Topic, stream_feeds
from curbpulse.streaming.job import StreamJob

RECORD_ARCHIVE_SCHEMA = """
    feed STRING, msg_offset BIGINT, arrival_date DATE, arrived_at TIMESTAMP_NTZ, payload STRING"""


def open_record_archive(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the archive table. Call ``compact`` between runs to merge small micro-batch files."""
    return PartitionedTable(
        spark, path, RECORD_ARCHIVE_SCHEMA, ["feed", "arrival_date"]
    )


def start_archiving(
    job: StreamJob, topics: Mapping[Feed, Topic], path: str
) -> PartitionedTable:
    """Archive each feed's records, including malformed ones, deduplicated by offset."""
    for topic in topics.values():
        topic.require_offsets()
    archive = open_record_archive(job.spark, path)
    records_df = stream_feeds(topics, job.pace)
    dated_df = records_df.withColumn("arrival_date", F.col("arrived_at").cast("date"))
    job.start(
        "archive", dated_df, lambda batch_df, _: _append_new_records(archive, batch_df)
    )
    return archive


def _append_new_records(archive: PartitionedTable, batch_df: DataFrame) -> None:
    """Append the records that are not already in the archive.

    Deduplicating against the archive keeps the stream stateless and makes batch retries
    idempotent. Duplicates have the same arrival time, so the lookup only needs to scan the
    batch's date partitions and offset range.
    """
    offset_ranges = (
        batch_df.groupBy(*archive.partition_by)
        .agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
        .collect()
    )
    if not offset_ranges:
        return
    archive.recover()
    in_range = F.col("msg_offset").between(
        min(r.first for r in offset_ranges), max(r.last for r in offset_ranges)
    )
    existing_keys_df = (
        archive.read()
        .filter(archive.within(offset_ranges) & in_range)
        .select("feed", "msg_offset")
    )
    archive.append(
        batch_df.distinct().join(existing_keys_df, ["feed", "msg_offset"], "left_anti")
    )
