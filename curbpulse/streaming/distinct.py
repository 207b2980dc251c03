"""Deduplicate a stream, regardless of how far apart the duplicates arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.feeds import Feed
from curbpulse.operators.combine import union_all
from curbpulse.operators.messages import decode
from curbpulse.sources.topics import Topic
from curbpulse.streaming.job import BatchWriter, StreamJob


def start_deduplication(
    job: StreamJob, stage: str, df: DataFrame, key: Column, write: BatchWriter
) -> None:
    """Start a stage that writes one row per key, in the micro-batch where the key first appears.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to the same task. Partial
    aggregation combines them before the shuffle, so a hot key costs one row per input task. Only keys
    are kept in state; full rows bypass it and are matched to their key's ``is_new`` flag per batch.
    """
    key_flags = (
        df.withColumn("batch_time", F.now())
        .groupBy(key.alias("key"))
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    keyed_rows = df.select(key.alias("key"), F.struct("*").alias("row"))

    def write_new_rows(batch: DataFrame, label: str) -> None:
        deduplicated = batch.groupBy("key").agg(
            F.expr("any(is_new) AS keep"), F.expr("min(row) AS row")
        )
        write(deduplicated.filter("keep").select("row.*"), label)

    job.start(
        stage,
        union_all([key_flags, keyed_rows]),
        write_new_rows,
        mode="update",
        large_state=True,
    )


def start_trip_deduplication(
    job: StreamJob, topics: Mapping[Feed, Topic], output_topics: Mapping[Feed, Topic]
) -> None:
    """Copy each feed's messages to its output topic, deduplicated by payload text."""
    digest = F.unhex(F.sha2("payload", 256))
    for feed, topic in topics.items():
        records = topic.read_stream(job.pace)
        write = _make_message_writer(output_topics[feed])
        start_deduplication(job, f"distinct-{feed.name}", records, digest, write)


def _make_message_writer(topic: Topic) -> BatchWriter:
    return lambda records, label: topic.append(decode(records, {}), label)
