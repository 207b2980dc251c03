"""Replay raw rows in batch to reproduce the output of the streaming jobs.

Each feed is published at one message per second on a simulated clock. The counts and sums are then
computed topic by topic, using the same operators as the streaming jobs.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import POPULAR_TOPIC, TOP_TOPIC, Feed
from curbpulse.functions.times import time_literal
from curbpulse.jobs.publishing import screened_messages
from curbpulse.operators import windows
from curbpulse.operators.messages import (
    LOCATION_SCHEMA,
    POPULAR_SCHEMA,
    decode,
    encode,
    trip_payload,
)
from curbpulse.operators.ordered import aggregate_preceding
from curbpulse.session import run_concurrently
from curbpulse.sources.topics import RecordedTopic, Topic, open_topic, read_feeds

_LABEL = "replay"


def build_replay_records(messages: DataFrame, feed: Feed, start: datetime) -> DataFrame:
    """Convert valid messages to topic records in ``row_no`` order, one per second from ``start``."""
    increments = messages.withColumn("msg_offset", F.lit(1))
    offset = F.zeroifnull("msg_offset")
    return aggregate_preceding(increments, [], "row_no", {"msg_offset": F.sum}).select(
        offset.alias("msg_offset"),
        F.timestamp_add("SECOND", offset, time_literal(start)).alias("arrived_at"),
        trip_payload(feed),
    )


def replay_rows(
    spark: SparkSession,
    feeds: Mapping[Feed, DataFrame],
    output_dir: str,
    start: datetime,
    count_window: timedelta = timedelta(minutes=3),
    sum_window: timedelta = timedelta(minutes=20),
) -> Topic:
    """Write all four topics and quarantined rows under ``output_dir``, and return the sums topic.

    Topics already completed by a previous attempt in that directory are left unchanged.
    """
    topics = {
        feed: RecordedTopic(spark, f"{output_dir}/{feed.topic}").create()
        for feed in feeds
    }

    def publish_feed(feed: Feed) -> None:
        quarantine = f"{output_dir}/quarantine/{feed.name}"
        with screened_messages(feeds[feed], feed, quarantine, _LABEL) as (messages, _):
            topics[feed].append(build_replay_records(messages, feed, start), _LABEL)

    run_concurrently(spark, *(partial(publish_feed, feed) for feed in feeds))

    popular_topic, top_topic = (
        open_topic(spark, output_dir, name) for name in (POPULAR_TOPIC, TOP_TOPIC)
    )
    published_trips = windows.with_window_time(
        decode(read_feeds(topics), LOCATION_SCHEMA)
    )
    counts = windows.count_pickups(published_trips, count_window)
    popular_topic.append(encode(counts), _LABEL)
    published_counts = windows.with_window_time(
        decode(popular_topic.read(), POPULAR_SCHEMA), "window_end"
    )
    top_topic.append(encode(windows.sum_counts(published_counts, sum_window)), _LABEL)
    return top_topic
