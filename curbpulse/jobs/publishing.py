"""Publish raw trip rows as JSON messages, one per accepted row."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import Feed
from curbpulse.operators import trips
from curbpulse.operators.combine import build_bloom_filter, union_all, with_may_match
from curbpulse.operators.messages import trip_payload
from curbpulse.reports.delivery import match_delivery_receipts
from curbpulse.sinks.segments import new_batch_label, write_segment
from curbpulse.sources.topics import Topic, open_topic
from curbpulse.sources.trip_csv import list_files, read_trip_csv
from curbpulse.storage import cached, stored

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishCounts:
    """Row counts for a batch. Skipped, rejected and published rows sum to ``rows_read``."""

    rows_read: int = 0
    rows_skipped: int = 0
    rows_rejected: int = 0
    rows_published: int = 0


@contextmanager
def screened_messages(
    rows: DataFrame, feed: Feed, quarantine: str, label: str
) -> Iterator[tuple[DataFrame, PublishCounts]]:
    """Quarantine rejected rows, then yield the accepted rows as messages, with the row counts.

    Rows are read and validated once, and ``row_no`` is preserved if present. Messages are yielded
    as typed columns because their JSON is several times larger, so apply ``trip_payload`` after
    any shuffle.
    """
    outcome = F.col("outcome")
    order_columns = {"row_no"} & set(rows.columns)
    output_columns = [*order_columns, *trips.message_columns(feed)]
    validated = trips.validate_rows(rows, feed).select(
        outcome,
        *output_columns,
        F.when(outcome == "rejected", trips.rejection_struct(rows.columns, feed)).alias(
            "rejected"
        ),
    )
    with cached(validated):
        observation = Observation()
        observed = validated.observe(observation, *trips.outcome_counts())
        write_segment(
            observed.filter("outcome = 'rejected'").select("rejected.*"),
            quarantine,
            label,
        )
        messages = validated.filter("outcome = 'accepted'").select(*output_columns)
        yield messages, PublishCounts(*observation.get.values())


def publish_rows(
    rows: DataFrame, feed: Feed, topic: Topic, quarantine: str | None, label: str
) -> PublishCounts:
    """Append accepted rows to the topic and rejected rows to the ``quarantine`` directory.

    If ``quarantine`` is None, any rejected row fails the job, and a file-based topic is unchanged.
    """
    if quarantine is None:
        observation = Observation()
        validated = trips.validate_rows(rows, feed).observe(
            observation, *trips.outcome_counts()
        )
        topic.append(
            trips.filter_accepted_rows(validated, feed, strict=True).select(
                trip_payload(feed)
            ),
            label,
        )
        counts = PublishCounts(*observation.get.values())
    else:
        with screened_messages(rows, feed, quarantine, label) as (messages, counts):
            topic.append(messages.select(trip_payload(feed)), label)
    logger.info("%s: %s", feed.topic, counts)
    return counts


def publish_files(
    spark: SparkSession, feed: Feed, path: str, address: str, quarantine: str | None
) -> PublishCounts:
    """Publish the CSV files at ``path`` to the feed's topic at ``address``, creating it if needed.

    The batch label is a hash of the file listing, so republishing the same files to a file-based
    topic is idempotent. For a directory that keeps receiving files, use the streaming publisher.
    """
    topic = open_topic(spark, address, feed.topic)
    files = list_files(spark, path)
    label = files.selectExpr(
        "concat_ws('-', 'files', hex(bit_xor(xxhash64(*))))"
    ).first()[0]
    return publish_rows(
        read_trip_csv(files, feed).drop("row_no"), feed, topic, quarantine, label
    )


def republish_missing(
    feeds: Mapping[Feed, DataFrame],
    records: DataFrame,
    retention_start: datetime,
    topics: Mapping[Feed, Topic],
) -> None:
    """Republish to ``topics`` the accepted rows that are expected in ``records`` but missing.

    Trips whose message is corrupt or not yet due are skipped. If ``records`` is read from the same
    topics, a second run publishes nothing.
    """
    typed_trips = union_all(
        trips.to_typed_trips(rows, feed, "row_no") for feed, rows in feeds.items()
    )
    missing = stored(
        match_delivery_receipts(typed_trips, records, retention_start).filter(
            "status = 'lost'"
        )
    )
    join_keys = [F.col("row_no").cast("bigint")]
    for feed, rows in feeds.items():
        feed_missing = missing.filter(f"feed = '{feed.name}'")
        # The Bloom filter avoids shuffling every raw row when the missing trips can't be broadcast.
        candidates = with_may_match(
            rows, build_bloom_filter(feed_missing, join_keys), join_keys
        ).filter("may_match")
        rows_to_resend = candidates.join(feed_missing, "row_no", "left_semi")
        topics[feed].append(
            trips.validate_rows(rows_to_resend, feed).select(trip_payload(feed)),
            new_batch_label(),
        )
