"""Publish incoming raw rows for all feeds concurrently and record row counts in an audit ledger."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.feeds import Feed
from curbpulse.jobs.publishing import PublishCounts, publish_rows, screened_messages
from curbpulse.operators.combine import union_all, with_feed
from curbpulse.operators.deliveries import (
    parse_delivered_rows,
    filter_unusable_deliveries,
)
from curbpulse.operators.messages import trip_payload
from curbpulse.session import run_concurrently
from curbpulse.sinks.segments import SegmentStore, write_segment
from curbpulse.sources.topics import Topic
from curbpulse.sources.trip_csv import IngestSource
from curbpulse.streaming.job import StreamJob
from curbpulse.streaming.outbox import Outbox, MessageChunk

_METRIC_NAMES = [field.name for field in fields(PublishCounts)]
LEDGER_SCHEMA = ", ".join(
    ["feed STRING", *(f"{metric} BIGINT" for metric in _METRIC_NAMES)]
)


def start_publishing(
    job: StreamJob,
    sources: Mapping[Feed, IngestSource],
    topics: Mapping[Feed, Topic],
    quarantine: str,
    ledger_dir: str,
    batch_sizes: Mapping[Feed, int] | None = None,
) -> SegmentStore:
    """Publish each feed's raw rows to its topic and return the audit ledger.

    With a rate limit (the feed's entry in ``batch_sizes``, or else the job's), messages are sent in
    ``row_no`` order, one batch per interval. Rejected rows go to ``quarantine/<feed>`` and do not
    count toward the limit. Each batch's counts are appended to the ledger once its messages are
    delivered, so the ledger can be read while the job runs.
    """
    ledger = SegmentStore(job.spark, ledger_dir, LEDGER_SCHEMA)
    for feed, source in sources.items():
        publisher = _Publisher(
            feed, source, topics[feed], f"{quarantine}/{feed.name}", ledger
        )
        if batch_size := (batch_sizes or {}).get(feed, job.pace.max_records):
            publisher.start_paced(job, batch_size)
        else:
            publisher.start(job)
    return ledger


def start_delivery_publishing(
    job: StreamJob, deliveries: DataFrame, topics: Mapping[Feed, Topic], quarantine: str
) -> None:
    """Publish the records of delivered files, parsing each file with its own header.

    Unusable deliveries go to ``quarantine/unusable``, rejected records to ``quarantine/<feed>``.
    """

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        def publish_feed(feed: Feed) -> None:
            raw_df = parse_delivered_rows(batch_df, feed)
            publish_rows(raw_df, feed, topics[feed], f"{quarantine}/{feed.name}", label)

        quarantine_unusable = partial(
            write_segment,
            filter_unusable_deliveries(batch_df),
            f"{quarantine}/unusable",
            label,
        )
        run_concurrently(
            batch_df.sparkSession,
            quarantine_unusable,
            *(partial(publish_feed, feed) for feed in topics),
        )

    job.start("publish-deliveries", deliveries, publish_batch)


def audit_delivery(ledger: DataFrame, topics: Mapping[Feed, Topic]) -> DataFrame:
    """Return each feed's ledger totals and topic message count for reconciliation."""
    topic_counts = union_all(
        with_feed(topic.read().agg(F.count("*").alias("messages_in_topic")), feed)
        for feed, topic in topics.items()
    )
    sums = [
        F.coalesce(F.sum(c), F.lit(0)).alias(c)
        for c in (*_METRIC_NAMES, "messages_in_topic")
    ]
    return (
        ledger.unionByName(topic_counts, allowMissingColumns=True)
        .groupBy("feed")
        .agg(*sums)
    )


@dataclass(frozen=True)
class _Publisher:
    feed: Feed
    intake: IngestSource
    topic: Topic
    quarantine: str
    ledger: SegmentStore

    def start(self, job: StreamJob) -> None:
        def publish_batch(batch_df: DataFrame, label: str) -> None:
            df = self.intake.rows_of(batch_df).drop("row_no")
            self._account(
                publish_rows(df, self.feed, self.topic, self.quarantine, label), label
            )

        job.start(f"publish-{self.feed.name}", self.intake.stream, publish_batch)

    def start_paced(self, job: StreamJob, batch_size: int) -> None:
        outbox_dir = job.path(f"outbox/{self.feed.name}")
        outbox = Outbox(
            job.spark, outbox_dir, self.ledger.has, self.topic.staging_folder()
        )
        payload = trip_payload(self.feed)
        last_chunk: MessageChunk | None = None

        def enqueue_batch(batch_df: DataFrame, label: str) -> None:
            df = self.intake.rows_of(batch_df)
            with screened_messages(df, self.feed, self.quarantine, label) as (
                messages,
                counts,
            ):
                outbox.add(messages, payload, label, counts.rows_published, batch_size)
            if unpublished_count := counts.rows_read - counts.rows_published:
                self._account(
                    replace(counts, rows_read=unpublished_count, rows_published=0),
                    label,
                )

        def send_next_chunk() -> None:
            nonlocal last_chunk
            if chunk := outbox.next_portion():
                self.topic.append(chunk.messages, chunk.label)
                # Equal-sized chunks of a feed have identical counts, so reuse the ledger row.
                if last_chunk and last_chunk.size == chunk.size:
                    self.ledger.append_again(last_chunk.label, chunk.label)
                else:
                    self._account(
                        PublishCounts(chunk.size, 0, 0, chunk.size), chunk.label
                    )
                last_chunk = chunk

        job.start(f"publish-{self.feed.name}", self.intake.stream, enqueue_batch)
        job.repeat(f"send-{self.feed.name}", send_next_chunk, outbox.has_loads)

    def _account(self, counts: PublishCounts, label: str) -> None:
        metric_cols = [
            F.lit(count).cast("bigint").alias(name)
            for name, count in asdict(counts).items()
        ]
        metrics_df = self.ledger.spark.range(0, 1, 1, 1).select(*metric_cols)
        self.ledger.append(with_feed(metrics_df, self.feed), label)
