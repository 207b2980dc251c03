"""Lenient and strict popularity pipelines: trips to short-window counts to longer-window sums.

Stages are connected by topics and run concurrently, each as a streaming query with its own
checkpoint. All four topics are also registered as tables so they can be queried with SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from curbpulse.feeds import POPULAR_TOPIC, TOP_TOPIC
from curbpulse.operators.messages import (
    POPULAR_SCHEMA,
    TOP_SCHEMA,
    TRIP_SCHEMA,
    DecodePolicy,
    get_invalid_records,
)
from curbpulse.sources.catalog import Catalog, table_name
from curbpulse.sources.topics import Topic, open_topic, stream_feeds
from curbpulse.streaming import popularity
from curbpulse.streaming.job import StreamJob
from curbpulse.streaming.popularity import TotalsStore, TripTopics, make_topic_writer

DERIVED_SCHEMAS = {POPULAR_TOPIC: POPULAR_SCHEMA, TOP_TOPIC: TOP_SCHEMA}
POPULAR_TABLE = table_name(POPULAR_TOPIC)
TOP_TABLE = table_name(TOP_TOPIC)


@dataclass(frozen=True)
class WindowLengths:
    """Window lengths for the count and sum stages."""

    counts: timedelta
    sums: timedelta


LENIENT_LENGTHS = WindowLengths(timedelta(minutes=3), timedelta(minutes=20))
STRICT_LENGTHS = WindowLengths(timedelta(minutes=10), timedelta(minutes=60))


def start_lenient_cascade(
    job: StreamJob,
    topics: TripTopics,
    address: str,
    catalog: Catalog,
    totals_dir: str,
    window_lengths: WindowLengths = LENIENT_LENGTHS,
) -> TotalsStore:
    """Publish counts and sums to topics at ``address`` and maintain running totals.

    Malformed records never fail the job.
    """
    top_topic = _start_cascade_stages(
        job, topics, address, catalog, window_lengths, DecodePolicy.LENIENT
    )
    return popularity.start_totals(job, top_topic, totals_dir)


def start_strict_cascade(
    job: StreamJob,
    topics: TripTopics,
    address: str,
    catalog: Catalog,
    quarantine_dir: str | None,
    window_lengths: WindowLengths = STRICT_LENGTHS,
) -> None:
    """Publish counts and sums to topics at ``address`` for trips that pass schema validation.

    Invalid records go to ``quarantine_dir``. If it is ``None``, the first one fails the job.
    """
    if quarantine_dir is not None:
        records_df = stream_feeds(topics, job.pace)
        job.append_to(
            "quarantine", get_invalid_records(records_df, TRIP_SCHEMA), quarantine_dir
        )
    policy = DecodePolicy.STRICT if quarantine_dir is None else DecodePolicy.SCREENED
    _start_cascade_stages(job, topics, address, catalog, window_lengths, policy)


def declare_tables(
    catalog: Catalog, topics: TripTopics, address: str, policy: DecodePolicy
) -> None:
    """Register the trip topics (decoded with ``policy``) and the derived topics at ``address``."""
    catalog.declare_feeds(topics, policy)
    for name, schema in DERIVED_SCHEMAS.items():
        catalog.declare_topic(
            table_name(name), open_topic(catalog.spark, address, name), schema
        )


def _start_cascade_stages(
    job: StreamJob,
    topics: TripTopics,
    address: str,
    catalog: Catalog,
    window_lengths: WindowLengths,
    policy: DecodePolicy,
) -> Topic:
    popular_topic, top_topic = (
        open_topic(job.spark, address, name) for name in (POPULAR_TOPIC, TOP_TOPIC)
    )
    popularity.start_pickup_counts(
        job, topics, window_lengths.counts, make_topic_writer(popular_topic), policy
    )
    popularity.start_emitted_sums(
        job, popular_topic, window_lengths.sums, make_topic_writer(top_topic)
    )
    declare_tables(catalog, topics, address, policy)
    return top_topic
