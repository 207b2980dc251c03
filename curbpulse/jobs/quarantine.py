"""Quarantine input that other jobs cannot process, keeping the full record and rejection reason.

Each function appends one segment, named ``label``, to each of its output directories.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.feeds import Feed
from curbpulse.operators import trips
from curbpulse.operators.combine import union_feeds
from curbpulse.operators.deliveries import (
    parse_delivered_trips,
    get_rejected_records,
    filter_unusable_deliveries,
)
from curbpulse.operators.messages import TRIP_SCHEMA, get_invalid_records
from curbpulse.session import run_concurrently
from curbpulse.sinks.segments import SegmentStore


def quarantine_rows(
    feeds: Mapping[Feed, DataFrame], output_dir: str, label: str
) -> SegmentStore:
    """Quarantine the raw rows that the publisher rejects. Columns from other feeds are null."""
    rejected = {
        f: trips.filter_rejected_rows(trips.validate_rows(rows, f), f)
        for f, rows in feeds.items()
    }
    return _write_quarantine(union_feeds(rejected), output_dir, label)


def dead_letter_records(
    records: DataFrame, output_dir: str, label: str
) -> SegmentStore:
    """Write trip records that fail strict decoding, deduplicated with a ``deliveries`` count."""
    invalid = get_invalid_records(records, TRIP_SCHEMA)
    deduplicated = invalid.groupBy(*invalid.columns).agg(
        F.count("*").alias("deliveries")
    )
    return _write_quarantine(deduplicated, output_dir, label)


def validate_deliveries(
    deliveries: DataFrame, output_dir: str, label: str
) -> DataFrame:
    """Quarantine ``unusable`` deliveries and ``rejected`` records, and return the valid trips."""
    run_concurrently(
        deliveries.sparkSession,
        lambda: _write_quarantine(
            filter_unusable_deliveries(deliveries), f"{output_dir}/unusable", label
        ),
        lambda: _write_quarantine(
            get_rejected_records(deliveries), f"{output_dir}/rejected", label
        ),
    )
    return parse_delivered_trips(deliveries)


def _write_quarantine(rows: DataFrame, output_dir: str, label: str) -> SegmentStore:
    segments = SegmentStore(rows.sparkSession, output_dir, rows.schema)
    segments.append(rows, label)
    return segments
