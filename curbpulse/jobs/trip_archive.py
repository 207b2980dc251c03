"""A typed archive table of all trips, partitioned by feed and pickup date."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import Feed
from curbpulse.operators import trips
from curbpulse.operators.combine import union_all, union_feeds
from curbpulse.sinks.tables import PartitionedTable

logger = logging.getLogger(__name__)

TRIP_ARCHIVE_SCHEMA = """
    feed STRING, row_no BIGINT, pickup_date DATE,
    pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ,
    pickup_location_id INT, dropoff_location_id INT, base_code STRING,
    passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, tip_amount DOUBLE"""


class RowCountMismatchError(RuntimeError):
    """Raised when source and archive row counts do not reconcile after a load."""


def open_trip_archive(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, TRIP_ARCHIVE_SCHEMA, ["feed", "pickup_date"])


def upsert_trips(archive: PartitionedTable, feeds: Mapping[Feed, DataFrame]) -> None:
    """Upsert the feeds' accepted rows into the archive, keyed on ``feed`` and ``row_no``.

    Other rows are preserved. A partition is rewritten only if one of its rows is replaced, so a
    late-arriving trip adds just one small file. Rerun an interrupted load to complete it.
    """
    keys = union_feeds({feed: rows.select("row_no") for feed, rows in feeds.items()})
    in_range = F.col("row_no").between(
        *keys.agg(F.min("row_no"), F.max("row_no")).first()
    )
    archive.remove(keys, among=in_range)
    n_retained = archive.read().count()
    archive.append(
        union_all(
            trips.to_typed_trips(rows, feed, "row_no") for feed, rows in feeds.items()
        )
    )
    n_loaded = _reconcile_row_counts(
        archive.read().filter(in_range).join(keys, keys.columns), feeds
    )
    if (n_stored := archive.read().count()) != n_retained + n_loaded:
        raise RowCountMismatchError(
            f"{n_stored} rows are stored, not {n_retained} + {n_loaded}"
        )


def _reconcile_row_counts(loaded: DataFrame, feeds: Mapping[Feed, DataFrame]) -> int:
    """Verify that every raw row was skipped, rejected or loaded, and return the loaded count."""
    outcomes = [
        union_feeds(
            {
                f: trips.validate_rows(rows, f).select("outcome")
                for f, rows in feeds.items()
            }
        ),
        loaded.select("feed", F.lit("loaded").alias("outcome")),
    ]
    per_feed = (
        union_all(outcomes)
        .groupBy("feed")
        .pivot("outcome", [*trips.OUTCOMES, "loaded"])
    )
    feed_counts = per_feed.count().fillna(0).collect()
    for counts in feed_counts:
        logger.info("trip archive: %s", counts.asDict())
        if counts.loaded != counts.accepted:
            raise RowCountMismatchError(str(counts.asDict()))
    return sum(counts.loaded for counts in feed_counts)
