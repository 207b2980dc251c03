"""Correct pickup counts for two known source biases: duplicate rows and missing locations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.feeds import Feed
from curbpulse.functions.csv_values import or_empty
from curbpulse.operators.combine import union_feeds
from curbpulse.operators.trips import base_code, validate_rows
from curbpulse.operators.windows import LOCATION
from curbpulse.storage import stored


def compute_corrected_counts(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count pickups per location, subtracting duplicates and allocating trips with no location.

    Trips with no location are allocated in proportion to their base's known pickup locations.
    If a base never reports a location, the distribution of the whole feed is used instead.
    """
    counts = stored(
        union_feeds(
            {
                feed: _count_by_base_and_location(rows, feed)
                for feed, rows in feeds.items()
            }
        )
    )
    base_totals = counts.groupBy("feed", "base").agg(
        F.expr(f"sum(IF({LOCATION} IS NULL, 0, trips)) AS located"),
        F.expr(f"sum(IF({LOCATION} IS NULL, trips, 0)) AS unlocated"),
    )
    fallback_count = F.expr("sum(IF(located = 0, unlocated, 0))")
    fallback_rate = F.try_divide(fallback_count, F.sum("located")).alias("stray_rate")
    return (
        counts.filter(F.col(LOCATION).isNotNull())
        .join(base_totals, ["feed", "base"])
        .join(base_totals.groupBy("feed").agg(fallback_rate), "feed")
        .groupBy(LOCATION)
        .agg(
            F.expr("sum(reported) AS reported_count"),
            F.expr("sum(reported - trips) AS repeated_count"),
            F.expr(
                "sum(trips * (unlocated / located + stray_rate)) AS unlocated_estimate"
            ),
        )
        .selectExpr(
            "*",
            "reported_count - repeated_count + unlocated_estimate AS corrected_count",
        )
    )


def _count_by_base_and_location(raw_rows: DataFrame, feed: Feed) -> DataFrame:
    """Count ``reported`` rows and distinct ``trips`` per base and location (null if missing)."""
    normalized = raw_rows.selectExpr(
        *(f"{or_empty(column)} AS {column}" for column in feed.columns)
    )
    return (
        validate_rows(normalized.groupBy(*feed.columns).count(), feed)
        .filter("outcome != 'rejected'")
        .groupBy(F.expr(f"{or_empty(base_code(feed))} AS base"), f"valid_{LOCATION}")
        .agg(F.sum("count").alias("reported"), F.count("*").alias("trips"))
        .withColumnRenamed(f"valid_{LOCATION}", LOCATION)
    )
