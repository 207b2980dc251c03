"""Data quality reports for raw CSV rows: invalid fields, duplicates and implausible trips."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.feeds import Feed
from curbpulse.functions import csv_values
from curbpulse.operators.combine import salt_column, union_all, union_feeds
from curbpulse.operators.ordered import aggregate_preceding
from curbpulse.operators.windows import LOCATION
from curbpulse.storage import stored


def profile_fields(rows_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return blank, valid and invalid counts and the most common invalid value per parsed field."""
    aggregations = {
        "blank_count": "sum(IF(flaw = '', count, 0))",
        "valid_count": "sum(IF(flaw IS NULL, count, 0))",
        "invalid_count": "sum(IF(flaw != '', count, 0))",
        "commonest_invalid": "min(IF(flaw != '', struct(-count, flaw), NULL)).flaw",
    }
    return (
        union_feeds(
            {
                feed: _count_field_errors(rows, feed)
                for feed, rows in rows_by_feed.items()
            }
        )
        .groupBy("feed", "column_name", "flaw")
        .agg(F.sum("count").alias("count"))
        .groupBy("feed", "column_name")
        .agg(*(F.expr(expr).alias(name) for name, expr in aggregations.items()))
    )


def find_duplicate_rows(rows_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each duplicate raw row with the original's row number and its own occurrence number.

    Rows are compared field by field, treating null as the empty string.
    """
    candidates = stored(
        union_feeds(
            {
                feed: _find_duplicate_candidates(rows, feed)
                for feed, rows in rows_by_feed.items()
            }
        )
    )
    rows = candidates.selectExpr("*", "row_no AS first_row_no", "1 AS earlier")
    return (
        aggregate_preceding(
            rows,
            ["feed", "fields"],
            "row_no",
            {"first_row_no": F.min, "earlier": F.sum},
        )
        .filter("earlier > 0")
        .selectExpr("feed", "row_no", "first_row_no", "earlier + 1 AS copy_no")
    )


def find_implausible_trips(
    trips: DataFrame,
    zones: DataFrame,
    start_date: date,
    end_date: date,
    max_duration: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Return the typed trips that fail at least one plausibility check, with a flag per check."""
    duration = F.col("dropoff_datetime") - F.col("pickup_datetime")
    flags = {
        "not_after_pickup": duration <= F.lit(timedelta(0)),
        "too_long": duration > F.lit(max_duration),
        "outside_period": ~F.col("pickup_date").between(start_date, end_date),
        "unlisted_location": F.col("location_id").isNull(),
        "negative_fare": F.coalesce(F.col("fare_amount") < 0, F.lit(False)),
    }
    return (
        trips.join(zones, F.col(LOCATION) == F.col("location_id"), "left")
        .select("feed", "row_no", *(flag.alias(name) for name, flag in flags.items()))
        .filter(F.greatest(*flags))
    )


def _count_field_errors(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return partial counts per ``column_name`` and ``flaw`` (the raw text, or null if valid)."""
    columns = [field.column for field in feed.checked_fields]
    error_exprs = [
        f"IF({csv_values.convert_field(f)} IS NULL, {csv_values.or_empty(f.column)}, NULL) AS {f.column}"
        for f in feed.checked_fields
    ]
    # Add a zero-count row so that an empty feed still reports its fields.
    zero_count_row = rows.sparkSession.sql("SELECT 0L AS count")
    counts = union_all(
        [rows.selectExpr(*error_exprs).groupBy(*columns).count(), zero_count_row]
    )
    return counts.unpivot("count", columns, "column_name", "flaw")


def _find_duplicate_candidates(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return ``row_no`` and ``fields`` for the rows whose hash is not unique.

    The count and the join are salted, so a heavily duplicated row is spread across many tasks.
    """
    fields_sql = ", ".join(map(csv_values.or_empty, feed.columns))
    hashed = rows.select(
        "*", F.expr(f"xxhash64({fields_sql}) AS key"), salt_column("row_no")
    )
    duplicate_hashes = (
        hashed.groupBy("key", "salt")
        .count()
        .withColumn("count", F.sum("count").over(Window.partitionBy("key")))
        .filter("count > 1")
    )
    candidates = hashed.join(stored(duplicate_hashes), ["key", "salt"], "left_semi")
    return candidates.selectExpr("row_no", f"to_json(array({fields_sql})) AS fields")
