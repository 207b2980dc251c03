"""Parse operator-delivered CSV files, stored one per table row, using each file's own header.

A delivery is *usable* if its feed is known and its header contains every column required by the
feed's messages. Column names must match exactly, including case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from curbpulse.feeds import FEEDS, Feed
from curbpulse.functions import csv_text
from curbpulse.functions.once import computed_once
from curbpulse.operators.combine import union_all
from curbpulse.operators.trips import (
    validate_rows,
    filter_rejected_rows,
    trip_columns,
    to_typed_trips,
)

DELIVERY_COLUMNS = ("delivery_id", "file_name", "delivered_at")


def check_headers(deliveries: DataFrame) -> DataFrame:
    """Compare each delivery's header with its feed's standard header, skipping unknown feeds."""
    return (
        _with_header(deliveries)
        .selectExpr("*", f"{_names_by_feed_sql(lambda feed: feed.header)} AS standard")
        .filter("standard IS NOT NULL")
        .selectExpr(
            "delivery_id",
            "array_except(standard, header) AS missing_columns",
            "filter(header, name -> NOT array_contains(standard, name)) AS extra_columns",
            "header = standard AS is_standard",
            "is_usable",
        )
    )


def filter_usable_deliveries(deliveries: DataFrame) -> DataFrame:
    return _with_header(deliveries).filter("is_usable").select(*deliveries.columns)


def filter_unusable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return unusable deliveries with their original columns and a ``reason``."""
    reason = "coalesce('header lacks ' || array_join(lacking, ', '), 'unknown feed') AS reason"
    return (
        _with_header(deliveries)
        .filter("NOT is_usable")
        .selectExpr(*deliveries.columns, reason)
    )


def parse_delivered_trips(deliveries: DataFrame) -> DataFrame:
    """Parse accepted records from usable deliveries into typed trips with delivery metadata."""
    return union_all(
        to_typed_trips(
            parse_delivered_rows(deliveries, feed), feed, *DELIVERY_COLUMNS, "record_no"
        )
        for feed in FEEDS
    )


def get_rejected_records(deliveries: DataFrame) -> DataFrame:
    """Return raw rejected records from usable deliveries, with delivery and error details."""
    record_columns = [*DELIVERY_COLUMNS, "feed", "record_no", "record"]
    return union_all(
        filter_rejected_rows(
            validate_rows(parse_delivered_rows(deliveries, feed), feed), feed
        ).selectExpr(*record_columns, "bad_field", "raw_value", "bad_field_count")
        for feed in FEEDS
    )


def parse_delivered_rows(deliveries: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's usable deliveries into raw rows, using the last of any duplicate columns."""
    header_names = {
        name.lower(): name for name in feed.header if name.lower() in trip_columns(feed)
    }
    index_exprs = {
        f"{column}_at": f"int(size(header) - nullif(array_position(reverse(header), '{name}'), 0))"
        for column, name in header_names.items()
    }
    value_exprs = {
        column: csv_text.unquote(f"get(fields, {column}_at)") for column in header_names
    }
    return (
        _with_header(deliveries.filter(f"feed = '{feed.name}'"))
        .filter("is_usable")
        .selectExpr("*", computed_once(index_exprs))
        .selectExpr(
            "*",
            f"posexplode({csv_text.split_records('content')}) AS (record_no, record)",
        )
        .filter("record_no > 0 AND record != ''")
        .selectExpr("*", f"{csv_text.fields('record')} AS fields")
        .selectExpr(
            *DELIVERY_COLUMNS, "feed", "record_no", "record", computed_once(value_exprs)
        )
    )


def _with_header(deliveries: DataFrame) -> DataFrame:
    """Add the parsed ``header``, its missing required columns (``lacking``), and ``is_usable``."""
    header_sql = f"transform({csv_text.fields('first_record')}, name -> {csv_text.unquote('name')})"
    required_names_sql = _names_by_feed_sql(
        lambda feed: (field.header_name for field in feed.fields)
    )
    return (
        deliveries.selectExpr(
            "*", f"{csv_text.extract_first_record('content')} AS first_record"
        )
        .selectExpr("*", computed_once({"header": header_sql}))
        .selectExpr("*", f"array_except({required_names_sql}, header) AS lacking")
        .selectExpr("*", "array_size(lacking) <=> 0 AS is_usable")
    )


def _names_by_feed_sql(get_names: Callable[[Feed], Iterable[str]]) -> str:
    """Build SQL that maps a row's feed to an array of names, or null for an unknown feed."""
    cases = [
        f"WHEN '{f.name}' THEN array({', '.join(map(repr, get_names(f)))})"
        for f in FEEDS
    ]
    return f"CASE feed {' '.join(cases)} END"
