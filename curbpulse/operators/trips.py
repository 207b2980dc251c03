"""Convert raw CSV rows into typed trips.

A row without a pickup location is *skipped*. Any other row is *accepted* if every field required by
its message parses successfully, and *rejected* otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.feeds import Feed, Field, Kind
from curbpulse.functions import csv_values
from curbpulse.functions.once import computed_once

OUTCOMES = ("skipped", "rejected", "accepted")
IS_MISSING_LOCATION = csv_values.is_blank("pulocationid")

_METER_FIELDS = {
    "passenger_count": "INT",
    "trip_distance": "DOUBLE",
    "fare_amount": "DOUBLE",
    "tip_amount": "DOUBLE",
}


def validate_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``outcome`` and a parsed ``valid_<name>`` column per checked field (null if invalid)."""
    field_exprs = {
        _field_sql(field): csv_values.convert_field(field)
        for field in feed.checked_fields
    }
    is_invalid = " OR ".join(f"{column} IS NULL" for column in field_exprs)
    outcome = f"IF({IS_MISSING_LOCATION}, 'skipped', IF({is_invalid}, 'rejected', 'accepted')) AS outcome"
    return raw_df.selectExpr("*", computed_once(field_exprs)).selectExpr("*", outcome)


def filter_accepted_rows(
    validated_df: DataFrame, feed: Feed, strict: bool = False
) -> DataFrame:
    """Return the rows accepted by ``validate_rows``. With ``strict``, a rejected row fails the job."""
    error_sql = f"raise_error(concat('rejected {feed.name} row: ', to_json({_first_invalid_field_sql(feed)})))"
    on_rejected = error_sql if strict else "false"
    return validated_df.filter(
        f"NOT {IS_MISSING_LOCATION} AND IF(outcome = 'rejected', {on_rejected}, true)"
    )


def filter_rejected_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the full rows rejected by ``validate_rows``, with the first invalid field and value."""
    columns = validated_df.drop(
        "outcome", *map(_field_sql, feed.checked_fields)
    ).columns
    rejected_df = validated_df.filter(
        f"NOT {IS_MISSING_LOCATION} AND outcome = 'rejected'"
    )
    return rejected_df.select(F.inline(F.array(rejection_struct(columns, feed))))


def rejection_struct(columns: Sequence[str], feed: Feed) -> Column:
    """Build a validated row's struct: ``columns``, ``bad_field``, ``raw_value``, ``bad_field_count``."""
    error_count_sql = " + ".join(
        f"int({_field_sql(field)} IS NULL)" for field in feed.checked_fields
    )
    first_error = [
        F.expr(_first_invalid_field_sql(feed))[name].alias(name)
        for name in ("bad_field", "raw_value")
    ]
    return F.struct(
        *columns, *first_error, F.expr(error_count_sql).alias("bad_field_count")
    )


def outcome_counts() -> list[Column]:
    """Build the ``rows_read`` and ``rows_<outcome>`` aggregates for ``validate_rows`` output."""
    count_exprs = [
        f"count_if(outcome = '{outcome}') AS rows_{outcome}" for outcome in OUTCOMES
    ]
    return [F.expr(count_sql) for count_sql in ("count(*) AS rows_read", *count_exprs)]


def message_struct(feed: Feed) -> Column:
    """Build an accepted row's message struct, with timestamps as ISO strings."""

    def value_sql(field: Field) -> str:
        typed_sql = _field_sql(field)
        return (
            f"replace(string({typed_sql}), ' ', 'T')"
            if field.kind is Kind.TIME
            else typed_sql
        )

    return F.expr(
        f"struct({', '.join(f'{value_sql(f)} AS {f.name}' for f in feed.fields)})"
    )


def message_columns(feed: Feed) -> list[str]:
    """Return the ``validate_rows`` output columns that ``message_struct`` reads."""
    return [
        field.column if field.kind is Kind.TEXT else _field_sql(field)
        for field in feed.fields
    ]


def trip_columns(feed: Feed) -> set[str]:
    """Return the raw columns that ``to_typed_trips`` reads."""
    return {"dolocationid", *(field.column for field in feed.fields)}


def base_code(feed: Feed) -> str:
    """Build SQL for a raw row's normalized dispatch base code, or null for feeds without bases."""
    return csv_values.base_code(_field_or_null_sql(feed, "dispatch_num", "STRING"))


def to_typed_trips(raw_df: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Convert accepted raw rows to the trip schema shared by all feeds, plus ``extra_columns``."""
    return filter_accepted_rows(validate_rows(raw_df, feed), feed).selectExpr(
        f"'{feed.name}' AS feed",
        "date(valid_pickup_datetime) AS pickup_date",
        "valid_pickup_datetime AS pickup_datetime",
        "valid_dropoff_datetime AS dropoff_datetime",
        "valid_pickup_location_id AS pickup_location_id",
        f"{csv_values.integer('dolocationid')} AS dropoff_location_id",
        f"{base_code(feed)} AS base_code",
        *(
            f"{_field_or_null_sql(feed, name, sql_type)} AS {name}"
            for name, sql_type in _METER_FIELDS.items()
        ),
        *extra_columns,
    )


def duration_seconds() -> Column:
    """Return a typed trip's duration from pickup to drop-off, in seconds."""
    return F.expr("bigint(dropoff_datetime - pickup_datetime)")


def _field_sql(field: Field) -> str:
    return (
        csv_values.convert_field(field)
        if field.kind is Kind.TEXT
        else f"valid_{field.name}"
    )


def _field_or_null_sql(feed: Feed, name: str, sql_type: str) -> str:
    field = feed.field(name)
    return _field_sql(field) if field else f"CAST(NULL AS {sql_type})"


def _first_invalid_field_sql(feed: Feed) -> str:
    cases = [
        f"WHEN {_field_sql(field)} IS NULL "
        f"THEN struct('{field.name}' AS bad_field, coalesce({field.column}, '') AS raw_value)"
        for field in feed.checked_fields
    ]
    return f"CASE {' '.join(cases)} END"
