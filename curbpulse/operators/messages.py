"""Decode topic records into typed columns, and encode rows as JSON messages.

A reader declares the fields it needs as a *schema*; other keys of a message are ignored. A record
is a *message* if its payload is a single JSON object.
"""

from __future__ import annotations

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.feeds import FEEDS, Feed, Kind
from curbpulse.functions import json_values
from curbpulse.functions.once import computed_once
from curbpulse.operators.trips import message_struct

Schema = Mapping[str, json_values.ValueParser]

LOCATION_SCHEMA: Schema = {"pickup_location_id": json_values.integer}
TRIP_SCHEMA: Schema = {**LOCATION_SCHEMA, "pickup_datetime": json_values.iso_time}
COUNT_SCHEMA: Schema = {**LOCATION_SCHEMA, "pickup_count": json_values.big_integer}
_WINDOW_BOUNDS_SCHEMA: Schema = {
    "window_start": json_values.sql_time,
    "window_end": json_values.sql_time,
}
POPULAR_SCHEMA: Schema = {**_WINDOW_BOUNDS_SCHEMA, **COUNT_SCHEMA}
TOP_SCHEMA: Schema = {**COUNT_SCHEMA, **_WINDOW_BOUNDS_SCHEMA}

# Serialization format for window bounds.
SQL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Each topic's message keys in serialization order, which is the fastest to parse.
_MESSAGE_LAYOUTS = [
    *([field.name for field in feed.fields] for feed in FEEDS),
    POPULAR_SCHEMA,
    TOP_SCHEMA,
]
_FIELD_ERROR_CODES = {
    "pickup_location_id": "bad_location",
    "pickup_datetime": "bad_time",
}
_READERS = {
    Kind.TEXT: json_values.text,
    Kind.INTEGER: json_values.integer,
    Kind.NUMBER: json_values.number,
    Kind.TIME: json_values.iso_time,
}


class DecodePolicy(Enum):
    """What a reader does about faulty records. A missing or null field is never a fault.

    ``LENIENT`` drops records that are no message and reads invalid fields as null. ``SCREENED``
    drops every faulty record, for jobs that keep them in a quarantine. ``STRICT`` fails on one.
    """

    LENIENT = "is_message"
    SCREENED = "fault IS NULL"
    STRICT = """IF(
        fault IS NULL, true, raise_error(concat_ws(': ', 'faulty record', fault, payload)))"""


def feed_schema(feed: Feed, *field_names: str) -> Schema:
    """Return a feed's message schema, restricted to ``field_names`` if given."""
    return {
        f.name: _READERS[f.kind]
        for f in feed.fields
        if not field_names or f.name in field_names
    }


def parse_records(records: DataFrame, schema: Schema) -> DataFrame:
    """Add ``is_message``, the schema's fields and each record's first error (``fault``), if any."""
    for projection in _build_decode_projections(schema):
        records = records.selectExpr("*", *projection)
    return records.drop("frame", *(f"{key}_token" for key in schema))


def decode(
    records: DataFrame, schema: Schema, policy: DecodePolicy = DecodePolicy.LENIENT
) -> DataFrame:
    """Return the records accepted by ``policy``, with the schema's fields added as columns."""
    return (
        parse_records(records, schema).filter(policy.value).drop("is_message", "fault")
    )


def decode_sql(
    source: str, schema: Schema, policy: DecodePolicy = DecodePolicy.LENIENT
) -> str:
    """Build view SQL that decodes a table or subquery into the schema's fields and ``arrived_at``."""
    for projection in _build_decode_projections(schema):
        source = f"(SELECT {', '.join(['*', *projection])} FROM {source})"
    return f"SELECT {', '.join(schema)}, arrived_at FROM {source} WHERE {policy.value}"


def get_invalid_records(records: DataFrame, schema: Schema) -> DataFrame:
    """Return the original records that would fail strict decoding, with a ``reason`` column."""
    invalid_df = parse_records(records, schema).filter(F.col("fault").isNotNull())
    return invalid_df.select(*records.columns, F.col("fault").alias("reason"))


def trip_payload(feed: Feed) -> Column:
    """Build the JSON payload for an accepted raw row."""
    return _to_json(message_struct(feed))


def encode(df: DataFrame) -> DataFrame:
    """Serialize each row of a derived table as a JSON message with all columns in order."""
    return df.select(_to_json(F.struct(*df.columns)))


def _to_json(fields: Column) -> Column:
    options = {"ignoreNullFields": "false", "timestampNTZFormat": SQL_TIME_FORMAT}
    return F.to_json(fields, options).alias("payload")


def _build_decode_projections(schema: Schema) -> list[list[str]]:
    """Build projections that parse the payload, extract tokens, convert them and set ``fault``."""
    field_exprs = {key: parser(f"{key}_token") for key, parser in schema.items()}
    error_cases = [
        f"WHEN {key} IS NULL AND {key}_token IS NOT NULL THEN '{_FIELD_ERROR_CODES.get(key, f'bad_{key}')}'"
        for key in schema
    ]
    return [
        [f"{json_values.parse_payload('payload', schema, _MESSAGE_LAYOUTS)} AS frame"],
        [
            f"{json_values.extract_token('payload', 'frame', key)} AS {key}_token"
            for key in schema
        ],
        [computed_once({"is_message": json_values.is_object("frame"), **field_exprs})],
        [
            f"CASE WHEN NOT is_message THEN 'not_object' {' '.join(error_cases)} END AS fault"
        ],
    ]
