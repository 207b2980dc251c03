"""Check the CSV and JSON parsers against Python's parsers, using synthetic and fuzzed input."""

from __future__ import annotations

import csv
import io
import json
import math
import random
import re
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from curbpulse.feeds import Kind
from curbpulse.functions import csv_text, csv_values, json_values
from curbpulse.operators.messages import (
    TRIP_SCHEMA,
    DecodePolicy,
    decode,
    parse_records,
)
from tests.brute_force import parse_csv_value
from tests.tables import make_count_message, make_trip_message


def generate_fuzz_inputs(
    seeds: list[str], tokens: list[str] | str, count: int
) -> list[str]:
    """Return the seeds plus copies with up to three random edits each, deduplicated."""
    rng = random.Random(7)
    texts = list(seeds)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            token = rng.choice(tokens) if rng.random() < 0.7 else ""
            text = text[:pos] + token + text[pos + rng.randint(0, 1) :]
        texts.append(text)
    return list(dict.fromkeys(texts))


def make_payloads_df(spark, texts):
    return spark.createDataFrame(
        pa.table({"payload": pa.array(texts, pa.string())})
    ).repartition(2)


TIMESTAMP_SEEDS = [
    "2024-02-29 23:59:59",
    "2023-02-29 00:00:00",
    "0001-01-01 00:00:00",
    "0000-01-01 00:00:00",
    "9999-12-31 23:59:60",
    "2024-03-10 02:30:00",
    "2024-03-10 2:3:0+01",
    "2024-03-10 2:3:0UTC",
    "2024-03-10 2:3:0.10",
    "2024-03-10 02:30   ",
    "2024-03-10         ",
    "+2024-3-10 02:30:00",
    "02:3-03-10 02:30:00",
]


@pytest.mark.parametrize(
    ("reader", "kind", "seeds"),
    [
        (
            csv_values.integer,
            Kind.INTEGER,
            ["", " +007 ", "2147483647", "-2147483648", "0" * 30],
        ),
        (
            csv_values.number,
            Kind.NUMBER,
            ["", ".00", " -1.5e+3 ", "1e308", "NaN", "inf", "0x1p3"],
        ),
        (csv_values.time, Kind.TIME, TIMESTAMP_SEEDS),
    ],
)
def test_csv_values(spark, reader, kind, seeds):
    texts = [
        None,
        *generate_fuzz_inputs(seeds, "0123456789  --::+..eETZd\t\n٧", 20_000),
    ]
    rows = (
        make_payloads_df(spark, texts)
        .selectExpr("payload", reader("payload"))
        .collect()
    )
    assert dict(rows) == {text: parse_csv_value(text, kind) for text in texts}


def test_base_codes_are_one_ascii_letter_and_digits(spark):
    expected = {
        " b007 ": "B007",
        "Q1": "Q1",
        "B": None,
        "B1 x": None,
        "É1": None,
        "B1\n": None,
    }
    normalized_df = make_payloads_df(spark, list(expected)).selectExpr(
        "payload", csv_values.base_code("payload")
    )
    assert dict(normalized_df.collect()) == expected


def test_csv_splitting_matches_csv_module(spark):
    seeds = ['a,"b,""c""\r\nd",\r\n\r\n"",e\n', "a,b\nc,d", f'"{"x," * 50_000}",y\n']
    texts = (
        generate_fuzz_inputs(seeds[:2], ['"', ",", "\n", "\r\n", "x", " "], 3000)
        + seeds[2:]
    )
    # The csv module treats a bare CR as a line terminator, but the trip file format does not.
    texts = [text for text in texts if not re.search("\r(?!\n)", text)]
    fields_expr = (
        f"transform({csv_text.fields('record')}, field -> {csv_text.unquote('field')})"
    )
    records_expr = (
        f"transform({csv_text.split_records('payload')}, record -> {fields_expr})"
    )
    for text, records in (
        make_payloads_df(spark, texts).selectExpr("payload", records_expr).collect()
    ):
        expected = csv.reader(io.StringIO(text, newline=""))
        assert list(filter(None, records)) == list(filter(None, expected)), repr(text)


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def json_integer(value, bits=32):
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def json_number(value):
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def json_time(value, separator="T"):
    pattern = rf"\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.\d{{1,3}})?"
    try:
        return (
            datetime.fromisoformat(value)
            if re.fullmatch(pattern, value, re.ASCII)
            else None
        )
    except (TypeError, ValueError):
        return None


JSON_FIELDS = {
    "pickup_location_id": (json_values.integer, json_integer),
    "pickup_count": (json_values.big_integer, lambda value: json_integer(value, 64)),
    "fare_amount": (json_values.number, json_number),
    "dispatch_num": (
        json_values.text,
        lambda value: value if type(value) is str else None,
    ),
    "pickup_datetime": (json_values.iso_time, json_time),
    "window_end": (json_values.sql_time, lambda value: json_time(value, " ")),
}
JSON_SEEDS = [
    "{}",
    "{} {}",
    "{},{}",
    '{},{"marker":1}',
    '{}],"x":[{}',
    f"[{make_trip_message()}]",
    make_trip_message(),
    make_trip_message(
        pickup_location_id=2**31 - 1, pickup_datetime="2024-02-29T23:59:59.123"
    ),
    make_trip_message(dispatch_num=' "é", \\ } null'),
    make_trip_message(dispatch_num="null", pickup_location_id=None),
    make_count_message(pickup_count=2**63 - 1),
    '{"pickup_location_id": 1, "passenger_count": 1, "vendor_id": "", "pickup_datetime": "",'
    ' "dropoff_datetime": "", "trip_distance": 0.0, "tip_amount": 0, "fare_amount": -2.5}',
    '{"pickup_location_id":5,"pickup_location_id":null,"pickup_count":"x","pickup_count":-0}',
    '{"pickup_location_\\u0069d": 5, "a": {"fare_amount": [1]}, "fare_amount": 1.5E+2}',
    '\t{"fare_amount": NaN, "dispatch_num": ["B1"], "pickup_count": 1e2}\n',
    "{'pickup_location_id': 5}",
]


def test_message_parsing_matches_json_module(spark):
    tokens = [
        *'0123456789""\\,,:{}[]  -+.eET\n\té',
        "null",
        "true",
        '"pickup_location_id":',
    ]
    texts = [None, *generate_fuzz_inputs(JSON_SEEDS, tokens, 30_000)]
    schema = {key: reader for key, (reader, _) in JSON_FIELDS.items()}
    rows = parse_records(make_payloads_df(spark, texts), schema).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        message = parse_json_object(row["payload"])
        raw_values = {key: (message or {}).get(key) for key in schema}
        expected = {
            key: JSON_FIELDS[key][1](value) for key, value in raw_values.items()
        }
        has_invalid_field = any(
            expected[key] is None and raw_values[key] is not None for key in schema
        )
        assert row["is_message"] == (message is not None), row
        assert {key: row[key] for key in schema} == expected, row
        assert (row["fault"] is not None) == (message is None or has_invalid_field), row


def test_decodes_numbers_and_nesting_beyond_parser_limits(spark):
    nested_arrays = "[" * 5000 + "]" * 5000
    mixed_nesting = '[{"a]\\"":' * 700 + "1" + "},2]" * 700
    expected_fares = {
        "9" * 1200: None,
        f"2.5{'0' * 1200}": 2.5,
        f"-0.{'0' * 1199}3e1200": -3.0,
    }
    expected_fares |= {
        nested_arrays: None,
        mixed_nesting: None,
        f'"{nested_arrays}{"1" * 1200}"': None,
    }
    malformed = [
        "0" + "9" * 1200,
        nested_arrays[1:],
        nested_arrays[:-1],
        nested_arrays.replace("[]", "[,]"),
        mixed_nesting.replace("1}", "1]"),
    ]
    texts = {
        v: f'{{"x": {v}, "fare_amount": {v}, "pickup_location_id": 7}}'
        for v in [*expected_fares, *malformed]
    }
    schema = {key: JSON_FIELDS[key][0] for key in ("fare_amount", "pickup_location_id")}
    rows = decode(make_payloads_df(spark, list(texts.values())), schema).collect()
    assert set(map(tuple, rows)) == {
        (texts[value], fare, 7) for value, fare in expected_fares.items()
    }


def test_decode_policies_differ_only_on_invalid_records(spark):
    valid_payloads = [
        "{}",
        make_trip_message(),
        make_trip_message(pickup_datetime=None, dropoff_datetime="x"),
    ]
    records_df = make_payloads_df(
        spark, [*valid_payloads, make_trip_message(pickup_location_id="7"), "hello"]
    )
    assert decode(records_df, TRIP_SCHEMA, DecodePolicy.LENIENT).count() == 4
    assert decode(records_df, TRIP_SCHEMA, DecodePolicy.SCREENED).count() == 3
    assert (
        decode(
            make_payloads_df(spark, valid_payloads), TRIP_SCHEMA, DecodePolicy.STRICT
        ).count()
        == 3
    )
    with pytest.raises(PySparkException, match="faulty record"):
        decode(records_df, TRIP_SCHEMA, DecodePolicy.STRICT).count()
