"""Build input tables. All rows defined here are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import gzip
import json
import os
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from curbpulse.feeds import FHV

TABLES = (
    "fhv_tripdata",
    "green_tripdata",
    "fhv_messages",
    "green_messages",
    "count_messages",
    "trip_files",
    "taxi_zones",
)
# Start of the one-hour daylight saving time gap in the test session's time zone.
BASE_TIME = datetime(2024, 3, 10, 2)

FHV_HEADER = ",".join(FHV.header)
FHV_LINE = "B1,2024-03-10 02:10:00,2024-03-10 02:30:00,7,8,,B2"

_EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    " ",
    "2024-02-30 10:00:00",
    "2024-02-20T10:00:00",
    "2024-02-20 24:00:00",
    "2024-02-20 10:00:00 ",
    "1969-12-31 23:59:59",
    "2024-02-26 00:00:00",
    "2024-03-10 02:30:00",
    "2088-01-01 00:00:00",
)
_EDGE_CASE_INTEGERS = (
    None,
    "",
    "  ",
    " 7 ",
    "+7",
    "007",
    "7.0",
    "-1",
    "2147483647",
    "2147483648",
    "٧",
)
_EDGE_CASE_NUMBERS = (
    None,
    "",
    " ",
    ".00",
    "5.",
    "-2.5",
    "1e1",
    "1e999",
    "NaN",
    "$3",
    "1,5",
)
_EDGE_CASE_CODES = (None, "", " b1 ", "B", "1B", 'B1 "Müller", \\ & Co\nLtd', "B3")
_NON_OBJECT_PAYLOADS = (
    None,
    "",
    "hello",
    "5",
    "null",
    "[1]",
    '[{"pickup_location_id": 7}]',
    '{"a": 1',
)


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def load_sample_tables(scale: str = "sf0.001") -> dict[str, pa.Table]:
    return {
        name: pq.read_table(f"{get_sample_dir(scale)}/{name}.parquet")
        for name in TABLES
    }


def make_tables(**rows_by_table: Iterable[dict]) -> dict[str, pa.Table]:
    """Build all input tables from the given rows, leaving unspecified tables empty."""
    return {
        name: pa.Table.from_pylist(list(rows_by_table.get(name, [])), sample.schema)
        for name, sample in load_sample_tables().items()
    }


def write_tables(data_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Add one Parquet file to each table atomically, since a stream may be reading the directory."""
    for name, table in tables.items():
        temp_path = data_dir / f"{name}.parquet" / "_draft"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))
    return str(data_dir)


def make_fhv_row(**overrides: object) -> dict:
    return {**dict(zip(FHV.columns, FHV_LINE.split(","), strict=True)), **overrides}


def make_green_row(**overrides: object) -> dict:
    return {
        "vendorid": "2",
        "lpep_pickup_datetime": "2024-03-10 02:10:00",
        "lpep_dropoff_datetime": "2024-03-10 02:30:00",
        "ratecodeid": "1",
        "pulocationid": "7",
        "dolocationid": "8",
        "passenger_count": "1",
        "trip_distance": "2.5",
        "fare_amount": "10",
        "tip_amount": "2",
        "payment_type": "1",
        **overrides,
    }


def add_sequence_numbers(
    rows: Iterable[dict], column: str = "row_no", first: int = 0
) -> list[dict]:
    return [{**row, column: first + 3 * index} for index, row in enumerate(rows)]


def make_trip_message(**overrides: object) -> str:
    defaults = {
        "pickup_location_id": 7,
        "dispatch_num": "B1",
        "pickup_datetime": "2024-03-10T01:50:00",
        "dropoff_datetime": "2024-03-10T02:00:00",
        "affiliated_num": "B2",
    }
    return json.dumps({**defaults, **overrides})


def make_count_message(**overrides: object) -> str:
    defaults = {
        "window_start": "2024-03-10 01:57:00",
        "window_end": "2024-03-10 02:00:00",
        "pickup_location_id": 7,
        "pickup_count": 2,
    }
    return json.dumps({**defaults, **overrides}, separators=(",", ":"))


def record(payload: str | None, minutes: float = 0, microseconds: int = 0) -> dict:
    arrived_at = BASE_TIME + timedelta(minutes=minutes, microseconds=microseconds)
    return {"arrived_at": arrived_at, "payload": payload}


def offsets(*records: dict, first: int = 0) -> list[dict]:
    return add_sequence_numbers(records, "msg_offset", first)


def write_csv(path: Path, header: Sequence[str], rows: Iterable[dict]) -> str:
    """Write raw rows to a gzipped CSV file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as file:
        lines = ([row.get(name.lower()) for name in header] for row in rows)
        csv.writer(file).writerows([header, *lines])
    return str(path.parent)


def make_delivery(
    content: str, file_name: str = "a.csv", minutes: int = 0, feed: str = "fhv"
) -> dict:
    delivered_at = BASE_TIME + timedelta(minutes=minutes)
    return {
        "file_name": file_name,
        "feed": feed,
        "delivered_at": delivered_at,
        "content": content,
    }


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Return the smallest sample tables with edge-case rows appended for every rule."""
    edge_case_rows = {
        "fhv_tripdata": _make_edge_case_fhv_rows(),
        "green_tripdata": _make_edge_case_green_rows(),
        "fhv_messages": _make_edge_case_trip_records(),
        "green_messages": _make_edge_case_trip_records(),
        "count_messages": _make_edge_case_count_records(),
        "trip_files": _make_edge_case_deliveries(),
        "taxi_zones": [
            {"district": None, "zone_name": "Île d'Or, North"},
            {"district": ""},
        ],
    }
    tables = {}
    for name, sample in load_sample_tables().items():
        rows = add_sequence_numbers(
            edge_case_rows[name], sample.schema.names[0], pc.max(sample[0]).as_py() + 1
        )
        redelivered = rows[::4] if name.endswith("messages") else []
        edge_case_table = pa.Table.from_pylist(rows + redelivered, sample.schema)
        tables[name] = pa.concat_tables([sample, edge_case_table])
    return tables


def _make_edge_case_fhv_rows() -> list[dict]:
    return [
        {},
        *[make_fhv_row()] * 1500,
        make_fhv_row(sr_flag=None),
        make_fhv_row(
            pickup_datetime="2024-03-10 01:50:00",
            dropoff_datetime="2024-03-10 02:00:00",
        ),
        *[make_fhv_row(pickup_datetime="2024-02-21 18:05:00", pulocationid="9")] * 60,
        make_fhv_row(pulocationid="", dispatching_base_num="N1"),
        *(
            make_fhv_row(pickup_datetime=timestamp)
            for timestamp in _EDGE_CASE_TIMESTAMPS
        ),
        *(
            make_fhv_row(dropoff_datetime=timestamp)
            for timestamp in _EDGE_CASE_TIMESTAMPS
        ),
        *(make_fhv_row(pulocationid=value) for value in _EDGE_CASE_INTEGERS),
        *(make_fhv_row(dolocationid=value) for value in _EDGE_CASE_INTEGERS),
        *(make_fhv_row(dispatching_base_num=code) for code in _EDGE_CASE_CODES),
        *(make_fhv_row(affiliated_base_number=code) for code in _EDGE_CASE_CODES),
        make_fhv_row(
            pulocationid="-2147483648",
            dispatching_base_num="Z9",
            affiliated_base_number="Z9",
        ),
        make_fhv_row(dolocationid="8,", sr_flag=""),
        make_fhv_row(dolocationid="8", sr_flag=","),
    ]


def _make_edge_case_green_rows() -> list[dict]:
    numeric_columns = ("trip_distance", "fare_amount", "tip_amount")
    return [
        {},
        *[make_green_row(vendorid="same trip")] * 40,
        make_green_row(fare_amount="100", total_amount="102"),
        make_green_row(total_amount="12.5", extra=".5", mta_tax="x"),
        make_green_row(vendorid=None, payment_type=None),
        *(
            make_green_row(lpep_pickup_datetime=timestamp)
            for timestamp in _EDGE_CASE_TIMESTAMPS
        ),
        *(make_green_row(pulocationid=value) for value in _EDGE_CASE_INTEGERS),
        *(make_green_row(passenger_count=value) for value in _EDGE_CASE_INTEGERS),
        *(
            make_green_row(**{column: value})
            for column in numeric_columns
            for value in _EDGE_CASE_NUMBERS
        ),
        make_green_row(lpep_dropoff_datetime="x", passenger_count="x", fare_amount="x"),
    ]


def _make_edge_case_trip_records() -> list[dict]:
    locations = (None, "7", 7.5, True, [7], {"id": 7}, -(2**31), 2**31 - 1, 2**31, 999)
    timestamps = (
        None,
        5,
        "",
        "2024-03-10 01:50:00",
        "2024-03-10T01:50:00.123",
        "2024-03-10T01:50:00Z",
    )
    lag_boundaries = (
        "2024-03-10T00:00:00",
        "2024-03-09T23:59:59.999",
        "2024-03-10T02:00:00.001",
    )
    payloads = [
        *_NON_OBJECT_PAYLOADS,
        "{}",
        ' {\n"pickup_location_id" :\t7 }\r\n',
        '{"pickup_location_id": 5, "pickup_location_id": 6}',
        '{"Pickup_Location_Id": 7, "trip": {"pickup_location_id": 7}}',
        make_trip_message(remark='ü "pickup_location_id": 9, ' * 1000),
        make_trip_message(
            passenger_count=2, trip_distance=1e-3, fare_amount=-4, tip_amount="1"
        ),
        *(make_trip_message(pickup_location_id=value) for value in locations),
        *(
            make_trip_message(pickup_datetime=value)
            for value in (*timestamps, *lag_boundaries, "1969-12-31T23:59:59")
        ),
        *(make_trip_message(dispatch_num=code) for code in (*_EDGE_CASE_CODES, 5)),
    ]
    arrival_boundaries = [
        (0, -1),
        (3, -1),
        (3, 0),
        (23, 0),
        (53, 0),
        (83, 1),
        (86, 0),
        (86, 1),
    ]
    return [
        *map(record, payloads),
        *(record(make_trip_message(), *boundary) for boundary in arrival_boundaries),
        *(record(make_trip_message(), 0, 1000 * index) for index in range(500)),
        record("{}", 200),
        record(make_trip_message(), 200),
        record("{}", 300),
    ]


def _make_edge_case_count_records() -> list[dict]:
    payloads = [
        *_NON_OBJECT_PAYLOADS,
        "{}",
        make_count_message(),
        make_count_message(pickup_location_id=None),
        make_count_message(pickup_location_id=555, pickup_count=None),
        make_count_message(window_start="2024-03-10 01:50:00.5"),
        make_count_message(window_end="2024-03-10T02:00:00"),
        *(
            make_count_message(pickup_count=value)
            for value in ("2", 2.5, 0, -3, 2**40, 2**63)
        ),
    ]
    return [
        *map(record, payloads),
        record(make_count_message(), 0, -1),
        record(make_count_message(), 20),
    ]


def _make_edge_case_deliveries() -> list[dict]:
    reversed_column_lines = [
        ",".join(line.split(",")[::-1]) for line in (FHV_HEADER, FHV_LINE)
    ]
    quoted_lines = [
        '"' + line.replace(",", '","') + '"' for line in (FHV_HEADER, FHV_LINE)
    ]
    multiline_row = FHV_LINE.replace("B1", '"a,""b""\r\nc"')
    contents = [
        "",
        f"\n{FHV_HEADER}\n{FHV_LINE}",
        FHV_HEADER,
        f"{FHV_HEADER.lower()}\n{FHV_LINE}\n",
        "\r\n".join(reversed_column_lines),
        "\n".join(quoted_lines),
        f"{FHV_HEADER}\r\n\r\n{multiline_row}\r\n{FHV_HEADER}\r\n{FHV_LINE},more,fields\r\nB1\r\n",
        f"{FHV_HEADER},x,x,,PUlocationID\n{FHV_LINE},,,,9\n{FHV_LINE}\n",
        f'{FHV_HEADER}\n5" {FHV_LINE}\n{FHV_LINE.rsplit(",", 3)[0]}',
    ]
    valid_csv = f"{FHV_HEADER}\n{FHV_LINE}\n"
    return [
        *(
            make_delivery(content, f"odd-{index}.csv")
            for index, content in enumerate(contents)
        ),
        make_delivery(valid_csv, feed="yellow"),
        make_delivery(valid_csv, "emptied.csv"),
        make_delivery(FHV_HEADER, "emptied.csv", minutes=1),
        make_delivery(valid_csv, "kept.csv", minutes=5),
        make_delivery(valid_csv * 2, "kept.csv", minutes=4),
        make_delivery("broken", "kept.csv", minutes=6),
        make_delivery(valid_csv, "tied.csv"),
        make_delivery(valid_csv * 3, "tied.csv"),
    ]
