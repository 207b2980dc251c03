"""Test windowing, ranking, and the operators that split large groups into blocks."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbpulse.functions.times import MINUTE
from curbpulse.operators import ranking, windows
from curbpulse.operators.ordered import (
    BIGINT_BLOCK_BITS,
    aggregate_preceding,
    percentile_position,
    get_values_at_positions,
)
from curbpulse.reports.row_quality import find_duplicate_rows
from tests.support import to_multiset
from tests.tables import BASE_TIME, make_fhv_row


def make_timestamp(minutes: float, microseconds: int = 0):
    return BASE_TIME + timedelta(minutes=minutes, microseconds=microseconds)


def make_pickups_df(spark, *rows):
    schema = "arrived_at TIMESTAMP_NTZ, pickup_location_id INT"
    return windows.with_window_time(spark.createDataFrame(rows, schema))


def test_window_includes_start_and_excludes_end(spark):
    trips_df = make_pickups_df(
        spark,
        (make_timestamp(0), 7),
        (make_timestamp(3, -1), 7),
        (make_timestamp(3), 7),
        (make_timestamp(3), None),
    )
    assert to_multiset(windows.count_pickups(trips_df, 3 * MINUTE)) == to_multiset(
        [
            (make_timestamp(0), make_timestamp(3), 7, 2),
            (make_timestamp(3), make_timestamp(6), 7, 1),
            (make_timestamp(3), make_timestamp(6), None, 1),
        ]
    )


def test_counts_roll_up_by_window_end(spark):
    trips_df = make_pickups_df(
        spark, (make_timestamp(17), 7), (make_timestamp(19), 7), (make_timestamp(58), 7)
    )
    counts_df = windows.count_pickups(trips_df, 3 * MINUTE)
    assert to_multiset(
        windows.sum_counts(
            windows.with_window_time(counts_df, "window_end"), 20 * MINUTE
        )
    ) == to_multiset(
        [
            (7, 1, make_timestamp(0), make_timestamp(20)),
            (7, 1, make_timestamp(20), make_timestamp(40)),
            (7, 1, make_timestamp(60), make_timestamp(80)),
        ]
    )


@pytest.mark.parametrize(
    ("locations", "winner"),
    [([9, 4, None], 4), ([9, None, None], None), ([0, -(2**31)], -(2**31))],
)
def test_ranking_breaks_ties_by_smallest_id_with_nulls_last(spark, locations, winner):
    trips_df = make_pickups_df(
        spark, *((make_timestamp(1), location) for location in locations)
    )
    top_df = ranking.top_locations(
        windows.count_pickups(trips_df, 30 * MINUTE), places=1
    )
    for result_df in (top_df, ranking.busiest_location(trips_df, 30 * MINUTE)):
        assert to_multiset(result_df.select("pickup_location_id")) == to_multiset(
            [(winner,)]
        )


@pytest.mark.parametrize(
    ("block_bits", "gap"),
    [
        ((), 1),
        ((3,), 1),
        ((2, 2), 1),
        ((2, 2, 2), 1),
        ((2, 2, 8), 1),
        (BIGINT_BLOCK_BITS, 3**29),
    ],
)
def test_running_totals_are_independent_of_block_size(spark, block_bits, gap):
    rng = random.Random(1)
    totals = {}
    input_rows = []
    expected = []
    for position in sorted(rng.sample(range(-300, 300), 200)):
        key = rng.choice(["hot", "hot", "cold", None])
        value = rng.randint(-5, 5)
        input_rows.append((key, position * gap, value))
        expected.append((key, position * gap, totals.get(key)))
        totals[key] = totals.get(key, 0) + value
    input_df = spark.createDataFrame(input_rows, "key STRING, place LONG, value LONG")
    assert to_multiset(
        aggregate_preceding(input_df, ["key"], "place", {"value": F.sum}, block_bits)
    ) == to_multiset(expected)


@pytest.mark.parametrize("block_bits", [(1, 1, 1), BIGINT_BLOCK_BITS])
def test_row_numbering_handles_nulls_duplicates_and_empty_input(spark, block_bits):
    positions = [None, 2**40, 5, None, 5, -(2**40)]
    input_df = spark.createDataFrame(
        [(position, 1) for position in positions], "place LONG, number INT"
    )
    numbered_df = aggregate_preceding(
        input_df, [], "place", {"number": F.sum}, block_bits
    )
    assert to_multiset(numbered_df) == to_multiset(
        [(-(2**40), 2), (5, 3), (5, 4), (2**40, 5)]
    )
    assert aggregate_preceding(
        input_df.limit(0), [], "place", {"number": F.sum}, block_bits
    ).isEmpty()


def test_exact_percentiles_on_skewed_values(spark):
    rng = random.Random(2)
    values = sorted([5] * 600 + [rng.randint(-90, 90) for _ in range(400)])
    counts_df = (
        spark.createDataFrame(pa.table({"value": values})).groupBy("value").count()
    )
    positions = {
        f"p{percentile}": percentile_position(percentile)
        for percentile in (1, 20, 50, 95, 100)
    }
    percentiles_df = get_values_at_positions(
        counts_df, [], "value", F.shiftright("value", 3), positions
    )
    assert to_multiset(percentiles_df) == to_multiset(
        [(1000, *(values[rank - 1] for rank in (10, 200, 500, 950, 1000)))]
    )


def test_duplicates_are_numbered_across_blocks(add_rows):
    row_numbers = [-(2**63), -1, 0, *(2**bits for bits in range(63))]
    tables = add_rows(
        fhv_tripdata=[make_fhv_row(row_no=row_no) for row_no in row_numbers]
    )
    assert to_multiset(find_duplicate_rows(tables.raw_feeds())) == to_multiset(
        ("fhv", row_no, row_numbers[0], occurrence)
        for occurrence, row_no in enumerate(row_numbers[1:], 2)
    )
