"""Tests for report queries on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from curbpulse.plans.listing import discover_queries
from tests.support import to_multiset
from tests.tables import (
    BASE_TIME,
    make_fhv_row,
    make_green_row,
    add_sequence_numbers,
    offsets,
    record,
    make_trip_message,
)


@pytest.fixture
def run(spark, add_rows):
    """Return a function that adds rows to the test tables and runs the named query on them."""
    return lambda name, **rows: discover_queries()[name](spark, add_rows(**rows).folder)


def make_trip_row(
    origin_id: int, destination_id: int, pickup_seconds: int, dropoff_seconds: int
) -> dict:
    """Build an FHV trip row between two locations, with times in seconds from BASE_TIME."""
    timestamps = [
        str(BASE_TIME + timedelta(seconds=seconds))
        for seconds in (pickup_seconds, dropoff_seconds)
    ]
    locations = {"pulocationid": str(origin_id), "dolocationid": str(destination_id)}
    return make_fhv_row(
        pickup_datetime=timestamps[0], dropoff_datetime=timestamps[1], **locations
    )


def test_messages_match_trips_one_to_one_and_only_lost_trips_are_republished(run):
    trips = [make_trip_row(origin_id, 1, -600, 0) for origin_id in (7, 7, 7, 8, 8, 9)]
    trips += [make_trip_row(7, 1, 0, 601), make_trip_row(7, 1, -(10**7), -(10**7))]
    messages = offsets(
        record(make_trip_message(), 9),
        record(make_trip_message(), 2),
        record(make_trip_message(pickup_location_id=8, pickup_datetime="soon"), 3),
        record(make_trip_message(pickup_location_id=9, dropoff_datetime=None), 4),
        record("hello", 10),
    )
    receipts_df = run(
        "trip_delivery_receipts",
        fhv_tripdata=add_sequence_numbers(trips),
        fhv_messages=messages * 2,
    )
    assert sorted(
        receipts_df.selectExpr(
            "row_no", "status", "msg_offset", "minute(arrived_at)"
        ).collect()
    ) == [
        (0, "delivered", 0, 9),
        (3, "delivered", 3, 2),
        (6, "lost", None, None),
        (9, "damaged", 6, 3),
        (12, "lost", None, None),
        (15, "damaged", 9, 4),
        (18, "pending", None, None),
        (21, "expired", None, None),
    ]
    assert run("reconcile_files_with_topics").selectExpr(
        "sum(matched_count)"
    ).first() == (2,)
    assert to_multiset(
        run("republish_lost_trips").select("pickup_location_id")
    ) == to_multiset([(7,), (8,)])


def test_arrival_disorder_counts_out_of_order_records(run):
    messages = offsets(*(record("{}", minutes) for minutes in (20, 19, 14, 0, 21)))
    late_counts_df = run("arrival_disorder", fhv_messages=messages).select(
        "lateness_seconds", "late_count"
    )
    assert dict(late_counts_df.collect()) == {0: 3, 60: 2, 300: 2, 900: 1, 1800: 0}


def test_top_locations_are_ranked_by_count_then_id(run):
    messages = offsets(
        *(
            record(make_trip_message(pickup_location_id=n))
            for n in [12, 12, 12, *range(13)]
        )
    )
    top_locations_df = run("stream_top_locations_1h", fhv_messages=messages)
    expected = [(1, 12, 4 / 16)] + [(rank, rank - 2, 1 / 16) for rank in range(2, 11)]
    assert (
        sorted(
            top_locations_df.select("place", "pickup_location_id", "share").collect()
        )
        == expected
    )


def test_travel_time_matrix_uses_shortest_path_and_breaks_ties_by_fewest_legs(run):
    legs = {(1, 2): 10, (2, 3): 10, (1, 3): 50, (3, 4): 10, (2, 4): 20}
    trips = [
        make_trip_row(*leg, 0, duration)
        for leg, median in legs.items()
        for duration in (1, median, 98, 99)
    ]
    travel_times_df = run(
        "travel_time_matrix",
        fhv_tripdata=add_sequence_numbers(trips + [make_trip_row(4, 1, 0, 5)] * 2),
    )
    assert to_multiset(travel_times_df.filter("from_location_id != 3")) == to_multiset(
        [
            (1, 2, 10, 1, 10),
            (1, 3, 20, 2, 50),
            (1, 4, 30, 2, None),
            (2, 3, 10, 1, 10),
            (2, 4, 20, 1, 20),
        ]
    )


def test_wait_time_is_measured_to_next_pickup_with_no_upper_bound(run):
    inbound_trips = [make_trip_row(1, 2, 0, dropoff) for dropoff in (10, 60, 61)] + [
        make_trip_row(1, 3, 0, 5)
    ]
    trips = inbound_trips + [make_trip_row(2, 2, 60, 60), make_trip_row(2, 2, 10**6, 0)]
    wait_times_df = run(
        "wait_for_next_pickup", fhv_tripdata=add_sequence_numbers(trips)
    )
    assert to_multiset(wait_times_df) == to_multiset(
        [("fhv", 2, 2, 3, 0, 50, 10**6 - 61), ("fhv", 3, 2, 1, 1, None, None)]
    )


def test_pooling_pairs_consecutive_trips_across_days(run):
    pickups = [0, 301, 301, 301, *range(601, 300_000, 300)]
    pairs_df = run(
        "pool_shareable_trips",
        fhv_tripdata=add_sequence_numbers(
            make_trip_row(1, 1, pickup, 0) for pickup in pickups
        ),
    )
    expected = [(3, 6, 0)] + [
        (3 * n, 3 * n + 3, 300) for n in range(3, len(pickups) - 1, 2)
    ]
    assert to_multiset(
        pairs_df.select("first_row_no", "second_row_no", "wait_seconds")
    ) == to_multiset(expected)


def test_corrected_counts_deduplicate_and_allocate_trips_with_missing_location(run):
    trips = [make_trip_row(1, 1, pickup, 9) for pickup in (0, 0, 1, 2)] + [
        make_trip_row(2, 1, 0, 9)
    ]
    counts_df = run(
        "corrected_pickup_counts",
        fhv_tripdata=add_sequence_numbers([*trips, make_fhv_row(pulocationid="")]),
    )
    assert to_multiset(counts_df) == to_multiset(
        [(1, 4, 1, 0.75, 3.75), (2, 1, 0, 0.25, 1.25)]
    )


def test_demand_spikes_account_for_location_and_citywide_baselines(run):
    counts = {(1, 0): 100, (1, 1): 100, (2, 1): 100}
    trips = [
        make_trip_row(origin_id, 1, week * 7 * 86_400, 0)
        for (origin_id, week), n in counts.items()
        for _ in range(n)
    ]
    spikes_df = run("local_demand_spikes", fhv_tripdata=add_sequence_numbers(trips * 2))
    actual_df = spikes_df.selectExpr(
        "pickup_location_id", "pickup_count", "round(expected_count)"
    )
    assert to_multiset(actual_df) == to_multiset([(1, 200, 133), (2, 200, 133)])


def test_fare_audit_flags_inflated_fare_and_mismatched_total(run):
    def make_metered_trip(
        miles: int, minutes: int, multiplier: int = 1, overcharge: int = 0
    ) -> dict:
        fare = multiplier * (3 + 2 * miles + minutes)
        dropoff = f"2024-03-10 02:{10 + minutes}:00"
        amounts = {"fare_amount": str(fare), "total_amount": str(fare + 2 + overcharge)}
        return make_green_row(
            trip_distance=str(miles), lpep_dropoff_datetime=dropoff, **amounts
        )

    valid_trips = [
        make_metered_trip(miles, minutes)
        for miles in range(1, 9)
        for minutes in range(1, 9)
    ]
    rows = add_sequence_numbers(
        [
            make_metered_trip(4, 4, multiplier=5),
            make_metered_trip(4, 4, overcharge=7),
            *valid_trips,
        ]
    )
    audit_df = run("audit_green_fares", green_tripdata=rows)
    actual_df = audit_df.select("row_no", "is_inflated", "unexplained_amount")
    assert to_multiset(actual_df) == to_multiset([(0, True, 0), (3, False, 7)])
