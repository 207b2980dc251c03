"""Check that jobs limit shuffle volume and materialized data size, using synthetic trips."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from curbpulse.operators import ordered
from curbpulse.plans.listing import discover_queries
from curbpulse.sources.pace import RateLimit
from tests.support import to_multiset, measured_traffic
from tests.tables import (
    BASE_TIME,
    make_fhv_row,
    make_green_row,
    add_sequence_numbers,
    offsets,
    record,
    make_trip_message,
)

TRIP_COUNT = 4000


def make_trip_times(offset_seconds: int, separator: str = " ") -> dict[str, str]:
    """Return timestamps for a one-minute trip, offset from one week before BASE_TIME."""
    pickup = BASE_TIME + timedelta(days=-7, seconds=offset_seconds)
    timestamps = {
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=1),
    }
    return {name: time.isoformat(separator) for name, time in timestamps.items()}


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def run(large, add_rows):
    """Return a query runner over distinct trips, with 1% of messages lost and 1% damaged."""
    trips = add_sequence_numbers(
        make_fhv_row(**make_trip_times(n)) for n in range(TRIP_COUNT)
    )
    messages = [
        record(
            make_trip_message(
                **make_trip_times(n, "T"), pickup_location_id="x" if n % 100 == 1 else 7
            )
        )
        for n in range(TRIP_COUNT)
        if n % 100
    ]
    data_dir = add_rows(fhv_tripdata=trips, fhv_messages=offsets(*messages)).folder
    return lambda name: discover_queries()[name](large, data_dir)


@pytest.fixture
def long_feed(large, add_rows, monkeypatch):
    """Return a data directory with enough trips for 20 tasks, and set shuffle partitions to 2."""
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", TRIP_COUNT // 20)
    large.conf.set("spark.sql.shuffle.partitions", "2")
    trips = [
        make_fhv_row(row_no=1000 * n, pulocationid=str(n // 500), **make_trip_times(n))
        for n in range(TRIP_COUNT)
    ]
    random.Random(4).shuffle(trips)
    return add_rows(fhv_tripdata=trips).folder


def test_receipts_shuffle_each_trip_and_message_about_once(spark, run):
    with measured_traffic(spark) as metrics:
        statuses = to_multiset(run("trip_delivery_receipts").select("status"))
    assert statuses == {
        ("delivered",): TRIP_COUNT - 80,
        ("damaged",): 40,
        ("lost",): 40,
    }
    # On a dataset this small, computing the bucket counts doubles the shuffled rows.
    assert 0 < metrics["rows_shuffled"] < 4.5 * TRIP_COUNT


def test_receipts_match_skewed_duplicates_and_unique_trips_in_order(spark, add_rows):
    trips = add_sequence_numbers(
        make_fhv_row(**make_trip_times(second)) for second in [*[0] * 3000, 1, 2]
    )
    valid, unique = (
        record(make_trip_message(**make_trip_times(second, "T"))) for second in (0, 1)
    )
    damaged = record(
        make_trip_message(**make_trip_times(0, "T"), pickup_location_id="x")
    )
    messages = offsets(*[valid] * 1000, *[damaged] * 1000, unique)
    data_dir = add_rows(fhv_tripdata=trips, fhv_messages=messages * 2).folder
    receipts_df = discover_queries()["trip_delivery_receipts"](spark, data_dir)
    expected = [
        (3 * n, "delivered" if n < 1000 else "damaged", 3 * n) for n in range(2000)
    ]
    expected += [(3 * n, "lost", None) for n in [*range(2000, 3000), 3001]]
    expected += [(9000, "delivered", 6000)]
    assert to_multiset(
        receipts_df.select("row_no", "status", "msg_offset")
    ) == to_multiset(expected)


def test_republishing_shuffles_only_the_raw_rows_of_lost_trips(spark, run):
    with measured_traffic(spark) as metrics:
        assert run("republish_lost_trips").count() == 40
    assert 0 < metrics["rows_shuffled"] < 4.5 * TRIP_COUNT


def test_replay_materializes_fields_instead_of_json(spark, run):
    with measured_traffic(spark) as metrics:
        popularity_df = run("replay_files_to_popularity")
    assert popularity_df.selectExpr("sum(pickup_count)").first() == (TRIP_COUNT,)
    assert 0 < metrics["largest_read"] < 60 * TRIP_COUNT


def test_replay_scales_row_numbering_tasks_with_input_size(large, long_feed):
    with measured_traffic(large) as metrics:
        popularity_df = discover_queries()["replay_files_to_popularity"](
            large, long_feed
        )
    expected = Counter(
        (
            n // 500,
            datetime(2024, 4, 1) + timedelta(minutes=(n // 180 + 1) * 3 // 20 * 20),
        )
        for n in range(TRIP_COUNT)
    )
    assert to_multiset(
        popularity_df.select("pickup_location_id", "window_start", "pickup_count")
    ) == to_multiset((*key, count) for key, count in expected.items())
    assert 0 < metrics["most_rows_fetched"] < TRIP_COUNT / 8
    assert 0 < metrics["unpacked_bytes_shuffled"] < 120 * TRIP_COUNT


def test_replay_aggregates_few_block_totals_in_one_step(large, add_rows):
    rows = {
        "fhv_tripdata": add_sequence_numbers([make_fhv_row()] * 9),
        "green_tripdata": add_sequence_numbers([make_green_row()]),
    }
    with measured_traffic(large) as metrics:
        popularity_df = discover_queries()["replay_files_to_popularity"](
            large, add_rows(**rows).folder
        )
    assert to_multiset(popularity_df.select("pickup_count")) == to_multiset([(10,)])
    # Publishing takes six stages per feed, plus two per derived topic.
    assert 0 < metrics["stages"] <= 16


def test_many_block_totals_are_not_shuffled_to_a_single_task(large):
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ones_df = large.range(TRIP_COUNT).selectExpr("4 * id AS place", "1 AS number")
    with measured_traffic(large) as metrics:
        prefix_sums = to_multiset(
            ordered.aggregate_preceding(
                ones_df, [], "place", {"number": F.sum}, (2, 5, 5)
            )
        )
    assert prefix_sums == to_multiset((4 * n, n or None) for n in range(TRIP_COUNT))
    assert 0 < metrics["most_rows_fetched"] < TRIP_COUNT / 2


def test_paced_replay_materializes_fields_instead_of_json(spark, run):
    with measured_traffic(spark) as metrics:
        batches_df = run("stream_paced_replay")
    assert to_multiset(batches_df.select("batch_no", "message_count")) == to_multiset(
        (n, 800) for n in range(5)
    )
    assert 0 < metrics["largest_read"] < 60 * TRIP_COUNT


def test_paced_replay_writes_each_message_once_and_publishes_without_rereading(
    spark, run
):
    with measured_traffic(spark) as metrics:
        batches_df = run("stream_paced_replay")
    assert batches_df.selectExpr("sum(message_count)").first() == (TRIP_COUNT,)
    # The rows are scanned twice: once to compute the rate limit and once to publish.
    assert 0 < metrics["rows_read"] < 2.1 * TRIP_COUNT
    assert 0 < metrics["rows_written"] < 1.1 * TRIP_COUNT


def test_publisher_materializes_fields_instead_of_json(spark, run):
    with measured_traffic(spark) as metrics:
        audit_df = run("stream_publish_both_feeds")
    assert to_multiset(audit_df) == to_multiset(
        [("fhv", TRIP_COUNT, 0, 0, TRIP_COUNT, TRIP_COUNT), ("green", 0, 0, 0, 0, 0)]
    )
    assert 0 < metrics["largest_read"] < 60 * TRIP_COUNT


def test_publisher_stage_count_does_not_grow_with_batch_count(spark, add_rows):
    rows = [
        *[make_fhv_row()] * 21,
        make_fhv_row(pulocationid=None),
        make_fhv_row(pickup_datetime=None),
    ]
    data_dir = add_rows(fhv_tripdata=add_sequence_numbers(rows)).folder
    stage_counts = []
    for rate_limit in (RateLimit(max_records=11), RateLimit(max_records=2)):
        with measured_traffic(spark) as metrics:
            audit_df = discover_queries()["stream_publish_both_feeds"](
                spark, data_dir, rate_limit
            )
        assert to_multiset(audit_df) == to_multiset(
            [("fhv", 23, 1, 1, 21, 21), ("green", 0, 0, 0, 0, 0)]
        )
        stage_counts.append(metrics["stages"])
    assert 0 < stage_counts[1] <= stage_counts[0]


def test_publisher_scales_row_numbering_tasks_with_input_size(large, long_feed):
    with measured_traffic(large) as metrics:
        audit_df = discover_queries()["stream_publish_both_feeds"](large, long_feed)
    assert to_multiset(audit_df) == to_multiset(
        [("fhv", TRIP_COUNT, 0, 0, TRIP_COUNT, TRIP_COUNT), ("green", 0, 0, 0, 0, 0)]
    )
    assert 0 < metrics["unpacked_bytes_shuffled"] < 120 * TRIP_COUNT
    assert 0 < metrics["most_rows_fetched"] < TRIP_COUNT / 8


def test_messages_numbered_across_tasks_are_published_in_file_order(large, long_feed):
    batches_df = discover_queries()["stream_paced_replay"](large, long_feed)
    expected = Counter((n // 800, n // 500) for n in range(TRIP_COUNT))
    assert to_multiset(
        batches_df.select("batch_no", "pickup_location_id", "message_count")
    ) == to_multiset((*key, count) for key, count in expected.items())


def test_pooling_shuffles_each_trip_twice(spark, run):
    with measured_traffic(spark) as metrics:
        pairs_df = run("pool_shareable_trips")
    assert pairs_df.count() == TRIP_COUNT // 2
    assert 0 < metrics["rows_shuffled"] < 2.1 * TRIP_COUNT


def test_pooling_in_many_small_blocks_matches_sequential_scan_per_route(
    large, add_rows
):
    large.conf.set("spark.sql.adaptive.enabled", "false")
    large.conf.set("spark.sql.shuffle.partitions", "47")
    rng = random.Random(3)
    trips = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(20_000)) for _ in range(300)]
    trips += [(2, 5000)] * 101 + [(location_id, 0) for location_id in range(4, 30)]
    rows = add_sequence_numbers(
        make_fhv_row(pulocationid=str(location_id), **make_trip_times(second))
        for location_id, second in trips
    )
    expected, unpaired = [], None
    for location_id, second, row_no in sorted(
        (*trip, row["row_no"]) for trip, row in zip(trips, rows)
    ):
        if unpaired and unpaired[0] == location_id and second - unpaired[1] <= 300:
            expected.append((unpaired[2], row_no, second - unpaired[1]))
            unpaired = None
        else:
            unpaired = location_id, second, row_no
    pairs_df = discover_queries()["pool_shareable_trips"](
        large, add_rows(fhv_tripdata=rows).folder
    )
    assert to_multiset(
        pairs_df.select("first_row_no", "second_row_no", "wait_seconds")
    ) == to_multiset(expected)
