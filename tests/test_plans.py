"""Test that physical plans scale to large and skewed tables."""

from __future__ import annotations

import re
from collections import Counter
from statistics import median
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from curbpulse.operators.combine import join_skewed
from curbpulse.operators.ordered import merged
from curbpulse.plans.listing import discover_queries
from curbpulse.reports import delivery, row_quality
from curbpulse.sources.tables import TripTables
from tests.tables import make_fhv_row, add_sequence_numbers, record, make_trip_message

# Reports that run as a single plan and only compute counts, sums or sketches over the scanned rows.
AGGREGATION_QUERIES = [
    "approx_duration_quantiles",
    "arrival_lag_percentiles",
    "base_market_share",
    "compare_rollup_clocks",
    "compare_timestamp_formats",
    "fit_fare_model",
    "hourly_demand_series",
    "location_net_flow",
    "location_peak_hour",
    "peak_trips_in_progress",
    "profile_trip_fields",
    "rank_as_written_30m",
    "reconcile_files_with_topics",
    "top_destinations",
    "top_locations_30m",
    "weekly_demand_profile",
    "weekly_rank_movers",
]


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name: str) -> str:
        discover_queries()[name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", AGGREGATION_QUERIES)
def test_partial_aggregation_runs_in_jvm_before_first_shuffle(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Pandas|ExistingRDD|CartesianProduct|NestedLoop", plan)
    operators = " ".join(re.findall(r"^\(\d+\) (Scan parquet|\w+)", plan, re.MULTILINE))
    pre_shuffle_operators = re.findall(r"Scan parquet .*?(\w+) Exchange", operators)
    assert pre_shuffle_operators and all(
        op.endswith("Aggregate") for op in pre_shuffle_operators
    )


def test_scans_prune_columns_and_push_down_location_filter(plan_of):
    plan = plan_of("weekly_rank_movers")
    assert (
        "struct<pickup_datetime:string,dropoff_datetime:string,pulocationid:string>"
        in plan
    )
    assert len(re.findall(r"PushedFilters: \[IsNotNull\(pulocationid\)", plan)) == 2


@pytest.mark.parametrize(
    "name",
    ["arrival_lag_percentiles", "peak_trips_in_progress", "weekly_demand_profile"],
)
def test_reused_counts_scan_each_feed_once(spark, odd_dir, capsys, name):
    result_df = discover_queries()[name](spark, odd_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2


def test_payload_is_parsed_once_for_all_fields(plan_of):
    assert plan_of("scan_count_topic").count("from_json") == 1


@pytest.fixture
def shuffling(spark):
    """Return a session with auto-broadcast disabled and tiny partitions to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


def get_partition_sizes(rows) -> list[int]:
    return list(
        Counter(
            rows.select(F.spark_partition_id(), "*").toArrow()[0].to_pylist()
        ).values()
    )


def largest_partition(rows) -> int:
    return max(get_partition_sizes(rows))


def test_skew_join_splits_hot_key(shuffling):
    shuffling.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = shuffling.range(0, 40_000, 1, 8).selectExpr(
        "id", "IF(id % 4 = 0, id, -1) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    hot_key_count = 30_000
    assert largest_partition(skewed_df.join(counts_df, "key")) >= hot_key_count
    assert (
        largest_partition(join_skewed(skewed_df, counts_df, "key")) <= hot_key_count / 3
    )


def test_duplicate_detection_avoids_skew_without_aqe(shuffling, add_rows):
    shuffling.conf.set("spark.sql.adaptive.enabled", "false")
    data_dir = add_rows(
        fhv_tripdata=[make_fhv_row(row_no=index << 10) for index in range(8000)]
    ).folder
    with patch.object(row_quality, "stored", wraps=row_quality.stored) as stored_spy:
        duplicates_df = row_quality.find_duplicate_rows(
            TripTables(shuffling, data_dir).raw_feeds()
        )
    assert duplicates_df.count() == 7999
    assert largest_partition(stored_spy.call_args.args[0]) < 2000
    assert largest_partition(duplicates_df) < 2000


def test_location_imputation_avoids_skew_without_aqe(shuffling, add_rows):
    shuffling.conf.set("spark.sql.adaptive.enabled", "false")
    data_dir = add_rows(
        fhv_tripdata=add_sequence_numbers([make_fhv_row()] * 8000)
    ).folder
    partition_sizes = get_partition_sizes(
        discover_queries()["impute_pickup_locations"](shuffling, data_dir)
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) <= 2 * median(
        partition_sizes
    )


def test_trip_message_matching_avoids_skew_without_aqe(shuffling, add_rows):
    shuffling.conf.set("spark.sql.adaptive.enabled", "false")
    timestamps = {
        "pickup_datetime": "2024-03-10 01:50:00",
        "dropoff_datetime": "2024-03-10 02:00:00",
    }
    trips = [make_fhv_row(row_no=index << 10, **timestamps) for index in range(8000)]
    messages = [
        {**record(make_trip_message()), "msg_offset": index << 10}
        for index in range(8000)
    ]
    data_dir = add_rows(fhv_tripdata=trips, fhv_messages=messages).folder
    max_partition_sizes = []

    def merge_and_record_sizes(numbered_df, *args):
        pairs_df = merged(numbered_df, *args)
        if not max_partition_sizes:
            max_partition_sizes.extend(map(largest_partition, (numbered_df, pairs_df)))
        return pairs_df

    with patch.object(delivery, "merged", merge_and_record_sizes):
        receipts_df = discover_queries()["trip_delivery_receipts"](shuffling, data_dir)
    assert receipts_df.where("row_no = msg_offset").count() == 8000
    assert max_partition_sizes[0] < 4000 and max_partition_sizes[1] < 2000
