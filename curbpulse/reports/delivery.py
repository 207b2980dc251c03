"""Delivery quality reports for the trip topics: lag, outages, time formats and data loss.

The reports take trip topic records that include a ``feed`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.functions import json_values
from curbpulse.functions.times import (
    MILLISECOND,
    SECOND,
    elapsed,
    slot_index,
    time_literal,
)
from curbpulse.operators.combine import build_bloom_filter, union_all, with_may_match
from curbpulse.operators.messages import (
    POPULAR_SCHEMA,
    TRIP_SCHEMA,
    decode,
    parse_records,
)
from curbpulse.operators.ordered import (
    GROUP_SIZE,
    detect_skewed_groups,
    aggregate_preceding,
    merged,
    percentile_position,
    get_values_at_positions,
)
from curbpulse.storage import ScratchTable, stored

# Trips have no id, so these fields serve as the match key within a feed.
IDENTITY_SCHEMA = {**TRIP_SCHEMA, "dropoff_datetime": json_values.iso_time}

_MATCH_KEYS = ["feed", *IDENTITY_SCHEMA]
_TRIP_KEYS = [*_MATCH_KEYS, "row_no"]
_RECEIPT_COLUMNS = ["msg_offset", "arrived_at"]
_LAG_BLOCK_BITS = 16


def compute_emission_delays(count_records: DataFrame) -> DataFrame:
    """Decode a count topic and add the delay from each window's end to the record's arrival."""
    delay = elapsed(F.col("window_end"), F.col("arrived_at"), MILLISECOND).alias(
        "delay_ms"
    )
    return decode(count_records, POPULAR_SCHEMA).select(
        "msg_offset", *POPULAR_SCHEMA, delay
    )


def profile_time_formats(records: DataFrame) -> DataFrame:
    """Count ISO, SQL, absent and invalid pickup timestamps per feed and arrival date."""

    def classify_format(token: str) -> str:
        return f"""CASE
            WHEN {token} IS NULL THEN 'absent'
            WHEN {json_values.iso_time(token)} IS NOT NULL THEN 'iso'
            WHEN {json_values.sql_time(token)} IS NOT NULL THEN 'sql'
            ELSE 'invalid' END"""

    counts = [
        F.count_if(F.col("pickup_datetime") == category).alias(f"{category}_count")
        for category in ("iso", "sql", "absent", "invalid")
    ]
    classified = decode(records, {"pickup_datetime": classify_format})
    return classified.groupBy("feed", _arrival_date()).agg(
        F.count("*").alias("messages"), *counts
    )


def compute_lag_percentiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of pickup-to-arrival lag (ms) per feed and arrival date."""
    lag = elapsed(F.col("pickup_datetime"), F.col("arrived_at"), MILLISECOND).alias(
        "lag"
    )
    lag_counts = (
        decode(records, {"pickup_datetime": json_values.iso_time})
        .filter(F.col("pickup_datetime").isNotNull())
        .groupBy("feed", _arrival_date(), lag)
        .count()
    )
    positions = {
        "min_ms": F.lit(1),
        **{
            f"p{percentile}_ms": percentile_position(percentile)
            for percentile in percentiles
        },
        "max_ms": F.col(GROUP_SIZE),
    }
    block = F.shiftright("lag", _LAG_BLOCK_BITS)
    lag_stats = get_values_at_positions(
        lag_counts, ["feed", "arrival_date"], "lag", block, positions
    )
    return lag_stats.withColumnRenamed(GROUP_SIZE, "trip_count")


def detect_outages(
    records: DataFrame,
    gap_threshold: timedelta = timedelta(minutes=20),
    burst_duration: timedelta = timedelta(minutes=3),
) -> DataFrame:
    """Find each feed's arrival gaps longer than ``gap_threshold``.

    Also counts the records that arrive within ``burst_duration`` after each gap. An outage cannot
    fit inside a time slot of length ``gap_threshold``, so only each slot's first and last arrival
    need sorting: 72 rows per feed and day by default, regardless of volume.
    """
    arrived_at = F.col("arrived_at")
    gap_end = F.col("resumed_at")
    gap_start = F.col("silent_from")
    feed_window = Window.partitionBy("feed").orderBy(gap_end)
    burst_end = gap_end + F.lit(burst_duration)
    burst_slots = F.sequence(
        slot_index(gap_end, burst_duration), slot_index(burst_end, burst_duration)
    )
    gaps = stored(
        records.groupBy("feed", slot_index(arrived_at, gap_threshold))
        .agg(F.min(arrived_at).alias("resumed_at"), F.max(arrived_at).alias("last"))
        .select("feed", F.lag("last").over(feed_window).alias("silent_from"), gap_end)
        .filter(gap_end - gap_start > F.lit(gap_threshold))
        .withColumn("slot", F.explode(burst_slots))
    )
    return (
        records.withColumn("slot", slot_index(arrived_at, burst_duration))
        .join(gaps, ["feed", "slot"])
        .filter((arrived_at >= gap_end) & (arrived_at < burst_end))
        .groupBy(
            "feed",
            gap_start,
            gap_end,
            elapsed(gap_start, gap_end, SECOND).alias("silent_seconds"),
        )
        .agg(F.count("*").alias("burst_count"))
    )


def count_out_of_order_records(
    records: DataFrame, lateness_thresholds: Sequence[timedelta]
) -> DataFrame:
    """Count late records per feed and lateness threshold.

    A record is late if its timestamp is more than the threshold behind that of a record with a
    lower offset. A watermark with that delay could drop these records.
    """
    arrived_at = F.col("arrived_at")
    deduplicated = records.select(
        "feed", "msg_offset", arrived_at, arrived_at.alias("before")
    ).distinct()
    with_running_max = aggregate_preceding(
        deduplicated, ["feed"], "msg_offset", {"before": F.max}
    )
    late_counts = [
        F.struct(
            F.lit(threshold // SECOND).alias("lateness_seconds"),
            F.count_if(F.col("before") - arrived_at > F.lit(threshold)).alias(
                "late_count"
            ),
        )
        for threshold in lateness_thresholds
    ]
    return (
        with_running_max.groupBy("feed")
        .agg(F.count("*").alias("record_count"), F.array(*late_counts).alias("choices"))
        .select("feed", F.inline("choices"), "record_count")
        .withColumn("late_share", F.col("late_count") / F.col("record_count"))
    )


def match_delivery_receipts(
    file_trips: DataFrame, records: DataFrame, retention_start: datetime
) -> DataFrame:
    """Return each typed file trip's delivery ``status`` and its message's offset and arrival time.

    - ``delivered``: the topic has a matching message. Each message matches at most one trip.
    - ``damaged``: a message matches except for one unparseable field. Its pickup is counted.
    - ``expired``: the trip ended before the start of the topics' retention period.
    - ``pending``: nothing has arrived on its topic since the trip ended, so it is not due yet.
    - ``lost``: all other trips. A message with multiple unparseable fields matches no trip.
    """
    # Redelivered records share a message id. In a topic without offsets, every record gets its own.
    message_id = F.coalesce("msg_offset", F.monotonically_increasing_id()).alias(
        "place"
    )
    messages = stored(
        parse_records(records, IDENTITY_SCHEMA).select(
            *_MATCH_KEYS, *_RECEIPT_COLUMNS, message_id
        )
    )
    scratch_table = ScratchTable()
    valid_messages = messages.dropna(subset=_MATCH_KEYS)
    paired = stored(
        _pair_in_order(
            scratch_table.store(file_trips.select(_TRIP_KEYS)),
            valid_messages,
            _MATCH_KEYS,
        )
    )
    scratch_table.clear()
    has_message = F.col("arrived_at").isNotNull()
    matched_dfs = [paired.filter(has_message).withColumn("status", F.lit("delivered"))]

    # Damaged messages are rare, so use a Bloom filter to reshuffle only trips that may match one.
    damaged_messages = messages.filter(
        sum(F.isnull(field).cast("int") for field in IDENTITY_SCHEMA) == 1
    )
    partial_key_sets = [
        [key for key in _MATCH_KEYS if key != excluded] for excluded in IDENTITY_SCHEMA
    ]
    bloom_filter = stored(build_bloom_filter(damaged_messages, _MATCH_KEYS))
    undelivered = with_may_match(
        paired.filter(~has_message), bloom_filter, *partial_key_sets
    )
    unmatched = stored(undelivered.filter("may_match").select(_TRIP_KEYS))
    for keys in partial_key_sets:
        paired = stored(
            _pair_in_order(unmatched, damaged_messages.dropna(subset=keys), keys)
        )
        matched_dfs.append(
            paired.filter(has_message).withColumn("status", F.lit("damaged"))
        )
        unmatched = paired.filter(~has_message)
    unmatched = union_all([unmatched, undelivered.filter("NOT may_match")]).select(
        _TRIP_KEYS
    )

    dropoff_time = F.col("dropoff_datetime")
    status = F.when(dropoff_time < time_literal(retention_start), "expired")
    for feed, latest_arrival in (
        messages.groupBy("feed").agg(F.max("arrived_at").cast("string")).collect()
    ):
        is_due = dropoff_time <= F.lit(latest_arrival).cast("timestamp_ntz")
        status = status.when((F.col("feed") == feed) & is_due, "lost")
    unmatched_with_status = unmatched.withColumn("status", status.otherwise("pending"))
    return union_all([*matched_dfs, unmatched_with_status]).select(
        "feed", "row_no", "status", "msg_offset", "arrived_at"
    )


def reconcile_trip_counts(file_trips: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile typed file trips against topic trips per feed and pickup date.

    Counts the trips per match key on each side and compares the counts. A union does this in one
    shuffle, whereas a join would fan out on duplicate keys.
    """
    topic_trips = (
        decode(records, IDENTITY_SCHEMA)
        .select(*_MATCH_KEYS, "msg_offset")
        .dropna()
        .distinct()
    )
    tagged_dfs = [
        file_trips.select(*_MATCH_KEYS, F.lit(True).alias("in_file")),
        topic_trips.select(*_MATCH_KEYS, F.lit(False).alias("in_file")),
    ]
    file_count = F.col("files")
    topic_count = F.col("topic")
    matched_count = F.least(file_count, topic_count)
    return (
        union_all(tagged_dfs)
        .groupBy(*_MATCH_KEYS)
        .agg(
            F.count_if("in_file").alias("files"),
            F.count_if(~F.col("in_file")).alias("topic"),
        )
        .groupBy("feed", F.col("pickup_datetime").cast("date").alias("pickup_date"))
        .agg(
            F.sum(file_count).alias("file_count"),
            F.sum(topic_count).alias("topic_count"),
            F.sum(matched_count).alias("matched_count"),
            F.sum(file_count - matched_count).alias("missing_count"),
            F.sum(topic_count - matched_count).alias("surplus_count"),
        )
    )


def _pair_in_order(trips: DataFrame, messages: DataFrame, keys: list[str]) -> DataFrame:
    """Add the offset and arrival time of each key's k-th message to its k-th trip.

    Unmatched trips are kept with nulls.
    """
    tagged_dfs = [
        trips.selectExpr(*_TRIP_KEYS, "true AS is_trip"),
        messages.selectExpr(*keys, *_RECEIPT_COLUMNS, "place", "false AS is_trip"),
    ]
    combined = union_all(tagged_dfs)
    if (is_skewed := detect_skewed_groups(combined, keys)) is None:
        return _pair_small_groups(combined, keys)
    small_groups = combined.filter(~is_skewed)
    skewed_groups = combined.filter(is_skewed)
    return union_all(
        [
            _pair_small_groups(small_groups, keys),
            _pair_skewed_groups(skewed_groups, keys),
        ]
    )


def _pair_small_groups(combined: DataFrame, keys: list[str]) -> DataFrame:
    """Pair trips with messages in a single shuffle by key. Duplicate messages share a rank."""
    # Sorting is fastest when the leading column has high cardinality, such as a timestamp.
    keys = keys[::-1]
    rank_window = Window.partitionBy(*keys, "is_trip").orderBy(
        "row_no", "place", *_RECEIPT_COLUMNS
    )
    rank = F.when(F.col("is_trip"), F.row_number().over(rank_window)).otherwise(
        F.dense_rank().over(rank_window)
    )
    pair_window = Window.partitionBy(*keys, "copy").orderBy("is_trip")
    return (
        combined.repartition(*keys)
        .withColumn("copy", rank)
        .withColumns({name: F.lag(name).over(pair_window) for name in _RECEIPT_COLUMNS})
        .filter("is_trip")
        .select(*_TRIP_KEYS, *_RECEIPT_COLUMNS)
    )


def _pair_skewed_groups(combined: DataFrame, keys: list[str]) -> DataFrame:
    """Number each key's rows in blocks, then pair by row number to spread hot keys across tasks."""
    trips = combined.filter("is_trip").withColumn("place", F.col("row_no"))
    unit_counts = union_all(
        [trips, combined.filter("NOT is_trip").distinct()]
    ).withColumn("copy", F.lit(1))
    numbered = aggregate_preceding(
        unit_counts, [*keys, "is_trip"], "place", {"copy": F.sum}
    )
    aggregations = {
        name: F.max for name in (*_TRIP_KEYS, *_RECEIPT_COLUMNS) if name not in keys
    }
    return (
        merged(numbered, [*keys, "copy"], aggregations)
        .dropna(subset=["row_no"])
        .drop("copy")
    )


def _arrival_date() -> Column:
    return F.col("arrived_at").cast("date").alias("arrival_date")
