"""Dispatch reports over typed trips: travel times, waits for the next pickup and shareable rides.

No report sorts a whole location or route in one task, since a hot key may hold a third of all trips.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.functions.times import HOURS_PER_DAY, HOUR, SECOND, slot_index
from curbpulse.graphs.shortest_paths import shortest_paths
from curbpulse.operators.ordered import (
    GROUP_SIZE,
    aggregate_preceding,
    percentile_position,
    get_values_at_positions,
)
from curbpulse.operators.trips import duration_seconds
from curbpulse.operators.windows import LOCATION
from curbpulse.reports.flows import DESTINATION
from curbpulse.storage import stored

# Per-second rows are sorted in blocks of about nine hours.
_SECONDS_BLOCK_BITS = (15,)
_ROUTE_KEYS = [LOCATION, DESTINATION, "feed"]
_RIDE_COLUMNS = [*_ROUTE_KEYS, "second", "row_no"]
# Sorted rides are paired in blocks of at most 2 ** 16 rows.
_RIDE_BLOCK_BITS = 16


def compute_travel_times(trips: DataFrame, min_trips: int) -> DataFrame:
    """Compute all-pairs shortest paths between locations, weighting edges by median trip time."""
    inter_location_trips = trips.withColumn("seconds", duration_seconds()).filter(
        F.col(LOCATION) != F.col(DESTINATION)
    )
    duration_counts = (
        inter_location_trips.filter("seconds > 0")
        .groupBy(LOCATION, DESTINATION, "seconds")
        .count()
    )
    medians = _percentiles(duration_counts, [LOCATION, DESTINATION], cost=50)
    edges = medians.filter(F.col(GROUP_SIZE) >= min_trips).select(
        LOCATION, DESTINATION, "cost"
    )
    edges = stored(edges.toDF("source", "target", "cost"))
    return (
        shortest_paths(edges)
        .join(edges.withColumnRenamed("cost", "direct"), ["source", "target"], "left")
        .toDF(
            "from_location_id",
            "to_location_id",
            "fastest_seconds",
            "leg_count",
            "direct_seconds",
        )
    )


def compute_pickup_waits(trips: DataFrame) -> DataFrame:
    """Summarize the wait from a drop-off to the next pickup at the same location.

    Results are grouped by feed, location and hour of day.
    """
    pickup, dropoff = (
        slot_index(F.col(f"{event_type}_datetime"), SECOND)
        for event_type in ("pickup", "dropoff")
    )
    dropoff_location = F.when(dropoff > pickup, F.col(DESTINATION))
    events = F.stack(
        F.lit(2), LOCATION, pickup, F.lit(True), dropoff_location, dropoff, F.lit(False)
    )
    location_keys = ["feed", "location_id"]
    second = F.col("second")
    events_per_second = stored(
        trips.select("feed", events.alias("location_id", "second", "is_pickup"))
        .filter("location_id IS NOT NULL")
        .groupBy(*location_keys, second)
        .agg(
            F.expr("max(IF(is_pickup, second, NULL)) AS own"),
            F.expr("count_if(NOT is_pickup) AS n"),
        )
    )
    reversed_events = events_per_second.withColumns(
        {"order": -second, "later": F.col("own")}
    )
    hour = (
        F.pmod(F.floor(second / (HOUR // SECOND)), HOURS_PER_DAY)
        .cast("int")
        .alias("hour_of_day")
    )
    wait_counts = stored(
        aggregate_preceding(
            reversed_events,
            location_keys,
            "order",
            {"later": F.min},
            _SECONDS_BLOCK_BITS,
        )
        .filter("n > 0")
        .groupBy(
            *location_keys, hour, (F.coalesce("own", "later") - second).alias("seconds")
        )
        .agg(F.sum("n").alias("count"))
    )
    keys = [*location_keys, "hour_of_day"]
    served_counts = wait_counts.filter("seconds IS NOT NULL")
    totals = wait_counts.groupBy(*keys).agg(
        F.sum("count").alias("dropoff_count"),
        F.expr("sum(IF(seconds IS NULL, count, 0)) AS unserved_count"),
    )
    wait_percentiles = _percentiles(
        served_counts, keys, median_wait_seconds=50, p90_wait_seconds=90
    )
    return totals.join(wait_percentiles.drop(GROUP_SIZE), keys, "left")


def find_shareable_pairs(trips: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pair as many same-route trips as possible whose pickups are at most ``max_gap`` apart.

    Longer gaps split a route's trips into sessions. Greedy pairing then matches positions 0 and 1
    of a session, 2 and 3, and so on. The sorted trips are partitioned into blocks regardless of
    route, and each block receives the start offset of any session that continues into it.
    """
    pickup = slot_index(F.col("pickup_datetime"), SECOND).alias("second")
    rides = stored(
        trips.filter(F.col(DESTINATION).isNotNull()).select(
            *_ROUTE_KEYS, pickup, "row_no"
        )
    )
    sessionized = stored(_sessionize_within_blocks(rides, max_gap))
    return (
        sessionized.join(
            stored(_link_sessions_across_blocks(sessionized, max_gap)), "block", "left"
        )
        .filter("(place - coalesce(start, first_start)) % 2 = 1")
        .selectExpr(
            "feed",
            "IF(place = 0, entering.row_no, previous_row_no) AS first_row_no",
            "row_no AS second_row_no",
            LOCATION,
            DESTINATION,
            "IF(place = 0, second - entering.second, wait_seconds) AS wait_seconds",
        )
    )


def _sessionize_within_blocks(rides: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize rides per ``block``, keeping boundary rows and rows that may complete a pair.

    ``place`` is a ride's position in its block, and ``start`` is the position of its session's
    first ride. ``start`` is null in a block's first session, which may begin in an earlier block.
    """
    block_window = Window.partitionBy("block").orderBy("place")
    row_id = F.col("number")
    ride = F.struct(*_RIDE_COLUMNS)
    previous_ride = F.col("previous")
    is_session_start = previous_ride.isNotNull() & ~_is_same_session(
        ride, previous_ride, max_gap
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        rides.repartitionByRange(*_RIDE_COLUMNS)
        .sortWithinPartitions(*_RIDE_COLUMNS)
        # The ids increase in sort order, and each partition starts a new block.
        .withColumn("number", F.monotonically_increasing_id())
        .withColumn("block", F.shiftright(row_id, _RIDE_BLOCK_BITS))
        .withColumn("place", row_id % 2**_RIDE_BLOCK_BITS)
        .withColumns(
            {
                "previous": F.lag(ride).over(block_window),
                "next": F.lead("place").over(block_window),
            }
        )
        .select(
            *_RIDE_COLUMNS,
            "block",
            "place",
            F.max(F.when(is_session_start, F.col("place")))
            .over(running_window)
            .alias("start"),
            F.isnull("next").alias("is_last"),
            previous_ride["row_no"].alias("previous_row_no"),
            (F.col("second") - previous_ride["second"]).alias("wait_seconds"),
        )
        .filter("start IS NULL OR (place - start) % 2 = 1 OR is_last")
    )


def _link_sessions_across_blocks(
    sessionized: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return each block's preceding ride (``entering``) and first session start (``first_start``).

    ``first_start`` is an offset from the block's first ride, so it is zero or negative.
    """
    global_window = Window.orderBy("block")
    preceding_window = global_window.rowsBetween(Window.unboundedPreceding, -1)
    ride = F.struct(*_RIDE_COLUMNS)
    block_offset = F.col("before")
    continues_session = F.col("entering").isNotNull() & _is_same_session(
        F.col("first"), F.col("entering"), max_gap
    )
    last_start = block_offset + F.coalesce("start", F.when(~continues_session, 0))
    first_start = F.when(
        continues_session, F.max(last_start).over(preceding_window) - block_offset
    ).otherwise(0)
    return (
        sessionized.filter("place = 0 OR is_last")
        .groupBy("block")
        .agg(
            F.min(ride).alias("first"),
            F.max(ride).alias("last"),
            F.max("start").alias("start"),
            (F.max("place") + 1).alias("size"),
        )
        .withColumn("entering", F.lag("last").over(global_window))
        .withColumn("before", F.zeroifnull(F.sum("size").over(preceding_window)))
        .select("block", "entering", first_start.alias("first_start"))
    )


def _is_same_session(ride: Column, previous_ride: Column, max_gap: timedelta) -> Column:
    """Check whether two consecutive rides share a route and start at most ``max_gap`` apart."""
    route, previous_route = (
        F.struct(*(row[key].alias(key) for key in _ROUTE_KEYS))
        for row in (ride, previous_ride)
    )
    return (route == previous_route) & (
        ride["second"] - previous_ride["second"] <= max_gap // SECOND
    )


def _percentiles(counts: DataFrame, keys: list[str], **percentiles: int) -> DataFrame:
    positions = {
        name: percentile_position(percentile)
        for name, percentile in percentiles.items()
    }
    return get_values_at_positions(
        counts,
        keys,
        "seconds",
        F.shiftright("seconds", *_SECONDS_BLOCK_BITS),
        positions,
    )
