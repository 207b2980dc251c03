"""Pickup demand reports by location and time.

Each report takes typed trips and pre-aggregates them with map-side combining, so location skew
adds no cost after the first shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.feeds import FEEDS
from curbpulse.functions.times import (
    HOURS_PER_DAY,
    HOUR,
    SECOND,
    HOURS_PER_WEEK,
    is_weekend,
    slot_index,
    slot_start,
    start_of_hour,
)
from curbpulse.operators.ranking import with_share_and_rank
from curbpulse.operators.windows import LOCATION
from curbpulse.storage import stored

_SPANS_PER_BLOCK = 24


def rank_locations_by_popularity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickups per feed, overall share and rank for every location with trips or a zone."""
    feed_counts = {
        f"{feed.name}_count": F.count_if(F.col("feed") == feed.name) for feed in FEEDS
    }
    aggregations = {**feed_counts, "pickup_count": F.count("*")}
    counts = trips.groupBy(F.col(LOCATION).cast("bigint").alias(LOCATION)).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    zone_lookup = zones.select(
        F.col("location_id").alias(LOCATION), "zone_name", "district"
    )
    locations = zone_lookup.join(counts, LOCATION, "full").fillna(0, list(aggregations))
    return with_share_and_rank(stored(locations))


def compute_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up pickups by ``level`` (location, district, city), per date and overall (null date)."""
    area_groupings = [["district", LOCATION], ["district"], []]
    grouping_sets = [
        area + period for area in area_groupings for period in (["pickup_date"], [])
    ]
    level = (
        F.when(F.grouping(LOCATION) == 0, "location")
        .when(F.grouping("district") == 0, "district")
        .otherwise("city")
    )
    return (
        trips.groupBy(LOCATION, "pickup_date")
        .count()
        .join(zones, F.col(LOCATION) == F.col("location_id"), "left")
        .groupingSets(grouping_sets, "district", LOCATION, "pickup_date")
        .agg(level.alias("level"), F.sum("count").alias("pickup_count"))
        .select("level", "district", LOCATION, "pickup_date", "pickup_count")
    )


def compute_weekly_profile(trips: DataFrame) -> DataFrame:
    """Compute each location's pickup ``share`` by weekday and hour, and ``lift`` over the city."""
    time_keys = ["weekday", "hour_of_day"]
    counts = trips.groupBy(
        LOCATION,
        (F.weekday("pickup_date") + 1).alias("weekday"),
        F.hour("pickup_datetime").alias("hour_of_day"),
    ).agg(F.count("*").alias("pickup_count"))
    count = F.col("pickup_count")
    # The unpartitioned window is safe: it holds at most 168 rows, one per hour of the week.
    city_shares = (
        counts.groupBy(*time_keys)
        .agg(F.sum(count).alias("pickup_count"))
        .select(
            *time_keys,
            (count / F.sum(count).over(Window.partitionBy())).alias("city_share"),
        )
    )
    return (
        counts.withColumn(
            "share", count / F.sum(count).over(Window.partitionBy(LOCATION))
        )
        .join(city_shares, time_keys)
        .select(
            *counts.columns,
            "share",
            (F.col("share") / F.col("city_share")).alias("lift"),
        )
    )


def count_hourly_pickups(
    trips: DataFrame, origin: datetime, first_hour: int, last_hour: int
) -> DataFrame:
    """Count pickups per location and ``hour``, filling missing hours with zero.

    Hours are offsets from ``origin`` and run from ``first_hour`` to ``last_hour`` inclusive. A
    location with trips only outside the range gets all zeros.
    """
    hour = F.col("hour")
    # Clamp out-of-range hours to one slot on each side, which bounds the rows per location.
    slot = slot_index(F.col("pickup_datetime"), HOUR, origin)
    slot = F.greatest(F.least(slot, F.lit(last_hour + 1)), F.lit(first_hour - 1)).alias(
        "slot"
    )
    location_window = Window.partitionBy(LOCATION).orderBy("slot")
    covered_hours = F.sequence(
        F.when(F.row_number().over(location_window) == 1, first_hour - 1).otherwise(
            F.col("slot")
        ),
        F.lead("slot", 1, last_hour + 2).over(location_window) - 1,
    )
    count = F.when(hour == F.col("slot"), F.col("count")).otherwise(0)
    return (
        trips.groupBy(LOCATION, slot)
        .count()
        .withColumn("covered", covered_hours)
        .withColumn("hour", F.explode("covered"))
        .filter(hour.between(first_hour, last_hour))
        .select(LOCATION, "hour", count.alias("pickup_count"))
    )


def build_hourly_series(trips: DataFrame, start: datetime, num_hours: int) -> DataFrame:
    """Return gap-filled hourly pickups per location, with rolling 24-hour and week-ago counts."""
    location_window = Window.partitionBy(LOCATION).orderBy("hour")
    trailing_day_window = location_window.rowsBetween(1 - HOURS_PER_DAY, 0)
    return (
        count_hourly_pickups(trips, start, -HOURS_PER_WEEK, num_hours - 1)
        .select(
            LOCATION,
            "hour",
            slot_start(F.col("hour"), HOUR, start).alias("hour_start"),
            "pickup_count",
            F.sum("pickup_count").over(trailing_day_window).alias("trailing_day_count"),
            F.lag("pickup_count", HOURS_PER_WEEK)
            .over(location_window)
            .alias("week_before_count"),
        )
        .filter(F.col("hour") >= 0)
        .drop("hour")
    )


def compute_weekly_rank_changes(trips: DataFrame) -> DataFrame:
    """Rank locations per calendar week and compute the positions gained since the previous week."""
    week_start = F.date_sub("pickup_date", F.weekday("pickup_date")).alias("week_start")
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("pickup_count"))
    location_window = Window.partitionBy(LOCATION).orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(location_window)) == 7
    )
    return (
        trips.groupBy(week_start, LOCATION)
        .agg(F.count("*").alias("pickup_count"))
        .withColumn("week_rank", F.rank().over(rank_window))
        .withColumns(
            {
                "previous_count": F.when(
                    is_consecutive, F.lag("pickup_count").over(location_window)
                ).otherwise(0),
                "rank_change": F.when(
                    is_consecutive,
                    F.lag("week_rank").over(location_window) - F.col("week_rank"),
                ),
            }
        )
    )


def detect_local_spikes(trips: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Find hours when a location's pickups far exceed its baseline, adjusted for citywide demand.

    Hours are segmented by hour of day and by weekend versus weekday. A location is expected to
    have a constant share of citywide pickups within a segment. The ``score`` is the square root of
    the Poisson deviance, which can be read like a z-score.
    """
    hour_start = F.col("hour_start")
    count = F.col("pickup_count")
    expected = F.col("expected_count")
    segment_keys = [is_weekend(hour_start), F.hour(hour_start)]
    pickup_hour = start_of_hour(F.col("pickup_datetime")).alias("hour_start")
    counts = stored(
        trips.groupBy(LOCATION, pickup_hour).agg(F.count("*").alias("pickup_count"))
    )
    city_weights = (
        counts.groupBy(hour_start)
        .agg(F.sum(count).alias("pickup_count"))
        .select(
            hour_start,
            (count / F.sum(count).over(Window.partitionBy(*segment_keys))).alias(
                "weight"
            ),
        )
    )
    segment_total = F.sum(count).over(Window.partitionBy(LOCATION, *segment_keys))
    deviance = 2 * (count * F.log(count / expected) - count + expected)
    return (
        counts.join(city_weights, "hour_start")
        .select(
            *counts.columns, (segment_total * F.col("weight")).alias("expected_count")
        )
        .filter((count > expected) & (deviance >= min_score**2))
        .withColumn("score", F.sqrt(deviance))
    )


def find_peak_spans(
    trips: DataFrame, span: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find each location's busiest ``span`` starting at a pickup, breaking ties by earliest start.

    Time is partitioned into blocks that are searched independently. Each block overlaps the next
    by one span, so it fully contains every span that starts in it.
    """
    span_seconds = span // SECOND
    block_seconds = span_seconds * _SPANS_PER_BLOCK
    second, count = F.col("second"), F.col("count")
    primary_block = F.floor(second / block_seconds)
    block_window = Window.partitionBy(LOCATION, "block").orderBy(second)
    # Two cumulative sums take linear time; a sliding frame would be recomputed for every row.
    cumsum_at_end, cumsum_at_start = (
        F.sum(count).over(
            block_window.rangeBetween(Window.unboundedPreceding, upper_bound)
        )
        for upper_bound in (span_seconds - 1, 0)
    )
    peak_second = F.max_by(second, F.struct("in_span", (-second).alias("earliness")))
    return (
        trips.groupBy(
            LOCATION, slot_index(F.col("pickup_datetime"), SECOND).alias("second")
        )
        .count()
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor((second - span_seconds) / block_seconds), primary_block
                )
            ),
        )
        .withColumn("in_span", cumsum_at_end - cumsum_at_start + count)
        .filter(F.col("block") == primary_block)
        .groupBy(LOCATION)
        .agg(
            slot_start(peak_second, SECOND).alias("peak_start"),
            F.max("in_span").alias("peak_count"),
            F.sum(count).alias("pickup_count"),
        )
    )
