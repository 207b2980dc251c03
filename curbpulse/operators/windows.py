"""Time window aggregations for both batch and streaming DataFrames.

The operators expect *timed* rows, which have a ``clock`` timestamp set by ``with_window_time`` in
batch or by the job's clock in streaming. Windows are start-inclusive and end-exclusive, and align
to midnight if their duration evenly divides a day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.times import (
    MICROSECOND,
    from_instant,
    format_interval,
    to_instant,
)

TIME_COLUMN = "clock"
LOCATION = "pickup_location_id"


def with_window_time(df: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Derive the ``clock`` column used for windowing from a timezone-naive timestamp column."""
    return df.withColumn(TIME_COLUMN, to_instant(F.col(time_col)))


def aggregate_tumbling_windows(
    df: DataFrame, window_duration: timedelta, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Compute ``record_count`` and ``measures`` for each non-empty tumbling ``window`` and key."""
    window = F.window(TIME_COLUMN, format_interval(window_duration))
    return df.groupBy(window, *keys).agg(F.count("*").alias("record_count"), *measures)


def tumbling_window_end(window_duration: timedelta) -> Column:
    """Return the end of a timed row's tumbling window, in microseconds since the Unix epoch."""
    time_micros = F.unix_micros(TIME_COLUMN)
    duration_micros = window_duration // MICROSECOND
    return time_micros - F.pmod(time_micros, F.lit(duration_micros)) + duration_micros


def window_bounds() -> list[Column]:
    """Extract timezone-naive ``window_start`` and ``window_end`` from the ``window`` column."""
    return [
        from_instant(F.col("window")[bound]).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]


def count_pickups(trips: DataFrame, window_duration: timedelta) -> DataFrame:
    """Count timed trips per window and location: the first stage of the popularity cascade."""
    counts = aggregate_tumbling_windows(trips, window_duration, [LOCATION])
    return counts.select(
        *window_bounds(), LOCATION, F.col("record_count").alias("pickup_count")
    )


def sum_counts(counts: DataFrame, window_duration: timedelta) -> DataFrame:
    """Sum timed counts per window and location: the second stage of the popularity cascade."""
    sums = aggregate_tumbling_windows(
        counts, window_duration, [LOCATION], F.sum("pickup_count").alias("pickup_count")
    )
    return sums.select(LOCATION, "pickup_count", *window_bounds())


def sum_location_totals(counts: DataFrame) -> DataFrame:
    """Sum counts per location over all time: the final stage of the popularity cascade."""
    return counts.groupBy(LOCATION).agg(
        F.sum("pickup_count").alias("total_pickup_count")
    )


def compare_window_assignments(
    counts: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Compare counts rolled up by window end, as in the cascade, with a rollup by window start."""
    count = F.col("pickup_count")
    bound = F.col("edge")
    bound_columns = ["window_start", "window_end"]
    unpivoted_df = counts.unpivot(
        [LOCATION, "pickup_count"], bound_columns, "edge", "time"
    )
    sums = aggregate_tumbling_windows(
        with_window_time(unpivoted_df, "time"),
        window_duration,
        [LOCATION],
        F.sum(F.when(bound == "window_end", count).otherwise(0)).alias(
            "emission_count"
        ),
        F.sum(F.when(bound == "window_start", count).otherwise(0)).alias(
            "calendar_count"
        ),
    )
    difference = (F.col("emission_count") - F.col("calendar_count")).alias("difference")
    return sums.select(
        window_bounds()[0], LOCATION, "emission_count", "calendar_count", difference
    )


def count_sliding_pickups(
    trips: DataFrame, slide_duration: timedelta, num_slides: int
) -> DataFrame:
    """Count timed trips per location in sliding windows spanning ``num_slides`` slide intervals.

    Trips are pre-aggregated per slide interval, so only counts are replicated to overlapping windows.
    """
    return (
        aggregate_tumbling_windows(trips, slide_duration, [LOCATION])
        .groupBy(_sliding_window(slide_duration, num_slides), LOCATION)
        .agg(F.sum("record_count").alias("pickup_count"))
        .select(*window_bounds(), LOCATION, "pickup_count")
    )


def count_with_history(
    trips: DataFrame, window_duration: timedelta, lookback: int
) -> DataFrame:
    """Compute ``count_pickups`` plus ``previous_count``, the total of the prior ``lookback`` windows.

    A window and its lookback form one sliding window, which closes with its last tumbling window.
    Unlike ``lag``, this works on streams, and its state expires automatically.
    """
    tumbling_df = aggregate_tumbling_windows(
        trips, window_duration, [LOCATION]
    ).withColumn("part_end", F.unix_micros("window.end"))
    sliding_df = tumbling_df.select(
        _sliding_window(window_duration, lookback + 1),
        LOCATION,
        "record_count",
        "part_end",
    )
    is_current_window = F.col("part_end") == F.unix_micros("window.end")
    count = F.col("record_count")
    return (
        sliding_df.groupBy("window", LOCATION)
        .agg(
            F.sum(F.when(is_current_window, count).otherwise(0)).alias("pickup_count"),
            F.sum(F.when(is_current_window, 0).otherwise(count)).alias(
                "previous_count"
            ),
        )
        .filter(F.col("pickup_count") > 0)
        .select(*window_bounds(), LOCATION, "pickup_count", "previous_count")
        .withColumn("window_start", F.col("window_end") - F.lit(window_duration))
    )


def _sliding_window(slide_duration: timedelta, num_slides: int) -> Column:
    return F.window(
        "window",
        format_interval(slide_duration * num_slides),
        format_interval(slide_duration),
    )
