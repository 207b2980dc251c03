"""Forecast a week of hourly pickups for every location.

Most locations have too few trips for a reliable hourly history. Each forecast therefore starts as the
location's level times the citywide weekly seasonality. It is then adjusted towards the location's own
seasonality at increasingly fine granularity, with less shrinkage where there is more data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbpulse.functions.times import (
    HOURS_PER_DAY,
    HOUR,
    HOURS_PER_WEEK,
    is_weekend,
    slot_index,
    slot_start,
)
from curbpulse.operators.combine import union_all
from curbpulse.operators.windows import LOCATION
from curbpulse.storage import stored

# (grouping keys, prior weight) per step. The prior weight is the trip count that gives 50% shrinkage.
_CITY_REFINEMENTS = (
    ((), 0.0),
    (("is_weekend", "hour_of_day"), 2.0),
    (("day",), 20.0),
    (("hour_start",), 30.0),
)
_LOCATION_REFINEMENTS = (
    ((), 0.0),
    (("part_of_day",), 10.0),
    (("hour_of_day",), 20.0),
    (("is_weekend", "hour_of_day"), 60.0),
    (("hour_start",), 300.0),
)
_COVERAGE_THRESHOLD = 0.1


def forecast_week(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``forecast`` and ``actual_count`` for the 168 hours starting at ``cutoff``.

    Trains on all trips before the cutoff and covers only locations with at least one such trip.
    """
    hour = F.col("hour")
    count = F.col("count")
    hour_start = F.col("hour_start")
    indexed_trips = trips.withColumn(
        "hour", slot_index(F.col("pickup_datetime"), HOUR, cutoff)
    )
    counts = stored(
        indexed_trips.filter(hour < HOURS_PER_WEEK).groupBy(LOCATION, hour).count()
    )
    known_locations = counts.filter(hour < 0).select(LOCATION).distinct()
    hour_grid = known_locations.withColumn(
        "hour", F.explode(F.sequence(F.lit(-HOURS_PER_WEEK), F.lit(-1)))
    )
    week_counts = stored(
        union_all([hour_grid, counts.join(known_locations, LOCATION)])
        .groupBy(LOCATION, _to_forecast_hour(cutoff))
        .agg(
            F.zeroifnull(F.sum(F.when(hour < 0, count))).alias("seen"),
            F.zeroifnull(F.sum(F.when(hour >= 0, count))).alias("actual_count"),
        )
    )
    calendar_features = {
        "day": hour_start.cast("date"),
        "is_weekend": is_weekend(hour_start),
        "hour_of_day": F.hour(hour_start),
        "part_of_day": F.floor(F.hour(hour_start) / 3),
    }

    # Window partitions stay small: there are only 168 rows for the city and for each location.
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("seen", "exposure")]
    city = (
        union_all([week_counts, _compute_exposure(counts.filter(hour < 0), cutoff)])
        .groupBy(hour_start)
        .agg(*sums)
    )
    city = city.withColumns({**calendar_features, "forecast": F.lit(1.0)})
    for keys, prior in _CITY_REFINEMENTS:
        city = _apply_group_scaling(city, keys, prior)

    fitted = week_counts.join(city.drop("seen"), "hour_start")
    for keys, prior in _LOCATION_REFINEMENTS:
        fitted = _apply_group_scaling(fitted, (LOCATION, *keys), prior)
    return fitted.select(LOCATION, hour_start, "actual_count", "forecast")


def _compute_exposure(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute each historical hour's data coverage (``exposure``), keyed by matching forecast hour.

    A day with at least ``_COVERAGE_THRESHOLD`` of the typical volume counts as fully covered. Sparser
    days, such as those with only misdated trips, are weighted by their fraction of that volume.
    """
    count = F.col("count")
    day = slot_start(F.col("hour"), HOUR, cutoff).cast("date").alias("day")
    daily_counts = history.groupBy(day).agg(F.sum(count).cast("double").alias("count"))
    # Use the trip-weighted mean of daily counts, which is robust to sparse days.
    typical_count = (
        daily_counts.agg(F.sum(count * count) / F.sum(count)).first()[0] or 1.0
    )
    first_hour = slot_index(F.col("day").cast("timestamp_ntz"), HOUR, cutoff)
    exposure = F.when(count >= _COVERAGE_THRESHOLD * typical_count, 1.0).otherwise(
        count / typical_count
    )
    return (
        daily_counts.withColumn(
            "hour", F.explode(F.sequence(first_hour, first_hour + HOURS_PER_DAY - 1))
        )
        .filter("hour < 0")
        .select(_to_forecast_hour(cutoff), exposure.alias("exposure"))
    )


def _to_forecast_hour(cutoff: datetime) -> Column:
    return slot_start(F.pmod("hour", HOURS_PER_WEEK), HOUR, cutoff).alias("hour_start")


def _apply_group_scaling(
    df: DataFrame, keys: tuple[str, ...], prior: float
) -> DataFrame:
    """Scale each group's forecast by its ratio of observed to expected trips, shrunk towards 1."""
    window = Window.partitionBy(*keys)
    forecast = F.col("forecast")
    expected = F.sum(forecast * F.col("exposure")).over(window)
    ratio = F.try_divide(F.sum("seen").over(window) + prior, expected + prior)
    return df.withColumn("forecast", forecast * F.zeroifnull(ratio))
