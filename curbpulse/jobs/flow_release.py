"""Export origin-destination trip counts, suppressing groups small enough to identify a trip.

Trips are first aggregated at the finest granularity. Groups below the minimum size are rolled up
to the next coarser level, and any that are still too small at the last level are withheld.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.times import start_of_hour
from curbpulse.operators.combine import union_all
from curbpulse.sinks.tables import PartitionedTable
from curbpulse.storage import stored, materialize_with_metrics

RELEASE_SCHEMA = """
    level STRING, period_start TIMESTAMP_NTZ, pickup_district STRING, dropoff_district STRING,
    pickup_location_id INT, dropoff_location_id INT, trip_count BIGINT"""

_TRIP_ENDPOINTS = ("pickup", "dropoff")
_DISTRICT_COLUMNS = [f"{endpoint}_district" for endpoint in _TRIP_ENDPOINTS]
# Maps each level after the finest to the SQL expression for its period start.
_COARSER_LEVELS = {
    "district_hour": "period_start",
    "district_day": "CAST(date(period_start) AS TIMESTAMP_NTZ)",
}


class SmallGroupError(RuntimeError):
    """Raised when a group about to be released has too few trips."""


def release_flows(
    trips: DataFrame, zones: DataFrame, path: str, min_trips: int
) -> DataFrame:
    """Export the groups to a new table, and return them with a row for the ``withheld`` trips."""
    total_trips = F.sum("trip_count").alias("trip_count")
    is_small = F.col("trip_count") < min_trips
    levels = [
        stored(_count_by_location_and_hour(trips, zones)).withColumn(
            "level", F.lit("location_hour")
        )
    ]
    for name, period_sql in _COARSER_LEVELS.items():
        keys = (
            F.lit(name).alias("level"),
            F.expr(period_sql).alias("period_start"),
            *_DISTRICT_COLUMNS,
        )
        levels.append(
            stored(levels[-1].filter(is_small).groupBy(*keys).agg(total_trips))
        )
    withheld = (
        levels[-1]
        .filter(is_small)
        .groupBy(F.lit("withheld").alias("level"))
        .agg(total_trips)
    )
    return union_all(
        [export_groups(union_all(levels).filter(~is_small), path, min_trips), withheld]
    )


def export_groups(groups: DataFrame, path: str, min_trips: int) -> DataFrame:
    """Validate group sizes, write a new table partitioned by level, and return its contents."""
    groups, metrics = materialize_with_metrics(
        groups, n_small=F.count_if(F.col("trip_count") < min_trips)
    )
    if metrics["n_small"]:
        raise SmallGroupError(
            f"{metrics['n_small']} groups have fewer than {min_trips} trips"
        )
    table = PartitionedTable(groups.sparkSession, path, RELEASE_SCHEMA, ["level"])
    if not table.read().isEmpty():
        raise FileExistsError(f"{path} already holds a release")
    table.append(groups)
    return table.read()


def _count_by_location_and_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per hour and location pair, aggregating first to keep the zone joins small."""
    hour = start_of_hour(F.col("pickup_datetime")).alias("period_start")
    groups = trips.groupBy(
        hour, *(f"{endpoint}_location_id" for endpoint in _TRIP_ENDPOINTS)
    )
    counts = groups.agg(F.count("*").alias("trip_count"))
    for endpoint, district_column in zip(_TRIP_ENDPOINTS, _DISTRICT_COLUMNS):
        district_lookup = zones.select(
            "location_id", F.col("district").alias(district_column)
        )
        join_condition = F.col(f"{endpoint}_location_id") == F.col("location_id")
        counts = counts.join(district_lookup, join_condition, "left").drop(
            "location_id"
        )
    return counts
