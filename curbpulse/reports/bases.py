"""Reports on for-hire dispatch bases. Unlike locations, bases grow in cardinality with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.functions import csv_values
from curbpulse.graphs.components import connected_components
from curbpulse.operators.combine import join_skewed, union_all
from curbpulse.operators.trips import IS_MISSING_LOCATION
from curbpulse.operators.windows import LOCATION
from curbpulse.storage import stored

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error below 1%.
_SKETCH_BITS = 14


def compute_market_share(trips: DataFrame) -> DataFrame:
    """Return each location's top base, its share and the HHI (sum of squared base shares)."""
    count, total = F.col("count"), F.sum("count")
    return (
        trips.filter(F.col("base_code").isNotNull())
        .groupBy(LOCATION, "base_code")
        .count()
        .groupBy(LOCATION)
        .agg(
            total.alias("trip_count"),
            F.count("*").alias("base_count"),
            F.min(F.struct((-count).alias("rank"), "base_code"))["base_code"].alias(
                "top_base"
            ),
            (F.max(count) / total).alias("top_share"),
            (F.sum(F.pow(count, 2)) / F.pow(total, 2)).alias("concentration"),
        )
    )


def count_missing_locations_by_base(raw_rows: DataFrame) -> DataFrame:
    """Count raw for-hire rows with no pickup location per base; invalid codes group under null."""
    missing_count = F.col("unlocated_count")
    missing_agg = F.count_if(F.expr(IS_MISSING_LOCATION))
    total_missing = raw_rows.agg(missing_agg).scalar()
    return (
        raw_rows.groupBy(
            F.expr(csv_values.base_code("dispatching_base_num")).alias("base_code")
        )
        .agg(F.count("*").alias("row_count"), missing_agg.alias("unlocated_count"))
        .withColumn("unlocated_rate", missing_count / F.col("row_count"))
        .withColumn("share_of_unlocated", F.try_divide(missing_count, total_missing))
    )


def build_daily_base_sketches(trips: DataFrame) -> DataFrame:
    """Count trips with a base and build a HyperLogLog ``bases`` sketch per location and date."""
    return (
        trips.filter(F.col("base_code").isNotNull())
        .groupBy(LOCATION, "pickup_date")
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_agg("base_code", _SKETCH_BITS).alias("bases"),
        )
    )


def estimate_distinct_bases(sketches: DataFrame) -> DataFrame:
    """Estimate distinct bases per location from the sketches, by date and overall (null date)."""
    overall_sketches = sketches.groupBy(LOCATION).agg(
        F.sum("trip_count").alias("trip_count"), F.hll_union_agg("bases").alias("bases")
    )
    return union_all([sketches, overall_sketches]).select(
        LOCATION,
        "pickup_date",
        "trip_count",
        F.hll_sketch_estimate("bases").alias("base_estimate"),
    )


def find_affiliation_groups(trips: DataFrame) -> DataFrame:
    """Group bases that share vehicles into connected components and count each group's trips.

    Expects typed for-hire trips with an ``affiliated_base_number`` column.
    """
    affiliate_code = F.expr(csv_values.base_code("affiliated_base_number"))
    edges = stored(
        trips.groupBy(
            F.col("base_code").alias("source"), affiliate_code.alias("target")
        ).count()
    )
    dispatchers = edges.select(F.col("source").alias("node"), "count")
    affiliates = edges.select(F.col("target").alias("node"), F.lit(0).alias("count"))
    members = stored(
        union_all([dispatchers, affiliates])
        .filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("count").alias("count"))
        .join(connected_components(edges), "node", "left")
        .select("node", F.coalesce("component", "node").alias("group_code"), "count")
    )
    group_stats = members.groupBy("group_code").agg(
        F.count("*").alias("group_size"), F.sum("count").alias("group_trip_count")
    )
    return join_skewed(members, group_stats, "group_code").select(
        F.col("node").alias("base_code"), *group_stats.columns
    )
