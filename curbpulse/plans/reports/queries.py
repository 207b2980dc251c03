"""Reports on demand, flows, fares and bases, built from accepted CSV rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from curbpulse.feeds import FHV, GREEN
from curbpulse.reports import bases, corrections, demand, dispatch, fares, flows
from curbpulse.sinks.segments import SegmentStore, new_batch_label
from curbpulse.sources.tables import TripTables
from curbpulse.storage import new_folder


def location_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup locations by popularity across both feeds."""
    tables = TripTables(spark, data_dir)
    return demand.rank_locations_by_popularity(tables.trips(), tables.zones())


def corrected_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup counts per location, corrected for duplicate rows and missing locations."""
    return corrections.compute_corrected_counts(TripTables(spark, data_dir).raw_feeds())


def popularity_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily and overall pickups by location, district and city into one dashboard table."""
    tables = TripTables(spark, data_dir)
    return demand.compute_subtotals(tables.trips(), tables.zones())


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each location's demand by weekday and hour and compare it with citywide demand."""
    return demand.compute_weekly_profile(TripTables(spark, data_dir).trips())


def hourly_demand_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 12),
    hours: int = 504,
) -> DataFrame:
    """Return gap-filled hourly pickups per location, with trailing-day and prior-week values."""
    return demand.build_hourly_series(TripTables(spark, data_dir).trips(), start, hours)


def weekly_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week changes in each location's popularity rank."""
    return demand.compute_weekly_rank_changes(TripTables(spark, data_dir).trips())


def local_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly demand spikes per location that citywide demand does not explain."""
    return demand.detect_local_spikes(TripTables(spark, data_dir).trips())


def location_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's busiest sliding 60-minute window; tumbling windows can split peaks."""
    return demand.find_peak_spans(TripTables(spark, data_dir).trips())


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations for each pickup location."""
    return flows.find_top_destinations(TripTables(spark, data_dir).trips(), places=3)


def location_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net vehicle flow per location to show surpluses and shortages during the day."""
    return flows.compute_net_flow(TripTables(spark, data_dir).trips())


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per feed and hour."""
    return flows.compute_peak_concurrency(TripTables(spark, data_dir).trips())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles for each pickup location."""
    return flows.estimate_duration_quantiles(TripTables(spark, data_dir).trips())


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by PageRank on the trip flow graph rather than by pickup count alone."""
    return flows.compute_location_pagerank(TripTables(spark, data_dir).trips())


def location_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect service areas: communities of locations that mostly exchange trips with each other."""
    tables = TripTables(spark, data_dir)
    return flows.detect_service_areas(tables.trips(), tables.zones())


def green_fares_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize green taxi fares by pickup location."""
    return fares.summarize_fares_by_location(
        TripTables(spark, data_dir).feed_trips(GREEN, "payment_type")
    )


def base_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top base and the market concentration for each location."""
    return bases.compute_market_share(TripTables(spark, data_dir).feed_trips(FHV))


def unlocated_trips_by_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each base's trips with no pickup location, which popularity metrics exclude."""
    return bases.count_missing_locations_by_base(
        TripTables(spark, data_dir).raw_rows(FHV)
    )


def approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily HyperLogLog sketches per location and estimate distinct bases from them."""
    daily_sketches = bases.build_daily_base_sketches(
        TripTables(spark, data_dir).feed_trips(FHV)
    )
    sketch_store = SegmentStore(
        spark, new_folder(spark, "base-sketches"), daily_sketches.schema
    )
    sketch_store.append(daily_sketches, new_batch_label())
    return bases.estimate_distinct_bases(sketch_store.read())


def base_affiliation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bases that share vehicles, directly or transitively, and count their trips."""
    trips = TripTables(spark, data_dir).feed_trips(FHV, "affiliated_base_number")
    return bases.find_affiliation_groups(trips)


def travel_time_matrix(
    spark: SparkSession, data_dir: str, min_trips: int = 3
) -> DataFrame:
    """Compute all-pairs shortest travel times, including location pairs with no direct trips."""
    return dispatch.compute_travel_times(TripTables(spark, data_dir).trips(), min_trips)


def wait_for_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait from a drop-off to the next pickup at that location, by hour of day."""
    return dispatch.compute_pickup_waits(TripTables(spark, data_dir).trips())


def pool_shareable_trips(
    spark: SparkSession, data_dir: str, limit: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Pair same-route trips that start within ``limit`` of each other and could be pooled."""
    return dispatch.find_shareable_pairs(TripTables(spark, data_dir).trips(), limit)
