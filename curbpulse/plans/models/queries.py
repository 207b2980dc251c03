"""Fit the models and compare their predictions against held-out trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import FHV, GREEN
from curbpulse.models.duration import DurationModel, filter_valid_durations
from curbpulse.models.forecast import forecast_week
from curbpulse.models.holdout import is_test_row
from curbpulse.models.imputation import LocationModel, prepare_trip_features
from curbpulse.models.location_kinds import cluster_locations
from curbpulse.models.tariff import CHARGES, audit_fares, fit_tariffs
from curbpulse.models.tipping import TippingModel, label_card_trips
from curbpulse.sources.tables import TripTables


def forecast_hourly_pickups(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2024, 2, 26)
) -> DataFrame:
    """Return a one-week forecast of pickups per location and hour, with the actual counts."""
    return forecast_week(TripTables(spark, data_dir).trips(), cut)


def cluster_location_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by their time-of-day demand profile."""
    return cluster_locations(TripTables(spark, data_dir).trips())


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter vendor's base fare, price per mile and price per minute."""
    return fit_tariffs(
        TripTables(spark, data_dir).feed_trips(GREEN, "vendorid", "ratecodeid")
    )


def audit_green_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taxi trips that cost over twice their vendor's tariff or have a mismatched total."""
    raw_columns = ("vendorid", "ratecodeid", "total_amount", *CHARGES)
    return audit_fares(TripTables(spark, data_dir).feed_trips(GREEN, *raw_columns))


def impute_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pickup locations for the for-hire trips that lack one or are in the test set."""
    trips = prepare_trip_features(TripTables(spark, data_dir).raw_rows(FHV))
    needs_prediction = is_test_row() | F.col("pickup_location_id").isNull()
    return LocationModel.fit(trips.filter(~needs_prediction)).predict(
        trips.filter(needs_prediction)
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test trip's duration from its pickup and drop-off locations and start time."""
    trips = filter_valid_durations(TripTables(spark, data_dir).trips()).dropna(
        subset="dropoff_location_id"
    )
    model = DurationModel.fit(trips.filter(~is_test_row()))
    return model.predict(trips.filter(is_test_row())).select(
        "feed", "row_no", F.col("seconds").alias("actual_seconds"), "predicted_seconds"
    )


def predict_card_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test trip's tip probability to identify higher-value pickups."""
    raw_columns = ("payment_type", "ratecodeid", "trip_type", "extra")
    trips = label_card_trips(
        TripTables(spark, data_dir).feed_trips(GREEN, *raw_columns)
    )
    model = TippingModel.fit(trips.filter(~is_test_row()))
    return model.predict(trips.filter(is_test_row())).select(
        "row_no", "tipped", "tip_probability"
    )
