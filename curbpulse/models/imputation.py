"""Impute the pickup location of for-hire trips from their other fields.

Each trip has several features (the ``clue`` column), such as its base, or its base crossed with its
dropoff location. Each feature value predicts its most frequent location, and the most reliable
prediction is used. The model has one row per feature value, so it may grow with the number of bases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.feeds import FHV
from curbpulse.functions import csv_values
from curbpulse.operators.combine import join_salted
from curbpulse.operators.trips import IS_MISSING_LOCATION, validate_rows
from curbpulse.operators.windows import LOCATION
from curbpulse.storage import stored

_FEATURE_COLUMNS = ("base_code", "affiliate_code", "dropoff_location_id", "part_of_day")
_FEATURE_CROSSES = (
    ("base_code",),
    ("affiliate_code",),
    ("base_code", "part_of_day"),
    ("base_code", "dropoff_location_id"),
    ("dropoff_location_id", "part_of_day"),
)
# Pseudocount of wrong predictions, so that feature values with few trips do not appear reliable.
_SMOOTHING = 4.0


def prepare_trip_features(raw_df: DataFrame) -> DataFrame:
    """Extract features from raw for-hire rows with valid times and a valid or null pickup location."""
    return (
        validate_rows(raw_df, FHV)
        .dropna(subset=["valid_pickup_datetime", "valid_dropoff_datetime"])
        .filter(f"{IS_MISSING_LOCATION} OR valid_pickup_location_id IS NOT NULL")
        .selectExpr(
            "row_no",
            "valid_pickup_location_id AS pickup_location_id",
            f"{csv_values.base_code('dispatching_base_num')} AS base_code",
            f"{csv_values.base_code('affiliated_base_number')} AS affiliate_code",
            f"{csv_values.integer('dolocationid')} AS dropoff_location_id",
            "hour(valid_pickup_datetime) DIV 4 AS part_of_day",
        )
    )


@dataclass(frozen=True)
class LocationModel:
    """Predicted locations by feature value, with the overall mode (``commonest``) as the fallback."""

    guesses: DataFrame
    commonest: int | None

    @classmethod
    def fit(cls, labeled_trips: DataFrame) -> LocationModel:
        """Fit the model on rows from ``prepare_trip_features`` that have a pickup location."""
        count = F.col("count")
        counts = stored(labeled_trips.groupBy(LOCATION, *_FEATURE_COLUMNS).count())
        feature_predictions = (
            counts.select(LOCATION, count, _explode_features())
            .groupBy("clue", LOCATION)
            .agg(F.sum(count).alias("count"))
            .groupBy("clue")
            .agg(
                F.min(F.struct((-count).alias("rank"), LOCATION))[LOCATION].alias(
                    "guess"
                ),
                (F.max(count) / (F.sum(count) + _SMOOTHING)).alias("reliability"),
            )
        )
        totals = counts.groupBy(LOCATION).agg(F.sum(count).alias("count"))
        mode_row = totals.orderBy(count.desc(), LOCATION).first()
        return cls(stored(feature_predictions), mode_row and mode_row[LOCATION])

    def predict(self, trips: DataFrame) -> DataFrame:
        """Return ``row_no``, ``actual_location_id`` and ``predicted_location_id`` for each trip.

        Each distinct feature combination (the ``case`` column) is scored only once.
        """
        trips = stored(
            trips.select("row_no", LOCATION, F.struct(*_FEATURE_COLUMNS).alias("case"))
        )
        features = (
            trips.select("case")
            .distinct()
            .select("case", "case.*")
            .select("case", _explode_features())
        )
        predictions = (
            join_salted(features, self.guesses, ["clue"], spread_by="case")
            .groupBy("case")
            .agg(F.max(F.struct("reliability", "guess"))["guess"].alias("guess"))
        )
        return join_salted(
            trips, predictions, ["case"], spread_by="row_no", how="left"
        ).select(
            "row_no",
            F.col(LOCATION).alias("actual_location_id"),
            F.coalesce("guess", F.lit(self.commonest).cast("int")).alias(
                "predicted_location_id"
            ),
        )


def _explode_features() -> Column:
    hashes = [
        F.xxhash64(F.lit(index), *columns)
        for index, columns in enumerate(_FEATURE_CROSSES)
    ]
    return F.explode(F.array(*hashes)).alias("clue")
