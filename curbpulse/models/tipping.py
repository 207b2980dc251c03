"""Predict whether a card-paying rider tips, using Spark ML logistic regression."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.reports.fares import CARD_PAYMENT
from curbpulse.storage import cached

_CATEGORICAL_FEATURES = [
    "pickup_location_id",
    "hour_of_day",
    "ratecodeid",
    "trip_type",
    "extra",
]
_NUMERIC_FEATURES = ["log_miles", "log_fare"]
_NUM_HASH_FEATURES = 1 << 14
# Precision of the Gaussian prior on each weight. Shrinks rare locations toward the mean.
_PRIOR_PRECISION = 3.0


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to paid card trips and add the ``tipped`` label. Cash tips are not recorded.

    Expects typed green trips with ``payment_type``, ``ratecodeid``, ``trip_type`` and ``extra``.
    """
    card_trips = trips.filter(
        (F.col("payment_type") == CARD_PAYMENT) & (F.col("fare_amount") > 0)
    )
    return card_trips.withColumn("tipped", F.col("tip_amount") > 0)


@dataclass(frozen=True)
class TippingModel:
    """Linear model of the log-odds of a tip, with an intercept and one weight per hashed feature."""

    intercept: float
    weights: tuple[float, ...] = (0.0,) * _NUM_HASH_FEATURES

    @classmethod
    def fit(cls, trips: DataFrame) -> TippingModel:
        """Train on ``label_card_trips`` output. Single-class data yields an intercept-only model."""
        label = F.col("tipped").cast("double").alias("label")
        with cached(_with_features(trips).select(label, "features")) as training_df:
            count, tipped_count = training_df.agg(
                F.count("*"), F.count_if(F.col("label") > 0)
            ).first()
            if tipped_count in (0, count):
                return cls(math.log((tipped_count + 1) / (count - tipped_count + 1)))
            reg_param = _PRIOR_PRECISION / count
            regression = LogisticRegression(
                regParam=reg_param, standardization=False, tol=1e-4
            )
            model = regression.fit(training_df)
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``tip_probability``. Scoring is a column expression, so it also runs on streams."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        features = F.unwrap_udt("features")
        terms = F.zip_with(
            features["indices"], features["values"], lambda index, x: weights[index] * x
        )
        log_odds = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        probability = (1 / (1 + F.exp(-log_odds))).alias("tip_probability")
        return _with_features(trips).select(*trips.columns, probability)


def _with_features(trips: DataFrame) -> DataFrame:
    """Add hashed ``features``. Hashing needs no fit pass and handles unseen and null categories."""
    derived_columns = {
        "hour_of_day": F.hour("pickup_datetime"),
        "log_miles": F.log1p(F.greatest("trip_distance", F.lit(0.0))),
        "log_fare": F.log1p("fare_amount"),
    }
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES + _NUMERIC_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        numFeatures=_NUM_HASH_FEATURES,
        outputCol="features",
    )
    return hasher.transform(trips.withColumns(derived_columns))
