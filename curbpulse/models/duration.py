"""Predict trip duration from the feed, pickup and dropoff locations, and pickup time.

Log duration is modeled as a sum of effects, each fitted to the residuals of the previous ones. Every
effect is shrunk towards zero, so unseen routes fall back to their pickup and dropoff effects, and
unseen locations fall back to the time-of-day effect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.times import is_weekend
from curbpulse.operators.trips import duration_seconds
from curbpulse.storage import stored

MAX_SECONDS = 3 * 3600

# (grouping keys, prior weight) per effect. The prior weight is the trip count that gives 50% shrinkage.
_EFFECTS = (
    (["is_local"], 0.0),
    (["feed", "is_weekend", "hour_of_day"], 20.0),
    (["is_local", "pickup_location_id"], 10.0),
    (["is_local", "dropoff_location_id"], 10.0),
    (["low_end", "high_end"], 0.3),
)
_DEFAULT_LOG_SECONDS = 6.5


def has_valid_duration() -> Column:
    """Check that a typed trip's duration is between 1 and ``MAX_SECONDS`` seconds."""
    return duration_seconds().between(1, MAX_SECONDS)


def filter_valid_durations(trips: DataFrame) -> DataFrame:
    """Keep typed trips with a valid duration and add it as the ``seconds`` column."""
    return trips.filter(has_valid_duration()).withColumn("seconds", duration_seconds())


@dataclass(frozen=True)
class DurationModel:
    mean_log_seconds: float
    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the effects to the output of ``filter_valid_durations``, pre-aggregated in one scan."""
        features = sorted({key for keys, _ in _EFFECTS for key in keys})
        group_stats = stored(
            _with_features(trips)
            .groupBy(*features)
            .agg(F.count("*").alias("trips"), F.sum(F.log("seconds")).alias("log_sum"))
        )
        mean = group_stats.agg(F.sum("log_sum") / F.sum("trips")).first()[0]
        model = cls(_DEFAULT_LOG_SECONDS if mean is None else mean)
        residual_sum = F.sum(F.col("log_sum") - F.col("trips") * F.col("fitted"))
        for keys, prior in _EFFECTS:
            effect = (residual_sum / (F.sum("trips") + prior)).alias("effect")
            effect_df = stored(
                model._with_fitted(group_stats).groupBy(*keys).agg(effect)
            )
            model = cls(model.mean_log_seconds, (*model.effects, effect_df))
        return model

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the ``predicted_seconds`` column."""
        predicted = F.exp("fitted").alias("predicted_seconds")
        return self._with_fitted(_with_features(trips)).select(
            *trips.columns, predicted
        )

    def _with_fitted(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("fitted", F.lit(self.mean_log_seconds))
        fitted = F.col("fitted") + F.coalesce("effect", F.lit(0.0))
        for effect_df in self.effects:
            join_keys = [column for column in effect_df.columns if column != "effect"]
            df = (
                df.join(effect_df, join_keys, "left")
                .withColumn("fitted", fitted)
                .drop("effect")
            )
        return df


def _with_features(trips: DataFrame) -> DataFrame:
    pickup = F.col("pickup_location_id")
    dropoff = F.col("dropoff_location_id")
    return trips.withColumns(
        {
            "is_local": pickup == dropoff,
            "low_end": F.least(pickup, dropoff),
            "high_end": F.greatest(pickup, dropoff),
            "is_weekend": is_weekend(F.col("pickup_datetime")),
            "hour_of_day": F.hour("pickup_datetime"),
        }
    )
