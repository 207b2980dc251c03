"""Test that the models outperform naive baselines on held-out trips."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbpulse.models.forecast import forecast_week
from curbpulse.plans.models import queries
from curbpulse.sources.tables import TripTables
from tests.support import query_inputs
from tests.tables import (
    make_fhv_row,
    make_green_row,
    add_sequence_numbers,
    get_sample_dir,
)

LOCATION_COLUMN = "pickup_location_id"
CUTOFF_TIME = datetime(2024, 2, 26)
WEEK = pd.Timedelta(weeks=1)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request):
    return get_sample_dir(request.param)


@pytest.fixture(scope="module")
def trips(data_dir):
    return query_inputs("FROM typed_trips", data_dir)


@pytest.mark.parametrize("days_earlier", [0, 4, 7, 9.5])
def test_forecast_outperforms_seasonal_naive_and_mean_baselines(
    spark, data_dir, trips, days_earlier
):
    cutoff = CUTOFF_TIME - timedelta(days_earlier)
    predictions = (
        queries.forecast_hourly_pickups(spark, data_dir, cutoff).toArrow().to_pandas()
    )
    history = trips[
        trips.pickup_datetime.between(cutoff - 2 * WEEK, cutoff, inclusive="left")
    ]
    counts = history.groupby(
        [LOCATION_COLUMN, history.pickup_datetime.dt.floor("h")]
    ).size()
    previous_week_index = pd.MultiIndex.from_arrays(
        [predictions[LOCATION_COLUMN], predictions.hour_start - WEEK]
    )
    seasonal_baseline = counts.reindex(previous_week_index, fill_value=0)
    mean_baseline = (
        counts.groupby(LOCATION_COLUMN)
        .sum()
        .reindex(predictions[LOCATION_COLUMN], fill_value=0)
        / 336
    )

    def squared_error(forecast):
        return ((forecast.to_numpy() - predictions.actual_count) ** 2).sum()

    assert squared_error(predictions.forecast) < 0.9 * min(
        squared_error(seasonal_baseline), squared_error(mean_baseline)
    )


def test_forecast_uses_full_history_but_excludes_outlier_weeks(spark, add_rows):
    def make_hourly_trips(location_id: int, hours: range) -> list[dict]:
        timestamps = (str(CUTOFF_TIME - timedelta(hours=hour + 1)) for hour in hours)
        return [
            make_fhv_row(pickup_datetime=timestamp, pulocationid=str(location_id))
            for timestamp in timestamps
        ]

    rows = make_hourly_trips(1, range(4 * 168)) + make_hourly_trips(
        2, range(3 * 168, 4 * 168)
    )
    input_dir = add_rows(
        fhv_tripdata=add_sequence_numbers(
            rows + make_hourly_trips(1, range(10**4, 10**5, 10**4))
        )
    ).folder
    totals_df = (
        queries.forecast_hourly_pickups(spark, input_dir)
        .groupBy(LOCATION_COLUMN)
        .sum("forecast")
    )
    assert dict(totals_df.collect()) == pytest.approx({1: 168, 2: 168 / 4}, rel=0.03)


def test_forecast_does_not_leak_future_data(spark, odd_dir):
    trips_df = TripTables(spark, odd_dir).trips()
    with_future, without_future = (
        forecast_week(input_df, CUTOFF_TIME)
        .orderBy(LOCATION_COLUMN, "hour_start")
        .toArrow()["forecast"]
        for input_df in (
            trips_df,
            trips_df.where(F.col("pickup_date") < CUTOFF_TIME.date()),
        )
    )
    np.testing.assert_allclose(with_future, without_future, rtol=1e-12)


def test_location_imputation_is_twice_as_accurate_as_mode_baseline(
    spark, data_dir, trips
):
    predictions = (
        queries.impute_pickup_locations(spark, data_dir).toArrow().to_pandas().dropna()
    )
    mode_location = trips.query("feed == 'fhv' and row_no % 5 != 0")[
        LOCATION_COLUMN
    ].mode()[0]
    num_correct = (
        predictions.actual_location_id == predictions.predicted_location_id
    ).sum()
    assert num_correct >= 2 * (predictions.actual_location_id == mode_location).sum()


def test_duration_model_outperforms_median_baseline(spark, data_dir, trips):
    predictions = queries.predict_trip_duration(spark, data_dir).toArrow().to_pandas()
    median = trips.query("row_no % 5 != 0 and 1 <= duration <= 10800").duration.median()
    mae = (predictions.predicted_seconds - predictions.actual_seconds).abs().mean()
    assert mae <= 0.8 * (median - predictions.actual_seconds).abs().mean()


def test_tip_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    predictions = queries.predict_card_tipping(spark, data_dir).toArrow().to_pandas()
    num_positives = predictions.tipped.sum()
    num_negatives = (~predictions.tipped).sum()
    mean_rank = predictions.tip_probability.rank()[predictions.tipped].mean()
    auc = (mean_rank - (num_positives + 1) / 2) / num_negatives
    assert auc >= 0.63
    assert abs(predictions.tip_probability.mean() - predictions.tipped.mean()) <= 0.05


def test_models_return_fallback_predictions_without_training_data(spark, add_rows):
    fhv_rows = add_sequence_numbers([make_fhv_row()])
    green_rows = add_sequence_numbers([make_green_row()])
    input_dir = add_rows(fhv_tripdata=fhv_rows, green_tripdata=green_rows).folder
    assert queries.impute_pickup_locations(spark, input_dir).collect() == [(0, 7, None)]
    assert queries.predict_card_tipping(spark, input_dir).collect() == [(0, True, 0.5)]
    assert (
        queries.predict_trip_duration(spark, input_dir)
        .where("predicted_seconds > 0")
        .count()
        == 2
    )
