"""Forecasting, regression and classification models trained on trip data."""
