"""Pickup-popularity analytics for for-hire and street-taxi trip feeds, on Apache Spark."""

__version__ = "0.1.0"
