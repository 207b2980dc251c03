"""Queries that fit models and compare their predictions with actual values."""
