"""Queries that count pickups per location from the topics."""
