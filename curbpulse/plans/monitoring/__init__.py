"""Queries that monitor the topics and their trip records."""
