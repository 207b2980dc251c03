"""Queries that report on accepted trips from the CSV files."""
