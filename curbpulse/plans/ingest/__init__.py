"""Queries that ingest raw CSV rows and delivered files."""
