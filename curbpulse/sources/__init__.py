"""Data sources: raw tables, trip CSV files, topics and the SQL catalog."""
