"""Batch jobs that write to topics, tables and quarantine directories."""
