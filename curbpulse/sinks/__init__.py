"""File and table sinks with idempotent writes that are safe to retry after a failure."""
