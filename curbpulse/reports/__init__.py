"""Read-only reports on demand, fares, dispatch bases and data quality."""
