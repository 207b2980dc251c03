"""Column expressions for CSV and JSON value validation, CSV splitting and time arithmetic."""
