"""The train/test split used to evaluate all models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_test_row(every_nth: int = 5) -> Column:
    """Hold out rows by ``row_no`` so that the split is deterministic across clusters and runs."""
    return F.col("row_no") % every_nth == 0
