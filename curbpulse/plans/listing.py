"""Discover the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from curbpulse.plans.ingest import queries as ingest
from curbpulse.plans.models import queries as models
from curbpulse.plans.monitoring import queries as monitoring
from curbpulse.plans.popularity import queries as popularity
from curbpulse.plans.reports import queries as reports
from curbpulse.plans.stored import queries as stored

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name in definition order."""
    return {
        name: function
        for module in (ingest, popularity, monitoring, stored, reports, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
