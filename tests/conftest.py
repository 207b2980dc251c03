"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import pytest

from curbpulse.session import build_session
from curbpulse.sources.tables import TripTables
from tests.tables import make_edge_case_tables, make_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture
def add_rows(spark, tmp_path):
    """Return a function that adds rows to this test's tables by name and returns the tables."""
    return lambda **rows: TripTables(
        spark, write_tables(tmp_path / "tables", make_tables(**rows))
    )
