"""Helpers to run queries and compare results."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from curbpulse.plans.expected import prepend_input_ctes
from curbpulse.plans.listing import discover_queries
from tests.tables import TABLES

# Session config key under which ``run_queries_concurrently`` stores the query name.
QUERY_NAME_PROPERTY = "tests.queryName"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET enable_progress_bar = false")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def query_inputs(sql: str, data_dir: str) -> pd.DataFrame:
    """Run SQL against the input CTEs, such as ``typed_trips`` and ``trip_messages``."""
    return run_sql(prepend_input_ctes(sql), data_dir).to_pandas()


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and float rounding."""
    actual = _sort_table(result)
    expected = _sort_table(run_sql(sql, data_dir))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = (row.values() for row in rows.to_pylist())
    return Counter(map(tuple, rows))


def get_selected_query_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct ``name`` parameters of selected tests that use the requesting fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(item.callspec.params["name"] for item in test_items))


def run_queries_concurrently(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Run queries in a thread pool and return their completed futures, keyed by name.

    On small tables, running one query at a time would leave most cores idle.
    """

    def run_query(name: str) -> pa.Table:
        session = spark.newSession()
        session.conf.set(QUERY_NAME_PROPERTY, name)
        return discover_queries()[name](session, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def remove_latest_commits(jobs_dir: Path) -> None:
    """Delete each job's latest checkpoint commits to simulate a crash before committing."""
    for commits_dir in jobs_dir.glob("*/progress/*/checkpoint/commits"):
        latest_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{latest_batch_id}", f".{latest_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def measured_traffic(spark: SparkSession) -> Iterator[Counter]:
    """Collect I/O and shuffle metrics for the ``with`` block from Spark's event log.

    The yielded counter is only populated when the block exits.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = list(
            map(json.loads, (Path(log_dir) / "events").read_bytes().splitlines())
        )
    metrics["stages"] = sum(
        event["Event"] == "SparkListenerStageCompleted" for event in events
    )
    for task_metrics, task_info in (
        (e["Task Metrics"], e["Task Info"]) for e in events if "Task Metrics" in e
    ):
        sizes = [
            metric
            for metric in task_info["Accumulables"]
            if metric.get("Name") == "data size"
        ]
        metrics["unpacked_bytes_shuffled"] += sum(int(size["Update"]) for size in sizes)
        metrics["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
        metrics["rows_written"] += task_metrics["Output Metrics"]["Records Written"]
        metrics |= Counter(
            largest_result=task_metrics["Result Size"],
            largest_read=task_metrics["Input Metrics"]["Bytes Read"],
            most_rows_fetched=task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ],
        )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
