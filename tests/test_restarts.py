"""Tests that each streaming query produces the same result after a crash and restart.

Each query processes the first half of its input. Its latest checkpoint commit is then removed to
simulate a crash between writing a micro-batch and committing it, and the query is restarted with
the remaining input added.
"""

from __future__ import annotations

import inspect
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest

from curbpulse.plans.listing import discover_queries
from curbpulse.streaming.job import StreamJob
from tests.brute_force import verify_result
from tests.support import (
    QUERY_NAME_PROPERTY,
    remove_latest_commits,
    run_queries_concurrently,
    get_selected_query_names,
)
from tests.tables import make_edge_case_tables, write_tables

# These queries derive a start offset or rate limit from the input available on their first run,
# so they have separate restart tests.
INPUT_DEPENDENT_QUERIES = ("stream_counts_from_start_offset", "stream_paced_replay")
STREAMING_QUERIES = [
    name
    for name in discover_queries()
    if name.startswith("stream_") and name not in INPUT_DEPENDENT_QUERIES
]


def split_tables_in_half(tables: dict[str, pa.Table]) -> tuple[dict, dict]:
    first_half = {"taxi_zones": tables.pop("taxi_zones")}
    second_half = {}
    for name, table in tables.items():
        ordered = table.sort_by("arrived_at") if name.endswith("messages") else table
        first_half[name], second_half[name] = (
            ordered[: len(table) // 2],
            ordered[len(table) // 2 :],
        )
    return first_half, second_half


def pause(job: StreamJob) -> None:
    """Process all available input, waiting for windows to close if the job uses processing time."""
    if job.wall_clock:
        job.finish()
    else:
        job.catch_up()


def run_resumable_queries(jobs_dir: Path, drain_job, spark, query_names, data_dir):
    @contextmanager
    def resumable_replay(session, **job_options):
        with StreamJob(
            session,
            str(jobs_dir / session.conf.get(QUERY_NAME_PROPERTY)),
            **job_options,
        ) as job:
            yield job
            drain_job(job)

    with pytest.MonkeyPatch.context() as monkeypatch:
        for name in query_names:
            monkeypatch.setattr(
                inspect.getmodule(discover_queries()[name]), "replay", resumable_replay
            )
        return run_queries_concurrently(spark, query_names, data_dir)


@pytest.fixture(scope="module")
def restarted(request, spark, tmp_path_factory):
    query_names = get_selected_query_names(request)
    data_dir = tmp_path_factory.mktemp("growing")
    jobs_dir = tmp_path_factory.mktemp("jobs")
    first_half, second_half = split_tables_in_half(make_edge_case_tables())
    before_restart = run_resumable_queries(
        jobs_dir, pause, spark, query_names, write_tables(data_dir, first_half)
    )
    remove_latest_commits(jobs_dir)
    after_restart = run_resumable_queries(
        jobs_dir,
        StreamJob.finish,
        spark,
        query_names,
        write_tables(data_dir, second_half),
    )
    return before_restart, after_restart, str(data_dir)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_resumes_without_data_loss_or_duplicates(name, restarted):
    before_restart, after_restart, data_dir = restarted
    assert before_restart[name].result().num_rows > 0
    verify_result(name, after_restart[name].result(), data_dir)
