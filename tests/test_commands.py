"""End-to-end CLI tests, from synthetic CSV input to printed totals."""

from __future__ import annotations

import shlex
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from curbpulse.commands.main import build_parser, main
from curbpulse.feeds import FHV, GREEN, POPULAR_TOPIC
from curbpulse.functions.times import HOUR
from curbpulse.operators.messages import POPULAR_SCHEMA, decode
from curbpulse.plans.listing import discover_queries
from curbpulse.sources.topics import open_topic
from tests.brute_force import verify_result
from tests.support import get_selected_query_names
from tests.tables import (
    make_fhv_row,
    make_green_row,
    add_sequence_numbers,
    offsets,
    record,
    make_trip_message,
    write_csv,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> list[str]:
        main(shlex.split(command))
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.mark.parametrize("clock", ["arrival", "wall"])
def test_pipeline_computes_location_totals_from_csv(run, tmp_path, clock):
    fhv_dir = write_csv(
        tmp_path / "fhv/a.csv.gz",
        FHV.header,
        [make_fhv_row(), make_fhv_row(pulocationid="9")],
    )
    green_dir = write_csv(
        tmp_path / "green/a.csv.gz", GREEN.header, [make_green_row()] * 2
    )
    topics_arg = f"--topics {tmp_path}/topics"
    job_arg = f"--job {tmp_path}/job"
    run(f"publish --fhv {fhv_dir} {topics_arg} --strict")
    run(f"feed --green {green_dir} {topics_arg} {job_arg}-feed --until caught-up")
    window_args = f"--clock {clock} --window 1s --sum-window 2s"
    assert sorted(
        run(f"popularity {topics_arg} {job_arg} {window_args} --until closed")
    ) == ["7,3", "9,1"]
    output_lines = run(
        f"sql {topics_arg} 'SELECT sum(pickup_count) AS pickups FROM top_pickup_location'"
    )
    assert "|4      |" in output_lines


def test_missing_rows_are_republished_once(run, add_rows, tmp_path):
    rows = [make_fhv_row(), make_fhv_row(pulocationid="9")]
    topics_arg = f"--topics {tmp_path}/topics"
    fhv_dir = write_csv(tmp_path / "fhv/a.csv.gz", FHV.header, rows[:1])
    green_dir = write_csv(tmp_path / "green/a.csv.gz", GREEN.header, [])
    run(f"publish --fhv {fhv_dir} --green {green_dir} {topics_arg} --strict")
    tables = add_rows(fhv_tripdata=add_sequence_numbers(rows))
    for _ in range(2):
        run(f"republish --tables {tables.folder} {topics_arg} --since 2024-03-01")
    statement = (
        "SELECT sort_array(collect_list(pickup_location_id)) AS ids FROM fhv_trips"
    )
    assert "|[7, 9]|" in run(f"sql {topics_arg} '{statement}'")


@pytest.mark.parametrize("clock", ["arrival", "wall"])
def test_streaming_sql_with_filter_closes_windows(spark, run, tmp_path, clock):
    fhv_dir = write_csv(
        tmp_path / "fhv/a.csv.gz",
        FHV.header,
        [make_fhv_row(), make_fhv_row(pulocationid="9")],
    )
    green_dir = write_csv(tmp_path / "green/a.csv.gz", GREEN.header, [make_green_row()])
    run(f"publish --fhv {fhv_dir} --green {green_dir} --topics {tmp_path} --strict")
    statement = """
        SELECT window.start AS window_start, count(*) AS pickup_count
        FROM (TABLE fhv_trips UNION ALL TABLE green_trips)
        WHERE pickup_location_id = 7 GROUP BY window(clock, '1 second')"""
    job_args = f"--job {tmp_path}/job --clock {clock} --window 1s --until closed"
    run(f'insert --topics {tmp_path} {job_args} sevens "{statement}"')
    counts = decode(
        open_topic(spark, str(tmp_path), "sevens").read(), POPULAR_SCHEMA
    ).collect()
    assert sum(row.pickup_count for row in counts) == 2
    assert all(abs(row.arrived_at - row.window_start) < HOUR for row in counts)


def test_help_lists_all_builtin_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    listed_names = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_names >= set(discover_queries())


def test_query_command_writes_result(spark, run, odd_dir, tmp_path):
    run(f"query top_destinations --tables {odd_dir} --output {tmp_path}/out")
    verify_result(
        "top_destinations", spark.read.parquet(f"{tmp_path}/out").toArrow(), odd_dir
    )


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("replay --start 2024-04-01", "top-pickup-location"),
        ("load-trips", "feed=fhv/pickup_date=2024-03-10"),
        ("quarantine", "deliveries/unusable"),
        ("count-hours", "pickup_date=2024-03-10"),
        ("count-windows", "window_date=2024-03-10"),
        ("release", "level=location_hour"),
        ("backfill --first 2024-03-10 --last 2024-03-10", "pickup_date=2024-03-10"),
    ],
)
def test_batch_command_writes_output(run, odd_dir, tmp_path, command, written):
    run(f"{command} --tables {odd_dir} --output {tmp_path}")
    assert list((tmp_path / written).rglob("part-*"))


# Map streaming commands to their equivalent queries and to their output directories or topics.
EQUIVALENT_QUERY_BY_COMMAND = {
    "busiest": "stream_busiest_location_30m",
    "leaders": "stream_top_locations_1h",
    "sliding": "stream_sliding_popularity",
    "surges": "stream_surge_alerts",
    "districts": "stream_district_counts",
    "sessions": "stream_base_sessions",
}
OUTPUT_BY_COMMAND = {
    **dict.fromkeys(
        [
            *EQUIVALENT_QUERY_BY_COMMAND,
            "rolling-csv",
            "feed-totals",
            "health",
            "shares",
        ],
        "output",
    ),
    **dict.fromkeys(["takings", "heavy-pairs", "archive", "pickup-hours"], "output"),
    **dict.fromkeys(["latest-pickups", "merge-counts", "merge-files"], "output"),
    "strict-popularity": "top-pickup-location",
    "counts": "popular-pickup-location",
    "sums": "top-pickup-location",
    "totals": "totals",
    "event-counts": "pickups-by-event-time",
    "distinct": "clean-fhv-trips",
}


@pytest.fixture(scope="module")
def finished(request, spark, odd_dir, tmp_path_factory):
    """Run the selected commands to completion and return futures of their job directories by name."""

    def run_to_completion(name: str, job_dir: Path) -> Path:
        source_args = f"--topics {job_dir} --recorded {odd_dir}"
        source_args = {
            "districts": f"{source_args} --tables {odd_dir}",
            "strict-popularity": f"{source_args} --quarantine {job_dir}/bad --database commanded",
            "merge-files": f"--tables {odd_dir}",
        }.get(name, source_args)
        args = build_parser().parse_args(
            f"{name} {source_args} --job {job_dir} --until closed".split()
        )
        args.clock = "arrival"
        args.run(spark.newSession(), args)
        return job_dir

    with ThreadPoolExecutor(4) as pool:
        names = get_selected_query_names(request)
        return {
            name: pool.submit(run_to_completion, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", OUTPUT_BY_COMMAND)
def test_streaming_command_writes_output(spark, odd_dir, finished, name):
    output_dir = finished[name].result() / OUTPUT_BY_COMMAND[name]
    assert any(path.stat().st_size for path in output_dir.rglob("part-*"))
    if name in EQUIVALENT_QUERY_BY_COMMAND:
        output_df = spark.read.parquet(str(output_dir), recursiveFileLookup=True)
        verify_result(EQUIVALENT_QUERY_BY_COMMAND[name], output_df.toArrow(), odd_dir)


def test_until_closed_counts_all_trips_from_out_of_order_files(
    spark, run, add_rows, tmp_path
):
    def append_messages(minutes: int) -> str:
        messages = offsets(record(make_trip_message(), minutes))
        return add_rows(fhv_messages=messages, green_messages=messages).folder

    command = f"counts --recorded {append_messages(0)} --topics {tmp_path} --job {tmp_path}/job --clock arrival"
    run(f"{command} --until caught-up")
    for minutes in (900, 500, 100):
        append_messages(minutes)
    run(f"{command} --max-files 1 --until closed")
    counts_df = decode(
        open_topic(spark, str(tmp_path), POPULAR_TOPIC).read(), POPULAR_SCHEMA
    )
    assert [row.pickup_count for row in counts_df.collect()] == [2] * 4


def test_watch_prints_non_windowed_aggregation(run, add_rows, tmp_path):
    data_dir = add_rows(
        fhv_messages=offsets(*map(record, [make_trip_message()] * 2 + ["hello"]))
    ).folder
    statement = (
        "SELECT pickup_location_id AS id, count(*) AS trips FROM fhv_trips GROUP BY id"
    )
    source_args = (
        f"--recorded {data_dir} --topics {tmp_path} --quarantine {tmp_path}/bad"
    )
    output_lines = run(
        f"watch {source_args} --job {tmp_path}/job --until caught-up --key id '{statement}'"
    )
    assert "|7  |2    |" in output_lines and list(
        (tmp_path / "bad/fhv_trips").rglob("part-*")
    )


@pytest.mark.parametrize(
    "line", ["publish --topics t --strict", "counts --topics t --job j --window 3"]
)
def test_rejects_incomplete_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
