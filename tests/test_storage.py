"""Tests that writes are idempotent, recover from interruption and leave unrelated data intact."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from curbpulse.functions.times import MINUTE
from curbpulse.jobs import count_history, hourly_counts
from curbpulse.jobs.flow_release import SmallGroupError, export_groups
from curbpulse.jobs.sql_counts import rebuild_count_table
from curbpulse.jobs.trip_archive import (
    RowCountMismatchError,
    upsert_trips,
    open_trip_archive,
)
from curbpulse.sinks.segments import SegmentStore
from curbpulse.sinks.snapshots import SnapshotStore
from curbpulse.sinks.tables import PartitionedTable
from curbpulse.sources.catalog import Catalog
from curbpulse.sources.tables import TripTables
from curbpulse.storage import ScratchTable, shared_folder
from curbpulse.streaming.job import StreamJob
from curbpulse.streaming.merging import start_file_merge
from tests.support import to_multiset
from tests.tables import (
    FHV_HEADER,
    FHV_LINE,
    make_delivery,
    make_fhv_row,
    make_green_row,
    add_sequence_numbers,
    offsets,
    record,
    make_tables,
    make_trip_message,
    write_tables,
)

SCHEMA = "key INT, amount INT, part INT"


def make_df(spark, values: str):
    return spark.sql(f"VALUES {values} AS rows (key, amount, part)")


def list_data_files(directory) -> set[Path]:
    return {
        path for path in Path(directory).rglob("part-*") if "_staged" not in path.parts
    }


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(make_mock_session("yarn", "hdfs:///scratch/"))
        == "hdfs:///scratch"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_mock_session("yarn", None))


def test_segment_append_is_atomic_and_idempotent(spark, tmp_path):
    segments = SegmentStore(spark, str(tmp_path), "id BIGINT")
    with pytest.raises(PySparkException):
        segments.append(
            spark.range(8).selectExpr("IF(id = 7, raise_error('lost'), id) AS id"), "a"
        )
    assert segments.read().count() == 0
    for label in "aab":
        segments.append(spark.range(8), label)
    assert segments.read().count() == 16


def test_empty_batch_creates_no_segment(spark, tmp_path):
    segments = SegmentStore(spark, str(tmp_path), "id BIGINT")
    segments.append(
        spark.range(0).selectExpr(*(f"id AS c{n}" for n in range(200))), "idle"
    )
    segments.append(spark.range(1), "busy")
    assert [path.name for path in tmp_path.iterdir()] == ["busy"]


def test_snapshot_store_deletes_only_snapshots_from_current_run(spark, tmp_path):
    SnapshotStore(spark, str(tmp_path), "id BIGINT").replace(spark.range(1), "1")
    snapshots = SnapshotStore(spark, str(tmp_path), "id BIGINT")
    for size in (1, 2, 3):
        snapshots.replace(spark.range(size), str(size))
    assert snapshots.read().count() == 3
    assert sorted(path.name for path in tmp_path.iterdir()) == ["1", "3"]


def test_upsert_rewrites_only_affected_partitions_and_matches_null_keys(
    spark, tmp_path
):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["part"])
    table.upsert(make_df(spark, "(1, 1, 0), (NULL, 1, 1), (2, 1, 1)"), ["key"], "a")
    unaffected_files = list_data_files(tmp_path / "part=0")
    table.upsert(make_df(spark, "(NULL, 5, 1), (3, 5, 1)"), ["key"], "b")
    assert to_multiset(table.read()) == to_multiset(
        [(1, 1, 0), (None, 5, 1), (2, 1, 1), (3, 5, 1)]
    )
    assert list_data_files(tmp_path / "part=0") == unaffected_files


def test_interrupted_merge_is_applied_exactly_once(spark, tmp_path):
    def merge(table, label):
        table.merge(
            make_df(spark, "(1, 1, 0)"),
            lambda existing_df, new_df: existing_df.union(new_df),
            label,
        )

    failing_table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["part"])
    merge(failing_table, "a")
    failing_table.replace_partitions = Mock(side_effect=OSError("lost"))
    with pytest.raises(OSError, match="lost"):
        merge(failing_table, "b")
    reopened_table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["part"])
    for _ in range(2):
        merge(reopened_table, "b")
        assert reopened_table.read().count() == 2


def test_compaction_merges_files_and_keeps_every_row(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["part"])
    for values in ("(1, 1, 0), (2, 1, 1)", "(1, 1, 0)", "(3, 1, 0)"):
        table.append(make_df(spark, values))
    rows_before = to_multiset(table.read())
    assert table.compact() == 1
    assert len(list_data_files(tmp_path)) == 2
    assert to_multiset(table.read()) == rows_before


def test_backfill_overwrites_only_partitions_in_date_range(spark, add_rows, tmp_path):
    messages = [
        record(make_trip_message(pickup_datetime=f"2024-03-{day}T05:00:00"))
        for day in (10, 11, 12)
    ]
    tables = add_rows(
        fhv_messages=offsets(*messages),
        fhv_tripdata=add_sequence_numbers([make_fhv_row()] * 2),
    )
    table = hourly_counts.open_hourly_counts(spark, str(tmp_path / "hours"))
    hourly_counts.store_topic_counts(table, tables.trip_records())
    unaffected_files = list_data_files(tmp_path / "hours/pickup_date=2024-03-12")
    for _ in range(2):
        hourly_counts.backfill(
            table, tables.raw_feeds(), date(2024, 3, 9), date(2024, 3, 11)
        )
        stored_df = table.read().selectExpr(
            "day(pickup_hour)", "pickup_count", "source"
        )
        assert to_multiset(stored_df) == to_multiset(
            [(10, 2, "file"), (12, 1, "topic")]
        )
    assert (
        list_data_files(tmp_path / "hours/pickup_date=2024-03-12") == unaffected_files
    )
    backfilled_rows = to_multiset(table.read())
    hourly_counts.store_topic_counts(table, tables.trip_records())
    assert to_multiset(table.read()) == backfilled_rows


def test_upsert_trips_is_idempotent(spark, add_rows, tmp_path):
    fhv_rows = [
        make_fhv_row(),
        make_fhv_row(),
        make_fhv_row(pulocationid=""),
        make_fhv_row(pulocationid="x"),
    ]
    tables = add_rows(
        fhv_tripdata=add_sequence_numbers(fhv_rows),
        green_tripdata=add_sequence_numbers([make_green_row()]),
    )
    archive = open_trip_archive(spark, str(tmp_path / "archive"))
    for _ in range(2):
        upsert_trips(archive, tables.raw_feeds())
    loaded_df = archive.read().select("feed", "row_no")
    assert to_multiset(loaded_df) == to_multiset([("fhv", 0), ("fhv", 3), ("green", 0)])


def test_upsert_trips_replaces_matching_rows_and_preserves_others(spark, tmp_path):
    archive = open_trip_archive(spark, str(tmp_path / "archive"))

    def load_trips(name: str, day_by_row_no: dict[int, int]):
        rows = [
            make_fhv_row(row_no=row_no, pickup_datetime=f"2024-03-{day} 05:00:00")
            for row_no, day in day_by_row_no.items()
        ]
        data_dir = write_tables(tmp_path / name, make_tables(fhv_tripdata=rows))
        upsert_trips(archive, TripTables(spark, data_dir).raw_feeds())
        return sorted(archive.read().selectExpr("row_no", "day(pickup_date)").collect())

    load_trips("first", {1: 10, 2: 10, 9: 11})
    files_before = list_data_files(archive.path)
    assert load_trips("late", {5: 10}) == [(1, 10), (2, 10), (5, 10), (9, 11)]
    assert files_before < list_data_files(archive.path)
    assert load_trips("corrected", {1: 10, 9: 12}) == [
        (1, 10),
        (2, 10),
        (5, 10),
        (9, 12),
    ]


def test_new_deliveries_do_not_rewrite_existing_files(spark, add_rows, tmp_path):
    def ingest_files(start_id: int, *file_names: str) -> None:
        files = [
            make_delivery(f"{FHV_HEADER}\n{FHV_LINE}", name, start_id)
            for name in file_names
        ]
        add_rows(trip_files=add_sequence_numbers(files, "delivery_id", start_id))
        job.catch_up()

    with StreamJob(spark, str(tmp_path / "job")) as job:
        table = start_file_merge(
            job, add_rows().delivery_stream(), job.path("all"), job.path("bad")
        )
        ingest_files(0, "a.csv", "b.csv")
        files_before = list_data_files(job.path("all"))
        ingest_files(10, "a.csv", "c.csv")
    assert files_before < list_data_files(job.path("all"))
    table.compact()
    latest_deliveries = to_multiset([("a.csv", 10), ("b.csv", 3), ("c.csv", 13)])
    assert (
        to_multiset(table.read().select("file_name", "delivery_id"))
        == latest_deliveries
    )
    assert spark.read.parquet(job.path("all/trips")).count() == 3


def test_interrupted_rollup_completes_on_retry_and_preserves_other_partitions(
    spark, add_rows, tmp_path
):
    arrival_minutes = [
        24 * 60 * day + minutes for day in range(3) for minutes in (0, 10, 60, 70)
    ]
    records = add_rows(
        fhv_messages=offsets(*(record("{}", minute) for minute in arrival_minutes))
    ).trip_records()
    history, failing_history = (
        count_history.open_history(spark, str(tmp_path / "h")) for _ in range(2)
    )
    count_history.store_counts(history, records, 10 * MINUTE)
    unaffected_files = list_data_files(tmp_path / "h/window_date=2024-03-12")
    cutoffs = date(2024, 3, 11), datetime(2024, 3, 11, 3)
    failing_history.replace_partitions = Mock(side_effect=OSError("lost"))
    with pytest.raises(OSError, match="lost"):
        count_history.roll_up_history(failing_history, *cutoffs)
    count_history.roll_up_history(history, *cutoffs)
    files_after_rollup = list_data_files(history.path)
    count_history.roll_up_history(history, date(2024, 3, 1), cutoffs[1])
    assert unaffected_files < files_after_rollup == list_data_files(history.path)
    rows = sorted(history.read().collect())
    durations_and_counts = [
        ((row.window_end - row.window_start) // MINUTE, row.pickup_count)
        for row in rows
    ]
    assert durations_and_counts == [(24 * 60, 4), (60, 2)] + [(10, 1)] * 6


def test_export_writes_nothing_if_any_group_is_below_minimum_size(spark, tmp_path):
    with pytest.raises(SmallGroupError):
        export_groups(
            spark.range(4, 9).toDF("trip_count"), str(tmp_path / "release"), min_trips=5
        )
    assert not list_data_files(tmp_path)


def test_scratch_table_keeps_only_latest_version(spark):
    scratch_table = ScratchTable()
    first_df = scratch_table.store(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in first_df.inputFiles()]
    assert all(file.exists() for file in files)
    assert scratch_table.store(first_df.union(first_df)).count() == 6
    assert not any(file.exists() for file in files)


def test_upsert_trips_fails_on_row_count_mismatch(spark, add_rows, tmp_path):
    archive = open_trip_archive(spark, str(tmp_path / "archive"))
    original_append = archive.append
    archive.append = lambda trips_df: original_append(trips_df.filter("row_no > 0"))
    with pytest.raises(RowCountMismatchError):
        upsert_trips(
            archive,
            add_rows(
                fhv_tripdata=add_sequence_numbers([make_fhv_row()] * 2)
            ).raw_feeds(),
        )


def test_rebuild_count_table_is_idempotent(spark, add_rows, tmp_path, caplog):
    topics = add_rows(
        fhv_messages=offsets(record(make_trip_message()), record("hello"))
    ).trip_topics()
    catalog = Catalog(spark, "repeated", str(tmp_path / "it's here"))
    for _ in range(2):
        with caplog.at_level("INFO", "curbpulse"):
            rebuild_count_table(catalog, topics, "counts", MINUTE)
    assert to_multiset(
        spark.sql("SELECT sum(pickup_count) FROM repeated.counts")
    ) == to_multiset([(1,)])
    assert to_multiset(
        spark.sql("SELECT pickup_location_id FROM repeated.fhv_trips")
    ) == to_multiset([(7,)])
    assert "pickup_datetime: timestamp_ntz" in caplog.text
