"""Tests for when streams emit windows and how they handle late, malformed and skipped records."""

from __future__ import annotations

import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from curbpulse.feeds import FHV
from curbpulse.functions.times import HOUR, MINUTE, SECOND
from curbpulse.operators.messages import COUNT_SCHEMA, decode
from curbpulse.sinks.csv_files import RollingCountsSink
from curbpulse.sources.catalog import Catalog
from curbpulse.sources.pace import RateLimit
from curbpulse.sources.tables import TripTables
from curbpulse.sources.topics import open_topic, open_trip_topics
from curbpulse.streaming import cascade, monitoring, popularity
from curbpulse.streaming.archiving import start_archiving
from curbpulse.streaming.job import NewStageError, StreamJob, replay
from curbpulse.streaming.sql import LiveSql
from tests.brute_force import verify_result
from tests.support import to_multiset, remove_latest_commits
from tests.tables import offsets, record, make_trip_message


def make_trip_records(*arrival_minutes: float, first: int = 0) -> list[dict]:
    return offsets(
        *(record(make_trip_message(), minute) for minute in arrival_minutes),
        first=first,
    )


def start_counts(job, tables, window_duration=3 * MINUTE):
    """Start the pickup count stage and return a function that reads the counts emitted so far."""
    topic = open_topic(job.spark, job.path("topics"), "counts")
    popularity.start_pickup_counts(
        job, tables.trip_topics(), window_duration, popularity.make_topic_writer(topic)
    )
    return lambda: sorted(
        row.pickup_count for row in decode(topic.read(), COUNT_SCHEMA).collect()
    )


@pytest.fixture
def job(spark, tmp_path):
    with StreamJob(spark, str(tmp_path / "job"), lateness=timedelta(0)) as job:
        yield job


def test_window_is_not_emitted_until_slower_feed_advances(job, add_rows):
    tables = add_rows(
        fhv_messages=make_trip_records(0, 2000), green_messages=make_trip_records(1)
    )
    read_counts = start_counts(job, tables)
    job.catch_up()
    assert read_counts() == []
    add_rows(green_messages=make_trip_records(2, 3, first=10))
    job.catch_up()
    assert read_counts() == [3]
    job.finish()
    assert read_counts() == [1, 1, 3]


def test_only_rows_for_emitted_windows_are_recorded_as_late(job, add_rows):
    read_counts = start_counts(
        job,
        add_rows(
            fhv_messages=make_trip_records(0, 61), green_messages=make_trip_records(61)
        ),
    )
    job.catch_up()
    add_rows(fhv_messages=make_trip_records(1, 59.9, 60, first=10))
    job.finish()
    assert read_counts() == [1, 3]
    late_df = job.late_rows("counts").select("feed", "msg_offset", "payload")
    assert to_multiset(late_df) == to_multiset(
        [("fhv", 10, make_trip_message()), ("fhv", 13, make_trip_message())]
    )


def test_counted_and_late_trips_sum_to_input_count_after_crash(
    spark, add_rows, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def run_job(drain_job, *arrival_minutes: int) -> tuple[int, int]:
        for minute in arrival_minutes:
            tables = add_rows(
                fhv_messages=make_trip_records(minute),
                green_messages=make_trip_records(minute),
            )
        with StreamJob(
            session, str(tmp_path / "jobs/counts"), pace=RateLimit(max_files=1)
        ) as job:
            read_counts = start_counts(job, TripTables(session, tables.folder))
            drain_job(job)
        return sum(read_counts()), job.late_rows("counts").count()

    run_job(StreamJob.catch_up, 500, 100, 0)
    remove_latest_commits(tmp_path / "jobs")
    on_time_count, late_count = run_job(StreamJob.finish, 900, 200)
    assert late_count > 0 and on_time_count + late_count == 10


def test_restart_prunes_only_fully_processed_date_partitions(spark, tmp_path):
    def write_topic_file(relative_path: str) -> None:
        path = tmp_path / "topic" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(relative_path)

    def run_job(stage: str = "copy") -> list[str]:
        with StreamJob(spark, str(tmp_path / "job")) as job:
            records_df = open_topic(spark, str(tmp_path), "topic").read_stream(job.pace)
            sink = job.append_to(stage, records_df, job.path(stage))
            job.catch_up()
        return sorted(row.payload for row in sink.read().collect())

    old_files = ["@20200101/a/part", "@20200102/b/part"]
    new_files = [f"@{datetime.now(UTC):%Y%m%d}/c/part", "@29991231/d/part", "loose"]
    for relative_path in old_files:
        write_topic_file(relative_path)
    assert run_job() == old_files
    # Writers never append to a past date partition, so the probe file shows if it is still listed.
    for relative_path in [*new_files, "@20200101/probe/part", "_draft/part"]:
        write_topic_file(relative_path)
    assert run_job() == old_files + new_files
    with pytest.raises(NewStageError):
        run_job("newcomer")
    assert len(run_job("newcomer")) == len(old_files + new_files) + 1


def test_serve_saves_progress_and_signals_restart_on_timeout(job, add_rows):
    popularity.start_feed_totals(job, add_rows().trip_topics(), {}, job.path("totals"))
    job.query("feed-totals").processAllAvailable()
    assert job.serve(SECOND / 10, for_at_most=SECOND / 5)
    assert StreamJob(job.spark, job.folder.uri).pace.unread_since is None
    add_rows(fhv_messages=make_trip_records(0))
    job.query("feed-totals").processAllAvailable()
    assert job.serve(SECOND / 10, for_at_most=SECOND / 5)
    assert StreamJob(job.spark, job.folder.uri).pace.unread_since is not None


def test_live_view_upserts_changed_rows_while_running(job, add_rows):
    session = LiveSql(job)
    session.declare_feeds(add_rows(fhv_messages=make_trip_records(0, 1)).trip_topics())
    statement = (
        "SELECT pickup_location_id, count(*) AS trips FROM fhv_trips GROUP BY ALL"
    )
    read_view = session.watch("view", statement, keys=["pickup_location_id"])
    read_rows = session.watch("rows", "SELECT pickup_location_id FROM fhv_trips")
    job.catch_up()
    assert to_multiset(read_view()) == to_multiset([(7, 2)])
    add_rows(fhv_messages=offsets(record(make_trip_message()), record("{}"), first=10))
    job.catch_up()
    assert to_multiset(read_view()) == to_multiset([(7, 3), (None, 1)])
    assert to_multiset(read_rows()) == {(7,): 3, (None,): 1}


def test_strict_table_without_quarantine_fails_query_on_malformed_record(job, add_rows):
    session = LiveSql(job)
    session.declare_feeds(
        add_rows(fhv_messages=offsets(record("hello"))).trip_topics(), strict=True
    )
    session.watch("rows", "TABLE fhv_trips")
    with pytest.raises(StreamingQueryException, match="not_object"):
        job.catch_up()


def test_rate_limited_replay_handles_out_of_order_files(spark, add_rows):
    for minutes in (5000, 4000, 0):
        tables = add_rows(
            fhv_messages=make_trip_records(minutes),
            green_messages=make_trip_records(minutes),
        )
    with replay(spark, pace=RateLimit(max_files=1)) as job:
        read_counts = start_counts(job, tables)
    assert read_counts() == [2, 2, 2]


def test_processing_time_window_closes_without_further_input(spark, add_rows, tmp_path):
    with StreamJob(spark, str(tmp_path / "job"), wall_clock=True) as job:
        read_counts = start_counts(
            job, add_rows(fhv_messages=make_trip_records(0, 500)), SECOND
        )
        deadline = time.monotonic() + 120
        while not read_counts() and time.monotonic() < deadline:
            time.sleep(0.2)
    assert read_counts() == [2]


def test_checkpoint_takes_precedence_over_start_offset(spark, add_rows, tmp_path):
    def run_job(tables, start_offsets):
        with StreamJob(spark, str(tmp_path / "job")) as job:
            table = popularity.start_feed_totals(
                job, tables.trip_topics(), start_offsets, job.path("out")
            )
            job.catch_up()
        return to_multiset(table.read().select("feed", "start_offset", "pickup_count"))

    tables = add_rows(
        fhv_messages=make_trip_records(0, 1, 2), green_messages=make_trip_records(0)
    )
    assert run_job(tables, {"fhv": 3}) == to_multiset(
        [("fhv", 3, 2), ("green", None, 1)]
    )
    tables = add_rows(fhv_messages=make_trip_records(3, first=10))
    assert run_job(tables, {"fhv": 99, "green": 99}) == to_multiset(
        [("fhv", 3, 3), ("green", None, 1)]
    )


@pytest.fixture
def start_strict(job, add_rows):
    records = offsets(
        record(make_trip_message()), record(make_trip_message(pickup_datetime="soon"))
    )
    topics = add_rows(fhv_messages=records).trip_topics()
    catalog = Catalog(job.spark, "strict", job.path("database"))
    return lambda quarantine_path: cascade.start_strict_cascade(
        job, topics, job.path("topics"), catalog, quarantine_path
    )


def test_strict_cascade_fails_on_malformed_record(job, start_strict):
    start_strict(None)
    with pytest.raises(StreamingQueryException, match="bad_time"):
        job.finish()


def test_strict_cascade_quarantines_malformed_record_when_configured(
    spark, job, start_strict
):
    start_strict(job.path("bad"))
    job.finish()
    quarantined_df = spark.read.parquet(job.path("bad"), recursiveFileLookup=True)
    assert to_multiset(
        quarantined_df.select("feed", "msg_offset", "reason")
    ) == to_multiset([("fhv", 3, "bad_time")])
    assert to_multiset(
        spark.sql("SELECT pickup_count FROM strict.top_pickup_location")
    ) == to_multiset([(1,)])


def test_outlier_pickup_time_is_excluded_and_does_not_make_other_trips_late(
    job, add_rows
):
    invalid_records = offsets(
        record(make_trip_message(pickup_datetime="2088-01-01T00:00:00")), record("{}")
    )
    topics = add_rows(
        fhv_messages=invalid_records, green_messages=invalid_records
    ).trip_topics()
    counts_topic = open_topic(job.spark, job.path("topics"), "counts")
    write_counts = popularity.make_topic_writer(counts_topic)
    excluded_trips = popularity.start_event_time_counts(
        job, topics, 10 * MINUTE, write_counts, job.path("late")
    )
    job.catch_up()
    add_rows(fhv_messages=make_trip_records(110, 111, first=10))
    job.finish()
    assert to_multiset(
        decode(counts_topic.read(), COUNT_SCHEMA).select("pickup_count")
    ) == to_multiset([(1,)])
    assert excluded_trips.read().count() == 5


def test_csv_files_roll_by_size_and_have_no_header(job, add_rows, tmp_path):
    topics = add_rows(fhv_messages=make_trip_records(*range(0, 60, 10))).trip_topics()
    sink = RollingCountsSink(job.spark, str(tmp_path / "csv"), writers=1, max_bytes=110)
    popularity.start_rolling_csv(job, topics, 10 * MINUTE, sink)
    job.finish()
    contents = [path.read_text() for path in (tmp_path / "csv").rglob("part-*.csv")]
    assert [content.count("\n") for content in contents] == [2, 2, 2]
    assert "2024-03-10 02:00:00,2024-03-10 02:10:00,7,1\n" in "".join(contents)


def test_rolling_csv_rejects_batch_interval_over_one_hour(spark, tmp_path):
    job = StreamJob(spark, str(tmp_path), pace=RateLimit(2 * HOUR))
    with pytest.raises(ValueError, match="shorter batch interval"):
        popularity.start_rolling_csv(
            job, {}, MINUTE, RollingCountsSink(spark, job.path("csv"))
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(
    job, add_rows
):
    def make_base_records(base_ids):
        return offsets(
            *(
                record(make_trip_message(dispatch_num=f"B{base_id}"))
                for base_id in base_ids
            )
        )

    tables = add_rows(
        fhv_messages=make_base_records([*[1] * 45, *range(10, 20_000), *[2] * 35])
    )
    heavy_hitters = monitoring.start_heavy_hitters(
        job, tables.trip_topics()[FHV], job.path("pairs")
    )
    job.catch_up()
    add_rows(
        fhv_messages=make_base_records([*[1] * 45, *range(20_000, 40_000), *[3] * 2000])
    )
    job.catch_up()
    verify_result(
        "stream_heavy_base_locations", heavy_hitters.read().toArrow(), tables.folder
    )
    assert to_multiset(heavy_hitters.read().select("base_code")) == to_multiset(
        [("B1",), ("B3",)]
    )


def test_archiving_rejects_topics_without_offsets(job):
    with pytest.raises(ValueError, match="needs offsets"):
        start_archiving(
            job, open_trip_topics(job.spark, job.path("topics")), job.path("archive")
        )
