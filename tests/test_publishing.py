"""Tests for publishing CSV files to topics, using synthetic rows, some deliberately malformed."""

from __future__ import annotations

import json
import os
from operator import itemgetter
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from curbpulse.feeds import FHV, GREEN
from curbpulse.functions.times import SECOND
from curbpulse.jobs.publishing import PublishCounts, publish_files
from curbpulse.jobs.quarantine import validate_deliveries
from curbpulse.operators.messages import LOCATION_SCHEMA, decode
from curbpulse.sources.pace import RateLimit
from curbpulse.sources.topics import JsonLinesTopic, open_topic, open_trip_topics
from curbpulse.sources.trip_csv import stream_deliveries, stream_trip_csv
from curbpulse.streaming.job import StreamJob
from curbpulse.streaming.publishing import start_delivery_publishing, start_publishing
from tests.support import to_multiset
from tests.tables import (
    FHV_HEADER,
    FHV_LINE,
    make_delivery,
    make_fhv_row,
    make_green_row,
    add_sequence_numbers,
    write_csv,
)


def messages(spark, address, feed) -> list[dict]:
    records = open_topic(spark, str(address), feed.topic).read().collect()
    return [json.loads(record.payload) for record in records]


def read_parquet_dir(spark, path):
    return spark.read.parquet(str(path), recursiveFileLookup=True)


def test_rows_are_published_skipped_or_quarantined_regardless_of_column_order(
    spark, tmp_path
):
    base_code = ' b1 "Müller", \\ & Co\nLtd '
    rows = [
        make_fhv_row(
            dispatching_base_num=base_code,
            affiliated_base_number=None,
            pulocationid=" +07",
        ),
        make_fhv_row(pulocationid="", pickup_datetime="never"),
        make_fhv_row(pulocationid=" ", dropoff_datetime="2024-02-30 00:00:00"),
    ]
    input_path = write_csv(tmp_path / "in/fhv.csv.gz", FHV.header[::-1], rows)
    counts = publish_files(spark, FHV, input_path, str(tmp_path), str(tmp_path / "bad"))
    assert counts == PublishCounts(
        rows_read=3, rows_skipped=1, rows_rejected=1, rows_published=1
    )
    assert messages(spark, tmp_path, FHV) == [
        {
            "pickup_location_id": 7,
            "dispatch_num": base_code,
            "pickup_datetime": "2024-03-10T02:10:00",
            "dropoff_datetime": "2024-03-10T02:30:00",
            "affiliated_num": "",
        }
    ]
    columns = ("pulocationid", "bad_field", "bad_field_count")
    quarantined_df = read_parquet_dir(spark, tmp_path / "bad").select(*columns)
    assert to_multiset(quarantined_df) == to_multiset([(" ", "dropoff_datetime", 2)])


def test_green_message_has_expected_field_types_and_order(spark, tmp_path):
    input_path = write_csv(
        tmp_path / "in/green.csv.gz",
        GREEN.header,
        [make_green_row(trip_distance=".00")],
    )
    publish_files(spark, GREEN, input_path, str(tmp_path), quarantine=None)
    (message,) = messages(spark, tmp_path, GREEN)
    assert json.dumps(message) == (
        '{"pickup_location_id": 7, "passenger_count": 1, "vendor_id": "2", '
        '"pickup_datetime": "2024-03-10T02:10:00", "dropoff_datetime": "2024-03-10T02:30:00", '
        '"trip_distance": 0.0, "tip_amount": 2.0, "fare_amount": 10.0}'
    )


def test_strict_mode_fails_on_rejected_row_and_publishes_nothing(spark, tmp_path):
    rows = [make_fhv_row(), make_fhv_row(pulocationid="7.0")]
    input_path = write_csv(tmp_path / "in/a.csv.gz", FHV.header, rows)
    with pytest.raises(PySparkException, match="rejected fhv row.*7.0"):
        publish_files(spark, FHV, input_path, str(tmp_path), quarantine=None)
    assert messages(spark, tmp_path, FHV) == []


def test_header_missing_required_column_is_rejected(spark, tmp_path):
    input_path = write_csv(tmp_path / "in/a.csv.gz", FHV.columns, [make_fhv_row()])
    with pytest.raises(ValueError, match="PUlocationID"):
        publish_files(spark, FHV, input_path, str(tmp_path), quarantine=None)


def start_feeds(job, input_paths):
    streams = {
        feed: stream_trip_csv(job.spark, path, feed, job.pace)
        for feed, path in input_paths.items()
    }
    topics = open_trip_topics(job.spark, job.path("topics"))
    return start_publishing(job, streams, topics, job.path("bad"), job.path("ledger"))


def test_max_files_limits_each_micro_batch(spark, tmp_path):
    for name in "abc":
        input_path = write_csv(
            tmp_path / f"in/{name}.csv.gz", FHV.header, [make_fhv_row()] * 2
        )
    with StreamJob(spark, str(tmp_path / "job"), pace=RateLimit(max_files=1)) as job:
        audit_log = start_feeds(job, {FHV: input_path})
        job.catch_up()
    assert to_multiset(audit_log.read()) == to_multiset([("fhv", 2, 0, 0, 2)] * 3)


def test_max_records_splits_large_file_into_ordered_batches_across_restart(
    spark, tmp_path
):
    rows = [
        make_fhv_row(pulocationid=value) for i in range(500) for value in (str(i), "")
    ]
    input_path = write_csv(
        tmp_path / "in/all.csv.gz", FHV.header, [*rows, make_fhv_row(pulocationid="x")]
    )
    original_append = JsonLinesTopic.append
    cumulative_counts = []

    def fail_after_third_append(topic, messages, label):
        original_append(topic, messages, label)
        cumulative_counts.append(topic.read().count())
        if len(cumulative_counts) == 3:
            raise OSError("lost")

    def run_job():
        with StreamJob(
            spark, str(tmp_path / "job"), pace=RateLimit(max_records=100)
        ) as job:
            audit_log = start_feeds(job, {FHV: input_path})
            job.catch_up()
        return audit_log.read(), open_topic(spark, job.path("topics"), FHV.topic)

    with patch.object(JsonLinesTopic, "append", fail_after_third_append):
        with pytest.raises(StreamingQueryException, match="lost"):
            run_job()
        audit_df, topic = run_job()
    assert cumulative_counts == [100, 200, 300, 300, 400, 500]
    assert to_multiset(audit_df) == {
        ("fhv", 100, 0, 0, 100): 5,
        ("fhv", 501, 500, 1, 0): 1,
    }
    batches_df = decode(topic.read_batches(), LOCATION_SCHEMA)
    location_batches_df = batches_df.selectExpr(
        "pickup_location_id", "int(right(label, 3))"
    )
    assert to_multiset(location_batches_df) == to_multiset(
        (i, i // 100) for i in range(500)
    )


def test_audit_log_records_per_batch_counts_for_varying_batch_sizes(spark, tmp_path):
    input_path = write_csv(tmp_path / "in/a.csv.gz", FHV.header, [make_fhv_row()] * 7)
    write_csv(staged_file := tmp_path / "b.csv.gz", FHV.header, [make_fhv_row()] * 8)
    with StreamJob(spark, str(tmp_path / "job"), pace=RateLimit(max_records=3)) as job:
        audit_log = start_feeds(job, {FHV: input_path})
        job.catch_up()
        staged_file.rename(tmp_path / "in/b.csv.gz")
        job.catch_up()
    rows = audit_log.read().orderBy("_metadata.file_path").collect()
    assert rows == [("fhv", size, 0, 0, size) for size in (3, 3, 1, 3, 3, 2)]


def test_source_rejects_unsupported_rate_limit(spark, tmp_path):
    with pytest.raises(ValueError, match="taken whole"):
        open_topic(spark, str(tmp_path), "any").read_stream(RateLimit(max_records=5))
    with pytest.raises(ValueError, match="no files"):
        open_topic(spark, "kafka://broker.example", "any").read_stream(
            RateLimit(max_files=5)
        )


@pytest.mark.parametrize("way", ["batch", "live", "deliveries"])
def test_each_file_is_parsed_with_its_own_header_and_published_once(
    spark, tmp_path, way
):
    base_codes = ["a\r\nb", "a\nb\r", "plain"]
    rows = [
        make_fhv_row(dispatching_base_num=code, affiliated_base_number=code)
        for code in base_codes
    ]
    write_csv(tmp_path / "in/[a] 1%.csv.gz", FHV.header, rows)
    input_path = write_csv(
        tmp_path / "in/b.csv.gz", ["long\n" * 2000, *FHV.header[::-1]], rows
    )
    (tmp_path / "in/c.csv").write_text(f"PUlocationID,{FHV_HEADER}\n9,{FHV_LINE}")
    (tmp_path / "in/empty.csv").touch()
    for _ in range(2):
        with StreamJob(spark, str(tmp_path / "job")) as job:
            if way == "batch":
                publish_files(
                    spark, FHV, input_path, job.path("topics"), job.path("bad")
                )
            elif way == "live":
                start_feeds(job, {FHV: input_path})
            else:
                topics = open_trip_topics(spark, job.path("topics"))
                deliveries = stream_deliveries(spark, {FHV: input_path}, job.pace)
                start_delivery_publishing(job, deliveries, topics, job.path("bad"))
            job.catch_up()
    get_fields = itemgetter("pickup_location_id", "dispatch_num", "affiliated_num")
    expected = [(7, code, code) for code in base_codes * 2] + [(7, "B1", "B2")]
    assert to_multiset(
        map(get_fields, messages(spark, job.path("topics"), FHV))
    ) == to_multiset(expected)


def test_file_with_old_modification_time_is_published(spark, tmp_path):
    input_path = write_csv(tmp_path / "in/new.csv.gz", FHV.header, [make_fhv_row()])
    write_csv(backlog_file := tmp_path / "backlog.csv.gz", FHV.header, [make_fhv_row()])
    os.utime(backlog_file, (1e9, 1e9))
    with StreamJob(spark, str(tmp_path / "job")) as job:
        start_feeds(job, {FHV: input_path})
        job.catch_up()
        backlog_file.rename(tmp_path / "in/old.csv.gz")
        job.catch_up()
    assert len(messages(spark, job.path("topics"), FHV)) == 2


def test_feed_failure_fails_job_and_stops_other_feed(spark, tmp_path):
    input_paths = {
        FHV: write_csv(tmp_path / "fhv/a.csv.gz", FHV.header, [make_fhv_row()]),
        GREEN: write_csv(
            tmp_path / "green/a.csv.gz", GREEN.header[2:], [make_green_row()]
        ),
    }
    with pytest.raises(StreamingQueryException), StreamJob(
        spark, str(tmp_path / "job")
    ) as job:
        start_feeds(job, input_paths)
        job.serve(check_every=SECOND / 10)
    assert not job.query("publish-fhv").isActive


def test_unusable_deliveries_and_rejected_records_are_quarantined(
    spark, add_rows, tmp_path
):
    files = [
        make_delivery(f"{FHV_HEADER}\n{FHV_LINE}\n{FHV_HEADER}\n"),
        make_delivery(FHV_HEADER.replace("PUlocationID", "PULocationID")),
        make_delivery(FHV_HEADER, feed="yellow"),
    ]
    deliveries = add_rows(
        trip_files=add_sequence_numbers(files, "delivery_id")
    ).deliveries()
    assert validate_deliveries(deliveries, str(tmp_path), "a").count() == 1
    unusable_df = read_parquet_dir(spark, tmp_path / "unusable").select(
        "delivery_id", "reason"
    )
    assert to_multiset(unusable_df) == to_multiset(
        [(3, "header lacks PUlocationID"), (6, "unknown feed")]
    )
    columns = ("delivery_id", "record_no", "record")
    rejected_df = read_parquet_dir(spark, tmp_path / "rejected").select(*columns)
    assert to_multiset(rejected_df) == to_multiset([(0, 2, FHV_HEADER)])


def test_kafka_address_maps_to_connector_options(spark):
    topic = open_topic(spark, "kafka://broker.example:9092", FHV.topic)
    servers = {"kafka.bootstrap.servers": "broker.example:9092"}
    assert topic.source_options() == {**servers, "subscribe": "fhv-trips"}
    assert topic.sink_options() == {
        **servers,
        "kafka.linger.ms": "200",
        "topic": "fhv-trips",
    }
    assert topic.stream_options(RateLimit(), None) == {"startingOffsets": "earliest"}
    assert topic.stream_options(RateLimit(max_records=9), 5) == {
        "startingOffsets": '{"fhv-trips": {"0": 5}}',
        "maxOffsetsPerTrigger": "9",
    }


def test_connector_options_include_client_settings_and_all_partition_offsets(spark):
    topic = open_topic(spark, "kafka://broker.example?group.id=trips&partitions=2", "t")
    assert topic.source_options()["kafka.group.id"] == "trips"
    assert topic.stream_options(RateLimit(), 5) == {
        "startingOffsets": '{"t": {"0": 5, "1": 5}}'
    }
    assert topic.stream_options(RateLimit(), {0: 1, 1: 8}) == {
        "startingOffsets": '{"t": {"0": 1, "1": 8}}'
    }


def test_message_offsets_are_unique_across_kafka_partitions(spark):
    kafka_df = spark.range(2).selectExpr(
        "int(id) AS partition",
        "5L AS offset",
        "now() AS timestamp",
        "binary('{}') AS value",
    )
    records_df = kafka_df.selectExpr(
        *open_topic(spark, "kafka://broker.example", "any").record_sql
    )
    assert to_multiset(records_df.select("msg_offset", "payload")) == to_multiset(
        [(5, "{}"), (2**48 + 5, "{}")]
    )
