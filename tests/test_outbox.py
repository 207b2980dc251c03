"""Test outbox buffering and batched publishing with synthetic messages."""

from __future__ import annotations

import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from curbpulse.sources.topics import open_topic
from curbpulse.storage import SharedPath
from curbpulse.streaming.outbox import Outbox
from tests.support import to_multiset


class OutboxHarness:
    """Test harness for an outbox and its topic. Each payload is its ``row_no`` cast to a string."""

    def __init__(self, spark, base_dir, staged=True):
        self.spark = spark
        self.folder = base_dir
        self.sent = set()
        self.topic = open_topic(spark, str(base_dir), "topic")
        self.staging = self.topic.staging_folder() if staged else None
        self.restart()

    def restart(self):
        is_sent = self.sent.__contains__
        self.outbox = Outbox(
            self.spark, str(self.folder / "outbox"), is_sent, self.staging
        )

    def add(self, row_numbers, size):
        df = self.spark.createDataFrame(
            [(row_no,) for row_no in row_numbers], "row_no BIGINT"
        )
        self.outbox.add(
            df, F.col("row_no").cast("string"), "load", len(row_numbers), size
        )

    def send(self, most=1000):
        while len(self.sent) < most and (batch := self.outbox.next_portion()):
            self.topic.append(batch.messages, batch.label)
            self.sent.add(batch.label)
        return to_multiset(
            self.topic.read_batches().selectExpr(
                "int(right(label, 4))", "bigint(payload)"
            )
        )


@pytest.mark.parametrize("staged", [True, False])
@pytest.mark.parametrize(
    ("row_numbers", "portions"),
    [
        ([], []),
        ([2**63 - 1, 0, -(2**63)], [(0, -(2**63)), (0, 0), (1, 2**63 - 1)]),
        ([5, 5, 1, 5, 5], [(0, 1), (0, 5), (1, 5), (1, 5), (2, 5)]),
        # Rows with a null row_no sort first and count toward the batch size, but are not sent.
        ([None, 8, None, 7, None], [(1, 7), (2, 8)]),
    ],
)
def test_edge_case_batches_match_with_and_without_staging(
    spark, tmp_path, staged, row_numbers, portions
):
    harness = OutboxHarness(spark, tmp_path, staged)
    harness.add(row_numbers, 2)
    assert harness.send() == to_multiset(portions)


def test_staged_messages_are_visible_and_timestamped_only_when_sent(spark, tmp_path):
    harness = OutboxHarness(spark, tmp_path)
    harness.add(range(4), 2)
    assert harness.topic.read().count() == 0
    for file in tmp_path.glob("topic/_staged/*/*/part-*"):
        os.utime(file, (1e9, 1e9))
    assert harness.send(most=1) == to_multiset([(0, 0), (0, 1)])
    (earliest_arrival,) = harness.topic.read().agg(F.min("arrived_at")).first()
    assert earliest_arrival.replace(tzinfo=UTC) > datetime.now(UTC) - timedelta(days=1)
    assert harness.send().total() == 4
    assert list(tmp_path.glob("topic/_staged/*")) == []


def test_retried_load_keeps_original_batch_size(spark, tmp_path):
    harness = OutboxHarness(spark, tmp_path)
    harness.add(range(7), 2)
    harness.send(most=1)
    harness.restart()
    harness.add(range(7), 3)
    assert harness.send() == to_multiset((row_no // 2, row_no) for row_no in range(7))


def test_uncommitted_load_uses_new_batch_size_after_restart(spark, tmp_path):
    harness = OutboxHarness(spark, tmp_path)
    with patch.object(SharedPath, "add_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        harness.add(range(7), 2)
    harness.restart()
    harness.add(range(7), 3)
    assert harness.send() == to_multiset((row_no // 3, row_no) for row_no in range(7))


def test_many_small_batches_skip_staging(spark, tmp_path):
    harness = OutboxHarness(spark, tmp_path)
    harness.add(range(1000), 1)
    assert not (tmp_path / "topic/_staged").exists()
    assert harness.send(most=2) == to_multiset([(0, 0), (1, 1)])


@pytest.mark.parametrize("rows_per_task", [100, 1000])
def test_large_sparse_load_stages_few_batches_per_task(spark, tmp_path, rows_per_task):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    harness = OutboxHarness(session, tmp_path)
    with (
        patch("curbpulse.operators.ordered.ROWS_PER_TASK", rows_per_task),
        patch("curbpulse.streaming.outbox.ROWS_PER_TASK", rows_per_task),
    ):
        harness.add([index << 20 for index in range(2000)], 20)
    files_per_task = Counter(
        file.name.split("-")[1] for file in tmp_path.glob("topic/_staged/*/*/part-*")
    )
    assert len(files_per_task) >= 8 and max(files_per_task.values()) < 25
    assert harness.send() == to_multiset(
        (index // 20, index << 20) for index in range(2000)
    )
