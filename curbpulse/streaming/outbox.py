"""Buffer a feed's messages and send them in order, with a limit on messages per batch.

A file source reads whole files regardless of size. The executors therefore first number and persist
each micro-batch's messages as a *load*, which is then sent one *chunk* (``portion``) at a time.

Where possible, a load is *staged*: written in the topic's file format with one folder per chunk, so
sending requires no reads. Otherwise it is written as one table, which is queried for each chunk.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.operators.ordered import ROWS_PER_TASK, aggregate_preceding
from curbpulse.session import defaults
from curbpulse.sinks.segments import write_segment
from curbpulse.storage import StagingPath, SharedPath

# Keep pages small: a chunk reads at least one page per file, and a large load has many files.
_STAGING_WRITE_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": "1000"}
# A staging task keeps one file open per chunk, so loads with many small chunks use a table instead.
_CHUNKS_PER_TASK = 64
# Without concurrent writers, Spark would sort each task's payloads by chunk. The margin allows for skew.
_STAGING_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(4 * _CHUNKS_PER_TASK)
}


class MessageChunk(NamedTuple):
    """A chunk of ``size`` messages. Its label has the form ``<load label>-<chunk index>``."""

    label: str
    size: int
    messages: DataFrame | SharedPath


class Outbox:
    """A folder-backed queue of loads. ``is_sent`` checks by label whether a chunk has been sent.

    Progress is not recorded anywhere else, so a restart resumes from the first unsent chunk.
    ``staging`` is the destination topic's ``staging_folder``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        is_sent: Callable[[str], bool],
        staging: SharedPath | None = None,
    ) -> None:
        self._loads, self._notes = (
            SharedPath(spark, folder) / name for name in ("loads", "notes")
        )
        self._is_sent = is_sent
        self._staging = staging
        self._waiting = deque(
            manifest.hadoop_path.getName() for manifest in self._notes.children()
        )
        self._written: dict[str, StagingPath] = {}

    def add(
        self,
        messages: DataFrame,
        payload: Column,
        label: str,
        count: int,
        chunk_size: int,
    ) -> None:
        """Store ``count`` messages ordered by ``row_no``. A retry keeps the original chunks.

        ``payload`` builds each message's text after numbering, to avoid shuffling the text.
        """
        if (self._notes / label).exists():
            return
        chunks_per_task = min(count, ROWS_PER_TASK) / chunk_size
        is_staged = self._staging is not None and chunks_per_task <= _CHUNKS_PER_TASK
        # Without range partitioning, a task may receive rows from every chunk.
        range_partitioned = is_staged and count / chunk_size > _CHUNKS_PER_TASK
        unit_counts = messages.withColumn("place", F.lit(1))
        numbered = aggregate_preceding(
            unit_counts, [], "row_no", {"place": F.sum}, in_ranges=range_partitioned
        )
        load = numbered.select(
            F.zeroifnull("place").alias("place"), payload.alias("payload")
        )
        if is_staged:
            self._written[label] = self._stage(load, label, chunk_size)
        else:
            self._written[label] = write_segment(
                load, self._loads.uri, label, **_STAGING_WRITE_OPTIONS
            )
        self._notes.add_text(label, json.dumps([count, chunk_size]))
        self._waiting.append(label)

    def has_loads(self) -> bool:
        return bool(self._waiting)

    def next_portion(self) -> MessageChunk | None:
        while self._waiting:
            if chunk := self._first_unsent(self._waiting[0]):
                return chunk
            if load_path := self._written.pop(self._waiting.popleft(), None):
                load_path.discard()
        return None

    def _stage(self, load: DataFrame, label: str, size: int) -> StagingPath:
        lines = load.selectExpr(f"place DIV {size} AS portion", "payload")
        with defaults(load.sparkSession, _STAGING_SETTINGS):
            return write_segment(
                lines,
                self._staging.uri,
                _staged_name(label, size),
                "text",
                partitionBy="portion",
            )

    def _first_unsent(self, load_label: str) -> MessageChunk | None:
        def format_label(index: int) -> str:
            return f"{load_label}-{index:010d}"

        count, size = json.loads((self._notes / load_label).read_text())
        chunk_indices = range(math.ceil(count / size))
        index = bisect_left(
            chunk_indices, True, key=lambda i: not self._is_sent(format_label(i))
        )
        if index not in chunk_indices:
            return None
        start = index * size
        end = min((index + 1) * size, count)
        if (
            self._staging
            and (staged_path := self._staging / _staged_name(load_label, size)).exists()
        ):
            return MessageChunk(
                format_label(index), end - start, staged_path / f"portion={index}"
            )
        reader = self._loads.spark.read.schema("place BIGINT, payload STRING")
        messages = reader.parquet((self._loads / load_label).uri)
        in_chunk = F.col("place").between(start, end - 1)
        return MessageChunk(format_label(index), end - start, messages.filter(in_chunk))


def _staged_name(load_label: str, chunk_size: int) -> str:
    """Include the chunk size, as a job may crash before recording a load and restart with another rate limit."""
    return f"{load_label}-by-{chunk_size}"
