"""Clocks assign each streaming row its window timestamp and control when windows close.

Spark closes a window when the watermark passes it, and the watermark only advances when rows arrive.
Each clock therefore injects heartbeat rows (*ticks*) and filters them out after the watermark operator.
"""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from curbpulse.functions.times import format_interval
from curbpulse.operators.combine import union_all
from curbpulse.operators.windows import TIME_COLUMN, with_window_time
from curbpulse.storage import SharedPath

# Exceeds the gap between any two timestamps with four-digit years. The final tick is later still.
UNBOUNDED_LATENESS = timedelta(days=10_000 * 366)
_END_OF_TIME = "+30000-01-01T00:00:00Z"
POLL_SECONDS = 0.05

T = TypeVar("T")


class Clock(ABC):
    """Timestamp and watermark strategy for one windowed streaming query."""

    @abstractmethod
    def stamp(
        self, streams: Iterable[DataFrame], time_col: str = "arrived_at"
    ) -> DataFrame:
        """Return the union of the streams with a window timestamp and a watermark."""

    @abstractmethod
    def catch_up(self, query: StreamingQuery) -> None:
        """Block until the query has read all currently available records."""

    @abstractmethod
    def close_windows(self, query: StreamingQuery) -> None:
        """Catch up, then block until the query has emitted every non-empty window."""


class ArrivalClock(Clock):
    """Event-time clock: the same input always produces the same windows.

    A window closes when *every* stream is ``lateness`` past it, so a lagging feed loses no data.
    With ``UNBOUNDED_LATENESS``, rows may arrive in any order. ``stamped`` holds the timestamped
    streams before watermarking, so the job can capture late rows.
    """

    def __init__(self, ticks_path: SharedPath, lateness: timedelta) -> None:
        self.stamped: list[DataFrame] = []
        self._ticks = ticks_path
        self._lateness = lateness
        ticks_path.make_folder()

    def stamp(
        self, streams: Iterable[DataFrame], time_col: str = "arrived_at"
    ) -> DataFrame:
        lines = self._ticks.spark.readStream.text(self._ticks.uri)
        ticks = _as_ticks(lines, F.col("value").cast("timestamp"))
        feeds = [with_window_time(stream, time_col) for stream in streams]
        delay = format_interval(self._lateness)
        self.stamped += feeds
        return _without_ticks(
            union_all([f, ticks]).withWatermark(TIME_COLUMN, delay) for f in feeds
        )

    def announce_end(self) -> None:
        """Signal end of input: all windows close after the next micro-batch, and further rows are late."""
        self._ticks.add_text("end", _END_OF_TIME)

    def catch_up(self, query: StreamingQuery) -> None:
        query.processAllAvailable()

    def close_windows(self, query: StreamingQuery) -> None:
        self.catch_up(query)
        self.announce_end()
        self.catch_up(query)


class WallClock(Clock):
    """Processing-time clock: rows get their micro-batch's timestamp, so no row is ever late.

    One tick per micro-batch closes windows on time while the feeds are idle. Keep the trigger
    interval well below ``window_length``.
    """

    def __init__(self, spark: SparkSession, window_length: timedelta) -> None:
        self._ticks = _as_ticks(heartbeat_stream(spark), F.now())
        self._length = window_length

    def stamp(
        self, streams: Iterable[DataFrame], time_col: str = "arrived_at"
    ) -> DataFrame:
        df = union_all(streams).withColumn(TIME_COLUMN, F.now())
        return _without_ticks(
            [union_all([df, self._ticks]).withWatermark(TIME_COLUMN, "0 seconds")]
        )

    def catch_up(self, query: StreamingQuery) -> None:
        self._next_idle_time(query)

    def close_windows(self, query: StreamingQuery) -> None:
        idle_time = self._next_idle_time(query)
        window_end = (
            idle_time + (datetime.fromtimestamp(0, UTC) - idle_time) % self._length
        )
        _await_batch(
            query,
            lambda p: datetime.fromisoformat(p.eventTime["watermark"]) >= window_end,
        )

    @staticmethod
    def _next_idle_time(query: StreamingQuery) -> datetime:
        """Wait for the next micro-batch that reads only its tick, and return its start time."""
        now = datetime.now(UTC)
        # The first micro-batch after a restart may replay an old one and ignore newer input.
        first_batch_id = _await_batch(query, lambda _: True).batchId

        def is_idle(progress: StreamingQueryProgress) -> bool:
            active_sources = sum(
                source.startOffset != source.endOffset for source in progress.sources
            )
            is_new = (
                progress.batchId > first_batch_id
                and datetime.fromisoformat(progress.timestamp) > now
            )
            return is_new and active_sources == 1

        return datetime.fromisoformat(_await_batch(query, is_idle).timestamp)


def heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream of one row per micro-batch, so a query keeps triggering without other input."""
    return spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )


def _as_ticks(df: DataFrame, timestamp: Column) -> DataFrame:
    return df.select(timestamp.alias(TIME_COLUMN), F.lit(True).alias("is_tick"))


def _without_ticks(streams: Iterable[DataFrame]) -> DataFrame:
    # Spark would push a plain filter below the watermark operator, which would then never see a tick.
    # The nondeterministic spark_partition_id() blocks pushdown of this and all downstream filters.
    return (
        union_all(streams)
        .filter("is_tick IS NULL OR spark_partition_id() < 0")
        .drop("is_tick")
    )


def await_condition(query: StreamingQuery, condition: Callable[[], T]) -> T:
    """Poll ``condition`` and return its first truthy result. Raise if the query terminates first."""
    while query.isActive:
        if value := condition():
            return value
        time.sleep(POLL_SECONDS)
    raise query.exception() or RuntimeError(f"{query.name} was stopped")


def _await_batch(
    query: StreamingQuery, predicate: Callable[[StreamingQueryProgress], bool]
) -> StreamingQueryProgress:
    def get_matching_progress() -> list[StreamingQueryProgress]:
        return [
            progress
            for progress in [query.lastProgress]
            if progress is not None and predicate(progress)
        ]

    return await_condition(query, get_matching_progress)[0]
