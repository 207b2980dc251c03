"""Start, checkpoint and stop a group of streaming queries as a single job."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, timedelta
from threading import Event
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbpulse.functions.times import format_interval
from curbpulse.operators.windows import tumbling_window_end
from curbpulse.session import defaults, is_local
from curbpulse.sinks.segments import SegmentStore
from curbpulse.sources.pace import RateLimit
from curbpulse.storage import SharedPath, new_folder
from curbpulse.streaming.clocks import (
    POLL_SECONDS,
    UNBOUNDED_LATENESS,
    ArrivalClock,
    Clock,
    WallClock,
    await_condition,
    heartbeat_stream,
)
from curbpulse.streaming.late_rows import LateRowOutput

T = TypeVar("T")
BatchWriter = Callable[[DataFrame, str], object]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_COMMON_STAGE_SETTINGS = {
    # Merge sessions before the shuffle so a hot key's rows do not all go to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # An idle stage would otherwise list its source folders a hundred times per second.
    "spark.sql.streaming.pollingDelay": "50ms",
    # With an isolated class loader, each query would compile and warm up its code from scratch.
    "spark.sql.artifact.isolation.enabled": "false",
}
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
_IDLE_POLLS = 100
# A folder topic assigns a batch's date just before the batch becomes visible. This margin covers
# that gap as well as clock skew.
_VISIBILITY_DELAY = timedelta(hours=6)


class NewStageError(RuntimeError):
    """Raised when a new stage would skip input that the job's existing stages have already read."""


@dataclass
class _Stage:
    """A running query that has processed all input available as of ``read_until``."""

    query: StreamingQuery
    catch_up: Callable[[StreamingQuery], object] = StreamingQuery.processAllAvailable
    close_windows: Callable[[StreamingQuery], object] = (
        StreamingQuery.processAllAvailable
    )
    stopping: Event = field(default_factory=Event)
    read_until: datetime | None = None
    first_batch: int | None = None

    def drain(self, close_windows: bool) -> None:
        started_at = datetime.now(UTC)
        (self.close_windows if close_windows else self.catch_up)(self.query)
        self.read_until = started_at

    def stop(self) -> None:
        self.stopping.set()
        self.query.stop()

    def watch(self, pace: RateLimit) -> None:
        """Advance ``read_until`` if the last micro-batch left no backlog (no rate limit or no new files)."""
        if (progress := self.query.lastProgress) is None:
            return
        # The first micro-batch after a restart may replay an old one and ignore newer input.
        self.first_batch = (
            progress.batchId if self.first_batch is None else self.first_batch
        )
        file_sources = [
            s for s in progress.sources if s.description.startswith("FileStreamSource")
        ]
        has_backlog = pace.is_limited and any(
            s.startOffset != s.endOffset for s in file_sources
        )
        if progress.batchId > self.first_batch and not has_backlog:
            self.read_until = datetime.fromisoformat(progress.timestamp)


class StreamJob:
    """A group of named streaming queries (*stages*) checkpointed under one folder.

    A job restarted with the same folder resumes where it stopped. Start each stage after its
    upstream stages, then call ``serve``, ``catch_up`` or ``finish``. Fully processed days of folder
    topics are pruned from file listings at startup, so restart long-running jobs periodically.

    Args:
        pace: rate limit for reading the sources.
        wall_clock: window by processing time instead of event time.
        lateness: how far a feed's arrival times may be out of order. Later rows go to a side output.
        input_complete: the sources will receive no more data, so no row is ever late.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        pace: RateLimit = RateLimit(),
        wall_clock: bool = False,
        lateness: timedelta = timedelta(minutes=30),
        input_complete: bool = False,
    ) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.pace = replace(pace, unread_since=self._first_unread_day())
        self.wall_clock = wall_clock
        self.lateness = lateness
        self.input_complete = input_complete
        self._clocks: dict[str, Clock] = {}
        self._late_rows: dict[str, LateRowOutput] = {}
        self._stages: dict[str, _Stage] = {}

    def __enter__(self) -> StreamJob:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def path(self, name: str) -> str:
        """Return the URI for an output inside the job's folder."""
        return (self.folder / name).uri

    def query(self, stage: str) -> StreamingQuery:
        return self._stages[stage].query

    def remember(self, stage: str, name: str, value: T) -> T:
        """Persist ``value`` on the stage's first start, and return that stored value on every start."""
        stage_path = self._saved(stage)
        stage_path.add_text(name, json.dumps(value))
        return json.loads((stage_path / name).read_text())

    def clock(
        self,
        stage: str,
        window_length: timedelta,
        *,
        lag: timedelta = timedelta(0),
        derived: bool = False,
        window_end: Column | None = None,
        late_folder: str | None = None,
    ) -> Clock:
        """Create and register the clock for a stage with windows of ``window_length``.

        ``lag`` is how far event times may trail arrival times. A ``derived`` stage reads, with no
        rate limit, the windows that an upstream stage emits in order. A row is late once its window
        has been emitted; pass ``window_end`` unless that is a tumbling window of ``window_length``.
        Late rows are written to ``late_folder``, which defaults to the job's ``late/<stage>``.
        """
        if self.wall_clock:
            self._clocks[stage] = WallClock(self.spark, window_length)
            return self._clocks[stage]
        waits_for_end = self.input_complete and (derived or self.pace.is_limited)
        lateness = timedelta(0) if derived else self.lateness + lag
        ticks_path = self._saved(stage) / "ticks"
        clock = ArrivalClock(
            ticks_path, UNBOUNDED_LATENESS if waits_for_end else lateness
        )
        if self.input_complete and not waits_for_end:
            # The first micro-batch reads all input, so it can include the end-of-input tick.
            clock.announce_end()
        checkpoint = self._saved(stage) / "checkpoint"
        # A first run over complete input reads everything before closing any window.
        if not derived and (checkpoint.exists() or not self.input_complete):
            end = (
                tumbling_window_end(window_length) if window_end is None else window_end
            )
            folder = late_folder or self.path(f"late/{stage}")
            self._late_rows[stage] = LateRowOutput(clock, end, checkpoint, folder)
        self._clocks[stage] = clock
        return clock

    def late_rows(self, stage: str) -> DataFrame:
        """Return the late rows from all runs of a live stage that uses the arrival clock."""
        return self._late_rows[stage].read()

    def start(
        self,
        stage: str,
        df: DataFrame,
        write: BatchWriter,
        *,
        mode: str = "append",
        large_state: bool = False,
    ) -> None:
        """Start a stage that calls ``write`` with each micro-batch and its label.

        A batch retried after a failure keeps its label, and labels sort in batch order.
        Set ``large_state`` if state grows with the input, to keep it in RocksDB instead of on the heap.
        """
        new_writer_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        writer_id = self.remember(stage, "writer", new_writer_id)
        late_output = self._late_rows.get(stage)
        if writer_id == new_writer_id and self.pace.unread_since:
            raise NewStageError(
                f"{stage} has joined the job; start it again to read all days"
            )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            label = f"{writer_id}-{batch_id:010d}"
            if late_output is None:
                write(batch, label)
            else:
                late_output.split(batch, batch_id, label, write)

        stream_writer = (
            (df if late_output is None else late_output.beside(df))
            .writeStream.queryName(f"{stage}-{writer_id}")
            .outputMode(mode)
            .option("checkpointLocation", (self._saved(stage) / "checkpoint").uri)
            .trigger(processingTime=format_interval(self.pace.interval))
            .foreachBatch(write_batch)
        )
        clock = self._clocks.get(stage)
        drain_callbacks = (clock.catch_up, clock.close_windows) if clock else ()
        with defaults(self.spark, self._defaults(large_state)):
            self._stages[stage] = _Stage(stream_writer.start(), *drain_callbacks)

    def repeat(
        self, stage: str, step: Callable[[], object], has_work: Callable[[], bool]
    ) -> None:
        """Start a stage that calls ``step`` once per trigger interval while there is work."""
        stop_event = Event()

        def run_step(_heartbeat: DataFrame, _label: str) -> None:
            if has_work():
                step()
            # Polling here is far cheaper than running a series of empty micro-batches.
            for _ in range(_IDLE_POLLS):
                if has_work() or stop_event.wait(POLL_SECONDS):
                    break

        def catch_up(query: StreamingQuery) -> None:
            await_condition(query, lambda: not has_work())

        self.start(stage, heartbeat_stream(self.spark), run_step)
        self._stages[stage] = _Stage(self.query(stage), catch_up, catch_up, stop_event)

    def append_to(
        self, stage: str, df: DataFrame, folder: str, *, large_state: bool = False
    ) -> SegmentStore:
        """Start a stage that appends each row exactly once to a folder of Parquet files."""
        output = SegmentStore(self.spark, folder, df.schema)
        self.start(stage, df, output.append, large_state=large_state)
        return output

    def catch_up(self) -> None:
        """Process all available input. Windows that could still receive rows stay open."""
        for stage in self._stages.values():
            stage.drain(close_windows=False)
        self._note_progress()

    def finish(self) -> None:
        """Process all input, close every window and stop. Use this once the feeds have ended."""
        for stage in self._stages.values():
            stage.drain(close_windows=True)
            stage.stop()

    def serve(
        self,
        check_every: timedelta = timedelta(seconds=10),
        for_at_most: timedelta = timedelta.max,
    ) -> bool:
        """Run until a stage terminates, raising its error if it failed. Return True on timeout."""
        stages = self._stages.values()
        started_at = datetime.now(UTC)
        while all(stage.query.isActive for stage in stages):
            if datetime.now(UTC) - started_at >= for_at_most:
                return True
            time.sleep(check_every.total_seconds())
            for stage in stages:
                stage.watch(self.pace)
            self._note_progress()
        for stage in stages:
            if error := stage.query.exception():
                raise error
        return False

    def stop(self) -> None:
        for stage in self._stages.values():
            stage.stop()

    def _note_progress(self) -> None:
        """Persist each stage's resume date: the first day it may not have read in full."""
        for name, stage in self._stages.items():
            if stage.read_until is not None:
                day = (stage.read_until - _VISIBILITY_DELAY).date().isoformat()
                (self._saved(name) / "unread-since").add_text(day, day)

    def _first_unread_day(self) -> date | None:
        """Return the earliest resume date of all stages ever run in this folder, or None if any lacks one."""
        stage_paths = (self.folder / "progress").children()
        stage_markers = [
            (stage_path / "unread-since").children() for stage_path in stage_paths
        ]
        if not stage_markers or not all(stage_markers):
            return None
        return min(
            date.fromisoformat(markers[-1].read_text()) for markers in stage_markers
        )

    def _saved(self, stage: str) -> SharedPath:
        return self.folder / "progress" / stage

    def _defaults(self, large_state: bool) -> dict[str, str]:
        settings = dict(_COMMON_STAGE_SETTINGS)
        if large_state:
            settings |= _ROCKSDB_STATE_SETTINGS
        if self.folder.file_system.getScheme() == "file":
            # On a mounted folder, the default checkpoint manager spawns several processes per rename.
            settings |= _MOUNTED_CHECKPOINT_SETTINGS
        if is_local(self.spark):
            cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(cores)
        return settings


@contextmanager
def replay(
    spark: SparkSession, *, pace: RateLimit = RateLimit(), wall_clock: bool = False
) -> Iterator[StreamJob]:
    """Yield a job over complete input in a new folder, and run it to completion on exit."""
    folder = new_folder(spark, "replay")
    with StreamJob(
        spark, folder, pace=pace, wall_clock=wall_clock, input_complete=True
    ) as job:
        yield job
        job.finish()
