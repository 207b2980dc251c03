"""Capture rows that arrive after their window was emitted, which Spark would silently drop.

A copy of the input bypasses the window operators in the same micro-batch. It is compared with the
exact watermark those operators used, read from Spark's checkpoint. Each row is therefore either
aggregated or written to the side output, even across restarts.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.operators.combine import union_all
from curbpulse.operators.windows import TIME_COLUMN
from curbpulse.sinks.segments import SegmentStore
from curbpulse.storage import SharedPath, cached
from curbpulse.streaming.clocks import ArrivalClock

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LateRowOutput:
    """Side output for a stage's late rows. ``window_end`` is each row's window end, in microseconds."""

    clock: ArrivalClock
    window_end: Column
    checkpoint: SharedPath
    folder: str

    def beside(self, results: DataFrame) -> DataFrame:
        """Union the stage's results with all of its input rows into a single stream."""
        timestamped = union_all(self.clock.stamped)
        inputs = timestamped.select(
            F.struct(*self._rows().columns).alias("row"), self.window_end.alias("end")
        )
        return union_all([results.select(F.struct("*").alias("result")), inputs])

    def split(
        self,
        batch: DataFrame,
        batch_id: int,
        label: str,
        write: Callable[[DataFrame, str], object],
    ) -> None:
        """Split a micro-batch from ``beside``: store the late rows and pass the results to ``write``."""
        is_result = F.col("result").isNotNull()
        output = self._output()
        with cached(
            batch.filter(is_result | (F.col("end") <= self._watermark(batch_id)))
        ) as filtered:
            output.append(filtered.filter(~is_result).select("row.*"), label)
            write(filtered.filter(is_result).select("result.*"), label)
        if output.has(label):
            logger.warning(
                "rows for closed windows were set aside in %s/%s", self.folder, label
            )

    def read(self) -> DataFrame:
        return self._output().read()

    def _rows(self) -> DataFrame:
        return union_all(self.clock.stamped).drop(TIME_COLUMN)

    def _output(self) -> SegmentStore:
        return SegmentStore(self.checkpoint.spark, self.folder, self._rows().schema)

    def _watermark(self, batch_id: int) -> int:
        """Return the late-row cutoff in microseconds, which is the previous micro-batch's watermark."""
        if batch_id == 0:
            return 0
        offset_log = self.checkpoint / f"offsets/{batch_id - 1}"
        _version, metadata, *_ = offset_log.read_text().splitlines()
        return json.loads(metadata)["batchWatermarkMs"] * 1000
