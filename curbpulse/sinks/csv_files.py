"""Headerless CSV output for consumers that use neither Spark nor the topics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from curbpulse.operators.messages import SQL_TIME_FORMAT
from curbpulse.sinks.segments import write_segment
from curbpulse.storage import SharedPath

ROLLING_COUNTS_SCHEMA = """
    window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ,
    pickup_location_id BIGINT, pickup_count BIGINT"""

_SAMPLE_RECORD = "2024-01-01 00:00:00,2024-01-01 00:10:00,100,10000\n"


@dataclass(frozen=True)
class RollingCountsSink:
    """A CSV sink for window counts that rolls files by size and age.

    Spark limits files by row count, so ``max_bytes`` is converted using the nearly fixed record
    width. Files never span micro-batches, so ``max_age`` bounds the interval between batches.
    """

    spark: SparkSession
    path: str
    writers: int = 4
    max_bytes: int = 128 * 1024 * 1024
    max_age: timedelta = timedelta(hours=1)

    def create(self) -> None:
        SharedPath(self.spark, self.path).make_folder()

    def append(self, counts: DataFrame, label: str) -> None:
        write_segment(
            counts.repartition(self.writers, "window_start", "pickup_location_id"),
            self.path,
            label,
            "csv",
            timestampNTZFormat=SQL_TIME_FORMAT,
            maxRecordsPerFile=max(1, self.max_bytes // len(_SAMPLE_RECORD)),
        )

    def read(self) -> DataFrame:
        reader = self.spark.read.option("timestampNTZFormat", SQL_TIME_FORMAT)
        return reader.csv(
            self.path,
            schema=ROLLING_COUNTS_SCHEMA,
            mode="FAILFAST",
            recursiveFileLookup=True,
        )
