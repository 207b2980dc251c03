"""Snapshots of small results that a stream fully overwrites, such as totals for a spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbpulse.sinks.segments import write_segment
from curbpulse.storage import StagingPath, SharedPath


class SnapshotStore:
    """A directory with one subdirectory per snapshot; the one whose name sorts last is current.

    New snapshots are published atomically. Each run deletes only the older snapshots that it wrote.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ) -> None:
        self.folder = SharedPath(spark, path)
        self.schema = schema
        self.file_format = file_format
        self._previous: StagingPath | None = None

    def replace(self, rows: DataFrame, label: str) -> None:
        snapshot = write_segment(
            rows, self.folder.uri, label, self.file_format, keep_empty=True
        )
        if self._previous is not None:
            self._previous.discard()
        self._previous = snapshot

    def read(self) -> DataFrame:
        latest_paths = [snapshot.uri for snapshot in self.folder.children()[-1:]]
        return self.folder.spark.read.load(
            latest_paths, format=self.file_format, schema=self.schema
        )
