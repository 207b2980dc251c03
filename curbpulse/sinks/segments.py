"""Append-only directories with exactly-once batch writes.

Each batch is written to a hidden staging directory, then renamed to a *segment*: a subdirectory
named after the batch label. Readers therefore see only complete files, concurrent writers can share
a directory, and retrying a batch after a failure is idempotent. Like Spark's streaming checkpoints,
this requires a file system with atomic renames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbpulse.storage import StagingPath, SharedPath


def new_batch_label() -> str:
    """Generate a unique label for a batch that is never retried."""
    return uuid.uuid4().hex


def write_segment(
    rows: DataFrame,
    folder: str,
    label: str,
    file_format: str = "parquet",
    keep_empty: bool = False,
    **options: object,
) -> StagingPath:
    """Write ``rows`` as a segment of ``folder``, unless a segment named ``label`` already exists.

    Empty batches are discarded unless ``keep_empty`` is set.
    """
    staging, has_rows = write_staged(rows, folder, file_format, **options)
    if has_rows or keep_empty:
        staging.publish(label)
    else:
        staging.discard()
    return staging


def write_staged(
    rows: DataFrame, folder: str, file_format: str, **options: object
) -> tuple[StagingPath, bool]:
    """Stage ``rows`` for ``folder`` and return the staging path and whether any rows were written.

    Retried batches are also written: a stateful stream must run each batch to commit its state.
    """
    staging = StagingPath(SharedPath(rows.sparkSession, folder))
    observation = Observation()
    observed_rows = rows.observe(observation, F.count("*").alias("rows"))
    observed_rows.write.save(staging.path.uri, file_format, **options)
    return staging, observation.get["rows"] > 0


class SegmentStore:
    """A directory of Parquet segments, created if it does not exist."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        SharedPath(spark, path).make_folder()

    def append(self, rows: DataFrame, label: str) -> None:
        write_segment(rows, self.path, label)

    def append_again(self, source_label: str, label: str) -> None:
        """Copy a small existing segment to a new label without running a Spark job."""
        folder = SharedPath(self.spark, self.path)
        folder.add_copy(label, folder / source_label)

    def has(self, label: str) -> bool:
        return (SharedPath(self.spark, self.path) / label).exists()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )
