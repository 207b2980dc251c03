"""Shared file system paths and lineage truncation that tolerates executor loss."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from curbpulse.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class SharedPath:
    """A file or directory on any file system that Spark can read."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> SharedPath:
        """Return the fully qualified path, including its scheme."""
        return SharedPath(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def rename(self, target: SharedPath) -> None:
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def touch(self) -> None:
        """Set this file's modification time to now."""
        self.file_system.setTimes(self.hadoop_path, int(time.time() * 1000), -1)

    def has_match(self) -> bool:
        """Return whether this path, treated as a glob, matches any file or directory."""
        return bool(self.file_system.globStatus(self.hadoop_path))

    def children(self) -> list[SharedPath]:
        """List the directory's entries, skipping hidden ones as Spark's readers do."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        names = sorted(entry.getPath().getName() for entry in entries)
        return [self / name for name in names if not name.startswith(("_", "."))]

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read up to the first ``num_bytes`` bytes, decompressing based on the file extension."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self.spark._jsc.hadoopConfiguration()).getCodec(
            self.hadoop_path
        )
        stream = self.file_system.open(self.hadoop_path)
        try:
            stream = stream if codec is None else codec.createInputStream(stream)
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file to this directory, unless ``name`` already exists."""
        staged = StagingPath(self)
        stream = self.file_system.create(staged.path.hadoop_path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        staged.publish(name)

    def add_copy(self, name: str, source: SharedPath) -> None:
        """Atomically copy a small file or directory into this one, unless ``name`` already exists."""
        staged = StagingPath(self)
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        copy_args = (
            source.file_system,
            source.hadoop_path,
            self.file_system,
            staged.path.hadoop_path,
        )
        delete_source = False
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        if not file_util.copy(*copy_args, delete_source, hadoop_conf):
            raise OSError(f"could not copy {source.uri} to {staged.path.uri}")
        staged.publish(name)


class StagingPath:
    """A uniquely named staging path, hidden by default until it is published with a single rename.

    This library only deletes staging paths, and only through the instance that created them.
    """

    def __init__(self, parent_dir: SharedPath, prefix: str = "_draft") -> None:
        self._folder = parent_dir
        self.path = parent_dir / f"{prefix}-{uuid.uuid4().hex}"

    def publish(self, name: str) -> None:
        """Rename the staged path to ``name``, or discard it if an earlier attempt already published."""
        target = self._folder / name
        if target.exists():
            self.discard()
        else:
            self.path.rename(target)
            self.path = target

    def discard(self) -> None:
        self.path.file_system.delete(self.path.hadoop_path, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbpulse-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/curbpulse/{prefix}-{uuid.uuid4().hex}"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in the shared directory for reuse.

    Unlike a checkpoint, a table has accurate size statistics. A join broadcasts it only below
    ``spark.sql.autoBroadcastJoinThreshold``; above that, both sides are shuffled and adaptive
    query execution splits skewed partitions.
    """
    return ScratchTable().store(rows)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` like ``stored``, also returning the ``metrics`` observed during the write."""
    return ScratchTable().store_with(rows, **metrics)


class ScratchTable:
    """Holds one materialized result, such as a loop's latest iteration. Each write deletes the last."""

    def __init__(self) -> None:
        self._table: StagingPath | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        table = StagingPath(
            SharedPath(spark, shared_folder(spark)) / "curbpulse", "table"
        )
        rows.write.parquet(table.path.uri)
        self.clear()
        self._table = table
        return spark.read.schema(rows.schema).parquet(table.path.uri)

    def store_with(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        return self.store(rows.observe(observation, *metric_exprs)), observation.get

    def clear(self) -> None:
        if self._table is not None:
            self._table.discard()
            self._table = None


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
