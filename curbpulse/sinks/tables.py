"""Partitioned Parquet tables with recoverable updates, readable by any Parquet reader."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbpulse.operators.combine import union_all
from curbpulse.sinks.segments import new_batch_label, write_segment
from curbpulse.storage import StagingPath, SharedPath, cached

_APPLIED_MARKER = "_APPLIED"


def hash_bucket(buckets: int, *keys: str) -> Column:
    """Hash ``keys`` into a ``bucket`` column for partitioning a table with no date column."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")


class PartitionedTable:
    """A single-writer table that rewrites only the partitions affected by an update.

    Partition overwrites are not atomic, so updates that depend on existing rows are first staged
    inside the table directory. If an update is interrupted, the next one completes it.
    Partition columns must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._staging = SharedPath(spark, path) / "_staged"
        self._last_update: StagingPath | None = None
        SharedPath(spark, path).make_folder()

    def read(self) -> DataFrame:
        return self._read(self.path)

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def revise(
        self, partitions: Sequence[Row], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given partitions with ``transform``, which must not leave any of them empty."""
        self.recover()
        if partitions:
            self._rewrite(
                transform(self.read().filter(self.within(partitions))),
                new_batch_label(),
            ).discard()

    def remove(self, keys_df: DataFrame, among: Column | str = "true") -> None:
        """Delete the rows that match ``keys_df``, using all of its columns as the join key.

        ``among`` is a predicate used for file skipping. Every row to delete must satisfy it.
        """

        def count_by_partition(df: DataFrame) -> set[Row]:
            return set(df.groupBy(*self.partition_by).count().collect())

        self.recover()
        if matched := count_by_partition(
            self.read().filter(among).join(keys_df, keys_df.columns, "left_semi")
        ):
            fully_matched = matched & count_by_partition(
                self.read().filter(self.within(list(matched)))
            )
            self.revise(
                list(matched - fully_matched),
                lambda df: df.join(keys_df, keys_df.columns, "anti"),
            )
            for partition in fully_matched:
                self.empty_partition(**partition.asDict())

    def empty_partition(self, **partition_values: object) -> None:
        """Truncate a single partition."""
        partition_dir = SharedPath(self.spark, self.path)
        for column in self.partition_by:
            partition_dir /= f"{column}={partition_values[column]}"
        if partition_dir.exists():
            empty_df = self.spark.createDataFrame([], self.schema).drop(
                *self.partition_by
            )
            empty_df.limit(0).write.mode("overwrite").parquet(partition_dir.uri)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str,
    ) -> bool:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        Retrying the latest ``label`` is a no-op, so each micro-batch is merged exactly once.
        Returns whether ``updates_df`` had any rows.
        """
        with cached(updates_df):
            affected_partitions = (
                updates_df.select(*self.partition_by).distinct().collect()
            )
            self.recover()
            if affected_partitions and not (self._staging / label).exists():
                existing_df = self.read().filter(self.within(affected_partitions))
                staged_update = self._rewrite(merge_fn(existing_df, updates_df), label)
                if self._last_update is not None:
                    self._last_update.discard()
                self._last_update = staged_update
        return bool(affected_partitions)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str], label: str) -> bool:
        """Insert ``updates_df``, replacing existing rows with the same keys. Matching is null-safe."""

        def merge_by_key(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            combined_df = union_all(
                [
                    existing_df.withColumn("age", F.lit(1)),
                    new_df.withColumn("age", F.lit(0)),
                ]
            )
            latest_record = F.min_by(F.struct(*self.schema.names), "age").alias(
                "newest"
            )
            return combined_df.groupBy(*keys).agg(latest_record).select("newest.*")

        return self.merge(updates_df, merge_by_key, label)

    def compact(self, target_bytes: int = 128 * 1024 * 1024) -> int:
        """Compact partitions with a small average file size and return how many were rewritten."""
        self.recover()
        files_df = self.spark.read.format("binaryFile").load(self.path)
        if not set(self.partition_by) <= set(files_df.columns):
            return 0
        fragmented_partitions = (
            files_df.groupBy(*self.partition_by)
            .agg(F.count("*").alias("files"), F.avg("length").alias("mean_bytes"))
            .filter((F.col("files") > 1) & (F.col("mean_bytes") < target_bytes / 16))
            .collect()
        )
        self.revise(fragmented_partitions, lambda df: df)
        return len(fragmented_partitions)

    def recover(self) -> None:
        """Complete any update that was staged but not fully applied."""
        for staged_dir in self._staging.children():
            if not (staged_dir / _APPLIED_MARKER).exists():
                self.replace_partitions(self._read(staged_dir.uri))
                staged_dir.add_text(_APPLIED_MARKER, "")

    def within(self, partitions: Sequence[Row]) -> Column:
        """Return a partition-pruning predicate that matches exactly the given partitions."""
        partition_key = F.concat_ws(
            "/", *(F.col(column).cast("string") for column in self.partition_by)
        )
        return partition_key.isin(
            ["/".join(str(row[c]) for c in self.partition_by) for row in partitions]
        )

    def _rewrite(self, df: DataFrame, label: str) -> StagingPath:
        output_df = df.select(*self.schema.names)
        staged_update = write_segment(
            output_df, self._staging.uri, label, keep_empty=True
        )
        self.recover()
        return staged_update

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)
        )

    def _writer(self, df: DataFrame):
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced_df = df.select(*self.schema.names).hint(
            "rebalance", *self.partition_by
        )
        return rebalanced_df.write.partitionBy(*self.partition_by)
