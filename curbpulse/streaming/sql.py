"""Run concurrent Spark SQL streaming queries on topics.

A declared table has its schema's fields and ``arrived_at``. Windowed queries also get a
watermarked ``clock`` column: ``GROUP BY window(clock, '10 minutes')`` emits each window when
it closes. Result timestamps are converted to timezone-naive UTC.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.functions.times import from_instant
from curbpulse.operators.messages import (
    TRIP_SCHEMA,
    DecodePolicy,
    Schema,
    decode,
    get_invalid_records,
)
from curbpulse.sinks.segments import SegmentStore
from curbpulse.sinks.tables import PartitionedTable, hash_bucket
from curbpulse.sources.catalog import table_name
from curbpulse.sources.topics import Topic
from curbpulse.streaming.job import StreamJob
from curbpulse.streaming.popularity import TripTopics, make_topic_writer

# Returns the current result of a running query.
LiveView = Callable[[], DataFrame]


class LiveSql:
    """Register topics as tables and run SQL queries on them as stages of a streaming job."""

    def __init__(self, job: StreamJob) -> None:
        self._job = job
        self._tables: dict[str, DataFrame] = {}

    def declare(
        self,
        name: str,
        topic: Topic,
        schema: Schema,
        strict: bool = False,
        quarantine: str | None = None,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Register a topic as a table, passing the client ``settings`` to its reader.

        If ``strict``, invalid records go to ``quarantine/<name>``, or fail the job if it is unset.
        """
        topic = replace(topic, settings={**topic.settings, **(settings or {})})
        records = topic.read_stream(self._job.pace)
        policy = DecodePolicy.STRICT if strict else DecodePolicy.LENIENT
        if strict and quarantine is not None:
            invalid_df = get_invalid_records(records, schema)
            policy = DecodePolicy.SCREENED
            self._job.append_to(
                f"quarantine-{name}", invalid_df, f"{quarantine}/{name}"
            )
        self._tables[name] = decode(records, schema, policy)

    def declare_feeds(self, topics: TripTopics, **options) -> None:
        for feed, topic in topics.items():
            self.declare(table_name(feed.topic), topic, TRIP_SCHEMA, **options)

    def insert(
        self, stage: str, topic: Topic, statement: str, window: timedelta | None = None
    ) -> None:
        """Append each row of a ``SELECT`` to a topic once. ``window`` is its window duration."""
        self._job.start(
            stage, self._select(stage, statement, window), make_topic_writer(topic)
        )

    def watch(
        self,
        stage: str,
        statement: str,
        keys: Sequence[str] = (),
        window: timedelta | None = None,
        on_batch: Callable[[DataFrame], object] = lambda df: None,
        buckets: int = 4,
    ) -> LiveView:
        """Materialize a ``SELECT`` and pass its full result to ``on_batch`` after each micro-batch.

        With ``keys`` (the query's grouping columns), changed rows are upserted.
        Otherwise, the result is append-only.
        """
        job = self._job
        df = self._select(stage, statement, window)
        if keys:
            df = df.select("*", hash_bucket(buckets, *keys).alias("view_bucket"))
            table = PartitionedTable(
                job.spark, job.path(stage), df.schema, ["view_bucket"]
            )
        else:
            table = SegmentStore(job.spark, job.path(stage), df.schema)

        def read_view() -> DataFrame:
            return table.read().drop("view_bucket")

        def update_view(batch_df: DataFrame, label: str) -> None:
            if keys:
                table.upsert(batch_df, keys, label)
            else:
                table.append(batch_df, label)
            on_batch(read_view())

        job.start(stage, df, update_view, mode="update" if keys else "append")
        return read_view

    def _select(
        self, stage: str, statement: str, window: timedelta | None
    ) -> DataFrame:
        spark = self._job.spark
        tokens = set(re.findall(r"\w+", statement.lower()))
        input_tables = {
            name: df for name, df in self._tables.items() if name.lower() in tokens
        }
        clock = window and self._job.clock(stage, window)
        try:
            for name, df in input_tables.items():
                (clock.stamp([df]) if clock else df).createOrReplaceTempView(name)
            df = spark.sql(statement)
        finally:
            for name in input_tables:
                spark.catalog.dropTempView(name)
        timestamp_cols = [
            name for name, sql_type in df.dtypes if sql_type == "timestamp"
        ]
        return df.withColumns(
            {name: from_instant(F.col(name)) for name in timestamp_cols}
        )
