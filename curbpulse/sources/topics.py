"""Topics: append-only logs of unkeyed JSON records that pass data between jobs.

Every topic type exposes ``msg_offset``, ``arrived_at`` and ``payload`` for both batch and streaming
reads, so jobs are independent of the backend.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from typing import ClassVar, Self
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import FEEDS, Feed
from curbpulse.functions.times import utc_time
from curbpulse.operators.combine import union_feeds
from curbpulse.sinks.segments import write_staged
from curbpulse.sources.pace import RateLimit
from curbpulse.storage import SharedPath

KAFKA_SCHEME = "kafka://"
RECORD_SCHEMA = "msg_offset BIGINT, arrived_at TIMESTAMP_NTZ, payload STRING"
# File topics group batches by UTC day in subdirectories such as ``@20240226``.
_DAY_MARKER = "@"
# File systems that support setting a file's modification time. Object stores ignore the request.
_SCHEMES_WITH_MTIME = ("file", "hdfs")

# A single offset for all partitions, or a mapping from partition to offset.
StartOffset = int | Mapping[int, int] | None


@dataclass(frozen=True)
class Topic(ABC):
    """A Spark data source and the SQL expressions that map its rows to the record schema.

    ``settings`` holds broker client options, such as ``group.id``. File topics ignore it.
    """

    spark: SparkSession
    settings: Mapping[str, str] = field(default_factory=dict, kw_only=True, hash=False)

    source_format: ClassVar[str]
    source_schema: ClassVar[str | None]
    record_sql: ClassVar[tuple[str, str, str]]
    has_offsets: ClassVar[bool] = True

    @abstractmethod
    def source_options(self) -> dict[str, str]:
        """Return the data source options for reading this topic."""

    @abstractmethod
    def append(self, records: DataFrame, label: str) -> None:
        """Append a batch of records. ``label`` identifies the batch and must be stable across retries."""

    @abstractmethod
    def read_stream(
        self, pace: RateLimit = RateLimit(), start_offset: StartOffset = None
    ) -> DataFrame:
        """Stream records from ``start_offset``, or from the earliest record by default."""

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        return self._load(self.spark.read, {})

    def staging_folder(self) -> SharedPath | None:
        """Return a hidden directory for staging JSON Lines batches, or ``None`` if unsupported."""
        return None

    def require_offsets(self) -> None:
        """Fail fast if the topic has no offsets, for jobs that identify records by offset."""
        if not self.has_offsets:
            raise ValueError(
                "this job needs offsets; give it a recorded or a Kafka topic"
            )

    def _load(self, reader, options: dict[str, str]) -> DataFrame:
        reader = reader.options(**(self.source_options() | options))
        source_df = reader.load(format=self.source_format, schema=self.source_schema)
        return source_df.selectExpr(*self.record_sql)


@dataclass(frozen=True)
class FileTopic(Topic):
    """A file-backed topic. Each labelled batch is appended exactly once."""

    path: str

    stored_columns: ClassVar[tuple[str, ...]]

    def source_options(self) -> dict[str, str]:
        path = SharedPath(self.spark, self.path).absolute()
        return {"path": path.uri, "recursiveFileLookup": "true"}

    def create(self) -> Self:
        """Create the topic if it does not exist. Existing records are preserved."""
        SharedPath(self.spark, self.path).make_folder()
        return self

    def append(self, records: DataFrame, label: str) -> None:
        output_df = records.select(*self.stored_columns)
        staged, has_rows = write_staged(output_df, self.path, self.source_format)
        if has_rows and not self._has_batch(label):
            staged.publish(f"{self._open_day()}/{label}")
        else:
            staged.discard()

    def read_batches(self) -> DataFrame:
        """Read all records, with a ``label`` column identifying each record's batch."""
        label = F.element_at(F.split("_metadata.file_path", "/"), -2)
        return self.read().withColumn("label", label)

    def read_stream(
        self, pace: RateLimit = RateLimit(), start_offset: StartOffset = None
    ) -> DataFrame:
        options = pace.file_options()
        if (
            pace.unread_since
            and (SharedPath(self.spark, self.path) / f"{_DAY_MARKER}*").has_match()
        ):
            options["path"] = (
                f"{self.source_options()['path']}/{_glob_since(pace.unread_since)}"
            )
        records_df = self._load(self.spark.readStream, options)
        if start_offset is None:
            return records_df
        self.require_offsets()
        min_offset = start_offset if isinstance(start_offset, int) else start_offset[0]
        return records_df.filter(F.col("msg_offset") >= min_offset)

    def _has_batch(self, label: str) -> bool:
        return (
            SharedPath(self.spark, self.path) / f"{_DAY_MARKER}*" / label
        ).has_match()

    def _open_day(self) -> str:
        """Create the subdirectory for the current UTC day if needed and return its name."""
        dir_name = f"{_DAY_MARKER}{datetime.now(UTC):%Y%m%d}"
        (SharedPath(self.spark, self.path) / dir_name).make_folder()
        return dir_name


class JsonLinesTopic(FileTopic):
    """A topic with one payload per line and no offsets. Arrival time is the file modification time."""

    source_format = "text"
    source_schema = "value STRING"
    stored_columns = ("payload",)
    has_offsets = False
    record_sql = (
        "CAST(NULL AS BIGINT) AS msg_offset",
        f"{utc_time('_metadata.file_modification_time')} AS arrived_at",
        "value AS payload",
    )

    def staging_folder(self) -> SharedPath | None:
        staging_dir = SharedPath(self.spark, self.path) / "_staged"
        return (
            staging_dir
            if staging_dir.file_system.getUri().getScheme() in _SCHEMES_WITH_MTIME
            else None
        )

    def append(self, records: DataFrame | SharedPath, label: str) -> None:
        """Append a DataFrame, or a directory under ``staging_folder`` (renamed, not copied)."""
        if isinstance(records, DataFrame):
            super().append(records, label)
        elif (files := records.children()) and not self._has_batch(label):
            # Touch the files so that ``arrived_at`` is the publish time, not the staging time.
            for file in files:
                file.touch()
            records.rename(SharedPath(self.spark, self.path) / self._open_day() / label)


class RecordedTopic(FileTopic):
    """A Parquet topic that stores offsets and arrival times, so replays produce the same windows."""

    source_format = "parquet"
    source_schema = RECORD_SCHEMA
    stored_columns = record_sql = ("msg_offset", "arrived_at", "payload")


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery.

    The broker auto-creates the topic on first use. ``msg_offset`` encodes the partition in its
    high bits, making it unique across partitions.
    """

    servers: str
    name: str
    partitions: int = 1
    linger_ms: int = 200

    source_format = "kafka"
    source_schema = None
    record_sql = (
        "shiftleft(CAST(partition AS BIGINT), 48) + offset AS msg_offset",
        f"{utc_time('timestamp')} AS arrived_at",
        "CAST(value AS STRING) AS payload",
    )

    def source_options(self) -> dict[str, str]:
        return {**self._client_options(), "subscribe": self.name}

    def stream_options(
        self, pace: RateLimit, start_offset: StartOffset
    ) -> dict[str, str]:
        if isinstance(start_offset, int):
            start_offset = dict.fromkeys(range(self.partitions), start_offset)
        starting_offsets = (
            "earliest"
            if start_offset is None
            else json.dumps({self.name: dict(start_offset)})
        )
        return {"startingOffsets": starting_offsets, **pace.broker_options()}

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.linger.ms": str(self.linger_ms),
            **self._client_options(),
            "topic": self.name,
        }

    def append(self, records: DataFrame, label: str) -> None:
        messages_df = records.select(F.col("payload").alias("value"))
        messages_df.write.format("kafka").options(**self.sink_options()).save()

    def read_stream(
        self, pace: RateLimit = RateLimit(), start_offset: StartOffset = None
    ) -> DataFrame:
        return self._load(
            self.spark.readStream, self.stream_options(pace, start_offset)
        )

    def _client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.settings}
        return {f"kafka.{key}": value for key, value in settings.items()}


def open_topic(spark: SparkSession, address: str, name: str) -> Topic:
    """Open the named topic, creating it if it does not exist.

    ``address`` is ``kafka://host:port`` or a directory of JSON Lines topics. A Kafka address accepts
    client settings and the partition count as a query string: ``?group.id=trips&partitions=4``.
    """
    if address.startswith(KAFKA_SCHEME):
        servers, _, query = address.removeprefix(KAFKA_SCHEME).partition("?")
        settings = dict(parse_qsl(query))
        return KafkaTopic(
            spark, servers, name, int(settings.pop("partitions", 1)), settings=settings
        )
    return JsonLinesTopic(spark, f"{address.rstrip('/')}/{name}").create()


def open_trip_topics(spark: SparkSession, address: str) -> dict[Feed, Topic]:
    return {feed: open_topic(spark, address, feed.topic) for feed in FEEDS}


def read_feeds(topics: Mapping[Feed, Topic]) -> DataFrame:
    """Union the records currently in each feed's topic, adding a ``feed`` column."""
    return union_feeds({feed: topic.read() for feed, topic in topics.items()})


def stream_feeds(topics: Mapping[Feed, Topic], pace: RateLimit) -> DataFrame:
    """Return the streaming equivalent of ``read_feeds``."""
    return union_feeds(
        {feed: topic.read_stream(pace) for feed, topic in topics.items()}
    )


def _glob_since(start_date: date) -> str:
    """Build a glob for a file topic's non-hidden entries, excluding days before ``start_date``."""
    digits = f"{start_date:%Y%m%d}"
    later_date_patterns = [
        f"{digits[:i]}[{int(digit) + 1}-9]*"
        for i, digit in enumerate(digits)
        if digit < "9"
    ]
    day_patterns = ",".join(
        _DAY_MARKER + pattern for pattern in [digits, *later_date_patterns]
    )
    return f"{{[!{_DAY_MARKER}_.]*,{day_patterns}}}"
