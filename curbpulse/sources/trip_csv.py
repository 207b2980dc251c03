"""Read plain or gzipped trip CSV files using each file's own header, with all fields as strings.

Only the first record of each file is inspected up front. Files with the same header and line ending
are then read together in one pass. Gzip and multiline CSV are not splittable, so each file is read
by a single task. Deliver large feeds as many files for parallelism.
"""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.feeds import Feed
from curbpulse.functions.times import utc_time
from curbpulse.operators.combine import union_all, union_feeds
from curbpulse.sources.pace import RateLimit
from curbpulse.sources.tables import raw_schema
from curbpulse.storage import SharedPath

DIALECT = {"header": "true", "sep": ",", "quote": '"', "escape": '"'}

_READ_OPTIONS = {
    **DIALECT,
    "multiLine": "true",
    # The default is NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
_FIRST_RECORD_PATTERN = re.compile(rb'(?:"[^"]*+"|[^"\n])*+\n')
_NUM_HEADER_READERS = 16
# The low bits of ``monotonically_increasing_id()``, which hold the row index within a partition.
_ROW_BITS = 33


class IngestSource(NamedTuple):
    """A streaming DataFrame and a function that converts each micro-batch to raw rows."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


class _CsvLayout(NamedTuple):
    header: tuple[str, ...]
    line_end: str


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``path``, ``modificationTime``, ``length`` and ``uri`` for a file, directory or glob."""
    return _with_uri(spark.read.load(path, "binaryFile", _FILE_SCHEMA)).drop("content")


def read_trip_csv(files: DataFrame, feed: Feed) -> DataFrame:
    """Read the listed files as raw rows. ``row_no`` is ordered by file path, then by row position.

    Empty files yield no rows. Raises ``ValueError`` if a header is missing a required message field.
    """
    spark = files.sparkSession
    sorted_files = sorted(files.select("path", "uri").collect())
    with ThreadPoolExecutor(_NUM_HEADER_READERS) as pool:
        layouts = pool.map(
            _detect_layout, [SharedPath(spark, file.path) for file in sorted_files]
        )
    paths_by_layout = defaultdict(list)
    for file, layout in zip(sorted_files, layouts):
        if layout is not None:
            paths_by_layout[layout].append(file.path)
    if not paths_by_layout:
        return spark.read.schema(raw_schema(feed)).parquet()
    raw_df = union_all(
        _read_with_layout(spark, paths, layout, feed)
        for layout, paths in paths_by_layout.items()
    )
    uris = F.split(F.lit(" ".join(file.uri for file in sorted_files)), " ")
    numbered_uris_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(uris).alias("number", "uri")
    )
    # Grouping guarantees a unique join key, so Spark can eliminate the join if ``row_no`` is unused.
    file_numbers_df = numbered_uris_df.groupBy("uri").agg(
        F.min("number").cast("bigint").alias("number")
    )
    row_no = F.shiftleft("number", _ROW_BITS) + F.col("row_no") % 2**_ROW_BITS
    return raw_df.join(file_numbers_df, "uri", "left").select(
        row_no.alias("row_no"), *feed.columns
    )


def stream_trip_csv(
    spark: SparkSession, path: str, feed: Feed, pace: RateLimit = RateLimit()
) -> IngestSource:
    """Stream the CSV files that land at ``path`` as an ingest source for a publisher."""
    reader = spark.readStream.options(
        **pace.in_files().file_options(), recursiveFileLookup=True
    )
    files_df = _with_uri(reader.load(path, "binaryFile", _FILE_SCHEMA)).drop("content")
    return IngestSource(files_df, partial(read_trip_csv, feed=feed))


def stream_deliveries(
    spark: SparkSession, paths: Mapping[Feed, str], pace: RateLimit
) -> DataFrame:
    """Stream small files from each feed's landing directory as deliveries, one row per file."""
    reader = spark.readStream.options(**pace.file_options(), recursiveFileLookup=True)
    select_exprs = (
        "xxhash64(_metadata.file_path) AS delivery_id",
        "_metadata.file_name",
        f"{utc_time('_metadata.file_modification_time')} AS delivered_at",
        "value AS content",
    )
    streams_by_feed = {
        feed: reader.text(path, wholetext=True) for feed, path in paths.items()
    }
    return union_feeds(
        {feed: df.selectExpr(*select_exprs) for feed, df in streams_by_feed.items()}
    )


def _with_uri(files: DataFrame) -> DataFrame:
    return files.withColumn("uri", F.col("_metadata.file_path"))


def _detect_layout(file: SharedPath) -> _CsvLayout | None:
    for read_size in (4096 * 16**attempt for attempt in count()):
        head = file.first_bytes(read_size)
        if (header_match := _FIRST_RECORD_PATTERN.match(head)) or len(head) < read_size:
            break
    header_text = (header_match[0] if header_match else head).decode(
        "utf-8-sig", "replace"
    )
    if not header_text:
        return None
    header = next(csv.reader(io.StringIO(header_text, newline="")))
    return _CsvLayout(tuple(header), "\r\n" if header_text.endswith("\r\n") else "\n")


def _read_with_layout(
    spark: SparkSession, paths: list[str], layout: _CsvLayout, feed: Feed
) -> DataFrame:
    """Read files that share a layout. An explicit ``lineSep`` preserves line breaks in quoted fields."""
    column_by_header = {name: f"field_{i}" for i, name in enumerate(layout.header)}
    if missing := [
        field.header_name
        for field in feed.fields
        if field.header_name not in column_by_header
    ]:
        raise ValueError(
            f"the {feed.name} header in {paths[0]} lacks {', '.join(missing)}"
        )
    schema = ", ".join(f"field_{i} STRING" for i in range(len(layout.header)))
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    raw_df = spark.read.options(**_READ_OPTIONS).csv(
        escaped_paths, schema, lineSep=layout.line_end
    )
    return _with_uri(raw_df).selectExpr(
        "uri",
        "monotonically_increasing_id() AS row_no",
        *(
            f"string({column_by_header.get(name, 'NULL')}) AS {name.lower()}"
            for name in feed.header
        ),
    )
