"""Register topics and results as SQL tables in a single database.

All tables are external, so dropping and recreating them never affects their data. Spark caches the
file listing when a table is first read; run ``REFRESH TABLE`` to pick up files added since.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from curbpulse.feeds import Feed
from curbpulse.operators.messages import TRIP_SCHEMA, DecodePolicy, Schema, decode_sql
from curbpulse.sinks.segments import new_batch_label
from curbpulse.sources.topics import Topic
from curbpulse.storage import SharedPath

logger = logging.getLogger(__name__)


def table_name(topic_name: str) -> str:
    """Convert a topic name to a table name, e.g. ``fhv-trips`` to ``fhv_trips``."""
    return topic_name.replace("-", "_")


class Catalog:
    """A Spark SQL database, created at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self.spark = spark
        self.database = database
        self.location = SharedPath(spark, location).absolute()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} "
            f"COMMENT 'Trip feeds and pickup counts' LOCATION {_quote_literal(self.location.uri)}"
        )

    def full_name(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def declare_topic(
        self,
        name: str,
        topic: Topic,
        schema: Schema,
        policy: DecodePolicy = DecodePolicy.LENIENT,
    ) -> None:
        """Register the raw topic as ``<name>_records`` and a view of its decoded messages as ``name``."""
        view = self.full_name(name)
        source_table = self.full_name(f"{name}_records")
        self.spark.sql(f"DROP VIEW IF EXISTS {view}")
        self._declare(
            source_table,
            topic.source_schema,
            topic.source_format,
            topic.source_options(),
        )
        records_sql = f"(SELECT {', '.join(topic.record_sql)} FROM {source_table})"
        self.spark.sql(
            f"CREATE VIEW {view} AS {decode_sql(records_sql, schema, policy)}"
        )
        self._report(view)
        self.spark.catalog.refreshTable(source_table)

    def declare_feeds(
        self, topics: Mapping[Feed, Topic], policy: DecodePolicy = DecodePolicy.LENIENT
    ) -> None:
        for feed, topic in topics.items():
            self.declare_topic(table_name(feed.topic), topic, TRIP_SCHEMA, policy)

    def declare_empty_table(self, name: str, schema: str) -> None:
        """Register ``name`` as an empty Parquet table in a new directory under the database location."""
        table_dir = self.location / f"{name}-{new_batch_label()}"
        table_dir.make_folder()
        self._declare(self.full_name(name), schema, "parquet", {"path": table_dir.uri})
        self._report(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        """Refresh and read a registered table, including all data written so far."""
        self.spark.catalog.refreshTable(self.full_name(name))
        return self.spark.table(self.full_name(name))

    def _declare(
        self,
        table: str,
        schema: str | None,
        source_format: str,
        options: Mapping[str, str],
    ) -> None:
        columns_sql = f"({schema})" if schema else ""
        options_sql = ", ".join(
            f"{_quote_literal(key)} {_quote_literal(value)}"
            for key, value in options.items()
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} {columns_sql} USING {source_format} OPTIONS ({options_sql})"
        )

    def _report(self, table: str) -> None:
        if logger.isEnabledFor(logging.INFO):
            logger.info(
                "declared %s\n%s", table, self.spark.table(table).schema.treeString()
            )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
