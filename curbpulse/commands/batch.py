"""Batch commands that run once over the currently available data."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from curbpulse.commands.options import (
    ADDRESS_HELP,
    TABLES_HELP,
    AddParser,
    add_command,
    add_csv_path_args,
    get_csv_paths,
    duration,
    get_job_summary,
)
from curbpulse.jobs import count_history, hourly_counts
from curbpulse.jobs.flow_release import release_flows
from curbpulse.jobs.publishing import publish_files, republish_missing
from curbpulse.jobs.quarantine import (
    dead_letter_records,
    quarantine_rows,
    validate_deliveries,
)
from curbpulse.jobs.replay import replay_rows
from curbpulse.jobs.trip_archive import upsert_trips, open_trip_archive
from curbpulse.operators.messages import DecodePolicy
from curbpulse.plans.listing import discover_queries
from curbpulse.sinks.segments import new_batch_label
from curbpulse.sources.catalog import Catalog
from curbpulse.sources.tables import TripTables
from curbpulse.sources.topics import open_trip_topics, read_feeds
from curbpulse.storage import new_folder
from curbpulse.streaming.archiving import open_record_archive
from curbpulse.streaming.cascade import declare_tables
from curbpulse.streaming.merging import VersionedTripStore


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish trip CSV files as JSON messages.

    Rows without a pickup location are skipped. Rows that fail type conversion are quarantined or,
    in strict mode, fail the job.
    """
    for feed, path in get_csv_paths(options).items():
        quarantine_path = (
            None if options.strict else f"{options.quarantine}/{feed.name}"
        )
        publish_files(spark, feed, path, options.topics, quarantine_path)


def republish(spark: SparkSession, options: Namespace) -> None:
    """Republish eligible raw rows that are missing from the topics."""
    topics = open_trip_topics(spark, options.topics)
    feeds = TripTables(spark, options.tables).raw_feeds()
    republish_missing(feeds, read_feeds(topics), options.since, topics)


def replay(spark: SparkSession, options: Namespace) -> None:
    """Generate topic records by simulating a publish rate of one row per second per feed."""
    replay_rows(
        spark,
        TripTables(spark, options.tables).raw_feeds(),
        options.output,
        options.start,
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Upsert raw rows into a typed trip table partitioned by feed and pickup date."""
    upsert_trips(
        open_trip_archive(spark, options.output),
        TripTables(spark, options.tables).raw_feeds(),
    )


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Quarantine rows, topic records and delivered files that other jobs cannot process."""
    tables = TripTables(spark, options.tables)
    batch_label = new_batch_label()
    quarantine_rows(tables.raw_feeds(), f"{options.output}/rows", batch_label)
    dead_letter_records(tables.trip_records(), f"{options.output}/records", batch_label)
    validate_deliveries(
        tables.deliveries(), f"{options.output}/deliveries", batch_label
    )


def count_hours(spark: SparkSession, options: Namespace) -> None:
    """Populate the hourly count table from the recorded topics."""
    table = hourly_counts.open_hourly_counts(spark, options.output)
    hourly_counts.store_topic_counts(
        table, TripTables(spark, options.tables).trip_records()
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a date range in the hourly count table with counts computed from raw rows."""
    table = hourly_counts.open_hourly_counts(spark, options.output)
    feeds = TripTables(spark, options.tables).raw_feeds()
    hourly_counts.backfill(table, feeds, options.first, options.last)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact small files in a topic archive. The archiving job must be stopped."""
    open_record_archive(spark, options.archive).compact()


def compact_files(spark: SparkSession, options: Namespace) -> None:
    """Remove superseded trips from the merge-files output. That job must be stopped."""
    VersionedTripStore(spark, options.table).compact()


def count_windows(spark: SparkSession, options: Namespace) -> None:
    """Populate the count history from the recorded topics."""
    records_df = TripTables(spark, options.tables).trip_records()
    count_history.store_counts(
        count_history.open_history(spark, options.output), records_df, options.window
    )


def age(spark: SparkSession, options: Namespace) -> None:
    """Roll up older count history windows to hourly counts, and the oldest to daily counts."""
    history = count_history.open_history(spark, options.history)
    count_history.roll_up_history(history, options.days_before, options.hours_before)


def release(spark: SparkSession, options: Namespace) -> None:
    """Export origin-destination trip counts, generalized to meet a minimum group size."""
    tables = TripTables(spark, options.tables)
    release_flows(tables.trips(), tables.zones(), options.output, options.min_trips)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement on the topics.

    Topics are registered as fhv_trips, green_trips, popular_pickup_location and
    top_pickup_location.
    """
    catalog = Catalog(spark, options.database, new_folder(spark, "database"))
    declare_tables(
        catalog, open_trip_topics(spark, options.topics), options.topics, options.policy
    )
    spark.catalog.setCurrentDatabase(options.database)
    _write_or_show(spark.sql(options.statement), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    _write_or_show(discover_queries()[options.name](spark, options.tables), options)


def add_commands(add_parser: AddParser) -> None:
    def register(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        parser = add_command(add_parser, name, handler)
        parser.set_defaults(run=handler)
        return parser

    parser = register("publish", publish)
    add_csv_path_args(parser)
    parser.add_argument("--topics", required=True, metavar="ADDRESS", help=ADDRESS_HELP)
    error_mode_group = parser.add_mutually_exclusive_group(required=True)
    error_mode_group.add_argument(
        "--quarantine", metavar="FOLDER", help="where rejected rows go"
    )
    error_mode_group.add_argument(
        "--strict", action="store_true", help="fail on a rejected row"
    )

    parser = register("republish", republish)
    parser.add_argument("--tables", required=True, metavar="FOLDER", help=TABLES_HELP)
    parser.add_argument("--topics", required=True, metavar="ADDRESS", help=ADDRESS_HELP)
    parser.add_argument(
        "--since", required=True, type=datetime.fromisoformat, metavar="TIME"
    )

    parser = _add_table_args(register("replay", replay))
    parser.add_argument(
        "--start", required=True, type=datetime.fromisoformat, metavar="TIME"
    )

    _add_table_args(register("load-trips", load))
    _add_table_args(register("quarantine", quarantine))
    _add_table_args(register("count-hours", count_hours))

    parser = _add_table_args(register("backfill", backfill))
    for flag in ("--first", "--last"):
        parser.add_argument(
            flag, required=True, type=date.fromisoformat, metavar="DATE"
        )

    register("compact", compact).add_argument("archive", metavar="FOLDER")
    register("compact-files", compact_files).add_argument("table", metavar="FOLDER")

    parser = _add_table_args(register("count-windows", count_windows))
    parser.add_argument(
        "--window", type=duration, default="10m", help="default: %(default)s"
    )

    parser = register("age", age)
    parser.add_argument("history", metavar="FOLDER")
    parser.add_argument(
        "--days-before", required=True, type=date.fromisoformat, metavar="DATE"
    )
    parser.add_argument(
        "--hours-before", required=True, type=datetime.fromisoformat, metavar="HOUR"
    )

    parser = _add_table_args(register("release", release))
    parser.add_argument(
        "--min-trips", type=int, default=5, metavar="N", help="per released group"
    )

    parser = _add_output_args(register("sql", sql))
    parser.add_argument("statement")
    parser.add_argument("--topics", required=True, metavar="ADDRESS", help=ADDRESS_HELP)
    parser.add_argument("--database", default="trips")
    parser.add_argument(
        "--strict",
        dest="policy",
        action="store_const",
        const=DecodePolicy.STRICT,
        default=DecodePolicy.LENIENT,
        help="fail on a faulty trip record",
    )

    parser = _add_output_args(register("query", query))
    parser.add_argument("name", choices=list(discover_queries()), metavar="NAME")
    parser.add_argument("--tables", required=True, metavar="FOLDER", help=TABLES_HELP)
    parser.epilog = "\n".join(
        f"{name}: {get_job_summary(job)}" for name, job in discover_queries().items()
    )


def _add_table_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument("--tables", required=True, metavar="FOLDER", help=TABLES_HELP)
    parser.add_argument("--output", required=True, metavar="FOLDER")
    return parser


def _add_output_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the result to a new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="or else print N rows"
    )
    return parser


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
