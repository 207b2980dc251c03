"""Streaming commands that process input incrementally and resume from their job directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbpulse.commands.options import (
    ADDRESS_HELP,
    AddParser,
    add_command,
    add_csv_path_args,
    get_csv_paths,
    duration,
    print_csv,
)
from curbpulse.feeds import FEEDS, FHV, GREEN, POPULAR_TOPIC, TOP_TOPIC
from curbpulse.sinks.csv_files import RollingCountsSink
from curbpulse.sources.catalog import Catalog, table_name
from curbpulse.sources.pace import RateLimit
from curbpulse.sources.tables import TripTables
from curbpulse.sources.topics import Topic, open_topic, open_trip_topics
from curbpulse.sources.trip_csv import stream_deliveries, stream_trip_csv
from curbpulse.streaming import cascade, merging, monitoring, popularity
from curbpulse.streaming.archiving import start_archiving
from curbpulse.streaming.distinct import start_trip_deduplication
from curbpulse.streaming.job import NewStageError, StreamJob
from curbpulse.streaming.popularity import TotalsStore, TripTopics, make_topic_writer
from curbpulse.streaming.publishing import start_delivery_publishing, start_publishing
from curbpulse.streaming.sql import LiveSql

# Starts a command's stages. Any returned totals are printed when the job ends.
JobStarter = Callable[[StreamJob, Namespace], TotalsStore | None]

# A run mode returns True to restart the job, which prunes old dates from its file listings.
_RUN_MODES = {
    "stopped": partial(StreamJob.serve, for_at_most=duration("1d")),
    "caught-up": StreamJob.catch_up,
    "closed": StreamJob.finish,
}


def feed(job: StreamJob, options: Namespace) -> None:
    """Publish each feed's incoming CSV files concurrently and record all rows in a ledger."""
    paths = get_csv_paths(options)
    streams = {
        f: stream_trip_csv(job.spark, path, f, job.pace) for f, path in paths.items()
    }
    topics = open_trip_topics(job.spark, options.topics)
    start_publishing(job, streams, topics, job.path("quarantine"), job.path("ledger"))


def feed_deliveries(job: StreamJob, options: Namespace) -> None:
    """Publish incoming CSV files from small operators and quarantine invalid files."""
    deliveries = stream_deliveries(job.spark, get_csv_paths(options), job.pace)
    topics = open_trip_topics(job.spark, options.topics)
    start_delivery_publishing(job, deliveries, topics, job.path("quarantine"))


def lenient_cascade(job: StreamJob, options: Namespace) -> TotalsStore:
    """Count pickups, sum the counts and maintain location totals, tolerating invalid records."""
    return cascade.start_lenient_cascade(
        job,
        _trips(job, options),
        _get_topics_address(options),
        Catalog(job.spark, options.database, job.path("database")),
        job.path("totals"),
        cascade.WindowLengths(options.window, options.sum_window),
    )


def strict_cascade(job: StreamJob, options: Namespace) -> None:
    """Count and sum pickups from valid records; invalid records are quarantined or fail the job."""
    cascade.start_strict_cascade(
        job,
        _trips(job, options),
        _get_topics_address(options),
        Catalog(job.spark, options.database, job.path("database")),
        options.quarantine,
        cascade.WindowLengths(options.window, options.sum_window),
    )


def counts(job: StreamJob, options: Namespace) -> None:
    """Run only the first aggregation stage: publish pickup counts per window and location."""
    writer = make_topic_writer(_open_job_topic(job, options, POPULAR_TOPIC))
    popularity.start_pickup_counts(job, _trips(job, options), options.window, writer)


def sums(job: StreamJob, options: Namespace) -> None:
    """Run only the second aggregation stage: publish summed counts per window and location."""
    writer = make_topic_writer(_open_job_topic(job, options, TOP_TOPIC))
    popularity.start_count_sums(
        job, _open_counts_topic(job, options, POPULAR_TOPIC), options.window, writer
    )


def totals(job: StreamJob, options: Namespace) -> TotalsStore:
    """Run only the final aggregation stage: maintain a running total of the sums per location."""
    return popularity.start_totals(
        job, _open_counts_topic(job, options, TOP_TOPIC), job.path("totals")
    )


def insert(job: StreamJob, options: Namespace) -> None:
    """Stream the results of a SELECT on the topics into a target topic.

    Each table has a "clock" column. Group by window(clock, ...) with a duration matching --window.
    """
    topic = _open_job_topic(job, options, options.into)
    _create_sql_session(job, options).insert(
        "sql", topic, options.statement, options.window
    )


def watch(job: StreamJob, options: Namespace) -> None:
    """Show the current results of a SELECT on the topics after every micro-batch.

    Specify the grouping columns with --key and the window duration, if any, with --window.
    """

    def show_results(df: DataFrame) -> None:
        df.show(options.show, truncate=False)

    _create_sql_session(job, options).watch(
        "view", options.statement, options.key, options.window, show_results
    )


def rolling_csv(job: StreamJob, options: Namespace) -> None:
    """Write pickup counts per window and location to rolling CSV files."""
    sink = RollingCountsSink(job.spark, _output(job), options.writers)
    popularity.start_rolling_csv(job, _trips(job, options), options.window, sink)


def busiest(job: StreamJob, options: Namespace) -> None:
    """Report the location with the most pickups in each window."""
    popularity.start_busiest_location(
        job, _trips(job, options), options.window, _output(job)
    )


def leaders(job: StreamJob, options: Namespace) -> None:
    """Report the top N locations in each window and their share of pickups."""
    topics = _trips(job, options)
    popularity.start_top_locations(
        job, topics, options.window, options.places, _output(job)
    )


def sliding(job: StreamJob, options: Namespace) -> None:
    """After each window, report sliding pickup counts per location over the last N windows."""
    topics = _trips(job, options)
    popularity.start_sliding_counts(
        job, topics, options.window, options.windows, _output(job)
    )


def surges(job: StreamJob, options: Namespace) -> None:
    """Alert when a location's pickups reach three times its baseline from the prior four windows."""
    popularity.start_surge_alerts(
        job, _trips(job, options), _output(job), options.window
    )


def event_counts(job: StreamJob, options: Namespace) -> None:
    """Publish counts by pickup event time and route late trips to a side output."""
    writer = make_topic_writer(_open_job_topic(job, options, "pickups-by-event-time"))
    topics = _trips(job, options)
    late_trips_path = job.path("not-on-time")
    popularity.start_event_time_counts(
        job, topics, options.window, writer, late_trips_path
    )


def feed_totals(job: StreamJob, options: Namespace) -> None:
    """Count each feed's pickups per location from a starting offset."""
    offsets = {f.name: getattr(options, f"{f.name}_offset") for f in FEEDS}
    popularity.start_feed_totals(job, _trips(job, options), offsets, _output(job))


def health(job: StreamJob, options: Namespace) -> None:
    """Report each feed's volume, redeliveries and undecodable records per window."""
    monitoring.start_topic_health(
        job, _trips(job, options), options.window, _output(job)
    )


def shares(job: StreamJob, options: Namespace) -> None:
    """Report the green taxi share of each location's pickups per window."""
    monitoring.start_feed_shares(
        job, _trips(job, options), options.window, _output(job)
    )


def districts(job: StreamJob, options: Namespace) -> None:
    """Count pickups per window and district."""
    zones = TripTables(job.spark, options.tables).zones()
    monitoring.start_district_counts(
        job, _trips(job, options), zones, options.window, _output(job)
    )


def takings(job: StreamJob, options: Namespace) -> None:
    """Sum green taxi passengers, miles, fares and tips per window and location."""
    monitoring.start_green_revenue(
        job, _trips(job, options)[GREEN], options.window, _output(job)
    )


def sessions(job: StreamJob, options: Namespace) -> None:
    """Sessionize each dispatch base's activity, using --window as the maximum inactivity gap."""
    monitoring.start_base_sessions(
        job, _trips(job, options)[FHV], options.window, _output(job)
    )


def heavy_pairs(job: StreamJob, options: Namespace) -> None:
    """Track heavy-hitter (dispatch base, location) pairs in a fixed-size sketch."""
    monitoring.start_heavy_hitters(job, _trips(job, options)[FHV], _output(job))


def distinct(job: StreamJob, options: Namespace) -> None:
    """Deduplicate trip messages and publish them to each feed's clean topic."""
    clean_topics = {f: _open_job_topic(job, options, f"clean-{f.topic}") for f in FEEDS}
    start_trip_deduplication(job, _trips(job, options), clean_topics)


def archive(job: StreamJob, options: Namespace) -> None:
    """Archive each trip topic record once, partitioned by feed and arrival date."""
    start_archiving(job, _trips(job, options), _output(job))


def pickup_hours(job: StreamJob, options: Namespace) -> None:
    """Maintain a table of hourly pickup counts per location, with no limit on lateness."""
    merging.start_pickup_hours(job, _trips(job, options), _output(job))


def latest_pickups(job: StreamJob, options: Namespace) -> None:
    """Maintain a table of the most recently reported pickup for each location."""
    merging.start_latest_pickups(job, _trips(job, options), _output(job))


def merge_counts(job: StreamJob, options: Namespace) -> None:
    """Merge counts from multiple producers into one table, deduplicating by offset."""
    counts_topic = _open_counts_topic(job, options, POPULAR_TOPIC)
    merging.start_count_merge(job, counts_topic, _output(job), job.path("quarantine"))


def merge_files(job: StreamJob, options: Namespace) -> None:
    """Maintain a table of trips from the latest version of each delivered file."""
    deliveries = TripTables(job.spark, options.tables).delivery_stream(job.pace)
    merging.start_file_merge(job, deliveries, _output(job), job.path("quarantine"))


def add_commands(add_parser: AddParser) -> None:
    def register(
        name: str, start: JobStarter, default_window: str | None = None
    ) -> ArgumentParser:
        parser = _add_job_command(add_parser, name, start)
        parser.add_argument("--topics", metavar="ADDRESS", help=ADDRESS_HELP)
        parser.add_argument(
            "--recorded", metavar="FOLDER", help="read the topics of these tables"
        )
        if default_window:
            _add_window_args(parser, default_window)
        return parser

    for name, start in (("feed", feed), ("feed-deliveries", feed_deliveries)):
        parser = _add_job_command(add_parser, name, start)
        add_csv_path_args(parser)
        parser.add_argument(
            "--topics", required=True, metavar="ADDRESS", help=ADDRESS_HELP
        )
    _add_cascade_args(register("popularity", lenient_cascade, "3m"), "20m")
    parser = register("strict-popularity", strict_cascade, "10m")
    _add_cascade_args(parser, "60m")
    parser.add_argument(
        "--quarantine", metavar="FOLDER", help="without it, a fault fails the job"
    )
    register("counts", counts, "3m")
    register("sums", sums, "20m")
    register("totals", totals)
    parser = register("insert", insert, "10m")
    parser.add_argument("into", metavar="TOPIC")
    _add_statement_args(parser)
    parser = register("watch", watch)
    _add_window_args(parser, None)
    _add_statement_args(parser)
    parser.add_argument(
        "--key", action="append", default=[], help="a column; may be repeated"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="the rows to print"
    )
    register("rolling-csv", rolling_csv, "10m").add_argument(
        "--writers", type=int, default=4
    )
    register("busiest", busiest, "30m")
    register("leaders", leaders, "1h").add_argument("--places", type=int, default=10)
    register("sliding", sliding, "10m").add_argument("--windows", type=int, default=6)
    register("surges", surges, "30m")
    register("event-counts", event_counts, "10m").set_defaults(clock="arrival")
    parser = register("feed-totals", feed_totals)
    for name in (f.name for f in FEEDS):
        parser.add_argument(
            f"--{name}-offset", type=int, metavar="N", help="default: the earliest"
        )
    register("health", health, "1h")
    register("shares", shares, "1h")
    register("districts", districts, "20m").add_argument(
        "--tables", required=True, metavar="FOLDER"
    )
    register("takings", takings, "1h")
    register("sessions", sessions, "30m")
    register("heavy-pairs", heavy_pairs)
    register("distinct", distinct)
    register("archive", archive)
    register("pickup-hours", pickup_hours)
    register("latest-pickups", latest_pickups)
    register("merge-counts", merge_counts)
    parser = _add_job_command(add_parser, "merge-files", merge_files)
    parser.add_argument("--tables", required=True, metavar="FOLDER")


def _add_job_command(
    add_parser: AddParser, name: str, start: JobStarter
) -> ArgumentParser:
    parser = add_command(add_parser, name, start)
    parser.set_defaults(
        run=partial(_run_stream_job, start), clock="wall", lateness=duration("30m")
    )
    parser.add_argument(
        "--job", required=True, metavar="FOLDER", help="for progress and output"
    )
    parser.add_argument(
        "--interval", type=duration, help="between micro-batches; 10s in service"
    )
    parser.add_argument(
        "--max-files", type=int, metavar="N", help="per micro-batch and source"
    )
    parser.add_argument(
        "--max-records", type=int, metavar="N", help="for feed and Kafka topics"
    )
    parser.add_argument(
        "--until",
        choices=list(_RUN_MODES),
        default="stopped",
        help="run on, read what is there now, or also close all windows because the feeds ended",
    )
    return parser


def _add_window_args(parser: ArgumentParser, default_window: str | None) -> None:
    parser.add_argument(
        "--window", type=duration, default=default_window, help="default: %(default)s"
    )
    parser.add_argument(
        "--clock",
        choices=["wall", "arrival"],
        help="the time of reading, or the record's own",
    )
    parser.add_argument(
        "--lateness", type=duration, help="how far arrivals may be out of order"
    )


def _add_statement_args(parser: ArgumentParser) -> None:
    parser.add_argument("statement")
    parser.add_argument(
        "--strict", action="store_true", help="fail on a faulty trip record"
    )
    parser.add_argument(
        "--quarantine", metavar="FOLDER", help="set such records aside instead"
    )


def _add_cascade_args(parser: ArgumentParser, default_window: str) -> None:
    parser.add_argument(
        "--sum-window",
        type=duration,
        default=default_window,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--database", default="trips", help="where the topics are declared"
    )


def _run_stream_job(start: JobStarter, spark: SparkSession, options: Namespace) -> None:
    trigger_interval = options.interval
    if trigger_interval is None:
        trigger_interval = duration("10s" if options.until == "stopped" else "0s")
    create_job = partial(
        StreamJob,
        spark,
        options.job,
        pace=RateLimit(trigger_interval, options.max_files, options.max_records),
        wall_clock=options.clock == "wall",
        lateness=options.lateness,
        input_complete=options.until == "closed",
    )
    should_run = True
    while should_run:
        with suppress(NewStageError), create_job() as job:
            totals_store = start(job, options)
            should_run = _RUN_MODES[options.until](job)
    if totals_store is not None:
        print_csv(totals_store.read())


def _create_sql_session(job: StreamJob, options: Namespace) -> LiveSql:
    session = LiveSql(job)
    strict = options.strict or options.quarantine is not None
    session.declare_feeds(
        _trips(job, options), strict=strict, quarantine=options.quarantine
    )
    for name, schema in cascade.DERIVED_SCHEMAS.items():
        session.declare(table_name(name), _open_job_topic(job, options, name), schema)
    return session


def _get_topics_address(options: Namespace) -> str:
    if options.topics is None:
        raise SystemExit("say with --topics where the topics are")
    return options.topics


def _open_job_topic(job: StreamJob, options: Namespace, name: str) -> Topic:
    return open_topic(job.spark, _get_topics_address(options), name)


def _trips(job: StreamJob, options: Namespace) -> TripTopics:
    if options.recorded:
        return TripTables(job.spark, options.recorded).trip_topics()
    return open_trip_topics(job.spark, _get_topics_address(options))


def _open_counts_topic(job: StreamJob, options: Namespace, name: str) -> Topic:
    if options.recorded:
        return TripTables(job.spark, options.recorded).count_topic()
    return _open_job_topic(job, options, name)


def _output(job: StreamJob) -> str:
    return job.path("output")
