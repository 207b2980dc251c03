"""Argument parsing and output helpers shared across commands."""

from __future__ import annotations

import inspect
import re
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.feeds import FEEDS, Feed
from curbpulse.operators.messages import SQL_TIME_FORMAT

AddParser = Callable[..., ArgumentParser]

ADDRESS_HELP = "where the topics are: kafka://host:port, or a folder"
TABLES_HELP = "folder of the Parquet tables"

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def get_job_summary(job: Callable[..., object]) -> str:
    return inspect.getdoc(job).splitlines()[0]


def add_command(
    add_parser: AddParser, name: str, job: Callable[..., object]
) -> ArgumentParser:
    """Add a subcommand that uses the job's docstring as its help text."""
    return add_parser(
        name,
        help=get_job_summary(job),
        description=inspect.getdoc(job),
        formatter_class=RawDescriptionHelpFormatter,
    )


def add_csv_path_args(parser: ArgumentParser) -> None:
    for feed in FEEDS:
        parser.add_argument(
            f"--{feed.name}", metavar="PATH", help=f"the {feed.name} CSV files"
        )


def get_csv_paths(options: Namespace) -> dict[Feed, str]:
    paths = {feed: path for feed in FEEDS if (path := getattr(options, feed.name))}
    if not paths:
        raise SystemExit("name the files of at least one feed")
    return paths


def assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def duration(text: str) -> timedelta:
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if match is None:
        raise ArgumentTypeError(f"{text!r} is not a duration such as 10s, 3m, 1h or 2d")
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def print_csv(df: DataFrame) -> None:
    """Print all rows as CSV without a header, fetching one partition at a time."""
    csv_col = F.to_csv(
        F.struct("*"), {"timestampNTZFormat": SQL_TIME_FORMAT, "escape": '"'}
    )
    for (text,) in df.select(csv_col).toLocalIterator():
        print(text)
