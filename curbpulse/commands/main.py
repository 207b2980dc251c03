"""Parse command-line arguments, create a Spark session and run the selected job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import curbpulse
from curbpulse.commands import batch, streams
from curbpulse.commands.options import assignment
from curbpulse.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="curbpulse", description=curbpulse.__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=assignment,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    batch.add_commands(subparsers.add_parser)
    streams.add_commands(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI, printing results to stdout and logging counts, schemas and errors."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(curbpulse.__name__).setLevel(logging.INFO)
    options.run(
        build_session(f"curbpulse {options.command}", dict(options.conf)), options
    )
