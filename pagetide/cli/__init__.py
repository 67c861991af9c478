"""Command-line interface with one subcommand per job, plus ``query`` for catalog queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

import pagetide
from pagetide.cli import queries, streams, tables
from pagetide.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to a handler taking the session and parsed arguments."""
    parser = argparse.ArgumentParser(prog="pagetide", description=pagetide.__doc__)
    parser.add_argument(
        "--web-ui",
        action="store_true",
        help="serve Spark's web pages while the command runs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (streams, tables, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    arguments = build_parser().parse_args(argv)
    arguments.run(
        spark or build_session(f"pagetide {arguments.command}", arguments.web_ui),
        arguments,
    )
