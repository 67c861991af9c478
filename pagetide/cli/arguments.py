"""Argument types and parser helpers shared by the CLI commands."""

import argparse
import inspect
from collections.abc import Callable
from datetime import UTC, datetime

from pagetide.functions.times import as_utc

TOPIC = "a folder, or kafka://host:port/name"


def add_command(
    subparsers, name: str, handler: Callable, documented_by: Callable | None = None
) -> argparse.ArgumentParser:
    """Register a subcommand for ``handler``, using the docstring of ``documented_by`` or the handler as help text."""
    text = inspect.getdoc(documented_by or handler)
    parser = subparsers.add_parser(
        name, help=text.splitlines()[0].replace("%", "%%"), description=text
    )
    parser.set_defaults(run=handler)
    return parser


def add_spark_options(parser: argparse.ArgumentParser, side: str, example: str) -> None:
    """Add a repeatable argument that passes Spark connector options to the ``source`` or ``target``."""
    parser.add_argument(
        f"--{side}-option",
        dest=f"{side}_options",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=f"an option of Spark's connector, such as {example}; may be repeated",
    )


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or ``now`` into a UTC datetime, assuming UTC if no time zone is given."""
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def flag(text: str) -> bool:
    """Parse ``true`` or ``false`` as a boolean."""
    if text not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"expected true or false, got {text!r}")
    return text == "true"


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value
