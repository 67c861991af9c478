"""Commands that output rows from catalog queries, live views and the progress report."""

import inspect
from argparse import ArgumentParser, Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.catalog import LIVE_VIEWS, QUERIES, Query
from pagetide.cli.arguments import add_command, flag, moment
from pagetide.plans.serving.report_set import publish_report_set
from pagetide.streaming.monitor import ProgressMonitor

# Argument parsers by type annotation. Other types are read as strings.
_ARGUMENT_PARSERS = {
    datetime: moment,
    date: date.fromisoformat,
    int: int,
    float: float,
    bool: flag,
    bool | None: flag,
}
# The Python API defaults to example values, which would be misleading on live data. The CLI instead defaults to
# the current time and requires explicit lookup keys, time ranges and cutoffs.
_WALL_CLOCK_DEFAULTS = {"request_time": "now", "now": "now", "clock_offset_hours": 0}
_REQUIRED_PARAMETERS = {
    "user_id",
    "domain",
    "page_id",
    "start",
    "end",
    "day",
    "before",
    "cut",
    "stop_at",
    "train_before",
}
_PARAMETER_HELP = {
    "target": "a folder in which to keep what the query writes; default: scratch space"
}


def add_commands(subparsers) -> None:
    """Register the query and reporting subcommands."""
    query_parser = subparsers.add_parser(
        "query", help="Run a report, lookup, audit or model on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="query", required=True, metavar="NAME"
    )
    for name, query in QUERIES.items():
        _add_query(query_subparsers, name, query)
    _add_query(subparsers, "publish-reports", publish_report_set)

    view_parser = _add_output_argument(add_command(subparsers, "read-view", _read_view))
    view_parser.add_argument("view", choices=LIVE_VIEWS)
    view_parser.add_argument(
        "--data", required=True, help="the folder that holds the view"
    )

    progress_parser = _add_output_argument(
        add_command(subparsers, "progress-report", _progress_report)
    )
    progress_parser.add_argument(
        "--monitor",
        required=True,
        help="the folder in which a job records its progress",
    )


def _add_query(subparsers, name: str, query: Query) -> None:
    parser = _add_output_argument(
        add_command(subparsers, name, _query, documented_by=query)
    )
    parser.set_defaults(query=query.__name__)
    parser.add_argument("--data", required=True, help="the data folder")
    for parameter in _get_query_parameters(query):
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_ARGUMENT_PARSERS.get(parameter.annotation, str),
            required=parameter.name in _REQUIRED_PARAMETERS,
            default=_WALL_CLOCK_DEFAULTS.get(parameter.name, parameter.default),
            help=(
                None
                if parameter.name in _REQUIRED_PARAMETERS
                else _PARAMETER_HELP.get(parameter.name, "default: %(default)s")
            ),
        )


def _query(spark: SparkSession, arguments: Namespace) -> None:
    query = QUERIES[arguments.query]
    kwargs = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_query_parameters(query)
    }
    _write_output(query(spark, arguments.data, **kwargs), arguments.output)


def _read_view(spark: SparkSession, arguments: Namespace) -> None:
    """Read a live view as of its last completed batch."""
    _write_output(
        LIVE_VIEWS[arguments.view](spark, arguments.data).read(), arguments.output
    )


def _progress_report(spark: SparkSession, arguments: Namespace) -> None:
    """Report throughput, backlog, failures and stalls for a monitored job's streams."""
    _write_output(ProgressMonitor(spark, arguments.monitor).report(), arguments.output)


def _write_output(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
        return
    json_col = F.to_json(
        F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    for (line,) in rows.select(json_col).toLocalIterator():
        print(line)


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    """Return the query's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _add_output_argument(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--output",
        help="a new folder for the rows as Parquet; without it they are printed as JSON",
    )
    return parser
