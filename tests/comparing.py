"""Helpers for comparing results from Spark, DuckDB and plain Python."""

import io
import os
from collections import Counter
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetide.plain_sql import load_sql_statements

STATEMENTS = load_sql_statements()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Lists and structs also become tuples, and timestamps are timezone-aware."""
    return [
        _normalize_value(row)
        for row in zip(*[column.to_pylist() for column in _as_arrow(result).columns])
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both results have the same rows, including duplicates, ignoring order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(
        map(_normalize_value, expected)
        if isinstance(expected, list)
        else collect_rows(expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        actual_counts == expected_counts
    ), f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB over the exported tables of a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for entry in os.scandir(data_dir):
            if entry.name.endswith(".parquet"):
                files = (
                    os.path.join(entry.path, "*.parquet")
                    if entry.is_dir()
                    else entry.path
                )
                connection.read_parquet(files).create_view(
                    entry.name.removesuffix(".parquet")
                )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that the columns, types and rows match the result of the query's reference SQL statement."""
    actual_table = _as_arrow(actual)
    expected_table = run_sql(STATEMENTS[query_name], data_dir)
    assert _normalize_type(pa.struct(actual_table.schema)) == _normalize_type(
        pa.struct(expected_table.schema)
    )
    assert_same_rows(actual_table, expected_table)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written when ``df`` was collected."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            count_in_subtree(children.apply(n)) for n in range(children.size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows scanned from Parquet files when ``df`` was collected, excluding cache reads."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return ("list", _normalize_type(data_type.value_type))
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )
