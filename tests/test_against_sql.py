"""Run every query on sample, edge-case and empty tables, and compare it with its reference SQL if it has any."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from pagetide.catalog import QUERIES
from tests.builders import LARGE_DATA_SETTINGS
from tests.comparing import STATEMENTS, assert_matches_sql, get_physical_plan

_CROSS_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")
_PYTHON_UDF_OPERATOR = "BatchEvalPython"


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, awkward_dir) -> Iterator[dict[str, Future]]:
    """Map each selected query to a future of its result. Small queries are latency-bound, so they run concurrently."""

    def run_query(name: str) -> tuple[DataFrame, pa.Table]:
        session = spark.newSession()
        for key, value in (
            LARGE_DATA_SETTINGS if data_dir == awkward_dir else {}
        ).items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dir)
        return result_df, result_df.toArrow()

    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in QUERIES
        if name in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_result_and_physical_plan(outcomes, data_dir, empty_dir, name):
    result_df, arrow_table = outcomes[name].result()
    assert arrow_table.num_rows or data_dir == empty_dir
    plan = get_physical_plan(result_df)
    assert "Physical Plan" in plan
    assert not [
        operator
        for operator in (*_CROSS_JOIN_OPERATORS, _PYTHON_UDF_OPERATOR)
        if operator in plan
    ]
    if name in STATEMENTS:
        assert_matches_sql(arrow_table, name, data_dir)


def test_every_sql_statement_has_a_registered_query():
    assert set(STATEMENTS) <= set(QUERIES)
