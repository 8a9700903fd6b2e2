"""Check queries against reference SQL on sample, edge-case and empty data, and check their plans."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from gapscope.queries import (
    dashboard,
    data_quality,
    heart_failure,
    jobs,
    measures,
    models,
    notes,
    staging,
    streams,
)
from gapscope.queries.sql import load_statement, list_statement_names
from tests.comparison import assert_same_rows, run_sql

MODULES = (
    jobs,
    streams,
    models,
    notes,
    heart_failure,
    measures,
    dashboard,
    data_quality,
    staging,
)
QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Physical operators that compare all pairs of rows or evaluate a Python UDF per row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, extracts):
    """Run the selected test cases concurrently and yield futures of their rows and physical plans."""

    def run_query(name, extract):
        result_df = QUERIES[name](spark, extracts[extract])
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["extract"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("extract", ["sf0.01", "odd", "empty"])
def test_query_matches_reference_sql(outcomes, extracts, extract, name):
    rows, plan = outcomes[name, extract].result()
    assert_same_rows(rows, run_sql(load_statement(name), extracts[extract]))
    assert rows.num_rows > 0 or extract == "empty"
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("extract", ["empty"])
def test_query_without_reference_sql_returns_no_rows_on_empty_input(
    outcomes, extract, name
):
    rows, _ = outcomes[name, extract].result()
    assert rows.num_rows == 0
