"""Check that each catalog query with a reference SQL statement matches the DuckDB result."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import LARGE_DATA_CONF, assert_matches_sql
from watchmill.queries.catalog import QUERIES

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["small_data", "odd_data", "empty_data"])
def comparisons(request, spark):
    """Run the comparisons for all selected tests concurrently, as one alone leaves most cores idle.

    The edge-case dataset (``odd_data``) is configured to exercise the large-input code paths.
    """
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "odd_data":
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)

    def check_query(name):
        result_df = QUERIES[name](session, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dir)

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if hasattr(test, "callspec")
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params.get("comparisons") == request.param
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql_without_cross_join(comparisons, name):
    comparisons[name].result()


def test_every_sql_constant_has_matching_query():
    modules = {inspect.getmodule(query) for query in QUERIES.values()}
    constants = {
        name for module in modules for name in vars(module) if name.endswith("_SQL")
    }
    assert constants == {f"{name.upper()}_SQL" for name in SQL_STATEMENTS}
