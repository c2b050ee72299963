"""Check each exact query against its reference SQL definition."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from failwatch.queries.catalog import QUERIES
from failwatch.queries.definitions import get_query_sql, has_definition
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparing import assert_same_rows, plan_of, run_sql

EXACT_QUERIES = list(filter(has_definition, QUERIES))


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def data_dir(request, medium_dir, tmp_path_factory):
    if request.param == "supplied":
        return medium_dir
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Return a (plan, rows) future per selected query. Scheduling overhead dominates here, so they run concurrently."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return plan_of(result_df), result_df.toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(selected_names)}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql_without_cross_joins_or_python_udfs(
    outcomes, data_dir, name
):
    plan, rows = outcomes[name].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert_same_rows(rows, run_sql(get_query_sql(name), data_dir))
