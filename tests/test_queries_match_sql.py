"""Check that each query with reference SQL returns exactly the same rows, columns and types as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from martsync.queries.catalogue import QUERIES, get_reference_sql
from tests.awkward_data import generate_edge_case_tables
from tests.support import assert_same_table, run_sql, write_tables

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def dataset(request, tmp_path_factory):
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.001")
    tables = generate_edge_case_tables(seed=0) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, dataset):
    """Yield futures for the selected queries, run concurrently because each uses Spark only briefly."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(name: str):
        return QUERIES[name](spark, dataset).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_query, name)
        for name in QUERIES_WITH_SQL
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, dataset, name):
    assert_same_table(
        results[name].result(), run_sql(get_reference_sql(QUERIES[name]), dataset)
    )
