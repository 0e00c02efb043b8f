"""Check every query that has reference SQL against it, on both realistic and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from earshot.queries.listing import all_queries
from earshot.queries.stated import list_sql_results, load_result_sql
from tests.helpers import assert_matches_sql

QUERIES = {
    name: query for name, query in all_queries().items() if name in list_sql_results()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, sample_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"odd": odd_dir, "sample": sample_dir}

    def compare(name: str, tables: str) -> None:
        result_df = QUERIES[name](spark.newSession(), data_dirs[tables])
        assert_matches_sql(result_df, data_dirs[tables], load_result_sql(name))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (params["name"], params["tables"]): pool.submit(compare, **params)
        for params in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
