"""Every query with a SQL definition returns exactly the same result as that definition does on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from branchtally.definitions import render_definition, list_definition_files
from branchtally.registry import named_queries
from tests.comparison import assert_tables_equal, run_sql

QUERIES_WITH_DEFINITIONS = {
    name: query
    for name, query in named_queries().items()
    if name in list_definition_files()
}
CATALOG_WRITING_QUERIES = (
    "build_warehouse",
    "catalog_warehouse_models",
    "publish_declared_views",
)


@pytest.fixture(scope="module", params=["awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    return awkward_dir if request.param == "awkward" else empty_dir


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each is too small to keep Spark busy.

    Each query gets its own session to isolate its temporary views. Queries that register models in the shared
    catalog run serially.
    """
    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(6) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        yield {
            name: (
                serial_pool if name in CATALOG_WRITING_QUERIES else parallel_pool
            ).submit(lambda query: query(spark.newSession(), data_dir).toArrow(), query)
            for name, query in QUERIES_WITH_DEFINITIONS.items()
            if name in selected
        }
        parallel_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(results, data_dir, awkward_dir, name):
    expected = run_sql(render_definition(name), data_dir)
    assert expected.num_rows or data_dir != awkward_dir
    assert_tables_equal(results[name].result(), expected)
