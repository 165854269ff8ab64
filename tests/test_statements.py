"""Check exact queries against independent reference SQL, and run all queries on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.catalog import discover_queries
from tallymill.plans.workspace import scratch_scope
from tests.helpers import LARGE_SCALE_SETTINGS, assert_same_rows, run_sql, sql_columns
from tests.statements import STATEMENTS


def parametrize_queries(queries):
    return pytest.mark.parametrize(
        "query", list(queries), ids=lambda query: query.__name__
    )


@pytest.fixture(scope="class")
def data_dir(request):
    return request.getfixturevalue(request.cls.folder)


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Map each selected query in the test class to a future of its collected rows.

    Planning dominates the runtime at this size, so queries run concurrently in separate sessions.
    """

    def run_query(query):
        session = spark.newSession()
        for key, value in request.cls.settings.items():
            session.conf.set(key, value)
        with scratch_scope(session):
            return query(session, data_dir).collect()

    selected_items = (item for item in request.session.items if item.cls is request.cls)
    queries = [item.callspec.params["query"] for item in selected_items]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in queries}
        pool.shutdown(cancel_futures=True)


class TestSampleTables:
    folder, settings = "sample_dir", {}

    @parametrize_queries(STATEMENTS)
    def test_matches_reference_sql(self, data_dir, results, query):
        rows = results[query].result()
        expected = run_sql(data_dir, STATEMENTS[query])
        assert expected, "the tables give this query nothing to show"
        assert_same_rows(rows, expected)
        assert list(rows[0].asDict()) == sql_columns(data_dir, STATEMENTS[query])


class TestAwkwardTablesWithHotKeysSplit(TestSampleTables):
    folder, settings = "awkward_dir", LARGE_SCALE_SETTINGS


class TestEmptyTables:
    folder, settings = "empty_dir", {}

    @parametrize_queries(discover_queries().values())
    def test_returns_no_rows(self, results, query):
        assert results[query].result() == []
