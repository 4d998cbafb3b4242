"""Test that queries match their SQL definitions exactly and handle empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from reachbook.catalog import find_queries, load_sql_definitions
from tests.compare import assert_matches_sql
from tests.settings import NO_BROADCAST_CONF, override_spark_conf

QUERIES = find_queries()
DEFINITIONS = load_sql_definitions()


def run_selected(request, spark, data_dir: str) -> dict[str, Future]:
    """Run a test class's selected queries concurrently, since one query leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def test_every_sql_definition_has_a_query():
    assert DEFINITIONS.keys() <= QUERIES.keys()


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, awkward_dir):
        with override_spark_conf(spark, NO_BROADCAST_CONF):
            return run_selected(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", DEFINITIONS)
    def test_result_matches_sql_definition(self, results, awkward_dir, name):
        assert_matches_sql(results[name].result(), DEFINITIONS[name], awkward_dir)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, small_dir):
        return run_selected(request, spark, small_dir)

    @pytest.mark.parametrize("name", DEFINITIONS)
    def test_result_matches_sql_definition(self, results, small_dir, name):
        assert_matches_sql(results[name].result(), DEFINITIONS[name], small_dir)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, empty_dir):
        return run_selected(request, spark, empty_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_result_is_empty(self, results, name):
        assert results[name].result().num_rows == 0
