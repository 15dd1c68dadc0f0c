"""Test every registered query against its reference SQL, if any, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetfolio.queries.registry import discover_queries
from fleetfolio.queries.statements import sql_statements
from fleetfolio.sources.schemas import SCHEMAS
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import assert_same_rows, write_input_file, run_reference_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql_statements().keys())

# These reports return rows even for empty input: one per item in a fixed list, or a grand total.
EMPTY_INPUT_ROW_COUNTS = {
    "chunk_expectations": 3,
    "equipment_metrics": 1,
    "extraction_audit": 14,
    "feed_snapshot_export": 4,
    "metrics_rollup": 1,
    "standalone_equipment_metrics": 1,
}


def submit_all_queries(spark, folder):
    """Return a future for each query, keyed by name. Small queries mostly wait, so they run concurrently."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in QUERIES
        }


@pytest.fixture(scope="module")
def awkward_data(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    EdgeCaseTableGenerator(1).write(folder)
    return str(folder)


@pytest.fixture(scope="module", params=["small_data", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder):
    return submit_all_queries(spark, folder)


@pytest.fixture(scope="module")
def results_without_input(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_input_file(folder, name, [])
    return submit_all_queries(spark, str(folder))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folder, name):
    expected = run_reference_sql(name, folder)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_query_without_reference_sql_returns_rows(results, name):
    assert results[name].result().num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(results_without_input, name):
    assert results_without_input[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
