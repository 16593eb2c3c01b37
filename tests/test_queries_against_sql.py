"""Check that each query with reference SQL returns the same schema and rows as DuckDB."""

from importlib import import_module

import pytest

from tallyway.queries.catalog import discover_queries
from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}
GRAPH_SEARCH_QUERIES = [
    "bus_stop_catchments",
    "depot_distance_matrix",
    "nearest_depot",
    "saved_route_excess",
]


def assert_matches_sql(spark, folder, query_name):
    expected = run_sql(folder, REFERENCE_SQL[query_name])
    actual = QUERIES[query_name](spark, folder).toArrow()
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if REFERENCE_SQL[name] and name not in GRAPH_SEARCH_QUERIES
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(spark, folder, name)


@pytest.mark.routing
@pytest.mark.parametrize("name", GRAPH_SEARCH_QUERIES)
def test_graph_search_matches_reference_sql(spark, folder, name):
    assert_matches_sql(spark, folder, name)
