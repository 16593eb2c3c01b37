"""Test that connectivity results are exact when the graph is too large for one task, even after contraction."""

import pytest

from tallyway.operators.roads import connectivity
from tests.support import plain
from tests.support.awkward import ONE_WAY_TAGS, ROAD_TAGS
from tests.support.compare import assert_same_rows
from tests.support.maps import build_spark_and_reference_graphs, tangle


@pytest.fixture(scope="module")
def graphs(spark, tmp_path_factory):
    """Build a sparse graph with a long dead-end path and a long directed cycle, both scattered across the map."""
    nodes, ways = tangle(300, 330, one_way_share=0.7)
    nodes += [(id_, id_ * 0.37 % 1, id_ * 0.61 % 1) for id_ in range(1000, 1200)]
    ways += [
        ([1, *range(1000, 1050)], ROAD_TAGS),
        ([*range(1050, 1200), 1050], ONE_WAY_TAGS),
    ]
    return build_spark_and_reference_graphs(
        spark, tmp_path_factory.mktemp("tangle"), nodes, ways
    )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (connectivity.components, plain.components),
        (connectivity.strong_components, plain.strong_components),
        (connectivity.critical_links, plain.bridges),
        (connectivity.contract_chains, plain.chains),
    ],
)
def test_matches_reference_with_few_links_per_task(graphs, operator, expected):
    assert_same_rows(operator(graphs[0], links_per_task=120), expected(graphs[1]))
