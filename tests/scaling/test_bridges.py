"""Test that bridge detection resolves dead ends locally, regardless of their number."""

from tallyway.graph import bridges
from tallyway.operators.roads.connectivity import critical_links
from tests.support import plain
from tests.support.awkward import ROAD_TAGS
from tests.support.compare import assert_same_rows
from tests.support.maps import build_spark_and_reference_graphs
from tests.test_routing import record_calls


def test_dead_ends_exceeding_task_limit_skip_spanning_forest(
    spark, tmp_path, monkeypatch
):
    nodes = [
        (10 * street + step, 0.0001 * step, 0.01 * street)
        for street in range(92)
        for step in range(5)
    ]
    ways = [([*range(0, 900, 10), 0], ROAD_TAGS)]
    for first_id in range(0, 920, 10):
        ways += [
            (list(range(first_id, first_id + 4)), ROAD_TAGS),
            ([first_id + 1, first_id + 4], ROAD_TAGS),
        ]
    graph, reference = build_spark_and_reference_graphs(spark, tmp_path, nodes, ways)
    spanning_forest_calls = record_calls(monkeypatch, bridges, "_spanning_forest")
    assert_same_rows(
        critical_links(graph, links_per_task=150), plain.bridges(reference)
    )
    assert not spanning_forest_calls
