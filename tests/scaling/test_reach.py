"""Test that overlapping partition margins reduce reachability sketch shuffles without changing estimates."""

from tallyway.operators.roads import centrality
from tests.support import plain
from tests.support.awkward import ONE_WAY_TAGS, ROAD_TAGS
from tests.support.compare import assert_same_rows
from tests.support.maps import build_spark_and_reference_graphs
from tests.test_routing import record_calls


def test_partitions_process_multiple_hops_per_shuffle(spark, tmp_path, monkeypatch):
    nodes = [(id_, 0.0, 0.001 * id_) for id_ in range(600)]
    ways = [
        (list(range(300)), ROAD_TAGS),
        (list(range(299, 600)), ONE_WAY_TAGS),
        ([500, 20, 20], ONE_WAY_TAGS),
    ]
    graph, reference = build_spark_and_reference_graphs(spark, tmp_path, nodes, ways)
    send_calls = record_calls(monkeypatch, centrality, "sketches_to_send")
    counts_df = centrality.estimate_reach_counts(graph, hops=10, box_vertices=200)
    assert_same_rows(
        counts_df,
        [
            (vertex, len(plain.find_reachable(vertex, reference.exits, 10)))
            for vertex in reference.exits
        ],
    )
    assert len(send_calls) == 1
