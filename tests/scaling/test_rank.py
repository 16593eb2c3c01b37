"""Test that PageRank shuffles vertex scores between blocks as arrays."""

import pytest

from tallyway.graph import walks
from tallyway.operators.roads import centrality
from tests.support.maps import build_spark_and_reference_graphs, tangle
from tests.test_routing import record_calls


def test_iteration_shuffles_one_row_per_block_pair_not_per_edge(
    spark, tmp_path, monkeypatch
):
    graph, reference = build_spark_and_reference_graphs(
        spark, tmp_path, *tangle(7000, 9000)
    )
    stage_calls = record_calls(monkeypatch, walks, "stage")
    adjacency = reference.exits
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(11):
        dangling_mass = sum(
            scores[vertex] for vertex in adjacency if not adjacency[vertex]
        )
        previous_scores, scores = scores, dict.fromkeys(
            adjacency, (0.15 + 0.85 * dangling_mass) / len(adjacency)
        )
        for vertex, successors in adjacency.items():
            for successor in successors:
                scores[successor] += 0.85 * previous_scores[vertex] / len(successors)
    assert dict(centrality.page_rank(graph, iterations=11).collect()) == pytest.approx(
        scores, rel=1e-9
    )
    (_, blocks), (_, contributions) = stage_calls
    assert (
        blocks.count > 1
        and contributions.count == blocks.count * spark.sparkContext.defaultParallelism
    )
