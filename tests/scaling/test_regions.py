"""Test that regions small enough for a single task are partitioned locally."""

from collections import Counter

import pytest

from tallyway.operators.roads import regions
from tests.support.awkward import ROAD_TAGS
from tests.support.maps import build_spark_and_reference_graphs
from tests.test_routing import record_calls


def test_additional_regions_require_no_extra_graph_passes(spark, tmp_path, monkeypatch):
    nodes = [(60 * i + j, 0.001 * i, 0.001 * j) for i in range(60) for j in range(60)]
    streets = [
        refs
        for i in range(60)
        for refs in (range(60 * i, 60 * i + 60), range(i, 3600, 60))
    ]
    graph, reference = build_spark_and_reference_graphs(
        spark, tmp_path, nodes, [(list(refs), ROAD_TAGS) for refs in streets]
    )
    cut_calls = record_calls(monkeypatch, regions, "_candidate_cuts")
    region_by_vertex = dict(
        regions.partition_balanced_regions(graph, vertices_per_region=100).collect()
    )
    region_sizes = Counter(region_by_vertex.values())
    assert (
        len(cut_calls) == 3
        and region_by_vertex.keys() == reference.exits.keys()
        and sorted(region_sizes) == list(range(36))
    )
    assert all(size == pytest.approx(100, rel=0.12) for size in region_sizes.values())
    assert sum(
        region_by_vertex[a] != region_by_vertex[b] for a, b in reference.ways
    ) < 0.15 * len(reference.ways)
