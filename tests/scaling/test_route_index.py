"""Test that the hub and dense-matrix search optimisations leave routes unchanged."""

from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyway.graph.local_search import (
    Adjacency,
    build_search_trees,
    build_search_trees_dense,
)
from tallyway.graph.overlay import OverlayLimits
from tallyway.operators.routing.router import Router
from tests.support.awkward import ROAD_TAGS
from tests.support.maps import build_spark_and_reference_graphs
from tests.test_local_kernels import property_settings
from tests.test_routing import (
    assert_canonical_routes,
    make_quantised_cost,
    generate_random_pairs,
)


@property_settings
@given(st.integers(0, 300), st.integers(0, 2**32))
def test_dense_search_trees_match_independent_searches(n_arcs, seed):
    rng, n_vertices = np.random.default_rng(seed), 24
    tails, heads = np.divmod(
        rng.permutation(np.flatnonzero(~np.eye(n_vertices, dtype=bool)))[:n_arcs],
        n_vertices,
    )
    graph = Adjacency(tails, heads, rng.integers(0, 4, n_arcs) + 1j, n_vertices)
    roots = np.arange(0, n_vertices, 2)
    expected = build_search_trees(
        graph, len(roots), np.arange(len(roots)) * n_vertices + roots, 0j
    )
    assert all(
        map(
            np.array_equal,
            build_search_trees_dense(graph, roots, np.arange(n_vertices)),
            expected,
        )
    )


def test_hubs_reduce_shortcut_count_on_continuous_grid(spark, tmp_path):
    rng, side = Random(1), 36
    ids = dict(
        zip(product(range(side), repeat=2), rng.sample(range(side * side), side * side))
    )
    nodes = [
        (id_, *(0.01 * (coord + rng.random()) for coord in position))
        for position, id_ in ids.items()
    ]
    ways = [
        ([ids[i, j], ids[neighbour]], ROAD_TAGS)
        for i, j in ids
        for neighbour in ((i, j + 1), (i + 1, j))
        if neighbour in ids
    ]
    graph, reference = build_spark_and_reference_graphs(spark, tmp_path, nodes, ways)
    cost, weight = make_quantised_cost(reference, 300)
    limits = OverlayLimits(
        cell_vertices=400, top_vertices=300, gates_per_task=8, hub_gates=8
    )
    hub_router, baseline_router = (
        Router.build(graph, cost, limits=variant)
        for variant in (limits, replace(limits, hub_gates=999))
    )
    assert (
        hub_router.overlay.levels[1].n_arcs < baseline_router.overlay.levels[1].n_arcs
    )
    assert_canonical_routes(
        spark, hub_router, reference, generate_random_pairs(reference, 100), weight
    )
