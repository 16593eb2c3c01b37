"""Property-based tests for the task-local graph algorithms on small generated graphs."""

import heapq

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.graph.local_groups import bridgeless_groups, linked_groups, mutual_groups
from tallyway.graph.local_search import Adjacency, find_shortest_paths
from tests.support.plain import find_reachable

NUM_VERTICES = 9
vertices = st.integers(0, NUM_VERTICES - 1)
pairs = st.tuples(vertices, vertices).filter(lambda pair: pair[0] != pair[1])
property_settings = settings(max_examples=300, deadline=None, database=None)


def columns(rows):
    return np.array(list(rows), np.int64).reshape(-1, 2).T


def get_reachable_vertices(arcs, start):
    return find_reachable(
        start, {tail: [b for a, b in arcs if a == tail] for tail in range(NUM_VERTICES)}
    )


def to_undirected(links):
    return links + [link[::-1] for link in links]


def get_component_members(component_ids, vertex):
    return set(np.flatnonzero(component_ids == component_ids[vertex]))


def find_canonical_path(costs, start, end):
    queue, settled = [(0, 0, (), (start,))], set()
    while queue:
        cost, hops, arcs, path = heapq.heappop(queue)
        if path[-1] == end:
            return complex(cost, hops), path
        if path[-1] not in settled:
            settled.add(path[-1])
            for arc, ((a, b), arc_cost) in enumerate(costs.items()):
                if a == path[-1]:
                    heapq.heappush(
                        queue, (cost + arc_cost, hops + 1, (*arcs, arc), (*path, b))
                    )
    return None


@property_settings
@given(
    st.dictionaries(pairs, st.integers(0, 2), max_size=40),
    st.lists(pairs),
    st.sets(vertices, max_size=2),
)
def test_shortest_paths_minimise_cost_then_hops_then_arc_ids(costs, requests, barriers):
    tails, heads = columns(costs)
    weights = np.array([cost + 1j for cost in costs.values()], complex)
    adjacencies = Adjacency(tails, heads, weights, NUM_VERTICES), Adjacency(
        heads, tails, weights, NUM_VERTICES
    )
    paths = find_shortest_paths(
        *adjacencies, *columns(requests), np.array(list(barriers), np.int64)
    )
    actual = {
        pair_idx: (label, (requests[pair_idx][0], *heads[paths.arcs[start:end]]))
        for pair_idx, label, start, end in zip(
            paths.pairs, paths.labels, paths.offsets, paths.offsets[1:]
        )
    }
    reference_paths = {
        i: find_canonical_path(costs, *pair) for i, pair in enumerate(requests)
    }
    assert actual == {
        i: path
        for i, path in reference_paths.items()
        if path and barriers.isdisjoint(path[1][1:-1])
    }


@property_settings
@given(st.lists(pairs, max_size=16), vertices)
def test_components_match_reachability_definitions(links, vertex):
    connected = get_reachable_vertices(to_undirected(links), vertex)
    scc = {
        other
        for other in get_reachable_vertices(links, vertex)
        if vertex in get_reachable_vertices(links, other)
    }
    reachable_after_removal = (
        get_reachable_vertices(to_undirected(links[:i] + links[i + 1 :]), vertex)
        for i in range(len(links))
    )
    assert (
        get_component_members(linked_groups(*columns(links), NUM_VERTICES), vertex)
        == connected
    )
    assert (
        get_component_members(mutual_groups(*columns(links), NUM_VERTICES), vertex)
        == scc
    )
    assert get_component_members(
        bridgeless_groups(*columns(links), NUM_VERTICES), vertex
    ) == connected.intersection(*reachable_after_removal)
