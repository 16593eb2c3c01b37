"""Batched shortest-path searches within one cell, vectorized with numpy.

A label is a complex number: the real part is the cost and the imaginary part is the tie-breaker. This relies
on numpy ordering complex numbers lexicographically.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from tallyway.graph.local_costs import Arcs, propagate_costs, find_tight_arcs

UNREACHED = complex(np.inf, 0)
LABELS_PER_BATCH = 1 << 17
LABELS_PER_MATRIX = 1 << 20
MIN_MATRIX_SEARCHES = 8
MAX_MATRIX_VERTICES = 1 << 15


class Adjacency:
    """Compressed sparse row (CSR) graph on vertices 0 to `size` - 1. Arc slots are sorted by tail, then by arc id."""

    def __init__(
        self, tails: np.ndarray, heads: np.ndarray, weights: np.ndarray, size: int
    ):
        self.size = size
        self.tail_of_arc = tails
        self.arcs = np.argsort(tails, kind="stable")
        self.heads, self.weights = heads[self.arcs], weights[self.arcs]
        self.degree = np.bincount(tails, minlength=size)
        self.first = np.cumsum(self.degree) - self.degree

    def batches(
        self, search_ids: np.ndarray, labels_per_batch: int = LABELS_PER_BATCH
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Batch items by search id, with about `labels_per_batch` labels per batch. The default fits the CPU cache.

        Yields each batch's search ids, its item indices, and the label array offset of each item's search.
        """
        unique_ids, inverse = np.unique(search_ids, return_inverse=True)
        order = np.argsort(inverse, kind="stable")
        batch_size = max(1, labels_per_batch // self.size)
        split_points = np.searchsorted(
            inverse[order], np.arange(batch_size, len(unique_ids), batch_size)
        )
        for start, items in zip(
            range(0, len(unique_ids), batch_size), np.split(order, split_points)
        ):
            yield unique_ids[start : start + batch_size], items, (
                inverse[items] - start
            ) * self.size


class ShortestPathTrees(NamedTuple):
    """Search results indexed by state, defined as `search * size + vertex`."""

    labels: np.ndarray
    last_arc: np.ndarray
    tied: np.ndarray


def build_search_trees(
    graph: Adjacency,
    n_searches: int,
    seeds: np.ndarray,
    seed_labels: np.ndarray | complex,
    limit: float = np.inf,
    goals: np.ndarray | None = None,
    excluded_search: np.ndarray | None = None,
) -> ShortestPathTrees:
    """Relax arcs outward from the seed states until no label with a cost up to `limit` improves.

    `goals` are states grouped by search, with at least one per search. If given, each search is bounded by its
    highest goal cost. When several arcs into a state are equally good, the first is kept and the state is marked `tied`.
    `excluded_search` holds, for each arc slot, a search that may not use that arc.
    """
    labels = np.full(n_searches * graph.size, UNREACHED)
    no_arc = len(graph.arcs)
    last_arc = np.full(len(labels), no_arc)
    tied = np.zeros(len(labels), bool)
    limits = np.full(n_searches, limit)
    if goals is not None:
        goal_offsets = np.searchsorted(goals // graph.size, np.arange(n_searches))

    np.minimum.at(labels, seeds, seed_labels)
    frontier = np.unique(seeds)
    for iteration in count():
        if not len(frontier):
            break
        if goals is not None and iteration % 4 == 0:
            limits = np.maximum.reduceat(labels.real[goals], goal_offsets)
        frontier = frontier[labels.real[frontier] <= limits[frontier // graph.size]]
        vertex = frontier % graph.size
        degree = graph.degree[vertex]
        frontier_index = np.repeat(np.arange(len(frontier)), degree)
        slot = (graph.first[vertex] + degree - np.cumsum(degree))[
            frontier_index
        ] + np.arange(len(frontier_index))
        state = (frontier - vertex)[frontier_index] + graph.heads[slot]
        candidate = labels[frontier][frontier_index] + graph.weights[slot]

        eligible = np.flatnonzero(candidate.real <= labels.real[state])
        if excluded_search is not None:
            eligible = eligible[
                excluded_search[slot[eligible]] != state[eligible] // graph.size
            ]
        state = state[eligible]
        arc = graph.arcs[slot[eligible]]
        candidate = candidate[eligible]
        improved = candidate < labels[state]
        np.minimum.at(labels, state, candidate)
        best = np.flatnonzero(candidate == labels[state])
        state = state[best]
        arc = arc[best]
        improved = improved[best]

        last_arc[state[improved]] = no_arc
        np.minimum.at(last_arc, state, arc)
        selected = improved & (last_arc[state] == arc)
        frontier = state[selected]
        tied[frontier] = False
        tied[state[~selected]] = True
    return ShortestPathTrees(labels, last_arc, tied)


def _compute_min_tie_breakers(
    tails: np.ndarray,
    heads: np.ndarray,
    weights: np.ndarray,
    seeds: np.ndarray,
    size: int,
) -> np.ndarray:
    """Return the minimum sum of `weights` from a seed to each state. Optimized for most states having in-degree 1."""
    is_junction = np.bincount(heads, minlength=size) > 1
    is_junction[seeds] = True
    enters_junction = is_junction[heads]
    ancestor = np.arange(size)
    offset = np.zeros(size)
    ties = np.full(size, np.inf)
    ancestor[heads], offset[heads], ties[seeds] = (
        np.where(enters_junction, heads, tails),
        np.where(enters_junction, 0, weights),
        0,
    )
    while ((next_ancestor := ancestor[ancestor]) != ancestor).any():
        offset += offset[ancestor]
        ancestor = next_ancestor
    tails, heads, weights = (
        ancestor[tails[enters_junction]],
        heads[enters_junction],
        offset[tails[enters_junction]] + weights[enters_junction],
    )
    while len(
        improved := np.flatnonzero((candidates := ties[tails] + weights) < ties[heads])
    ):
        np.minimum.at(ties, heads[improved], candidates[improved])
    return ties[ancestor] + offset


def build_search_trees_dense(
    graph: Adjacency, roots: np.ndarray, targets: np.ndarray
) -> ShortestPathTrees:
    """Build the same trees as `build_search_trees` from many `roots` to all `targets`, using one dense cost matrix."""
    slots = np.empty_like(graph.arcs)
    slots[graph.arcs] = np.arange(len(slots))
    tails = graph.tail_of_arc
    heads = graph.heads[slots]
    weights = graph.weights[slots]
    is_valid_tail = np.bincount(heads, minlength=graph.size) > 0
    is_valid_head = graph.degree > 0
    is_valid_tail[roots] = is_valid_head[targets] = True
    valid_arcs = np.flatnonzero(is_valid_tail[tails] & is_valid_head[heads])
    arcs = Arcs(tails, heads, weights.real).take(valid_arcs)
    search_ids = np.arange(len(roots))
    costs = np.full((graph.size, len(roots)), np.inf)
    costs[roots, search_ids] = 0
    propagate_costs(costs, arcs)

    tight_index, search = find_tight_arcs(costs, arcs)
    arc = valid_arcs[tight_index]
    base = search * graph.size
    prev_state = base + tails[arc]
    state = base + heads[arc]
    tie_weights = weights.imag[arc]
    ties = _compute_min_tie_breakers(
        prev_state, state, tie_weights, search_ids * graph.size + roots, costs.size
    )
    is_best = ties[prev_state] + tie_weights == ties[state]
    labels = costs.T.astype(complex, order="C").ravel()
    last_arc = np.full(costs.size, len(slots))
    labels.imag = np.where(np.isinf(ties), 0, ties)
    np.minimum.at(last_arc, state[is_best], arc[is_best])
    return ShortestPathTrees(
        labels, last_arc, np.bincount(state[is_best], minlength=costs.size) > 1
    )


class ShortestPaths(NamedTuple):
    """The pairs that have a path, and their labels. Path `i` is `arcs[offsets[i] : offsets[i + 1]]`."""

    pairs: np.ndarray
    labels: np.ndarray
    offsets: np.ndarray
    arcs: np.ndarray


def _search_pairs(
    graph: Adjacency, roots: np.ndarray, targets: np.ndarray, is_barrier: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a shortest-path tree from each root and backtrack to it from all its targets at once.

    Returns each pair's label (`UNREACHED` if its path crosses a barrier), whether backtracking encountered a tie,
    and the path steps as three rows: the pair index, the position counted from the target, and the arc.
    """
    labels = np.full(len(roots), UNREACHED)
    has_tie = np.zeros(len(roots), bool)
    steps = [np.empty((3, 0), np.int64)]
    use_dense = (
        graph.size <= MAX_MATRIX_VERTICES
        and np.count_nonzero(np.bincount(roots)) >= MIN_MATRIX_SEARCHES
    )
    for batch, pair, base in graph.batches(
        roots, LABELS_PER_MATRIX if use_dense else LABELS_PER_BATCH
    ):
        vertex = targets[pair]
        seeds = np.arange(len(batch)) * graph.size + batch
        if use_dense:
            trees = build_search_trees_dense(graph, batch, vertex)
        else:
            trees = build_search_trees(
                graph, len(batch), seeds, 0j, goals=base + vertex
            )
        labels[pair] = trees.labels[base + vertex]
        active, n_steps = labels[pair] != UNREACHED, 0
        while active.any():
            pair = pair[active]
            base = base[active]
            vertex = vertex[active]
            has_tie[pair] |= trees.tied[base + vertex]
            arc = trees.last_arc[base + vertex]
            steps.append(np.stack([pair, np.full(len(pair), n_steps), arc]))
            vertex = graph.tail_of_arc[arc]
            n_steps = n_steps + 1
            not_at_root = vertex != roots[pair]
            labels[pair[not_at_root & is_barrier[vertex]]] = UNREACHED
            active = not_at_root & ~is_barrier[vertex]
    return labels, has_tie, np.hstack(steps)


def find_shortest_paths(
    forward: Adjacency,
    backward: Adjacency,
    sources: np.ndarray,
    targets: np.ndarray,
    barriers: np.ndarray,
) -> ShortestPaths:
    """Find the shortest path for each pair of distinct vertices, omitting paths that pass through `barriers`.

    Ties go to the path with the lower arc id at the point of divergence, which a backward search from the
    target finds directly. Pairs whose source is shared by more pairs than their target are searched forward
    instead, and searched again backward only if they encounter a tie.
    """
    is_barrier = np.zeros(forward.size, bool)
    is_barrier[barriers] = True
    labels = np.full(len(sources), UNREACHED)
    use_backward = np.bincount(sources)[sources] <= np.bincount(targets)[targets]

    selected = np.flatnonzero(~use_backward)
    labels[selected], has_tie, (pair, position, arc) = _search_pairs(
        forward, sources[selected], targets[selected], is_barrier
    )
    forward_steps = np.stack([selected[pair], -1 - position, arc])[:, ~has_tie[pair]]
    use_backward[selected[has_tie]] = True

    selected = np.flatnonzero(use_backward)
    labels[selected], _, (pair, position, arc) = _search_pairs(
        backward, targets[selected], sources[selected], is_barrier
    )
    steps = np.hstack([forward_steps, np.stack([selected[pair], position, arc])])

    pair, position, arc = steps[:, labels[steps[0]] != UNREACHED]
    lengths = np.bincount(pair, minlength=len(sources))
    pairs = np.flatnonzero(lengths)
    end_offsets = np.cumsum(lengths)
    path_arcs = np.empty_like(arc)
    path_arcs[end_offsets[pair] - lengths[pair] * (position >= 0) + position] = arc
    return ShortestPaths(
        pairs, labels[pairs], np.append(0, end_offsets[pairs]), path_arcs
    )
