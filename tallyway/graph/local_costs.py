"""Shortest-path costs within one cell, vectorized across many searches.

Costs are a matrix with a row per vertex and a column per search, so relaxing an arc once updates every search.
Low-degree vertices, such as the shape points of a road, are contracted first and their costs filled in at the end.
"""

from typing import NamedTuple

import numpy as np

MAX_BYPASSES = 25
COSTS_PER_STEP = 1 << 16
# With fewer candidate costs per row, call overhead outweighs the arithmetic when rows are relaxed one at a time.
MIN_OFFERS_PER_ROW = 2048


class Arcs(NamedTuple):
    """Weighted arcs whose tails and heads are row indices of a cost matrix."""

    tails: np.ndarray
    heads: np.ndarray
    costs: np.ndarray

    def take(self, index: np.ndarray | slice) -> "Arcs":
        return Arcs(self.tails[index], self.heads[index], self.costs[index])


def _relax_arcs(costs: np.ndarray, arcs: Arcs) -> None:
    """Relax arcs in place, one incoming arc per head at a time. Tails and heads must be disjoint."""
    arcs = arcs.take(np.argsort(arcs.heads))
    _, cursor, remaining = np.unique(arcs.heads, return_index=True, return_counts=True)
    while len(cursor):
        tails, heads, weights = arcs.take(cursor)
        costs[heads] = np.minimum(costs[heads], costs[tails] + weights[:, None])
        cursor = cursor[remaining > 1] + 1
        remaining = remaining[remaining > 1] - 1


def _select_vertices_to_contract(arcs: Arcs, jitter: np.ndarray) -> np.ndarray:
    """Return a mask for an independent set of vertices that each need few shortcuts to contract."""
    out_degree, in_degree = (
        np.bincount(endpoints, minlength=len(jitter)) for endpoints in arcs[:2]
    )
    selected = (out_degree * in_degree <= MAX_BYPASSES) & (out_degree + in_degree > 0)
    rank = out_degree * in_degree + jitter
    selected[np.where(rank[arcs.tails] > rank[arcs.heads], arcs.tails, arcs.heads)] = (
        False
    )
    return selected


def _add_shortcut_arcs(
    retained: Arcs, incoming: Arcs, outgoing: Arcs, size: int
) -> Arcs:
    """Return `retained` plus a shortcut per consecutive incoming and outgoing arc. `outgoing` and the result are sorted by tail."""
    start, stop = (
        np.searchsorted(outgoing.tails, incoming.heads, side)
        for side in ("left", "right")
    )
    in_index = np.repeat(np.arange(len(start)), stop - start)
    in_arcs = incoming.take(in_index)
    out_arcs = outgoing.take(
        (stop - np.cumsum(stop - start))[in_index] + np.arange(len(in_index))
    )
    shortcuts = Arcs(
        in_arcs.tails, out_arcs.heads, in_arcs.costs + out_arcs.costs
    ).take(in_arcs.tails != out_arcs.heads)
    tails, heads, costs = map(np.append, retained, shortcuts)
    order = np.argsort(keys := tails * size + heads, kind="stable")
    key_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return Arcs(
        tails[order[key_starts]],
        heads[order[key_starts]],
        np.minimum.reduceat(costs[order], key_starts),
    )


def _sweep(costs: np.ndarray, arcs: Arcs) -> None:
    """Relax one row at a time until convergence, alternating between ascending and descending cost in one search."""
    by_head = arcs.take(np.argsort(arcs.heads))
    vertices = np.arange(len(costs) + 1)
    in_offsets, out_offsets = (
        np.searchsorted(endpoints, vertices).tolist()
        for endpoints in (by_head.heads, arcs.tails)
    )
    is_stale = np.zeros(len(costs), bool)
    weights = by_head.costs[:, None]
    n_sweeps = 0
    is_stale[arcs.heads] = True
    reachable = np.flatnonzero(is_stale)
    while is_stale.any():
        order = reachable[np.argsort(costs[reachable, n_sweeps // 2 % costs.shape[1]])]
        for vertex in (order[::-1] if n_sweeps % 2 else order).tolist():
            if is_stale[vertex]:
                is_stale[vertex], incoming, row = (
                    False,
                    slice(in_offsets[vertex], in_offsets[vertex + 1]),
                    costs[vertex],
                )
                candidates = costs.take(by_head.tails[incoming], axis=0)
                candidates += weights[incoming]
                best = np.minimum.reduce(candidates)
                if np.count_nonzero(best < row):
                    np.minimum(row, best, out=row)
                    is_stale[
                        arcs.heads[out_offsets[vertex] : out_offsets[vertex + 1]]
                    ] = True
        n_sweeps += 1


def _sweep_together(costs: np.ndarray, arcs: Arcs) -> None:
    """Relax all rows at once until convergence, one incoming arc per row at a time."""
    in_degree, out_degree = (
        np.bincount(endpoints, minlength=len(costs))
        for endpoints in (arcs.heads, arcs.tails)
    )
    vertices = np.flatnonzero(in_degree + out_degree)
    # Sort by descending in-degree so the vertices with an n-th incoming arc always form a prefix of the rows.
    vertices = vertices[np.argsort(-in_degree[vertices])]
    row_index = np.empty(len(costs), np.int64)
    row_index[vertices] = np.arange(len(vertices))
    by_row = arcs.take(np.argsort(row_index[arcs.heads]))
    in_degree = in_degree[vertices]
    offsets = np.cumsum(in_degree) - in_degree
    lengths = np.searchsorted(-in_degree, -np.arange(in_degree[0]))
    nth_arcs = (by_row.take(offsets[:length] + n) for n, length in enumerate(lengths))
    arc_batches = [(row_index[batch.tails], batch.costs[:, None]) for batch in nth_arcs]
    rows, improved = costs[vertices], True
    while improved:
        previous = rows.copy()
        for tails, weights in arc_batches:
            candidates = rows.take(tails, axis=0)
            prefix = rows[: len(tails)]
            candidates += weights
            np.minimum(prefix, candidates, out=prefix)
        improved = (rows < previous).any()
    costs[vertices] = rows


def propagate_costs(costs: np.ndarray, arcs: Arcs) -> None:
    """Update `costs` in place to the minimum over all paths along `arcs`."""
    arcs = arcs.take(arcs.tails != arcs.heads)
    arcs = arcs.take(np.argsort(arcs.tails, kind="stable"))
    deferred = []
    rng = np.random.default_rng(0)
    while len(arcs.tails):
        selected = _select_vertices_to_contract(arcs, rng.random(len(costs)))
        is_incoming = selected[arcs.heads]
        is_outgoing = selected[arcs.tails]
        if 16 * np.count_nonzero(is_incoming | is_outgoing) < len(is_incoming):
            break
        deferred.append(arcs.take(is_incoming))
        _relax_arcs(costs, outgoing := arcs.take(is_outgoing))
        arcs = _add_shortcut_arcs(
            arcs.take(~(is_incoming | is_outgoing)), deferred[-1], outgoing, len(costs)
        )
    is_sparse = len(arcs.heads) * costs.shape[
        1
    ] < MIN_OFFERS_PER_ROW * np.count_nonzero(np.bincount(arcs.heads))
    (_sweep_together if is_sparse else _sweep)(costs, arcs)
    for incoming in reversed(deferred):
        _relax_arcs(costs, incoming)


def find_tight_arcs(costs: np.ndarray, arcs: Arcs) -> tuple[np.ndarray, np.ndarray]:
    """Return the arc and search indices for which the arc lies on a shortest path, sorted by arc."""
    n_searches = costs.shape[1]
    matches = [np.empty(0, np.int64)]
    finite_costs = np.where(np.isinf(costs), np.nan, costs)
    chunk_size = max(1, COSTS_PER_STEP // n_searches)
    for start in range(0, len(arcs.tails), chunk_size):
        tails, heads, weights = arcs.take(slice(start, start + chunk_size))
        candidates = finite_costs.take(tails, axis=0)
        candidates += weights[:, None]
        matches.append(
            start * n_searches
            + np.flatnonzero(candidates == finite_costs.take(heads, axis=0))
        )
    return np.divmod(np.concatenate(matches), n_searches)
