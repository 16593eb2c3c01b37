"""Test that cost propagation avoids a per-junction loop when a sparse cell has few searches."""

import numpy as np
import pytest

from tallyway.graph import local_costs
from tallyway.graph.local_costs import Arcs, propagate_costs


@pytest.mark.parametrize(
    ("searches", "unused"), [(12, "_sweep"), (400, "_sweep_together")]
)
def test_street_grid_costs_match_bellman_ford(monkeypatch, searches, unused):
    monkeypatch.delattr(local_costs, unused)
    rng = np.random.default_rng(3)
    grid = np.arange(400).reshape(20, 20)
    starts = np.append(grid[:-1], grid[:, :-1])
    ends = np.append(grid[1:], grid[:, 1:])
    arcs = Arcs(
        np.append(starts, ends),
        np.append(ends, starts),
        rng.integers(0, 9, 2 * len(starts)).astype(float),
    )
    arcs = arcs.take(rng.random(len(arcs.tails)) < 0.9)
    costs = np.full((grid.size, searches), np.inf)
    costs[rng.permutation(grid.size)[:searches], np.arange(searches)] = 0
    expected = costs.copy()
    while (
        (candidate_costs := expected[arcs.tails] + arcs.costs[:, None])
        < expected[arcs.heads]
    ).any():
        np.minimum.at(expected, arcs.heads, candidate_costs)
    propagate_costs(costs, arcs)
    assert (costs == expected).all()
