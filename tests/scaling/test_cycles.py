"""Test that cycle detection uses little memory, regardless of search depth."""

import tracemalloc

import numpy as np

from tallyway.graph.local_groups import mutual_groups


def test_long_cycle_uses_bounded_memory_per_vertex():
    vertices = np.arange(20_000)
    tracemalloc.start()
    components = mutual_groups(vertices, np.roll(vertices, 1), len(vertices))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert not components.any() and peak_bytes < 150 * len(vertices)
