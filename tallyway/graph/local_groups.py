"""Connectivity algorithms for a single graph partition. Vertices are numbered 0 to `size` - 1."""

from array import array

import numpy as np


def linked_groups(tails: np.ndarray, heads: np.ndarray, size: int) -> np.ndarray:
    """Return the connected component id of each vertex, ignoring link direction."""
    component = np.arange(size)
    while (component[tails] != component[heads]).any():
        roots = component[tails], component[heads]
        np.minimum.at(component, np.maximum(*roots), np.minimum(*roots))
        while (component != component[component]).any():
            component = component[component]
    return component


def mutual_groups(tails: np.ndarray, heads: np.ndarray, size: int) -> np.ndarray:
    """Return the strongly connected component id of each vertex."""
    return _find_components_gabow(tails, heads, np.arange(len(tails)), size)


def bridgeless_groups(tails: np.ndarray, heads: np.ndarray, size: int) -> np.ndarray:
    """Return the 2-edge-connected component id of each vertex, treating links as undirected.

    The components form a forest in which every component has a smaller id than its parent.
    """
    link_ids = np.tile(np.arange(len(tails)), 2)
    return _find_components_gabow(
        np.append(tails, heads), np.append(heads, tails), link_ids, size
    )


def _find_components_gabow(
    tails: np.ndarray, heads: np.ndarray, link_ids: np.ndarray, size: int
) -> np.ndarray:
    """Find components with Gabow's path-based DFS (2000), modified to skip the link to a vertex's DFS parent.

    All state is in flat numeric arrays, since per-arc Python objects would use several times the memory.
    """
    order = np.argsort(tails, kind="stable")
    offsets = np.searchsorted(tails[order], np.arange(size + 1))
    heads, link_ids, next_arc, end_arc = map(
        memoryview, (heads[order], link_ids[order], offsets[:-1].copy(), offsets[1:])
    )
    component, stack_index, parent_link = (
        memoryview(np.full(size, -1)) for _ in range(3)
    )
    path = array("q")
    unassigned = array("q")
    cycle_starts = array("q")
    n_components = 0

    def visit(vertex: int, link_id: int) -> None:
        stack_index[vertex], parent_link[vertex] = len(unassigned), link_id
        cycle_starts.append(len(unassigned))
        unassigned.append(vertex)
        path.append(vertex)

    for root in range(size):
        if stack_index[root] < 0:
            visit(root, -1)
        while path:
            vertex = path[-1]
            for arc in range(next_arc[vertex], end_arc[vertex]):
                head = heads[arc]
                if stack_index[head] < 0:
                    next_arc[vertex] = arc + 1
                    visit(head, link_ids[arc])
                    break
                if component[head] < 0 and link_ids[arc] != parent_link[vertex]:
                    while cycle_starts[-1] > stack_index[head]:
                        cycle_starts.pop()
            else:
                path.pop()
                if cycle_starts[-1] == stack_index[vertex]:
                    start = cycle_starts.pop()
                    for member in unassigned[start:]:
                        component[member] = n_components
                    del unassigned[start:]
                    n_components += 1
    return np.array(component, np.int64)
