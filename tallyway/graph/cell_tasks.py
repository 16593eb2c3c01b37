"""Task functions that each process one cell of an overlay graph; see `overlay` and `searches` for terminology.

Every task receives the cell's rows: its internal arcs, and its boundary nodes (`gates`) as rows with a null `dst`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyway.graph.local_groups import linked_groups
from tallyway.graph.local_search import (
    UNREACHED,
    Adjacency,
    ShortestPaths,
    find_shortest_paths,
    build_search_trees,
)

_ARC_SCHEMA = "src long, dst long, cost double, tie double, first_hop long, turns binary, via array<long>"
SHORTCUT_SCHEMA = f"{_ARC_SCHEMA}, node_id long, fragment long, n_arcs long, cell long, is_hub boolean"
LEG_SCHEMA = f"origin long, target long, floor double, fragment long, settled boolean, {_ARC_SCHEMA}"
LABEL_SCHEMA = "search long, node_id long, cost double, tie double"

PAIRS_PER_BATCH = 1 << 18
# Sample size for hub selection only. Shortcuts are still computed for every boundary node.
MAX_CANDIDATE_BOUNDARY_NODES = 384
MIN_HUB_PATHS = 24

_EMPTY_INT_ARRAY = np.empty(0, np.int64)


def _column_to_numpy(table: pa.Table, column: str) -> np.ndarray:
    return pc.fill_null(table[column], 0).to_numpy()


def _to_complex_labels(table: pa.Table) -> np.ndarray:
    return _column_to_numpy(table, "cost") + 1j * _column_to_numpy(table, "tie")


class _CellGraph:
    """A cell's graph with local vertex indices, optionally extended with request legs.

    Real vertices are indexed first, followed by a virtual vertex for each origin and each target, so that no
    path can pass through the legs of another request.
    """

    def __init__(
        self,
        rows: pa.Table,
        legs: pa.Table | None = None,
        extra: np.ndarray = _EMPTY_INT_ARRAY,
    ):
        boundary_nodes = rows.filter(rows["dst"].is_null()).sort_by("src")
        arcs = rows.filter(rows["dst"].is_valid())
        if legs is not None:
            arcs = pa.concat_tables([arcs, legs], promote_options="default")
        arcs = arcs.sort_by(
            [("first_hop", "ascending"), ("turns", "ascending"), ("dst", "ascending")]
        )
        id_arrays = [
            column.drop_null().to_numpy()
            for column in (boundary_nodes["src"], arcs["src"], arcs["dst"])
        ]
        self.ids = np.unique(np.concatenate([*id_arrays, extra]))
        self.gates = self.number(_column_to_numpy(boundary_nodes, "src"))
        self.exit_costs = _column_to_numpy(boundary_nodes, "exit_cost")
        self.entry_costs = _column_to_numpy(boundary_nodes, "entry_cost")

        tails = self.number(_column_to_numpy(arcs, "src"))
        heads = self.number(_column_to_numpy(arcs, "dst"))
        self.origins = self.targets = _EMPTY_INT_ARRAY
        if legs is not None:
            self.origins = np.unique(_column_to_numpy(legs, "origin"))
            self.targets = np.unique(_column_to_numpy(legs, "target"))
            tails = np.where(
                arcs["src"].is_null(),
                self.origin_number(_column_to_numpy(arcs, "origin")),
                tails,
            )
            heads = np.where(
                arcs["dst"].is_null(),
                self.target_number(_column_to_numpy(arcs, "target")),
                heads,
            )
        self.size = len(self.ids) + len(self.origins) + len(self.targets)

        unique_idx = np.sort(np.unique(tails * self.size + heads, return_index=True)[1])
        self.tails = tails[unique_idx]
        self.heads = heads[unique_idx]
        self.first_hops = _column_to_numpy(arcs, "first_hop")[unique_idx]
        weights = _to_complex_labels(arcs)[unique_idx]
        self.forward = Adjacency(self.tails, self.heads, weights, self.size)
        self.backward = Adjacency(self.heads, self.tails, weights, self.size)

    def number(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ids, ids)

    def origin_number(self, ids: np.ndarray) -> np.ndarray:
        return len(self.ids) + np.searchsorted(self.origins, ids)

    def target_number(self, ids: np.ndarray) -> np.ndarray:
        return len(self.ids) + len(self.origins) + np.searchsorted(self.targets, ids)

    def paths(
        self, starts: np.ndarray, ends: np.ndarray, barriers: np.ndarray
    ) -> ShortestPaths:
        return find_shortest_paths(self.forward, self.backward, starts, ends, barriers)

    def gate_paths(
        self, vertices: np.ndarray, outward: bool
    ) -> Iterator[tuple[np.ndarray, ShortestPaths]]:
        """Yield batches of shortest paths from `vertices` to all other boundary nodes, or the reverse if not `outward`.

        Each batch includes the index into `vertices` for each of its paths.
        """
        for batch in np.array_split(
            np.arange(len(vertices)),
            1 + len(vertices) * len(self.gates) // PAIRS_PER_BATCH,
        ):
            indices, boundary_nodes = (
                grid.ravel() for grid in np.meshgrid(batch, self.gates)
            )
            indices, boundary_nodes = (
                indices[vertices[indices] != boundary_nodes],
                boundary_nodes[vertices[indices] != boundary_nodes],
            )
            paths = self.paths(
                *(
                    (vertices[indices], boundary_nodes)
                    if outward
                    else (boundary_nodes, vertices[indices])
                ),
                self.gates,
            )
            yield indices[paths.pairs], paths

    def hubs(self) -> np.ndarray:
        """Select interior vertices on many boundary-to-boundary paths, where splitting the paths yields fewer arcs."""
        sampled_nodes = self.gates[
            np.random.default_rng(0).permutation(len(self.gates))[
                :MAX_CANDIDATE_BOUNDARY_NODES
            ]
        ]
        starts, ends = (
            sampled_nodes[indices]
            for indices in np.nonzero(~np.eye(len(sampled_nodes), dtype=bool))
        )
        paths = self.paths(starts, ends, self.gates)
        path_vertices = self.tails[paths.arcs]
        lengths = np.diff(paths.offsets)
        order = np.argsort(path_vertices)
        path_counts = np.bincount(path_vertices, minlength=self.size)
        paths_by_vertex = np.repeat(np.arange(len(lengths)), lengths)[order]
        vertex_offsets = np.append(0, np.cumsum(path_counts))
        is_unsplit, hubs = np.ones(len(lengths), bool), []
        path_counts[self.gates] = 0
        while path_counts[vertex := path_counts.argmax()] >= MIN_HUB_PATHS and 2 * len(
            hubs
        ) < len(self.gates):
            path_ids = paths_by_vertex[
                vertex_offsets[vertex] : vertex_offsets[vertex + 1]
            ]
            path_ids, path_counts[vertex] = path_ids[is_unsplit[path_ids]], 0
            if len(path_ids) > 1.5 * sum(
                len(np.unique(endpoints[paths.pairs[path_ids]]))
                for endpoints in (starts, ends)
            ):
                hubs.append(vertex)
                is_unsplit[path_ids], sizes = False, lengths[path_ids]
                positions = np.repeat(
                    paths.offsets[path_ids + 1] - np.cumsum(sizes), sizes
                ) + np.arange(sizes.sum())
                path_counts -= np.bincount(
                    path_vertices[positions], minlength=self.size
                )
        return np.array(hubs, np.int64)

    def fragments(self) -> np.ndarray:
        """Label each vertex with the smallest boundary node id, if any, in its connected component within the cell."""
        component = linked_groups(self.tails, self.heads, self.size)
        min_boundary_ids = np.full(self.size, np.iinfo(np.int64).max)
        np.minimum.at(min_boundary_ids, component[self.gates], self.ids[self.gates])
        return min_boundary_ids[component]

    def as_arcs(self, paths: ShortestPaths, traced: bool) -> pa.Table:
        """Convert each path to a single arc of the next level. Virtual origin and target endpoints become null."""
        first_arcs = paths.arcs[paths.offsets[:-1]]
        last_arcs = paths.arcs[paths.offsets[1:] - 1]
        num_paths = len(first_arcs)
        turns = pa.nulls(num_paths, pa.binary())
        via = pa.nulls(num_paths, pa.list_(pa.int64()))
        if traced:
            offsets = paths.offsets.astype(np.int32)
            rank_bytes = self._choices()[paths.arcs].astype(">u4").tobytes()
            turns = pa.Array.from_buffers(
                pa.binary(),
                num_paths,
                [None, *map(pa.py_buffer, (4 * offsets, rank_bytes))],
            )
            via_ids = self.ids[self.tails[np.delete(paths.arcs, offsets[:-1])]]
            via = pa.ListArray.from_arrays(
                offsets - np.arange(num_paths + 1, dtype=np.int32), via_ids
            )
        return pa.table(
            {
                "src": self._real_ids(self.tails[first_arcs]),
                "dst": self._real_ids(self.heads[last_arcs]),
                "cost": paths.labels.real,
                "tie": paths.labels.imag,
                "first_hop": self.first_hops[first_arcs],
                "turns": turns,
                "via": via,
            }
        )

    def _real_ids(self, vertices: np.ndarray) -> pa.Array:
        return pa.array(self.ids).take(
            pa.array(vertices, mask=vertices >= len(self.ids))
        )

    def _choices(self) -> np.ndarray:
        """Return each arc's rank among the outgoing arcs of its tail vertex.

        Legs into a target get even ranks and all other arcs get odd ranks, so ranks are consistent across tasks
        regardless of which requests each task processes.
        """
        has_real_head = self.forward.heads < len(self.ids)
        prefix_counts = np.cumsum(has_real_head) - has_real_head
        ranks = np.empty(len(has_real_head), np.int64)
        tail_offsets = np.repeat(self.forward.first, self.forward.degree)
        ranks[self.forward.arcs] = (
            2 * (prefix_counts - prefix_counts[tail_offsets]) + has_real_head
        )
        return ranks


def find_shortcuts(
    key: tuple, rows: pa.Table, traced: bool, is_box: bool, hub_gates: int
) -> pa.Table:
    """Return the shortcuts into this slice's boundary nodes, followed by one metadata row for each of those nodes.

    A path through a third boundary node needs no shortcut of its own. Only a lowest-level cell (`is_box`) is split
    into fragments. Higher-level cells are not, which keeps all legs of one origin or target in the same cell.
    A cell with at least `hub_gates` boundary nodes also gets hubs, which are identical in every slice and are
    treated as boundary nodes from then on.
    """
    cell = _CellGraph(rows)
    fragments = cell.fragments()
    hubs = cell.hubs() if len(cell.gates) >= hub_gates else _EMPTY_INT_ARRAY
    cell.gates = np.union1d(cell.gates, hubs)
    cell_id, slice_index, num_slices = (part.as_py() for part in key)
    slice_nodes = cell.gates[slice_index::num_slices]
    dst_indices, shortcuts = zip(
        *(
            (indices, cell.as_arcs(paths, traced))
            for indices, paths in cell.gate_paths(slice_nodes, False)
        )
    )
    node_metadata = {
        "node_id": cell.ids[slice_nodes],
        "fragment": (
            fragments[slice_nodes] if is_box else np.full(len(slice_nodes), cell_id)
        ),
        "n_arcs": np.bincount(np.concatenate(dst_indices), minlength=len(slice_nodes)),
        "cell": np.full(len(slice_nodes), cell_id),
        "is_hub": np.isin(slice_nodes, hubs),
    }
    return pa.concat_tables(
        [*shortcuts, pa.table(node_metadata)], promote_options="default"
    )


class _CellRequests:
    """The distinct requests in a set of legs. `leaves` flags an origin in this cell and `arrives` a target in it."""

    def __init__(self, cell: _CellGraph, legs: pa.Table):
        key_columns = ["origin", "target", "floor"]
        legs = legs.filter(
            pc.and_(legs["origin"].is_valid(), legs["target"].is_valid())
        )
        requests = (
            legs.select(key_columns)
            .append_column("leaves", legs["src"].is_null())
            .append_column("arrives", legs["dst"].is_null())
            .group_by(key_columns, use_threads=False)
            .aggregate([("leaves", "any"), ("arrives", "any")])
        )
        self.leaves = requests["leaves_any"].to_numpy()
        self.arrives = requests["arrives_any"].to_numpy()
        self.origin = cell.origin_number(_column_to_numpy(requests, "origin"))
        self.target = cell.target_number(_column_to_numpy(requests, "target"))
        self.floor = _column_to_numpy(requests, "floor")
        fragments = cell.fragments()[np.where(self.leaves, self.origin, self.target)]
        self._headings = requests.select(key_columns).append_column(
            "fragment", pa.array(fragments)
        )

    def as_legs(
        self, arcs: pa.Table, request_indices: np.ndarray, settled: bool
    ) -> pa.Table:
        """Build `LEG_SCHEMA` rows from arcs and the index of the request that each arc belongs to."""
        request_rows = self._headings.take(request_indices).append_column(
            "settled", pa.repeat(settled, len(request_indices))
        )
        return pa.table(
            [*request_rows.columns, *arcs.columns],
            names=[*request_rows.column_names, *arcs.column_names],
        )


def _extend_legs_to_boundary(
    cell: _CellGraph, requests: _CellRequests, pending: np.ndarray, traced: bool
) -> Iterator[pa.Table]:
    """Yield the next level's legs for the `pending` requests.

    The legs of each origin or target are emitted once, with the opposite endpoint set to null. Each request gets
    a copy of only one of those legs, which routes it to the same cell at the next level.
    """
    local_requests = pending[requests.leaves[pending] & requests.arrives[pending]]
    paths = cell.paths(
        requests.origin[local_requests], requests.target[local_requests], cell.gates
    )
    yield requests.as_legs(
        cell.as_arcs(paths, traced), local_requests[paths.pairs], settled=False
    )

    sides = (requests.origin, requests.leaves, "target"), (
        requests.target,
        requests.arrives,
        "origin",
    )
    for endpoints, is_in_cell, opposite_column in sides:
        request_indices = pending[is_in_cell[pending]]
        vertices, first_request, inverse = np.unique(
            endpoints[request_indices], return_index=True, return_inverse=True
        )
        for vertex_indices, paths in cell.gate_paths(
            vertices, outward=opposite_column == "target"
        ):
            arcs = cell.as_arcs(paths, traced)
            leg_by_vertex = np.full(len(vertices), -1)
            shared_legs = requests.as_legs(
                arcs, request_indices[first_request[vertex_indices]], settled=False
            )
            yield shared_legs.set_column(
                shared_legs.column_names.index(opposite_column),
                opposite_column,
                pa.nulls(len(arcs), pa.int64()),
            )
            leg_by_vertex[vertex_indices] = np.arange(len(vertex_indices))
            leg_by_request = leg_by_vertex[inverse]
            yield requests.as_legs(
                arcs.take(leg_by_request[leg_by_request >= 0]),
                request_indices[leg_by_request >= 0],
                settled=False,
            )


def advance_requests(
    rows: pa.Table, legs: pa.Table, traced: bool, slack: float
) -> pa.Table:
    """Settle requests whose path cannot be improved by leaving the cell, and extend the rest to its boundary nodes."""
    cell = _CellGraph(rows, legs)
    requests = _CellRequests(cell, legs)
    min_exit_cost = build_search_trees(
        cell.backward, 1, cell.gates, cell.exit_costs
    ).labels.real[requests.origin]
    min_entry_cost = build_search_trees(
        cell.forward, 1, cell.gates, cell.entry_costs
    ).labels.real[requests.target]
    cost_threshold = (1 + slack) * np.maximum(
        min_exit_cost + min_entry_cost, requests.floor
    )

    local_requests = np.flatnonzero(requests.leaves & requests.arrives)
    local_paths = cell.paths(
        requests.origin[local_requests],
        requests.target[local_requests],
        _EMPTY_INT_ARRAY,
    )
    is_final = (
        local_paths.labels.real < cost_threshold[local_requests[local_paths.pairs]]
    )
    settled = local_requests[local_paths.pairs[is_final]]
    settled_legs = requests.as_legs(
        cell.as_arcs(local_paths, traced).filter(is_final), settled, settled=True
    )

    is_boundary_unreachable = (requests.leaves & np.isinf(min_exit_cost)) | (
        requests.arrives & np.isinf(min_entry_cost)
    )
    pending = np.setdiff1d(np.flatnonzero(~is_boundary_unreachable), settled)
    return pa.concat_tables(
        [settled_legs, *_extend_legs_to_boundary(cell, requests, pending, traced)]
    )


def spread_labels(
    rows: pa.Table, seeds: pa.Table, limit: float, reverse: bool, gates_only: bool
) -> pa.Table:
    """Compute each search's best distance label from its seeds to the cell's vertices, or only its boundary nodes."""
    cell = _CellGraph(rows, extra=_column_to_numpy(seeds, "node_id"))
    graph = cell.backward if reverse else cell.forward
    output_vertices = cell.gates if gates_only else np.arange(cell.size)
    seed_vertices = cell.number(_column_to_numpy(seeds, "node_id"))
    seed_labels = _to_complex_labels(seeds)
    tables = []
    for search_ids, seed_indices, offsets in graph.batches(
        _column_to_numpy(seeds, "search")
    ):
        trees = build_search_trees(
            graph,
            len(search_ids),
            offsets + seed_vertices[seed_indices],
            seed_labels[seed_indices],
            limit,
        )
        labels = trees.labels.reshape(len(search_ids), cell.size)[:, output_vertices]
        search_idx, vertex_idx = np.nonzero(
            (labels != UNREACHED) & (labels.real <= limit)
        )
        columns = {
            "search": search_ids[search_idx],
            "node_id": cell.ids[output_vertices[vertex_idx]],
            "cost": labels.real[search_idx, vertex_idx],
            "tie": labels.imag[search_idx, vertex_idx],
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)
