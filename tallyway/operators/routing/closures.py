"""Road closure analysis: the detour between each road's endpoints when only that road is closed.

Closing a road invalidates only the shortcuts of the cells that contain it. Roads are therefore grouped by *region*,
a few nearby cells, and each region is searched in one task. The task's graph has the cells its roads touch in full
detail and the rest of the map as progressively coarser shortcuts. Overlay levels are added one at a time, with
everything outside them contracted into one exterior vertex with zero traversal cost. A road is settled as soon as
its shortest routes avoid that vertex. Most roads are settled at the lowest level.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    min_by,
    mode,
    row_number,
    struct,
    when,
)

from tallyway.graph.cells import assign_cells
from tallyway.graph.frontier import frontier_search
from tallyway.graph.local_search import Adjacency
from tallyway.graph.overlay import DEFAULT_LIMITS, Overlay, OverlayLimits
from tallyway.operators.roads.changes import TOLERANCE_METRES
from tallyway.operators.roads.network import (
    describe_roads,
    build_graph_from_edges,
    join_endpoints,
    road_edges,
)
from tallyway.operators.routing.router import Router
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import prepare_for_skew_join, compute_partition_count

CELLS_PER_REGION = 16
COSTS_PER_BATCH = 1 << 24

_LENGTHS = "way_id long, open_metres double, closed_metres double, settled boolean"


def _search_bidirectional(
    graph: Adjacency,
    owners: np.ndarray,
    endpoints: np.ndarray,
    closed: np.ndarray,
    costs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's shortest distance avoiding the exterior vertex, and whether no route through it is shorter.

    `graph` holds the forward graph followed by its reverse, each with the exterior vertex last. The second of each
    row of `endpoints` is searched from in the reverse graph. A pair skips the slots whose owner is its `closed` road.
    Once one direction is exhausted, the other only looks for a route through the exterior vertex, so closing a dead
    end does not trigger a full graph traversal. `costs` is a scratch buffer, all infinite on entry and on return.
    """
    half = graph.size // 2
    base = np.arange(len(endpoints))[:, None] * graph.size + [0, graph.size // 2]
    frontier = (base + endpoints).ravel()
    goals = base + endpoints[:, ::-1]
    exterior = base + half - 1
    costs[frontier], visited = 0, [frontier]
    while len(frontier):
        search = frontier // half
        is_running = np.bincount(search, minlength=endpoints.size).reshape(-1, 2) > 0
        opposite_cost = np.where(is_running, 0, costs[exterior])[:, ::-1].ravel()
        frontier = frontier[
            costs[frontier] + opposite_cost[search]
            < costs[goals].min(axis=1)[search >> 1]
        ]
        vertex = frontier % graph.size
        degree = graph.degree[vertex]
        source = np.repeat(np.arange(len(frontier)), degree)
        slot = (graph.first[vertex] + degree - np.cumsum(degree))[source] + np.arange(
            len(source)
        )
        state = (frontier - vertex)[source] + graph.heads[slot]
        new_cost = costs[frontier][source] + graph.weights[slot]
        better = np.flatnonzero(
            (new_cost < costs[state])
            & (owners[slot] != closed[frontier // graph.size][source])
        )
        np.minimum.at(costs, state[better], new_cost[better])
        improved = np.sort(state[better])
        frontier = np.append(improved[:1], improved[1:][improved[1:] != improved[:-1]])
        visited.append(frontier)
    interior_cost = costs[goals].min(axis=1)
    exterior_cost = costs[exterior].sum(axis=1)
    for states in visited:
        costs[states] = np.inf
    return interior_cost, interior_cost <= exterior_cost


def _search_region(arcs: pa.Table, roads: pa.Table) -> pa.Table:
    """Compute the open and closed route lengths for each road in a region.

    A null arc endpoint denotes the exterior vertex. Each vertex uses the outgoing arcs of its lowest level.
    """
    ends = [table[end] for table in (arcs, roads) for end in ("src", "dst")]
    ids = np.unique(np.concatenate([end.drop_null().to_numpy() for end in ends]))
    exterior, size = len(ids), len(ids) + 1
    tails, heads, starts, goals = (
        np.where(end.is_null(), exterior, ids.searchsorted(end.fill_null(0)))
        for end in ends
    )
    levels = arcs["level"].to_numpy()
    min_level = np.full(size, np.iinfo(np.int32).max, np.int32)
    np.minimum.at(min_level, tails, levels)
    usable = (levels == min_level[tails]) | (heads == exterior)
    forward = np.flatnonzero(usable & (tails != exterior))
    backward = np.flatnonzero(usable & (heads != exterior))
    tails, heads = np.append(tails[forward], size + heads[backward]), np.append(
        heads[forward], size + tails[backward]
    )
    arc_indices = np.append(forward, backward)
    graph = Adjacency(tails, heads, arcs["cost"].to_numpy()[arc_indices], 2 * size)
    owners = (
        pc.index_in(arcs["sole_way"], roads["way_id"])
        .fill_null(-1)
        .to_numpy()[arc_indices][graph.arcs]
    )

    pairs = np.column_stack([starts, goals])
    road_indices = np.arange(len(roads))
    metres = np.empty((2, len(roads)))
    is_final = np.empty((2, len(roads)), bool)
    costs = np.full(
        min(max(COSTS_PER_BATCH, graph.size), len(roads) * graph.size), np.inf
    )
    for batch, _, _ in graph.batches(road_indices, COSTS_PER_BATCH):
        for row, closed in enumerate((np.full(len(batch), len(roads)), batch)):
            metres[row, batch], is_final[row, batch] = _search_bidirectional(
                graph, owners, pairs[batch], closed, costs
            )
    lengths = [pa.array(values, mask=np.isinf(values)) for values in metres]
    names = ["way_id", "open_metres", "closed_metres", "settled"]
    return pa.table([roads["way_id"], *lengths, is_final.all(axis=0)], names=names)


def _assign_regions(overlay: Overlay, way_cells: DataFrame) -> DataFrame:
    """Assign a `region` to each `way_id`, given every `cell` that it touches.

    A road takes the region of its cell with the fewest neighbours. This prevents a cell of misplaced nodes from
    pulling roads from all over the map into one task. The cells of a region share a parent cell at the next level.
    """
    cell_pairs = way_cells.join(
        way_cells.groupBy("way_id").agg(F.min("cell").alias("other")), "way_id"
    )
    exploded = (
        cell_pairs.select("cell", "other")
        .distinct()
        .select(explode(array("cell", "other")).alias("cell"))
    )
    cells = (
        exploded.groupBy("cell")
        .agg(count("*").alias("neighbours"))
        .withColumn("region", col("cell"))
    )
    if len(overlay.levels) > 1:
        boundary_nodes = overlay.levels[0].gates.selectExpr("cell", "node_id AS parent")
        cell_parents = assign_cells(
            boundary_nodes, overlay.levels[1].plan, "parent", col("parent")
        )
        cell_index = row_number().over(Window.partitionBy("parent").orderBy("cell")) - 1
        cell_groups = (
            cell_parents.groupBy("cell")
            .agg(mode("parent", deterministic=True).alias("parent"))
            .withColumn("bundle", floor(cell_index / CELLS_PER_REGION))
            .select(
                "cell",
                F.min("cell")
                .over(Window.partitionBy("parent", "bundle"))
                .alias("first"),
            )
        )
        cells = cells.join(cell_groups, "cell", "left").withColumn(
            "region", coalesce("first", "cell")
        )
    region = min_by("region", struct("neighbours", "cell")).alias("region")
    return way_cells.join(materialize(cells), "cell").groupBy("way_id").agg(region)


def _arcs_around(arcs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the arcs incident to each `region`'s cells, with `src_inside` and `dst_inside` flags."""
    columns = ["region", "src", "dst", "cost", "sole_way"]

    def join_regions(df: DataFrame, end: str) -> DataFrame:
        return df.join(
            cells.select("region", col("cell").alias(f"{end}_cell")), f"{end}_cell"
        ).select(columns)

    cut_arcs = arcs.filter("src_cell != dst_cell")
    sides = (
        join_regions(cut_arcs, end).withColumn("inside", lit(end))
        for end in ("src", "dst")
    )
    inside_flags = (
        bool_or(col("inside") == end).alias(f"{end}_inside") for end in ("src", "dst")
    )
    internal_arcs = join_regions(arcs.filter("src_cell = dst_cell"), "src").select(
        "*", lit(True), lit(True)
    )
    return (
        reduce(DataFrame.union, sides)
        .groupBy(columns)
        .agg(*inside_flags)
        .union(internal_arcs)
    )


def _search_by_joins(roads: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute open and closed route lengths by frontier search, for when the top level is too large for one task."""
    arcs = edges.select(
        "src", "dst", col("metres").alias("cost"), lit(1.0).alias("tie"), "sole_way"
    )
    scenarios = roads.withColumn("closed", explode(lit([False, True])))
    search = struct("way_id", "closed", col("dst").alias("goal")).alias("search")
    seeds = scenarios.select(
        search,
        col("src").alias("node_id"),
        lit(0.0).alias("cost"),
        lit(0.0).alias("tie"),
    )

    def prune_candidates(candidates: DataFrame, labels: DataFrame) -> DataFrame:
        bounds = labels.filter("node_id = search.goal").select(
            "search", col("cost").alias("bound")
        )
        return candidates.join(prepare_for_skew_join(bounds), "search", "left").filter(
            "bound IS NULL OR cost < bound"
        )

    is_open = ~(col("search.closed") & col("sole_way").eqNullSafe(col("search.way_id")))
    goal_costs = (
        frontier_search(arcs, seeds, prune_candidates, is_open)
        .filter("node_id = search.goal")
        .select("search.*", "cost")
    )
    lengths = (
        F.min(when(col("closed") == closed, col("cost"))) for closed in (False, True)
    )
    return roads.join(goal_costs, "way_id", "left").groupBy("way_id").agg(*lengths)


def _classify_closure_effect() -> Column:
    return (
        when(isnull("open_metres"), "no_route")
        .when(isnull("closed_metres"), "lost")
        .when(col("closed_metres") - col("open_metres") <= TOLERANCE_METRES, "same")
        .otherwise("longer")
    )


def compute_closure_detours(
    nodes: DataFrame, ways: DataFrame, limits: OverlayLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the shortest distance from each road's first vertex to its last, with the road open and closed.

    Only roads between two different vertices are included. Closing a road removes the edges it does not share with
    another road. `open_metres` and `closed_metres` are null if there is no route, and `effect` is `no_route`,
    `lost`, `same` or `longer`.
    """
    sole_way = when(F.min("way_id") == F.max("way_id"), F.min("way_id"))
    graph = build_graph_from_edges(nodes, road_edges(ways), sole_way=sole_way)
    overlay = Router.build(graph, paths=False, limits=limits).overlay
    base_level = overlay.levels[0]
    owners = graph.edges.select("src", "dst", "sole_way")
    node_cells = assign_cells(
        graph.vertices.selectExpr("node_id", "quad AS cell"),
        base_level.plan,
        "cell",
        col("node_id"),
    )
    endpoints = (
        describe_roads(ways)
        .selectExpr("way_id", "first_ref AS src", "last_ref AS dst")
        .filter("src != dst")
    )
    located_roads = materialize(join_endpoints(endpoints, node_cells))
    base_arcs = materialize(
        base_level.arcs.drop("tie", "first_hop", "turns", "via").join(
            owners, ["src", "dst"]
        )
    )
    endpoint_cell = explode(array("src_cell", "dst_cell")).alias("cell")
    traversed_cells = base_arcs.filter(isnotnull("sole_way")).select(
        "sole_way", endpoint_cell
    )
    way_cells = materialize(
        located_roads.select("way_id", endpoint_cell).union(traversed_cells).distinct()
    )
    roads = materialize(
        located_roads.select("way_id", "src", "dst").join(
            _assign_regions(overlay, way_cells), "way_id"
        )
    )

    pending, results = roads, []
    for top_index, top_level in enumerate(overlay.levels):
        if overlay.needs_joins(top_level):
            results.append(_search_by_joins(pending, graph.edges))
            break
        active_cells = stage(
            way_cells.join(pending, "way_id").select("region", "cell").distinct()
        )
        cells, level_arcs = active_cells.rows, []
        for level_index, level in enumerate(overlay.levels[: top_index + 1]):
            if level_index:
                boundary_nodes = cells.join(
                    overlay.levels[level_index - 1].gates, "cell"
                ).selectExpr("region", "node_id AS cell")
                cells = assign_cells(
                    boundary_nodes, level.plan, "cell", col("cell")
                ).distinct()
            arcs = (
                level.arcs.withColumn("sole_way", lit(None).cast("long"))
                if level_index
                else base_arcs
            )
            arcs = _arcs_around(arcs, cells).withColumn("level", lit(level_index))
            masked_ends = {
                end: when(col(f"{end}_inside"), col(end)) for end in ("src", "dst")
            }
            level_arcs.append(
                arcs.withColumns(masked_ends)
                if level_index == top_index
                else arcs.filter("src_inside")
            )
        inputs = (
            reduce(DataFrame.unionByName, level_arcs),
            pending.toDF(*pending.columns),
        )
        num_partitions = compute_partition_count(
            nodes.sparkSession, active_cells.count, 2 * CELLS_PER_REGION
        )
        arc_groups, road_groups = (
            df.repartition(num_partitions, "region").groupBy("region") for df in inputs
        )
        searched = stage(
            arc_groups.cogroup(road_groups).applyInArrow(_search_region, _LENGTHS),
            done=bool_and("settled"),
        )
        results.append(searched.rows.filter("settled").drop("settled"))
        if not searched.count or searched.metrics["done"]:
            break
        pending = roads.join(searched.rows.filter("NOT settled"), "way_id", "left_semi")
    lengths = reduce(DataFrame.union, results).toDF(
        "way_id", "open_metres", "closed_metres"
    )
    return (
        roads.select("way_id", "src", "dst")
        .join(lengths, "way_id")
        .withColumn("effect", _classify_closure_effect())
    )
