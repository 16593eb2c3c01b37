"""K shortest loopless paths between pairs of vertices (Yen, 1971).

Every route at most `detour` longer than the shortest lies in a corridor: the subgraph of vertices whose distance
from the source plus distance to the destination is within that bound. Spark builds each pair's corridor and a
single task searches it. Pairs whose k-th route is not within the bound are retried with a wider corridor. Pairs
whose corridor is too large for one task fall back to a join-based search. Both strategies give exact results.
"""

import heapq
import math
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyway.functions.arrays import last_or_null
from tallyway.graph.frontier import TRAIL_TYPE, frontier_search
from tallyway.operators.roads.network import RoadGraph
from tallyway.operators.routing.router import Router
from tallyway.plans.concurrent import run_concurrently
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import prepare_for_skew_join, compute_partition_count

INITIAL_DETOUR_METRES = 500.0
DETOUR_GROWTH_FACTOR = 64
MAX_DETOUR_METRES = 1e6
MARGIN_METRES = 0.01
# Distance labels cover only this multiple of the largest corridor bound, and are recomputed if a bound exceeds that.
LABEL_RESERVE = 2

_PAIR_KEYS = ["origin", "target"]
_ROUTE_SCHEMA = (
    "origin long, target long, position int, metres double, path array<long>"
)


def _search_corridor(key: tuple, corridor: pa.Table, k: int) -> pa.Table:
    """Run Yen's algorithm on one corridor, expanding a deviation with A* only when it has the smallest lower bound."""
    origin, target = (part.as_py() for part in key)
    adjacency, dist_to_target = defaultdict(dict), {}
    for src, dst, metres, remaining in zip(
        *(corridor[name].to_pylist() for name in ("src", "dst", "metres", "to_go"))
    ):
        adjacency[src][dst], dist_to_target[dst] = metres, remaining

    def path_length(path: tuple) -> float:
        return sum(adjacency[a][b] for a, b in zip(path, path[1:]))

    def complete_path(prefix: tuple) -> tuple | None:
        came_from = dict.fromkeys(prefix[:-1])
        queue = [(0.0, 0.0, prefix[-1], prefix[-1])]
        while queue and target not in came_from:
            _, cost, vertex, previous = heapq.heappop(queue)
            if vertex not in came_from:
                came_from[vertex] = previous
                for head, metres in adjacency[vertex].items():
                    heapq.heappush(
                        queue,
                        (
                            cost + metres + dist_to_target[head],
                            cost + metres,
                            head,
                            vertex,
                        ),
                    )
        if target not in came_from:
            return None
        spur_path = [target]
        while spur_path[-1] != prefix[-1]:
            spur_path.append(came_from[spur_path[-1]])
        return prefix[:-1] + tuple(reversed(spur_path))

    routes, candidates = [], [(0.0, (origin,), ())]
    while candidates and len(routes) < k:
        _, prefix, path = heapq.heappop(candidates)
        if not path:
            if path := complete_path(prefix):
                heapq.heappush(candidates, (path_length(path), prefix, path))
            continue
        routes.append((path_length(path), path))
        root_cost = path_length(prefix)
        for i in range(len(prefix), len(path)):
            for head, metres in adjacency[path[i - 1]].items():
                if head not in path[: i + 1]:
                    heapq.heappush(
                        candidates,
                        (
                            root_cost + metres + dist_to_target[head],
                            (*path[:i], head),
                            (),
                        ),
                    )
            root_cost += adjacency[path[i - 1]][path[i]]

    routes.sort()
    return pa.table(
        {
            "origin": pa.repeat(key[0], len(routes)),
            "target": pa.repeat(key[1], len(routes)),
            "position": pa.array(range(1, len(routes) + 1), pa.int32()),
            "metres": pa.array([metres for metres, _ in routes], pa.float64()),
            "path": pa.array([path for _, path in routes], pa.list_(pa.int64())),
        }
    )


def _build_corridors(
    pairs: DataFrame, edges: DataFrame, from_origin: DataFrame, to_target: DataFrame
) -> DataFrame:
    """Return the edges on any route within each pair's `best` plus `detour`, with the remaining distance `to_go`."""
    bound = col("best") + col("detour") + MARGIN_METRES
    return (
        from_origin.join(pairs, "origin")
        .filter(col("so_far") <= bound)
        .join(to_target, ["target", "node_id"])
        .filter(col("so_far") + col("to_go") <= bound)
        .select(*pairs.columns, "so_far", col("node_id").alias("src"))
        .join(edges, "src")
        .join(to_target.withColumnRenamed("node_id", "dst"), ["target", "dst"])
        .filter(col("so_far") + col("metres") + col("to_go") <= bound)
        .select(*_PAIR_KEYS, "src", "dst", "metres", "to_go")
    )


def _find_best_deviations(
    roots: DataFrame, edges: DataFrame, to_target: DataFrame
) -> DataFrame:
    """Return each pair's shortest loopless route that starts with a `root` and whose next vertex is not in `taken`."""
    arcs = edges.select(
        "src",
        "dst",
        col("metres").alias("cost"),
        lit(1.0).alias("tie"),
        col("dst").alias("first_hop"),
        lit(b"").alias("turns"),
    )
    seeds = roots.select(
        struct(*_PAIR_KEYS, "root", "taken").alias("search"),
        last_or_null("root").alias("node_id"),
        "cost",
        lit(0.0).alias("tie"),
        array().cast(TRAIL_TYPE).alias("trail"),
    )

    def get_best_routes(labels: DataFrame) -> DataFrame:
        route = struct(
            col("cost").alias("metres"),
            concat("search.root", "trail.dst").alias("path"),
        )
        target_labels = labels.filter("node_id = search.target").groupBy(
            "search.origin", "search.target"
        )
        return target_labels.agg(F.min(route).alias("route")).select(
            *_PAIR_KEYS, "route.*"
        )

    def prune_candidates(candidates: DataFrame, labels: DataFrame) -> DataFrame:
        revisits_root = array_contains("search.root", col("node_id"))
        reuses_spur_edge = (array_size("trail") == 1) & array_contains(
            "search.taken", col("node_id")
        )
        return (
            candidates.filter(~revisits_root & ~reuses_spur_edge)
            .select("*", "search.origin", "search.target")
            .join(to_target, ["target", "node_id"])
            .join(
                prepare_for_skew_join(get_best_routes(labels).drop("path")),
                _PAIR_KEYS,
                "left",
            )
            .filter(
                isnull("metres")
                | (col("cost") + col("to_go") <= col("metres") + MARGIN_METRES)
            )
        )

    return get_best_routes(frontier_search(arcs, seeds, prune_candidates))


def _search_by_joins(
    pairs: DataFrame, edges: DataFrame, to_target: DataFrame, k: int
) -> DataFrame:
    """Run Yen's algorithm with joins, covering all deviations from the known routes in one frontier search."""
    empty = array().cast("array<long>")
    roots = pairs.select(
        *_PAIR_KEYS,
        array("origin").alias("root"),
        empty.alias("taken"),
        lit(0.0).alias("cost"),
    )
    routes = None
    for position in range(1, k + 1):
        next_routes = _find_best_deviations(roots, edges, to_target).withColumn(
            "position", lit(position)
        )
        routes = materialize(
            next_routes if routes is None else routes.unionByName(next_routes)
        )
        window = (
            Window.partitionBy(*_PAIR_KEYS, "position")
            .orderBy("index")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        roots = (
            routes.select(
                *_PAIR_KEYS,
                "position",
                "path",
                posexplode("path").alias("index", "src"),
            )
            .withColumn("dst", get("path", col("index") + 1))
            .join(edges, ["src", "dst"])
            .withColumn("cost", coalesce(F.sum("metres").over(window), lit(0.0)))
            .groupBy(*_PAIR_KEYS, F.slice("path", 1, col("index") + 1).alias("root"))
            .agg(
                sort_array(collect_set("dst")).alias("taken"),
                F.min("cost").alias("cost"),
            )
        )
    return routes


def find_alternative_routes(
    graph: RoadGraph, requests: DataFrame, k: int = 3, max_corridor_edges: int = 500_000
) -> DataFrame:
    """Join requests between different vertices to their `k` shortest loopless routes, or all if fewer exist.

    Each route adds a 1-based `position`, `metres` and `path`. Requests without a route are dropped.
    """
    spark = requests.sparkSession
    requested_pairs = materialize(
        requests.filter("src != dst").select("src", "dst").distinct()
    )
    router = Router.build(graph, paths=False)

    def get_labels(endpoint: str, cost_col: str, limit: float) -> DataFrame:
        starts = pairs.rows.select(
            col(endpoint).alias("search"), col(endpoint).alias("node_id")
        ).distinct()
        labels = router.distances(
            starts, limit + MARGIN_METRES, reverse=endpoint == "target"
        )
        return materialize(
            labels.select("search", "node_id", "cost").toDF(
                endpoint, "node_id", cost_col
            )
        )

    max_bound = coalesce(F.max(col("best") + col("detour")), lit(0.0))
    connected = (
        router.route(requested_pairs)
        .filter("status = 'ok'")
        .select("src", "dst", "cost")
        .toDF(*_PAIR_KEYS, "best")
    )
    pairs = stage(
        connected.withColumn("detour", lit(INITIAL_DETOUR_METRES)), longest=max_bound
    )
    radius, results = -1.0, []
    while pairs.count or not results:
        if pairs.metrics["longest"] > radius:
            radius = LABEL_RESERVE * pairs.metrics["longest"]
            from_origin, to_target = run_concurrently(
                spark,
                lambda: get_labels("origin", "so_far", radius),
                lambda: get_labels("target", "to_go", radius),
            )
        corridors = stage(
            _build_corridors(pairs.rows, graph.edges, from_origin, to_target)
        )
        local_edges, local_pairs = corridors.rows, pairs.rows
        if corridors.count > max_corridor_edges:
            oversized = stage(
                local_edges.groupBy(*_PAIR_KEYS)
                .count()
                .filter(col("count") > max_corridor_edges)
            )
            if oversized.count:
                results.append(
                    _search_by_joins(
                        oversized.rows,
                        graph.edges,
                        get_labels("target", "to_go", math.inf),
                        k,
                    )
                )
                local_edges, local_pairs = (
                    df.join(oversized.rows, _PAIR_KEYS, "left_anti")
                    for df in (local_edges, local_pairs)
                )
        corridor_routes = materialize(
            local_edges.repartition(
                compute_partition_count(spark, corridors.count, max_corridor_edges),
                *_PAIR_KEYS,
            )
            .groupBy(*_PAIR_KEYS)
            .applyInArrow(
                lambda key, corridor: _search_corridor(key, corridor, k), _ROUTE_SCHEMA
            )
        )
        corridors.discard()
        excess = col("metres") - col("best")
        next_detour = col("detour") * DETOUR_GROWTH_FACTOR
        pairs = stage(
            local_pairs.join(
                corridor_routes.filter(col("position") == k), _PAIR_KEYS, "left"
            )
            .filter(coalesce(excess, lit(math.inf)) > col("detour"))
            .withColumn(
                "detour",
                coalesce(
                    excess,
                    when(next_detour < MAX_DETOUR_METRES, next_detour),
                    lit(math.inf),
                ),
            )
            .select(local_pairs.columns),
            longest=max_bound,
        )
        results.append(corridor_routes.join(pairs.rows, _PAIR_KEYS, "left_anti"))
    routes = reduce(DataFrame.unionByName, results).withColumnsRenamed(
        {"origin": "src", "target": "dst"}
    )
    return requests.join(routes, ["src", "dst"])
