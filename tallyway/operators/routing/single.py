"""Single-pair shortest path search that avoids indexing the whole road graph.

Straight-line distance is a lower bound on route length, so a route of length L lies within the ellipse of points
whose distances to the two endpoints sum to at most L. If the shortest route within such an ellipse is no longer
than L, it is therefore globally optimal.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, greatest, lit, log

from tallyway.functions.geo import haversine_metres
from tallyway.graph.overlay import DEFAULT_LIMITS, OverlayLimits
from tallyway.operators.roads.network import RoadGraph, join_endpoints
from tallyway.operators.routing.router import route_batch
from tallyway.plans.scratch import stage
from tallyway.plans.skew import broadcast_if_small

INITIAL_STRETCH_FACTOR = 1.5
INITIAL_SLACK_METRES = 500.0
WIDTH_GROWTH_FACTOR = math.sqrt(2)
SIZE_GROWTH_FACTOR = 4
MARGIN_METRES = 0.01
# Building shortcuts takes hundreds of searches per cell, so for a single pair they are only used to limit task size.
SINGLE_SEARCH_LIMITS = OverlayLimits(top_vertices=32_768)


def _build_subgraph(
    graph: RoadGraph, vertex_filter: Column, n_vertices: int
) -> RoadGraph:
    vertices = graph.vertices.filter(vertex_filter)
    node_ids = broadcast_if_small(vertices.select("node_id"), n_vertices)
    return RoadGraph(vertices, join_endpoints(graph.edges, node_ids, "left_semi"))


def iter_expanding_subgraphs(
    graph: RoadGraph,
    src: int | None,
    dst: int | None,
    min_vertices: int,
    min_metres: float = 0.0,
) -> Iterator[tuple[RoadGraph, float]]:
    """Yield growing subgraphs, each with the length up to which it contains every route from `src` to `dst`.

    The first subgraph covers routes of `min_metres` and is as wide as `min_vertices` allows. The vertex count
    grows by `SIZE_GROWTH_FACTOR` at each step, so the total cost is dominated by the last one, the full graph.
    """
    is_endpoint = col("node_id").isin(src, dst)
    coords = {
        row.node_id: (lit(row.lat), lit(row.lon))
        for row in graph.vertices.filter(is_endpoint).collect()
    }
    if src not in coords or dst not in coords:
        yield _build_subgraph(graph, is_endpoint, len(coords)), math.inf
        return
    distance_sum = sum(
        haversine_metres(*coords[endpoint], col("lat"), col("lon"))
        for endpoint in (src, dst)
    )
    initial_bound = (
        INITIAL_STRETCH_FACTOR * haversine_metres(*coords[src], *coords[dst])
        + INITIAL_SLACK_METRES
        + min_metres
    )
    ring = ceil(
        log(WIDTH_GROWTH_FACTOR, greatest(distance_sum / initial_bound, lit(1.0)))
    )
    ring_stats = sorted(
        graph.vertices.groupBy(ring).agg(F.count("*"), F.min(distance_sum)).collect()
    )
    n_total = sum(count for _, count, _ in ring_stats)
    n_inside = 0
    n_searched = 0
    for (ring_index, count, _), (_, next_count, min_outside_metres) in zip(
        ring_stats, ring_stats[1:]
    ):
        n_inside += count
        if (
            n_inside + next_count > min_vertices
            and SIZE_GROWTH_FACTOR * n_searched <= n_inside <= n_total / 2
        ):
            yield _build_subgraph(
                graph, ring <= ring_index, n_inside
            ), min_outside_metres - MARGIN_METRES
            n_searched = n_inside
    yield graph, math.inf


def find_shortest_path(
    graph: RoadGraph,
    src: int | None,
    dst: int | None,
    min_vertices: int = DEFAULT_LIMITS.cell_vertices,
) -> DataFrame:
    """Return the shortest route from `src` to `dst` as a single row with the `route_batch` output schema."""
    endpoint_cols = [
        lit(node_id).cast("long").alias(name)
        for name, node_id in (("src", src), ("dst", dst))
    ]
    request = graph.edges.sparkSession.range(1, numPartitions=1).select(endpoint_cols)
    route_length = coalesce(F.max("metres"), lit(math.inf))
    for subgraph, length_bound in iter_expanding_subgraphs(
        graph, src, dst, min_vertices
    ):
        result = stage(
            route_batch(subgraph, request, limits=SINGLE_SEARCH_LIMITS),
            metres=route_length,
        )
        if result.metrics["metres"] <= length_bound:
            break
    return result.rows


def route_first_request(graph: RoadGraph, requests: DataFrame) -> DataFrame:
    """Run `find_shortest_path` on the first request's `src` and `dst`. Return no rows if `requests` is empty."""
    request = requests.first()
    return (
        find_shortest_path(graph, request.src, request.dst)
        if request
        else find_shortest_path(graph, None, None).limit(0)
    )
