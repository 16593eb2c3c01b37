"""Trip demand aggregated by origin, destination and edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, isnull, when

from tallyway.functions.geo import distance_metres_between, tile_index
from tallyway.operators.roads.changes import TOLERANCE_METRES
from tallyway.operators.roads.network import (
    RoadGraph,
    join_endpoints,
    get_located_nodes,
    explode_way_segments,
)
from tallyway.operators.routing.router import Router, deduplicate_requests
from tallyway.plans.scratch import materialize


def count_requests_per_pair(requests: DataFrame) -> DataFrame:
    """Count distinct requests for each `src`, `dst` pair."""
    return (
        deduplicate_requests(requests)
        .groupBy("src", "dst")
        .agg(count("*").alias("n_requests"))
    )


def count_requests_per_origin(requests: DataFrame) -> DataFrame:
    """Count distinct requests for each source `node_id`."""
    return (
        deduplicate_requests(requests)
        .groupBy(col("src").alias("node_id"))
        .agg(count("*").alias("n_requests"))
    )


def find_busiest_origin(requests: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the vertex where most requests start, breaking ties by smallest id; empty if there is none."""
    origins = count_requests_per_origin(requests).join(vertices, "node_id", "left_semi")
    return origins.orderBy(desc("n_requests"), "node_id").limit(1)


def aggregate_tile_flows(requests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Aggregate requests between located nodes by tile pair, with their mean straight-line distance."""
    tiles = [
        tile_index(col(f"{end}_{axis}")).alias(f"{prefix}_{axis}")
        for prefix, end in (("from", "src"), ("to", "dst"))
        for axis in ("lat", "lon")
    ]
    total_metres = F.sum(distance_metres_between("src", "dst") * col("n_requests"))
    return (
        join_endpoints(count_requests_per_pair(requests), get_located_nodes(nodes))
        .groupBy(*tiles)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            count("*").alias("n_pairs"),
            (total_metres / F.sum("n_requests")).alias("mean_metres"),
        )
    )


def compute_edge_load(graph: RoadGraph, requests: DataFrame) -> DataFrame:
    """Count the requests that use each edge, assuming every request takes its shortest route.

    Lengths are rounded to whole millimetres. Ties are broken by fewest edges, then by smallest sequence of ids.
    """
    router = Router.build(graph, cost=floor(col("metres") * 1000 + 0.5))
    routes = router.route(materialize(count_requests_per_pair(requests)))
    segments = explode_way_segments(
        routes.select("n_requests", col("path").alias("refs"))
    )
    return segments.groupBy("src", "dst").agg(F.sum("n_requests").alias("n_requests"))


def compare_routes(old_routes: DataFrame, new_routes: DataFrame) -> DataFrame:
    """Compare each request's route length across two `route_batch` results and classify the change as `effect`."""
    old_lengths, new_lengths = (
        routes.select("request_id", col("metres").alias(name))
        for name, routes in (("old_metres", old_routes), ("new_metres", new_routes))
    )
    delta = col("new_metres") - col("old_metres")
    effect = (
        when(isnull("old_metres") & isnull("new_metres"), "no_route")
        .when(isnull("old_metres"), "gained")
        .when(isnull("new_metres"), "lost")
        .when(F.abs(delta) <= TOLERANCE_METRES, "same")
        .when(delta > 0, "longer")
        .otherwise("shorter")
    )
    return old_lengths.join(new_lengths, "request_id").withColumn("effect", effect)
