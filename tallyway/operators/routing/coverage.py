"""Reachability analysis: shortest-path trees, depot service areas and catchments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, floor, inline, lit, struct, when

from tallyway.functions.tags import has_tag
from tallyway.graph.overlay import WEIGHT_STEP
from tallyway.operators.roads.network import RoadGraph, join_endpoints
from tallyway.operators.routing.router import Router
from tallyway.plans.pairs import blocked_cross_join
from tallyway.plans.ranking import add_running_totals
from tallyway.plans.scratch import materialize

CATCHMENT_METRES = (250, 500, 1000)


def build_depot_pairs(depots: DataFrame) -> DataFrame:
    """Build a request for every ordered pair of depots, including self-pairs."""
    depot_nodes = depots.select("depot_id", "node_id")
    return blocked_cross_join(
        depot_nodes.toDF("from_depot", "src"), depot_nodes.toDF("to_depot", "dst")
    )


def build_shortest_path_tree(graph: RoadGraph, origin: DataFrame) -> DataFrame:
    """Return the distance and parent of every vertex reachable from the single `node_id` in `origin`.

    A parent is always one hop closer to the origin, so zero-length edges cannot create a cycle of parents.
    """
    starts = origin.select("node_id", col("node_id").alias("search"))
    labels = materialize(Router.build(graph, paths=False).distances(starts))
    parents = (
        join_endpoints(graph.edges, labels.select("node_id", "cost", "tie"))
        .filter("src_tie + 1 = dst_tie")
        .groupBy(col("dst").alias("node_id"))
        .agg(F.min(struct(col("src_cost") + col("metres"), "src")).src.alias("parent"))
    )
    return labels.join(parents, "node_id", "left").select(
        "node_id", col("search").alias("origin"), col("cost").alias("metres"), "parent"
    )


def nearest_depot(graph: RoadGraph, depots: DataFrame) -> DataFrame:
    """Assign each vertex the depot with the shortest route to it, breaking ties by smallest `depot_id`.

    Runs a single multi-source search, with the depot's rank encoded in the tie-breaker.
    """
    ranked = materialize(
        add_running_totals(
            depots.select("depot_id", "node_id"), [col("depot_id")], tie=lit(1)
        )
    )
    # Edges need a positive tie weight. This one sums to less than 1 on any route, so the rank is preserved.
    router = Router.build(graph, tie=lit(WEIGHT_STEP), paths=False)
    labels = router.distances(ranked.withColumn("search", lit(0))).withColumn(
        "tie", floor("tie")
    )
    reached = labels.join(ranked.drop("node_id"), "tie").select(
        "node_id", "depot_id", col("cost").alias("metres")
    )
    return graph.vertices.select("node_id").join(reached, "node_id", "left")


def get_bus_stops(nodes: DataFrame) -> DataFrame:
    """Return the distinct `node_id` of every bus stop."""
    return nodes.filter(has_tag("highway", "bus_stop")).select("node_id").distinct()


def compute_catchments(
    graph: RoadGraph, stops: DataFrame, limits: Sequence[int] = CATCHMENT_METRES
) -> DataFrame:
    """Count the vertices and other stops within each road distance limit of each stop on the graph."""
    stops = materialize(stops.select("node_id", col("node_id").alias("stop")))
    reached = Router.build(graph, paths=False).distances(
        stops.withColumnRenamed("stop", "search"), max(limits)
    )

    def build_summary(limit: int) -> Column:
        within_limit = col("cost") <= limit
        return struct(
            lit(limit).alias("limit_metres"),
            count_if(within_limit).alias("n_vertices"),
            count_if(within_limit & (col("stop") != col("search"))).alias("n_stops"),
            F.max(when(within_limit, col("cost"))).alias("farthest_metres"),
        )

    return (
        reached.join(stops, "node_id", "left")
        .groupBy(col("search").alias("stop_id"))
        .agg(array(*map(build_summary, limits)).alias("summaries"))
        .select("stop_id", inline("summaries"))
    )
