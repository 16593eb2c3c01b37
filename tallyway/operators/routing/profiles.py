"""Routing profiles for travel time, hop count and approximate distance."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    regexp_substr,
    when,
)

from tallyway.functions.geo import haversine_metres
from tallyway.functions.tags import first_value, has_tag
from tallyway.graph.overlay import DEFAULT_LIMITS
from tallyway.operators.roads.network import (
    RoadGraph,
    filter_highways,
    build_graph_from_edges,
    is_oneway,
    build_way_edges,
)
from tallyway.operators.routing.router import Router
from tallyway.operators.routing.single import iter_expanding_subgraphs
from tallyway.plans.scratch import stage

CLOSED_TO_CARS = ("footway", "cycleway", "path", "steps", "pedestrian")
DEFAULT_KMH = 50.0
KM_PER_MILE = 1.609344


def parse_max_speed(unit: str = "") -> Column:
    """Parse a way's first `maxspeed` tag; null unless it is a positive number of 1-3 digits followed by `unit`."""
    speed = regexp_substr(
        first_value("maxspeed"), lit(rf"\A[0-9]{{1,3}}(?={unit}\z)")
    ).cast("int")
    return when(speed > 0, speed)


def build_car_graph(nodes: DataFrame, ways: DataFrame) -> RoadGraph:
    """Build the graph of roads open to cars. Each edge's `kmh` is the highest speed of the ways that contain it."""
    kmh = coalesce(
        parse_max_speed(), parse_max_speed(" mph") * KM_PER_MILE, lit(DEFAULT_KMH)
    )
    roads = filter_highways(ways).filter(~has_tag("highway", *CLOSED_TO_CARS))
    edges = build_way_edges(
        roads.select("refs", is_oneway().alias("oneway"), kmh.alias("kmh"))
    )
    return build_graph_from_edges(nodes, edges, kmh=F.max("kmh"))


def find_fastest_routes(graph: RoadGraph, requests: DataFrame) -> DataFrame:
    """Add `status`, `seconds` and `path` of the fastest route on a graph from `build_car_graph`."""
    router = Router.build(graph, cost=col("metres") * 3.6 / col("kmh"))
    return router.route(requests).withColumnRenamed("cost", "seconds").drop("tie")


def find_fewest_hop_routes(graph: RoadGraph, requests: DataFrame) -> DataFrame:
    """Add `status`, `hops`, `metres` and `path` of the route with the fewest edges, breaking ties by length."""
    routes = Router.build(graph, cost=lit(1), tie=col("metres")).route(requests)
    return routes.withColumn("cost", col("cost").cast("int")).withColumnsRenamed(
        {"cost": "hops", "tie": "metres"}
    )


def estimate_route_lengths(
    graph: RoadGraph,
    requests: DataFrame,
    slack: float = 0.1,
    min_vertices: int = DEFAULT_LIMITS.cell_vertices,
) -> DataFrame:
    """Add an exact `status` and `est_metres`, the length of a real route at most `1 + slack` times the shortest.

    A search terminates early once a lower bound, such as the straight-line distance, proves its route is within
    that tolerance. Only a circular subgraph around the requests is indexed. It is expanded if a route outside it
    could still be shorter by more than `slack`.
    """
    endpoint_ids = requests.select(
        explode(array("src", "dst")).alias("node_id")
    ).distinct()
    centre_aggs = {name: min_by(name, "node_id") for name in ("node_id", "lat", "lon")}
    endpoints = stage(
        graph.vertices.join(endpoint_ids, "node_id", "left_semi"), **centre_aggs
    )
    centre, lat, lon = (endpoints.metrics[name] for name in centre_aggs)
    length = when(col("status") == "unreachable", math.inf).otherwise(col("cost"))
    radius = (
        endpoints.rows.agg(
            F.max(haversine_metres(lit(lat), lit(lon), col("lat"), col("lon")))
        ).first()[0]
        or 0
    )
    for subgraph, round_trip in iter_expanding_subgraphs(
        graph, centre, centre, min_vertices, min_metres=5 * radius
    ):
        routes = Router.build(subgraph, paths=False).route(requests, slack)
        if math.isinf(round_trip):
            break
        estimates = stage(routes, longest=F.max(length))
        routes = estimates.rows
        if (estimates.metrics["longest"] or 0) <= (1 + slack) * (
            round_trip - 2 * radius
        ):
            break
    return routes.withColumnRenamed("cost", "est_metres").drop("tie")
