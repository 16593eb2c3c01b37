"""Turn-by-turn directions for routes stored as lists of node ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    when,
)

from tallyway.functions.arrays import zip_with_next
from tallyway.functions.geo import bearing_between
from tallyway.functions.tags import first_value
from tallyway.operators.roads.network import (
    RoadGraph,
    filter_highways,
    build_graph_from_edges,
    is_oneway,
    join_endpoints,
    build_way_edges,
)
from tallyway.operators.routing.audit import parse_route_ids, validate_routes

STRAIGHT_DEGREES, BACK_DEGREES = 30, 150


def build_street_graph(nodes: DataFrame, ways: DataFrame) -> RoadGraph:
    """Build the road graph with a `street` for each edge: the name, if any, of its way with the smallest id."""
    name = first_value("name").alias("name")
    roads = filter_highways(ways).select(
        "way_id", "refs", is_oneway().alias("oneway"), name
    )
    return build_graph_from_edges(
        nodes, build_way_edges(roads), street=min_by("name", "way_id")
    )


def build_directions(graph: RoadGraph, saved_routes: DataFrame) -> DataFrame:
    """Split each valid saved route into numbered legs, one per run of consecutive steps on the same street.

    `graph` must come from `build_street_graph`. Each leg has the `turn` that leads into it (`start`, `straight`,
    `left`, `right` or `back`), its endpoints and its length in `metres`. Steps between identical coordinates have
    no bearing and are skipped.
    """
    valid_routes = saved_routes.join(
        validate_routes(graph, saved_routes).filter("verdict = 'valid'"),
        "route_id",
        "left_semi",
    )
    edges = join_endpoints(graph.edges, graph.vertices.drop("quad")).filter(
        "src_lat != dst_lat OR src_lon != dst_lon"
    )
    steps = (
        valid_routes.select("route_id", parse_route_ids().alias("ids"))
        .select(
            "route_id",
            posexplode(zip_with_next(col("ids"), "src", "dst")).alias("place", "step"),
        )
        .select("route_id", "place", "step.*")
        .join(
            edges.withColumn("bearing", bearing_between("src", "dst")), ["src", "dst"]
        )
    )
    route_window = Window.partitionBy("route_id").orderBy("place")
    turn_angle = (
        pmod(col("bearing") - lag("bearing").over(route_window) + 180, lit(360)) - 180
    )
    turn = (
        when(turn_angle.isNull(), "start")
        .when(col("street").eqNullSafe(lag("street").over(route_window)), None)
        .when(F.abs(turn_angle) < STRAIGHT_DEGREES, "straight")
        .when(F.abs(turn_angle) > BACK_DEGREES, "back")
        .when(turn_angle > 0, "right")
        .otherwise("left")
    )
    return (
        steps.withColumn("turn", turn)
        .withColumn("leg_no", count("turn").over(route_window).cast("int"))
        .groupBy("route_id", "leg_no", "street")
        .agg(
            F.max("turn").alias("turn"),
            min_by("src", "place").alias("from_node"),
            max_by("dst", "place").alias("to_node"),
            F.sum("metres").alias("metres"),
        )
    )
