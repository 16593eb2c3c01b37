"""Routing queries on the map snapshot or the city dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, min_by

from tallyway.functions.arrays import join_ids
from tallyway.jobs import maps
from tallyway.operators.roads.network import road_edges, road_graph, get_road_vertices
from tallyway.operators.routing import (
    alternatives,
    audit,
    closures,
    coverage,
    demand,
    directions,
    profiles,
    router,
    single,
)
from tallyway.plans.concurrent import run_concurrently
from tallyway.plans.scratch import materialize, new_scratch_path
from tallyway.queries.inputs import (
    load_updated_map,
    load_nodes_and_ways,
    requests,
    load_snapshot_graph,
)
from tallyway.sources.tables import read_table, table_path


def check_route_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each request's endpoints are in the road graph, without running a route search."""
    nodes, ways = load_nodes_and_ways(spark, folder)
    return router.check_endpoints(
        requests(spark, folder), materialize(get_road_vertices(nodes, road_edges(ways)))
    )


def route_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest route by distance for each request."""
    routes = router.route_batch(
        load_snapshot_graph(spark, folder), requests(spark, folder)
    )
    return routes.withColumn("path", router.format_path())


def single_shortest_route(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest route from the first depot to the second."""
    first_two_depots = read_table(spark, folder, "depots").orderBy("depot_id").limit(2)
    request = first_two_depots.agg(
        min_by("node_id", "depot_id").alias("src"),
        max_by("node_id", "depot_id").alias("dst"),
        count("*").alias("n"),
    )
    routes = single.route_first_request(
        load_snapshot_graph(spark, folder), request.filter("n = 2")
    )
    return routes.withColumn("path", router.format_path())


def fastest_car_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fastest route for each request on roads open to cars."""
    routes = profiles.find_fastest_routes(
        profiles.build_car_graph(*load_nodes_and_ways(spark, folder)),
        requests(spark, folder),
    )
    return routes.drop("src", "dst").withColumn("path", router.format_path())


def fewest_hop_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the route with the fewest edges for each request."""
    routes = profiles.find_fewest_hop_routes(
        load_snapshot_graph(spark, folder), requests(spark, folder)
    )
    return routes.drop("src", "dst").withColumn("path", router.format_path())


def approx_route_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the road distance for each request, overestimating by at most 10%."""
    return profiles.estimate_route_lengths(
        load_snapshot_graph(spark, folder), requests(spark, folder)
    ).drop("src", "dst")


def route_shortcut_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the shortcut index for later route batches and return its arcs at every level."""
    index_path = new_scratch_path(spark, "route-index")
    maps.write_route_index(load_snapshot_graph(spark, folder), index_path)
    arcs = router.Router.load(spark, index_path).overlay.all_arcs()
    return arcs.select(
        "level",
        "src",
        "dst",
        col("cost").alias("metres"),
        col("tie").cast("long").alias("n_edges"),
        join_ids(col("via")).alias("via"),
        "src_cell",
        "dst_cell",
    )


def alternative_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three shortest loop-free routes for each pair of depots."""
    depot_pairs = coverage.build_depot_pairs(read_table(spark, folder, "depots"))
    routes = alternatives.find_alternative_routes(
        load_snapshot_graph(spark, folder), depot_pairs
    )
    return routes.select(
        "from_depot",
        "to_depot",
        "position",
        "metres",
        router.format_path().alias("path"),
    )


def depot_distance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the road distance for every ordered pair of depots."""
    depot_pairs = coverage.build_depot_pairs(read_table(spark, folder, "depots"))
    return router.route_batch(
        load_snapshot_graph(spark, folder), depot_pairs, paths=False
    ).drop("src", "dst")


def nearest_depot(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vertex to its nearest depot by road distance."""
    return coverage.nearest_depot(
        load_snapshot_graph(spark, folder), read_table(spark, folder, "depots")
    )


def shortest_path_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance and predecessor of every vertex reachable from the most requested origin."""
    graph = load_snapshot_graph(spark, folder)
    return coverage.build_shortest_path_tree(
        graph, demand.find_busiest_origin(requests(spark, folder), graph.vertices)
    )


def bus_stop_catchments(spark: SparkSession, folder: str) -> DataFrame:
    """Measure network coverage within 250, 500 and 1000 metres of each bus stop by road."""
    stops = coverage.get_bus_stops(read_table(spark, folder, "map_nodes"))
    return coverage.compute_catchments(load_snapshot_graph(spark, folder), stops)


def request_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the requests into origin-destination flows between geographic tiles."""
    return demand.aggregate_tile_flows(
        requests(spark, folder), read_table(spark, folder, "map_nodes")
    )


def edge_route_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count the requests whose shortest route uses each edge."""
    return demand.compute_edge_load(
        load_snapshot_graph(spark, folder), requests(spark, folder)
    )


def reroute_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each request's route length and reachability before and after the map changes."""
    old_routes, new_routes = run_concurrently(
        spark,
        lambda: router.route_batch(
            load_snapshot_graph(spark, folder), requests(spark, folder), paths=False
        ),
        lambda: router.route_batch(
            road_graph(*load_updated_map(spark, folder)),
            requests(spark, folder),
            paths=False,
        ),
    )
    return demand.compare_routes(old_routes, new_routes)


def validate_saved_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Check that saved routes have the expected endpoints and use only existing edges."""
    saved_routes = read_table(spark, folder, "saved_routes")
    return audit.validate_routes(load_snapshot_graph(spark, folder), saved_routes).drop(
        "src", "dst"
    )


def saved_route_excess(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether saved routes are shortest paths and saved `No path` results are correct."""
    return audit.compute_route_excess(
        load_snapshot_graph(spark, folder), read_table(spark, folder, "saved_routes")
    )


def route_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Build turn-by-turn directions with distances for the valid saved routes."""
    graph = directions.build_street_graph(*load_nodes_and_ways(spark, folder))
    return directions.build_directions(graph, read_table(spark, folder, "saved_routes"))


def road_closure_detours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the detour length between each road's endpoints if only that road were closed."""
    return closures.compute_closure_detours(*load_nodes_and_ways(spark, folder))


def routes_from_stored_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the city dataset's shortcut index and route its requests using only that index."""
    index_path = new_scratch_path(spark, "route-index")
    output_path = new_scratch_path(spark, "output")
    maps.index_tables(
        spark,
        table_path(folder, "city_nodes"),
        table_path(folder, "city_ways"),
        index_path,
    )
    maps.answer_table_from_index(
        spark, index_path, table_path(folder, "city_requests"), output_path
    )
    return spark.read.parquet(output_path)
