"""Batch jobs for map XML and route request files.

Each job logs how much input it rejected. If a `rejected` directory is given, it also quarantines that input there
with the rejection reason, in one subdirectory per input type.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyway.filesystem import replacing
from tallyway.graph.overlay import OverlayLimits
from tallyway.operators.roads.network import (
    RoadGraph,
    build_adjacency_list,
    road_edges,
    road_graph,
)
from tallyway.operators.roads.tiles import build_road_extracts
from tallyway.operators.routing.router import (
    Router,
    deduplicate_requests,
    format_routes,
    format_path,
)
from tallyway.operators.routing.single import find_shortest_path
from tallyway.plans.concurrent import run_concurrently
from tallyway.plans.scratch import materialize
from tallyway.sinks.lines import write_adjacency, write_routes
from tallyway.sinks.map_xml import write_extracts
from tallyway.sinks.quarantine import report_rejected
from tallyway.sources.map_xml import MapExtracts, read_map
from tallyway.sources.request_files import REQUEST_ORDER_COLUMNS, read_route_requests


def _quarantine(rejected_df: DataFrame, input_type: str, folder: str | None) -> None:
    report_rejected(
        rejected_df, input_type.replace("_", " "), folder and f"{folder}/{input_type}"
    )


def _load_valid_map(
    spark: SparkSession, path: str, rejected: str | None
) -> MapExtracts:
    extracts = read_map(spark, path)
    _quarantine(extracts.rejected_files(), "map_files", rejected)
    return extracts


def _load_valid_requests(
    spark: SparkSession, path: str, rejected: str | None
) -> DataFrame:
    parsed = read_route_requests(spark, path)
    _quarantine(parsed.rejected, "request_files", rejected)
    return parsed.requests


def _build_road_graph(extracts: MapExtracts) -> RoadGraph:
    return road_graph(extracts.nodes(), extracts.way_elements())


def _write_adjacency(extracts: MapExtracts, output: str) -> None:
    write_adjacency(build_adjacency_list(road_edges(extracts.way_elements())), output)


def _write_route_results(router: Router, requests: DataFrame, output: str) -> DataFrame:
    routes = router.route(requests).withColumnRenamed("cost", "metres")
    results = materialize(
        format_routes(routes, bare_unreachable=True).drop("tie", "path")
    )
    write_routes(results, output, REQUEST_ORDER_COLUMNS)
    return results


def load_nodes(
    spark: SparkSession, map_path: str, output: str, rejected: str | None = None
) -> None:
    """Load the validated nodes of overlapping map extracts into one Parquet table, overwriting existing output."""
    extracts = _load_valid_map(spark, map_path, rejected)
    _quarantine(extracts.rejected_nodes(), "nodes", rejected)
    with replacing(spark, output) as folder:
        extracts.nodes().write.parquet(folder)


def load_ways(
    spark: SparkSession, map_path: str, output: str, rejected: str | None = None
) -> None:
    """Load the ways of overlapping map extracts into one Parquet table, overwriting existing output."""
    extracts = _load_valid_map(spark, map_path, rejected)
    _quarantine(extracts.rejected_ways(), "ways", rejected)
    with replacing(spark, output) as folder:
        extracts.ways().write.parquet(folder)


def load_requests(
    spark: SparkSession, requests: str, output: str, rejected: str | None = None
) -> None:
    """Load route request files into a Parquet table of numbered pairs, in a new directory."""
    _load_valid_requests(spark, requests, rejected).write.parquet(output)


def export_adjacency(
    spark: SparkSession, map_path: str, output: str, rejected: str | None = None
) -> None:
    """Write the directed adjacency list of a map's roads, sorted by vertex, overwriting existing output."""
    _write_adjacency(_load_valid_map(spark, map_path, rejected), output)


def road_routes(
    spark: SparkSession,
    map_path: str,
    requests: str,
    adjacency_output: str,
    routes_output: str,
    rejected: str | None = None,
) -> DataFrame:
    """Write a map's adjacency list and the shortest route for every request, overwriting existing output.

    Routes are written in the order of the request files and their pairs, and are also returned.
    """
    extracts, requests_df = run_concurrently(
        spark,
        lambda: _load_valid_map(spark, map_path, rejected),
        lambda: _load_valid_requests(spark, requests, rejected),
    )
    router, _ = run_concurrently(
        spark,
        lambda: Router.build(_build_road_graph(extracts)),
        lambda: _write_adjacency(extracts, adjacency_output),
    )
    return _write_route_results(router, requests_df, routes_output)


def find_single_route(
    spark: SparkSession, map_path: str, src: int, dst: int, rejected: str | None = None
) -> DataFrame:
    """Find the shortest route between two nodes of a map."""
    return format_routes(
        find_shortest_path(
            _build_road_graph(_load_valid_map(spark, map_path, rejected)), src, dst
        )
    )


def write_route_index(graph: RoadGraph, output: str) -> None:
    """Write a route index (the road graph and its shortcuts) to a new directory."""
    Router.build(graph, limits=OverlayLimits.for_reuse(graph.vertices.count())).save(
        output
    )


def build_route_index(
    spark: SparkSession, map_path: str, output: str, rejected: str | None = None
) -> None:
    """Build a route index from a map and write it to a new directory, for reuse by later request batches."""
    write_route_index(
        _build_road_graph(_load_valid_map(spark, map_path, rejected)), output
    )


def index_tables(spark: SparkSession, nodes: str, ways: str, output: str) -> None:
    """Build a route index from Parquet tables of nodes and ways and write it to a new directory."""
    write_route_index(
        road_graph(spark.read.parquet(nodes), spark.read.parquet(ways)), output
    )


def answer_from_index(
    spark: SparkSession,
    index: str,
    requests: str,
    output: str,
    rejected: str | None = None,
) -> DataFrame:
    """Write the shortest route for every request using a saved index, overwriting existing output."""
    return _write_route_results(
        Router.load(spark, index),
        _load_valid_requests(spark, requests, rejected),
        output,
    )


def answer_table_from_index(
    spark: SparkSession, index: str, table: str, output: str
) -> None:
    """Route a Parquet table of `request_id`, `src` and `dst` using a saved index, overwriting existing output.

    Results are written as a Parquet table sorted by `request_id`. The index is never modified; a missing or
    partially written index raises an error.
    """
    routes = Router.load(spark, index).route(
        deduplicate_requests(spark.read.parquet(table))
    )
    results = routes.select(
        "request_id", "src", "dst", "status", col("cost").alias("metres"), "path"
    )
    with replacing(spark, output) as folder:
        materialize(results).orderBy("request_id").withColumn(
            "path", format_path()
        ).write.parquet(folder)


def cut_extracts(spark: SparkSession, nodes: str, ways: str, output: str) -> None:
    """Split Parquet tables of nodes and ways into one self-contained XML map per tile, overwriting existing output."""
    write_extracts(
        *build_road_extracts(spark.read.parquet(nodes), spark.read.parquet(ways)),
        output,
    )
