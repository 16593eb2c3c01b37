"""Build the directed road graph from map nodes and ways.

A road is a way with a `highway` tag. Two adjacent, non-null refs of a road form a segment. A segment yields
a forward edge, and a reverse edge unless its road is one-way. The graph's vertices are the segment endpoints
with valid coordinates; an edge with any other endpoint is dropped, and the gap is not bridged.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from tallyway.filesystem import replacing
from tallyway.functions.arrays import (
    first_or_null,
    last_or_null,
    size_or_zero,
    zip_with_next,
)
from tallyway.functions.geo import (
    has_valid_coordinates,
    distance_metres_between,
    quad_key,
)
from tallyway.functions.tags import first_value, has_tag_key, has_tag
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import broadcast_if_small, prepare_for_skew_join


@dataclass(frozen=True)
class RoadGraph:
    """A directed road graph weighted by edge length.

    `vertices` has `node_id`, `lat`, `lon` and `quad`; `edges` has `src`, `dst`, `metres` and both quads.
    A quad is the `quad_key` of a vertex. Graph jobs use it to keep nearby vertices in the same task.
    """

    vertices: DataFrame
    edges: DataFrame

    def save(self, path: str) -> None:
        """Write both tables under `path`, replacing an existing graph only after both writes complete."""
        with replacing(self.edges.sparkSession, path) as staging_dir:
            self.vertices.write.parquet(f"{staging_dir}/vertices")
            self.edges.write.parquet(f"{staging_dir}/edges")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RoadGraph":
        """Read a graph written by `save`."""
        return cls(
            spark.read.parquet(f"{path}/vertices"), spark.read.parquet(f"{path}/edges")
        )


def is_oneway() -> Column:
    """Check for the exact tag `oneway=yes`; `-1`, `true`, `1` and roundabouts are treated as two-way."""
    return has_tag("oneway", "yes")


def filter_highways(ways: DataFrame) -> DataFrame:
    """Filter to ways with a `highway` tag of any value, including footpaths."""
    return ways.filter(has_tag_key("highway"))


def add_way_direction(ways: DataFrame) -> DataFrame:
    """Select `way_id`, `refs` and a derived `oneway` flag."""
    return ways.select("way_id", "refs", is_oneway().alias("oneway"))


def describe_roads(ways: DataFrame) -> DataFrame:
    """Return one row per road with its class, one-way flag, ref count, and first and last refs."""
    return (
        filter_highways(ways)
        .select(
            "way_id",
            first_value("highway").alias("road_class"),
            is_oneway().alias("oneway"),
            size_or_zero("refs").alias("n_refs"),
            first_or_null("refs").alias("first_ref"),
            last_or_null("refs").alias("last_ref"),
        )
        .distinct()
    )


def explode_way_segments(ways: DataFrame) -> DataFrame:
    """Explode `refs` into one row per segment, from `src` to `dst` in way order; other columns pass through."""
    passthrough_cols = [name for name in ways.columns if name != "refs"]
    segments = ways.select(
        *passthrough_cols, inline(zip_with_next(col("refs"), "src", "dst"))
    )
    return segments.filter(isnotnull("src") & isnotnull("dst"))


def to_directed_edges(segments: DataFrame) -> DataFrame:
    """Emit a forward edge per segment and, unless `oneway`, an edge with swapped endpoints and `reverse` set."""
    reverse_flags = when(col("oneway"), array(lit(False))).otherwise(
        array(lit(False), lit(True))
    )
    is_reverse = col("reverse")
    return segments.withColumn("reverse", explode(reverse_flags)).withColumns(
        {
            "src": when(is_reverse, col("dst")).otherwise(col("src")),
            "dst": when(is_reverse, col("src")).otherwise(col("dst")),
        }
    )


def build_way_edges(roads: DataFrame) -> DataFrame:
    """Build one row per directed edge of each road from `refs` and `oneway`; other columns pass through."""
    return to_directed_edges(explode_way_segments(roads)).drop("oneway", "reverse")


def road_edges(ways: DataFrame) -> DataFrame:
    """Return `way_id`, `src` and `dst` for every directed road edge, including duplicates."""
    return build_way_edges(add_way_direction(filter_highways(ways)))


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct `src`, `dst` pairs across all ways."""
    return edges.select("src", "dst").distinct()


def explode_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint, with `node_id`, its `neighbour` and an `outgoing` flag."""
    endpoints = [
        struct(
            col(node_col).alias("node_id"),
            col(neighbour_col).alias("neighbour"),
            lit(is_outgoing).alias("outgoing"),
        )
        for node_col, neighbour_col, is_outgoing in (
            ("src", "dst", True),
            ("dst", "src", False),
        )
    ]
    return edges.select(inline(array(*endpoints)))


def format_adjacency_line(neighbours: Column) -> Column:
    """Format `node_id` and its neighbours as a space-separated string."""
    return concat_ws(" ", "node_id", neighbours.cast("array<string>"))


def build_adjacency_list(edges: DataFrame) -> DataFrame:
    """Return each endpoint's `node_id`, sorted outgoing `neighbours` (possibly empty) and formatted `line`."""
    neighbours = sort_array(collect_set(when(col("outgoing"), col("neighbour")))).alias(
        "neighbours"
    )
    return (
        explode_edge_endpoints(edges)
        .groupBy("node_id")
        .agg(neighbours)
        .withColumn("line", format_adjacency_line(col("neighbours")))
    )


def get_located_nodes(nodes: DataFrame) -> DataFrame:
    """Return the distinct `node_id`, `lat` and `lon` of nodes with valid coordinates."""
    return prepare_for_skew_join(
        nodes.filter(has_valid_coordinates()).select("node_id", "lat", "lon").distinct()
    )


def get_road_vertices(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that have valid coordinates and are an endpoint of at least one edge."""
    endpoints = edges.select(
        explode(array("src", "dst")).alias("node_id"), lit(True).alias("on_road")
    )
    # One aggregation matches endpoints to nodes and deduplicates them map-side, before the shuffle.
    return (
        nodes.filter(has_valid_coordinates())
        .select("node_id", "lat", "lon")
        .unionByName(endpoints, allowMissingColumns=True)
        .groupBy("node_id")
        .agg(*(F.max(name).alias(name) for name in ("lat", "lon", "on_road")))
        .filter(col("on_road") & isnotnull("lat"))
        .select("node_id", "lat", "lon", quad_key(col("lat"), col("lon")).alias("quad"))
    )


def join_endpoints(pairs: DataFrame, nodes: DataFrame, how: str = "inner") -> DataFrame:
    """Join `nodes` to both endpoints of each pair, adding its columns as `src_<column>` and `dst_<column>`."""
    for endpoint in ("src", "dst"):
        prefixed_cols = [
            endpoint if name == "node_id" else f"{endpoint}_{name}"
            for name in nodes.columns
        ]
        pairs = pairs.join(nodes.toDF(*prefixed_cols), endpoint, how)
    return pairs


def build_weighted_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges between `vertices` with their length in `metres`; other columns pass through."""
    return join_endpoints(edges, vertices).select(
        *edges.columns,
        distance_metres_between("src", "dst").alias("metres"),
        "src_quad",
        "dst_quad",
    )


def build_graph_from_edges(
    nodes: DataFrame, edges: DataFrame, **edge_aggregates: Column
) -> RoadGraph:
    """Build a weighted graph from directed `edges`, combining duplicates with the optional `edge_aggregates`.

    Both tables are materialized, since graph jobs read them often.
    """
    vertices = stage(get_road_vertices(nodes, edges))
    agg_exprs = [aggregate.alias(name) for name, aggregate in edge_aggregates.items()]
    unique_edges = (
        edges.groupBy("src", "dst").agg(*agg_exprs)
        if edge_aggregates
        else deduplicate_edges(edges)
    )
    weighted_edges = build_weighted_edges(
        unique_edges, broadcast_if_small(vertices.rows, vertices.count)
    )
    return RoadGraph(vertices.rows, materialize(weighted_edges))


def road_graph(nodes: DataFrame, ways: DataFrame) -> RoadGraph:
    """Build the weighted graph of a map's roads."""
    return build_graph_from_edges(nodes, road_edges(ways))


def compute_vertex_degrees(graph: RoadGraph) -> DataFrame:
    """Return every vertex with its coordinates, out-degree and in-degree."""
    degrees = (
        explode_edge_endpoints(graph.edges)
        .groupBy("node_id")
        .agg(
            count_if("outgoing").alias("out_degree"),
            count_if(~col("outgoing")).alias("in_degree"),
        )
    )
    return (
        graph.vertices.drop("quad")
        .join(degrees, "node_id", "left")
        .fillna(0, ["out_degree", "in_degree"])
    )
