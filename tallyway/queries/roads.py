"""Queries on the map and its road graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyway.functions.arrays import join_ids
from tallyway.functions.tags import format_tags
from tallyway.operators.roads import (
    centrality,
    changes,
    connectivity,
    geometry,
    network,
    proximity,
    quality,
    regions,
    tiles,
)
from tallyway.plans.scratch import materialize, new_scratch_path
from tallyway.queries.inputs import (
    load_change_feeds,
    load_updated_map,
    load_nodes_and_ways,
    load_snapshot_graph,
)
from tallyway.sources.tables import read_table


def road_ways(spark: SparkSession, folder: str) -> DataFrame:
    """List the ways that are roads, with their class and direction."""
    return network.describe_roads(read_table(spark, folder, "map_ways"))


def road_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """List the road graph's vertices with their coordinates and degrees."""
    return network.compute_vertex_degrees(load_snapshot_graph(spark, folder))


def road_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Write the weighted road graph and return its edges."""
    graph = load_snapshot_graph(spark, folder)
    graph.save(new_scratch_path(spark, "road-graph"))
    return graph.edges.select("src", "dst", "metres")


def road_graph_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write the road graph partitioned by geographic tile and return per-tile statistics."""
    path = new_scratch_path(spark, "road-tiles")
    tiles.write_tiles(load_snapshot_graph(spark, folder), path)
    return tiles.summarise_tiles(tiles.read_tiles(spark, path))


def road_length_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Sum road lengths by road class."""
    return geometry.sum_length_by_class(*load_nodes_and_ways(spark, folder))


def approx_segment_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate segment length quantiles for each road class."""
    return geometry.compute_segment_length_quantiles(
        *load_nodes_and_ways(spark, folder)
    )


def split_roads_at_junctions(spark: SparkSession, folder: str) -> DataFrame:
    """Split roads into sections between consecutive junctions."""
    return geometry.split_at_junctions(*load_nodes_and_ways(spark, folder))


def way_geometries(spark: SparkSession, folder: str) -> DataFrame:
    """Write each way as a polyline and return its bounding box and length."""
    path = new_scratch_path(spark, "way-geometries")
    geometry.way_geometries(*load_nodes_and_ways(spark, folder)).write.parquet(path)
    return spark.read.parquet(path).drop("points")


def broken_road_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report road data quality issues that cause missing edges or ambiguous tags."""
    return quality.find_road_faults(*load_nodes_and_ways(spark, folder))


def overlapping_road_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Find segments shared by multiple roads and flag direction conflicts."""
    return quality.find_overlapping_segments(read_table(spark, folder, "map_ways"))


def wrong_way_edges(spark: SparkSession, folder: str) -> DataFrame:
    """List the edges that violate a one-way tagging convention other than `oneway=yes`."""
    return quality.find_wrong_way_edges(read_table(spark, folder, "map_ways"))


def tag_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tag keys and values that nodes and ways use."""
    return quality.summarise_tag_usage(*load_nodes_and_ways(spark, folder))


def snap_places_to_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Snap each amenity to the nearest road vertex within 1 km."""
    nodes, ways = load_nodes_and_ways(spark, folder)
    vertices = network.get_road_vertices(nodes, network.road_edges(ways))
    return proximity.snap_to_vertices(proximity.get_amenities(nodes), vertices)


def unjoined_dead_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Find dead ends within 10 metres of a non-adjacent vertex."""
    return proximity.find_unconnected_dead_ends(load_snapshot_graph(spark, folder))


def _merged(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    table = changes.MapTable(spark, new_scratch_path(spark, f"{kind}s"), f"{kind}_id")
    table.start_from(read_table(spark, folder, f"map_{kind}s"))
    table.merge(read_table(spark, folder, f"{kind}_changes"), "feed")
    return table.read().withColumn("tags", format_tags())


def merge_node_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot's nodes to a table and merge the change feed into it."""
    return _merged(spark, folder, "node")


def merge_way_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot's ways to a table and merge the change feed into it."""
    return _merged(spark, folder, "way").withColumn(
        "refs", coalesce(join_ids(col("refs")), lit(""))
    )


def road_graph_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the stored road graph and return the added, removed and resized edges."""
    edge_table = changes.get_edge_table(spark, new_scratch_path(spark, "edges"))
    edge_table.replace(load_snapshot_graph(spark, folder).edges, "snapshot")
    affected_nodes = changes.get_affected_nodes(
        read_table(spark, folder, "map_ways"), *load_change_feeds(spark, folder)
    )
    edge_changes = materialize(
        changes.compute_edge_changes(
            edge_table.read(), *load_updated_map(spark, folder), affected_nodes
        )
    )
    changes.apply_edge_changes(edge_table, edge_changes, "feed")
    return edge_changes.filter("effect != 'nudged'")


def road_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the road network."""
    return connectivity.components(load_snapshot_graph(spark, folder))


def strong_road_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strongly connected components and flag those with only one-way access to or from the main one."""
    return connectivity.strong_components(load_snapshot_graph(spark, folder))


def critical_road_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find the links whose removal would disconnect the network (cut edges)."""
    return connectivity.critical_links(load_snapshot_graph(spark, folder))


def contract_road_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Contract chains of intermediate shape points into single links."""
    return connectivity.contract_chains(load_snapshot_graph(spark, folder))


def balanced_road_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the vertices into compact, balanced regions with few edges between them."""
    return regions.partition_balanced_regions(load_snapshot_graph(spark, folder))


def road_vertex_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the PageRank of each vertex."""
    return centrality.page_rank(load_snapshot_graph(spark, folder))


def approx_reach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of vertices within 20 hops of each vertex."""
    return centrality.estimate_reach_counts(load_snapshot_graph(spark, folder))


def approx_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate betweenness centrality: the fraction of shortest paths that pass through each vertex."""
    return centrality.estimate_betweenness(load_snapshot_graph(spark, folder))
