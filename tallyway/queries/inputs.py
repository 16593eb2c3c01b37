"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators.roads.changes import apply_changes
from tallyway.operators.roads.network import RoadGraph, road_graph
from tallyway.operators.routing.router import deduplicate_requests
from tallyway.sources.tables import read_table, repartition_small_scan


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load all text lines."""
    return repartition_small_scan(read_table(spark, folder, "text_lines"), "text")


def load_text_and_stop_words(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load all text lines and the stop words."""
    return text_lines(spark, folder), read_table(spark, folder, "stop_words")


def load_nodes_and_ways(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Load the nodes and ways of the map snapshot."""
    return read_table(spark, folder, "map_nodes"), read_table(spark, folder, "map_ways")


def load_change_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the node and way changes made since the snapshot."""
    return read_table(spark, folder, "node_changes"), read_table(
        spark, folder, "way_changes"
    )


def load_updated_map(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the snapshot's nodes and ways and apply their change feeds."""
    (nodes, ways), (node_changes, way_changes) = load_nodes_and_ways(
        spark, folder
    ), load_change_feeds(spark, folder)
    return apply_changes(nodes, node_changes, "node_id"), apply_changes(
        ways, way_changes, "way_id"
    )


def load_snapshot_graph(spark: SparkSession, folder: str) -> RoadGraph:
    """Build the road graph from the map snapshot."""
    return road_graph(*load_nodes_and_ways(spark, folder))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Load and deduplicate the route requests."""
    return deduplicate_requests(read_table(spark, folder, "route_requests"))
