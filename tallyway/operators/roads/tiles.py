"""Store the road graph in 0.1-degree tiles for regional queries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
)

from tallyway.filesystem import replacing
from tallyway.functions.geo import tile_index
from tallyway.operators.roads.network import (
    RoadGraph,
    filter_highways,
    join_endpoints,
    get_located_nodes,
)
from tallyway.plans.ranking import get_first_per_group
from tallyway.plans.scratch import materialize

TILE_COLUMNS = ["tile_lat", "tile_lon"]
_SCHEMAS = {
    "vertices": "node_id long, lat double, lon double, quad long, tile_lon int, tile_lat int",
    "edges": (
        "src long, dst long, metres double, src_quad long, dst_quad long, leaving boolean, tile_lon int, tile_lat int"
    ),
}


def _tile_columns(prefix: str) -> list[Column]:
    return [
        tile_index(col(f"{prefix}{axis}")).alias(f"tile_{axis}")
        for axis in ("lat", "lon")
    ]


def write_tiles(graph: RoadGraph, path: str) -> None:
    """Write each vertex to its tile and each edge to its source vertex's tile, overwriting existing output.

    Output is partitioned by `tile_lat` and sorted by `tile_lon`. Partitioning by both would create millions
    of directories.
    """
    crosses_tiles = struct(*_tile_columns("src_")) != struct(*_tile_columns("dst_"))
    tables = {
        "vertices": graph.vertices.select("*", *_tile_columns("")),
        "edges": join_endpoints(graph.edges, graph.vertices.drop("quad")).select(
            *graph.edges.columns, crosses_tiles.alias("leaving"), *_tile_columns("src_")
        ),
    }
    with replacing(graph.edges.sparkSession, path) as staging_dir:
        for name, table in tables.items():
            clustered = table.repartitionByRange(
                *TILE_COLUMNS, table.columns[0]
            ).sortWithinPartitions(*TILE_COLUMNS)
            clustered.write.partitionBy("tile_lat").parquet(f"{staging_dir}/{name}")


def read_tiles(
    spark: SparkSession, path: str, tile: tuple[int, int] | None = None
) -> RoadGraph:
    """Read a tiled graph, or a single `tile` using partition and row group pruning."""
    tile_filter = (
        lit(True)
        if tile is None
        else (col("tile_lat") == tile[0]) & (col("tile_lon") == tile[1])
    )
    tables = {
        name: spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in _SCHEMAS.items()
    }
    return RoadGraph(
        tables["vertices"].filter(tile_filter), tables["edges"].filter(tile_filter)
    )


def summarise_tiles(tiled_graph: RoadGraph) -> DataFrame:
    """Return the vertex count, edge count, outgoing cross-tile edge count and total edge length per tile."""
    vertex_counts = tiled_graph.vertices.groupBy(*TILE_COLUMNS).agg(
        count("*").alias("n_vertices")
    )
    edge_stats = tiled_graph.edges.groupBy(*TILE_COLUMNS).agg(
        count("*").alias("n_edges"),
        count_if("leaving").alias("n_leaving"),
        F.sum("metres").alias("metres"),
    )
    return vertex_counts.join(edge_stats, TILE_COLUMNS, "left").fillna(0)


def build_road_extracts(
    nodes: DataFrame, ways: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and ways of a self-contained map extract per tile, identified by `TILE_COLUMNS`.

    An extract contains every road with a node in the tile, unclipped, and all of those roads' nodes with valid
    coordinates, even if they lie outside the tile.
    """
    roads = materialize(
        get_first_per_group(
            filter_highways(ways).select("way_id", "refs", "tags"), ["way_id"], "refs"
        )
    )
    node_refs = roads.select("way_id", explode(array_distinct("refs")).alias("node_id"))
    points = materialize(node_refs.join(get_located_nodes(nodes), "node_id"))
    way_tiles = materialize(points.select("way_id", *_tile_columns("")).distinct())
    return points.join(way_tiles, "way_id").drop("way_id").distinct(), roads.join(
        way_tiles, "way_id"
    )
