"""Spatial distance joins between geographic points."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    sequence,
    struct,
)

from tallyway.functions.geo import (
    EARTH_RADIUS_METRES,
    haversine_metres,
    has_valid_coordinates,
    unit_vector,
)
from tallyway.functions.tags import has_tag_key
from tallyway.operators.roads.network import RoadGraph, explode_edge_endpoints
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import find_hot_keys, salted_join

SNAP_RADII_METRES = (4.0, 64.0, 1000.0)
POINTS_PER_SALT = 2000


def find_points_within_radius(
    query_points: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Join each query point to every point within `radius` metres, adding `near_id` and `metres`.

    Both inputs have `node_id`, `lat` and `lon`. The equi-join key is a 3D grid cell rather than a lat/lon
    cell, so the poles and the antimeridian need no special handling. Dense cells are salted to reduce skew.
    """
    cell_size = 3 * radius
    padded_radius = 1.001 * radius
    query_cols = query_points.columns
    position = dict(
        zip("xyz", (axis * EARTH_RADIUS_METRES for axis in unit_vector("lat", "lon")))
    )
    point_cells = points.select(
        array(*(floor(value / cell_size) for value in position.values())).alias("cube"),
        col("node_id").alias("near_id"),
        col("lat").alias("near_lat"),
        col("lon").alias("near_lon"),
    )
    for axis, value in position.items():
        cell_indices = sequence(
            floor((value - padded_radius) / cell_size),
            floor((value + padded_radius) / cell_size),
        )
        query_points = query_points.withColumn(axis, explode(cell_indices))
    query_cells = query_points.select(array(*position).alias("cube"), *query_cols)
    hot_keys = find_hot_keys(
        point_cells.groupBy("cube").count(), "cube", "count", POINTS_PER_SALT
    )
    metres = haversine_metres(col("lat"), col("lon"), col("near_lat"), col("near_lon"))
    pairs = salted_join(point_cells, query_cells, "cube", hot_keys).select(
        *query_cols, "near_id", metres.alias("metres")
    )
    return pairs.filter(col("metres") <= radius)


def get_amenities(nodes: DataFrame) -> DataFrame:
    """Return `node_id`, `lat` and `lon` of nodes with an `amenity` tag and valid coordinates."""
    return (
        nodes.filter(has_tag_key("amenity") & has_valid_coordinates())
        .select("node_id", "lat", "lon")
        .distinct()
    )


def snap_to_vertices(
    places: DataFrame, vertices: DataFrame, radii: Sequence[float] = SNAP_RADII_METRES
) -> DataFrame:
    """Match each place to its nearest vertex within the last of `radii`, breaking ties by smallest id.

    Places with no match get nulls. The search radius grows only for places that are still unmatched, so a
    place in a dense area is not compared with every vertex within the largest radius.
    """
    vertex_locations = materialize(
        vertices.groupBy("lat", "lon").agg(F.min("node_id").alias("node_id"))
    )
    places, matched_dfs = materialize(places), []
    for radius in radii:
        pairs = find_points_within_radius(places, vertex_locations, radius)
        nearest = pairs.groupBy("node_id").agg(
            F.min(struct("metres", "near_id")).alias("nearest")
        )
        search_result = stage(
            places.join(nearest, "node_id", "left"),
            unmatched=count_if(isnull("nearest")),
        )
        matched_dfs.append(search_result.rows.filter(isnotnull("nearest")))
        places = search_result.rows.filter(isnull("nearest")).drop("nearest")
        if not search_result.metrics["unmatched"]:
            break
    return (
        reduce(DataFrame.union, matched_dfs)
        .unionByName(places, allowMissingColumns=True)
        .select(
            col("node_id").alias("place_id"),
            col("nearest.near_id").alias("vertex_id"),
            "nearest.metres",
        )
    )


def find_unconnected_dead_ends(graph: RoadGraph, gap_metres: float = 10.0) -> DataFrame:
    """Pair each vertex that has exactly one neighbour with every non-adjacent vertex within `gap_metres`."""
    dead_ends = materialize(
        explode_edge_endpoints(graph.edges.filter("src != dst"))
        .groupBy("node_id")
        .agg(
            F.min("neighbour").alias("neighbour"),
            F.max("neighbour").alias("other_neighbour"),
        )
        .filter("neighbour = other_neighbour")
        .join(graph.vertices, "node_id")
    )
    nearby_pairs = find_points_within_radius(dead_ends, graph.vertices, gap_metres)
    return nearby_pairs.filter("near_id != node_id and near_id != neighbour").select(
        "node_id", "near_id", "metres"
    )
