"""Way geometries and length statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from tallyway.functions.arrays import first_or_null, last_or_null, size_or_zero
from tallyway.functions.geo import haversine_metres, distance_metres_between
from tallyway.functions.tags import first_value
from tallyway.operators.roads.network import (
    filter_highways,
    is_oneway,
    join_endpoints,
    get_located_nodes,
    explode_way_segments,
)
from tallyway.plans.skew import prepare_for_skew_join

PERCENTILES = (1, 25, 50, 75, 99)


def _way_window() -> WindowSpec:
    return Window.partitionBy("way_id").orderBy("place")


def _distance_to_next_point() -> Column:
    """Return the distance to the way's next point; null for the last point or if either lacks coordinates."""
    next_lat, next_lon = (lead(name).over(_way_window()) for name in ("lat", "lon"))
    return haversine_metres(col("lat"), col("lon"), next_lat, next_lon)


def way_geometries(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Return each way's valid `points` in order, their bounding box and, if no point is missing, its length."""
    is_ring = (size_or_zero("refs") >= 4) & (
        first_or_null("refs") == last_or_null("refs")
    )
    points = (
        ways.select("way_id", "refs")
        .distinct()
        .withColumn("is_ring", coalesce(is_ring, lit(False)))
        .select("way_id", "is_ring", posexplode_outer("refs").alias("place", "node_id"))
        .join(get_located_nodes(nodes), "node_id", "left")
        .withColumn("metres", _distance_to_next_point())
    )
    is_complete = (count("lat") >= 2) & (count("lat") == count("*"))
    located_point = when(
        isnotnull("lat"), struct("place", struct("lat", "lon").alias("point"))
    )
    return points.groupBy("way_id").agg(
        count("lat").cast("int").alias("n_points"),
        is_complete.alias("complete"),
        F.max("is_ring").alias("is_ring"),
        F.min("lat").alias("min_lat"),
        F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"),
        F.max("lon").alias("max_lon"),
        when(is_complete, F.sum("metres")).alias("metres"),
        sort_array(collect_list(located_point)).point.alias("points"),
    )


def split_at_junctions(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Split roads at every node that is referenced more than once. Roads with null refs are excluded."""
    has_valid_refs = (size_or_zero("refs") >= 2) & ~exists("refs", isnull)
    roads = (
        filter_highways(ways)
        .filter(has_valid_refs)
        .select("way_id", "refs", is_oneway().alias("oneway"))
        .distinct()
    )
    points = roads.select(
        "way_id", "oneway", posexplode("refs").alias("place", "node_id")
    )
    junction_flags = points.groupBy("node_id").agg((count("*") > 1).alias("junction"))
    node_attributes = prepare_for_skew_join(
        junction_flags.join(get_located_nodes(nodes), "node_id", "left")
    )
    is_piece_start = col("junction") | (col("place") == 0)
    segments = (
        points.join(node_attributes, "node_id")
        .withColumns(
            {
                "piece_no": count_if(is_piece_start).over(_way_window()).cast("int"),
                "next_id": lead("node_id").over(_way_window()),
                "metres": _distance_to_next_point(),
            }
        )
        .filter(isnotnull("next_id"))
    )
    return segments.groupBy("way_id", "piece_no").agg(
        min_by("node_id", "place").alias("from_node"),
        max_by("next_id", "place").alias("to_node"),
        count("*").cast("int").alias("n_segments"),
        F.max("oneway").alias("oneway"),
        when(count("metres") == count("*"), F.sum("metres")).alias("metres"),
    )


def _classify_roads(ways: DataFrame) -> DataFrame:
    road_class = coalesce(first_value("highway"), lit("unknown")).alias("road_class")
    return (
        filter_highways(ways)
        .select("way_id", "refs", is_oneway().alias("oneway"), road_class)
        .distinct()
    )


def compute_segment_lengths(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Return each road segment's `road_class` and length in `metres` (null if an endpoint lacks coordinates)."""
    segments = join_endpoints(
        explode_way_segments(_classify_roads(ways)), get_located_nodes(nodes), "left"
    )
    return segments.select(
        "way_id",
        "road_class",
        "oneway",
        distance_metres_between("src", "dst").alias("metres"),
    )


def sum_length_by_class(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Aggregate road count, total length, one-way length and unmeasured segment count by road class."""
    lengths = (
        compute_segment_lengths(nodes, ways)
        .groupBy("road_class")
        .agg(
            F.sum("metres").alias("metres"),
            F.sum(when(col("oneway"), col("metres"))).alias("oneway_metres"),
            count_if(isnull("metres")).alias("unmeasured"),
        )
    )
    road_counts = (
        _classify_roads(ways).groupBy("road_class").agg(count("*").alias("n_ways"))
    )
    return road_counts.join(lengths, "road_class", "left").fillna(0)


def compute_segment_length_quantiles(
    nodes: DataFrame, ways: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate segment length percentiles per road class, with a relative rank error of at most 0.0001."""
    quantiles = percentile_approx("metres", [pct / 100 for pct in percentiles], 10_000)
    return (
        compute_segment_lengths(nodes, ways)
        .groupBy("road_class")
        .agg(count("metres").alias("n_segments"), quantiles.alias("metres"))
        .select(
            "road_class",
            "n_segments",
            inline(arrays_zip(lit(list(percentiles)).alias("pct"), "metres")),
        )
        .select("road_class", "pct", "n_segments", "metres")
    )
