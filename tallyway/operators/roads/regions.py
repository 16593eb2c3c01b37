"""Partition the road graph into compact, balanced regions with few edges between them.

Regions are recursively bisected by planes until the target count is reached. Each bisection evaluates several
directions and nearly balanced positions at once, and picks the cut that crosses the fewest edges. Cuts therefore
tend to pass between towns rather than through them. All regions at the same depth are bisected in one pass,
until each fits in a single task, which then performs the remaining bisections locally.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    percentile_approx,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyway.functions.geo import unit_vector
from tallyway.operators.roads.connectivity import get_undirected_edges
from tallyway.operators.roads.network import RoadGraph, join_endpoints
from tallyway.plans.scratch import Staged, materialize, stage
from tallyway.plans.skew import broadcast_if_small, repartition_across_cores

MIN_REGIONS = 8
CUT_POSITIONS = 7
CUTS_PER_CHECKPOINT = 4
VERTICES_PER_TASK = 500_000

# Normals of the cutting planes: the axes and the diagonals of a cube.
_DIRECTIONS = [
    (1, 0, 0),
    (0, 1, 0),
    (0, 0, 1),
    (1, 1, 1),
    (1, 1, -1),
    (1, -1, 1),
    (-1, 1, 1),
]


def _project_onto_directions(prefix: str = "") -> Column:
    """Return an array of a point's projections onto each normal in `_DIRECTIONS`."""
    dot_products = (
        " + ".join(f"{coeff} * {prefix}{axis}" for coeff, axis in zip(normal, "xyz"))
        for normal in _DIRECTIONS
    )
    return array(*map(expr, dot_products))


def _get_split_fractions(parts: int, tolerance: float) -> list[float]:
    """Return the fraction of a region's vertices that falls below each candidate cut."""
    return [
        parts // 2 / parts * (1 + tolerance * (2 * step / (CUT_POSITIONS - 1) - 1))
        for step in range(CUT_POSITIONS)
    ]


def _candidate_cuts(
    vertices: DataFrame, parts: set[int], tolerance: float
) -> DataFrame:
    """Compute candidate cut thresholds (`levels`) per `region` and `direction`, given its number of `parts`."""

    def compute_thresholds(direction: int) -> Column:
        projection = _project_onto_directions()[direction]
        quantiles = (
            percentile_approx(
                when(col("parts") == k, projection),
                _get_split_fractions(k, tolerance),
                1000,
            )
            for k in parts
        )
        return coalesce(*quantiles)

    return (
        vertices.filter("parts > 1")
        .groupBy("region")
        .agg(array(*map(compute_thresholds, range(len(_DIRECTIONS)))).alias("levels"))
        .select("region", posexplode("levels").alias("direction", "levels"))
    )


def _find_best_cuts(candidates: Staged, edges: DataFrame) -> DataFrame:
    """Select the `direction` and `level` that cut the fewest edges per `region`, breaking ties by balance."""

    def count_cut_edges(step: int) -> Column:
        threshold = col("levels")[step]
        return count_if((col("span.src") > threshold) != (col("span.dst") > threshold))

    join_keys = ["region", "direction"]
    edge_projections = arrays_zip(
        _project_onto_directions("src_").alias("src"),
        _project_onto_directions("dst_").alias("dst"),
    )
    crossing_counts = (
        edges.select("region", posexplode(edge_projections).alias("direction", "span"))
        .join(broadcast_if_small(candidates.rows, candidates.count), join_keys)
        .groupBy(*join_keys)
        .agg(array(*map(count_cut_edges, range(CUT_POSITIONS))).alias("crossings"))
    )
    cut_size = coalesce(col("crossings")[col("step")], lit(0))
    imbalance = F.abs(col("step") - CUT_POSITIONS // 2)
    return (
        candidates.rows.join(crossing_counts, join_keys, "left")
        .select("*", posexplode("levels").alias("step", "level"))
        .groupBy("region")
        .agg(F.min(struct(cut_size, imbalance, "direction", "level")).alias("cut"))
        .select("region", "cut.direction", "cut.level")
    )


def _bisect_regions(df: DataFrame, cuts: DataFrame, *prefixes: str) -> DataFrame:
    """Assign vertices or edges to the subregion on their side of each cut, dropping edges that cross it."""
    sides = [
        _project_onto_directions(prefix)[col("direction")] > col("level")
        for prefix in prefixes
    ]
    is_above = sides[0]
    lower_parts = shiftright("parts", 1)
    subregion_cols = {
        "region": col("region") + when(is_above, lower_parts).otherwise(0),
        "parts": when(~is_above, lower_parts).otherwise(col("parts") - lower_parts),
    }
    uncut_df = df.join(cuts, "region", "left").filter(is_above.eqNullSafe(sides[-1]))
    return uncut_df.withColumns(subregion_cols).select(df.columns)


def _partition_region_locally(
    vertices: pa.Table, edges: pa.Table, tolerance: float
) -> pa.Table:
    """Perform one region's remaining bisections in memory, using the same criteria as `_find_best_cuts`."""

    def project_points(table: pa.Table, prefix: str) -> np.ndarray:
        x, y, z = (table[prefix + axis].to_numpy() for axis in "xyz")
        return np.array([a * x + b * y + c * z for a, b, c in _DIRECTIONS])

    vertex_proj = project_points(vertices, "")
    src_proj = project_points(edges, "src_")
    dst_proj = project_points(edges, "dst_")
    regions = vertices["region"].to_numpy().copy()
    stack = [
        (vertices["parts"][0].as_py(), np.arange(len(vertices)), np.arange(len(edges)))
    ]
    while stack:
        parts, vertex_idx, edge_idx = stack.pop()
        if parts == 1 or not len(vertex_idx):
            continue
        ranks = (
            np.ceil(
                np.multiply(_get_split_fractions(parts, tolerance), len(vertex_idx))
            ).astype(int)
            - 1
        ).clip(0, len(vertex_idx) - 1)
        cuts = []
        for direction in range(len(_DIRECTIONS)):
            src = src_proj[direction, edge_idx]
            dst = dst_proj[direction, edge_idx]
            for step, threshold in enumerate(
                np.sort(vertex_proj[direction, vertex_idx])[ranks]
            ):
                cut_size = np.count_nonzero((src > threshold) != (dst > threshold))
                cuts.append(
                    (cut_size, abs(step - CUT_POSITIONS // 2), direction, threshold)
                )
        _, _, direction, threshold = min(cuts)
        is_above = vertex_proj[direction, vertex_idx] > threshold
        src = src_proj[direction, edge_idx] > threshold
        dst = dst_proj[direction, edge_idx] > threshold
        regions[vertex_idx[is_above]] += parts // 2
        stack.append((parts // 2, vertex_idx[~is_above], edge_idx[~src & ~dst]))
        stack.append((parts - parts // 2, vertex_idx[is_above], edge_idx[src & dst]))
    return pa.table({"node_id": vertices["node_id"], "region": regions})


def partition_balanced_regions(
    graph: RoadGraph,
    vertices_per_region: int = 8000,
    imbalance: float = 0.1,
    vertices_per_task: int = VERTICES_PER_TASK,
) -> DataFrame:
    """Assign each vertex a zero-based `region`. Region sizes stay within about `imbalance` of their mean."""
    # Sub-centimetre jitter lets cuts separate vertices with identical coordinates.
    jitter = xxhash64("node_id") * 2.0**-93
    coordinates = [
        (value + jitter).alias(axis)
        for axis, value in zip("xyz", unit_vector("lat", "lon"))
    ]
    points = stage(
        repartition_across_cores(
            graph.vertices.select("node_id", *coordinates), "node_id"
        )
    )
    n_regions = max(
        1,
        min(MIN_REGIONS, points.count // 4),
        math.ceil(points.count / vertices_per_region),
    )
    max_depth = math.ceil(math.log2(n_regions))

    root_region_cols = {"region": lit(0), "parts": lit(n_regions)}
    pairs = repartition_across_cores(
        get_undirected_edges(graph).select("src", "dst"), "src", "dst"
    )
    edges = materialize(
        join_endpoints(pairs, points.rows)
        .drop("src", "dst")
        .withColumns(root_region_cols)
    )
    vertices, parts = materialize(points.rows.withColumns(root_region_cols)), {
        n_regions
    }
    tolerance = imbalance / max(max_depth, 1)
    for depth in range(max_depth):
        if 2**depth >= MIN_REGIONS and points.count <= vertices_per_task * 2**depth:
            partitioned_dfs = (
                df.toDF(*df.columns).repartition(2 * 2**depth, "region")
                for df in (vertices, edges)
            )
            grouped_vertices, grouped_edges = (
                df.groupBy("region") for df in partitioned_dfs
            )
            return grouped_vertices.cogroup(grouped_edges).applyInArrow(
                lambda region_vertices, region_edges: _partition_region_locally(
                    region_vertices, region_edges, tolerance
                ),
                "node_id long, region int",
            )
        if depth and depth % CUTS_PER_CHECKPOINT == 0:
            vertices, edges = materialize(vertices), materialize(edges)
        candidates = stage(_candidate_cuts(vertices, parts, tolerance))
        cuts = broadcast_if_small(
            materialize(_find_best_cuts(candidates, edges)), n_regions
        )
        vertices, edges = _bisect_regions(vertices, cuts, ""), _bisect_regions(
            edges, cuts, "src_", "dst_"
        )
        parts = {half for k in parts for half in (k // 2, k - k // 2)} - {1}
    return vertices.select("node_id", "region")
