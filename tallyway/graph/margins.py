"""Halo regions: vertices just outside a box, replicated so that it can process several hops without a shuffle."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import broadcast_if_small


def compute_halo_rings(
    arcs: DataFrame, max_depth: int, arc_budget: float
) -> list[DataFrame]:
    """Return the vertex rings 1 to `max_depth` hops outside each `src_box`, while their total out-degree fits `arc_budget`."""
    degrees = materialize(arcs.groupBy("src").count())
    non_loop_arcs = arcs.filter("src != dst").select("src", "dst")
    frontier = arcs.filter("src_box != dst_box").select("src_box", "dst")
    rings = []
    entry_vertices = arcs.filter("src_box != dst_box").selectExpr(
        "dst_box AS src_box", "dst AS src"
    )
    while len(rings) < max_depth:
        visited = reduce(DataFrame.union, rings, entry_vertices)
        unvisited = (
            frontier.toDF("src_box", "src")
            .distinct()
            .join(visited, ["src_box", "src"], "left_anti")
        )
        ring = stage(unvisited.join(degrees, "src"), steps=F.sum("count"))
        if not ring.count:
            return rings + [ring.rows.select("src_box", "src")] * (
                max_depth - len(rings)
            )
        if (arc_budget := arc_budget - ring.metrics["steps"]) < 0:
            break
        rings.append(ring.rows.select("src_box", "src"))
        frontier = non_loop_arcs.join(
            broadcast_if_small(rings[-1], ring.count), "src"
        ).select("src_box", "dst")
    return rings
