"""Strongly connected components (SCCs).

Cycles contained in a single task are contracted first, which leaves only a small fraction of a road graph. The
remainder is solved in one task once it fits. Until then it is decomposed as in Hong, Rodia and Olukotun, "On
Fast Parallel Detection of Strongly Connected Components" (2013): weakly connected components (WCCs) are
independent, and a large one is split by forward and backward reachability from its highest-degree vertex.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, struct, xxhash64

from tallyway.graph.groups import (
    LINK_COLUMNS,
    LINKS_PER_TASK,
    contract_links,
    get_link_endpoints,
    group_within_partitions,
    merge_groups,
    apply_merges,
    singleton_groups,
)
from tallyway.graph.local_groups import mutual_groups
from tallyway.graph.overlay import Overlay, OverlayLimits
from tallyway.graph.searches import find_distances
from tallyway.plans.scratch import materialize, stage


def reach(
    arcs: DataFrame, pivots: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the vertices that are reachable from a pivot (`downstream`) or can reach one (`upstream`).

    `pivots` has `node_id` and `quad`.
    """
    limits = OverlayLimits(top_vertices=links_per_task // 4)
    unit_arcs = arcs.withColumns({"cost": lit(1), "tie": lit(0)})
    vertices = get_link_endpoints(arcs).union(pivots.select("node_id", "quad"))
    overlay = Overlay.build(vertices, unit_arcs, traced=False, limits=limits)
    seeds = pivots.withColumns({name: lit(0) for name in ("search", "cost", "tie")})
    reached = (
        find_distances(overlay, seeds, reverse=up).withColumn("up", lit(up))
        for up in (False, True)
    )
    return (
        reduce(DataFrame.union, reached)
        .groupBy("node_id")
        .agg(bool_or(~col("up")).alias("downstream"), bool_or("up").alias("upstream"))
    )


def _extract_components(
    arcs: DataFrame, n_arcs: int, links_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Find all SCCs of the small WCCs and one SCC of each large WCC. Return those groups and the remaining arcs."""
    wccs = materialize(
        merge_groups(get_link_endpoints(arcs), arcs, links_per_task=links_per_task)
    ).select("node_id", col("group").alias("piece"))
    labeled_arcs = materialize(
        arcs.join(wccs.withColumnRenamed("node_id", "src"), "src")
    )
    degrees = labeled_arcs.groupBy("piece", "src", "src_quad").agg(
        count("*").alias("degree")
    )
    pivot_candidate = struct("degree", xxhash64("src"), "src", "src_quad")
    large_wccs = materialize(
        degrees.groupBy("piece")
        .agg(F.sum("degree").alias("size"), F.max(pivot_candidate).alias("pivot"))
        .filter(col("size") > links_per_task)
        .select(
            "piece",
            col("pivot.src").alias("group"),
            col("pivot.src_quad").alias("group_quad"),
        )
    )
    small_wcc_arcs = labeled_arcs.join(large_wccs, "piece", "left_anti").repartition(
        math.ceil(2 * n_arcs / links_per_task), "piece"
    )
    local_sccs = group_within_partitions(small_wcc_arcs, mutual_groups).drop("visitor")

    remaining_arcs = labeled_arcs.join(large_wccs, "piece", "left_semi").select(
        LINK_COLUMNS
    )
    reachability = materialize(
        reach(
            remaining_arcs,
            large_wccs.drop("piece").toDF("node_id", "quad"),
            links_per_task,
        )
    )
    pivot_sccs = (
        reachability.filter("downstream and upstream")
        .join(wccs, "node_id")
        .join(large_wccs, "piece")
    )
    for endpoint in ("src", "dst"):
        flags = reachability.select(
            col("node_id").alias(endpoint),
            struct("downstream", "upstream").alias(f"{endpoint}_side"),
        )
        remaining_arcs = remaining_arcs.join(flags, endpoint, "left")
    is_unresolved = isnull("src_side") | ~(
        col("src_side.downstream") & col("src_side.upstream")
    )
    remaining_arcs = remaining_arcs.filter(
        col("src_side").eqNullSafe(col("dst_side")) & is_unresolved
    )
    return local_sccs.union(
        pivot_sccs.select(local_sccs.columns)
    ), remaining_arcs.select(LINK_COLUMNS)


def find_strong_components(
    vertices: DataFrame, edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    """Return each vertex with its SCC in `group`, and the arcs between SCCs (the condensation graph)."""
    members = materialize(merge_groups(vertices, edges, mutual_groups, links_per_task))
    contracted = remaining = stage(
        contract_links(edges.select(LINK_COLUMNS), members).distinct()
    )
    merges = []
    while remaining.count > links_per_task:
        components, remaining_arcs = _extract_components(
            remaining.rows, remaining.count, links_per_task
        )
        merges.append(components)
        remaining = stage(remaining_arcs)
    merges.append(
        group_within_partitions(remaining.rows.coalesce(1), mutual_groups).drop(
            "visitor"
        )
    )
    merged = materialize(reduce(DataFrame.union, merges))
    condensation = contract_links(
        contracted.rows,
        apply_merges(singleton_groups(get_link_endpoints(contracted.rows)), merged),
    )
    return apply_merges(members, merged), materialize(condensation.distinct())
