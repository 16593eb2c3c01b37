"""Exact searches on an `Overlay`: point-to-point routes, and distances from seeds to all reachable vertices.

A route request moves up the levels as *legs*: its shortest paths from the origin to the surrounding boundary
nodes (null `src`), from the boundary nodes around the target to the target (null `dst`), and directly from
origin to target (both null). Requests with a common endpoint share that endpoint's legs.
A request is *settled* once no path through a boundary node can improve it, so local requests never reach the
top level.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyway.graph.cell_tasks import (
    LABEL_SCHEMA,
    LEG_SCHEMA,
    advance_requests,
    spread_labels,
)
from tallyway.graph.cells import assign_cells
from tallyway.graph.frontier import find_frontier_routes, frontier_search
from tallyway.graph.overlay import ARC, OverlayLevel, Overlay
from tallyway.plans.scratch import materialize, stage

_REQUEST = ["origin", "target"]


def _leg_key_columns(src: Column, dst: Column) -> list[Column]:
    """Return a leg's key columns: its origin, its target, or both for a direct leg. Both are null for other arcs."""
    return [when(src.isNull(), col("origin")), when(dst.isNull(), col("target"))]


def _build_initial_legs(pairs: DataFrame) -> DataFrame:
    """Create two zero-cost legs per request: one into the origin vertex and one out of the target vertex."""
    null_node = lit(None).cast("long")
    endpoint_legs = array(
        struct(
            col("origin_quad").alias("cell"),
            null_node.alias("src"),
            col("origin").alias("dst"),
        ),
        struct(
            col("target_quad").alias("cell"),
            col("target").alias("src"),
            null_node.alias("dst"),
        ),
    )
    return pairs.select(*_REQUEST, "floor", inline(endpoint_legs)).withColumns(
        {
            "cost": lit(0.0),
            "tie": lit(0.0),
            "first_hop": lit(0).cast("long"),
            "turns": lit(b""),
            "via": array().cast("array<long>"),
        }
    )


def _unpack_shortcuts(routes: DataFrame, arcs: DataFrame, legs: DataFrame) -> DataFrame:
    """Expand each route's `via` from the vertices of one level to those of the level below."""

    def hop_key(src: Column, dst: Column) -> Column:
        return array(src, dst, *_leg_key_columns(src, dst)).alias("hop")

    endpoints = arrays_zip(
        array_prepend("via", lit(None).cast("long")).alias("src"),
        col("via").alias("dst"),
    )
    hops = routes.select(
        *_REQUEST, "cost", "tie", posexplode(endpoints).alias("place", "ends")
    ).select(
        *_REQUEST, "cost", "tie", "place", hop_key(col("ends.src"), col("ends.dst"))
    )
    segments = (
        legs.select(*_REQUEST, "src", "dst", "via")
        .unionByName(arcs.select("src", "dst", "via"), allowMissingColumns=True)
        .select(
            hop_key(col("src"), col("dst")),
            array_append("via", col("dst")).alias("piece"),
        )
    )
    sorted_segments = sort_array(collect_list(struct("place", "piece")))
    # Force a sort-merge join: Spark underestimates exploded rows and would broadcast them. AQE splits skewed hops.
    return (
        hops.hint("merge")
        .join(segments, "hop")
        .groupBy(*_REQUEST, "cost", "tie")
        .agg(array_compact(flatten(sorted_segments.piece)).alias("via"))
    )


def find_routes(
    overlay: Overlay, pairs: DataFrame, n_pairs: int, slack: float = 0.0
) -> DataFrame:
    """Return `cost`, `tie` and, for a traced overlay, `path` for each distinct `origin`, `target` with a route.

    `pairs` also has `origin_quad`, `target_quad` and `floor`, a known lower bound on the cost or 0. With
    `slack`, a request accepts a route whose cost is provably within that fraction of the optimum.
    """
    advance = partial(advance_requests, traced=overlay.traced, slack=slack)
    leg_key = array(*_leg_key_columns(col("src"), col("dst")))
    request_legs = legs = _build_initial_legs(pairs)
    shared_legs = None
    n_legs = 2 * n_pairs
    level_results = []
    for level in overlay.levels:
        if overlay.needs_joins(level):
            level_results.append(
                (
                    level,
                    legs,
                    find_frontier_routes(
                        level.arcs.select(ARC), level.n_arcs, request_legs, legs
                    ),
                )
            )
            break
        assigned_legs = assign_cells(
            request_legs.drop("via"), level.plan, "cell", coalesce("src", "dst")
        )
        advanced = stage(
            overlay.per_cell(
                level,
                assigned_legs,
                n_legs,
                xxhash64(*_REQUEST),
                advance,
                LEG_SCHEMA,
                shared_legs,
            ),
            open_legs=count_if(~col("settled")),
        )
        level_results.append(
            (
                level,
                legs,
                advanced.rows.filter("settled").select(*_REQUEST, "cost", "tie", "via"),
            )
        )
        if not (n_legs := advanced.metrics["open_legs"]):
            break
        unsettled = (
            advanced.rows.filter("not settled")
            .drop("settled")
            .withColumn("end", leg_key)
        )
        # Deduplicate, because each slice of a hot cell emits the legs of every endpoint it processed.
        endpoint_legs = unsettled.filter(
            "origin is null or target is null"
        ).dropDuplicates(["end", "src", "dst"])
        legs = endpoint_legs.union(unsettled.filter("src is null and dst is null"))
        shared_legs = endpoint_legs.drop("via", "fragment")
        # A request's next-level cell is determined by its leg's boundary node, or by `fragment` for a direct leg.
        request_legs = (
            unsettled.dropna(subset=_REQUEST)
            .withColumn("cell", coalesce("src", "dst", "fragment"))
            .drop("fragment")
        )

    routes = None
    for level, legs, settled_routes in reversed(level_results):
        routes = (
            settled_routes if routes is None else settled_routes.unionByName(routes)
        )
        if overlay.traced and level is not overlay.levels[0]:
            routes = _unpack_shortcuts(routes, level.arcs, legs)
    return (
        routes.withColumnRenamed("via", "path")
        if overlay.traced
        else routes.drop("via")
    )


def find_distances(
    overlay: Overlay, seeds: DataFrame, limit: float = math.inf, reverse: bool = False
) -> DataFrame:
    """For each `search`, return the minimum `cost`, `tie` to every `node_id` reachable within `limit`.

    Each search is multi-source; its seeds have a `node_id`, `quad`, `cost` and `tie`. Labels propagate up the
    levels through boundary nodes, then down into every cell. With `reverse`, arcs are traversed backward.
    """

    def propagate(
        level: OverlayLevel, labels: DataFrame, n_labels: int, gates_only: bool = False
    ) -> DataFrame:
        if overlay.needs_joins(level):
            arcs = level.arcs.select("src", "dst", "cost", "tie")
            arcs = arcs.toDF("dst", "src", "cost", "tie") if reverse else arcs
            return frontier_search(
                arcs,
                labels,
                lambda candidates, _: candidates.filter(col("cost") <= limit),
            )
        func = partial(
            spread_labels, limit=limit, reverse=reverse, gates_only=gates_only
        )
        return overlay.per_cell(
            level, labels, n_labels, xxhash64("search"), func, LABEL_SCHEMA
        )

    weights = (col(name).cast("double") for name in ("cost", "tie"))
    upward_labels = stage(
        seeds.select(
            col("search").cast("long"), "node_id", *weights, col("quad").alias("cell")
        )
    )
    level_inputs = []
    for level in overlay.levels:
        level_labels = assign_cells(
            upward_labels.rows, level.plan, "cell", col("node_id")
        )
        level_inputs.append((level, level_labels, upward_labels.count))
        if level.gates is not None:
            boundary_labels = propagate(
                level, level_labels, upward_labels.count, gates_only=True
            )
            upward_labels = stage(boundary_labels.withColumn("cell", col("node_id")))

    labels = propagate(*level_inputs.pop())
    for level, level_labels, n_level_labels in reversed(level_inputs):
        parent_labels = stage(labels)
        boundary_labels = parent_labels.rows.join(
            level.gates.select("node_id", "cell"), "node_id"
        )
        labels = propagate(
            level,
            level_labels.unionByName(boundary_labels),
            n_level_labels + parent_labels.count,
        )
    return labels
