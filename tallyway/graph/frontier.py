"""Join-based frontier search: one shuffle per hop, but no limit on the graph's size or shape.

This is the fallback for graphs that cannot be partitioned into cells with few arcs between them.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallyway.plans.scratch import Staged, materialize, stage
from tallyway.plans.skew import prepare_for_skew_join

TRAIL_TYPE = "array<struct<first_hop: long, turns: binary, dst: long>>"
MAX_LABELS = 500_000_000


def frontier_search(
    arcs: DataFrame,
    seeds: DataFrame,
    prune: Callable[[DataFrame, DataFrame], DataFrame],
    arc_filter: Column | str = "true",
) -> DataFrame:
    """Compute the minimum (`cost`, `tie`) per `search` and reached `node_id` using synchronous Bellman-Ford.

    If the seeds have a `trail` column, each traversed arc is appended to it and the smallest trail breaks ties.
    `prune(candidates, labels)` returns the candidate labels that are still worth expanding. `arc_filter` is a
    predicate on a label joined to an outgoing arc that determines whether the arc may be traversed.
    """
    key_cols = ["search", "node_id"]
    label_updates = {
        "cost": col("cost") + col("arc_cost"),
        "tie": col("tie") + col("arc_tie"),
    }
    if "trail" in seeds.columns:
        label_updates["trail"] = array_append(
            "trail", struct("first_hop", "turns", "dst")
        )
    out_arcs = arcs.withColumnsRenamed(
        {"src": "node_id", "cost": "arc_cost", "tie": "arc_tie"}
    )

    def stage_best_labels(labels: DataFrame) -> Staged:
        best = labels.groupBy(*key_cols).agg(
            F.min(struct(*label_updates, "fresh")).alias("best")
        )
        return stage(best.select(*key_cols, "best.*"), fresh=count_if("fresh"))

    state = stage_best_labels(seeds.withColumn("fresh", lit(True)))
    while state.metrics["fresh"]:
        candidates = (
            state.rows.filter("fresh")
            .join(out_arcs, "node_id")
            .filter(arc_filter)
            .withColumns({**label_updates, "node_id": col("dst")})
            .select(state.rows.columns)
        )
        candidates = prune(candidates, state.rows).select(state.rows.columns)
        previous = state
        state = stage_best_labels(
            state.rows.withColumn("fresh", lit(False)).union(candidates)
        )
        previous.discard()
    return state.rows.drop("fresh")


def find_frontier_routes(
    arcs: DataFrame, n_arcs: int, requests: DataFrame, legs: DataFrame
) -> DataFrame:
    """Find the best route from each request's `origin` legs to its `target` legs, with one search per origin.

    Origins are processed in batches sized to produce at most about `MAX_LABELS` labels each.
    """
    pairs = stage(
        requests.select("origin", "target").distinct(),
        origins=approx_count_distinct("origin"),
    )
    n_batches = max(
        1,
        min(
            pairs.metrics["origins"],
            math.ceil(pairs.metrics["origins"] * n_arcs / MAX_LABELS),
        ),
    )
    batch_id = pmod(xxhash64("origin"), lit(n_batches))
    routes = (
        materialize(_route_batch(arcs, pairs.rows.filter(batch_id == i), legs))
        for i in range(n_batches)
    )
    return reduce(DataFrame.union, routes)


def _route_batch(arcs: DataFrame, pairs: DataFrame, legs: DataFrame) -> DataFrame:
    step = struct("first_hop", "turns", "dst")
    search = col("origin").alias("search")
    origin_legs = legs.filter(isnull("src")).join(pairs, "origin", "left_semi")
    origin_legs = origin_legs.withColumn("trail", array(step).cast(TRAIL_TYPE))
    seeds = origin_legs.filter(isnotnull("dst")).select(
        search, col("dst").alias("node_id"), "cost", "tie", "trail"
    )
    direct_routes = origin_legs.filter(isnull("dst")).select(
        search, "target", "cost", "tie", "trail"
    )
    target_legs = (
        legs.filter(isnotnull("src")).drop("origin").dropDuplicates(["target", "src"])
    )
    inbound_legs = target_legs.join(pairs, "target").select(
        search,
        col("src").alias("node_id"),
        "target",
        struct("cost", "tie", step.alias("step")).alias("leg"),
    )

    def extend_to_targets(labels: DataFrame, how: str) -> DataFrame:
        return inbound_legs.join(labels, ["search", "node_id"], how).select(
            "search",
            "target",
            coalesce(col("cost") + col("leg.cost"), lit(float("inf"))).alias("cost"),
            (col("tie") + col("leg.tie")).alias("tie"),
            array_append("trail", col("leg.step")).alias("trail"),
        )

    def prune_by_max_target_cost(candidates: DataFrame, labels: DataFrame) -> DataFrame:
        target_costs = (
            extend_to_targets(labels, "left")
            .union(direct_routes)
            .groupBy("search", "target")
            .agg(F.min("cost").alias("cost"))
        )
        bounds = target_costs.groupBy("search").agg(F.max("cost").alias("bound"))
        return candidates.join(prepare_for_skew_join(bounds), "search").filter(
            col("cost") <= col("bound")
        )

    return (
        extend_to_targets(
            frontier_search(arcs, seeds, prune_by_max_target_cost), "inner"
        )
        .union(direct_routes)
        .groupBy(col("search").alias("origin"), "target")
        .agg(F.min(struct("cost", "tie", "trail")).alias("best"))
        .select(
            "origin",
            "target",
            "best.cost",
            "best.tie",
            array_compact("best.trail.dst").alias("via"),
        )
    )
