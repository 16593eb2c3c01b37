"""Centrality and reachability measures for road graph vertices."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
)

from tallyway.graph.cells import assign_cells, plan_boxes
from tallyway.graph.margins import compute_halo_rings
from tallyway.graph.walks import compute_random_walk_scores
from tallyway.operators.roads.network import RoadGraph, join_endpoints
from tallyway.operators.routing.router import Router
from tallyway.plans.ranking import add_running_totals
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import (
    broadcast_if_small,
    get_shuffle_partitions,
    repartition_across_cores,
    compute_partition_count,
)
from tallyway.session import session_settings

STEPS_PER_CHECKPOINT = 7
STEPS_PER_TASK = 100_000
VERTICES_PER_BLOCK = 200_000
MIN_BOX_VERTICES = 2048
MAX_BOX_VERTICES = 32_768
MAX_MARGIN_DEPTH = 6
MAX_MARGIN_SHARE = 0.3

# Avoids a shuffle when joining on (box, vertex) if both sides are co-partitioned by box only.
_JOIN_WITHIN_BOXES = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def page_rank(
    graph: RoadGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each vertex's PageRank `score`, respecting one-way restrictions.

    The walk teleports to a random vertex with probability `1 - damping`, and always from a dangling vertex. Nearby
    vertices share a block, so each iteration shuffles little more than one value per vertex.
    """
    n_vertices = graph.vertices.count()
    n_blocks = compute_partition_count(
        graph.edges.sparkSession, n_vertices, VERTICES_PER_BLOCK
    )
    box_plan = stage(
        plan_boxes(graph.vertices, max(MIN_BOX_VERTICES, n_vertices // (8 * n_blocks)))
    )
    boxes = broadcast_if_small(box_plan.rows, box_plan.count)

    def assign_blocks(df: DataFrame, block_col: str, vertex_col: str) -> DataFrame:
        with_boxes = assign_cells(df, boxes, block_col, col(vertex_col))
        return with_boxes.withColumn(
            block_col, pmod(xxhash64(block_col), lit(n_blocks))
        )

    vertices = assign_blocks(
        graph.vertices.selectExpr("node_id", "quad AS block"), "block", "node_id"
    )
    edges = graph.edges.selectExpr(
        "src", "dst", "src_quad AS src_block", "dst_quad AS dst_block"
    )
    for endpoint in ("src", "dst"):
        edges = assign_blocks(edges, f"{endpoint}_block", endpoint)
    return compute_random_walk_scores(
        vertices, edges, n_vertices, n_blocks, iterations, damping
    )


def _merged(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(hll_union_agg("sketch").alias("sketch"))


def partition_edges_by_box(graph: RoadGraph, box_vertices: int) -> DataFrame:
    """Return the edges plus a self-loop per vertex, with the geographic `src_box` and `dst_box` of their endpoints."""
    boxes = materialize(plan_boxes(graph.vertices, box_vertices))
    self_loops = graph.vertices.select("node_id", "node_id", "quad", "quad")
    edges = graph.edges.selectExpr(
        "src", "dst", "src_quad AS src_box", "dst_quad AS dst_box"
    ).union(self_loops)
    for endpoint in ("src", "dst"):
        edges = assign_cells(edges, boxes, f"{endpoint}_box", col(endpoint))
    return materialize(edges)


def _repartition_by_box(df: DataFrame, box_col: str, tasks: int | None) -> DataFrame:
    return (
        df.repartition(tasks, box_col)
        if tasks
        else repartition_across_cores(df, box_col)
    )


def sketches_to_send(
    sketches: DataFrame, steps: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Build each box's messages to its in-neighbours: one merged `sketch` per `node_id`, with that vertex's `box`."""
    edge_sketches = sketches.toDF("dst_box", "dst", "sketch").join(
        _repartition_by_box(steps, "dst_box", tasks), ["dst_box", "dst"]
    )
    return (
        _merged(edge_sketches, "dst_box", "src_box", "src")
        .drop("dst_box")
        .toDF("box", "node_id", "sketch")
    )


def estimate_reach_counts(
    graph: RoadGraph,
    hops: int = 20,
    sketch_bits: int = 10,
    box_vertices: int | None = None,
) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex within `hops` edges, including itself.

    Every vertex repeatedly merges the HyperLogLog sketches of its out-neighbours (Boldi, Rosa and Vigna,
    "HyperANF", 2011). The cost per edge is constant regardless of neighbourhood size, and the standard
    error is about `1.04 / 2 ** (sketch_bits / 2)`.

    Sketches are partitioned into boxes of up to `box_vertices` nearby vertices, sized by default to give each core
    several boxes. Each box also holds a halo of the vertices a few hops beyond it, so it can run that many hops
    locally between shuffles. Halos are made shallower or omitted where high-degree vertices would make them large.
    """
    spark = graph.edges.sparkSession
    target_box_size = graph.vertices.count() // (
        2 * spark.sparkContext.defaultParallelism
    )
    owned_edges = partition_edges_by_box(
        graph,
        box_vertices or min(max(target_box_size, MIN_BOX_VERTICES), MAX_BOX_VERTICES),
    )
    n_edges = owned_edges.count()
    halo_rings = compute_halo_rings(
        owned_edges, min(hops, MAX_MARGIN_DEPTH), MAX_MARGIN_SHARE * n_edges
    )
    edges = owned_edges
    if halo_rings:
        edges = owned_edges.unionByName(
            materialize(
                reduce(DataFrame.union, halo_rings).join(
                    owned_edges.drop("src_box"), "src"
                )
            )
        )
    n_partitions = max(
        get_shuffle_partitions(spark),
        compute_partition_count(spark, n_edges, STEPS_PER_TASK),
    )
    local_edges = edges.selectExpr(
        "src_box AS box", "src AS node_id", "dst", "src_box = dst_box AS is_own"
    )
    local_edges = (
        local_edges.dropna().repartition(n_partitions, "box").hint("shuffle_hash")
    )

    vertices = local_edges.filter("node_id = dst")
    sketches = vertices.groupBy("box", "node_id").agg(
        hll_sketch_agg("node_id", sketch_bits).alias("sketch")
    )
    prev_checkpoint = None
    for hop in range(1, hops + 1):
        n_shuffles, hops_since_shuffle = divmod(hop, len(halo_rings) + 1)
        if hops_since_shuffle:
            sketches = _merged(
                sketches.toDF("box", "dst", "sketch").join(local_edges, ["box", "dst"]),
                "box",
                "node_id",
            )
            continue
        sketches = _merged(
            sketches_to_send(sketches, edges, n_partitions).repartition(
                n_partitions, "box"
            ),
            "box",
            "node_id",
        )
        if n_shuffles % STEPS_PER_CHECKPOINT == 0:
            with session_settings(spark, _JOIN_WITHIN_BOXES):
                checkpoint = stage(sketches)
            if prev_checkpoint:
                prev_checkpoint.discard()
            sketches = checkpoint.rows.repartition(n_partitions, "box")
            prev_checkpoint = checkpoint
    estimates = sketches.select(
        "box", "node_id", hll_sketch_estimate("sketch").alias("reach")
    )
    with session_settings(spark, _JOIN_WITHIN_BOXES):
        counts = stage(
            estimates.join(
                vertices.filter("is_own"), ["box", "node_id"], "left_semi"
            ).drop("box")
        )
    if prev_checkpoint:
        prev_checkpoint.discard()
    return counts.rows


def estimate_betweenness(
    graph: RoadGraph,
    max_error: float = 0.05,
    failure_prob: float = 0.001,
    seed: int = 0,
) -> DataFrame:
    """Estimate betweenness centrality: the `share` of ordered vertex pairs whose shortest path passes through each vertex.

    Pairs are sampled uniformly and routed exactly. The sample size follows from Hoeffding's inequality, so that
    all estimates are within `max_error` with probability at least `1 - failure_prob`.
    """
    indexed_vertices = stage(
        add_running_totals(
            graph.vertices.select("node_id"), [col("node_id")], number=lit(1)
        )
    )
    n = indexed_vertices.count
    if n < 3:
        return graph.vertices.select("node_id", lit(0.0).alias("share"))
    n_samples = math.ceil(math.log(2 * n / failure_prob) / (2 * max_error**2))
    src_idx = pmod(xxhash64("id", lit(seed), lit("src")), n)
    dst_idx = (src_idx + 1 + pmod(xxhash64("id", lit(seed), lit("dst")), n - 1)) % n
    samples = graph.edges.sparkSession.range(n_samples).select(
        (src_idx + 1).alias("src"), (dst_idx + 1).alias("dst")
    )
    id_lookup = indexed_vertices.rows.select("number", "node_id").toDF("node_id", "id")
    pairs = materialize(
        join_endpoints(samples, id_lookup).select("src_id", "dst_id").toDF("src", "dst")
    )
    betweenness = (
        Router.build(graph)
        .route(pairs)
        .select("src", "dst", explode("path").alias("node_id"))
        .filter("node_id != src and node_id != dst")
        .groupBy("node_id")
        .agg((count("*") / n_samples).alias("share"))
    )
    return (
        graph.vertices.select("node_id")
        .join(betweenness, "node_id", "left")
        .fillna(0.0, ["share"])
    )
