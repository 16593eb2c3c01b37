"""Bridge detection: find the undirected edges that are not part of any cycle.

Cycles within a partition are contracted first. Dead ends within a partition, which account for most bridges in
a road network, are then pruned. If the remaining graph fits in one task, it is solved there.
Otherwise each edge outside a spanning forest XORs the same random label into both of its endpoints, and a tree
edge is a bridge if the labels in its subtree XOR to zero (Pritchard and Thurimella, "Fast Computation of Small Cuts
via Cycle Space Sampling", 2011). With 64-bit labels, the false positive probability is 2**-64 per edge.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyway.graph.groups import (
    LINK_COLUMNS,
    LINKS_PER_TASK,
    symmetrize_links,
    contract_links,
    merge_groups,
)
from tallyway.graph.local_groups import bridgeless_groups, linked_groups
from tallyway.graph.overlay import Overlay
from tallyway.graph.searches import find_distances
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import broadcast_if_small, prepare_for_skew_join

_NAMED_LINK = [*LINK_COLUMNS, "node_a", "node_b"]


def _find_bridges_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches)
    ids, endpoints = np.unique(
        [links["src"].to_numpy(), links["dst"].to_numpy()], return_inverse=True
    )
    weights = np.empty(len(ids), np.int64)
    weights[endpoints] = [
        links["src_weight"].to_numpy(),
        links["dst_weight"].to_numpy(),
    ]
    group, component = (
        group_fn(*endpoints, len(ids))
        for group_fn in (bridgeless_groups, linked_groups)
    )

    child, parent = np.sort(group[endpoints], axis=0)
    bridges = np.flatnonzero(child != parent)
    subtree_weight = np.bincount(group, weights)
    for bridge in bridges[np.argsort(child[bridges])]:
        subtree_weight[parent[bridge]] += subtree_weight[child[bridge]]
    component_weight = np.bincount(component, weights)[component[endpoints[0]]]
    cut_off = pa.array(
        np.minimum(
            subtree_weight[child], component_weight - subtree_weight[child]
        ).astype(np.int64)
    )
    yield from links.select(["node_a", "node_b"]).append_column(
        "cut_off", cut_off
    ).take(bridges).to_batches()


def _prune_leaves_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Iteratively prune leaf vertices whose edges are all in this partition.

    For each pruned edge, `below` is the weight of its subtree, `root` is the vertex where its pruned tree attaches
    to the remaining graph, and `is_top` is true if the edge is incident to that root.
    """
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches)
    ids, endpoints = np.unique(
        [links["src"].to_numpy(), links["dst"].to_numpy()], return_inverse=True
    )
    weight, degree, link_index_sum = np.zeros((3, len(ids)), np.int64)
    for name, values in (("weight", weight), ("degree", degree)):
        values[endpoints] = [
            links[f"src_{name}"].to_numpy(),
            links[f"dst_{name}"].to_numpy(),
        ]
    np.add.at(link_index_sum, endpoints.ravel(), np.tile(np.arange(len(links)), 2))
    is_local = np.bincount(endpoints.ravel()) == degree
    root = np.arange(len(ids))
    subtree_weight = np.zeros(len(links), np.int64)
    parents = np.arange(len(ids))
    while len(leaves := np.unique(parents[is_local[parents] & (degree[parents] == 1)])):
        parents = endpoints[:, link_index_sum[leaves]].sum(axis=0) - leaves
        # If both endpoints of an edge are leaves, prune only one of them.
        can_prune = ~is_local[parents] | (degree[parents] > 1) | (parents < leaves)
        leaves = leaves[can_prune]
        parents = parents[can_prune]
        subtree_weight[link_index_sum[leaves]], root[leaves], degree[leaves] = (
            weight[leaves],
            parents,
            0,
        )
        for values, delta in (
            (weight, weight[leaves]),
            (degree, -1),
            (link_index_sum, -link_index_sum[leaves]),
        ):
            np.add.at(values, parents, delta)
    while (root != root[root]).any():
        root = root[root]
    new_columns = {
        "below": subtree_weight,
        "root": ids[root[endpoints[0]]],
        "is_top": (root[endpoints] == endpoints).any(axis=0),
    }
    yield from pa.table(
        {**{name: links[name] for name in _NAMED_LINK}, **new_columns}
    ).to_batches()


def _aggregate_subtrees(forest: DataFrame) -> DataFrame:
    """Compute the sum of `weight` and the XOR of `mark` over each `node_id`'s subtree, using pointer doubling."""
    state = stage(
        forest.withColumnRenamed("parent", "ancestor"), open=count("ancestor")
    )
    while state.metrics["open"]:
        nodes = state.rows
        next_ancestors = nodes.select(
            col("node_id").alias("ancestor"), col("ancestor").alias("further")
        )
        active_nodes = nodes.filter(isnotnull("ancestor"))
        merged = (
            nodes.select("node_id", "weight", "mark")
            .union(active_nodes.select("ancestor", "weight", "mark"))
            .unionByName(
                active_nodes.join(next_ancestors, "ancestor").select(
                    "node_id", "further"
                ),
                allowMissingColumns=True,
            )
            .groupBy("node_id")
            .agg(
                F.max("further").alias("ancestor"),
                F.sum("weight").alias("weight"),
                bit_xor("mark").alias("mark"),
            )
        )
        previous = state
        state = stage(merged, open=count("ancestor"))
        previous.discard()
    return state.rows.drop("ancestor")


def _spanning_forest(
    groups: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    """Build a BFS spanning forest: each non-root `node_id` with its `parent` and the edge that connects them."""
    unit_cost_arcs = symmetrize_links(links).withColumns(
        {"cost": lit(1), "tie": lit(0)}
    )
    seeds = roots.withColumns(dict.fromkeys(["search", "cost", "tie"], lit(0)))
    depths = materialize(
        find_distances(
            Overlay.build(groups, unit_cost_arcs, traced=False), seeds
        ).select("node_id", "cost")
    )
    for endpoint in ("src", "dst"):
        links = links.join(depths.toDF(endpoint, f"{endpoint}_depth"), endpoint)
    child = expr("if(src_depth < dst_depth, dst, src)")
    parent = expr("if(src_depth < dst_depth, src, dst)")
    return (
        links.filter("src_depth != dst_depth")
        .groupBy(child.alias("node_id"))
        .agg(F.min(struct("node_a", "node_b", parent.alias("parent"))).alias("link"))
        .select("node_id", "link.*")
    )


def _find_bridges_by_xor_labels(
    groups: DataFrame, links: DataFrame, components: DataFrame
) -> DataFrame:
    roots = components.filter("node_id = group").select(
        "node_id", col("group_quad").alias("quad")
    )
    tree_links = materialize(_spanning_forest(groups, links, roots))
    xor_labels = (
        links.join(tree_links, ["node_a", "node_b"], "left_anti")
        .select(
            explode(array("src", "dst")).alias("node_id"),
            xxhash64("node_a", "node_b").alias("mark"),
        )
        .groupBy("node_id")
        .agg(bit_xor("mark").alias("mark"))
    )
    forest = (
        groups.join(tree_links, "node_id", "left")
        .join(xor_labels, "node_id", "left")
        .fillna(0, ["mark"])
    )
    subtrees = _aggregate_subtrees(forest.select("node_id", "parent", "weight", "mark"))
    component_sizes = (
        subtrees.join(roots, "node_id", "left_semi")
        .select("node_id", "weight")
        .toDF("group", "whole")
    )
    return (
        tree_links.join(subtrees.filter("mark = 0"), "node_id")
        .join(components, "node_id")
        .join(materialize(component_sizes), "group")
        .select(
            "node_a",
            "node_b",
            least("weight", col("whole") - col("weight")).alias("cut_off"),
        )
    )


def _join_endpoint_groups(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Join `groups` to both endpoints of each edge, prefixing the columns after `node_id` with `src_` or `dst_`."""
    for endpoint in ("src", "dst"):
        links = links.join(
            prepare_for_skew_join(
                groups.toDF(
                    endpoint, *(f"{endpoint}_{name}" for name in groups.columns[1:])
                )
            ),
            endpoint,
        )
    return links


def _prune_leaves(groups: DataFrame, links: DataFrame, tasks: int) -> DataFrame:
    """Range-partition the edges by `place` and apply `_prune_leaves_in_partition` to each partition."""
    degrees = (
        links.select(explode(array("src", "dst")).alias("node_id"))
        .groupBy("node_id")
        .count()
    )
    node_stats = groups.join(degrees, "node_id").select(
        "node_id", "weight", col("count").alias("degree")
    )
    partitioned = materialize(
        _join_endpoint_groups(links, node_stats)
    ).repartitionByRange(tasks, "place", "node_a", "node_b")
    long_fields = (f"{name} long" for name in [*_NAMED_LINK, "below", "root"])
    return partitioned.mapInArrow(
        _prune_leaves_in_partition, ", ".join([*long_fields, "is_top boolean"])
    )


def find_bridges(
    vertices: DataFrame, links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the bridges among distinct undirected edges, with `cut_off`, the vertex count of the smaller side."""
    membership = materialize(
        merge_groups(vertices, links, bridgeless_groups, links_per_task)
    )
    keyed_links = links.withColumns(
        {"node_a": col("src"), "node_b": col("dst"), "place": col("src_quad")}
    )
    contracted = stage(contract_links(keyed_links, membership))
    groups = materialize(
        membership.groupBy("group", "group_quad")
        .count()
        .toDF("node_id", "quad", "weight")
    )
    num_partitions = max(1, math.ceil(2 * contracted.count / links_per_task))
    prune_result = stage(
        _prune_leaves(groups, contracted.rows, num_partitions),
        left=count_if(col("below") == 0),
    )
    pruned_links = prune_result.rows.filter("below > 0")
    core_links = prune_result.rows.filter("below = 0").select(_NAMED_LINK)

    subtree_weights = pruned_links.filter("is_top").select(
        col("root").alias("node_id"), "below"
    )
    added_weights = (
        subtree_weights.union(core_links.select(explode(array("src", "dst")), lit(0)))
        .groupBy("node_id")
        .sum("below")
    )
    total_weight = (col("weight") + col("sum(below)")).alias("weight")
    core_nodes = stage(
        groups.join(added_weights, "node_id").select("node_id", "quad", total_weight)
    )
    components = materialize(
        merge_groups(core_nodes.rows, core_links, links_per_task=links_per_task)
    )
    if prune_result.metrics["left"] > links_per_task:
        core_bridges = _find_bridges_by_xor_labels(
            core_nodes.rows, core_links, components
        )
    else:
        weighted_links = _join_endpoint_groups(
            core_links, core_nodes.rows.drop("quad")
        ).repartition(1)
        core_bridges = weighted_links.mapInArrow(
            _find_bridges_in_partition, "node_a long, node_b long, cut_off long"
        )

    component_sizes = (
        components.join(core_nodes.rows, "node_id")
        .groupBy("group")
        .agg(F.sum("weight").alias("whole"))
    )
    sizes_by_root = materialize(
        components.join(prepare_for_skew_join(component_sizes), "group").selectExpr(
            "node_id AS root", "whole"
        )
    )
    cut_off = least("below", col("whole") - col("below"))
    pruned_bridges = pruned_links.join(
        broadcast_if_small(sizes_by_root, core_nodes.count), "root"
    ).select("node_a", "node_b", cut_off)
    return core_bridges.union(pruned_bridges)
