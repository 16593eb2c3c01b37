"""Merge vertices into groups by iterative local contraction.

Links have `src`, `dst` and the quad key of each. They are range-partitioned by location, so partitions are
balanced regardless of skew. Each task merges the vertices connected by its own links. A vertex that appears in
several partitions links their groups, and those few links are the input to the next pass. A group's id is that
of its member with the smallest hash, which shrinks any graph by a constant fraction per pass even without spatial
locality (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    sort_array,
    struct,
    xxhash64,
)

from tallyway.graph.local_groups import linked_groups
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import find_hot_keys, salted_join

LINKS_PER_TASK = 500_000
LINK_COLUMNS = ["src", "dst", "src_quad", "dst_quad"]

GroupingFunction = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def _group_partition(
    batches: Iterator[pa.RecordBatch], grouping: GroupingFunction
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches)

    def concat_endpoints(suffix: str) -> np.ndarray:
        return np.append(
            links[f"src{suffix}"].to_numpy(), links[f"dst{suffix}"].to_numpy()
        )

    ids, first_index, endpoints = np.unique(
        concat_endpoints(""), return_index=True, return_inverse=True
    )
    group = grouping(*endpoints.reshape(2, -1), len(ids))
    hash_order = np.lexsort((concat_endpoints("_hash")[first_index], group))
    leader = hash_order[np.searchsorted(group[hash_order], group)]
    quads = concat_endpoints("_quad")[first_index]
    columns = {
        "node_id": ids,
        "visitor": first_index >= len(links),
        "group": ids[leader],
        "group_quad": quads[leader],
    }
    yield pa.record_batch(columns)


def group_within_partitions(links: DataFrame, grouping: GroupingFunction) -> DataFrame:
    """Return `node_id`, `group` and `group_quad` per partition. `visitor` flags vertices seen there only as `dst`."""
    hashed = links.select(
        *LINK_COLUMNS, *(xxhash64(end).alias(f"{end}_hash") for end in ("src", "dst"))
    )
    schema = "node_id long, visitor boolean, group long, group_quad long"
    return hashed.mapInArrow(partial(_group_partition, grouping=grouping), schema)


def singleton_groups(vertices: DataFrame) -> DataFrame:
    """Assign each vertex to its own group."""
    return vertices.select(
        "node_id", col("node_id").alias("group"), col("quad").alias("group_quad")
    )


def apply_merges(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Reassign members to the merged group when their current group appears as a `node_id` in `merges`."""
    group_mapping = merges.select("node_id", "group", "group_quad").toDF(
        "group", "new_group", "new_quad"
    )
    return members.join(group_mapping, "group", "left").select(
        "node_id",
        coalesce("new_group", "group").alias("group"),
        coalesce("new_quad", "group_quad").alias("group_quad"),
    )


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions, deduplicated."""
    reversed_cols = ["dst", "src", "dst_quad", "src_quad"]
    reversed_link = struct(
        *(col(old).alias(new) for old, new in zip(reversed_cols, LINK_COLUMNS))
    )
    return links.select(inline(array(struct(*LINK_COLUMNS), reversed_link))).distinct()


def merge_groups(
    vertices: DataFrame,
    links: DataFrame,
    grouping: GroupingFunction = linked_groups,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Return `node_id`, `group` and `group_quad` for every vertex, combining the merges `grouping` makes in all tasks.

    With the default grouping, the groups are exactly the connected components.
    """
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    links, n_links, passes = links.select(LINK_COLUMNS), links.count(), []
    while n_links:
        full_tasks = n_links / links_per_task
        n_partitions = max(
            math.ceil(full_tasks), min(parallelism, math.floor(16 * full_tasks))
        )
        local_groups = group_within_partitions(
            links.repartitionByRange(n_partitions, "src_quad", "src", "dst"), grouping
        )
        # A vertex has at most one entry per partition. Entries from partitions where it is a `src` sort first.
        entries = sort_array(collect_set(struct("visitor", "group", "group_quad")))
        staged = stage(
            local_groups.groupBy("node_id")
            .agg(entries.alias("entries"))
            .select("node_id", "entries", inline(F.slice("entries", 1, 1)))
            .withColumn(
                "entries",
                F.filter("entries", lambda entry: entry.group != col("group")),
            ),
            n_links=F.sum(array_size("entries")),
        )
        passes.append(staged.rows)
        overlaps = staged.rows.withColumn("other", explode("entries"))
        links = symmetrize_links(
            overlaps.select(
                "group", "other.group", "group_quad", "other.group_quad"
            ).toDF(*LINK_COLUMNS)
        )
        n_links = staged.metrics["n_links"]
        grouping = linked_groups
    merged, *earlier_passes = reversed([singleton_groups(vertices), *passes])
    for members in earlier_passes:
        merged = apply_merges(members, merged)
    return merged


def contract_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Replace link endpoints with their groups and drop the resulting self-loops. Other columns are preserved."""
    columns = links.columns
    for end in ("src", "dst"):
        groups = members.select("node_id", "group", "group_quad").toDF(
            "_member", end, f"{end}_quad"
        )
        links = (
            links.drop(f"{end}_quad")
            .withColumnRenamed(end, "_member")
            .join(groups, "_member")
            .select(columns)
        )
    return links.filter("src != dst")


def get_link_endpoints(links: DataFrame) -> DataFrame:
    """Return the distinct `node_id` and `quad` of all link endpoints."""
    endpoints = (
        struct(col(end).alias("node_id"), col(f"{end}_quad").alias("quad"))
        for end in ("src", "dst")
    )
    return links.select(inline(array(*endpoints))).distinct()


def compute_group_sizes(members: DataFrame) -> DataFrame:
    """Return each `group` with its minimum vertex id as `component` and its size as `n_vertices`."""
    sizes = members.groupBy("group").agg(
        F.min("node_id").alias("component"), count("*").alias("n_vertices")
    )
    return materialize(sizes)


def with_group_columns(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Join a table like the `compute_group_sizes` output to the members, salted because one group usually dominates."""
    return salted_join(
        members.select("node_id", "group"),
        sizes,
        "group",
        find_hot_keys(sizes, "group", "n_vertices"),
    )
