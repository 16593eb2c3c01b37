"""Multilevel graph partitioning into nested cells of bounded size.

The lowest-level cells are geographic boxes. Each higher-level cell is a group of *fragments* (connected parts
of boxes, or whole cells of the level below) that have many arcs between them. This reunites a town split by
a box boundary and places a vertex with wrong coordinates in the same cell as its neighbours.

A *plan* maps each `unit` (a quad key on the lowest level, a vertex on higher levels) to its `cell`. Nearby
cells have nearby ids.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyway.plans.ranking import get_top_k_per_group
from tallyway.plans.skew import prepare_for_skew_join

# Limits the neighbours considered per fragment when choosing cells. No arcs are dropped from the graph.
MAX_MERGE_CANDIDATES = 32
VERTICES_PER_MERGE_TASK = 500_000


def plan_boxes(vertices: DataFrame, max_vertices: int) -> DataFrame:
    """Map each `quad` to its largest enclosing box with at most `max_vertices`, so denser areas get smaller boxes.

    A quad that exceeds the limit on its own is hash-partitioned by vertex id into several `parts`.
    """
    vertex_count = col("load")
    ancestors = (
        vertices.groupBy(col("quad").alias("unit"))
        .agg(F.count("*").alias("load"))
        .withColumn("up", explode(sequence(lit(0), length(F.bin("unit")) - 1)))
        .withColumn("box", expr("shiftright(unit, up)"))
    )
    box_sizes = ancestors.groupBy(col("box").alias("full_box")).agg(
        F.sum(vertex_count).alias("total")
    )
    oversized_boxes = prepare_for_skew_join(
        box_sizes.filter(col("total") > max_vertices).select("full_box")
    )
    return (
        ancestors.join(
            oversized_boxes,
            (col("box") == col("full_box")) & (col("up") > 0),
            "left_anti",
        )
        .groupBy("unit", ceil(vertex_count / max_vertices).alias("parts"))
        .agg(expr("shiftleft(min(box), max(up) + 30)").alias("cell"))
    )


def _merge_greedily(
    batches: Iterator[pa.RecordBatch], max_vertices: int, max_arcs: int
) -> Iterator[pa.RecordBatch]:
    """Merge the best-connected small groups first (Delling et al., "Graph Partitioning with Natural Cuts")."""
    fragments = [row for batch in batches for row in batch.to_pylist()]
    members = {row["fragment"]: [row] for row in fragments}
    sizes = {row["fragment"]: row["load"] for row in fragments}
    internal_arcs = {row["fragment"]: row["n_arcs"] for row in fragments}
    cut_arcs = defaultdict(Counter)
    for row in fragments:
        for link in row["links"]:
            if link["partner"] in members:
                cut_arcs[row["fragment"]][link["partner"]] = cut_arcs[link["partner"]][
                    row["fragment"]
                ] = link["count"]

    def make_heap_entry(a: int, b: int) -> tuple:
        return -cut_arcs[a][b] * (sizes[a] ** -0.5 + sizes[b] ** -0.5), a, b

    heap = sorted(make_heap_entry(a, b) for a in cut_arcs for b in cut_arcs[a] if a < b)
    while heap:
        queued_score, a, b = heapq.heappop(heap)
        if a not in members or b not in members or sizes[a] + sizes[b] > max_vertices:
            continue
        if (
            merged_arcs := internal_arcs[a] + internal_arcs[b] + cut_arcs[a][b]
        ) > max_arcs:
            continue
        # Priorities drop as groups grow. Requeueing on every small change would be quadratic around a hub.
        if make_heap_entry(a, b)[0] > 0.8 * queued_score:
            heapq.heappush(heap, make_heap_entry(a, b))
            continue
        small, large = sorted((a, b), key=sizes.get)
        members[large] += members.pop(small)
        sizes[large], internal_arcs[large] = sizes[large] + sizes[small], merged_arcs
        for neighbour, count in cut_arcs.pop(small).items():
            if neighbour in members and neighbour != large:
                cut_arcs[large][neighbour] = cut_arcs[neighbour][large] = (
                    cut_arcs[large][neighbour] + count
                )
                heapq.heappush(heap, make_heap_entry(large, neighbour))

    cells = [
        {"fragment": row["fragment"], "cell": group[0]["number"]}
        for group in members.values()
        for row in group
    ]
    yield pa.RecordBatch.from_pylist(
        cells, pa.schema({"fragment": pa.int64(), "cell": pa.int64()})
    )


def plan_merges(
    vertices: DataFrame,
    n_vertices: int,
    between_cells: DataFrame,
    max_arcs: int,
    max_vertices: int,
) -> DataFrame:
    """Map each vertex to a cell formed by merging whole fragments, subject to `max_vertices` and `max_arcs`.

    `vertices` has `node_id`, `n_arcs` (the number of incoming shortcuts), `fragment` and the previous `cell`.
    Fragments are range-partitioned by the previous cell of their largest neighbour, or by their own if they are larger.
    """
    fragment_window = Window.partitionBy("fragment")
    totals = {
        "load": F.count("*").over(fragment_window),
        "n_arcs": F.sum("n_arcs").over(fragment_window),
    }
    fragment_stats = vertices.withColumns(totals).select(
        "node_id", struct("load", "cell", "fragment", "n_arcs")
    )
    for endpoint in ("src", "dst"):
        between_cells = between_cells.join(
            fragment_stats.toDF(endpoint, f"{endpoint}_side"), endpoint
        )
    sides = expr(
        "array(struct(src_side as own, dst_side as other), struct(dst_side as own, src_side as other))"
    )
    links = between_cells.select(inline(sides)).groupBy("own", "other").count()
    fragment_cells = (
        get_top_k_per_group(
            links, ["own"], [desc("count"), desc("other")], MAX_MERGE_CANDIDATES
        )
        .groupBy("own.fragment", "own.load", "own.n_arcs")
        .agg(
            F.max(greatest("own", "other")).cell.alias("area"),
            sort_array(
                collect_list(struct(col("other.fragment").alias("partner"), "count"))
            ).alias("links"),
        )
        .repartitionByRange(
            math.ceil(n_vertices / VERTICES_PER_MERGE_TASK), "area", "fragment"
        )
        .sortWithinPartitions("area", "fragment")
        .withColumn("number", monotonically_increasing_id())
        .mapInArrow(
            partial(_merge_greedily, max_vertices=max_vertices, max_arcs=max_arcs),
            "fragment long, cell long",
        )
    )
    units = vertices.select(
        col("node_id").alias("unit"), "fragment", lit(1).alias("parts")
    )
    return units.join(fragment_cells, "fragment").drop("fragment")


def assign_cells(
    df: DataFrame, plan: DataFrame | None, unit_col: str, vertex_id: Column
) -> DataFrame:
    """Replace the unit in `unit_col` with its cell id. If `plan` is None, assign every row to cell 0."""
    if plan is None:
        return df.withColumn(unit_col, lit(0).cast("long"))
    return (
        df.join(
            plan.select("unit", "cell", "parts").toDF(unit_col, "first_part", "parts"),
            unit_col,
        )
        .withColumn(
            unit_col, col("first_part") + pmod(xxhash64(vertex_id), col("parts"))
        )
        .select(df.columns)
    )
