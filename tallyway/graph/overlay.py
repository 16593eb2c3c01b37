"""A multi-level overlay index that `searches` uses to answer shortest-path queries in a few shuffles.

The design follows Delling et al., "Customizable Route Planning" (2011).

- The graph is partitioned into *cells* of bounded size. A *boundary node* (`gates` in the code) is a vertex
  with an arc to or from another cell.
- A *shortcut* represents the shortest path between two boundary nodes within a cell.
- A cell with many boundary nodes also gets *hubs*: interior vertices on many such paths, which are treated as
  boundary nodes. Shortcuts end at hubs, so a continuous street grid needs far fewer than one per boundary pair.
- Boundary nodes, shortcuts and cross-cell arcs form the next *level*, which is partitioned again. Each
  level is much smaller than the one below, and the top level is a single cell.

Paths are ordered by `cost`, then `tie`, then their sequence of ids. An arc's `via` lists its interior vertices
on the level below. `first_hop` and `turns` (the rank of the arc taken at each step on that level) sort a
vertex's arcs in the same order as their full id sequences, without having to unpack them.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    rint,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyway.graph.cell_tasks import SHORTCUT_SCHEMA, find_shortcuts
from tallyway.graph.cells import assign_cells, plan_boxes, plan_merges
from tallyway.plans.pruning import build_pruning_filter
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import broadcast_if_small, compute_partition_count

# Weights are rounded to multiples of this. Sums up to 2**27 are then exact in any order, so equal-cost paths
# compare equal regardless of how the graph was partitioned.
WEIGHT_STEP = 2.0**-26

ARC = ["src", "dst", "cost", "tie", "first_hop", "turns"]
ARCS_PER_PARTITION = 100_000
WORK_ROWS_PER_PARTITION = 10_000
MAX_CELL_COPIES = 4


@dataclass(frozen=True)
class OverlayLimits:
    """Per-task size limits. They affect performance only, never results."""

    cell_vertices: int = (
        2048  # doubles after each partitioning that shrinks the graph only slightly
    )
    max_cell_vertices: int = 16_384
    max_cell_arcs: int = 400_000  # cells are not merged beyond this size
    top_vertices: int = 4096  # a level this small becomes a single cell
    max_top_arcs: int = (
        2_000_000  # a larger level that partitioning cannot shrink is searched with joins
    )
    max_gate_share: float = (
        0.7  # a partitioning with a higher fraction of boundary nodes is not worth a level
    )
    gates_per_task: int = 64  # applies only while cores would otherwise be idle
    searches_per_task: int = 2048
    max_unpruned_arcs: int = (
        20_000_000  # on a larger level, a small batch reads only the cells it needs
    )
    hub_gates: int = 128  # a cell with this many boundary nodes gets hubs

    @classmethod
    def for_reuse(cls, n_vertices: int) -> "OverlayLimits":
        """Return limits that build shortcuts even for a small graph, which pays off for a persisted index."""
        cell_vertices = min(cls.cell_vertices, max(16, n_vertices // 8))
        return cls(
            cell_vertices=cell_vertices,
            top_vertices=min(cls.top_vertices, n_vertices // 2),
        )


DEFAULT_LIMITS = OverlayLimits()


@dataclass(frozen=True)
class OverlayLevel:
    """The arcs of one level with their `src_cell` and `dst_cell`. The top level has no `plan` or `gates`."""

    arcs: DataFrame
    n_arcs: int
    n_cells: int = 1
    plan: DataFrame | None = None
    gates: DataFrame | None = None

    def cell_rows(self) -> DataFrame:
        """Return the task input for each cell: its intra-cell arcs and boundary nodes."""
        intra_arcs = self.arcs.where("src_cell = dst_cell").select(
            col("src_cell").alias("cell"), *ARC
        )
        if self.gates is None:
            return intra_arcs.withColumns(
                dict.fromkeys(["exit_cost", "entry_cost"], lit(None).cast("double"))
            )
        return intra_arcs.unionByName(
            self.gates.withColumnRenamed("node_id", "src"), allowMissingColumns=True
        )

    def slicing(
        self, load: DataFrame, slices_agg: Column
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that adds a `slices` column, computed per cell by applying `slices_agg` to `load`.

        The function drops the rows of cells that do not appear in `load`.
        """
        if self.plan is None:
            n_slices = lit(load.agg(slices_agg).first()[0]).cast("long")
            return lambda df: df.withColumn("slices", n_slices)
        slice_counts = broadcast_if_small(
            load.groupBy("cell").agg(slices_agg.alias("slices")), self.n_cells
        )
        return lambda df: df.join(slice_counts, "cell")


@dataclass(frozen=True)
class Overlay:
    """The levels of a weighted graph, lowest first. Only a `traced` overlay can reconstruct paths."""

    levels: list[OverlayLevel]
    traced: bool
    limits: OverlayLimits

    @classmethod
    def build(
        cls,
        vertices: DataFrame,
        edges: DataFrame,
        traced: bool = True,
        limits: OverlayLimits = DEFAULT_LIMITS,
    ) -> "Overlay":
        """Build the index from `node_id`, `quad` vertices and distinct `src`, `dst` edges with their quads.

        Each edge has a `cost` and a `tie`. Both must be non-negative, and at least one must be positive.
        """
        arcs = _build_base_arcs(edges)
        n_vertices = vertices.count()
        plan_cells = partial(plan_boxes, vertices)
        levels, cell_vertices = [], limits.cell_vertices
        while n_vertices > max(limits.top_vertices, cell_vertices):
            level, n_boundary = _build_level(arcs, plan_cells(cell_vertices))
            boundary_ratio = n_boundary / n_vertices
            if boundary_ratio < limits.max_gate_share:
                reduced = stage(
                    _compute_cell_shortcuts(level, traced, not levels, limits),
                    hubs=count_if("is_hub"),
                )
                if reduced.metrics["hubs"]:
                    level = _with_hubs(level, reduced.rows.where("is_hub"))
                arcs, plan_cells = _build_next_level_graph(
                    level, reduced.rows, n_boundary, limits.max_cell_arcs
                )
                levels, n_vertices = [*levels, level], n_boundary
            elif cell_vertices >= limits.max_cell_vertices:
                break
            if boundary_ratio > limits.max_gate_share / 3:
                cell_vertices = min(2 * cell_vertices, limits.max_cell_vertices)
        top_arcs = stage(_assign_arc_cells(arcs, None))
        return cls(
            [*levels, OverlayLevel(top_arcs.rows, top_arcs.count)], traced, limits
        )

    def needs_joins(self, level: OverlayLevel) -> bool:
        """Return whether `level` is a top level too large for a single task."""
        return level.plan is None and level.n_arcs > self.limits.max_top_arcs

    def per_cell(
        self,
        level: OverlayLevel,
        work: DataFrame,
        n_rows: int,
        search: Column,
        func: Callable,
        schema: str,
        shared: DataFrame | None = None,
    ) -> DataFrame:
        """Cogroup the level's rows with `work`, which has `n_rows` rows, by `cell` and apply `func` to each group.

        To handle skew, a hot cell is replicated into several slices and its work is split among them by the hash
        `search`. Rows of `shared` are added once to each slice that has work with the same `end`.
        """
        spark = work.sparkSession
        full_tasks = (
            approx_count_distinct(search, 0.1) + 1
        ) / self.limits.searches_per_task
        parallel_tasks = least(
            16 * full_tasks,
            lit(2 * spark.sparkContext.defaultParallelism / level.n_cells),
        )
        with_slices = level.slicing(work, ceil(greatest(full_tasks, parallel_tasks)))
        sliced_work = with_slices(work).withColumn("slice", pmod(search, col("slices")))
        if shared is not None:
            endpoint_slices = sliced_work.select(
                "end", "cell", "slice", "slices"
            ).distinct()
            sliced_work = sliced_work.unionByName(
                shared.join(endpoint_slices, "end")
            ).drop("end")

        if level.n_arcs > self.limits.max_unpruned_arcs:
            level = replace(
                level,
                arcs=level.arcs.where(
                    build_pruning_filter("src_cell", work.select("cell"))
                ),
            )
        arcs_read = level.n_arcs * min(n_rows, level.n_cells) // level.n_cells
        tasks = (
            compute_partition_count(spark, arcs_read, ARCS_PER_PARTITION)
            + n_rows // WORK_ROWS_PER_PARTITION
        )
        cogrouped = _copy_per_slice(with_slices(level.cell_rows()), tasks).cogroup(
            _group_by_slice(sliced_work, tasks)
        )
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        return cogrouped.applyInArrow(
            lambda cell, batch: func(cell, batch) if len(batch) else empty_result,
            schema,
        )

    def all_arcs(self) -> DataFrame:
        """Return the arcs of all levels, with the level index in `level`. Level 0 is the original graph."""
        level_arcs = (
            level.arcs.withColumn("level", lit(index))
            for index, level in enumerate(self.levels)
        )
        return reduce(DataFrame.unionByName, level_arcs)

    def save(self, path: str) -> None:
        """Write the index to a new directory. Level metadata is written last, so a partial write cannot be loaded."""
        for index, level in enumerate(self.levels):
            sorted_arcs = level.arcs.orderBy("src_cell", "src", "dst")
            for name, table in (
                ("arcs", sorted_arcs),
                ("plan", level.plan),
                ("gates", level.gates),
            ):
                if table is not None:
                    table.write.parquet(f"{path}/level-{index}/{name}")
        sizes = lit([[level.n_arcs, level.n_cells] for level in self.levels])
        one_row = self.levels[0].arcs.sparkSession.range(1, numPartitions=1)
        one_row.select(
            sizes.alias("sizes"), lit(self.traced).alias("traced")
        ).write.json(f"{path}/levels")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, limits: OverlayLimits = DEFAULT_LIMITS
    ) -> "Overlay":
        """Load an index written by `save`."""
        sizes, traced = spark.read.json(
            f"{path}/levels", "sizes array<array<long>>, traced boolean"
        ).first()
        levels = []
        for index, (n_arcs, n_cells) in enumerate(sizes):
            table_names = (
                ("arcs", "plan", "gates") if index + 1 < len(sizes) else ("arcs",)
            )
            tables = {
                name: spark.read.parquet(f"{path}/level-{index}/{name}")
                for name in table_names
            }
            levels.append(OverlayLevel(n_arcs=n_arcs, n_cells=n_cells, **tables))
        return cls(levels, traced, limits)


def _build_base_arcs(edges: DataFrame) -> DataFrame:
    return edges.where("src != dst").select(
        "src",
        "dst",
        *(
            (rint(col(name) / WEIGHT_STEP) * WEIGHT_STEP).alias(name)
            for name in ("cost", "tie")
        ),
        col("dst").alias("first_hop"),
        lit(b"").alias("turns"),
        array().cast("array<long>").alias("via"),
        col("src_quad").alias("src_cell"),
        col("dst_quad").alias("dst_cell"),
    )


def _assign_arc_cells(arcs: DataFrame, plan: DataFrame | None) -> DataFrame:
    for endpoint in ("src", "dst"):
        arcs = assign_cells(arcs, plan, f"{endpoint}_cell", col(endpoint))
    return arcs


def _find_boundary_nodes(arcs: DataFrame) -> DataFrame:
    """Return the endpoints of cross-cell arcs, each with its minimum exit and entry cost over those arcs."""
    infinity = lit(math.inf)

    def endpoint(name: str, exit_cost: Column, entry_cost: Column) -> Column:
        return struct(
            col(name).alias("node_id"),
            col(f"{name}_cell").alias("cell"),
            exit_cost.alias("exit_cost"),
            entry_cost.alias("entry_cost"),
        )

    return (
        arcs.where("src_cell != dst_cell")
        .select(
            inline(
                array(
                    endpoint("src", col("cost"), infinity),
                    endpoint("dst", infinity, col("cost")),
                )
            )
        )
        .groupBy("node_id", "cell")
        .agg(
            F.min("exit_cost").alias("exit_cost"),
            F.min("entry_cost").alias("entry_cost"),
        )
    )


def _with_hubs(level: OverlayLevel, hubs: DataFrame) -> OverlayLevel:
    """Add hubs to a level's boundary nodes. They have no cross-cell arcs, so exit and entry costs are infinite."""
    hub_rows = hubs.select("node_id", "cell").withColumns(
        dict.fromkeys(["exit_cost", "entry_cost"], lit(math.inf))
    )
    return replace(level, gates=materialize(level.gates.unionByName(hub_rows)))


def _build_level(arcs: DataFrame, plan: DataFrame) -> tuple[OverlayLevel, int]:
    """Partition a graph into cells according to `plan`. Return the level and its boundary node count."""
    cells = stage(plan, number=approx_count_distinct("cell") + F.sum(col("parts") - 1))
    assigned = stage(_assign_arc_cells(arcs, cells.rows))
    boundary = stage(_find_boundary_nodes(assigned.rows))
    return (
        OverlayLevel(
            assigned.rows,
            assigned.count,
            cells.metrics["number"],
            cells.rows,
            boundary.rows,
        ),
        boundary.count,
    )


def _group_by_slice(df: DataFrame, tasks: int) -> GroupedData:
    key_columns = ["cell", "slice", "slices"]
    # Fresh column ids stop Spark from treating the two sides of a cogroup as a self-join.
    return df.toDF(*df.columns).repartition(tasks, *key_columns).groupBy(*key_columns)


def _copy_per_slice(df: DataFrame, tasks: int) -> GroupedData:
    return _group_by_slice(
        df.withColumn("slice", explode(sequence(lit(0), col("slices") - 1))), tasks
    )


def _compute_cell_shortcuts(
    level: OverlayLevel, traced: bool, is_lowest: bool, limits: OverlayLimits
) -> DataFrame:
    """Run `find_shortcuts` on every cell with boundary nodes. Cells are replicated only if there are few of them."""
    spark = level.arcs.sparkSession
    max_copies = min(
        MAX_CELL_COPIES,
        math.ceil(2 * spark.sparkContext.defaultParallelism / level.n_cells),
    )
    with_slices = level.slicing(
        level.gates, least(ceil(count("*") / limits.gates_per_task), lit(max_copies))
    )
    tasks = compute_partition_count(
        spark, level.n_arcs * max_copies, ARCS_PER_PARTITION
    )
    grouped_cells = _copy_per_slice(with_slices(level.cell_rows()), tasks)
    func = partial(
        find_shortcuts, traced=traced, is_box=is_lowest, hub_gates=limits.hub_gates
    )
    return grouped_cells.applyInArrow(
        lambda key, table: func(key, table), SHORTCUT_SCHEMA
    )


def _build_next_level_graph(
    level: OverlayLevel, reduced: DataFrame, n_boundary: int, max_arcs: int
) -> tuple[DataFrame, Callable[[int], DataFrame]]:
    """Return the next level's arcs and a function that plans its cells for a given cell size."""
    cross_cell_arcs = level.arcs.where("src_cell != dst_cell").select(*ARC, "via")
    shortcuts = reduced.where("node_id is null")
    boundary_nodes = reduced.where("node_id is not null")
    arcs = cross_cell_arcs.union(shortcuts.select(cross_cell_arcs.columns))
    unassigned_arcs = arcs.withColumns({"src_cell": col("src"), "dst_cell": col("dst")})
    return unassigned_arcs, partial(
        plan_merges, boundary_nodes, n_boundary, cross_cell_arcs, max_arcs
    )
