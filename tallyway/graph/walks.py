"""Random walks on a graph whose vertices are partitioned into blocks.

Each block is packed into one row of arrays and shuffled once for several steps. In each step it sends every block
one row with the probability mass that flows there. Nearly all mass stays within its block and is sent as a dense
array without ids.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import inline, lit

from tallyway.plans.scratch import stage

STEPS_PER_CHECKPOINT = 10

_BLOCK_SCHEMA = "block long, ids array<long>, degrees array<int>, slots array<int>, outside array<long>, bounds array<int>"
_FLOW_SCHEMA = "block long, sender long, stranded double, targets array<long>, amounts array<double>"


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _pack_block(table: pa.Table, n_blocks: int) -> pa.Table:
    """Pack a block into one row.

    `slots` holds the index of each edge's destination in `ids` followed by `outside`, which is sorted by block.
    """
    edges = table.filter(table["dst"].is_valid()).sort_by(
        [("src", "ascending"), ("dst", "ascending")]
    )
    block = table["block"][0].as_py()
    ids = np.unique(table["src"].to_numpy())
    src_ids, dst_ids, dst_blocks = (
        edges[name].to_numpy() for name in ("src", "dst", "dst_block")
    )
    slots = ids.searchsorted(dst_ids)
    is_remote = dst_blocks != block
    (dst_blocks, remote_ids), inverse = np.unique(
        [dst_blocks[is_remote], dst_ids[is_remote]], axis=1, return_inverse=True
    )
    slots[is_remote] = len(ids) + inverse.ravel()
    arrays = {
        "ids": ids,
        "degrees": np.bincount(ids.searchsorted(src_ids), minlength=len(ids)).astype(
            np.int32
        ),
        "slots": slots.astype(np.int32),
        "outside": remote_ids,
        "bounds": dst_blocks.searchsorted(np.arange(n_blocks + 1)).astype(np.int32),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"block": [block], **list_columns})


def _compute_block_scores(
    block: pa.Table, flows: pa.Table, n_vertices: int, damping: float
) -> np.ndarray:
    """Return the probability at each vertex of a block. It is uniform before the first step, when `flows` is empty."""
    ids = _flatten_column(block, "ids")
    flows = flows.sort_by("sender")
    if not len(flows):
        return np.full(len(ids), 1 / n_vertices)
    is_local = flows["sender"].to_numpy() == flows["block"].to_numpy()
    inflow = _flatten_column(flows.filter(is_local), "amounts").copy()
    remote_flows = flows.filter(~is_local)
    np.add.at(
        inflow,
        ids.searchsorted(_flatten_column(remote_flows, "targets")),
        _flatten_column(remote_flows, "amounts"),
    )
    return (1 - damping) / n_vertices + damping * (
        inflow + flows["stranded"].to_numpy().sum() / n_vertices
    )


def _compute_block_flows(block: pa.Table, scores: np.ndarray) -> pa.Table:
    """Return one flow row per destination block. Each has the mass of this block's dangling nodes in `stranded`."""
    degrees, slots, remote_ids, bounds = (
        _flatten_column(block, name)
        for name in ("degrees", "slots", "outside", "bounds")
    )
    outflow = np.bincount(
        slots,
        np.repeat(scores / np.maximum(degrees, 1), degrees),
        len(scores) + len(remote_ids),
    )
    local_amounts, *amounts = np.split(outflow.astype(float), len(scores) + bounds[:-1])
    sender = block["block"][0].as_py()
    amounts[sender] = local_amounts
    return pa.table(
        {
            "block": np.arange(len(amounts)),
            "sender": np.full(len(amounts), sender),
            "stranded": np.full(len(amounts), scores[degrees == 0].sum()),
            "targets": pa.ListArray.from_arrays(bounds, remote_ids),
            "amounts": pa.array(amounts, pa.list_(pa.float64())),
        }
    )


def compute_random_walk_scores(
    vertices: DataFrame,
    edges: DataFrame,
    n_vertices: int,
    n_blocks: int,
    steps: int,
    damping: float,
) -> DataFrame:
    """Return each `node_id` with its `score`: the probability of being there after `steps` steps from a uniform start.

    `vertices` has `node_id` and a `block` below `n_blocks`. `edges` has `src`, `dst`, `src_block` and `dst_block`.
    """

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.toDF(*df.columns).repartition(n_blocks, "block").groupBy("block")

    def run_step(block: pa.Table, flows: pa.Table) -> pa.Table:
        return (
            _compute_block_flows(
                block, _compute_block_scores(block, flows, n_vertices, damping)
            )
            if len(block)
            else flows.slice(0, 0)
        )

    def finalize_scores(block: pa.Table, flows: pa.Table) -> pa.Table:
        scores = (
            _compute_block_scores(block, flows, n_vertices, damping)
            if len(block)
            else np.empty(0)
        )
        return pa.table({"node_id": _flatten_column(block, "ids"), "score": scores})

    out_edges = edges.selectExpr("src_block AS block", "src", "dst", "dst_block")
    block_rows = out_edges.unionByName(
        vertices.selectExpr("block", "node_id AS src"), allowMissingColumns=True
    )
    blocks = stage(
        group_by_block(block_rows).applyInArrow(
            lambda table: _pack_block(table, n_blocks), _BLOCK_SCHEMA
        )
    ).rows
    flows, prev_checkpoint = (
        blocks.limit(0).select(
            inline(lit(None).cast(f"array<struct<{_FLOW_SCHEMA}>>"))
        ),
        None,
    )
    for step in range(1, steps + 1):
        flows = (
            group_by_block(blocks)
            .cogroup(group_by_block(flows))
            .applyInArrow(run_step, _FLOW_SCHEMA)
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            checkpoint = stage(flows)
            if prev_checkpoint:
                prev_checkpoint.discard()
            flows, prev_checkpoint = checkpoint.rows, checkpoint
    return (
        group_by_block(blocks)
        .cogroup(group_by_block(flows))
        .applyInArrow(finalize_scores, "node_id long, score double")
    )
