"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with adaptive pruning.

After a random rotation, any block of dimensions gives an unbiased estimate of a squared distance. Each inverted list
is therefore scanned in column blocks, and after each block a hypothesis test prunes candidates whose partial distance
is already too large for the top k. See Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search:
with Reliable and Efficient Distance Comparison Operations", 2023.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyway.llm.buffers import lengths_to_offsets, find_run_starts
from tallyway.llm.model_files import load_model, save_model
from tallyway.llm.sharing import share
from tallyway.plans.ranking import get_first_per_group, get_top_k_per_group
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import broadcast_if_small

ROWS_PER_BATCH = 512
BLOCK_DIMENSIONS = 16
# Once at most this fraction of a list's pairs remains, gathering them is cheaper than a dense matrix product.
SPARSE_SHARE = 0.1
ROUNDING_TOLERANCE = 1e-9


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for the rows that are valid for search.

    A valid row has a non-null ID and a non-null, non-empty, non-zero vector with only finite components. Rows are
    deduplicated by ID, keeping the vector that sorts first.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    valid_rows = embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), "embedding"
    )
    return get_first_per_group(valid_rows, ["vec_id"], "embedding")


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert the embeddings to a float64 matrix, truncated or zero-padded to `dimensions`."""
    vectors = pa.chunked_array(rows["embedding"]).combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + ROWS_PER_BATCH]
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_BATCH)
    )


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.array_split(vectors, len(vectors) // ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _fit_kmeans(sample: np.ndarray, n_lists: int, iterations: int = 12) -> np.ndarray:
    centroids = np.unique(sample[:n_lists], axis=0)
    for _ in range(iterations):
        assignments = _nearest_centroid(sample, centroids)
        order = np.argsort(assignments, kind="stable")
        starts = find_run_starts(assignments[order])
        centroids = (
            np.add.reduceat(sample[order], starts)
            / np.diff(starts, append=len(sample))[:, None]
        )
    return centroids


def _assign_inverted_lists(
    batches: Iterator[pa.RecordBatch], centroids: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in _steps(batches):
        list_ids = _nearest_centroid(
            _to_matrix(batch, centroids.value.shape[1]), centroids.value
        )
        yield batch.append_column("list", pa.array(list_ids))


class Layout(NamedTuple):
    """IVF metadata: the `centroids`, the `rotation` matrix, and each list's start offset in the concatenated lists."""

    centroids: np.ndarray
    rotation: np.ndarray
    list_starts: np.ndarray
    shard_rows: int


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their `list` and `shard` assignments, and the broadcast `Layout`."""

    rows: DataFrame
    layout: Broadcast

    def save(self, path: str) -> None:
        """Write the index to a new directory. The layout is written last, so a partial write cannot be loaded."""
        self.rows.write.parquet(f"{path}/vectors")
        save_model(self.rows.sparkSession, self.layout.value, f"{path}/layout")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by `save`."""
        return cls(
            spark.read.parquet(f"{path}/vectors"),
            share(spark, load_model(spark, Layout, f"{path}/layout")),
        )


def build_index(
    embeddings: DataFrame,
    max_training_rows: int = 16_384,
    shard_rows: int = 16_384,
    seed: int = 0,
) -> VectorIndex:
    """Build an IVF index of the rows that pass `filter_valid_vectors`, zero-padding vectors to the longest length.

    The inverted lists are k-means clusters trained on at most `max_training_rows` vectors, sampled by ID hash. The
    number of lists is the square root of the row count, capped at `max_training_rows` / 8. Lists are concatenated
    and split into shards of about `shard_rows` rows, so large lists are spread across tasks.
    """
    spark = embeddings.sparkSession
    vectors = stage(
        filter_valid_vectors(embeddings), dimensions=F.max(array_size("embedding"))
    )
    dimensions = vectors.metrics["dimensions"] or 1
    sample = (
        vectors.rows.orderBy(xxhash64("vec_id", lit(seed)), "vec_id")
        .limit(max_training_rows)
        .toArrow()
    )
    n_lists = max(1, min(math.isqrt(vectors.count), max_training_rows // 8))
    centroids = (
        _fit_kmeans(_to_matrix(sample, dimensions), n_lists)
        if vectors.count
        else np.zeros((1, dimensions))
    )
    schema = vectors.rows.withColumn("list", lit(0).cast("long")).schema
    assigned = materialize(
        vectors.rows.mapInArrow(
            partial(_assign_inverted_lists, centroids=share(spark, centroids)), schema
        )
    )
    vectors.discard()
    counts = dict(assigned.groupBy("list").count().collect())
    list_sizes = np.array(
        [counts.get(list_id, 0) for list_id in range(len(centroids))], np.int64
    )
    list_id = col("list").cast("int")
    position = lit(lengths_to_offsets(list_sizes))[list_id] + pmod(
        xxhash64("vec_id"), lit(list_sizes)[list_id]
    )
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    ).Q
    layout = Layout(centroids, rotation, lengths_to_offsets(list_sizes), shard_rows)
    return VectorIndex(
        assigned.withColumn("shard", floor(position / shard_rows)), share(spark, layout)
    )


def _rank_true_neighbours(
    batches: Iterator[pa.RecordBatch], sample: pa.Table, layout: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    centroids = layout.value.centroids
    query_ids = sample["vec_id"].to_numpy()
    queries = _to_matrix(sample, centroids.shape[1])
    list_ranks = np.argsort(-queries @ centroids.T, kind="stable").argsort()
    scores = np.full((len(queries), k), -np.inf)
    ranks = np.zeros((len(queries), k), np.int64)
    for batch in _steps(batches):
        products = queries @ _to_matrix(batch, centroids.shape[1]).T
        products[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
        scores = np.hstack([scores, products])
        ranks = np.hstack([ranks, list_ranks[:, batch["list"].to_numpy()]])
        top_k = np.argpartition(-scores, k)[:, :k]
        scores = np.take_along_axis(scores, top_k, 1)
        ranks = np.take_along_axis(ranks, top_k, 1)
    columns = {
        "query_id": np.repeat(query_ids, k),
        "score": scores.ravel(),
        "list_rank": ranks.ravel(),
    }
    yield pa.record_batch(columns).filter(scores.ravel() > -np.inf)


def estimate_probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 200,
) -> int:
    """Estimate how many lists to probe to reach `recall` at `k`, by brute-force search on `sample_size` queries."""
    sample = (
        filter_valid_vectors(queries)
        .orderBy(xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    rank_neighbours = partial(
        _rank_true_neighbours, sample=sample, layout=index.layout, k=k
    )
    candidates = index.rows.mapInArrow(
        rank_neighbours, "query_id long, score double, list_rank long"
    )
    ranks = get_top_k_per_group(
        candidates, ["query_id"], [desc("score"), col("list_rank")], k
    ).toArrow()["list_rank"]
    return (
        int(np.quantile(ranks.to_numpy(), recall, method="higher")) + 1
        if len(ranks)
        else 1
    )


def _route_queries_to_shards(
    batches: Iterator[pa.RecordBatch], layout: Broadcast, n_probes: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Emit each query once per shard that holds a list it probes, with a bitmap of its probed lists."""
    centroids, _, list_starts, shard_rows = layout.value
    shard_starts = np.arange(0, list_starts[-1], shard_rows)
    first_lists = np.searchsorted(list_starts, shard_starts, "right") - 1
    end_lists = np.searchsorted(list_starts, shard_starts + shard_rows)
    for batch in _steps(batches):
        order = np.argsort(
            -_to_matrix(batch, centroids.shape[1]) @ centroids.T, kind="stable"
        )
        min_probes = (np.diff(list_starts)[order].cumsum(axis=1) <= k).sum(
            axis=1, keepdims=True
        ) + 1
        probed = order.argsort() < np.maximum(n_probes, min_probes)
        rows = batch.append_column(
            "probed",
            pa.array([bitmap.tobytes() for bitmap in np.packbits(probed, axis=1)]),
        )
        for shard, (first, end) in enumerate(zip(first_lists, end_lists)):
            shard_queries = rows.filter(probed[:, first:end].any(axis=1))
            yield shard_queries.append_column(
                "shard", pa.repeat(shard, len(shard_queries))
            )


class Rotated(NamedTuple):
    """Vectors stored as L2 `norms` and rotated unit vectors, with `blocks` indexed by (block, vector, dimension)."""

    norms: np.ndarray
    blocks: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray, rotation: np.ndarray) -> "Rotated":
        """Normalize and rotate `vectors`, storing each block of dimensions contiguously."""
        norms = np.linalg.norm(vectors, axis=1).clip(1e-150)
        padded = np.pad(
            vectors / norms[:, None] @ rotation,
            [(0, 0), (0, -len(rotation) % BLOCK_DIMENSIONS)],
        )
        return Rotated(
            norms,
            padded.reshape(len(vectors), -1, BLOCK_DIMENSIONS)
            .transpose(1, 0, 2)
            .copy(),
        )

    def take(self, indices: np.ndarray | slice) -> "Rotated":
        """Select the vectors at `indices`."""
        return Rotated(self.norms[indices], self.blocks[:, indices])


def compute_pruning_thresholds(dimensions: int, z_score: float) -> np.ndarray:
    """Compute an upper confidence bound on the cumulative fraction of a squared distance after each block.

    Under a random rotation, the fraction in d of D dimensions follows Beta(d / 2, (D - d) / 2). Each threshold is
    the mean plus `z_score` standard deviations. The last is 1, which makes the final comparison exact.
    """
    fraction = (
        np.minimum(
            np.arange(0, dimensions, BLOCK_DIMENSIONS) + BLOCK_DIMENSIONS, dimensions
        )
        / dimensions
    )
    return np.minimum(
        1,
        fraction + z_score * np.sqrt(2 * fraction * (1 - fraction) / (dimensions + 2)),
    )


def adaptive_scan(
    queries: Rotated,
    candidates: Rotated,
    min_scores: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the indices of (query, candidate) pairs whose inner product may reach the query's minimum score.

    The minimum score implies a maximum squared distance between the two unit vectors. A pair is pruned, and its
    remaining blocks skipped, once its partial distance exceeds the current block's threshold times that maximum.
    """
    max_distance = 2 - 2 * (min_scores / queries.norms)[:, None] / candidates.norms
    distance = np.zeros(max_distance.shape)
    active = np.ones(max_distance.shape, bool)
    block_iter = zip(queries.blocks, candidates.blocks, thresholds)
    for query_block, candidate_block, threshold in block_iter:
        distance += (
            (query_block**2).sum(axis=1)[:, None]
            + (candidate_block**2).sum(axis=1)
            - 2 * query_block @ candidate_block.T
        )
        active &= distance <= threshold * max_distance + ROUNDING_TOLERANCE
        if np.count_nonzero(active) <= SPARSE_SHARE * active.size:
            break
    (query_idx, candidate_idx), distance, max_distance = (
        active.nonzero(),
        distance[active],
        max_distance[active],
    )
    for query_block, candidate_block, threshold in block_iter:
        diffs = query_block[query_idx] - candidate_block[candidate_idx]
        distance += np.einsum("ij,ij->i", diffs, diffs)
        active = distance <= threshold * max_distance + ROUNDING_TOLERANCE
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        distance = distance[active]
        max_distance = max_distance[active]
    return query_idx, candidate_idx


class _TopKCandidates:
    """The running top `k` candidates per query, sorted by descending score with ties broken by ID."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        unique_queries = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.append(np.repeat(unique_queries, k), query_idx)
        ids = np.append(self.ids[unique_queries], ids)
        scores = np.append(self.scores[unique_queries], scores)
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[find_run_starts(query_idx[order])[:, None] + np.arange(k)]
        self.scores[unique_queries], self.ids[unique_queries] = (
            scores[top_k],
            ids[top_k],
        )


def _search_shard(
    vector_table: pa.Table,
    query_table: pa.Table,
    layout: Layout,
    k: int,
    z_score: float,
) -> pa.Table:
    top_k = _TopKCandidates(len(query_table), k)
    query_ids = query_table["vec_id"].to_numpy()
    if len(vector_table) and len(query_table):
        vector_table = vector_table.sort_by(
            [("list", "ascending"), ("vec_id", "ascending")]
        )
        dimensions = len(layout.rotation)
        vectors = _to_matrix(vector_table, dimensions)
        queries = _to_matrix(query_table, dimensions)
        rotated_vectors = Rotated.of(vectors, layout.rotation)
        rotated_queries = Rotated.of(queries, layout.rotation)
        probed = np.array(
            [
                np.unpackbits(np.frombuffer(bitmap, np.uint8))
                for bitmap in query_table["probed"].to_pylist()
            ]
        )
        ids = vector_table["vec_id"].to_numpy()
        list_ids = vector_table["list"].to_numpy()
        thresholds = compute_pruning_thresholds(dimensions, z_score)
        starts = np.union1d(
            find_run_starts(list_ids), np.arange(0, len(ids), ROWS_PER_BATCH)
        )
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            probing_queries = np.flatnonzero(probed[:, list_ids[start]])
            candidates = rotated_vectors.take(slice(start, end))
            min_scores = top_k.scores[probing_queries, -1]
            query_idx, candidate_idx = adaptive_scan(
                rotated_queries.take(probing_queries),
                candidates,
                min_scores,
                thresholds,
            )
            query_idx, candidate_idx = probing_queries[query_idx], start + candidate_idx
            not_self = query_ids[query_idx] != ids[candidate_idx]
            query_idx, candidate_idx = query_idx[not_self], candidate_idx[not_self]
            exact_scores = sum(
                query_col[query_idx] * vector_col[candidate_idx]
                for query_col, vector_col in zip(queries.T, vectors.T)
            )
            top_k.offer(query_idx, ids[candidate_idx], exact_scores)
    columns = {
        "query_id": np.repeat(query_ids, k),
        "vec_id": top_k.ids.ravel(),
        "score": top_k.scores.ravel(),
    }
    return pa.table(columns).filter(columns["score"] > -np.inf)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    z_score: float = 3.0,
    block_queries: int = 1024,
) -> DataFrame:
    """Return each query's approximate top `k` by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` are filtered like the indexed rows, and self-matches (same ID) are excluded. Scores are exact, computed
    in double precision on the original vectors; ties are broken by ascending ID. A query probes at least `n_probes`
    lists, and more if those hold at most `k` vectors, so it returns `k` results whenever that many exist.

    Each task processes one shard and about `block_queries` queries. At each block of dimensions, a true neighbour
    is wrongly pruned with the probability that a standard normal variable exceeds `z_score`.
    """
    layout = index.layout
    valid_queries = stage(filter_valid_vectors(queries))
    schema = valid_queries.rows.withColumns(
        {"probed": lit(b""), "shard": lit(0).cast("long")}
    ).schema
    routed = materialize(
        valid_queries.rows.mapInArrow(
            partial(_route_queries_to_shards, layout=layout, n_probes=n_probes, k=k),
            schema,
        )
    )
    shard_loads = stage(
        routed.groupBy("shard").agg(ceil(count("*") / block_queries).alias("blocks"))
    )
    block_counts = broadcast_if_small(shard_loads.rows, shard_loads.count)
    replicated_vectors = index.rows.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    salted_queries = routed.join(block_counts, "shard").withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    cogrouped = (
        replicated_vectors.drop("blocks")
        .groupBy("shard", "block")
        .cogroup(salted_queries.drop("blocks").groupBy("shard", "block"))
    )
    candidates = cogrouped.applyInArrow(
        lambda vector_table, query_table: _search_shard(
            vector_table, query_table, layout.value, k, z_score
        ),
        "query_id long, vec_id long, score double",
    )
    nearest = get_top_k_per_group(
        candidates, ["query_id"], [desc("score"), col("vec_id")], k
    )
    return nearest.select("query_id", col("position").alias("rank"), "vec_id", "score")
