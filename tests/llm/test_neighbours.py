"""Tests for approximate nearest neighbour search: early candidate pruning and recall."""

import math
from collections import defaultdict

import numpy as np

from tallyway.llm import queries
from tallyway.llm.neighbours import (
    Rotated,
    VectorIndex,
    adaptive_scan,
    build_index,
    compute_pruning_thresholds,
    estimate_probes_for_recall,
    search,
)
from tests.llm import plain
from tests.support.tables import load

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def answers(results_df):
    neighbours = defaultdict(list)
    for row in sorted(results_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def recall(actual, expected):
    return np.mean(
        [
            neighbour in actual[query_id]
            for query_id, top_k in expected.items()
            for neighbour in top_k
        ]
    )


def test_adaptive_scan_prunes_most_candidates_early_with_high_recall():
    rng = np.random.default_rng(0)
    vectors = (
        rng.standard_normal((2000, 128))
        * np.geomspace(1, 1e-4, 128)
        * rng.uniform(0.5, 2, (2000, 1))
    )
    rotation = np.linalg.qr(rng.standard_normal((128, 128))).Q
    thresholds = compute_pruning_thresholds(128, 3.0)
    query_vectors = Rotated.of(vectors[:50], rotation)
    candidates = Rotated.of(vectors[50:], rotation)
    scores = vectors[:50] @ vectors[50:].T
    cutoffs = np.sort(scores)[:, -10]
    half_scan, full_scan = (
        adaptive_scan(query_vectors, candidates, cutoffs, thresholds[:n_blocks])
        for n_blocks in (4, 8)
    )
    assert len(half_scan[0]) < 0.15 * scores.size
    assert (
        0.98 * 500 <= len(full_scan[0]) <= 500
        and (scores[full_scan] >= cutoffs[full_scan[0]]).all()
    )


def test_sharded_search_maintains_recall_with_duplicate_vectors(table):
    rng = np.random.default_rng(1)
    matrix = (rng.standard_normal((1500, 40)) * rng.uniform(0.2, 3, (1500, 1))).astype(
        np.float32
    )
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = table(vectors.items(), EMBEDDINGS_SCHEMA)
    index = build_index(df, max_training_rows=400, shard_rows=200)
    query_df = df.filter("vec_id % 20 = 0")
    shard_sizes = [
        row["count"] for row in index.rows.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == 1500 and max(shard_sizes) < 260
    actual = answers(
        search(
            index,
            query_df,
            10,
            estimate_probes_for_recall(index, query_df, 10, 0.97),
            block_queries=30,
        )
    )
    expected = plain.nearest(vectors, range(0, 1500, 20), 10)
    assert (
        recall(actual, expected) >= 0.93
        and actual[0] == expected[0]
        and actual[60] == expected[60]
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_for_large_k(table):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-3.0]),
        (5, [2.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = table(
        [
            *valid_rows,
            valid_rows[1],
            (3, [9.0, 9.0]),
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
        EMBEDDINGS_SCHEMA,
    )
    actual = answers(search(build_index(df), df, k=20, n_probes=1))
    assert actual == plain.nearest(
        {**dict(valid_rows), 4: [-3.0, 0.0]}, range(1, 6), 20
    )
    assert actual[1] == [(2, 2.0), (3, 2.0), (5, 2.0), (4, -3.0)]


def test_save_and_load_preserves_search_results(spark, table, tmp_path):
    df = table(
        enumerate(np.random.default_rng(2).standard_normal((200, 20)).tolist()),
        EMBEDDINGS_SCHEMA,
    )
    index = build_index(df, shard_rows=50)
    index.save(str(tmp_path / "index"))
    actual = answers(
        search(VectorIndex.load(spark, str(tmp_path / "index")), df, k=3, n_probes=2)
    )
    assert len(actual) == 200 and actual == answers(search(index, df, k=3, n_probes=2))


def test_empty_index_returns_no_rows(table):
    empty_df = table([], EMBEDDINGS_SCHEMA)
    query_df = table([(1, [1.0, 2.0])], EMBEDDINGS_SCHEMA)
    index = build_index(empty_df)
    assert (
        search(
            index, query_df, 5, estimate_probes_for_recall(index, empty_df, 5, 0.9)
        ).count()
        == 0
    )


def test_nearest_vectors_query_meets_recall_target(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    vectors = {row["vec_id"]: row["embedding"] for row in load(folder, "embeddings")}
    expected = plain.nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = answers(queries.nearest_vectors(spark, folder))
    assert {
        query_id: len(top_k) for query_id, top_k in actual.items()
    } == dict.fromkeys(expected, 20)
    assert recall(actual, expected) >= 0.93
