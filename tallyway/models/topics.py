"""Topic modelling by expectation maximisation (Hofmann, "Probabilistic Latent Semantic Analysis", 1999).

Tasks fit each file's topic mixture to the current topics, and Spark aggregates the sufficient statistics for each
topic. Only the fixed-size term-topic matrix is collected to the driver in each iteration.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tallyway.operators.words.counting import word_count
from tallyway.plans.ranking import get_top_k_per_group
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import repartition_across_cores, with_group_sum

TOP_WORDS_PER_TOPIC = 10
ENTRIES_PER_BATCH = 8192
FILES_PER_SORT = 2048
MIXTURE_ITERATIONS = 12
NUM_SEED_CANDIDATES = 4
SMOOTHING = 1e-3

BatchIterator = Iterator[pa.RecordBatch]


def _compute_word_weights(counts: DataFrame, files_per_topic: float) -> DataFrame:
    """Compute each word's `amount` per file: its count, damped as document frequency deviates from `files_per_topic`."""
    with_doc_freq = with_group_sum(counts, "word", lit(1), "n_files")
    ratio = col("n_files") / files_per_topic
    return with_doc_freq.select(
        "file_id", "word", (col("cnt") * least(ratio, ratio**-3)).alias("amount")
    )


def _build_file_vectors(word_weights: DataFrame, n_features: int) -> DataFrame:
    """Build one sparse vector per file. Hashing and summing words first bounds its size for any file length."""
    terms = word_weights.groupBy(
        "file_id", pmod(F.hash("word"), n_features).alias("term")
    ).agg(F.sum("amount").alias("amount"))
    entries = sort_array(collect_list(struct("term", "amount"))).alias("entries")
    return repartition_across_cores(terms, "file_id").groupBy("file_id").agg(entries)


def _compute_term_proportions(
    files: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each file's start offset, and each entry's file index, term and proportion of its file.

    Proportions sum to 1 per file, so all files have equal weight.
    """
    sizes = files["entries"].value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    file_indices = np.repeat(np.arange(len(files)), sizes)
    terms, weights = (
        field.to_numpy() for field in files["entries"].flatten().flatten()
    )
    return (
        starts,
        file_indices,
        terms,
        weights / np.add.reduceat(weights, starts)[file_indices],
    )


def _steps(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of similarly sized files in mini-batches that fit the CPU cache when padded to the largest."""
    remaining = np.argsort(-sizes, kind="stable")
    while len(remaining):
        minibatch, remaining = np.split(
            remaining, [max(1, ENTRIES_PER_BATCH // sizes[remaining[0]])]
        )
        yield minibatch


def _fit_topic_mixtures(
    batches: BatchIterator, topics: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the file ids, topic mixtures, terms and expected term-topic counts of each mini-batch.

    Files are padded with zero-weight terms, so updating all mixtures in a mini-batch takes two matrix products.
    """
    slices = (
        batch.slice(row, FILES_PER_SORT)
        for batch in batches
        for row in range(0, len(batch), FILES_PER_SORT)
    )
    for files in slices:
        starts, _, terms, proportions = _compute_term_proportions(files)
        sizes = np.diff(starts, append=len(terms))
        for minibatch in _steps(sizes):
            positions = np.arange(sizes[minibatch[0]])
            entry_indices = starts[minibatch, None] + np.minimum(
                positions, sizes[minibatch, None] - 1
            )
            padded = np.where(
                positions < sizes[minibatch, None], proportions[entry_indices], 0
            )[:, None]
            probs = topics.take(terms[entry_indices], axis=0).mT.copy()
            mixtures = np.ones((len(minibatch), 1, topics.shape[1]))
            for _ in range(MIXTURE_ITERATIONS):
                prev_mixtures = mixtures
                ratios = padded / (mixtures @ probs)
                mixtures = prev_mixtures * (ratios @ probs.mT)
            probs *= ratios
            probs *= prev_mixtures.mT
            yield files["file_id"].take(minibatch), mixtures[:, 0], terms[
                entry_indices
            ].ravel(), np.hstack(probs).T


def _accumulate_topic_sums(batches: BatchIterator, topics: np.ndarray) -> BatchIterator:
    sums = np.zeros(topics.shape[::-1])
    for _, _, terms, expected_counts in _fit_topic_mixtures(batches, topics):
        for topic_sums, topic_counts in zip(sums, expected_counts.T):
            np.add.at(topic_sums, terms, topic_counts)
    columns = {
        f"topic_{topic_no}": topic_sums for topic_no, topic_sums in enumerate(sums)
    }
    yield pa.record_batch({"term": np.arange(len(topics)), **columns}).filter(
        sums.any(axis=0)
    )


def _infer_mixture_batches(batches: BatchIterator, topics: np.ndarray) -> BatchIterator:
    for file_ids, mixtures, _, _ in _fit_topic_mixtures(batches, topics):
        yield pa.record_batch({"file_id": file_ids, "mix": list(mixtures)})


def _normalize_topics(sums: np.ndarray, smoothing: float) -> np.ndarray:
    return (sums + smoothing / len(sums)) / (sums.sum(axis=0) + smoothing)


def _init_topics(
    vectors: DataFrame, n_topics: int, n_features: int, seed: int
) -> np.ndarray:
    """Initialize each topic from one file, chosen by farthest-first traversal of a small random sample."""
    candidates = (
        vectors.orderBy(xxhash64("file_id", lit(seed)))
        .limit(NUM_SEED_CANDIDATES * n_topics)
        .toArrow()
    )
    _, file_indices, terms, proportions = _compute_term_proportions(
        candidates.combine_chunks().to_batches()[0]
    )
    sqrt_proportions = np.zeros((len(candidates), n_features))
    selected = [0]
    sqrt_proportions[file_indices, terms] = np.sqrt(proportions)
    for _ in range(n_topics - 1):
        selected.append(
            (sqrt_proportions @ sqrt_proportions[selected].T).max(axis=1).argmin()
        )
    return _normalize_topics(sqrt_proportions[selected].T ** 2, smoothing=1.0)


def _fit_topics(vectors: DataFrame, topics: np.ndarray, iterations: int) -> np.ndarray:
    topic_cols = [f"topic_{topic_no}" for topic_no in range(topics.shape[1])]
    schema = ", ".join(["term long", *(f"{name} double" for name in topic_cols)])
    for _ in range(iterations):
        totals = (
            vectors.mapInArrow(partial(_accumulate_topic_sums, topics=topics), schema)
            .groupBy("term")
            .sum(*topic_cols)
        )
        (terms, *columns), sums = totals.toArrow().columns, np.zeros_like(topics)
        sums[terms.to_numpy()] = np.column_stack(columns)
        topics = _normalize_topics(sums, SMOOTHING)
    return topics


def _find_top_words(
    word_weights: DataFrame, mixtures: DataFrame, n_topics: int
) -> DataFrame:
    """Return each topic's top words, ranked by weight and exclusivity based on the topic mixtures of their files."""
    sums = array(
        *(F.sum(col("amount") * col("mix")[topic]) for topic in range(n_topics))
    )
    by_word = (
        word_weights.join(mixtures, "file_id")
        .groupBy("word")
        .agg(sums.alias("sums"), F.sum("amount").alias("total"))
    )
    by_topic = by_word.select(
        "word", "total", posexplode("sums").alias("topic_no", "amount")
    )
    order = [F.round(col("amount") ** 2 / col("total"), 6).desc(), col("word")]
    label = array_join(
        sort_array(collect_list(struct("position", "word"))).word, " "
    ).alias("top_words")
    return (
        get_top_k_per_group(by_topic, ["topic_no"], order, TOP_WORDS_PER_TOPIC)
        .groupBy("topic_no")
        .agg(label)
    )


def infer_file_topics(
    lines: DataFrame,
    stop_words: DataFrame,
    n_topics: int = 12,
    n_features: int = 1 << 15,
    iterations: int = 15,
    seed: int = 0,
) -> DataFrame:
    """Return one row per file and `topic_no`, with the topic's `weight` in the file and its `top_words`.

    Words are hashed into `n_features` features, and every iteration uses all files. A word has the most weight when
    its document frequency is close to the number of files per topic; very common and rare words are downweighted.
    A file's weights sum to 1, and are uniform if it has no words.
    """
    files = stage(lines.select("file_id").distinct())
    counts = stage(word_count(lines, "file_id", stop_words=stop_words))
    uniform_mixture = array_repeat(lit(1 / n_topics), n_topics)
    if not counts.count:
        empty_label = lit("").alias("top_words")
        return files.rows.select(
            "file_id",
            posexplode(uniform_mixture).alias("topic_no", "weight"),
            empty_label,
        )

    word_weights = materialize(
        _compute_word_weights(counts.rows, max(1, files.count / n_topics))
    )
    counts.discard()
    vectors = stage(_build_file_vectors(word_weights, n_features))
    topics = _fit_topics(
        vectors.rows, _init_topics(vectors.rows, n_topics, n_features, seed), iterations
    )
    mixtures = materialize(
        vectors.rows.mapInArrow(
            partial(_infer_mixture_batches, topics=topics),
            "file_id long, mix array<double>",
        )
    )
    vectors.discard()
    return (
        files.rows.join(mixtures, "file_id", "left")
        .select(
            "file_id",
            posexplode(coalesce("mix", uniform_mixture)).alias("topic_no", "weight"),
        )
        .join(broadcast(_find_top_words(word_weights, mixtures, n_topics)), "topic_no")
        .select("file_id", "topic_no", "weight", "top_words")
    )
