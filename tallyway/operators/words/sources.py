"""Vocabulary comparisons across any number of sources.

The pairwise reports avoid exploding every word into all the source pairs that share it.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tallyway.operators.words.counting import RANKING_SIZE, ranking_order, word_count
from tallyway.plans.pairs import blocked_cross_join
from tallyway.plans.ranking import get_top_k_per_group
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import compute_partition_count

PAIR_KEYS = ["source_a", "source_b"]
COUNTS_PER_MATRIX = 100_000


def count_words_by_source(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return `cnt` per `source` and `word`, excluding null sources and stop words."""
    return word_count(
        lines.filter(isnotnull("source")), "source", stop_words=stop_words
    )


def build_source_pairs(summaries: DataFrame) -> DataFrame:
    """Self-join summaries (one row per source) into unordered pairs, suffixing the columns with `_a` and `_b`."""
    summaries = materialize(summaries)
    sides = (
        summaries.toDF(*(f"{name}_{suffix}" for name in summaries.columns))
        for suffix in "ab"
    )
    return blocked_cross_join(*sides).filter("source_a < source_b")


def find_words_in_all_sources(counts: DataFrame) -> DataFrame:
    """Return the words found in every source, with their minimum, maximum and total counts."""
    counts = materialize(counts)
    n_sources = counts.agg(count_distinct("source")).scalar()
    return (
        counts.groupBy("word")
        .agg(
            F.min("cnt").alias("min_cnt"),
            F.max("cnt").alias("max_cnt"),
            F.sum("cnt").alias("total"),
            count("*").alias("n_sources"),
        )
        .filter(col("n_sources") == n_sources)
        .drop("n_sources")
    )


def get_top_common_words_per_pair(
    counts: DataFrame, k: int = RANKING_SIZE, depth: int = 200
) -> DataFrame:
    """Return the top `k` shared words for each source pair, ranked by the larger of the two counts.

    A word in a pair's top `k` is also in the top `k` shared words of the source with the larger count. So if
    a source's top `depth` words include `k` shared words, its other words can be pruned for that pair. Only
    the unresolved pairs need a full intersection. The result is exact for any `depth`.
    """
    counts = materialize(counts)
    other_counts = counts.toDF("other", "word", "other_cnt")
    top_words = get_top_k_per_group(counts, ["source"], ranking_order(), depth).drop(
        "position"
    )
    shared_top_words = materialize(
        top_words.join(other_counts, "word").filter("source != other")
    )

    vocab_sizes = materialize(counts.groupBy("source").agg(count("*").alias("size")))
    resolved_pairs = (
        shared_top_words.groupBy("source", "other").count().filter(col("count") >= k)
    )
    sources_by_size = sort_array(
        array(
            struct("size", "source"),
            struct(col("other_size").alias("size"), col("other").alias("source")),
        )
    )
    unresolved_pairs = (
        blocked_cross_join(
            vocab_sizes.filter(col("size") > depth),
            vocab_sizes.toDF("other", "other_size"),
        )
        .filter("source != other")
        .join(resolved_pairs, ["source", "other"], "left_anti")
        .select(
            sources_by_size[0].source.alias("source"),
            sources_by_size[1].source.alias("other"),
        )
        .distinct()
    )
    full_intersections = counts.join(materialize(unresolved_pairs), "source").join(
        other_counts, ["other", "word"]
    )

    candidates = shared_top_words.unionByName(full_intersections).select(
        least("source", "other").alias("source_a"),
        greatest("source", "other").alias("source_b"),
        "word",
        greatest("cnt", "other_cnt").alias("cnt"),
    )
    return get_top_k_per_group(
        candidates.distinct(), PAIR_KEYS, ranking_order(), k
    ).select(*PAIR_KEYS, "position", "word", "cnt")


def _multiply_blocks(key: tuple, counts: pa.Table) -> pa.Table:
    """Compute shared word counts and dot products between two blocks of sources for one bucket of words."""
    words, sources = (
        counts[name].combine_chunks().dictionary_encode() for name in ("word", "source")
    )
    matrix = np.zeros((len(sources.dictionary), len(words.dictionary)))
    matrix[sources.indices.to_numpy(), words.indices.to_numpy()] = counts[
        "cnt"
    ].to_numpy()
    block_ids = np.empty(len(matrix), np.int64)
    block_ids[sources.indices.to_numpy()] = counts["block"].to_numpy()
    presence = np.sign(matrix)
    shared_counts = presence @ presence.T
    dot_products = matrix @ matrix.T
    is_assigned_pair = (block_ids[:, None] != block_ids) | (key[0] == key[1])
    a, b = np.nonzero(np.triu(shared_counts * is_assigned_pair, 1))
    names = sources.dictionary
    return pa.table(
        {
            "a": names.take(a),
            "b": names.take(b),
            "shared": shared_counts[a, b],
            "product": dot_products[a, b],
        }
    )


def compute_vocabulary_overlap(
    counts: DataFrame, sources_per_block: int = 64
) -> DataFrame:
    """Compute shared and exclusive word counts, Jaccard index and cosine similarity for each source pair.

    Multiplies the source-by-word matrix by its transpose in blocks of bounded size.
    """
    staged = stage(counts, n_sources=approx_count_distinct("source"))
    n_blocks = max(1, math.ceil(staged.metrics["n_sources"] / sources_per_block))
    n_buckets = compute_partition_count(
        counts.sparkSession, staged.count, COUNTS_PER_MATRIX
    )
    products = (
        staged.rows.withColumn("block", pmod(xxhash64("source"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumns(
            {
                "low": least("block", "partner"),
                "high": greatest("block", "partner"),
                "bucket": pmod(xxhash64("word"), n_buckets),
            }
        )
        .repartition(2 * n_buckets * n_blocks, "low", "high", "bucket")
        .groupBy("low", "high", "bucket")
        .applyInArrow(
            _multiply_blocks, "a string, b string, shared double, product double"
        )
        .groupBy(
            least("a", "b").alias("source_a"), greatest("a", "b").alias("source_b")
        )
        .agg(
            F.sum("shared").cast("long").alias("shared_words"),
            F.sum("product").alias("product"),
        )
    )
    summaries = staged.rows.groupBy("source").agg(
        count("*").alias("words"), sqrt(F.sum(F.pow("cnt", 2))).alias("norm")
    )
    shared_count = col("shared_words")
    return (
        build_source_pairs(summaries)
        .join(products, PAIR_KEYS, "left")
        .fillna(0, ["shared_words", "product"])
        .select(
            *PAIR_KEYS,
            shared_count,
            (col("words_a") - shared_count).alias("only_a"),
            (col("words_b") - shared_count).alias("only_b"),
            (shared_count / (col("words_a") + col("words_b") - shared_count)).alias(
                "jaccard"
            ),
            (col("product") / (col("norm_a") * col("norm_b"))).alias("cosine"),
        )
    )
