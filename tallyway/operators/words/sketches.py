"""Approximate word statistics using mergeable sketches."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from tallyway.functions.times import utc_date
from tallyway.operators.words.counting import remove_stopwords, tokenize
from tallyway.operators.words.sources import PAIR_KEYS, build_source_pairs

# 2**14 entries keep the standard error below 1% for both HyperLogLog and theta sketches.
SKETCH_BITS = 14


def _shard_id() -> Column:
    """Map partitions to 256 shards for a two-level merge, so no task receives a sketch from every partition."""
    return (spark_partition_id() % 256).alias("shard")


def build_daily_vocabulary_sketches(lines: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of words (at most 16 kB) per UTC date `arrived_on`."""
    return (
        tokenize(
            lines.select(
                utc_date("arrived_at").alias("arrived_on"), _shard_id(), "text"
            )
        )
        .groupBy("arrived_on", "shard")
        .agg(hll_sketch_agg(xxhash64("word"), SKETCH_BITS).alias("sketch"))
        .groupBy("arrived_on")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_vocabulary_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated number of distinct `words` from `start_date` to `end_date`, inclusive."""
    sketches_in_range = sketches.filter(col("arrived_on").between(start_date, end_date))
    return sketches_in_range.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("words")
    )


def estimate_vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct word counts. The unpartitioned window has only one row per day."""
    cumulative_window = Window.orderBy("arrived_on").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "arrived_on",
        hll_sketch_estimate("sketch").alias("day_words"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "words_to_date"
        ),
    )


def estimate_frequent_words(
    lines: DataFrame, stop_words: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find, in one pass, every word with at least `min_share` of all occurrences and none with less than half that.

    The frequent-items sketch is sized so that its error is always below a quarter of `min_share`.
    """
    max_items_tracked = lit(math.ceil(12 / min_share))
    tokens = remove_stopwords(tokenize(lines.select("text")), stop_words).select(
        "word", _shard_id()
    )
    sketch = call_function("approx_top_k_accumulate", col("word"), max_items_tracked)
    summary = (
        tokens.groupBy("shard")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        # On empty input, a grouped aggregate returns no rows, whereas a global sketch combine would fail.
        .groupBy(isnotnull("shard"))
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("n").alias("total_words"),
        )
    )
    estimates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    candidates = summary.select(
        inline(estimates).alias("word", "est_cnt"), "total_words"
    )
    return candidates.filter(col("est_cnt") >= 0.75 * min_share * col("total_words"))


def estimate_shared_vocabulary(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Estimate vocabulary union and intersection sizes for each source pair, using one theta sketch per source."""
    tokens = remove_stopwords(
        tokenize(lines.filter(isnotnull("source")).select("source", "text")), stop_words
    )
    sketches = (
        tokens.select("source", "word", _shard_id())
        .groupBy("source", "shard")
        .agg(theta_sketch_agg(xxhash64("word"), SKETCH_BITS).alias("sketch"))
        .groupBy("source")
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")), union_size
    )
    return build_source_pairs(sketches).select(
        *PAIR_KEYS,
        union_size.alias("union_words"),
        intersection_size.alias("shared_words")
    )
