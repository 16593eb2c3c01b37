"""Word frequency comparisons between two corpora."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from tallyway.operators.words.counting import (
    RANKING_SIZE,
    remove_stopwords,
    tokenize,
    top_k,
)
from tallyway.plans.scratch import stage

SCORE_FUNCTIONS = {"max": greatest, "min": least}

# Chi-squared critical value for one degree of freedom at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83


def tag_corpora(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Union two corpora, tagging their rows with `corpus` 1 and 2 respectively."""
    return first_df.withColumn("corpus", lit(1)).unionByName(
        second_df.withColumn("corpus", lit(2))
    )


def count_by_corpus(tokens: DataFrame) -> DataFrame:
    """Count each word per corpus as `cnt_1` and `cnt_2`, using a single shuffle and no join."""
    return tokens.groupBy("word").agg(
        *(count_if(col("corpus") == i).alias(f"cnt_{i}") for i in (1, 2))
    )


def count_corpus_words(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count words per corpus in the lines tagged `corpus` 1 or 2, excluding stop words."""
    return remove_stopwords(
        count_by_corpus(tokenize(lines.filter(col("corpus").isin(1, 2)))), stop_words
    )


def found_in() -> Column:
    """Label a `count_corpus_words` row as occurring in the `first` corpus, the `second` or `both`."""
    return (
        when(col("cnt_2") == 0, "first")
        .when(col("cnt_1") == 0, "second")
        .otherwise("both")
    )


def common_words(counts: DataFrame, score: str = "max") -> DataFrame:
    """Return the words found in both corpora. `cnt` is the larger (`max`) or smaller (`min`) of the two counts."""
    if score not in SCORE_FUNCTIONS:
        raise ValueError(
            f"score must be one of {sorted(SCORE_FUNCTIONS)}, not {score!r}"
        )
    return counts.filter("cnt_1 > 0 and cnt_2 > 0").select(
        "word", SCORE_FUNCTIONS[score]("cnt_1", "cnt_2").alias("cnt")
    )


def top_common_words(
    lines: DataFrame, stop_words: DataFrame, k: int = RANKING_SIZE, score: str = "max"
) -> DataFrame:
    """Return the top `k` words found in both corpora, given the output of `tag_corpora`."""
    return top_k(common_words(count_corpus_words(lines, stop_words), score), k)


def find_distinctive_words(
    counts: DataFrame, min_score: float = SIGNIFICANCE_THRESHOLD
) -> DataFrame:
    """Find words that are significantly more frequent in one corpus, using Dunning's log-likelihood ratio (1993)."""
    staged = stage(counts, cnt_1=F.sum("cnt_1"), cnt_2=F.sum("cnt_2"))
    corpus_sizes = {
        name: float(staged.metrics[name] or 0) for name in ("cnt_1", "cnt_2")
    }

    def expected_count(name: str) -> Column:
        return try_divide(
            corpus_sizes[name] * (col("cnt_1") + col("cnt_2")),
            lit(sum(corpus_sizes.values())),
        )

    def log_likelihood_term(name: str) -> Column:
        return when(
            col(name) > 0, col(name) * log(col(name) / expected_count(name))
        ).otherwise(0.0)

    scored = staged.rows.select(
        "word",
        "cnt_1",
        "cnt_2",
        (2 * (log_likelihood_term("cnt_1") + log_likelihood_term("cnt_2"))).alias(
            "score"
        ),
        when(col("cnt_1") > expected_count("cnt_1"), 1).otherwise(2).alias("corpus"),
    )
    return scored.filter(col("score") >= min_score)
