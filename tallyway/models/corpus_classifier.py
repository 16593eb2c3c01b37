"""Multinomial naive Bayes classifier that assigns each file to one of two corpora."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, when

from tallyway.operators.words.corpora import count_corpus_words
from tallyway.operators.words.counting import word_count
from tallyway.plans.scratch import stage
from tallyway.plans.skew import find_hot_keys, salted_join


def fit_word_weights(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute each training word's `weight` (Laplace-smoothed log odds for corpus 1) and `occurrences`."""
    counts = stage(
        count_corpus_words(lines, stop_words),
        cnt_1=F.sum("cnt_1"),
        cnt_2=F.sum("cnt_2"),
    )
    log_prob_1, log_prob_2 = (
        log(
            (col(count_col) + 1)
            / (lit(counts.metrics[count_col]).cast("long") + counts.count)
        )
        for count_col in ("cnt_1", "cnt_2")
    )
    occurrences = col("cnt_1") + col("cnt_2")
    return counts.rows.select(
        "word",
        (log_prob_1 - log_prob_2).alias("weight"),
        occurrences.alias("occurrences"),
    )


def classify_files(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each file's total `log_odds` and `predicted` corpus. Out-of-vocabulary words are ignored."""
    weighted_counts = salted_join(
        word_count(lines, "file_id"),
        weights,
        "word",
        find_hot_keys(weights, "word", "occurrences"),
    )
    scores = weighted_counts.groupBy("file_id").agg(
        F.sum(col("cnt") * col("weight")).alias("log_odds")
    )
    files = (
        lines.select("file_id")
        .distinct()
        .join(scores, "file_id", "left")
        .fillna(0.0, ["log_odds"])
    )
    return files.withColumn("predicted", when(col("log_odds") >= 0, 1).otherwise(2))
