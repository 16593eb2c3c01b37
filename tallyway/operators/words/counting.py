"""Counting and ranking words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tallyway.functions.text import normalize_token, utf16_sort_key, split_words
from tallyway.plans.ranking import add_running_totals, get_top_k_per_group
from tallyway.plans.scratch import stage

RANKING_SIZE = 20


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode the `text` column into one row per `word`, preserving the other columns."""
    return lines.withColumn("word", explode(split_words("text"))).drop("text")


def remove_stopwords(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose `word` exactly matches a stop word."""
    return df.join(stop_words.select("word"), "word", "left_anti").select(df.columns)


def count_tokens(tokens: DataFrame, *group_cols: str) -> DataFrame:
    """Count the occurrences of each word as `cnt`, grouped by `group_cols`."""
    return tokens.groupBy(*group_cols, "word").agg(count("*").alias("cnt"))


def word_count(
    lines: DataFrame, *group_cols: str, stop_words: DataFrame | None = None
) -> DataFrame:
    """Count the words in the `text` column, optionally per group and excluding stop words.

    Stop words are removed after aggregation, so even a large stop list never causes a shuffle of raw tokens.
    Spark pushes the anti join below the aggregation when the list is small enough to broadcast.
    """
    counts = count_tokens(tokenize(lines), *group_cols)
    return counts if stop_words is None else remove_stopwords(counts, stop_words)


def get_max_count_per_word(counts: DataFrame) -> DataFrame:
    """Return the maximum `cnt` for each word."""
    return counts.groupBy("word").agg(F.max("cnt").alias("cnt"))


def frequency_order() -> list[Column]:
    """Return sort columns for count descending, then word descending by code point."""
    return [desc("cnt"), desc("word")]


def ranking_order() -> list[Column]:
    """Return sort columns for published rankings: count descending, then word descending by UTF-16 code units."""
    return [desc("cnt"), utf16_sort_key("word").desc()]


def top_k(counts: DataFrame, k: int = RANKING_SIZE) -> DataFrame:
    """Return `position`, `cnt` and `word` for the top `k` words. Each task emits only its local top `k`."""
    entry = struct("cnt", utf16_sort_key("word").alias("key"), "word")
    return (
        counts.orderBy(*ranking_order())
        .limit(k)
        .agg(
            posexplode(sort_array(collect_list(entry), asc=False)).alias(
                "index", "entry"
            )
        )
        .select((col("index") + 1).alias("position"), "entry.cnt", "entry.word")
    )


def get_top_words_per_source(
    lines: DataFrame, stop_words: DataFrame, k: int = RANKING_SIZE
) -> DataFrame:
    """Return the `k` most frequent words for each non-null source."""
    counts = word_count(
        lines.filter(isnotnull("source")), "source", stop_words=stop_words
    )
    return get_top_k_per_group(counts, ["source"], frequency_order(), k).select(
        "source", "position", "word", "cnt"
    )


def compute_frequency_ranks(counts: DataFrame) -> DataFrame:
    """Rank all words by frequency, adding the cumulative count and cumulative share of occurrences."""
    staged = stage(counts, total=F.sum("cnt"))
    ranked = add_running_totals(
        staged.rows, frequency_order(), position=lit(1), covered=col("cnt")
    )
    return ranked.withColumn(
        "covered_share", col("covered") / lit(staged.metrics["total"])
    )


def count_normalized_words(documents: DataFrame, group_col: str) -> DataFrame:
    """Count words per group, merging spellings that differ only in case or surrounding punctuation.

    Tokens are counted first, so each spelling is normalized once per group rather than once per occurrence.
    """
    return (
        word_count(documents, group_col)
        .select(
            group_col,
            col("word").alias("spelling"),
            "cnt",
            explode(array(normalize_token("word"))).alias("word"),
        )
        .filter(col("word") != "")
        .groupBy(group_col, "word")
        .agg(
            F.sum("cnt").alias("cnt"),
            count("*").alias("n_spellings"),
            F.max(struct("cnt", "spelling")).spelling.alias("top_spelling"),
        )
    )
