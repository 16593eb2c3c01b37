"""Batch jobs for text files and saved word count files."""

from pyspark.sql import DataFrame, SparkSession

from tallyway import filesystem
from tallyway.operators.words.corpora import (
    common_words,
    count_corpus_words,
    tag_corpora,
)
from tallyway.operators.words.counting import (
    RANKING_SIZE,
    get_max_count_per_word,
    top_k,
    word_count,
)
from tallyway.plans.scratch import materialize
from tallyway.sinks.lines import write_counts, write_ranking
from tallyway.sinks.quarantine import report_rejected
from tallyway.sources.count_files import ParsedCounts, read_counts
from tallyway.sources.text_files import read_stopwords, read_text


def _check_output_not_exists(spark: SparkSession, output: str) -> None:
    if filesystem.exists(spark, output):
        raise FileExistsError(f"output folder {output} already exists")


def _read_common_words(
    spark: SparkSession, first: str, second: str, stop_list: str, score: str
) -> DataFrame:
    lines = tag_corpora(read_text(spark, first), read_text(spark, second))
    return common_words(
        count_corpus_words(lines, read_stopwords(spark, stop_list)), score
    )


def _write_ranking(counts: DataFrame, k: int, output: str) -> DataFrame:
    ranking = materialize(top_k(counts, k))
    write_ranking(ranking, output)
    return ranking


def count_words(spark: SparkSession, text: str, output: str) -> None:
    """Count the words in text files and write the counts, sorted by word, to a new directory."""
    _check_output_not_exists(spark, output)
    write_counts(word_count(read_text(spark, text)), output)


def rank_common_words(
    spark: SparkSession,
    first: str,
    second: str,
    stop_list: str,
    output: str,
    k: int = RANKING_SIZE,
    score: str = "max",
) -> DataFrame:
    """Write the top `k` words common to two corpora to a new directory.

    Counting and ranking run as one query plan, so an interrupted run leaves no intermediate output for a rerun to read.
    """
    _check_output_not_exists(spark, output)
    return _write_ranking(
        _read_common_words(spark, first, second, stop_list, score), k, output
    )


def save_common_words(
    spark: SparkSession,
    first: str,
    second: str,
    stop_list: str,
    output: str,
    score: str = "max",
) -> None:
    """Write all words common to two corpora as count files, overwriting existing output."""
    write_counts(
        _read_common_words(spark, first, second, stop_list, score), output, replace=True
    )


def rank_saved_counts(
    spark: SparkSession,
    counts: str,
    output: str,
    k: int = RANKING_SIZE,
    rejected: str | None = None,
) -> DataFrame:
    """Rank the words in saved count files by their maximum count and write the top `k` to a new directory."""
    _check_output_not_exists(spark, output)
    parsed = read_counts(spark, counts)
    report_rejected(parsed.rejected, "count lines", rejected)
    return _write_ranking(get_max_count_per_word(parsed.pairs), k, output)


def write_compacted(parsed: ParsedCounts, output: str, rejected: str | None) -> None:
    """Write each word's maximum count as sorted count files in a new directory."""
    _check_output_not_exists(parsed.pairs.sparkSession, output)
    report_rejected(parsed.rejected, "count lines", rejected)
    write_counts(get_max_count_per_word(parsed.pairs), output)


def compact_counts(
    spark: SparkSession, counts: str, output: str, rejected: str | None = None
) -> None:
    """Compact count files into one sorted dataset, keeping each word's maximum count."""
    write_compacted(read_counts(spark, counts), output, rejected)


def write_count_table(parsed: ParsedCounts, output: str, rejected: str | None) -> None:
    """Write the valid (word, count) pairs as a Parquet table in a new directory."""
    _check_output_not_exists(parsed.pairs.sparkSession, output)
    report_rejected(parsed.rejected, "count lines", rejected)
    parsed.pairs.write.parquet(output)


def load_counts(
    spark: SparkSession, counts: str, output: str, rejected: str | None = None
) -> None:
    """Load count files into a typed Parquet table in a new directory."""
    write_count_table(read_counts(spark, counts), output, rejected)
