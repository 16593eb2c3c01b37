"""Word count and text analysis queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyway.functions.arrays import join_ids
from tallyway.operators.words import (
    corpora,
    counting,
    files,
    neighbours,
    sketches,
    sources,
)
from tallyway.operators.words.totals import WordTotals
from tallyway.plans.scratch import new_scratch_path
from tallyway.queries.inputs import load_text_and_stop_words, text_lines
from tallyway.sources.count_files import parse_counts
from tallyway.sources.tables import read_table, repartition_small_scan


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each word."""
    return counting.word_count(text_lines(spark, folder))


def top_common_words(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the words found in both corpora by the larger of their two counts."""
    return corpora.top_common_words(*load_text_and_stop_words(spark, folder))


def top_common_words_by_min(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the words found in both corpora by the smaller of their two counts."""
    return corpora.top_common_words(
        *load_text_and_stop_words(spark, folder), score="min"
    )


def corpus_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each word per corpus and label which corpora contain it."""
    return corpora.count_corpus_words(
        *load_text_and_stop_words(spark, folder)
    ).withColumn("found_in", corpora.found_in())


def distinctive_corpus_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words that are significantly more frequent in one corpus than in the other."""
    return corpora.find_distinctive_words(
        corpora.count_corpus_words(*load_text_and_stop_words(spark, folder))
    )


def top_words_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the most frequent words per source."""
    return counting.get_top_words_per_source(*load_text_and_stop_words(spark, folder))


def top_common_words_per_source_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the words common to each pair of sources."""
    return sources.get_top_common_words_per_pair(
        sources.count_words_by_source(*load_text_and_stop_words(spark, folder))
    )


def words_common_to_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find the words that appear in every source."""
    return sources.find_words_in_all_sources(
        sources.count_words_by_source(*load_text_and_stop_words(spark, folder))
    )


def source_vocabulary_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute vocabulary similarity for each pair of sources."""
    return sources.compute_vocabulary_overlap(
        sources.count_words_by_source(*load_text_and_stop_words(spark, folder))
    )


def folded_word_count_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Count words in documents per language, ignoring case and surrounding punctuation."""
    documents = repartition_small_scan(
        read_table(spark, folder, "documents"), "doc_id", long_rows=True
    )
    return counting.count_normalized_words(
        documents.fillna("unknown", ["lang"]), "lang"
    )


def word_frequency_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative share of tokens at each rank."""
    return counting.compute_frequency_ranks(word_count(spark, folder))


def word_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bigrams (consecutive word pairs within a file)."""
    return neighbours.consecutive_pairs(read_table(spark, folder, "text_lines"))


def word_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of nearby words."""
    lines, stop_words = (
        read_table(spark, folder, name) for name in ("text_lines", "stop_words")
    )
    return neighbours.cooccurrence(lines, stop_words)


def inverted_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write an inverted index mapping words to files and line numbers, and return its postings."""
    lines, stop_words = (
        read_table(spark, folder, name) for name in ("text_lines", "stop_words")
    )
    path = new_scratch_path(spark, "word-index")
    summary = files.write_index(files.postings(lines, stop_words), path)
    postings_by_file = files.merge_postings_by_file(
        files.read_index(spark, path), summary
    )
    return postings_by_file.withColumn("line_nos", join_ids(col("line_nos")))


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten keywords per file by TF-IDF score."""
    return files.extract_file_keywords(*load_text_and_stop_words(spark, folder))


def stop_list_review(spark: SparkSession, folder: str) -> DataFrame:
    """Report usage of each stop word and suggest unlisted words with high document frequency."""
    return files.assess_stop_list(*load_text_and_stop_words(spark, folder))


def upsert_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the totals table from the saved counts, then upsert the word counts from the text."""
    totals = WordTotals(spark, new_scratch_path(spark, "word-totals"))
    totals.start_from(parse_counts(read_table(spark, folder, "count_lines")).pairs)
    totals.merge(text_lines(spark, folder), "text_lines")
    return totals.read()


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily vocabulary sketches and use them to estimate vocabulary growth."""
    path = new_scratch_path(spark, "vocabulary-sketches")
    sketches.build_daily_vocabulary_sketches(text_lines(spark, folder)).write.parquet(
        path
    )
    return sketches.estimate_vocabulary_growth(spark.read.parquet(path))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (words making up at least 0.1% of tokens) without counting every word."""
    return sketches.estimate_frequent_words(*load_text_and_stop_words(spark, folder))


def approx_shared_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the shared vocabulary size for each pair of sources, using one sketch per source."""
    return sketches.estimate_shared_vocabulary(*load_text_and_stop_words(spark, folder))
