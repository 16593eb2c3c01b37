"""Queries that run the corpus operators with production settings on the tables in a data folder."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    asc_nulls_last,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    substring,
)

from tallyway.llm.exact_dedup import find_exact_duplicates
from tallyway.llm.language_id import identify_languages, train_language_model
from tallyway.llm.mixing import MixPlan, mix_sources
from tallyway.llm.neighbours import build_index, estimate_probes_for_recall, search
from tallyway.llm.packing import pack_documents
from tallyway.llm.quality import score_quality, train_quality_model
from tallyway.llm.simhash import find_near_duplicates
from tallyway.llm.suffix_dedup import remove_duplicate_substrings
from tallyway.llm.token_files import read_token_store, write_token_store
from tallyway.llm.tokens import resolve_tokenizer_path
from tallyway.plans.scratch import new_scratch_path
from tallyway.sources.tables import read_table

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
MAX_SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MAX_SOURCES = 100_000
NUM_NEIGHBOURS = 20
TARGET_RECALL = 0.97


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with a budget of 150% of the corpus word count, using each source at most twice.

    Weights cycle through 5, 2, 1 over the sources, sorted by code point with nulls last.
    """
    sources = (
        docs.select("source")
        .distinct()
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    weights = {
        row.source: weight for row, weight in zip(sources, cycle(SOURCE_WEIGHTS))
    }
    return mix_sources(docs, weights, budget=1.5, max_repeats=2)


def build_default_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences with the default tokenizer and sequence length."""
    return pack_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
        MAX_SEQUENCE_LENGTH,
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its position, token `ids` and their checksum."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    pieces = pieces.withColumn(
        "ids", substring("ids", 4 * col("offset") + 1, 4 * col("length"))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document's tokens in the packed sequences."""
    return explode_sequence_pieces(
        build_default_sequences(read_table(spark, folder, "documents"))
    ).drop("ids")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the default mix samples from each document."""
    allocations = build_default_mix(read_table(spark, folder, "documents")).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the bytes removed and kept per document after deduplicating substrings of 100 bytes or more."""
    n_removed = aggregate(
        "removed.length", lit(0).cast("long"), lambda acc, length: acc + length
    )
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents"), min_bytes=100
    ).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        array_size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    clusters = find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _assign_fold(5) == 0
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all documents through a token store and return their offsets, token counts and checksums."""
    store_path = new_scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, folder, "documents"),
        store_path,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _assign_fold(3) == 1
    model = train_quality_model(
        docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the nearest neighbours of each vector whose id is divisible by 20."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    index = build_index(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    return search(
        index,
        queries,
        NUM_NEIGHBOURS,
        estimate_probes_for_recall(index, queries, NUM_NEIGHBOURS, TARGET_RECALL),
    )
