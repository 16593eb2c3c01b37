"""Pipeline from raw documents to packed training sequences: language filtering, deduplication, mixing and packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the `documents` schema; any extra column is dropped, regardless of its name. Every stage drops rows with a null
id, processes texts of any length without truncation, passes through null `lang`, `source` and `n_chars`, and
returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyway.llm.documents import drop_null_ids, bloom_anti_join
from tallyway.llm.exact_dedup import drop_exact_duplicates
from tallyway.llm.language_id import (
    UNDETERMINED_LANGUAGE,
    identify_languages,
    train_language_model,
)
from tallyway.llm.queries import (
    explode_sequence_pieces,
    build_default_mix,
    build_default_sequences,
)
from tallyway.llm.simhash import drop_near_duplicates
from tallyway.plans.scratch import materialize, stage_result
from tallyway.sources.tables import read_table

# Spark's default of 64 MB per Arrow batch uses hundreds of megabytes of off-heap memory per executor.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "2m"


def _prepare_stage_input(docs: DataFrame) -> DataFrame:
    """Drop null ids and extra columns. Also lowers the session's Arrow batch size unless it is already configured."""
    conf = docs.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, BATCH_SIZE))
    return drop_null_ids(docs).select("doc_id", "text", "lang", "source", "n_chars")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters (including null and empty texts) or whose language is ambiguous.

    The model is trained on the input's `lang` column; if no document is labelled, all documents are dropped.
    Duplicate rows are either all kept or all dropped.
    """
    docs = _prepare_stage_input(docs)
    predictions = identify_languages(docs, train_language_model(docs))
    rejected_ids = predictions.filter(
        (col("lang_pred") == UNDETERMINED_LANGUAGE) | col("ambiguous")
    ).select("doc_id")
    return bloom_anti_join(docs, materialize(rejected_ids))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row: the longest text, then the smallest id.

    Null, empty and blank texts are treated as duplicates of each other.
    """
    return drop_exact_duplicates(_prepare_stage_input(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row per cluster: the one with the smallest id.

    Documents are clustered when the SimHashes of their 3-word shingles are within Hamming distance 3.
    Null, empty and blank texts share a fingerprint.
    """
    return drop_near_duplicates(
        _prepare_stage_input(docs), shingle_words=3, max_distance=3
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with the default source mix. Each appears zero, one or two times under its original id.

    Texts without words are never sampled. Duplicate input rows count once, and null is treated as its own source.
    """
    docs = _prepare_stage_input(docs)
    return build_default_mix(docs).whole_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return one row per piece with its token `ids`.

    A null or empty text produces only the end-of-document token.
    """
    return explode_sequence_pieces(build_default_sequences(_prepare_stage_input(docs)))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_result = None
    for _, stage_fn in STAGES:
        result = stage_result(partial(stage_fn, spark, docs, sf_dir))
        if previous_result:
            previous_result.discard()
        docs, previous_result = result.rows, result
    return docs
