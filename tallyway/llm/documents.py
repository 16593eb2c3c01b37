"""Helpers for reading documents and filtering them by id without shuffling the text of non-matching rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    getbit,
    length,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from tallyway.plans.ranking import get_first_per_group
from tallyway.plans.skew import prepare_for_skew_join

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"
FILTER_BITS_PER_ID = 32
MAX_FILTER_BITS = 1 << 28


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`."""
    return docs.filter(col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` as UTF-8 bytes, dropping null ids and treating null text as empty."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into possible matches and definite non-matches for `ids`, using a single-hash Bloom filter.

    `ids` should be materialised. The filter is broadcast in pages and capped at `MAX_FILTER_BITS` (32 MB). Beyond
    a few hundred million ids it saturates, and more false positives reach the downstream exact join.
    """
    n_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_ID * (ids.count() + 1))
    position = pmod(xxhash64(col("doc_id").cast("long")), lit(n_bits)) + 1
    page = bitmap_bucket_number(position).alias("page")
    bit = bitmap_bit_position(position)
    pages = ids.groupBy(page).agg(bitmap_construct_agg(bit).alias("bits"))
    probed = docs.select(struct("*").alias("row"), page, bit.alias("bit")).join(
        broadcast(pages), "page", "left"
    )
    byte = conv(F.hex(substring("bits", shiftright("bit", 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    might_match = getbit(byte, col("bit") % 8).eqNullSafe(1)
    return probed.filter(might_match).select("row.*"), probed.filter(
        ~might_match
    ).select("row.*")


def bloom_join(docs: DataFrame, small_df: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or semi join on `doc_id`, shuffling only the documents that pass the Bloom filter."""
    return split_by_bloom_filter(docs, small_df)[0].join(small_df, "doc_id", how)


def bloom_anti_join(docs: DataFrame, small_df: DataFrame) -> DataFrame:
    """Anti join on `doc_id`, shuffling only the documents that pass the Bloom filter."""
    candidates, unmatched = split_by_bloom_filter(docs, small_df)
    return unmatched.unionByName(candidates.join(small_df, "doc_id", "left_anti"))


def keep_representatives(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return all ungrouped documents, plus one row for each id that `members` (`doc_id`, `kept`) marks as kept.

    If several rows share a kept id, the longest text is retained, with ties broken by ascending text order.
    """
    docs = drop_null_ids(docs)
    kept_rows = bloom_join(docs, members.filter("kept"), "left_semi").select(
        "doc_id", struct("*").alias("row")
    )
    deduplicated = get_first_per_group(
        kept_rows, ["doc_id"], length("row.text").desc(), "row.text"
    ).select("row.*")
    return bloom_anti_join(docs, members).unionByName(deduplicated)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, balanced: bool
) -> DataFrame:
    """Sample at most `max_rows` documents by id hash, returning `doc_id`, UTF-8 `text` and `label`.

    `labels` has `doc_id` and `label`; rows with a null in either are ignored. If `balanced`, labels are sampled
    about equally, as far as the rarer classes allow. Duplicate ids resolve to their smallest label and text.
    """
    labels = labels.select("doc_id", "label").dropna()
    sort_key = shiftrightunsigned(xxhash64("doc_id", lit("training")), 1).cast("double")
    if balanced:
        labels = labels.join(
            prepare_for_skew_join(labels.groupBy("label").count()), "label"
        )
        sort_key = sort_key * col("count")
    sampled = (
        labels.orderBy(sort_key, "doc_id", "label")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    return get_first_per_group(
        select_utf8_texts(docs).join(broadcast(sampled), "doc_id"),
        ["doc_id"],
        "label",
        "text",
    )
