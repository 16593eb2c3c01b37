"""Exact deduplication that shuffles a few bytes per document, and full text only for candidate duplicates.

Each partition (sender) sends its sorted, Golomb-coded fingerprints to the owner of each fingerprint range. Owners
reply with a bitmap of those received from multiple senders. Only candidates are shuffled and compared byte by byte.
Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems", 2013.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    conv,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    shiftright,
    struct,
    substring,
)

from tallyway.llm import golomb
from tallyway.llm.buffers import coalesce_batches, lengths_to_offsets, find_run_starts
from tallyway.llm.documents import (
    WHITE_SPACE,
    drop_null_ids,
    bloom_join,
    keep_representatives,
    text_or_empty,
    bloom_anti_join,
)
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import find_hot_keys, salted_join, get_shuffle_partitions

ROWS_PER_SENDER = 500_000
ROWS_PER_OWNER = 2_000_000
BYTES_PER_SALT = 1 << 18

_SENDERS = "doc_ids array<long>, copies array<long>, messages array<struct<owner: long, first: long, coded: binary>>"


def _normalise_texts(docs: DataFrame) -> DataFrame:
    body = reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_or_empty()
    )
    n_code_points = length(text_or_empty())
    return docs.select(
        col("doc_id").cast("long"),
        n_code_points.alias("n_points"),
        body.cast("binary").alias("body"),
    )


def _to_single_row_batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(items)], items)
            for name, items in columns.items()
        }
    )


def _encode_fingerprint_messages(
    batches: Iterator[pa.RecordBatch], per_owner: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per sender with its encoded `messages` and each fingerprint's `doc_ids` and count (`copies`)."""
    for batch in coalesce_batches(batches, ROWS_PER_SENDER):
        fingerprints, counts = np.unique(
            batch["fingerprint"].to_numpy(), return_counts=True
        )
        starts = find_run_starts(fingerprints // per_owner)
        encoded = pa.array(
            [golomb.encode(chunk) for chunk in np.split(fingerprints, starts[1:])]
        )
        messages = pa.StructArray.from_arrays(
            [fingerprints[starts] // per_owner, starts, encoded],
            ["owner", "first", "coded"],
        )
        yield _to_single_row_batch(
            doc_ids=batch.sort_by("fingerprint")["doc_id"],
            copies=pa.array(counts),
            messages=messages,
        )


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    decoded = [golomb.decode(message) for message in messages["coded"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        sender_counts[inverse] > 1,
        lengths_to_offsets([len(chunk) for chunk in decoded])[1:-1],
    )
    bitmaps = [np.packbits(mask).tobytes() for mask in duplicate_masks]
    return messages.select(["sender", "first"]).append_column(
        "bitmap", pa.array(bitmaps)
    )


def _decode_duplicate_bitmaps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, counts, responses in zip(
            batch["doc_ids"], batch["copies"], batch["answers"].to_pylist()
        ):
            counts = counts.values.to_numpy()
            is_candidate = counts > 1
            for response in responses:
                mask = np.unpackbits(np.frombuffer(response["bitmap"], np.uint8))
                is_candidate[response["first"] + np.flatnonzero(mask)] = True
            yield pa.record_batch(
                {"doc_id": doc_ids.values.filter(np.repeat(is_candidate, counts))}
            )


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int, owners: int
) -> DataFrame:
    """Return the `doc_id` of every row whose `fingerprint`, an integer below 2 ** `bits`, is not unique.

    The existing partitions of `fingerprints` act as senders, so only encoded fingerprints are shuffled. Each sender
    deduplicates locally, so a heavily duplicated text costs its owner at most one entry per sender.
    """
    encoded = fingerprints.mapInArrow(
        partial(_encode_fingerprint_messages, per_owner=-(-(1 << bits) // owners)),
        _SENDERS,
    )
    senders = materialize(encoded.withColumn("sender", monotonically_increasing_id()))
    by_owner = senders.select("sender", inline("messages")).groupBy("owner")
    responses = by_owner.applyInArrow(
        _build_duplicate_bitmaps, "sender long, first long, bitmap binary"
    )
    by_sender = materialize(
        responses.groupBy("sender").agg(
            collect_list(struct("first", "bitmap")).alias("answers")
        )
    )
    return (
        senders.drop("messages")
        .join(by_sender, "sender")
        .mapInArrow(_decode_duplicate_bitmaps, "doc_id long")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by their normalised bytes, with map-side aggregation and a salted join for hot keys."""
    normalised = stage(
        _normalise_texts(candidates).withColumn("text_sha256", sha2("body", 256))
    )
    keep_id = F.min(struct(-col("n_points"), "doc_id"))["doc_id"]
    groups = stage(
        normalised.rows.groupBy("text_sha256", col("body").alias("group_body")).agg(
            keep_id.alias("keep_id"),
            count("*").alias("group_size"),
            F.sum(length("body") + 100).alias("n_bytes"),
        )
    )
    hot_keys = find_hot_keys(
        groups.rows.filter("group_size > 1"), "text_sha256", "n_bytes", BYTES_PER_SALT
    )
    members = salted_join(normalised.rows, groups.rows, "text_sha256", hot_keys).filter(
        "body = group_body"
    )
    verified = materialize(
        members.select("doc_id", "keep_id", "group_size", "text_sha256")
    )
    normalised.discard()
    groups.discard()
    return verified


def find_exact_duplicates(docs: DataFrame, spare_bits: int = 12) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `text_sha256` of the normalised text for every row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts form
    one group. The text with the most code points is kept, with ties broken by smallest id. Repeated input rows are
    each counted and returned with the same result. Rows with a null id are dropped.

    Fingerprints have `spare_bits` more bits than are needed to number the rows, so about one unique text in
    2 ** `spare_bits` is a false positive that needs verifying. This affects performance only, not the result.
    """
    docs = drop_null_ids(docs).select("doc_id", "text")
    digests = stage(
        _normalise_texts(docs).select("doc_id", sha2("body", 256).alias("text_sha256"))
    )
    bits = min(60, digests.count.bit_length() + spare_bits)
    hash_prefix = conv(substring("text_sha256", 1, 15), 16, 10).cast("long")
    fingerprints = digests.rows.select(
        "doc_id", shiftright(hash_prefix, 60 - bits).alias("fingerprint")
    )
    owners = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(digests.count / ROWS_PER_OWNER),
    )
    candidates = materialize(find_duplicate_fingerprints(fingerprints, bits, owners))
    singletons = bloom_anti_join(digests.rows, candidates).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    combined = _verify_candidates(
        bloom_join(docs, candidates, "left_semi")
    ).unionByName(singletons)
    is_kept = col("doc_id") == col("keep_id")
    return combined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `find_exact_duplicates` group, preserving all columns."""
    return keep_representatives(
        docs,
        find_exact_duplicates(docs).filter("group_size > 1").select("doc_id", "kept"),
    )
