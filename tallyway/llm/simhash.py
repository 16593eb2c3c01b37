"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002; Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing", 2012.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_if,
    explode,
    floor,
    getbit,
    inline,
    lit,
    nvl,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tallyway.graph.groups import symmetrize_links, merge_groups
from tallyway.graph.local_groups import linked_groups
from tallyway.llm.buffers import (
    slice_by_weight,
    concat_ranges,
    split_batches_by_bytes,
    align_batches_by_key,
)
from tallyway.llm.documents import keep_representatives, select_utf8_texts
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import find_hot_keys, salted_join, prepare_for_skew_join

SEED = 42
SEGMENTS, SEGMENT_BITS = 2, 32
SHINGLES_PER_BATCH = 1 << 15
COMPARISONS_PER_BATCH = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a text, or 0 if it has no words.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, 1 << 22):
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": pa.array(fingerprints, pa.int64()),
            }
        )


def _hamming_ball_masks(max_distance: int) -> list[int]:
    """Return the nonzero XOR masks that flip at most half of `max_distance` bits in a segment."""
    radii = range(1, max_distance // SEGMENTS + 1)
    return [
        sum(1 << bit for bit in bits)
        for radius in radii
        for bits in combinations(range(SEGMENT_BITS), radius)
    ]


def _build_bucket_entries(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each fingerprint to one `bucket` per segment, marked as `stored`, and to the buckets it probes.

    Two fingerprints within `max_distance` differ by at most half of that in one of their two segments, so probing
    a Hamming ball of that radius finds them. Only the one with the greater segment value needs to probe.
    """
    bucket_keys = (
        shiftrightunsigned("fingerprint", segment * SEGMENT_BITS).bitwiseAND(
            (1 << SEGMENT_BITS) - 1
        )
        + (segment << SEGMENT_BITS)
        for segment in range(SEGMENTS)
    )
    index = fingerprints.select(
        "fingerprint", posexplode(array(*bucket_keys)).alias("segment", "bucket")
    )
    probes = (
        index.withColumn(
            "flips", explode(lit(np.array(_hamming_ball_masks(max_distance), np.int64)))
        )
        .filter(col("bucket").bitwiseXOR(col("flips")) < col("bucket"))
        .select(
            "fingerprint",
            "segment",
            col("bucket").bitwiseXOR(col("flips")).alias("bucket"),
        )
    )
    matched_probes = probes.join(
        prepare_for_skew_join(index.select("bucket").distinct()), "bucket", "left_semi"
    )
    return index.withColumn("stored", lit(True)).unionByName(
        matched_probes.withColumn("stored", lit(False))
    )


def _bits_outside_segment() -> Column:
    return F.filter(
        sequence(lit(0), lit(63)),
        lambda bit: floor(bit / SEGMENT_BITS) != col("segment"),
    )


def _split_buckets(entries: DataFrame, max_distance: int) -> DataFrame:
    """Split the `free` bits into `max_distance` + 1 bands and re-bucket the entries by each band.

    By the pigeonhole principle, two fingerprints within `max_distance` match on at least one band.
    """

    def build_sub_bucket(band: int) -> Column:
        band_bits = F.filter("free", lambda _, i: i % (max_distance + 1) == band)
        bit_values = transform(band_bits, lambda bit: getbit("fingerprint", bit))
        bucket = xxhash64("bucket", lit(band), bit_values)
        return struct(
            bucket.alias("bucket"), array_except("free", band_bits).alias("free")
        )

    return entries.select(
        "fingerprint",
        "stored",
        inline(array(*map(build_sub_bucket, range(max_distance + 1)))),
    )


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the full 64-bit Hamming distance between each entry and the fingerprints stored in its bucket.

    Yields spanning forest edges rather than all matching pairs.
    """
    for batch in align_batches_by_key(batches, "bucket"):
        buckets, fingerprints, is_stored = (
            batch[name].to_numpy(False) for name in ("bucket", "fingerprint", "stored")
        )
        stored_fingerprints = fingerprints[is_stored]
        stored_buckets = buckets[is_stored]
        starts = np.searchsorted(stored_buckets, buckets)
        counts = np.searchsorted(stored_buckets, buckets, "right") - starts
        for chunk in slice_by_weight(counts, COMPARISONS_PER_BATCH):
            pairs = np.stack(
                [
                    np.repeat(fingerprints[chunk], counts[chunk]),
                    stored_fingerprints[concat_ranges(starts[chunk], counts[chunk])],
                ]
            )
            matches = pairs[
                :,
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance,
            ]
            nodes, endpoints = np.unique(matches, return_inverse=True)
            roots = nodes[linked_groups(*endpoints.reshape(2, -1), len(nodes))]
            yield pa.record_batch({"src": nodes, "dst": roots}).filter(nodes != roots)


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges (`src`, `dst`) that give the same connected components as all pairs within `max_distance`.

    The input fingerprints must be distinct. A bucket that stores more than `max_bucket` of them, or receives more
    than that many probes per neighbouring bucket, is recursively split on additional bits before comparison.
    Splitting loses no pairs and bounds the work per task regardless of cluster density.
    """
    max_stored = max(max_bucket, 1 << max_distance)
    is_oversized = (col("n_stored") > max_stored) | (
        col("size") > max_stored * (1 + len(_hamming_ball_masks(max_distance)))
    )
    entries = _build_bucket_entries(fingerprints, max_distance)
    passes = []
    while not passes or passes[-1].metrics["crowded"]:
        staged_entries = stage(entries)
        bucket_sizes = staged_entries.rows.groupBy("bucket").agg(
            count_if("stored").alias("n_stored"), count("*").alias("size")
        )
        candidate_buckets = bucket_sizes.filter("n_stored > 0 AND size > 1").select(
            "bucket", is_oversized.alias("crowded")
        )
        passes.append(
            stage(
                staged_entries.rows.join(
                    prepare_for_skew_join(candidate_buckets), "bucket"
                ),
                crowded=count_if("crowded"),
            )
        )
        staged_entries.discard()
        oversized = passes[-1].rows.filter("crowded")
        if "free" not in oversized.columns:
            oversized = oversized.withColumn("free", _bits_outside_segment())
        entries = _split_buckets(oversized, max_distance)
    small_buckets = (
        staged.rows.filter("NOT crowded").select("bucket", "fingerprint", "stored")
        for staged in passes
    )
    by_bucket = (
        reduce(DataFrame.union, small_buckets)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    edges = materialize(
        by_bucket.mapInArrow(
            partial(_verify_buckets, max_distance=max_distance), "src long, dst long"
        )
    )
    for staged in passes:
        staged.discard()
    return edges


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 256,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint`, `component_id` and `component_size` per row.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words is a
    single shingle. Clusters are the connected components of fingerprints within Hamming distance `max_distance`,
    identified by their smallest `doc_id`. Null, empty and blank texts have fingerprint 0 and are clustered like
    any other. Tied SimHash bits are 0. Duplicate rows are preserved and counted. Rows with a null id are dropped.

    Only distinct fingerprints are searched, so exact duplicates add no search cost. `max_bucket` does not affect
    the result.
    """
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    hashed_docs = materialize(
        select_utf8_texts(docs).mapInArrow(
            fingerprint_fn, "doc_id long, fingerprint long"
        )
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n_rows")
        )
    )
    edges = find_spanning_links(
        fingerprints.select("fingerprint"), max_distance, max_bucket
    )
    # Use the fingerprint as the locality key (`quad`): a key range shares leading bits, so most edges stay within it.
    edges = symmetrize_links(
        edges.withColumns({"src_quad": col("src"), "dst_quad": col("dst")})
    )
    nodes = edges.select(
        col("src").alias("node_id"), col("src").alias("quad")
    ).distinct()
    groups = merge_groups(nodes, edges).select(
        col("node_id").alias("fingerprint"), "group"
    )
    grouped = materialize(
        fingerprints.join(groups, "fingerprint", "left").withColumn(
            "group", nvl("group", "fingerprint")
        )
    )
    aggregations = (
        F.min("first").alias("component_id"),
        F.sum("n_rows").alias("component_size"),
        count("*").alias("n"),
    )
    components = materialize(grouped.groupBy("group").agg(*aggregations))
    component_lookup = salted_join(
        grouped.select("fingerprint", "group"),
        components,
        "group",
        find_hot_keys(components, "group", "n"),
    )
    members = salted_join(
        hashed_docs,
        component_lookup,
        "fingerprint",
        find_hot_keys(fingerprints, "fingerprint", "n_rows"),
    )
    return members.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` cluster, preserving all columns of `docs`."""
    members = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    is_representative = col("doc_id") == col("component_id")
    return keep_representatives(
        docs, materialize(members.select("doc_id", is_representative.alias("kept")))
    )
