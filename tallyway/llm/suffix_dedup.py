"""Exact substring deduplication using LSM-style levels of sparse suffix arrays.

1. Build a sparse suffix array per batch of text and hash-partition it into shards by seed. An array is split into
   at most a few thousand partitions; intermediate shuffles merge those for a shard range and repartition them.
2. Each shard looks up the batches in its levels one at a time, merging levels of similar size as it goes. Windows
   around matching seeds are duplicate candidates (`suspects`). All others are unique and need no further checks.
3. Group the candidates' bytes by seed and compare them to determine exactly which windows are first occurrences.
4. The remaining candidates are duplicates; remove the bytes they cover.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyway.llm.buffers import (
    buffers_to_binary,
    slice_by_weight,
    binary_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches_by_bytes,
    align_batches_by_key,
)
from tallyway.llm.documents import bloom_join, split_by_bloom_filter, select_utf8_texts
from tallyway.llm.model_files import load_model, save_model
from tallyway.llm.suffix_arrays import (
    SEED_BYTES,
    SuffixArray,
    covered,
    insert,
    merge,
    scan_adjacent_suffixes,
    iter_minimizer_runs,
    sliding_byte_view,
)
from tallyway.plans.scratch import Staged, materialize, stage
from tallyway.plans.skew import broadcast_if_small, get_shuffle_partitions
from tallyway.session import session_settings

TEXT_BYTES_PER_SHARD = 16 << 20
SLICE_BYTES = 1 << 20
WINDOWS_PER_COMPARISON = 1 << 16
# Each pass extends the seed of an oversized bucket until at most this many adjacent windows share it.
FRAGMENT_SPLIT_WIDTHS = (16, 4, 1)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SPAN_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("count", pa.int64())]
)
_RECORD_ARROW_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("rank", pa.int64()),
        ("suffixes", pa.list_(pa.binary())),
        ("suspects", pa.list_(_SPAN_TYPE)),
    ]
)
_RECORD_SPARK_SCHEMA = from_arrow_schema(_RECORD_ARROW_SCHEMA)
_CLEANED_SCHEMA = (
    "doc_id long, removed array<struct<start: long, length: long>>, kept binary"
)
_SHARD_HASH_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=SEED_BYTES // 8, dtype=np.uint64
) | np.uint64(1)


def _merge_adjacent_spans(
    doc_id: np.ndarray, start: np.ndarray, count: np.ndarray
) -> pa.StructArray:
    """Merge adjacent spans within each document. The input spans may be disjoint or exact duplicates."""
    order = np.lexsort((start, doc_id))
    doc_id, start, end = doc_id[order], start[order], (start + count)[order]
    group_starts = np.flatnonzero(
        np.append(len(order) > 0, (doc_id[1:] != doc_id[:-1]) | (start[1:] > end[:-1]))
    )
    columns = (
        doc_id[group_starts],
        start[group_starts],
        np.maximum.reduceat(end, group_starts) - start[group_starts],
    )
    return pa.StructArray.from_arrays(
        [column.astype(np.int64) for column in columns], fields=list(_SPAN_TYPE)
    )


def _build_records(
    array_records: list[dict], shard: int, candidates: list[pa.StructArray]
) -> pa.Table:
    """Build a table with one record per packed suffix array, plus one holding the candidate spans."""
    spans = pa.concat_arrays([pa.array([], _SPAN_TYPE), *candidates])
    span_record = pa.table(
        [[shard], [None], [None], pa.ListArray.from_arrays([0, len(spans)], spans)],
        schema=_RECORD_ARROW_SCHEMA,
    )
    return pa.concat_tables(
        [pa.Table.from_pylist(array_records, _RECORD_ARROW_SCHEMA), span_record]
    )


def _extract_candidate_spans(records: pa.Table) -> list[pa.StructArray]:
    return pc.list_flatten(records["suspects"]).cast(_SPAN_TYPE).chunks


def _deal(
    arrays: list[SuffixArray],
    candidates: list[pa.StructArray],
    shards: int,
    stride: int,
) -> pa.Table:
    """Merge suffix arrays and partition them into one record per range of `stride` shards, keyed by its first shard.

    Each seed is emitted only once, so a frequent substring does not skew its shard.
    """
    distinct, duplicates = scan_adjacent_suffixes(merge(*arrays))
    shard_ids = (
        distinct.seed.view(np.uint64).reshape(len(distinct.seed), -1)
        @ _SHARD_HASH_MULTIPLIERS
        >> np.uint64(32)
    ) % shards
    partition_keys = shard_ids - shard_ids % stride
    order = np.argsort(partition_keys, kind="stable")
    partitions = np.split(order, find_run_starts(partition_keys[order])[1:])
    array_records = [
        {"shard": int(partition_keys[rows[0]]), "suffixes": distinct.take(rows).pack()}
        for rows in partitions
    ]
    return _build_records(
        array_records,
        int(shard_ids.sum() % shards),
        [*candidates, _merge_adjacent_spans(*duplicates[1:])],
    )


def _index_batches(
    batches: Iterator[pa.RecordBatch],
    window: int,
    batch_bytes: int,
    shards: int,
    stride: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, batch_bytes):
        (data, offsets), doc_ids = (
            binary_to_buffers(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        valid_starts = covered(
            offsets[:-1], (np.diff(offsets) - window + 1).clip(0), len(data)
        )
        arrays, candidates = [], []
        for starts, counts, seed_offsets in iter_minimizer_runs(
            data, valid_starts, window
        ):
            rows = np.searchsorted(offsets, starts, "right") - 1
            suffixes = SuffixArray(
                sliding_byte_view(data, f"S{SEED_BYTES}")[seed_offsets],
                doc_ids[rows],
                starts - offsets[rows],
                counts,
            )
            distinct, duplicates = scan_adjacent_suffixes(merge(suffixes))
            arrays.append(distinct)
            candidates.append(_merge_adjacent_spans(*duplicates[1:]))
        if arrays:
            yield from _deal(arrays, candidates, shards, stride).to_batches()


def _reshuffle_records(
    records: DataFrame, shards: int, input_stride: int, output_stride: int
) -> DataFrame:
    """Repartition records from ranges of `input_stride` shards into ranges of `output_stride` shards.

    The grouping key is salted so that each group receives about one shard's worth of data.
    """

    def repartition_group(group: pa.Table) -> pa.Table:
        arrays = [
            SuffixArray.unpack(columns)
            for columns in group["suffixes"].drop_null().to_pylist()
        ]
        return (
            _deal(arrays, _extract_candidate_spans(group), shards, output_stride)
            if arrays
            else group
        )

    return records.groupBy(
        "shard", pmod(xxhash64("suffixes"), lit(input_stride))
    ).applyInArrow(repartition_group, _RECORD_SPARK_SCHEMA)


def deal_suffixes(
    texts: DataFrame, window: int, batch_bytes: int, shards: int, fan_out: int
) -> DataFrame:
    """Build suffix arrays for UTF-8 texts and return them as records keyed by `shard`, with any candidates found.

    With millions of shards, a batch would have at most about one suffix per shard. An array is therefore split
    into at most `fan_out` partitions at a time, at the cost of one extra shuffle per additional factor of
    `fan_out` in `shards`.
    """
    strides = [1]
    while strides[0] * fan_out < shards:
        strides.insert(0, strides[0] * fan_out)
    index_fn = partial(
        _index_batches,
        window=window,
        batch_bytes=batch_bytes,
        shards=shards,
        stride=strides[0],
    )
    records = texts.mapInArrow(index_fn, _RECORD_SPARK_SCHEMA)
    for input_stride, output_stride in pairwise(strides):
        records = _reshuffle_records(records, shards, input_stride, output_stride)
    return records


def _update_shard(records: pa.Table, remember: bool) -> pa.Table:
    """Insert the new batches (records with a null rank) into a shard's levels.

    Returns the candidate spans and, if `remember` is set, the changed levels. A level removed by a merge is
    returned as a tombstone with null `suffixes`.
    """
    ranks = records["rank"].to_pylist()
    packed = records["suffixes"]
    old_levels = {
        rank: SuffixArray.unpack(packed[row].as_py())
        for row, rank in enumerate(ranks)
        if rank
    }
    levels, matches = dict(old_levels), []
    for rank, columns in zip(ranks, packed):
        if not rank and columns.is_valid:
            matches += [
                match[1:]
                for match in insert(levels, SuffixArray.unpack(columns.as_py()))
                if len(match.seed)
            ]
    candidates = _extract_candidate_spans(records)
    if matches:
        candidates.append(_merge_adjacent_spans(*map(np.concatenate, zip(*matches))))
    shard = records["shard"][0].as_py()
    changed_ranks = [
        rank
        for rank in {*old_levels, *levels}
        if remember and levels.get(rank) is not old_levels.get(rank)
    ]
    array_records = [
        {
            "shard": shard,
            "rank": r,
            "suffixes": levels[r].pack() if r in levels else None,
        }
        for r in changed_ranks
    ]
    return _build_records(array_records, shard, candidates)


def _is_first_occurrence(values: pa.Array) -> np.ndarray:
    codes = values.dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _spans_to_mask(spans: pa.ListArray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Convert per-text `spans` to a boolean mask of window start positions in the concatenated texts."""
    rows = pc.list_parent_indices(spans).to_numpy()
    starts, counts = (field.to_numpy() for field in spans.flatten().flatten())
    counts = np.minimum(counts, np.diff(offsets)[rows] - window + 1 - starts).clip(0)
    return covered(offsets[rows] + starts, counts, offsets[-1])


def _fragments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the `bytes` and seed offset (`lead`) of each run of candidate windows, deduplicated per output batch."""
    for batch in split_batches_by_bytes(batches, SLICE_BYTES):
        batch = batch.sort_by("doc_id")
        (data, offsets), doc_ids = (
            binary_to_buffers(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        for starts, counts, seed_offsets in iter_minimizer_runs(
            data, _spans_to_mask(batch["suspects"], offsets, window), window
        ):
            rows = np.searchsorted(offsets, starts, "right") - 1
            lengths = counts + window - 1
            content = buffers_to_binary(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
            columns = {
                "doc_id": doc_ids[rows],
                "start": starts - offsets[rows],
                "lead": seed_offsets - starts,
                "bytes": content,
            }
            yield pa.record_batch(columns).filter(_is_first_occurrence(content))


def _iter_first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans of first-occurrence windows. Fragments must be sorted by `bucket`, `doc_id` and `start`."""
    for batch in align_batches_by_key(batches, "bucket"):
        batch = batch.filter(_is_first_occurrence(batch["bytes"]))
        data, offsets = binary_to_buffers(batch["bytes"])
        doc_ids, starts, buckets = (
            batch[name].to_numpy() for name in ("doc_id", "start", "bucket")
        )
        counts = np.diff(offsets) - window + 1
        bucket_sizes = np.diff(find_run_starts(buckets), append=len(batch))
        is_singleton = np.repeat(bucket_sizes == 1, bucket_sizes)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": starts, "count": counts}
        ).filter(is_singleton)
        counts[is_singleton], bucket_offsets = 0, lengths_to_offsets(bucket_sizes)
        for chunk in slice_by_weight(
            np.add.reduceat(counts, bucket_offsets[:-1]), WINDOWS_PER_COMPARISON
        ):
            rows = np.arange(bucket_offsets[chunk.start], bucket_offsets[chunk.stop])
            positions = concat_ranges(offsets[rows], counts[rows])
            rows = np.repeat(rows, counts[rows])
            content = pa.py_buffer(sliding_byte_view(data, f"S{window}")[positions])
            is_first = _is_first_occurrence(
                pa.Array.from_buffers(
                    pa.binary(window), len(positions), [None, content]
                )
            )
            positions = positions[is_first]
            rows = rows[is_first]
            spans = _merge_adjacent_spans(
                doc_ids[rows],
                starts[rows] + positions - offsets[rows],
                np.ones_like(positions),
            )
            yield pa.RecordBatch.from_struct_array(spans)


def _split_fragments(fragments: DataFrame, window: int, width: int) -> DataFrame:
    """Split fragments into runs of at most `width` windows, bucketed by the bytes all such windows must share.

    Identical windows have the same seed offset, so they still land in the same bucket. Duplicate runs are reduced
    to their earliest occurrence.
    """
    lead = col("lead")
    min_lead = col("lead") - (length("bytes") - window)
    band_min = col("band") * width
    band_max = least(band_min + width - 1, lit(window - SEED_BYTES))
    first_lead = least(band_max, lead)
    last_lead = greatest(band_min, min_lead)
    bands = sequence(floor(min_lead / width), floor(lead / width))
    runs = fragments.withColumn("band", explode(bands)).select(
        xxhash64(
            "band",
            substring("bytes", lead - band_min + 1, window - band_max + band_min),
        ).alias("bucket"),
        substring(
            "bytes", lead - first_lead + 1, first_lead - last_lead + window
        ).alias("bytes"),
        first_lead.alias("lead"),
        struct("doc_id", (col("start") + lead - first_lead).alias("start")).alias(
            "place"
        ),
    )
    earliest_runs = runs.groupBy("bucket", "bytes", "lead").agg(
        F.min("place").alias("place")
    )
    return earliest_runs.select("place.*", "lead", "bytes", "bucket")


def _find_first_occurrences(
    fragments: DataFrame, window: int, max_bucket: int
) -> DataFrame:
    """Return spans of first-occurrence windows. Buckets of over `max_bucket` fragments are split to avoid skew."""
    small_buckets = []
    for width in FRAGMENT_SPLIT_WIDTHS:
        oversized = stage(
            fragments.groupBy("bucket")
            .count()
            .where(col("count") > max_bucket)
            .select("bucket")
        )
        if not oversized.count:
            break
        hot_keys = broadcast_if_small(oversized.rows, oversized.count)
        small_buckets.append(fragments.join(hot_keys, "bucket", "left_anti"))
        fragments = materialize(
            _split_fragments(
                fragments.join(hot_keys, "bucket", "left_semi"), window, width
            )
        )
    all_fragments = reduce(DataFrame.unionByName, small_buckets, fragments).drop("lead")
    by_bucket = all_fragments.repartition("bucket").sortWithinPartitions(
        "bucket", "doc_id", "start"
    )
    return by_bucket.mapInArrow(
        partial(_iter_first_occurrences, window=window),
        "doc_id long, start long, count long",
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, SLICE_BYTES):
        data, offsets = binary_to_buffers(batch["text"])
        is_duplicate = _spans_to_mask(
            batch["suspects"], offsets, window
        ) & ~_spans_to_mask(batch["firsts"], offsets, window)
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        rows, run_lengths = (
            np.searchsorted(offsets, run_starts, "right") - 1,
            run_ends - run_starts + window - 1,
        )
        rows, starts, lengths = (
            field.to_numpy()
            for field in _merge_adjacent_spans(
                rows, run_starts - offsets[rows], run_lengths
            ).flatten()
        )
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        kept_bytes = data[~covered(offsets[rows] + starts, lengths, len(data))]
        spans = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": buffers_to_binary(
                    kept_bytes, offsets - lengths_to_offsets(lengths)[span_offsets]
                ),
            }
        )


def _group_spans_by_document(spans: DataFrame, output_col: str) -> DataFrame:
    span_list = collect_list(struct("start", "count")).alias(output_col)
    return materialize(
        spans.groupBy("doc_id").agg(span_list, F.sum("count").alias(f"n_{output_col}"))
    )


class _Shape(NamedTuple):
    """Settings that determine which suffixes are indexed and how they are sharded."""

    shards: int
    min_bytes: int


class RepeatIndex:
    """Incremental substring deduplication index, stored in the session's shared scratch folder until it is saved.

    Size `shards` for the final corpus, at about one per `TEXT_BYTES_PER_SHARD`. Results do not depend on `shards`,
    `batch_bytes` (text bytes per suffix array), `max_bucket` or `fan_out` (see `deal_suffixes`).
    """

    def __init__(
        self,
        shards: int,
        min_bytes: int = 100,
        batch_bytes: int = 8 << 20,
        max_bucket: int = 2048,
        fan_out: int = 2048,
    ):
        if min_bytes < SEED_BYTES:
            raise ValueError(f"matches must have at least {SEED_BYTES} bytes")
        if fan_out < 2:
            raise ValueError("arrays must be cut into at least two parts")
        self._shape = _Shape(shards, min_bytes)
        self._window = min_bytes
        self._max_bucket = max_bucket
        self._deal = partial(
            deal_suffixes,
            window=min_bytes,
            batch_bytes=batch_bytes,
            shards=shards,
            fan_out=fan_out,
        )
        self._texts: list[DataFrame] = []
        self._fragments: list[DataFrame] = []
        self.levels: DataFrame | None = None

    def add(self, docs: DataFrame, remember: bool = True) -> DataFrame:
        """Deduplicate `docs` like `remove_duplicate_substrings`, but also against all previously added documents.

        Previously added documents should have smaller ids and must remain readable. If `remember` is false,
        `docs` are deduplicated without updating the index.
        """
        texts = select_utf8_texts(docs)
        with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            candidates = self._scan(texts, remember)
            fragments = self._fetch(
                reduce(DataFrame.union, self._texts, texts), candidates
            )
            buckets = fragments.rows.select("bucket").distinct()
            prior_fragments = (
                prior.join(buckets, "bucket", "left_semi") for prior in self._fragments
            )
            all_fragments = reduce(
                DataFrame.unionByName, prior_fragments, fragments.rows
            )
            first_occurrences = _group_spans_by_document(
                _find_first_occurrences(all_fragments, self._window, self._max_bucket),
                "firsts",
            )
            doc_spans = candidates.join(first_occurrences, "doc_id", "left").where(
                "n_suspects > coalesce(n_firsts, 0)"
            )
            doc_spans = materialize(doc_spans.select("doc_id", "suspects", "firsts"))
        if remember:
            self._texts.append(texts)
            self._fragments.append(fragments.rows)
        else:
            fragments.discard()
        maybe_affected, unaffected = split_by_bloom_filter(texts, doc_spans)
        cleaned = maybe_affected.join(doc_spans, "doc_id", "left").mapInArrow(
            partial(_remove_duplicate_spans, window=self._window), _CLEANED_SCHEMA
        )
        return cleaned.union(unaffected.select("doc_id", array(), "text"))

    def save(self, path: str) -> None:
        """Write the index, without its source texts, to a new folder. An interrupted write cannot be loaded."""
        if self.levels is None:
            raise ValueError("no instalment has been added")
        self.levels.write.parquet(f"{path}/levels")
        reduce(DataFrame.unionByName, self._fragments).write.parquet(
            f"{path}/fragments"
        )
        save_model(self.levels.sparkSession, self._shape, f"{path}/shape")

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        indexed_docs: DataFrame,
        **tuning_options: int,
    ) -> "RepeatIndex":
        """Load an index written by `save`. `indexed_docs` must be all documents added to it, before deduplication."""
        index = cls(*load_model(spark, _Shape, f"{path}/shape"), **tuning_options)
        index.levels = spark.read.schema(_RECORD_SPARK_SCHEMA).parquet(f"{path}/levels")
        index._texts, index._fragments = [select_utf8_texts(indexed_docs)], [
            spark.read.parquet(f"{path}/fragments")
        ]
        return index

    def _scan(self, texts: DataFrame, remember: bool) -> DataFrame:
        """Insert the texts' suffixes, writing only changed levels, and return the candidate spans per document."""
        records = self._deal(texts)
        if self.levels is not None:
            records = records.union(self.levels)
        updates = stage(
            records.groupBy("shard").applyInArrow(
                lambda group: _update_shard(group, remember), _RECORD_SPARK_SCHEMA
            )
        )
        candidates = _group_spans_by_document(
            updates.rows.select(inline("suspects")), "suspects"
        )
        if not remember:
            updates.discard()
        elif self.levels is None:
            self.levels = updates.rows.where("suffixes IS NOT NULL")
        else:
            changed_keys = broadcast_if_small(
                updates.rows.select("shard", "rank"), updates.count
            )
            unchanged_levels = self.levels.join(
                changed_keys, ["shard", "rank"], "left_anti"
            )
            self.levels = unchanged_levels.union(
                updates.rows.where("suffixes IS NOT NULL")
            )
        return candidates

    def _fetch(self, texts: DataFrame, candidates: DataFrame) -> Staged:
        extract_fn = partial(_fragments, window=self._window)
        fragments = bloom_join(texts, candidates).mapInArrow(
            extract_fn, "doc_id long, start long, lead long, bytes binary"
        )
        return stage(
            fragments.withColumn(
                "bucket", xxhash64(substring("bytes", col("lead") + 1, SEED_BYTES))
            )
        )


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove all but the first occurrence of every substring of at least `min_bytes` UTF-8 bytes.

    Returns `doc_id`, the maximal `removed` byte spans (`start`, `length`) and the `kept` bytes for every row.

    A byte is removed if it lies in a `min_bytes` substring that also starts earlier, either in a document with a
    smaller id or in the same document, including overlapping occurrences. Substrings are matched against the
    original input and never span documents. A removal may split a multibyte character, so `kept` is binary.

    Null and empty texts give empty `removed` and `kept`; texts shorter than `min_bytes` are unchanged. Rows with
    the same id and text are treated as one document: they are not deduplicated against each other and get the
    same result. If their texts differ, the spans found for that id are removed from each. Rows with a null id are
    dropped.
    """
    n_bytes = select_utf8_texts(docs).agg(F.sum(length("text"))).first()[0] or 0
    shards = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(n_bytes / TEXT_BYTES_PER_SHARD),
    )
    return RepeatIndex(shards, min_bytes).add(docs, remember=False)
