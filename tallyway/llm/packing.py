"""Pack tokenized documents into training sequences using the multiway Karmarkar-Karp differencing algorithm.

See Karmarkar and Karp, "The Differencing Method of Set Partitioning", 1982.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallyway.llm.buffers import (
    buffers_to_binary,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from tallyway.llm.documents import select_utf8_texts
from tallyway.llm.tokens import SLICE_BYTES, Encoder, broadcast_encoder

IDS_PER_BATCH = 1 << 20
_SEQUENCE_SCHEMA = (
    "n_tokens long, ids binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class _DocumentChunk(NamedTuple):
    doc_id: int
    start: int
    doc_tokens: int
    ids: np.ndarray


def partition_karmarkar_karp(
    sizes: list[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most `n_windows` balanced windows, returned as (load, item indices) pairs.

    Each item starts as its own partial partition. The two partitions with the largest spread between maximum and
    minimum load are merged, pairing the heaviest windows of one with the lightest of the other, until one remains.
    Each partial partition is a heap of its non-empty windows, so merge cost scales with the smaller partition.
    """
    queue = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, tiebreaker, max_load, first), (_, _, other_max_load, second) = (
            heapq.heappop(queue),
            heapq.heappop(queue),
        )
        smaller, larger = sorted((first, second), key=len)
        smaller.sort()
        for i in reversed(range(len(smaller) + len(larger) - n_windows)):
            load, items = heapq.heappop(larger)
            smaller[i] = (load + smaller[i][0], items + smaller[i][1])
        for window in smaller:
            heapq.heappush(larger, window)
        max_load = max(max_load, other_max_load, max(smaller)[0])
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(queue, (min_load - max_load, tiebreaker, max_load, larger))
    return queue[0][3] if queue else []


def pack_into_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bin-pack items into balanced windows of at most `capacity` and return each window's item indices.

    No single item may exceed `capacity`. The window count starts at its lower bound and grows by enough to hold the
    overflow until every window fits.
    """
    n_windows = max(
        math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)
    )
    while True:
        windows = partition_karmarkar_karp(sizes, n_windows)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
        if not overflow:
            return sorted(sorted(items) for _, items in windows)
        n_windows += math.ceil(overflow / capacity)


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[_DocumentChunk]:
    for batch in split_batches_by_bytes(batches, SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, offsets[1:-1])
        ):
            for start in range(0, len(token_ids), capacity):
                yield _DocumentChunk(
                    doc_id,
                    start,
                    len(token_ids),
                    token_ids[start : start + capacity].copy(),
                )


def _iter_packed_windows(
    chunks: Iterator[_DocumentChunk], capacity: int, pool_size: int
) -> Iterator[list[_DocumentChunk]]:
    """Yield each full chunk as its own window and pack the rest in pools of `pool_size`.

    One extra pool stays buffered so that the final pool is not too small.
    """

    def pack_pool(pool: list[_DocumentChunk]) -> Iterator[list[_DocumentChunk]]:
        for items in pack_into_windows([len(chunk.ids) for chunk in pool], capacity):
            yield [pool[item] for item in items]

    buffer = []
    for chunk in chunks:
        if len(chunk.ids) == capacity:
            yield [chunk]
            continue
        buffer.append(chunk)
        if len(buffer) == 2 * pool_size:
            yield from pack_pool(buffer[:pool_size])
            del buffer[:pool_size]
    yield from pack_pool(buffer)


def _build_sequence_batch(windows: list[list[_DocumentChunk]]) -> pa.RecordBatch:
    doc_ids, starts, doc_tokens, ids = zip(
        *(chunk for window in windows for chunk in window)
    )
    chunk_counts = [len(window) for window in windows]
    lengths = [len(token_ids) for token_ids in ids]
    list_offsets = lengths_to_offsets(chunk_counts)
    token_offsets = lengths_to_offsets(lengths)
    sequence_offsets = token_offsets[list_offsets]
    columns = (
        doc_ids,
        starts,
        lengths,
        doc_tokens,
        token_offsets[:-1] - np.repeat(sequence_offsets[:-1], chunk_counts),
    )
    field_names = ["doc_id", "start", "length", "doc_tokens", "offset"]
    pieces = pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], field_names
    )
    return pa.record_batch(
        {
            "n_tokens": np.diff(sequence_offsets),
            "ids": buffers_to_binary(np.concatenate(ids), sequence_offsets),
            "pieces": pa.ListArray.from_arrays(list_offsets, pieces),
        }
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, capacity: int, pool_size: int
) -> Iterator[pa.RecordBatch]:
    windows = _iter_packed_windows(
        _tokenize_and_chunk(batches, encoder.value, capacity), capacity, pool_size
    )
    while window_batch := list(islice(windows, max(1, IDS_PER_BATCH // capacity))):
        yield _build_sequence_batch(window_batch)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns `sequence_id`, `n_tokens`, `ids` and `pieces`. `ids` holds the token IDs as little-endian uint32 values
    without padding. Each entry in `pieces` describes one chunk: its `doc_id`, its `start` in the document, its
    `length`, the document's total `doc_tokens` and its `offset` in the sequence.

    `end_id` is appended to every document, so a null or empty text yields only that token. Only documents longer
    than `capacity` are split, into full sequences plus a remainder. Duplicate rows are packed separately, as
    required for upsampled mixes. Equal-sized chunks are placed in input order. Rows with a null ID are dropped.

    No shuffle is needed: each task packs its own partition, fewer than 2 * `pool_size` chunks at a time. Sequence IDs
    are unique but not consecutive. Both the IDs and the packing depend on the partitioning of `docs`.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    pack = partial(
        _pack_partition, encoder=encoder, capacity=capacity, pool_size=pool_size
    )
    sequences = select_utf8_texts(docs).mapInArrow(pack, _SEQUENCE_SCHEMA)
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")
