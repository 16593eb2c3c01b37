"""Flat numpy views of the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs begins, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most `limit` plus their last element."""
    starts = find_run_starts(lengths_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def binary_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose values are the elements of `data` between neighbouring `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int, row_bytes: int = 16
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `max_bytes` of `text`, each row counting `row_bytes` besides."""
    for batch in batches:
        if batch.num_rows:
            sizes = np.diff(binary_to_buffers(batch["text"])[1]) + row_bytes
            yield from (batch[rows] for rows in slice_by_weight(sizes, max_bytes))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, with batches joined until they have `n_rows`."""
    held = []
    for batch in batches:
        held += [batch] if batch.num_rows else []
        if sum(map(len, held)) >= n_rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by the integer `key`, in batches that never divide one of its values."""
    held = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*held, batch])
            last_group = int(find_run_starts(rows[key].to_numpy())[-1])
            held = [rows[last_group:]]
            if last_group:
                yield rows[:last_group]
    yield from held
