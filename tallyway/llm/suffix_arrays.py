"""Sparse suffix arrays and the LSM-style levels in which each shard of the repeat index stores them.

A window is a substring of the minimum match length. Only one suffix is indexed per run of windows: their
minimizer, which depends only on a window's own bytes. Identical windows therefore select suffixes with the
same first `SEED_BYTES` bytes, so no match is missed. Grabowski and Raniszewski, "Sampling the Suffix Array
with Minimizers", 2015; Bentley and Saxe, "Decomposable Searching Problems I", 1980.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import zstandard

from tallyway.llm.buffers import find_run_starts

SEED_BYTES = 32
WINDOWS_PER_BATCH = 1 << 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_COLUMN_TYPES = (f"S{SEED_BYTES}", "<i8", "<i4", "<i4")


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an overlapping view of `data` with one fixed-width `dtype` value at every byte offset."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any of the ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, np.minimum(starts, size), np.int32(1))
    np.add.at(deltas, np.minimum(starts + lengths, size), np.int32(-1))
    return deltas.cumsum(out=deltas)[:-1] > 0


def iter_minimizer_runs(
    data: np.ndarray, mask: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (start, window count, minimizer offset) arrays for runs of windows in `mask` that share a minimizer."""
    seeds_per_window = window - SEED_BYTES + 1
    for offset in range(0, len(data) - window + 1, WINDOWS_PER_BATCH):
        chunk = data[offset : offset + WINDOWS_PER_BATCH + window - 1]
        hashes = (
            sliding_byte_view(chunk, "<u8")[: len(chunk) - SEED_BYTES + 1]
            * _HASH_MULTIPLIER
        )
        minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, seeds_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        seed_offsets = np.where(
            mask[offset : offset + len(minima)], minima.astype(np.int32), -1
        )
        starts = find_run_starts(seed_offsets)
        if (selected := seed_offsets[starts] >= 0).any():
            counts = np.diff(starts, append=len(seed_offsets))
            yield offset + starts[selected], counts[selected], offset + seed_offsets[
                starts[selected]
            ].astype(np.int64)


class SuffixArray(NamedTuple):
    """Suffixes sorted bytewise by `seed`. Each represents `count` windows of `doc_id`, beginning at `start`."""

    seed: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    count: np.ndarray

    def take(self, rows: np.ndarray) -> "SuffixArray":
        """Select suffixes by index array or boolean mask."""
        return SuffixArray(*(column[rows] for column in self))

    def pack(self) -> list[bytes]:
        """Serialize each column to zstd-compressed bytes."""
        compress = zstandard.ZstdCompressor(1).compress
        return [
            compress(column.astype(dtype).tobytes())
            for column, dtype in zip(self, _COLUMN_TYPES)
        ]

    @staticmethod
    def unpack(columns: list[bytes]) -> "SuffixArray":
        """Deserialize a suffix array from the output of `pack`."""
        decompress = zstandard.ZstdDecompressor().decompress
        return SuffixArray(
            *(
                np.frombuffer(decompress(column), dtype)
                for column, dtype in zip(columns, _COLUMN_TYPES)
            )
        )


def merge(*arrays: SuffixArray) -> SuffixArray:
    """Merge arrays into one sorted by seed. The sort detects presorted runs, so sorted inputs merge in linear time."""
    combined = SuffixArray(*map(np.concatenate, zip(*arrays)))
    return combined.take(np.argsort(combined.seed, kind="stable"))


def scan_adjacent_suffixes(array: SuffixArray) -> tuple[SuffixArray, SuffixArray]:
    """Return the first suffix for each seed, and all suffixes whose seed occurs more than once."""
    starts = find_run_starts(array.seed)
    run_lengths = np.diff(starts, append=len(array.seed))
    return array.take(starts), array.take(np.repeat(run_lengths > 1, run_lengths))


def insert(levels: dict[int, SuffixArray], batch: SuffixArray) -> list[SuffixArray]:
    """Insert a batch of distinct seeds into `levels` in place, and return the matching suffixes from both sides.

    The batch is looked up in sorted order in each level, so every search resumes where the previous one ended.
    Unmatched suffixes form a new level, ranked by the bit length of its size. Levels of equal rank are merged, so
    n suffixes occupy at most log n levels and each suffix is moved at most log n times.
    """
    matches = []
    for level in levels.values():
        positions = np.searchsorted(level.seed, batch.seed).clip(
            max=len(level.seed) - 1
        )
        found = level.seed[positions] == batch.seed
        matches += [batch.take(found), level.take(positions[found])]
        batch = batch.take(~found)
    while (rank := len(batch.seed).bit_length()) in levels:
        batch = merge(levels.pop(rank), batch)
    if rank:
        levels[rank] = batch
    return matches
