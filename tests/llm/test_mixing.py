"""Tests for source mixing: per-source targets, even interleaving and deterministic output."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tallyway.llm import queries
from tallyway.llm.mixing import (
    allocate_capped_targets,
    find_golden_ratio_stride,
    mix_sources,
    build_interleave_schedule,
)
from tests.llm import plain


def test_excess_is_redistributed_until_targets_are_within_caps():
    assert allocate_capped_targets([5, 2, 1], [900, 900, 900], 800) == [500, 200, 100]
    assert allocate_capped_targets([5, 2, 1], [200, 390, 900], 800) == [200, 390, 210]
    assert allocate_capped_targets([5, 0, 1], [0, 50, 70], 800) == [0, 0, 70]


def test_stride_follows_golden_ratio():
    assert find_golden_ratio_stride(987) == 610
    assert find_golden_ratio_stride(10**12) / 10**12 == pytest.approx(
        0.6180339887, abs=1e-9
    )


def test_every_schedule_prefix_approximates_source_weights(spark):
    quotas = [1234, 0, 500, 260, 6]
    block_counts = Counter()
    slots = sorted(build_interleave_schedule(spark, quotas).collect())
    assert [row.slot for row in slots] == list(range(2000))
    for row in slots:
        assert row.block == block_counts[row.source_no]
        block_counts[row.source_no] += 1
        assert all(
            abs(block_counts[source] - quota * (row.slot + 1) / 2000) < 4
            for source, quota in enumerate(quotas)
        )
    assert [block_counts[source] for source in range(5)] == quotas


def test_default_mix_meets_targets_on_edge_case_rows(odd_docs, odd_rows):
    docs = {
        row[0]: (row[3], len(plain.words(row[1])))
        for row in odd_rows
        if row[0] is not None
    }
    sources = ["Z", "a", "é", None]
    sizes = [
        sum(size for doc_source, size in docs.values() if doc_source == source)
        for source in sources
    ]
    targets = allocate_capped_targets(
        [5, 2, 1, 5], [2 * size for size in sizes], 1.5 * sum(sizes)
    )
    rows = queries.build_default_mix(odd_docs).taken().collect()
    assert (
        len(rows) == len(docs)
        and {row.doc_id: (row.source, row.size) for row in rows} == docs
    )
    for source, size, target in zip(sources, sizes, targets):
        source_rows = [row for row in rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (size, target)
        }
        assert sum(row.taken for row in source_rows) == int(target)
        assert all(
            target // size * row.size <= row.taken <= 2 * row.size
            for row in source_rows
        )


def test_slots_are_full_blocks_regardless_of_partitioning(table):
    docs = table(
        [
            (n, "w " * (n % 17), None, "hot" if n % 3 else "ab"[n % 2])
            for n in range(120)
        ]
    )
    weights = {"hot": 1, "a": 1, "absent": 3}
    chunks, repartitioned_chunks, reseeded_chunks = (
        sorted(
            mix_sources(
                df, weights, max_repeats=2.5, block_words=10, seed=seed
            ).pieces.collect()
        )
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert chunks == repartitioned_chunks != reseeded_chunks
    slots = defaultdict(list)
    for chunk in chunks:
        slots[chunk.slot].append(chunk)
        assert (
            chunk.doc_id % 6 != 3
            and 0 <= chunk.start < chunk.start + chunk.length <= chunk.doc_id % 17
        )
    end_offsets = {
        slot: list(accumulate(chunk.length for chunk in slot_chunks))
        for slot, slot_chunks in slots.items()
    }
    assert (
        list(slots) == list(range(len(slots)))
        and sum(offsets[-1] != 10 for offsets in end_offsets.values()) <= 2
    )
    assert all(
        [chunk.offset for chunk in slots[slot]] == [0, *end_offsets[slot][:-1]]
        for slot in slots
    )
    word_keys = [
        (c.doc_id, c.epoch, position)
        for c in chunks
        for position in range(c.start, c.start + c.length)
    ]
    assert len(set(word_keys)) == len(word_keys) >= sum(n % 17 for n in range(120)) - 1


def test_empty_input_returns_empty_mix(no_docs):
    assert queries.build_default_mix(no_docs).taken().count() == 0
