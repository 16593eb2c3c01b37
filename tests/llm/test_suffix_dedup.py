"""Tests that suffix array substring deduplication matches a brute-force sliding-window reference."""

from hashlib import sha256
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm import queries
from tallyway.llm.documents import select_utf8_texts
from tallyway.llm.suffix_arrays import (
    SEED_BYTES,
    SuffixArray,
    insert,
    iter_minimizer_runs,
)
from tallyway.llm.suffix_dedup import (
    RepeatIndex,
    deal_suffixes,
    remove_duplicate_substrings,
)
from tests.llm import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import load


def collect_cleaned_docs(cleaned_df):
    return sorted(
        (row.doc_id, ([tuple(span) for span in row.removed], bytes(row.kept)))
        for row in cleaned_df.collect()
    )


def generate_overlapping_docs(n_docs):
    """Generate documents that share a short line and passages with lengths around the minimum match length."""
    rng = Random(4)
    shared_text = plain.generate_text("common", 300, "bb")
    shared_line = plain.generate_text("line", 40)[:90]

    def sample_passage():
        return shared_text[
            (start := rng.randrange(1500)) : start + rng.randint(60, 220)
        ]

    return [
        (
            n,
            f"{plain.generate_text(n, 8)}{shared_line}{plain.generate_text(-n, 9)}{sample_passage()}|{sample_passage()}",
        )
        for n in range(n_docs)
    ]


@settings(deadline=None, database=None)
@given(
    st.binary(min_size=50, max_size=50), st.binary(max_size=60), st.binary(max_size=60)
)
def test_window_minimizer_is_independent_of_surrounding_bytes(window, prefix, suffix):
    def get_minimizer_offset(text, start):
        data = np.frombuffer(text, np.uint8)
        [(run_starts, run_lengths, seed_positions)] = iter_minimizer_runs(
            data, np.arange(len(data)) == start, len(window)
        )
        assert (run_starts.tolist(), run_lengths.tolist()) == ([start], [1])
        return seed_positions[0] - start

    assert (
        0
        <= get_minimizer_offset(window, 0)
        == get_minimizer_offset(prefix + window + suffix, len(prefix))
        <= len(window) - SEED_BYTES
    )


def test_insert_keeps_levels_sorted_and_compacted_and_returns_both_sides_of_matches():
    def make_batch(batch_id, seeds):
        batch_ids = np.full(len(seeds), batch_id)
        return SuffixArray(
            np.array(sorted(seeds), f"S{SEED_BYTES}"), batch_ids, batch_ids, batch_ids
        )

    levels = {}
    for batch_id in range(13):
        matches = insert(
            levels, make_batch(batch_id, [f"{n * 7 % 10} {batch_id}" for n in range(8)])
        )
        assert not any(len(match.seed) for match in matches)
    assert sorted(len(level.seed) for level in levels.values()) == [8, 32, 64]
    assert all(level.seed.tolist() == sorted(level.seed) for level in levels.values())
    matches = insert(levels, make_batch(13, ["0 2", "7 12", "new"]))
    assert sorted(np.concatenate([match.doc_id for match in matches])) == [
        2,
        12,
        13,
        13,
    ]


def test_edge_case_rows_match_brute_force(odd_docs, odd_texts):
    expected = plain.remove_repeated_spans(odd_texts)
    assert collect_cleaned_docs(remove_duplicate_substrings(odd_docs)) == sorted(
        (doc_id, expected[doc_id]) for doc_id, _ in odd_texts
    )
    assert (
        expected[51][1] == b"" and expected[56][1] == b"abx" and expected[50][0] == []
    )


def test_min_length_is_inclusive_and_matches_do_not_span_documents(table):
    text = plain.generate_text("edge", 100)
    docs = [
        (1, text[:150]),
        (2, text[150:300]),
        (3, text[100:200]),
        (4, f"#{text[:99]}#"),
        (5, f"#{text[50:150]}#"),
    ]
    removed_spans = {
        doc_id: spans
        for doc_id, (spans, _) in collect_cleaned_docs(
            remove_duplicate_substrings(table(docs))
        )
    }
    assert removed_spans == {1: [], 2: [], 3: [], 4: [], 5: [(1, 100)]}


def test_small_batches_and_oversized_seed_buckets_match_brute_force(table):
    docs = generate_overlapping_docs(150)
    cleaned_df = RepeatIndex(shards=3, batch_bytes=2000, max_bucket=4).add(
        table(docs[::-1]), remember=False
    )
    assert collect_cleaned_docs(cleaned_df) == sorted(
        plain.remove_repeated_spans(docs).items()
    )


def test_multi_stage_shuffle_preserves_results_and_sends_fewer_records_to_shards(table):
    docs = generate_overlapping_docs(150)
    cleaned_df = RepeatIndex(shards=11, batch_bytes=1000, fan_out=3).add(
        table(docs), remember=False
    )
    assert collect_cleaned_docs(cleaned_df) == sorted(
        plain.remove_repeated_spans(docs).items()
    )
    direct_count, multi_stage_count = (
        deal_suffixes(select_utf8_texts(table(docs)), 100, 1000, 11, fan_out).count()
        for fan_out in (11, 3)
    )
    assert multi_stage_count < direct_count / 3


def test_incremental_dedup_matches_single_pass_across_save_and_load(
    spark, table, tmp_path
):
    docs, index = generate_overlapping_docs(120), RepeatIndex(
        shards=2, min_bytes=64, batch_bytes=3000
    )
    cleaned_rows = [
        row
        for start in (0, 30, 60)
        for row in collect_cleaned_docs(index.add(table(docs[start : start + 30])))
    ]
    index.save(str(tmp_path / "index"))
    index = RepeatIndex.load(
        spark, str(tmp_path / "index"), table(docs[:90]), batch_bytes=3000
    )
    cleaned_rows += collect_cleaned_docs(index.add(table(docs[90:])))
    assert cleaned_rows == sorted(plain.remove_repeated_spans(docs, 64).items())
    levels = index.levels.select("shard", "rank").collect()
    assert 2 <= len(levels) == len(set(levels)) <= 16


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_substrings(no_docs).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = {row["doc_id"]: row["text"] for row in load(folder, "documents")}
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(length for _, length in spans),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in plain.remove_repeated_spans(
            texts
        ).items()
    ]
    assert_same_rows(queries.repeated_passages(spark, folder), expected)
