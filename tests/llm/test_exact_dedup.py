"""Tests for fingerprint-based exact deduplication, which ignores whitespace differences."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm import documents, exact_dedup, golomb, queries, queries_sql
from tallyway.llm.exact_dedup import find_duplicate_fingerprints, find_exact_duplicates
from tests.llm import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**60), min_size=1).map(sorted))
def test_golomb_coding_is_lossless(values):
    assert golomb.decode(golomb.encode(np.array(values))).tolist() == values


def test_golomb_coding_overhead_is_under_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(10_000 << 12, size=10_000))
    assert 8 * len(golomb.encode(values)) < 14 * len(values)


def test_only_duplicate_fingerprints_become_candidates(table):
    df = table(
        [(n, 7 if n % 3 == 0 else n + n % 10 // 9) for n in range(10, 250)],
        "doc_id long, print long",
    )
    fingerprints = dict(df.select("doc_id", "print").collect())
    partitioned_df = df.selectExpr("doc_id", "print AS fingerprint").repartition(4)
    candidates_df = find_duplicate_fingerprints(partitioned_df, bits=8, owners=5)
    assert_same_rows(
        candidates_df,
        [
            (n,)
            for n, value in fingerprints.items()
            if list(fingerprints.values()).count(value) > 1
        ],
    )


@pytest.mark.parametrize("spare_bits", [12, -3], ids=["usual", "colliding"])
def test_edge_case_rows_match_brute_force(odd_docs, odd_texts, monkeypatch, spare_bits):
    monkeypatch.setattr(exact_dedup, "BYTES_PER_SALT", 500)
    assert_same_rows(
        find_exact_duplicates(odd_docs, spare_bits), plain.exact_copies(odd_texts)
    )


def test_exact_duplicates_query_matches_sql(spark, sample_folder):
    actual = queries.exact_duplicates(spark, sample_folder)
    expected = run_sql(sample_folder, queries_sql.EXACT_DUPLICATES_SQL)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
        "string",
    ]
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_bloom_joins_are_exact_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(documents, "MAX_FILTER_BITS", 64)
    docs = spark.range(200).toDF("doc_id")
    keys_df = spark.range(0, 300, 5).toDF("doc_id")
    assert_same_rows(
        documents.bloom_join(docs, keys_df), [(n,) for n in range(0, 200, 5)]
    )
    assert_same_rows(
        documents.bloom_anti_join(docs, keys_df), [(n,) for n in range(200) if n % 5]
    )
