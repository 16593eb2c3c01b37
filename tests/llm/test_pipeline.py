"""Tests for the corpus pipeline: individual stages on edge-case rows, empty input and end-to-end runs."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.support.tables import write_tables

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture
def survivors(spark, odd_docs, odd_rows):
    """Return a helper that runs a stage on the edge-case rows, checks output rows are unmodified and counts them by ID."""

    def run_stage(name):
        result = STAGES[name](spark, odd_docs, "unused")
        rows = result.collect()
        assert result.columns == COLUMNS and set(map(tuple, rows)) <= set(odd_rows)
        return Counter(row.doc_id for row in rows)

    return run_stage


def test_language_filter_drops_only_undetermined_or_ambiguous_texts(
    survivors, odd_texts
):
    dropped = Counter(doc_id for doc_id, _ in odd_texts) - survivors("language_id")
    assert {-7, 0, 1, 2} <= set(dropped) <= {-7, 0, 1, 2, 3}


def test_exact_dedup_keeps_one_row_per_group(survivors, odd_texts):
    assert survivors("exact_dedup") == Counter(
        {keep_id for _, keep_id, *_ in plain.exact_copies(odd_texts)}
    )


def test_near_dedup_keeps_one_row_per_component(survivors, odd_texts):
    components = plain.hamming_components(
        {doc_id: plain.simhash(text) for doc_id, text in odd_texts}, 3
    )
    assert survivors("simhash_near_dedup") == Counter(set(components.values()))


def test_mixing_upsamples_small_sources_and_skips_blank_texts(survivors, odd_rows):
    counts = survivors("source_mixing")
    largest_source = max(odd_rows, key=lambda row: len(row[1] or ""))[3]
    for doc_id, text, _, source, _ in odd_rows:
        assert counts[doc_id] in (
            [0]
            if doc_id is None or not plain.words(text)
            else [2, 1 + (source != largest_source)]
        )


def test_packing_preserves_token_count_per_document(spark, odd_docs, odd_texts):
    actual, expected = Counter(), Counter()
    for chunk in STAGES["packing"](spark, odd_docs, "unused").collect():
        actual[chunk.doc_id] += chunk.length
    for doc_id, text in odd_texts:
        expected[doc_id] += len(plain.token_ids(text))
    assert actual == expected


def test_pipeline_handles_empty_input(spark, empty_folder):
    assert corpus_pipeline.run(spark, empty_folder).count() == 0


def test_pipeline_drops_bad_documents_and_packs_clean_ones(spark, tmp_path):
    clean_rows = [
        (n, plain.generate_text(n, 600, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 6)
    ]
    bad_rows = [
        (20, "1 2 3", "aa"),
        (21, clean_rows[0][1].replace(" ", "", 5), "aa"),
        (22, clean_rows[2][1].upper(), "aa"),
    ]
    folder = write_tables(
        tmp_path, documents=[*clean_rows, *((*row, "web") for row in bad_rows)]
    )
    counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).filter("start = 0").collect()
    )
    assert (
        sorted(counts) == list(range(12))
        and sorted(counts.values()) == [1] * 6 + [2] * 6
    )
