"""Tests that SimHash grouping with multi-index hashing matches a brute-force all-pairs comparison."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm import queries
from tallyway.llm.simhash import find_near_duplicates, fingerprint, find_spanning_links
from tests.llm import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import load


@settings(deadline=None, database=None)
@given(st.text("aAbÉé \t\v\x1c\xa0", max_size=30), st.integers(1, 4))
def test_fingerprint_matches_reference_simhash(text, shingle_words):
    assert fingerprint(text.encode(), shingle_words) % 2**64 == plain.simhash(
        text, shingle_words
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(3, 20), (4, 1000), (1, 1000)]
)
def test_components_match_brute_force_with_dense_cluster(
    spark, max_distance, max_bucket
):
    rng = Random(1)

    def flip_bits(value, n_flips, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_flips))

    centres = [rng.getrandbits(64) for _ in range(150)]
    perturbed = [
        flip_bits(centre, rng.randint(1, 5)) for centre in centres for _ in range(2)
    ]
    dense_cluster = [
        flip_bits(
            flip_bits(centres[0], rng.randint(2, 5), range(32)), n % 2, range(32, 64)
        )
        for n in range(200)
    ]
    hashes = {value - 2**63 for value in (*centres, *perturbed, *dense_cluster)}
    df = spark.createDataFrame([(value,) for value in hashes], "fingerprint long")
    edges = find_spanning_links(df, max_distance, max_bucket).collect()
    assert plain.connected_components(hashes, edges) == plain.hamming_components(
        dict(zip(hashes, hashes)), max_distance
    )
    assert len(edges) < 3 * len(hashes)


def test_edge_case_rows_match_brute_force(odd_docs, odd_texts):
    hashes = {doc_id: plain.simhash(text) for doc_id, text in odd_texts}
    components = plain.hamming_components(hashes, 3)
    component_ids = [components[doc_id] for doc_id, _ in odd_texts]
    expected = [
        (
            doc_id,
            hashes[doc_id],
            components[doc_id],
            component_ids.count(components[doc_id]),
        )
        for doc_id, _ in odd_texts
    ]
    assert_same_rows(
        [
            (row[0], row[1] % 2**64, *row[2:])
            for row in find_near_duplicates(odd_docs).collect()
        ],
        expected,
    )
    assert (
        components[0] == components[1] == -7
        and components[53] == components[54] == 50 != components[55]
    )


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    hashes = {
        row["doc_id"]: plain.simhash(row["text"]) for row in load(folder, "documents")
    }
    expected = [
        (id_, f"{hashes[id_]:016x}", component_id)
        for id_, component_id in plain.hamming_components(hashes, 3).items()
    ]
    assert_same_rows(
        queries.near_duplicates(spark, folder).select(
            "doc_id", "fingerprint", "component_id"
        ),
        expected,
    )
