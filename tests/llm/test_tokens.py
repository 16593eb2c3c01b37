"""Test that cached tokenisation, sequence packing and the token store preserve the tokenizer's ids."""

from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm import queries, tokens
from tallyway.llm.packing import (
    partition_karmarkar_karp,
    pack_into_windows,
    pack_documents,
)
from tallyway.llm.token_files import (
    Layout,
    from_planes,
    read_chunk_index,
    read_token_store,
    to_planes,
    write_token_store,
)
from tallyway.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm import plain
from tests.support.tables import load

property_settings = settings(max_examples=200, deadline=None, database=None)
EDGE_CASE_CHARACTERS = "aAzZ.,'!1 \t\n\v\0\x1c\x85\xa0éÉßΣİ×÷ÿ\u0301\u030c中😀"
edge_case_fragments = st.sampled_from(
    [*EDGE_CASE_CHARACTERS, "'s", "'LL", "Ja", "<|endoftext|>", "x" * 23, "Word"]
)


def load_encoder(filename):
    return Encoder(
        Path(resolve_tokenizer_path(filename)).read_text(encoding="utf-8"), end_id=2
    )


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.fixture(scope="module")
def word_encoder():
    return load_encoder(queries.TOKENIZER_FILENAME)


@property_settings
@given(
    st.lists(
        st.lists(edge_case_fragments).map("".join) | st.text(), min_size=1, max_size=4
    )
)
def test_word_cache_preserves_token_ids(word_encoder, texts):
    assert encode_texts(word_encoder, texts) == [
        plain.token_ids(text) for text in texts
    ]


def test_repeated_cache_overflow_preserves_token_ids(monkeypatch):
    for name, value in {
        "CACHE_SLOT_BITS": 4,
        "CACHED_IDS": 300,
        "SLICE_BYTES": 100,
    }.items():
        monkeypatch.setattr(tokens, name, value)
    texts = [
        plain.generate_text(n, 400, lang) + " " + "qz" * 300
        for n, lang in enumerate(plain.SYLLABLES)
    ]
    assert encode_texts(load_encoder(queries.TOKENIZER_FILENAME), texts) == [
        plain.token_ids(text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    texts = ["Two  words,\n and More.", ""]
    filename = "byte_bpe_50k.json"
    assert encode_texts(load_encoder(filename), texts) == [
        plain.token_ids(text, filename) for text in texts
    ]


def test_karmarkar_karp_balances_window_loads():
    assert sorted(load for load, _ in partition_karmarkar_karp([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(load for load, _ in partition_karmarkar_karp([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_window_count_increases_until_all_items_fit():
    assert [
        len(pack_into_windows([8, 7, 6, 5, 4], capacity))
        for capacity in (30, 16, 15, 10)
    ] == [1, 2, 3, 4]


@property_settings
@given(st.lists(st.integers(1, 50), max_size=60))
def test_packing_assigns_each_item_once_within_capacity(sizes):
    windows = pack_into_windows(sizes, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 50 for window in windows)


def test_sequences_contain_each_token_of_edge_case_documents_once(odd_docs, odd_texts):
    sequences = pack_documents(
        odd_docs,
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        2,
        capacity=256,
        pool_size=4,
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    actual_pieces = Counter()
    for row in sequences:
        offsets = [0, *accumulate(piece.length for piece in row.pieces)]
        assert [piece.offset for piece in row.pieces] == offsets[:-1]
        assert offsets[-1] == row.n_tokens == len(unpack_token_ids(row)) <= 256
        actual_pieces.update(
            (
                p.doc_id,
                p.start,
                p.doc_tokens,
                *unpack_token_ids(row)[p.offset :][: p.length],
            )
            for p in row.pieces
        )
    docs = [(doc_id, plain.token_ids(text)) for doc_id, text in odd_texts]
    expected_pieces = (
        (doc_id, start, len(ids), *ids[start : start + 256])
        for doc_id, ids in docs
        for start in range(0, len(ids), 256)
    )
    assert actual_pieces == Counter(expected_pieces)


def test_packing_has_low_padding_and_no_shuffle(spark, sample_folder, capsys):
    pieces_df = queries.packed_pieces(spark, sample_folder)
    sequence_lengths = defaultdict(int)
    ids_by_doc = {
        row["doc_id"]: plain.token_ids(row["text"])
        for row in load(sample_folder, "documents")
    }
    for row in pieces_df.collect():
        assert row.ids_crc32 == plain.checksum(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sum(map(len, ids_by_doc.values()))
        == sum(sequence_lengths.values())
        > 0.975 * 4096 * len(sequence_lengths)
    )
    pieces_df.explain()
    assert "Exchange" not in capsys.readouterr().out


@property_settings
@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=20),
    st.sampled_from([1, 8]),
)
def test_plane_encoding_round_trips(ids, plane_bits):
    assert (
        from_planes(
            to_planes(np.array(ids, np.uint32), plane_bits), plane_bits, len(ids)
        ).tolist()
        == ids
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_store_round_trips_edge_case_documents_in_id_order(
    spark, odd_docs, odd_texts, tmp_path, plane_bits
):
    path = str(tmp_path / "store")
    layout = Layout(block_ids=999, chunk_ids=1500, plane_bits=plane_bits)
    write_token_store(
        odd_docs, path, resolve_tokenizer_path(queries.TOKENIZER_FILENAME), 2, layout
    )
    docs = sorted((doc_id, plain.token_ids(text)) for doc_id, text in odd_texts)
    offsets = [0, *accumulate(len(ids) for _, ids in docs)]
    expected = [
        (doc_id, start, len(ids), ids) for (doc_id, ids), start in zip(docs, offsets)
    ]
    assert (
        sorted(
            (*row[:3], unpack_token_ids(row))
            for row in read_token_store(spark, path).collect()
        )
        == expected
    )
    rows_in_range = read_token_store(spark, path, between=(12, 20)).collect()
    assert sorted((*row[:3], unpack_token_ids(row)) for row in rows_in_range) == [
        row for row in expected if 12 <= row[0] <= 20
    ]

    index = read_chunk_index(spark, path).orderBy("start").collect()
    assert [row.start for row in index] + offsets[-1:] == [
        0,
        *accumulate(row.n_ids for row in index),
    ]
    assert len(index) > 8 and sum(row.n_bytes for row in index) < 2.2 * offsets[-1]


def test_token_store_limits_documents_per_shard(spark, table, tmp_path):
    path = str(tmp_path / "store")
    docs_df = table([(n, "one two") for n in range(120)])
    write_token_store(
        docs_df,
        path,
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        2,
        Layout(shard_docs=5),
    )
    assert (
        max(
            row.last_doc_id - row.first_doc_id + 1
            for row in read_chunk_index(spark, path).collect()
        )
        <= 5
    )
    assert sorted(row[:2] for row in read_token_store(spark, path).collect()) == [
        (n, 3 * n) for n in range(120)
    ]


def test_empty_input_produces_no_sequences_and_empty_store(spark, no_docs, tmp_path):
    assert (
        queries.explode_sequence_pieces(
            queries.build_default_sequences(no_docs)
        ).count()
        == 0
    )
    write_token_store(
        no_docs,
        str(tmp_path / "store"),
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        2,
    )
    assert read_token_store(spark, str(tmp_path / "store")).count() == 0
