"""Listing the word index reuses what was learned while writing it."""

import pytest

from tallyway.operators.words import files
from tallyway.queries import words
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables

LINE_BLOCK_SIZE = 2**files.LINE_BLOCK_BITS


@pytest.fixture
def odd_folder(tmp_path):
    # Made-up text: a word in every file, a file of two blocks, a repeated row, null text and null keys.
    texts = [(file_id, 1, "hot the") for file_id in range(1, 31)]
    texts += [(1, LINE_BLOCK_SIZE, "hot rare rare")] * 2 + [
        (1, 2, "rare"),
        (2, 2, None),
        (3, None, "loose"),
    ]
    texts += [(None, 1, "stray"), (None, LINE_BLOCK_SIZE, "stray")]
    lines = [(file_id, line_no, 1, "s", text) for file_id, line_no, text in texts]
    return write_tables(tmp_path, text_lines=lines, stop_words=[(1, "the"), (2, None)])


def test_the_index_is_scanned_only_to_summarize_merge_and_list(
    spark, odd_folder, monkeypatch
):
    frame_class, scanning = type(spark.range(1)), []

    def recorded(action):
        def recording(rows):
            if any("/postings/" in name for name in rows.inputFiles()):
                scanning.append(action.__name__)
            return action(rows)

        return recording

    monkeypatch.setattr(
        frame_class, "write", property(recorded(frame_class.write.fget))
    )
    monkeypatch.setattr(frame_class, "count", recorded(frame_class.count))
    monkeypatch.setattr(frame_class, "collect", recorded(frame_class.collect))
    words.inverted_word_index(spark, odd_folder).collect()
    assert len(scanning) == 3, scanning


@pytest.mark.parametrize("max_group", [20, 1000])
def test_hot_words_long_files_and_odd_rows_are_listed(
    spark, odd_folder, monkeypatch, max_group
):
    monkeypatch.setattr(files, "MAX_GROUP_ROWS", max_group, raising=False)
    expected = [("hot", file_id, 1, "1", 30) for file_id in range(2, 31)]
    expected += [
        ("hot", 1, 2, f"1 {LINE_BLOCK_SIZE}", 30),
        ("rare", 1, 3, f"2 {LINE_BLOCK_SIZE}", 1),
        ("loose", 3, 1, "", 1),
    ]
    expected += [
        ("stray", None, 1, "1", 2),
        ("stray", None, 1, f"{LINE_BLOCK_SIZE}", 2),
    ]
    assert_same_rows(words.inverted_word_index(spark, odd_folder), expected)


def test_the_filter_for_hot_words_reaches_the_reader(
    spark, odd_folder, monkeypatch, capsys
):
    monkeypatch.setattr(files, "MAX_GROUP_ROWS", 20, raising=False)
    words.inverted_word_index(spark, odd_folder).explain("formatted")
    assert "EqualTo(word,hot)" in capsys.readouterr().out


def test_no_text_gives_an_empty_index(spark, empty_folder):
    assert words.inverted_word_index(spark, empty_folder).isEmpty()
