"""Test edge cases of word co-occurrence counting, which scales by task count rather than task size."""

from tallyway.queries import words
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables


def test_counts_null_duplicate_and_edge_case_lines(spark, tmp_path):
    # Synthetic text with null keys, a duplicate row, and words containing a control character or a no-break space.
    control_word = "a\x01"
    nbsp_word = "é\N{NO-BREAK SPACE}z"
    texts = [(1, 1, f"{control_word} the a")] * 2 + [
        (None, None, f"{nbsp_word}\ta\n{nbsp_word}"),
        (1, 2, None),
        (1, 3, " "),
    ]
    lines = [
        (file_id, line_no, 1, "s", text)
        for file_id, line_no, text in [*texts, (2, None, "a b")]
    ]
    folder = write_tables(
        tmp_path, text_lines=lines, stop_words=[(1, "the"), (2, None), (3, "a b")]
    )
    assert_same_rows(
        words.word_cooccurrence(spark, folder),
        [("a", control_word, 2, 2.0), ("a", nbsp_word, 2, 2.0)],
    )


def test_empty_input_produces_no_pairs(spark, empty_folder):
    assert words.word_cooccurrence(spark, empty_folder).isEmpty()
