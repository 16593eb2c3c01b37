"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    encode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    reverse,
    when,
)

# Only space, tab, line feed, carriage return and form feed separate words.
WORD_SEPARATORS = " \t\n\r\f"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_LETTER_MARK_OR_NUMBER = r"[\p{L}\p{M}\p{N}]"


def split_words(text: Column | str) -> Column:
    """Split text into words, preserving order, case and punctuation. Returns null for null text."""
    return regexp_extract_all(text, lit(f"[^{WORD_SEPARATORS}]+"), 0)


def first_word(text: Column | str) -> Column:
    """Return the first word, or null if there is none, without tokenizing the rest of the text."""
    return regexp_substr(text, lit(f"[^{WORD_SEPARATORS}]+"))


def last_word(text: Column | str) -> Column:
    """Return the last word, or null if there is none."""
    return reverse(first_word(reverse(text)))


def normalize_token(token: Column | str) -> Column:
    """Lowercase a token and trim it to its first and last letter, mark or number. Returns "" if it has none."""
    return lower(
        regexp_extract(
            token, f"(?s){_LETTER_MARK_OR_NUMBER}(.*{_LETTER_MARK_OR_NUMBER})?", 0
        )
    )


def utf16_sort_key(word: Column | str) -> Column:
    """Return a key that sorts by UTF-16 code units, as Java strings do. Spark itself sorts by code point."""
    return encode(word, "UTF-16BE")


def parse_long(token: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. Returns null for other input or on overflow."""
    return when(token.rlike(r"\A[+-]?[0-9]+\z"), token.try_cast("long"))


def parse_decimal(token: Column) -> Column:
    """Parse a decimal number as a double. Unlike a cast, this returns null for `NaN`, `1f` and hex literals."""
    pattern = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
    return when(token.rlike(pattern), token.try_cast("double"))
