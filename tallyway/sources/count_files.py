"""Read saved word counts: lines of alternating words and integers, usually one `word<TAB>count` pair per line."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exists,
    get,
    inline,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
)

from tallyway.functions.arrays import size_or_zero
from tallyway.functions.text import parse_long, split_words
from tallyway.sources.text_files import read_verbatim_lines


@dataclass(frozen=True)
class ParsedCounts:
    """Parse result: valid `pairs` (`pair_no`, `word`, `cnt`) and `rejected` lines (`line`, `reason`)."""

    pairs: DataFrame
    rejected: DataFrame


def parse_counts(lines: DataFrame) -> ParsedCounts:
    """Parse the `line` column into (word, count) pairs. Other columns pass through to both results.

    The entire line is rejected as `missing_count` if it has an odd number of tokens, or as `bad_count` if any
    count is not a valid 64-bit integer. Null and blank lines are skipped.
    """
    passthrough_columns = [name for name in lines.columns if name != "line"]
    reason = when(size_or_zero("_tokens") % 2 == 1, "missing_count").when(
        exists("_counts", isnull), "bad_count"
    )
    parsed_df = (
        lines.withColumn("_tokens", split_words("line"))
        .withColumn(
            "_counts",
            transform(F.filter("_tokens", lambda _, i: i % 2 == 1), parse_long),
        )
        .withColumn("reason", reason)
    )
    pairs = transform(
        "_counts",
        lambda cnt, i: struct(
            (i + 1).alias("pair_no"),
            get("_tokens", 2 * i).alias("word"),
            cnt.alias("cnt"),
        ),
    )
    return ParsedCounts(
        pairs=parsed_df.select(
            *passthrough_columns, inline(when(isnull("reason"), pairs))
        ),
        rejected=parsed_df.filter(isnotnull("reason")).select(
            *passthrough_columns, "line", "reason"
        ),
    )


def read_counts(spark: SparkSession, path: str) -> ParsedCounts:
    """Read and parse count files. Both results include each row's source `file`."""
    return parse_counts(read_verbatim_lines(spark, path).select("file", "line"))
