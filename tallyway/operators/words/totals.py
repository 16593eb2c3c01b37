"""Persistent word totals, updated incrementally without recounting earlier text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tallyway.operators.words.counting import word_count
from tallyway.sinks.versioned import KeyedTable

_WIDE_DECIMAL_TYPE = "decimal(28, 0)"


def _checked_cast_to_long(total: Column) -> Column:
    """Cast a decimal total to long, raising an error on overflow regardless of ANSI mode."""
    overflow_error = raise_error(
        concat(lit("total exceeds 64 bits for the word "), "word")
    )
    return coalesce(total.try_cast("long"), overflow_error)


class WordTotals:
    """A table with the columns `word`, `total` and `outcome`.

    `outcome` is `unchanged` for a word only in the initial totals, `inserted` for one only in merged text,
    and `updated` for one in both. It does not depend on how the text was split into batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, "word string, total long, outcome string", key=["word"]
        )

    def start_from(self, counts: DataFrame) -> None:
        """Initialize the totals with the sum of `cnt` per word. This is a no-op if already initialized."""
        sums = counts.groupBy("word").agg(
            F.sum(col("cnt").cast(_WIDE_DECIMAL_TYPE)).alias("total")
        )
        totals = sums.withColumns(
            {"total": _checked_cast_to_long(col("total")), "outcome": lit("unchanged")}
        )
        self._table.replace(totals, "start")

    def merge(self, lines: DataFrame, batch_id: str) -> None:
        """Add a batch's word counts to the totals. The upsert is idempotent per `batch_id`."""
        total = coalesce("total", lit(0)).cast(_WIDE_DECIMAL_TYPE) + col("cnt")
        outcome = when(col("outcome") != "inserted", "updated").otherwise("inserted")
        updates = word_count(lines).join(self.read(), "word", "left")
        self._table.upsert(
            updates.withColumns(
                {"total": _checked_cast_to_long(total), "outcome": outcome}
            ),
            f"text-{batch_id}",
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()
