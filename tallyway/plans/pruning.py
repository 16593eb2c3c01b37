"""Predicate pushdown for small lookups against large sorted tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

MAX_PRUNING_KEYS = 1000


def build_pruning_filter(column: str, keys: DataFrame) -> Column:
    """Build an IN filter on `column` from the single-column `keys`, or a no-op filter if there are too many.

    Unlike a join, the filter is pushed down to the Parquet reader, which skips pages with no matching keys.
    Callers must still perform the join.
    """
    values = [row[0] for row in keys.distinct().take(MAX_PRUNING_KEYS + 1)]
    return col(column).isin(values) if len(values) <= MAX_PRUNING_KEYS else lit(True)
