"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_held_out(id_column: str) -> Column:
    """Flag ids divisible by 5 as held out for evaluation. They are excluded from training but still scored."""
    return col(id_column) % 5 == 0
