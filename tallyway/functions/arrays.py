"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    lit,
    try_element_at,
)


def size_or_zero(array_col: Column | str) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(array_col), lit(0))


def first_or_null(array_col: Column | str) -> Column:
    """Return the first element, or null if there is none."""
    return try_element_at(array_col, lit(1))


def last_or_null(array_col: Column | str) -> Column:
    """Return the last element, or null if there is none."""
    return try_element_at(array_col, lit(-1))


def zip_with_next(array_col: Column, current_field: str, next_field: str) -> Column:
    """Pair each element with the next one in a struct. The last element is paired with null."""
    return arrays_zip(
        array_col.alias(current_field),
        F.slice(array_col, 2, size_or_zero(array_col)).alias(next_field),
    )


def join_ids(ids: Column, separator: str = " ") -> Column:
    """Join ids into a delimited string, with `?` for null elements. Returns null for a null array."""
    return array_join(ids.cast("array<string>"), separator, "?")
