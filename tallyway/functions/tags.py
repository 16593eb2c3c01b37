"""Column expressions for the `tags` column of a map element, an `array<struct<k, v>>`.

Tags are stored as an array rather than a map because keys may be duplicated or null. Comparisons are exact matches.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    concat_ws,
    get,
    lit,
    struct,
    transform,
)


def has_tag_key(key: str) -> Column:
    """Return whether any tag has this key. The result is never null."""
    return coalesce(array_contains("tags.k", key), lit(False))


def has_tag(key: str, *values: str) -> Column:
    """Return whether any tag has this key and one of these values. The result is never null."""
    target_tags = array(
        *(struct(lit(key).alias("k"), lit(value).alias("v")) for value in values)
    )
    return coalesce(arrays_overlap("tags", target_tags), lit(False))


def first_value(key: str) -> Column:
    """Return the value of the first tag with this key, or null if there is none."""
    return get("tags.v", array_position("tags.k", key).cast("int") - 1)


def format_tags() -> Column:
    """Format the tags as `k=v|k=v`, rendering null keys and values as empty strings."""
    pairs = transform("tags", lambda tag: array_join(array(tag.k, tag.v), "=", ""))
    return concat_ws("|", pairs)
