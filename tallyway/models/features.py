"""Feature vector helpers for Spark MLlib."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType


def collect_sparse_vector(index_col: str, value_col: str, size: int) -> Column:
    """Aggregate rows with distinct indices below `size` into a sparse vector, using JSON to avoid a Python UDF."""
    entries = sort_array(collect_list(struct(index_col, value_col)))
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": entries[index_col],
        "values": entries[value_col],
    }
    vector = struct(*(field.alias(name) for name, field in fields.items()))
    return from_json(
        to_json(struct(vector.alias("v"))), StructType().add("v", VectorUDT())
    ).v
