"""Blocked cross join for reports with one row per pair, such as a distance matrix."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence


def blocked_cross_join(
    left: DataFrame, right: DataFrame, block_rows: int = 1000
) -> DataFrame:
    """Cross join two materialized tables. Their column names must not overlap.

    Use this only when the output needs every pair. The product is split into tiles of about `block_rows` rows
    per side, one per task, so task size stays bounded regardless of input size.
    """
    n_blocks = {
        name: math.ceil((df.count() + 1) / block_rows)
        for name, df in (("_row", left), ("_column", right))
    }

    def replicate_to_tiles(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return df.select(
            "*",
            pmod(F.hash(df.columns[0]), n_blocks[hash_col]).alias(hash_col),
            explode(sequence(lit(0), lit(n_blocks[replica_col] - 1))).alias(
                replica_col
            ),
        ).repartition(math.prod(n_blocks.values()), *n_blocks)

    join_keys = list(n_blocks)
    return (
        replicate_to_tiles(left, *join_keys)
        .join(replicate_to_tiles(right, *reversed(join_keys)), join_keys)
        .drop(*join_keys)
    )
