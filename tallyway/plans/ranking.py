"""Ranking helpers that avoid shuffling an entire table or group into a single task."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from tallyway.plans.scratch import materialize


def get_top_k_per_group(
    df: DataFrame, group_cols: list[str], sort_cols: list[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `position`.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_cols))
    return df.withColumn("position", position).filter(col("position") <= k)


def get_first_per_group(
    df: DataFrame, group_cols: list[str], *sort_cols: Column | str
) -> DataFrame:
    """Return the first row of each group. Spark also applies this limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_cols))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def add_running_totals(
    df: DataFrame, sort_cols: list[Column], **value_cols: Column
) -> DataFrame:
    """Add a global running total for each named integer expression. `sort_cols` must produce no ties.

    The table is range-partitioned and each partition is summed independently. One row of subtotals per
    partition is collected to the driver to compute the starting offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*sort_cols).withColumn("_range", spark_partition_id())
    )
    subtotals = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(value_col) for value_col in value_cols.values()))
        .collect()
    )
    shifted_subtotals = np.zeros(
        (len(value_cols), max((row[0] for row in subtotals), default=0) + 2), np.int64
    )
    for partition_id, *sums in subtotals:
        shifted_subtotals[:, partition_id + 1] = sums
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: lit(offsets)[col("_range")] + F.sum(value_col).over(cumulative_window)
        for (name, value_col), offsets in zip(
            value_cols.items(), shifted_subtotals.cumsum(axis=1)
        )
    }
    return partitioned.withColumns(totals).drop("_range")
