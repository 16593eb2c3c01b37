"""Join and partitioning helpers for skewed data."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_HOT_KEYS = 1000
MAX_SALTS = 4096
MAX_BROADCAST_ROWS = 500_000
MAX_GROUP_ROWS = 200_000
ROWS_PER_SALT = 50_000


def find_hot_keys(
    key_counts: DataFrame, key: str, count_col: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Find the keys that need salting, given their approximate row counts in `count_col`.

    At most `MAX_HOT_KEYS` are returned, so the result is safe to broadcast. A key excluded by this limit
    accounts for at most 0.1% of the rows.
    """
    n_salts = least(ceil(col(count_col) / rows_per_salt), lit(MAX_SALTS))
    hot_keys = key_counts.filter(isnotnull(key) & (col(count_col) > rows_per_salt))
    return (
        hot_keys.orderBy(desc(count_col), key)
        .limit(MAX_HOT_KEYS)
        .select(key, n_salts.alias("_salts"))
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, hot: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join `df` to a `lookup` with one row per key, salting the `hot` keys from `find_hot_keys`."""
    hot = broadcast(hot.toDF(key, "_salts"))
    n_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot, key, "left").select(
        *df.columns, pmod(xxhash64(*df.columns), n_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(hot, key, "left").select(
        *lookup.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def with_group_sum(
    df: DataFrame,
    key: str,
    value_col: Column,
    output_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
    tasks: int | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Add `output_col` with the sum of `value_col` over rows sharing a non-null key. `df` is scanned repeatedly.

    Non-skewed groups use a window. Up to `MAX_HOT_KEYS` groups, estimated by sampling to exceed
    `max_group_rows`, are aggregated separately and their sums broadcast, so their rows are never shuffled.
    `tasks` sets the number of shuffle partitions for the window; by default the session determines it.

    Passing known `hot` keys skips the sampling and lets their filter be pushed down to the Parquet reader.
    """

    def add_window_sum(subset: DataFrame) -> DataFrame:
        subset = subset.repartition(tasks, key) if tasks else subset
        return subset.withColumn(
            output_col, F.sum(value_col).over(Window.partitionBy(key))
        )

    if hot is None:
        fraction = min(1.0, 50 / max_group_rows)
        sample_counts = df.sample(fraction, seed=0).groupBy(xxhash64(key)).count()
        hot = (
            sample_counts.filter(col("count") > fraction * max_group_rows)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        is_hot = xxhash64(key).isin([row[0] for row in hot])
    else:
        is_hot = isnotnull(key) & col(key).isin(hot)
    if not hot:
        return add_window_sum(df)
    hot_key_sums = (
        df.filter(is_hot).groupBy(key).agg(F.sum(value_col).alias(output_col))
    )
    return add_window_sum(df.filter(~is_hot)).unionByName(
        df.join(broadcast(hot_key_sums), key)
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a table of a few numeric columns if its row count is small enough, else hint a sort-merge join."""
    return (
        broadcast(df)
        if row_count <= MAX_BROADCAST_ROWS
        else prepare_for_skew_join(df).hint("merge")
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to a potentially skewed table.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    Without the rebalance, the final aggregation would run in the join's stage and prevent the split.
    """
    return aggregated.hint("rebalance")


def compute_partition_count(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return a partition count for compute-heavy work that scales with the data, with at least one per core.

    AQE sizes partitions by bytes, which would leave such work on too few cores.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame for compute-heavy work, with an explicit count to prevent AQE coalescing."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
