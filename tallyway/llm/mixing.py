"""Mix sources by target weight, interleaving them so that every contiguous range approximates those weights.

Each source's documents are shuffled and split into blocks with a fixed word count. The mix is a sequence of slots,
one per block. Slot n maps to the low-discrepancy point n / phi mod 1, where phi is the golden ratio, and is assigned
to the source whose cumulative weight interval contains that point. A source's k-th slot holds its k-th block.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyway.llm.documents import WORD, drop_null_ids, text_or_empty
from tallyway.plans.ranking import get_first_per_group, add_running_totals
from tallyway.plans.scratch import materialize

INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def allocate_capped_targets(
    weights: list[float], caps: list[float], total: float
) -> list[float]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over a cap among the other sources."""
    targets = [0.0] * len(weights)
    allocation_order = sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    )
    remaining_weight = math.fsum(weights)
    for i in allocation_order:
        targets[i] = float(
            min(caps[i], total * weights[i] / max(remaining_weight, weights[i]))
        )
        total = total - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def find_golden_ratio_stride(n_slots: int) -> int:
    """Find a stride coprime to `n_slots` such that stride / `n_slots` is near 1 / phi and has small partial quotients.

    Multiples of that fraction approximate the golden-ratio sequence and hit every multiple of 1 / `n_slots` exactly
    once, so each source gets exactly its quota of slots.
    """

    def sum_squared_quotients(stride: int) -> int:
        dividend, divisor, total = n_slots, stride, 0
        while divisor:
            dividend, divisor, total = (
                divisor,
                dividend % divisor,
                total + (dividend // divisor) ** 2,
            )
        return total

    ideal_stride = round(n_slots * INVERSE_GOLDEN_RATIO)
    candidates = (
        stride
        for stride in range(max(1, ideal_stride - 200), ideal_stride + 200)
        if math.gcd(stride, n_slots) == 1
    )
    return min(
        candidates,
        key=lambda stride: (sum_squared_quotients(stride), abs(stride - ideal_stride)),
    )


def _table(values: list[int] | list[float], dtype: type = np.int64) -> Column:
    """Build an array literal from `values`, padded with a trailing zero so that it is never empty."""
    return lit(np.array([*values, 0], dtype))


def build_interleave_schedule(spark: SparkSession, quotas: list[int]) -> DataFrame:
    """Assign each `slot` a `source_no` and a `block`, its zero-based rank among that source's slots."""
    n_slots = sum(quotas)
    source_offsets = [0, *accumulate(quotas)]
    point = (
        col("slot").cast("decimal(19, 0)")
        * find_golden_ratio_stride(n_slots)
        % max(1, n_slots)
    ).cast("long")

    def binary_search_step(index: Column, step: Column) -> Column:
        candidate = least(index + step, lit(len(quotas)))
        return when(
            _table(source_offsets)[candidate] <= col("point"), candidate
        ).otherwise(index)

    steps = [1 << power for power in reversed(range(len(quotas).bit_length()))]
    points = spark.range(n_slots).toDF("slot").withColumn("point", point)
    slots = points.select(
        "slot",
        aggregate(_table(steps, np.int32), lit(0), binary_search_step).alias(
            "source_no"
        ),
    )
    ranked = add_running_totals(slots, [col("source_no"), col("slot")], rank=lit(1))
    return ranked.select(
        "slot",
        "source_no",
        (col("rank") - 1 - _table(source_offsets)[col("source_no")]).alias("block"),
    )


def _split_into_blocks(
    doc_sizes: DataFrame,
    source_sizes: list[int],
    target_words: list[int],
    block_words: int,
    seed: int,
) -> DataFrame:
    """Take the first `target_words` of each source, reshuffled per `epoch`, and split documents at block boundaries."""
    source_no = col("source_no")
    epochs = [
        -(-n_words // max(1, size)) for n_words, size in zip(target_words, source_sizes)
    ]
    source_offsets = [
        0,
        *accumulate(size * n_epochs for size, n_epochs in zip(source_sizes, epochs)),
    ]
    doc_epochs = doc_sizes.filter(
        (col("size") > 0) & (_table(epochs)[source_no] > 0)
    ).select(
        "doc_id",
        "size",
        source_no,
        explode(sequence(lit(0), _table(epochs, np.int32)[source_no] - 1)).alias(
            "epoch"
        ),
    )
    sort_keys = [
        source_no,
        col("epoch"),
        xxhash64("doc_id", "epoch", lit(seed)),
        col("doc_id"),
    ]
    begin = col("total") - _table(source_offsets)[source_no] - col("size")
    spans = add_running_totals(doc_epochs, sort_keys, total=col("size")).withColumns(
        {
            "begin": begin,
            "end": least(begin + col("size"), _table(target_words)[source_no]),
        }
    )
    blocks = sequence(
        expr(f"begin DIV {block_words}"), expr(f"(`end` - 1) DIV {block_words}")
    )
    piece_begin = greatest("begin", col("block") * block_words)
    return (
        spans.filter(col("begin") < col("end"))
        .withColumn("block", explode(blocks))
        .select(
            source_no,
            "block",
            (piece_begin % block_words).alias("offset"),
            "doc_id",
            "epoch",
            (piece_begin - col("begin")).alias("start"),
            (least("end", (col("block") + 1) * block_words) - piece_begin).alias(
                "length"
            ),
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """A metadata-only plan for a data mix. Building it does not shuffle any text.

    `documents` has `doc_id`, `source`, `size` in words, and the `source_size` and `target` of its source.
    `pieces` defines the read order: each row places `length` words of `doc_id`, beginning at word `start`, at
    `offset` within `slot`. `epoch` identifies the pass over the source.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return `documents` with a `taken` column counting the words sampled from each, including repeats."""
        totals = self.pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return self.documents.join(totals, "doc_id", "left").fillna({"taken": 0})

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of `docs` as often as the mix samples it, rounding the count for truncated documents."""
        repeat_count = F.round(try_divide("taken", "size")).cast("int")
        sampled = (
            self.taken()
            .select("doc_id", repeat_count.alias("times"))
            .filter("times > 0")
        )
        rows = docs.select("doc_id", struct("*").alias("row")).join(sampled, "doc_id")
        deduplicated = get_first_per_group(
            rows, ["doc_id"], length("row.text").desc(), "row.text"
        )
        return deduplicated.select("row", explode(sequence(lit(1), "times"))).select(
            "row.*"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    budget: float = 1.0,
    max_repeats: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the total word count, allocated across `source` values by `weights`.

    Each source is capped at `max_repeats` times its word count, and any shortfall is redistributed to the others.
    A source contributes its target, rounded down to whole words, and completes an epoch before repeating any
    document. Only its last block may be partial. The result depends on `seed` but not on partitioning; hash ties
    are broken by ID.

    Use the key None to weight the null source. A source without a weight contributes nothing and has a null
    `source_size`. Null, empty and blank texts have no words and are never sampled. Long texts span multiple
    blocks. Rows are deduplicated by ID, keeping the largest. Rows with a null ID are dropped.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    spark = docs.sparkSession
    sources = sorted(weights, key=lambda source: (source is None, source))
    source_lookup = broadcast(
        spark.createDataFrame(list(enumerate(sources)), "source_no int, name string")
    )
    metadata = struct(
        regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size"), "source"
    )
    rows = drop_null_ids(docs).select("doc_id", metadata.alias("described"))
    deduplicated = (
        rows.groupBy("doc_id")
        .agg(F.max("described").alias("described"))
        .select("doc_id", "described.*")
    )
    doc_sizes = materialize(
        deduplicated.join(
            source_lookup, col("source").eqNullSafe(col("name")), "left"
        ).drop("name")
    )
    totals = dict(doc_sizes.groupBy("source_no").sum("size").collect())
    source_sizes = [totals.get(source_no, 0) for source_no in range(len(sources))]
    caps = [max_repeats * size for size in source_sizes]
    targets = allocate_capped_targets(
        [weights[source] for source in sources], caps, budget * sum(totals.values())
    )
    target_words = [math.floor(round(target, 6)) for target in targets]
    slots = build_interleave_schedule(
        spark, [-(-n_words // block_words) for n_words in target_words]
    )
    pieces = _split_into_blocks(
        doc_sizes, source_sizes, target_words, block_words, seed
    ).join(slots, ["source_no", "block"])
    source_columns = {
        "source_size": _table(source_sizes)[col("source_no")],
        "target": coalesce(_table(targets, np.float64)[col("source_no")], lit(0.0)),
    }
    return MixPlan(
        doc_sizes.withColumns(source_columns).drop("source_no"),
        pieces.select("slot", "offset", "doc_id", "epoch", "start", "length"),
    )
