"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates its lineage, and the data survives executor loss. It also gives Spark accurate
size statistics, so downstream joins broadcast a side only when it is actually small.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from tempfile import gettempdir
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyway.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_intermediate_tables: ContextVar[list["Staged"]] = ContextVar("short_lived")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{gettempdir()}"


@cache
def _get_app_temp_folder(context: SparkContext, parent: str) -> TemporaryFolder:
    return TemporaryFolder(context, parent)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new path in the checkpoint directory, retained until the application ends."""
    return _get_app_temp_folder(spark.sparkContext, get_checkpoint_dir(spark)).new_path(
        purpose
    )


@dataclass(frozen=True)
class Staged:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    _folder: TemporaryFolder
    _path: str

    def discard(self) -> None:
        """Delete the table's files. Call this only when no plan will read the table again."""
        self._folder.discard(self._path)


def stage(
    df: DataFrame, session: SparkSession | None = None, /, **metrics: Column
) -> Staged:
    """Write `df` to the checkpoint directory, computing its row count and `metrics` in the same pass.

    The table is read back using `session`, which defaults to the session of `df`.
    """
    spark = session or df.sparkSession
    folder = _get_app_temp_folder(spark.sparkContext, get_checkpoint_dir(spark))
    path = folder.new_path("table")
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
    df.observe(observation, F.count(lit(1)).alias("count"), *aggregates).write.parquet(
        path
    )
    observed = observation.get
    staged = Staged(
        spark.read.schema(df.schema).parquet(path),
        observed["count"],
        observed,
        folder,
        path,
    )
    _intermediate_tables.get([]).append(staged)
    return staged


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the checkpoint directory and read it back, so it is computed only once."""
    return stage(df).rows


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete tables staged inside the `with` block on exit, so long-running jobs do not accumulate files."""
    token = _intermediate_tables.set([])
    try:
        yield
    finally:
        for staged in _intermediate_tables.get():
            staged.discard()
        _intermediate_tables.reset(token)


def stage_result(compute: Callable[[], DataFrame]) -> Staged:
    """Stage the result of `compute` and delete any intermediate tables it staged."""
    with short_lived_tables():
        result = stage(compute())
        _intermediate_tables.get().pop()
    _intermediate_tables.get([]).append(result)
    return result
