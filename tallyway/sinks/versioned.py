"""Versioned Parquet tables with atomic, labelled commits.

Each commit writes a new directory, then an empty marker file that references it. Readers see only committed
directories, so an interrupted write leaves the table unchanged. Labels that are already committed are skipped, so
retrying a merge or micro-batch is idempotent. Files are never deleted. Concurrent writers are not supported.
"""

from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from tallyway import filesystem
from tallyway.plans.ranking import get_first_per_group


class _Commit(NamedTuple):
    folder: str
    kind: str
    label: str


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self._steps())

    def _steps(self) -> list[_Commit]:
        markers = filesystem.list_dir(self.spark, f"{self.path}/_steps")
        return [_Commit(*map(unquote, marker.split(".", 2))) for marker in markers]

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        commits = self._steps()
        if any(commit.label == label for commit in commits):
            return
        commit_dir = f"{len(commits):010d}-{uuid4().hex[:12]}"
        df.write.parquet(f"{self.path}/{commit_dir}")
        filesystem.touch(
            self.spark,
            f"{self.path}/_steps/{commit_dir}.{kind}.{quote(label, safe='')}",
        )

    def _scan(self, commits: list[_Commit], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{commit.folder}" for commit in commits)
        )


class AppendTable(_VersionedTable):
    """An append-only table. Every `fan_in` commits in the same tier are compacted to limit file listing on reads."""

    fan_in = 16

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows, unless `label` is already committed."""
        self._commit(df.select(self.columns), "append", label)
        while (
            len(recent := self._current()[-self.fan_in :]) == self.fan_in
            and recent[0].kind == recent[-1].kind
        ):
            self._commit(
                self._scan(recent, self.schema),
                f"{recent[0].kind}-merged",
                f"{recent[-1].label}/merged",
            )

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._scan(self._current(), self.schema)

    def _current(self) -> list[_Commit]:
        active_commits = []
        for commit in self._steps():
            active_commits = [
                *(
                    active_commits
                    if commit.kind == "append"
                    else active_commits[: -self.fan_in]
                ),
                commit,
            ]
        return active_commits

    def read_touched(self, label: str, time_column: str, *other_keys: str) -> DataFrame:
        """Return all rows that match a row of commit `label` on `time_column` and `other_keys`.

        The commit's `time_column` range is pushed down to the scan to skip files outside that range.
        """
        commit_df = self._scan(
            [commit for commit in self._steps() if commit.label == label], self.schema
        )
        bounds = (
            agg_func(time_column).cast("timestamp") for agg_func in (F.min, F.max)
        )
        min_time, max_time = (
            timestamp_micros(lit(micros).cast("long")).cast(
                commit_df.schema[time_column].dataType
            )
            for micros in commit_df.agg(*map(unix_micros, bounds)).first()
        )
        in_range_df = self.read().filter(col(time_column).between(min_time, max_time))
        return in_range_df.join(commit_df, [time_column, *other_keys], "left_semi")


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per non-null key.

    An upsert writes only the changed rows, which readers merge with the latest full snapshot. After
    `max_patches` upserts, the table is compacted into a new snapshot to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: list[str],
        max_patches: int = 8,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.max_patches = max_patches

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with `df`, unless `label` is already committed."""
        self._commit(df.select(self.columns), "full", label)

    def upsert(self, df: DataFrame, label: str, delete: Column | None = None) -> None:
        """Upsert rows by key and delete those matching `delete`, unless `label` is already committed."""
        is_deleted = lit(False) if delete is None else delete
        self._commit(
            df.select(*self.columns, is_deleted.alias("_removed")), "patch", label
        )
        if len(self._current()[1]) >= self.max_patches:
            self.replace(self.read(), f"{label}/compacted")

    def read(self) -> DataFrame:
        """Return the current table state. Later commits do not affect the returned DataFrame."""
        snapshot_commits, patches = self._current()
        base_df = self._scan(snapshot_commits, self.schema)
        if not patches:
            return base_df
        changes_df = reduce(
            DataFrame.union,
            (
                self._scan([patch], f"{self.schema}, _removed boolean").withColumn(
                    "_step", lit(index)
                )
                for index, patch in enumerate(patches)
            ),
        )
        latest_df = (
            changes_df
            if len(patches) == 1
            else get_first_per_group(changes_df, self.key, desc("_step"))
        )
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        return (
            latest_df.filter(~col("_removed"))
            .select(self.columns)
            .unionByName(unchanged_df)
        )

    def _current(self) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest full snapshot commit, if any, and the patches committed after it."""
        commits = self._steps()
        patch_start = max(
            (i + 1 for i, commit in enumerate(commits) if commit.kind == "full"),
            default=0,
        )
        return commits[:patch_start][-1:], commits[patch_start:]
