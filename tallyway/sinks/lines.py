"""Writers for sorted text output.

Each writer creates a directory of part files that are globally sorted when read in file name order. Lines are
neither quoted nor escaped, and there is no header.
"""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from tallyway.filesystem import replacing


def sort_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sort across all partitions: numbers by value, strings by UTF-8 bytes."""
    return df.orderBy(*keys)


def _write_lines(
    df: DataFrame, sort_columns: list[str], line: Column | str, path: str, replace: bool
) -> None:
    with (
        replacing(df.sparkSession, path) if replace else nullcontext(path)
    ) as output_dir:
        sort_by_key(df, *sort_columns).select(line).write.text(output_dir)


def write_counts(counts: DataFrame, path: str, replace: bool = False) -> None:
    """Write `word<TAB>count` lines sorted by word. `path` must not exist unless `replace` is set."""
    _write_lines(counts, ["word"], concat_ws("\t", "word", "cnt"), path, replace)


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Write `count<TAB>word` lines in rank order to a new directory."""
    _write_lines(
        ranking, ["position"], concat_ws("\t", "cnt", "word"), path, replace=False
    )


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """Write each vertex's `line`, sorted numerically by `node_id`, overwriting existing output."""
    _write_lines(adjacency, ["node_id"], "line", path, replace=True)


def write_routes(routes: DataFrame, path: str, sort_columns: list[str]) -> None:
    """Write each route's `line`, sorted by `sort_columns`, overwriting existing output."""
    _write_lines(routes, sort_columns, "line", path, replace=True)
