"""Read order-sensitive file formats, such as XML.

Small files are read whole, one per row. A large file would bottleneck a single task and might not fit in memory,
so Spark reads its splits in parallel and each task emits ordered chunks of a few thousand records. Compressed
files are always treated as large because their uncompressed size is unknown.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8, regexp_extract

from tallyway import filesystem
from tallyway.functions.text import parse_long
from tallyway.plans.scratch import Staged, stage
from tallyway.session import session_settings

MAX_WHOLE_FILE_BYTES = 16 * 2**20
SEPARATOR_SAMPLE_BYTES = 2**16
FILE_KEY_COLUMNS = ["file_id", "file"]

_CHUNK_SCHEMA = "file string, piece array<long>, text string"
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)\z"
# Spark's default file open cost is 4 MB, which packs only a few small files into each task.
_SMALL_FILE_SCAN_CONF = {
    "spark.sql.files.openCostInBytes": "8k",
    "spark.sql.files.maxPartitionBytes": "16m",
}


@dataclass(frozen=True)
class Documents:
    """File contents as rows of `file_id`, `file`, `piece` and `text`. `pieces` is None if no file was chunked.

    `file` is the path. `file_id` is parsed from `123.txt` or `file_id=123/part.txt`, and is null otherwise.
    Together they form the file sort key. `piece` orders the chunks within a file.
    """

    whole: DataFrame
    pieces: DataFrame | None

    def stage_whole(self, parse: Callable[[DataFrame], DataFrame]) -> Staged:
        """Apply `parse` to the `whole` files and stage the result, sizing input partitions by bytes."""
        with session_settings(self.whole.sparkSession, _SMALL_FILE_SCAN_CONF):
            return stage(parse(self.whole))

    def zero_byte_files(
        self, seen_df: DataFrame, num_seen_files: int
    ) -> DataFrame | None:
        """Return the zero-byte files that Spark lists but skips, or None if there are none.

        `num_seen_files` is the number of distinct files that produced rows.
        """
        if filesystem.count_input_files(self.whole) == num_seen_files:
            return None
        listed_df = self.whole.sparkSession.createDataFrame(
            pa.table({"file": filesystem.list_input_files(self.whole)})
        )
        return _with_file_id(listed_df.join(seen_df, "file", "left_anti"))


def _with_file_id(df: DataFrame) -> DataFrame:
    patterns = (r"/file_id=(-?[0-9]+)/[^/]*$", r"/([0-9]+)(\.[^/]*)?$")
    file_id = coalesce(
        *(parse_long(regexp_extract("file", pattern, 1)) for pattern in patterns)
    )
    return df.select(file_id.alias("file_id"), "*")


def _scan(
    spark: SparkSession, path: str, file_format: str = "text", **options: str | bool
) -> DataFrame:
    # Cap listing parallelism, or Spark launches one task per subdirectory.
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    with session_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    ):
        return spark.read.load(path, file_format, recursiveFileLookup=True, **options)


def _concat_records(
    batches: Iterator[pa.RecordBatch], separator: str
) -> Iterator[pa.RecordBatch]:
    chunk_counter, previous_split = count(), None
    for batch in batches:
        change_masks = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file", "offset")
        )
        for start, end in pairwise(
            [0, *np.flatnonzero(pc.or_(*change_masks)) + 1, len(batch)]
        ):
            current_split = file, offset = (
                batch["file"][start].as_py(),
                batch["offset"][start].as_py(),
            )
            is_file_start = offset == 0 and current_split != previous_split
            records = batch["value"][start:end].to_pylist()
            previous_split = current_split
            if text := separator.join(records if is_file_start else ["", *records]):
                yield pa.record_batch(
                    {
                        "file": [file],
                        "piece": [[offset, next(chunk_counter)]],
                        "text": [text],
                    }
                )


def _build_separator_filters(
    spark: SparkSession, path: str, is_large: Column, separators: str
) -> dict[str, Column]:
    """Group large files by the most frequent separator in their leading bytes, and return a filter per group."""
    if len(separators) == 1:
        return {separators: is_large}
    files_by_separator = defaultdict(list)
    for (file,) in (
        _scan(spark, path, "binaryFile")
        .filter(is_large)
        .select("_metadata.file_path")
        .collect()
    ):
        sample = filesystem.read_head(spark, file, SEPARATOR_SAMPLE_BYTES).decode(
            "latin-1"
        )
        files_by_separator[max(separators, key=sample.count)].append(file)
    return {
        separator: col("_metadata.file_path").isin(paths)
        for separator, paths in files_by_separator.items()
    }


def read_documents(
    spark: SparkSession,
    path: str,
    separators: str,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> Documents:
    """Read `path` recursively, splitting large files only before one of the characters in `separators`."""
    file = col("_metadata.file_path").alias("file")
    offset = col("_metadata.file_block_start").alias("offset")
    is_large = (col("_metadata.file_size") > max_whole_bytes) | col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_FILE_PATTERN)
    # `binaryFile` yields the same text as the `wholetext` option, but opens each file several times faster.
    files_df = _scan(spark, path, "binaryFile")
    text = col("content").cast("string").alias("text")
    empty_chunk_position = array().cast("array<long>").alias("piece")
    whole_df = _with_file_id(
        files_df.filter(~is_large).select(file, empty_chunk_position, text)
    )
    if not files_df.filter(is_large).rdd.getNumPartitions():
        return Documents(whole_df, None)
    chunk_dfs = (
        _scan(spark, path, lineSep=separator)
        .filter(file_filter)
        .select(file, offset, make_valid_utf8("value").alias("value"))
        .mapInArrow(partial(_concat_records, separator=separator), _CHUNK_SCHEMA)
        for separator, file_filter in _build_separator_filters(
            spark, path, is_large, separators
        ).items()
    )
    return Documents(whole_df, _with_file_id(reduce(DataFrame.union, chunk_dfs)))
