"""Read plain text files. A path may be a file, a directory or a glob."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    when,
)

from tallyway import filesystem
from tallyway.functions.text import BYTE_ORDER_MARK
from tallyway.plans.ranking import add_running_totals


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line into a `text` column."""
    return spark.read.text(path).select(col("value").alias("text"))


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read a stopword list with one untrimmed `word` per line. Raise an error if the path is unreadable."""
    return read_text(spark, path).withColumnRenamed("text", "word")


def read_verbatim_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of a job's output verbatim, with its `file` and a within-file sort key, `place`.

    Spark strips a file's leading U+FEFF as a byte order mark (BOM). Here it is part of a word, so it is restored.
    """
    raw_df = spark.read.text(path)
    file = col("_metadata.file_path")
    row_id = monotonically_increasing_id()

    def select_lines(file_filter: Column) -> DataFrame:
        sort_key = array("_metadata.file_block_start", row_id).alias("place")
        return raw_df.filter(file_filter).select(
            file.alias("file"), sort_key, col("value").alias("line")
        )

    bom = BYTE_ORDER_MARK.encode()
    is_first_line = array_max("place") == 0
    bom_files = [
        name
        for name in filesystem.list_input_files(raw_df)
        if filesystem.read_head(spark, name, len(bom)) == bom
    ]
    lines_df = select_lines(~file.isin(bom_files))
    for name in bom_files:
        restored_line = concat_ws("", when(is_first_line, BYTE_ORDER_MARK), "line")
        lines_df = lines_df.union(
            select_lines(file == name).withColumn("line", restored_line)
        )
    return lines_df


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its 1-based `position` across all files, ordered by file name."""
    lines_df = read_verbatim_lines(spark, path)
    return add_running_totals(
        lines_df, [col("file"), col("place")], position=lit(1)
    ).select("position", "line")
