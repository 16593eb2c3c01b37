"""Export text columns as plain input files for the file-based jobs."""

import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, printf, replace, when

from tallyway.filesystem import mounted_path
from tallyway.functions.text import BYTE_ORDER_MARK
from tallyway.plans.scratch import new_scratch_path


def _to_single_line(text: Column) -> Column:
    single_line = replace(replace(text, lit("\n"), lit(" ")), lit("\r"), lit(" "))
    # Line readers strip a BOM at the start of a file, which would change the first word. Prepend a newline to keep it.
    return when(
        text.startswith(BYTE_ORDER_MARK), concat(lit("\n"), single_line)
    ).otherwise(single_line)


def export_lines(df: DataFrame, column: str) -> str:
    """Write a column to a new directory, one line per row, and return its path.

    Embedded line breaks are replaced with spaces, preserving word boundaries and keeping each row on one line.
    """
    path = new_scratch_path(df.sparkSession, "lines")
    df.select(_to_single_line(col(column))).write.text(path)
    return path


def _write_documents(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write a task's files to a hidden staging directory. The first attempt to finish commits by renaming it."""
    task_context = TaskContext.get()
    staging_dir = f"{folder}/_attempt-{task_context.taskAttemptId()}"
    final_dir = f"{folder}/part-{task_context.partitionId():05}"
    os.makedirs(staging_dir)
    for batch in batches:
        for name, content in zip(batch["name"].to_pylist(), batch["content"]):
            if parent := os.path.dirname(name):
                os.makedirs(f"{staging_dir}/{parent}", exist_ok=True)
            with open(f"{staging_dir}/{name}", "ab") as file:
                file.writelines([content.as_py() or b"", b"\n"])
    try:
        os.rename(staging_dir, final_dir)
    except OSError:
        if not os.path.isdir(final_dir):
            raise
    yield from ()


def export_documents(df: DataFrame, column: str) -> str:
    """Write a column to a new directory, one file per `file_id`, and return its path.

    On a mounted file system, tasks write the files directly. Spark's writer adds a directory and a checksum per
    file, may spawn a process to set permissions on all three, and moves them sequentially at commit time.
    """
    path = new_scratch_path(df.sparkSession, "documents")
    if (local_dir := mounted_path(df.sparkSession, path)) is None:
        df.select("file_id", column).write.partitionBy("file_id").text(path)
        return path
    file_name = printf(
        when(col("file_id") >= 0, "%s.txt").otherwise("file_id=%s/part.txt"), "file_id"
    )
    files = df.select(
        file_name.alias("name"), col(column).cast("binary").alias("content")
    )
    os.makedirs(local_dir)
    files.mapInArrow(
        partial(_write_documents, folder=local_dir), "name string"
    ).write.save(format="noop", mode="append")
    return path
