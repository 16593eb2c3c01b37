"""File and directory operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from time import gmtime, strftime
from urllib.parse import unquote
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession | SparkContext, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path does not use the `file` scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input file URIs, formatted to match its `_metadata.file_path` column."""
    return [uri.replace(":///", ":/", 1) for uri in df.inputFiles()]


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without fetching each name from the JVM."""
    return len(df._jdf.inputFiles())


def read_head(spark: SparkSession, uri: str, n_bytes: int) -> bytes:
    """Read the first `n_bytes` of a file, decompressing it if needed. `uri` is URL-encoded, as Spark reports it."""
    fs, hadoop_path = _resolve_path(spark, unquote(uri))
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        return bytes(stream.readNBytes(n_bytes))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating the target's parent if needed."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to `path` once the `with` block succeeds.

    A failed run leaves the existing output unchanged. Existing output is never deleted: it is backed up next to
    `path` as `_<name>.replaced-<time>`, a name that Spark and Hadoop ignore when reading a directory.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    target = fs.makeQualified(hadoop_path)
    hidden_prefix = f"{target.getParent().toString().rstrip('/')}/_{target.getName()}"
    run_id = f"{strftime('%Y%m%dT%H%M%S', gmtime())}-{uuid4().hex[:8]}"
    yield f"{hidden_prefix}.new-{run_id}"
    if fs.exists(target):
        move(spark, path, f"{hidden_prefix}.replaced-{run_id}")
    move(spark, f"{hidden_prefix}.new-{run_id}", target.toString())


class TemporaryFolder:
    """A temporary directory that is deleted when the application exits. It only deletes paths that it allocated."""

    def __init__(self, spark_context: SparkContext, parent_dir: str):
        self._context = spark_context
        self._handed_out: set[str] = set()
        self.path = f"{parent_dir.rstrip('/')}/tallyway-{uuid4().hex}"
        fs, hadoop_path = _resolve_path(spark_context, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def new_path(self, prefix: str) -> str:
        """Allocate a unique path inside the directory."""
        path = f"{self.path}/{prefix}-{uuid4().hex[:12]}"
        self._handed_out.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a path allocated by `new_path` without waiting for exit. Any other path is ignored."""
        if path in self._handed_out:
            self._handed_out.remove(path)
            fs, hadoop_path = _resolve_path(self._context, path)
            fs.delete(hadoop_path, True)
