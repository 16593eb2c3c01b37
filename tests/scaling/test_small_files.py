"""Test that small files share directories and tasks, and that their contents are preserved."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyway.sinks import export
from tallyway.sources.documents import read_documents
from tallyway.sources.map_xml import read_map
from tallyway.sources.request_files import read_route_requests
from tests.support.compare import assert_same_rows


def read_file_contents(spark, folder):
    return read_documents(spark, folder, "\n").whole.select(
        "file_id", col("text").cast("binary")
    )


def test_exported_files_share_folders(spark):
    df = spark.range(100, numPartitions=2).selectExpr(
        "id AS file_id", "concat(id, ' 7') AS body"
    )
    folder = export.export_documents(df, "body")
    assert len(list(Path(folder.removeprefix("file:")).rglob("*"))) == 100 + 2
    assert_same_rows(
        read_route_requests(spark, folder).requests.drop("file"),
        [(n, 1, n, 7) for n in range(100)],
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_exported_text_is_identical_across_file_systems(spark, monkeypatch, is_mounted):
    if not is_mounted:
        monkeypatch.setattr(export, "mounted_path", lambda spark, path: None)
    # The invalid UTF-8 bytes are synthetic test data.
    bodies = [
        (0, b"\xef\xbb\xbf1\r\n2"),
        (-5, b"a\xff"),
        (None, b"b"),
        (2, None),
        (3, b""),
        (4, b"c"),
        (4, b"c"),
    ]
    df = spark.createDataFrame(bodies, "file_id long, body binary").withColumn(
        "body", col("body").cast("string")
    )
    expected = [
        (0, b"\xef\xbb\xbf1\r\n2\n"),
        (-5, b"a\xff\n"),
        (None, b"b\n"),
        (2, b"\n"),
        (3, b"\n"),
        (4, b"c\nc\n"),
    ]
    assert_same_rows(
        read_file_contents(
            spark, export.export_documents(df.repartition(3, "file_id"), "body")
        ),
        expected,
    )
    assert read_file_contents(
        spark, export.export_documents(df.limit(0), "body")
    ).isEmpty()


def test_export_task_retries_are_idempotent(spark, tmp_path, monkeypatch):
    def run_attempt(attempt_id, batches):
        task_context = SimpleNamespace(
            taskAttemptId=lambda: attempt_id, partitionId=lambda: 0
        )
        monkeypatch.setattr(
            export, "TaskContext", SimpleNamespace(get=lambda: task_context)
        )
        list(export._write_documents(batches, str(tmp_path)))

    def yield_batch_then_fail():
        yield batch
        raise ConnectionError

    batch = pa.record_batch({"name": ["1.txt"], "content": [b"1 2"]})
    with pytest.raises(ConnectionError):
        run_attempt(0, yield_batch_then_fail())
    run_attempt(1, [batch])
    run_attempt(2, [batch])
    assert_same_rows(read_file_contents(spark, str(tmp_path)), [(1, b"1 2\n")])


def test_small_files_share_tasks(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for node_id in range(100 * parallelism):
        (tmp_path / f"{node_id}.osm").write_text(
            f'<osm><node id="{node_id}" lat="1" lon="2"/></osm>'
        )
    extracts = read_map(spark, str(tmp_path))
    requests_df = read_route_requests(spark, str(tmp_path)).requests
    assert_same_rows(
        extracts.nodes(),
        [(node_id, 1.0, 2.0, 1) for node_id in range(100 * parallelism)],
    )
    for parsed_df in (extracts.files, requests_df):
        assert len(parsed_df.inputFiles()) <= 2 * parallelism
