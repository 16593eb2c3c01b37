"""Test that the inverted index scales by task count rather than task size."""

from collections import Counter

from pyspark.sql.functions import input_file_name, spark_partition_id

from tallyway.operators.words import files


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "TEXT_BYTES_PER_TASK", 1000)
    monkeypatch.setattr(files, "POSTINGS_PER_TASK", 200)
    lines_df = spark.range(4000).selectExpr(
        "id AS file_id", "id AS line_no", "concat('a', id, ' b', id div 4) AS text"
    )
    postings_df = files.postings(lines_df, spark.sql("SELECT 'the' AS word"))
    path = str(tmp_path / "index")
    files.write_index(postings_df, path)
    index_df = files.read_index(spark, path)
    partition_id = spark_partition_id()
    filename = input_file_name()
    for df, group_key in (
        (postings_df, partition_id),
        (files.merge_postings_by_file(index_df), partition_id),
        (index_df, filename),
    ):
        row_counts = Counter(
            row.part for row in df.withColumn("part", group_key).collect()
        )
        assert row_counts.total() == 8000 and max(row_counts.values()) < 400, df.columns
