"""Queries that run the file-to-file jobs on the tables in a data folder.

Each query exports its tables in the job's input format, runs the job, and returns the job's output.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_distinct,
    lit,
    regexp_extract,
    split,
)

from tallyway.functions.arrays import join_ids
from tallyway.functions.tags import format_tags
from tallyway.jobs import maps, words
from tallyway.operators.roads.tiles import TILE_COLUMNS
from tallyway.plans.concurrent import run_concurrently
from tallyway.plans.scratch import new_scratch_path
from tallyway.queries.inputs import text_lines
from tallyway.sinks.export import export_documents, export_lines
from tallyway.sources.count_files import parse_counts, read_counts
from tallyway.sources.map_xml import read_map
from tallyway.sources.tables import read_table, table_path, repartition_small_scan


def text_files(spark: SparkSession, folder: str, corpus: int | None = None) -> str:
    """Export the text lines, optionally filtered to one corpus, and return the output directory."""
    lines = text_lines(spark, folder)
    return export_lines(
        lines if corpus is None else lines.filter(col("corpus") == corpus), "text"
    )


def stop_list_file(spark: SparkSession, folder: str) -> str:
    """Export the stop words and return the output directory."""
    return export_lines(read_table(spark, folder, "stop_words").dropna(), "word")


def count_files(spark: SparkSession, folder: str) -> str:
    """Export the saved counts and return the output directory."""
    return export_lines(read_table(spark, folder, "count_lines"), "line")


def map_files(spark: SparkSession, folder: str) -> str:
    """Export the map extracts and return the output directory."""
    extracts = repartition_small_scan(
        read_table(spark, folder, "map_files"), "file_id", long_rows=True
    )
    return export_documents(extracts, "xml_text")


def request_files(spark: SparkSession, folder: str) -> str:
    """Export the request files and return the output directory."""
    return export_documents(
        repartition_small_scan(read_table(spark, folder, "request_files"), "file_id"),
        "body",
    )


def _export_corpora_and_stop_list(spark: SparkSession, folder: str) -> list[str]:
    corpus_export_tasks = (
        partial(text_files, spark, folder, corpus) for corpus in (1, 2)
    )
    return run_concurrently(
        spark, *corpus_export_tasks, partial(stop_list_file, spark, folder)
    )


def _new_output_and_rejected_paths(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "output"), new_scratch_path(spark, "rejected")


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in text files and write the counts sorted by word."""
    output_path = new_scratch_path(spark, "output")
    words.count_words(spark, text_files(spark, folder), output_path)
    return read_counts(spark, output_path).pairs.select("word", "cnt")


def top_common_words_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 20 most frequent words common to two text corpora."""
    return words.rank_common_words(
        spark,
        *_export_corpora_and_stop_list(spark, folder),
        new_scratch_path(spark, "output"),
    )


def common_word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every word common to two text corpora, with the larger of its two counts."""
    output_path = new_scratch_path(spark, "output")
    words.save_common_words(
        spark, *_export_corpora_and_stop_list(spark, folder), output_path
    )
    return read_counts(spark, output_path).pairs.select("word", "cnt")


def rank_saved_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top 20 words by maximum count in the saved count files."""
    output_path, rejected_path = _new_output_and_rejected_paths(spark)
    return words.rank_saved_counts(
        spark, count_files(spark, folder), output_path, rejected=rejected_path
    )


def max_saved_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the saved counts and return each word's maximum count and number of distinct files."""
    parsed_counts = parse_counts(read_table(spark, folder, "count_lines"))
    words.write_compacted(parsed_counts, *_new_output_and_rejected_paths(spark))
    return parsed_counts.pairs.groupBy("word").agg(
        F.max("cnt").alias("cnt"), count_distinct("file_id").alias("n_files")
    )


def load_saved_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved counts into a typed table and return the valid word-count pairs and rejected lines."""
    output_path, rejected_path = _new_output_and_rejected_paths(spark)
    words.write_count_table(
        parse_counts(read_table(spark, folder, "count_lines")),
        output_path,
        rejected_path,
    )
    rejected_lines = spark.read.parquet(rejected_path).select(
        "file_id", "line_no", lit(0).alias("pair_no"), col("reason").alias("status")
    )
    return (
        spark.read.parquet(output_path)
        .withColumn("status", lit("ok"))
        .unionByName(rejected_lines, allowMissingColumns=True)
    )


def load_map_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nodes from map XML files into one validated table."""
    output_path, rejected_path = _new_output_and_rejected_paths(spark)
    maps.load_nodes(spark, map_files(spark, folder), output_path, rejected_path)
    return spark.read.parquet(output_path)


def load_map_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ways from map XML files into one table and return them with refs and tags as strings."""
    output_path, rejected_path = _new_output_and_rejected_paths(spark)
    maps.load_ways(spark, map_files(spark, folder), output_path, rejected_path)
    return spark.read.parquet(output_path).withColumns(
        {"refs": join_ids(col("refs")), "tags": format_tags()}
    )


def load_request_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load route request files into a table of numbered origin-destination pairs."""
    output_path, rejected_path = _new_output_and_rejected_paths(spark)
    maps.load_requests(spark, request_files(spark, folder), output_path, rejected_path)
    return spark.read.parquet(output_path).drop("file")


def road_adjacency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the adjacency list of the roads in map XML files."""
    output_path, rejected_path = _new_output_and_rejected_paths(spark)
    maps.export_adjacency(spark, map_files(spark, folder), output_path, rejected_path)
    node_ids = split("value", " ")
    return spark.read.text(output_path).select(
        node_ids[0].cast("long").alias("node_id"),
        (array_size(node_ids) - 1).cast("long").alias("out_degree"),
        col("value").alias("line"),
    )


def road_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read map XML and request files, then write the adjacency list and each request's shortest route."""
    input_paths = run_concurrently(
        spark, partial(map_files, spark, folder), partial(request_files, spark, folder)
    )
    return maps.road_routes(
        spark,
        *input_paths,
        new_scratch_path(spark, "adjacency"),
        *_new_output_and_rejected_paths(spark),
    ).drop("file")


def road_extracts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Split the map snapshot into one XML extract of complete roads per tile and return each file's elements."""
    output_path = new_scratch_path(spark, "extracts")
    maps.cut_extracts(
        spark,
        table_path(folder, "map_nodes"),
        table_path(folder, "map_ways"),
        output_path,
    )
    extracts = read_map(spark, output_path)
    tile_cols = [
        regexp_extract("file", f".*/{name}=(-?[0-9]+)/", 1).cast("int").alias(name)
        for name in TILE_COLUMNS
    ]

    def select_element_columns(
        elements: DataFrame, kind: str, *extra_cols: Column | str
    ) -> DataFrame:
        return elements.select(
            *tile_cols,
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("element_id"),
            *extra_cols,
        )

    ways = select_element_columns(
        extracts.way_elements(),
        "way",
        join_ids(col("refs")).alias("refs"),
        format_tags().alias("tags"),
    )
    return select_element_columns(
        extracts.node_elements(), "node", "lat", "lon"
    ).unionByName(ways, allowMissingColumns=True)
