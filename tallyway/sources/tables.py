"""Schemas and readers for the Parquet tables stored at `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

_TAGS_FIELD = "tags array<struct<k: string, v: string>>"
_NODE_FIELDS = f"node_id long, lat double, lon double, {_TAGS_FIELD}, version int, edited_at timestamp"
_WAY_FIELDS = (
    f"way_id long, refs array<long>, {_TAGS_FIELD}, version int, edited_at timestamp"
)
_CHANGE_FIELDS = "change_type string, arrived_at timestamp"

SCHEMAS = {
    "text_lines": (
        "file_id long, line_no long, corpus int, source string, text string,"
        " written_at timestamp, arrived_at timestamp"
    ),
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "stop_words": "line_no long, word string",
    "count_lines": "file_id long, line_no long, line string",
    "map_files": "file_id long, xml_text string",
    "request_files": "file_id long, body string",
    "map_nodes": _NODE_FIELDS,
    "map_ways": _WAY_FIELDS,
    "node_changes": f"{_NODE_FIELDS}, {_CHANGE_FIELDS}",
    "way_changes": f"{_WAY_FIELDS}, {_CHANGE_FIELDS}",
    "route_requests": "request_id long, src long, dst long, requested_at timestamp, arrived_at timestamp",
    "saved_routes": "route_id long, src long, dst long, line string",
    "depots": "depot_id long, depot_name string, node_id long",
    "city_nodes": "node_id long, lat double, lon double",
    "city_ways": f"way_id long, refs array<long>, {_TAGS_FIELD}",
    "city_requests": "request_id long, src long, dst long",
}


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table in `folder`."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from `folder` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def repartition_small_scan(
    df: DataFrame, partition_column: str, long_rows: bool = False
) -> DataFrame:
    """Hash-repartition a scan with fewer partitions than cores, so that expensive work uses every core.

    Larger scans are already parallel and are not shuffled. Set `long_rows` to also repartition at exactly one
    partition per core: such tables have so few row groups that most of those partitions may be empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    return (
        df.repartition(num_cores, partition_column)
        if num_partitions < num_cores or (long_rows and num_partitions == num_cores)
        else df
    )
