"""Read route request files: alternating source and destination ids, separated by any ASCII whitespace."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    floor,
    isnull,
    lead,
    lit,
    posexplode,
    regexp_extract_all,
    transform,
    when,
)

from tallyway.functions.arrays import first_or_null
from tallyway.functions.text import parse_long
from tallyway.plans.scratch import materialize
from tallyway.sources.documents import (
    FILE_KEY_COLUMNS,
    MAX_WHOLE_FILE_BYTES,
    read_documents,
)

REQUEST_ORDER_COLUMNS = [*FILE_KEY_COLUMNS, "request_no"]


@dataclass(frozen=True)
class ParsedRequests:
    """Parsed `requests` (`request_no`, `src`, `dst`) and `rejected` files (`reason`). Both include the file key."""

    requests: DataFrame
    rejected: DataFrame


def _with_parsed_ids(texts: DataFrame) -> DataFrame:
    """Parse `text` into `ids`, with null for non-integer tokens.

    `total` is the token count, and `read` is the number of ids before the first null.
    """
    ids = transform(regexp_extract_all("text", lit(r"\S+"), 0), parse_long)
    num_read = array_position(array_append(transform("ids", isnull), True), True) - 1
    return texts.select(*FILE_KEY_COLUMNS, "piece", ids.alias("ids")).withColumns(
        {"total": array_size("ids"), "read": num_read}
    )


def _with_file_context(chunks_df: DataFrame) -> DataFrame:
    """Recompute `total` and `read` per file, add the token offset `before`, and append the next chunk's first id."""
    chunk_window = Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("piece")
    file_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_null_index = F.min(
        when(col("read") < col("total"), col("before") + col("read"))
    )
    context_df = (
        chunks_df.filter("total > 0")
        .withColumn("before", F.sum("total").over(chunk_window) - col("total"))
        .select(
            "file",
            "piece",
            "before",
            F.sum("total").over(file_window).alias("total"),
            coalesce(
                first_null_index.over(file_window), F.sum("total").over(file_window)
            ).alias("read"),
            lead("first_id").over(chunk_window).alias("next_id"),
        )
    )
    joined_df = chunks_df.select(*FILE_KEY_COLUMNS, "piece", "ids").join(
        context_df, ["file", "piece"]
    )
    return joined_df.withColumn("ids", array_append("ids", col("next_id"))).drop(
        "next_id"
    )


def read_route_requests(
    spark: SparkSession, path: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> ParsedRequests:
    """Read a request file, or all files under a directory. Pairs may span or share lines.

    Parsing a file stops silently at the first non-integer source. If a destination before that point is missing
    or not an integer, the entire file is rejected.
    """
    documents = read_documents(spark, path, "\n \t\r\v\f", max_whole_bytes)
    parsed_df = documents.stage_whole(_with_parsed_ids).rows.withColumn(
        "before", lit(0)
    )
    if documents.pieces is not None:
        chunks_df = materialize(
            _with_parsed_ids(documents.pieces).withColumn(
                "first_id", first_or_null("ids")
            )
        )
        parsed_df = parsed_df.unionByName(_with_file_context(chunks_df))

    num_read = col("read")
    token_index = col("before") + col("index")
    adjacent_pairs = arrays_zip(
        F.slice("ids", 1, array_size("ids") - 1).alias("src"),
        F.slice("ids", 2, array_size("ids")).alias("dst"),
    )
    requests_df = (
        parsed_df.select(
            *FILE_KEY_COLUMNS,
            "read",
            "before",
            posexplode(when(num_read > 0, adjacent_pairs)).alias("index", "pair")
        )
        .filter((num_read % 2 == 0) & (token_index % 2 == 0) & (token_index < num_read))
        .select(
            *FILE_KEY_COLUMNS,
            (floor(token_index / 2) + 1).alias("request_no"),
            "pair.*"
        )
    )
    reason = when(num_read == col("total"), "missing_destination").otherwise(
        "bad_destination"
    )
    rejected_df = parsed_df.filter((num_read % 2 == 1) & (col("before") == 0)).select(
        *FILE_KEY_COLUMNS, reason.alias("reason")
    )
    return ParsedRequests(requests_df, rejected_df)
