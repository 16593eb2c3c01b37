"""Streaming jobs that read Parquet files as they arrive in an input directory.

Each run resumes from the job's `state` directory. It stops after processing all available data, unless `every`
sets a trigger interval, such as `1 minute`, at which to keep polling.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators.routing.router import Router
from tallyway.operators.words.corpora import tag_corpora
from tallyway.sources.tables import SCHEMAS
from tallyway.sources.text_files import read_stopwords
from tallyway.streaming.replay import read_parquet_stream
from tallyway.streaming.roads import (
    AdjacencyUpdateJob,
    OriginDemandJob,
    RouteRequestJob,
)
from tallyway.streaming.words import (
    DailyTopWordsJob,
    NewWordsJob,
    RunningCommonWordsJob,
    RunningWordCountJob,
)

FILES_PER_BATCH = 1000


def _read_input_stream(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    return read_parquet_stream(spark, inbox, SCHEMAS[table_name], FILES_PER_BATCH)


def follow_word_count(
    spark: SparkSession, inbox: str, state: str, every: str | None = None
) -> None:
    """Maintain running word counts over a stream of text lines."""
    RunningWordCountJob(spark, state).run(
        _read_input_stream(spark, inbox, "text_lines"), every
    )


def follow_common_words(
    spark: SparkSession,
    first: str,
    second: str,
    stop_list: str,
    state: str,
    every: str | None = None,
) -> None:
    """Maintain a ranking of the words common to two streaming corpora."""
    lines = tag_corpora(
        _read_input_stream(spark, first, "text_lines"),
        _read_input_stream(spark, second, "text_lines"),
    )
    RunningCommonWordsJob(spark, state, read_stopwords(spark, stop_list)).run(
        lines, every
    )


def follow_daily_words(
    spark: SparkSession,
    inbox: str,
    stop_list: str,
    state: str,
    every: str | None = None,
) -> None:
    """Maintain the most frequent words per day."""
    DailyTopWordsJob(spark, state, read_stopwords(spark, stop_list)).run(
        _read_input_stream(spark, inbox, "text_lines"), every
    )


def follow_new_words(
    spark: SparkSession, inbox: str, state: str, every: str | None = None
) -> None:
    """Emit each word once, when it is first seen."""
    NewWordsJob(spark, state).run(_read_input_stream(spark, inbox, "text_lines"), every)


def follow_route_requests(
    spark: SparkSession, index: str, inbox: str, state: str, every: str | None = None
) -> None:
    """Compute routes for a stream of requests using a saved route index."""
    RouteRequestJob(spark, state, Router.load(spark, index)).run(
        _read_input_stream(spark, inbox, "route_requests"), every
    )


def follow_origin_demand(
    spark: SparkSession, inbox: str, state: str, every: str | None = None
) -> None:
    """Aggregate route demand per origin over sliding one-hour windows."""
    OriginDemandJob(spark, state).run(
        _read_input_stream(spark, inbox, "route_requests"), every
    )


def follow_way_changes(
    spark: SparkSession, snapshot: str, inbox: str, state: str, every: str | None = None
) -> None:
    """Initialize an adjacency list from a Parquet snapshot of ways and update it from a change stream."""
    job = AdjacencyUpdateJob(spark, state)
    job.start_from(spark.read.schema(SCHEMAS["map_ways"]).parquet(snapshot))
    job.run(_read_input_stream(spark, inbox, "way_changes"), every)
