"""Queries that run the streaming jobs by replaying a data directory's tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from tallyway.operators.routing.router import Router, format_path
from tallyway.operators.words.corpora import tag_corpora
from tallyway.plans.scratch import new_scratch_path
from tallyway.queries.inputs import load_snapshot_graph
from tallyway.sources.tables import read_table
from tallyway.streaming.replay import backfill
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


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running word counts as text arrives."""
    job = RunningWordCountJob(spark, new_scratch_path(spark, "word-count"))
    return backfill(job, read_table(spark, folder, "text_lines"))


def stream_top_common_words(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a ranking of the words common to two streaming corpora."""
    job = RunningCommonWordsJob(
        spark,
        new_scratch_path(spark, "common-words"),
        read_table(spark, folder, "stop_words"),
    )
    lines = read_table(spark, folder, "text_lines")
    return backfill(
        job,
        lines,
        lambda stream: tag_corpora(
            stream.filter("corpus = 1"), stream.filter("corpus = 2")
        ),
    )


def stream_daily_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the most frequent words per day, handling duplicate and late-arriving lines."""
    job = DailyTopWordsJob(
        spark,
        new_scratch_path(spark, "daily-words"),
        read_table(spark, folder, "stop_words"),
    )
    return backfill(job, read_table(spark, folder, "text_lines"))


def stream_new_words(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each word once, when it first arrives."""
    job = NewWordsJob(spark, new_scratch_path(spark, "new-words"))
    return backfill(job, read_table(spark, folder, "text_lines"))


def stream_route_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute routes for requests as they arrive."""
    job = RouteRequestJob(
        spark,
        new_scratch_path(spark, "route-answers"),
        Router.build(load_snapshot_graph(spark, folder)),
    )
    return backfill(job, read_table(spark, folder, "route_requests")).withColumn(
        "path", format_path()
    )


def stream_origin_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate route demand per origin over one-hour sliding windows."""
    job = OriginDemandJob(spark, new_scratch_path(spark, "origin-demand"))
    return backfill(job, read_table(spark, folder, "route_requests"))


def stream_adjacency_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Update the road adjacency list as way changes arrive."""
    job = AdjacencyUpdateJob(spark, new_scratch_path(spark, "adjacency"))
    job.start_from(read_table(spark, folder, "map_ways"))
    return backfill(job, read_table(spark, folder, "way_changes"))
