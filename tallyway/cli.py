"""Command-line interface. Each subcommand maps to a job function and takes its arguments from that signature."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tallyway.jobs import maps, streams, words
from tallyway.queries.catalog import discover_queries
from tallyway.session import build_session

logger = logging.getLogger("tallyway")


def print_route(spark: SparkSession, map_path: str, src: int, dst: int) -> None:
    """Print the status, length in metres and ids of the shortest route between two nodes of a map."""
    route = maps.find_single_route(spark, map_path, src, dst).first()
    print(
        route.status,
        "" if route.metres is None else f"{route.metres:.3f}",
        route.line,
        sep="\t",
    )


def run_query(
    spark: SparkSession, name: str, folder: str, output: str | None = None
) -> None:
    """Run a named query on a folder of Parquet tables, and show its first rows or write it to a new folder."""
    result = discover_queries()[name](spark, folder)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


COMMANDS = {
    "word-count": words.count_words,
    "top-common-words": words.rank_common_words,
    "common-word-counts": words.save_common_words,
    "rank-counts": words.rank_saved_counts,
    "compact-counts": words.compact_counts,
    "load-counts": words.load_counts,
    "routes": maps.road_routes,
    "route": print_route,
    "adjacency": maps.export_adjacency,
    "build-index": maps.build_route_index,
    "routes-from-index": maps.answer_from_index,
    "index-tables": maps.index_tables,
    "answer-table": maps.answer_table_from_index,
    "cut-extracts": maps.cut_extracts,
    "load-nodes": maps.load_nodes,
    "load-ways": maps.load_ways,
    "load-requests": maps.load_requests,
    "stream-word-count": streams.follow_word_count,
    "stream-common-words": streams.follow_common_words,
    "stream-daily-words": streams.follow_daily_words,
    "stream-new-words": streams.follow_new_words,
    "stream-routes": streams.follow_route_requests,
    "stream-demand": streams.follow_origin_demand,
    "stream-adjacency": streams.follow_way_changes,
    "query": run_query,
}

ARGUMENT_OPTIONS = {
    "text": {"help": "text file or folder"},
    "first": {"help": "the first corpus"},
    "second": {"help": "the second corpus"},
    "stop_list": {"help": "text file with one stop word per line"},
    "counts": {"help": "count file or folder"},
    "map_path": {"help": "map XML file or folder"},
    "requests": {"help": "route request file or folder"},
    "nodes": {"help": "Parquet table of node_id, lat and lon"},
    "ways": {"help": "Parquet table of way_id, refs and tags"},
    "table": {"help": "Parquet table of request_id, src and dst"},
    "index": {"help": "folder written by build-index or index-tables"},
    "inbox": {"help": "folder into which Parquet files arrive"},
    "state": {"help": "folder for the job's checkpoint and results"},
    "every": {"help": "keep polling at this interval, such as '1 minute'"},
    "rejected": {"help": "folder in which to keep rejected input with the reason"},
    "k": {"help": "length of the ranking"},
    "score": {
        "choices": ["max", "min"],
        "help": "which of a word's two counts ranks it",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Required job parameters become positional arguments and the rest become options."""
    parser = argparse.ArgumentParser(
        prog="tallyway", description="Word statistics and road routing on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            options = {
                "type": int if parameter.annotation is int else str,
                **ARGUMENT_OPTIONS.get(parameter.name, {}),
            }
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    **options,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    try:
        job(SparkSession.getActiveSession() or build_session(), **options)
    except (PySparkException, OSError) as exc:
        logger.error("%s", exc)
        return 1
    return 0
