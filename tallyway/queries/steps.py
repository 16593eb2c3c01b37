"""Individual steps of the word and routing jobs, exposed as queries for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id

from tallyway.functions.arrays import join_ids
from tallyway.functions.tags import format_tags
from tallyway.operators.roads import network
from tallyway.operators.routing import demand, router, single
from tallyway.operators.words import corpora, counting
from tallyway.plans.ranking import add_running_totals
from tallyway.plans.scratch import materialize, new_scratch_path
from tallyway.queries import files, words
from tallyway.queries.inputs import (
    load_nodes_and_ways,
    requests,
    load_snapshot_graph,
    load_text_and_stop_words,
    text_lines,
)
from tallyway.sinks import lines
from tallyway.sources import count_files, map_xml, request_files, text_files
from tallyway.sources.tables import read_table


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files line by line."""
    return text_files.read_text(spark, files.text_files(spark, folder))


def read_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Read and deduplicate the entries of a stop word file."""
    return text_files.read_stopwords(
        spark, files.stop_list_file(spark, folder)
    ).distinct()


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid (word, count) pairs from saved count files."""
    return count_files.read_counts(
        spark, files.count_files(spark, folder)
    ).pairs.select("word", "cnt")


def read_osm_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read nodes from OpenStreetMap XML files."""
    return map_xml.read_osm_nodes(spark, files.map_files(spark, folder))


def read_osm_ways(spark: SparkSession, folder: str) -> DataFrame:
    """Read ways from OpenStreetMap XML files."""
    return _stringify_arrays(
        map_xml.read_osm_ways(spark, files.map_files(spark, folder))
    )


def read_route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read numbered origin-destination pairs from route request files."""
    return request_files.read_route_requests(
        spark, files.request_files(spark, folder)
    ).requests.drop("file")


def write_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the word counts as text and return the output lines with their positions."""
    path = new_scratch_path(spark, "counts")
    lines.write_counts(words.word_count(spark, folder), path)
    return text_files.read_numbered_lines(spark, path)


def write_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Write the common word ranking as text and return the output lines with their positions."""
    path = new_scratch_path(spark, "ranking")
    lines.write_ranking(words.top_common_words(spark, folder), path)
    return text_files.read_numbered_lines(spark, path)


def write_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Write the snapshot's adjacency list as text and return the output lines with their positions."""
    path = new_scratch_path(spark, "adjacency")
    lines.write_adjacency(adjacency_list(spark, folder), path)
    return text_files.read_numbered_lines(spark, path)


def write_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Write one route per request as text and return the output lines with their positions."""
    path = new_scratch_path(spark, "routes")
    lines.write_routes(format_routes(spark, folder), path, ["request_id"])
    return text_files.read_numbered_lines(spark, path)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token, with its file ID and line number."""
    return counting.tokenize(text_lines(spark, folder)).select(
        "file_id", "line_no", "word"
    )


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tokens that are not stop words."""
    return counting.remove_stopwords(
        tokenize(spark, folder), read_table(spark, folder, "stop_words")
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each word per source."""
    return counting.count_tokens(counting.tokenize(text_lines(spark, folder)), "source")


def tag_corpora(spark: SparkSession, folder: str) -> DataFrame:
    """Read two text corpora into one DataFrame, tagging each line with its corpus."""
    return corpora.tag_corpora(
        *(
            text_files.read_text(spark, files.text_files(spark, folder, i))
            for i in (1, 2)
        )
    )


def corpus_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each word, with one count column per corpus."""
    return corpora.count_corpus_words(*load_text_and_stop_words(spark, folder))


def common_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words found in both corpora, with the larger of their two counts."""
    return corpora.common_words(corpus_counts(spark, folder))


def max_per_word(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum saved count for each word."""
    return counting.get_max_count_per_word(
        count_files.parse_counts(read_table(spark, folder, "count_lines")).pairs
    )


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the counts by word in UTF-8 byte order and number the rows in the resulting order."""
    sorted_df = lines.sort_by_key(words.word_count(spark, folder), "word")
    indexed_df = materialize(
        sorted_df.withColumn("place", monotonically_increasing_id())
    )
    return add_running_totals(indexed_df, [col("place")], position=lit(1)).select(
        "position", "word", "cnt"
    )


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the 20 most frequent words across all text."""
    return counting.top_k(words.word_count(spark, folder))


def filter_highways(spark: SparkSession, folder: str) -> DataFrame:
    """Return the way records that have a `highway` tag."""
    roads = network.filter_highways(read_table(spark, folder, "map_ways"))
    return _stringify_arrays(roads.select("way_id", "refs", "tags"))


def way_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Add a `oneway` flag to each road record."""
    roads = network.add_way_direction(
        network.filter_highways(read_table(spark, folder, "map_ways"))
    )
    return roads.withColumn("refs", join_ids(col("refs")))


def way_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each road record into directed edges."""
    return network.road_edges(read_table(spark, folder, "map_ways"))


def distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated directed edges, including those whose endpoints lack coordinates."""
    return network.deduplicate_edges(way_edges(spark, folder))


def adjacency_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-neighbours of every node ID referenced by a road."""
    return network.build_adjacency_list(way_edges(spark, folder)).select(
        "node_id", "line"
    )


def weighted_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the length in metres of each edge whose endpoints both have coordinates."""
    return load_snapshot_graph(spark, folder).edges.select("src", "dst", "metres")


def road_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the road graph's vertices to their outgoing edges."""
    graph = network.road_graph(*load_nodes_and_ways(spark, folder))
    outgoing_edges = graph.edges.withColumnRenamed("src", "node_id")
    return graph.vertices.join(outgoing_edges, "node_id", "left").select(
        "node_id", "lat", "lon", "dst", "metres"
    )


def check_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each saved route's requested origin and destination exist in the road graph."""
    route_endpoints = read_table(spark, folder, "saved_routes").drop("line")
    return router.check_endpoints(
        route_endpoints, load_snapshot_graph(spark, folder).vertices
    )


def shortest_path(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest path for the most requested origin-destination pair."""
    pair_counts = demand.count_requests_per_pair(
        requests(spark, folder).filter("src != dst")
    )
    top_pair = (
        pair_counts.orderBy(desc("n_requests"), "src", "dst")
        .limit(1)
        .drop("n_requests")
    )
    return single.route_first_request(
        load_snapshot_graph(spark, folder), top_pair
    ).withColumn("path", router.format_path())


def format_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Format each request's shortest path as a list of node IDs, or as `No path`."""
    routes = router.route_batch(
        load_snapshot_graph(spark, folder), requests(spark, folder)
    )
    return materialize(router.format_routes(routes).select("request_id", "line"))


def road_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Union the snapshot's routing outputs: one adjacency line per vertex and one route line per request."""
    adjacency = adjacency_list(spark, folder).select(
        lit("adjacency"), "node_id", "line"
    )
    routes = format_routes(spark, folder).select(lit("routes"), "request_id", "line")
    return adjacency.union(routes).toDF("output", "id", "line")


def _stringify_arrays(ways: DataFrame) -> DataFrame:
    return ways.withColumns({"refs": join_ids(col("refs")), "tags": format_tags()})
