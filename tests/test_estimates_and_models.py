"""Tests for the error bounds of approximate queries and the quality of model output."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random
from statistics import mean, median

import numpy as np
import pytest
from tallyway.queries import roads, routes, words
from tests.support import plain
from tests.support.awkward import START_TIME
from tests.support.tables import load, write_tables


def test_vocabulary_sizes_are_within_five_percent(spark, folder):
    words_by_day = defaultdict(set)
    for row in load(folder, "text_lines"):
        words_by_day[row["arrived_at"].date()].update(plain.words(row["text"]))
    rows = sorted(words.approx_vocabulary_size(spark, folder).collect())
    assert [row.arrived_on for row in rows] == sorted(
        day for day in words_by_day if words_by_day[day]
    )
    cumulative_words = set()
    for row in rows:
        cumulative_words |= words_by_day[row.arrived_on]
        assert row[1:] == pytest.approx(
            (len(words_by_day[row.arrived_on]), len(cumulative_words)), rel=0.05, abs=2
        )


def test_frequent_words_include_heavy_hitters_and_exclude_rare_words(spark, folder):
    counts = Counter(word for _, tokens in plain.kept_words(folder) for word in tokens)
    total = counts.total()
    rows = words.approx_frequent_words(spark, folder).collect()
    assert {row.word for row in rows} >= {
        word for word, cnt in counts.items() if cnt >= total / 1000
    }
    for row in rows:
        assert row.total_words == total
        assert counts[row.word] >= total / 2000 >= abs(row.est_cnt - counts[row.word])


def test_shared_vocabulary_error_is_within_five_percent_of_union_size(spark, folder):
    vocabularies = defaultdict(set)
    for row, tokens in plain.kept_words(folder):
        if tokens and row["source"] is not None:
            vocabularies[row["source"]].update(tokens)
    rows = sorted(words.approx_shared_vocabulary(spark, folder).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(vocabularies), 2))
    for row in rows:
        a = vocabularies[row.source_a]
        b = vocabularies[row.source_b]
        assert row[2:] == pytest.approx(
            (len(a | b), len(a & b)), abs=max(2, 0.05 * len(a | b))
        )
        assert 0 <= row.shared_words <= row.union_words


def test_segment_quantiles_are_within_rank_error_bound(spark, folder):
    coords = plain.snapshot(folder).spots
    lengths = defaultdict(list)
    for way in {
        way["way_id"]: way for way in load(folder, "map_ways") if plain.is_road(way)
    }.values():
        road_class = plain.get_first_tag(way, "highway")
        for a, b in pairwise(way["refs"] or []):
            if a in coords and b in coords:
                lengths["unknown" if road_class is None else road_class].append(
                    plain.haversine(coords[a], coords[b])
                )
    rows = sorted(roads.approx_segment_length_quantiles(spark, folder).collect())
    expected = [
        (name, pct, len(lengths[name]))
        for name in sorted(lengths)
        for pct in (1, 25, 50, 75, 99)
    ]
    assert [row[:3] for row in rows] == expected
    for row in rows:
        sorted_lengths, n = sorted(lengths[row.road_class]), row.n_segments
        ranks = range(
            bisect_left(sorted_lengths, row.metres - 1e-6) + 1,
            bisect_right(sorted_lengths, row.metres + 1e-6) + 1,
        )
        assert any(
            abs(rank - n * row.pct / 100) <= 0.001 * n + 1 for rank in ranks
        ), row


def test_reach_counts_are_within_error_bounds(spark, folder):
    graph = plain.snapshot(folder)
    estimates = dict(roads.approx_reach_counts(spark, folder).collect())
    assert estimates.keys() == graph.exits.keys()
    exact = {
        vertex: len(plain.find_reachable(vertex, graph.exits, 20))
        for vertex in estimates
    }
    errors = [
        abs(estimates[v] - exact[v]) / exact[v]
        for v in exact
        if abs(estimates[v] - exact[v]) > 1
    ]
    assert (
        sum(error > 0.15 for error in errors) <= 0.05 * len(exact)
        and max(errors, default=0) <= 0.5
    )


@pytest.mark.routing
def test_route_lengths_are_overestimated_by_at_most_ten_percent(spark, folder):
    requests = plain.requests(folder)
    exact_routes = plain.snapshot(folder).answers(requests.values())
    rows = routes.approx_route_lengths(spark, folder).collect()
    assert sorted(row.request_id for row in rows) == sorted(requests)
    for row in rows:
        status, metres, _ = exact_routes[requests[row.request_id]]
        assert row.status == status
        assert (
            metres - 1e-6 <= row.est_metres <= 1.1 * metres
            if status == "ok"
            else row.est_metres is None
        )


def test_betweenness_is_within_five_percentage_points(spark, folder):
    graph = plain.snapshot(folder)
    n = len(graph.exits)
    path_counts = Counter()
    for origin in graph.exits:
        for _, _, path in graph.search(origin).values():
            path_counts.update(path[1:-1])
    expected = {vertex: path_counts[vertex] / (n * (n - 1)) for vertex in graph.exits}
    estimates = dict(roads.approx_betweenness(spark, folder).collect())
    assert estimates == pytest.approx(expected, abs=0.05)
    assert all(
        estimates[vertex] == 0 for vertex in graph.exits if not path_counts[vertex]
    )


def test_regions_are_balanced_with_small_edge_cut(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    graph = plain.snapshot(folder)
    region_by_node = dict(
        roads.balanced_road_regions(spark, folder).select("node_id", "region").collect()
    )
    sizes = Counter(region_by_node.values())
    assert region_by_node.keys() == graph.exits.keys() and sorted(sizes) == list(
        range(8)
    )
    assert all(
        size == pytest.approx(len(region_by_node) / 8, rel=0.12)
        for size in sizes.values()
    )
    assert sum(
        region_by_node[a] != region_by_node[b] for a, b in graph.ways
    ) < 0.04 * len(graph.ways)


@pytest.fixture(scope="module")
def themed_folder(tmp_path_factory):
    """Generate 90 files on three topics, plus 40 files of 5,200 filler words that each outnumber any topic word."""
    rng = Random(3)
    topics = [[f"{letter}{i}" for i in range(25)] for letter in "abc"]
    filler = [f"x{i}" for i in range(5200)]
    texts = [
        (file_id, " ".join(rng.sample(topics[file_id % 3], 25)))
        for file_id in range(90)
    ]
    texts += [
        (file_id, " ".join(filler[start::100]))
        for file_id in range(91, 131)
        for start in range(100)
    ]
    lines = [
        (file_id, line_no, 1, "s", text, START_TIME, START_TIME)
        for line_no, (file_id, text) in enumerate(texts)
    ]
    stop_word_line = (90, 1, 1, "s", "the", START_TIME, START_TIME)
    return write_tables(
        tmp_path_factory.mktemp("themed"),
        text_lines=[*lines, stop_word_line],
        stop_words=[(1, "the")],
    )
