"""Check queries against hand-computed results on a small synthetic dataset."""

import math

import pytest

from tallyway.queries import files, roads, routes, words
from tests.support.awkward import ONE_WAY_TAGS, ROAD_TAGS, START_TIME
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables

# Length of 0.001 degrees along the equator or a meridian.
STEP_METRES = 6_371_000 * math.radians(0.001)


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    """Write the example tables and return their directory.

    Main Street runs east through nodes 1, 2 and 3. From node 2, a one-way lane goes north to 4 and a path south to 5.
    """
    grid_positions = {1: (0, 0), 2: (0, 1), 3: (0, 2), 4: (1, 1), 5: (-2, 1), 6: (0, 2)}
    nodes = [
        (id_, north / 1000, east / 1000)
        for id_, (north, east) in grid_positions.items()
    ]
    places = [
        (20, 0.0, 0.003, [("amenity", "cafe")]),
        (21, 0.0, -0.0091, [("amenity", "bench")]),
    ]
    ways = [
        (10, [1, 2, 3, 6], [*ROAD_TAGS, ("name", "Main")]),
        (11, [2, 4], [*ONE_WAY_TAGS, ("name", "Lane")]),
        (12, [2, 5, 99], [*ROAD_TAGS, ("oneway", "-1")]),
        (13, [2, 3], [*ROAD_TAGS, ("junction", "roundabout"), ("name", "Ring")]),
    ]
    saved_routes = [
        (1, 4, "1 -> 2 -> 4"),
        (4, 1, "4 -> 2 -> 1"),
        (2, 99, "2 -> 5 -> 99"),
        (1, 3, "1 -> 2"),
        (1, 2, "1->2"),
        (4, 1, "No path"),
        (1, 5, "1 -> 2 -> 3 -> 6 -> 3 -> 2 -> 5"),
        (5, 3, "5 -> 2 -> 3"),
        (5, 4, "5 -> 2 -> 4"),
    ]
    lines = [(1, 1, "a the b a"), (1, 1, "a the b a"), (2, 1, "b c"), (3, 1, "the")]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        map_nodes=nodes + places,
        map_ways=ways,
        saved_routes=[
            (route_id, *route) for route_id, route in enumerate(saved_routes)
        ],
        text_lines=[
            (file_id, line_no, 1, "s", text, START_TIME, START_TIME)
            for file_id, line_no, text in lines
        ],
        stop_words=[(1, "the")],
    )


EXPECTED = {
    words.word_cooccurrence: [("a", "b", 4, 2 * 5 * 4 / (4 * 5))],
    words.file_keywords: [
        (1, 1, "a", 4, 4 * math.log(2)),
        (1, 2, "b", 2, 0.0),
        (2, 1, "c", 1, math.log(2)),
        (2, 2, "b", 1, 0.0),
    ],
    roads.wrong_way_edges: [(2, 5, 12), (5, 99, 12)],
    roads.split_roads_at_junctions: [
        (10, 1, 1, 2, 1, False, STEP_METRES),
        (10, 2, 2, 3, 1, False, STEP_METRES),
        (10, 3, 3, 6, 1, False, 0.0),
        (11, 1, 2, 4, 1, True, STEP_METRES),
        (12, 1, 2, 99, 2, False, None),
        (13, 1, 2, 3, 1, False, STEP_METRES),
    ],
    roads.snap_places_to_roads: [(20, 3, STEP_METRES), (21, None, None)],
    routes.validate_saved_routes: [
        (0, "valid", None, 2 * STEP_METRES),
        (1, "missing_edge", 1, None),
        (2, "unknown_vertex", 3, None),
        (3, "wrong_ends", None, None),
        (4, "malformed", None, None),
        (5, "no_path", None, None),
        (6, "valid", None, 5 * STEP_METRES),
        (7, "valid", None, 3 * STEP_METRES),
        (8, "valid", None, 3 * STEP_METRES),
    ],
    routes.route_directions: [
        (0, 1, "Main", "start", 1, 2, STEP_METRES),
        (0, 2, "Lane", "left", 2, 4, STEP_METRES),
        (6, 1, "Main", "start", 1, 2, 3 * STEP_METRES),
        (6, 2, None, "left", 2, 5, 2 * STEP_METRES),
        (7, 1, None, "start", 5, 2, 2 * STEP_METRES),
        (7, 2, "Main", "right", 2, 3, STEP_METRES),
        (8, 1, None, "start", 5, 2, 2 * STEP_METRES),
        (8, 2, "Lane", "straight", 2, 4, STEP_METRES),
    ],
    routes.road_closure_detours: [
        (10, 1, 6, 2 * STEP_METRES, None, "lost"),
        (11, 2, 4, STEP_METRES, None, "lost"),
        (13, 2, 3, STEP_METRES, STEP_METRES, "same"),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_rows(spark, example, query):
    assert_same_rows(query(spark, example), EXPECTED[query])


def test_word_count_preserves_bom_at_start_of_part_file(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        text_lines=[(1, 1, 1, "s", "\ufeffa \ufeffb \ufeffa", START_TIME, START_TIME)],
    )
    assert_same_rows(
        files.word_count_job(spark, folder), [("\ufeffa", 2), ("\ufeffb", 1)]
    )
