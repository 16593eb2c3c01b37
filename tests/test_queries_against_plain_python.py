"""Compare exact queries that have no SQL equivalent against plain Python reference implementations."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest

from tallyway.operators.routing.router import Router
from tallyway.queries import files, files_sql, roads, routes, steps, streams
from tallyway.queries.inputs import load_snapshot_graph
from tests.support import plain
from tests.support.compare import as_tuples, assert_same_rows, close
from tests.support.tables import load, run_sql


def assert_optimal_routes(graph, requests, results, weight=None):
    """Assert that `results` rows of (key, status, cost, path string) are optimal for `requests` of {key: (src, dst)}."""
    expected = graph.answers(requests.values(), weight)
    assert sorted(row[0] for row in results) == sorted(requests)
    for key, status, cost, path in results:
        expected_status, expected_cost, _ = expected[requests[key]]
        assert status == expected_status and close(cost, expected_cost), (
            key,
            status,
            cost,
            expected[requests[key]],
        )
        assert (
            close(cost, graph.cost_of(path, *requests[key], weight))
            if status == "ok"
            else path is None
        )


def test_load_map_nodes(spark, folder):
    nodes, _ = plain.map_elements(folder)
    assert_same_rows(
        files.load_map_nodes(spark, folder), [node.values() for node in nodes]
    )


def test_load_map_ways(spark, folder):
    expected = {}
    for way in plain.map_elements(folder)[1]:
        refs = " ".join("?" if ref is None else str(ref) for ref in way["refs"])
        tags = "|".join(
            f"{key or ''}={value or ''}" for key, value in plain.get_tags(way)
        )
        expected.setdefault(way["way_id"], (way["way_id"], way["file_id"], refs, tags))
    expected.pop(None, None)
    assert_same_rows(files.load_map_ways(spark, folder), expected.values())


def test_road_adjacency_job(spark, folder):
    adjacency = plain.Graph(*plain.map_elements(folder)).adjacency
    expected = [
        (id_, len(successors), " ".join(map(str, [id_, *sorted(successors)])))
        for id_, successors in adjacency.items()
    ]
    assert_same_rows(files.road_adjacency_job(spark, folder), expected)


def test_road_routes_job(spark, folder):
    requests = {
        row[:2]: row[2:]
        for row in as_tuples(run_sql(folder, files_sql.LOAD_REQUEST_FILES))
    }
    results = []
    for row in files.road_routes_job(spark, folder).collect():
        key = row.file_id, row.request_no
        assert requests[key] == (row.src, row.dst)
        if row.status != "ok":
            assert row.line == (
                "No path" if row.status == "unknown_dst" else str(row.dst)
            )
        results.append(
            (key, row.status, row.metres, row.line if row.status == "ok" else None)
        )
    assert_optimal_routes(plain.Graph(*plain.map_elements(folder)), requests, results)


def test_routing_dataset_has_multiple_overlay_levels(spark, data_dir):
    assert (
        len(
            Router.build(
                load_snapshot_graph(spark, str(data_dir / "sf0.01"))
            ).overlay.levels
        )
        > 1
    )


@pytest.mark.routing
@pytest.mark.parametrize("query", [routes.route_batch, streams.stream_route_answers])
def test_shortest_routes(spark, folder, query):
    results = (
        query(spark, folder).select("request_id", "status", "metres", "path").collect()
    )
    assert_optimal_routes(plain.snapshot(folder), plain.requests(folder), results)


@pytest.mark.routing
def test_single_shortest_route(spark, folder):
    pair = tuple(
        row["node_id"]
        for row in sorted(load(folder, "depots"), key=lambda row: row["depot_id"])[:2]
    )
    results = [
        (row[:2], *row[2:])
        for row in routes.single_shortest_route(spark, folder).collect()
    ]
    assert_optimal_routes(
        plain.snapshot(folder), {pair: pair} if len(pair) == 2 else {}, results
    )


@pytest.mark.routing
def test_fastest_car_routes(spark, folder):
    non_drivable_tags = {
        ("highway", value)
        for value in ("footway", "cycleway", "path", "steps", "pedestrian")
    }
    drivable_ways = [
        way
        for way in load(folder, "map_ways")
        if non_drivable_tags.isdisjoint(plain.get_tags(way))
    ]
    graph = plain.Graph(load(folder, "map_nodes"), drivable_ways)

    def get_speed_kmh(way):
        speed_match = re.fullmatch(
            "([0-9]{1,3})( mph)?", plain.get_first_tag(way, "maxspeed") or ""
        )
        return (
            int(speed_match[1]) * (1.609344 if speed_match[2] else 1)
            if speed_match and int(speed_match[1])
            else 50
        )

    travel_seconds = {
        edge: graph.length(*edge) / (max(map(get_speed_kmh, ways)) / 3.6)
        for edge, ways in graph.ways.items()
    }
    results = routes.fastest_car_routes(spark, folder).collect()
    assert_optimal_routes(
        graph, plain.requests(folder), results, lambda *edge: travel_seconds[edge]
    )


@pytest.mark.routing
def test_fewest_hop_routes(spark, folder):
    graph = plain.snapshot(folder)
    requests = plain.requests(folder)
    expected = graph.answers(
        requests.values(), lambda a, b: 10**24 + round(graph.length(a, b) * 10**12)
    )
    rows = routes.fewest_hop_routes(spark, folder).collect()
    assert sorted(row.request_id for row in rows) == sorted(requests)
    for row in rows:
        status, _, path = expected[requests[row.request_id]]
        assert row.status == status
        if path:
            assert row.hops == len(path) - 1 == row.path.count("->")
            assert close(
                row.metres, sum(graph.length(*edge) for edge in pairwise(path))
            )
            assert close(row.metres, graph.cost_of(row.path, path[0], path[-1]))
        else:
            assert row[2:] == (None, None, None)


@pytest.mark.routing
def test_edge_route_load(spark, folder):
    graph = plain.snapshot(folder)
    pairs = plain.requests(folder).values()
    expected_routes = graph.answers(
        pairs, lambda a, b: round(graph.length(a, b) * 1000)
    )
    edge_counts = Counter(
        edge for pair in pairs for edge in pairwise(expected_routes[pair][2] or ())
    )
    assert_same_rows(
        routes.edge_route_load(spark, folder),
        [(*edge, n) for edge, n in edge_counts.items()],
    )


@pytest.mark.routing
def test_routes_from_stored_index(spark, folder):
    requests = {
        row["request_id"]: (row["src"], row["dst"])
        for row in load(folder, "city_requests")
    }
    results = (
        routes.routes_from_stored_index(spark, folder).drop("src", "dst").collect()
    )
    assert_optimal_routes(
        plain.Graph(load(folder, "city_nodes"), load(folder, "city_ways")),
        requests,
        results,
    )


def test_road_closure_detours(spark, folder):
    assert_same_rows(
        routes.road_closure_detours(spark, folder).drop("effect"),
        plain.closure_detours(folder),
    )


def test_road_extracts_job(spark, folder):
    locations = plain.get_valid_locations(load(folder, "map_nodes"))
    expected = set()
    for way in filter(plain.is_road, load(folder, "map_ways")):
        valid_refs = [ref for ref in way["refs"] or [] if ref in locations]
        refs = " ".join("?" if ref is None else str(ref) for ref in way["refs"] or [])
        tags = "|".join(
            "=".join((tag or {}).get(field) or "" for field in "kv")
            for tag in way["tags"] or []
        )
        tags = re.sub(
            r"[\x00-\x08\v\f\x0e-\x1f\ufffe\uffff]", "\N{REPLACEMENT CHARACTER}", tags
        )
        for tile in {
            tuple(math.floor(degrees * 10) for degrees in locations[ref])
            for ref in valid_refs
        }:
            expected.add((*tile, "way", way["way_id"], None, None, refs, tags))
            expected.update(
                (*tile, "node", ref, *locations[ref], None, None) for ref in valid_refs
            )
    assert_same_rows(files.road_extracts_job(spark, folder), expected)


def test_alternative_routes(spark, folder):
    graph = plain.snapshot(folder)
    depot_nodes = {
        row["depot_id"]: row["node_id"]
        for row in load(folder, "depots")
        if row["node_id"] in graph.exits
    }
    routes_by_pair = defaultdict(list)
    for row in sorted(routes.alternative_routes(spark, folder).collect()):
        assert close(
            row.metres,
            graph.cost_of(
                row.path, depot_nodes[row.from_depot], depot_nodes[row.to_depot]
            ),
        )
        routes_by_pair[row[:2]].append(row)
    for a, b in permutations(depot_nodes, 2):
        lengths = (
            plain.k_shortest_path_lengths(graph, depot_nodes[a], depot_nodes[b], 3)
            if depot_nodes[a] != depot_nodes[b]
            else []
        )
        assert_same_rows(
            [(row.position, row.metres) for row in routes_by_pair[a, b]],
            enumerate(map(float, lengths), 1),
        )
        assert len({row.path for row in routes_by_pair[a, b]}) == len(lengths)


@pytest.mark.routing
def test_shortest_path_tree(spark, folder):
    graph = plain.snapshot(folder)
    request_counts = Counter(
        src for src, _ in plain.requests(folder).values() if src in graph.exits
    )
    origin = min(
        request_counts, key=lambda src: (-request_counts[src], src), default=None
    )
    labels = graph.search(origin) if request_counts else {}
    tree = {
        row.node_id: row for row in routes.shortest_path_tree(spark, folder).collect()
    }
    expected = [(id_, origin, float(label[0])) for id_, label in labels.items()]
    assert_same_rows([row[:3] for row in tree.values()], expected)
    children = defaultdict(list)
    for row in tree.values():
        children[row.parent].append(row.node_id)
        if row.node_id != origin:
            assert close(
                row.metres,
                tree[row.parent].metres + graph.length(row.parent, row.node_id),
            )
    assert plain.find_reachable(None, children) - {None} == set(tree)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (roads.road_components, plain.components),
        (roads.strong_road_components, plain.strong_components),
        (roads.critical_road_links, plain.bridges),
        (roads.contract_road_chains, plain.chains),
    ],
)
def test_connectivity(spark, folder, query, expected):
    assert_same_rows(query(spark, folder), expected(plain.snapshot(folder)))


def test_road_vertex_rank(spark, folder):
    graph = plain.snapshot(folder)
    n = len(graph.exits)
    scores = {vertex: 1 / n for vertex in graph.exits}
    for _ in range(20):
        dangling_mass = sum(
            score for vertex, score in scores.items() if not graph.exits[vertex]
        )
        contributions = {
            v: sum(scores[u] / len(graph.exits[u]) for u in graph.entries[v])
            for v in scores
        }
        scores = {
            vertex: 0.15 / n + 0.85 * (contributions[vertex] + dangling_mass / n)
            for vertex in scores
        }
    assert dict(roads.road_vertex_rank(spark, folder).collect()) == pytest.approx(
        scores, rel=1e-10, abs=0
    )


def test_osm_readers_match_load_jobs(spark, awkward_folder):
    assert_same_rows(
        steps.read_osm_nodes(spark, awkward_folder),
        files.load_map_nodes(spark, awkward_folder),
    )
    assert_same_rows(
        steps.read_osm_ways(spark, awkward_folder),
        files.load_map_ways(spark, awkward_folder),
    )


def test_most_requested_pair_is_routed(spark, awkward_folder):
    results = [
        (row[:2], *row[2:])
        for row in steps.shortest_path(spark, awkward_folder).collect()
    ]
    assert_optimal_routes(
        plain.snapshot(awkward_folder), {(100, 148): (100, 148)}, results
    )


def test_route_lines_are_written_in_request_order(spark, awkward_folder):
    graph = plain.snapshot(awkward_folder)
    requests = plain.requests(awkward_folder)
    expected_routes = graph.answers(requests.values())
    route_lines = [
        line for _, line in sorted(steps.write_routes(spark, awkward_folder).collect())
    ]
    for (_, pair), line in zip(sorted(requests.items()), route_lines, strict=True):
        status, metres, _ = expected_routes[pair]
        assert (
            close(float(graph.cost_of(line, *pair)), metres)
            if status == "ok"
            else line == "No path"
        )
    output_rows = sorted(steps.road_routes(spark, awkward_folder).collect())
    assert [row.line for row in output_rows if row.output == "routes"] == route_lines
    assert [row.id for row in output_rows if row.output == "adjacency"] == sorted(
        graph.adjacency
    )
