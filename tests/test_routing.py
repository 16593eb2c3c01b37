"""Check that the router returns the same exact routes regardless of cell and task size limits."""

from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from tallyway.graph import frontier, overlay, searches
from tallyway.graph.overlay import OverlayLimits
from tallyway.operators.routing import single
from tallyway.operators.routing.alternatives import find_alternative_routes
from tallyway.operators.routing.closures import compute_closure_detours
from tallyway.operators.routing.profiles import estimate_route_lengths
from tallyway.operators.routing.router import Router
from tallyway.queries.inputs import load_nodes_and_ways
from tallyway.queries.routes import route_shortcut_index
from tests.support import plain
from tests.support.awkward import ONE_WAY_TAGS, ROAD_TAGS
from tests.support.compare import assert_same_rows, close
from tests.support.maps import (
    build_spark_and_reference_graphs,
    generate_irregular_grid,
    generate_street_grids,
    tangle,
)
from tests.support.tables import write_tables

TINY_OVERLAY_LIMITS = OverlayLimits(
    cell_vertices=48,
    top_vertices=8,
    max_gate_share=0.95,
    gates_per_task=8,
    searches_per_task=16,
)


def generate_random_pairs(graph, count):
    """Generate (src, dst) pairs, of which about a third share an origin and a third share a destination."""
    rng, ids = Random(5), sorted(graph.exits)
    pairs = [(rng.choice(ids), rng.choice(ids)) for _ in range(count)]
    from_hub = [(ids[7], dst) for _, dst in pairs]
    to_hub = [(src, ids[9]) for src, _ in pairs]
    return sorted({*pairs, *from_hub, *to_hub, (ids[0], ids[0])})


def create_requests_df(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def make_quantised_cost(graph, bucket_metres):
    """Return a quantised edge cost that causes many ties, as both a Column and a Python weight function."""
    return (
        floor(col("metres") / bucket_metres),
        lambda a, b: graph.length(a, b) // bucket_metres,
    )


def assert_canonical_routes(spark, router, reference_graph, pairs, weight):
    expected_routes = reference_graph.answers(pairs, weight)
    routes = router.route(create_requests_df(spark, pairs)).collect()
    assert {
        row[:2]: (row.status, row.cost, row.path and tuple(row.path)) for row in routes
    } == expected_routes


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that records the positional arguments and result of each call."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append((args, result := original(*args, **kwargs)))
        return result

    monkeypatch.setattr(target, name, spy)
    return calls


@pytest.fixture(scope="module")
def grids(spark, tmp_path_factory):
    return build_spark_and_reference_graphs(
        spark, tmp_path_factory.mktemp("grids"), *generate_street_grids()
    )


@pytest.fixture(scope="module")
def deep_router(grids):
    router = Router.build(grids[0], limits=TINY_OVERLAY_LIMITS)
    assert len(router.overlay.levels) >= 3
    return router


def test_ties_break_by_fewest_edges_then_smallest_ids_across_levels(spark, grids):
    graph, reference_graph = grids
    cost, weight = make_quantised_cost(reference_graph, 50)
    router = Router.build(graph, cost, limits=TINY_OVERLAY_LIMITS)
    assert_canonical_routes(
        spark,
        router,
        reference_graph,
        generate_random_pairs(reference_graph, 300),
        weight,
    )


def test_short_routes_are_exact_with_one_way_streets_and_misplaced_nodes(
    spark, tmp_path
):
    graph, reference_graph = build_spark_and_reference_graphs(
        spark, tmp_path, *generate_irregular_grid(30)
    )
    cost, weight = make_quantised_cost(reference_graph, 100)
    router = Router.build(graph, cost, limits=TINY_OVERLAY_LIMITS)
    nearby_pairs = [
        (src, max(plain.find_reachable(src, reference_graph.exits, 6)))
        for src in reference_graph.exits
    ]
    assert_canonical_routes(
        spark,
        router,
        reference_graph,
        sorted({*nearby_pairs, *generate_random_pairs(reference_graph, 50)}),
        weight,
    )


def test_reloaded_router_returns_exact_lengths_with_pruned_scans(
    spark, grids, deep_router, tmp_path
):
    reference_graph = grids[1]
    deep_router.save(str(tmp_path / "index"))
    pairs = [*generate_random_pairs(reference_graph, 100), (None, 5), (5, None)]
    expected_routes = reference_graph.answers(pairs)
    reloaded_router = Router.load(
        spark, str(tmp_path / "index"), OverlayLimits(max_unpruned_arcs=0)
    )
    routes_df = reloaded_router.route(create_requests_df(spark, pairs))
    assert_same_rows(
        routes_df.select("src", "dst", "status", "cost"),
        [
            (*pair, status, None if cost is None else float(cost))
            for pair, (status, cost, _) in expected_routes.items()
        ],
    )


def test_route_cost_is_within_slack_of_optimal(spark, grids, deep_router):
    pairs = generate_random_pairs(grids[1], 300)
    expected_routes = grids[1].answers(pairs)
    for row in deep_router.route(create_requests_df(spark, pairs), slack=0.5).collect():
        status, metres, _ = expected_routes[row[:2]]
        assert row.status == status and (
            status != "ok" or metres - 1e-6 <= row.cost <= 1.5 * metres + 1e-6
        )


@pytest.mark.parametrize("limit", [450.0, float("inf")])
def test_distances_include_every_vertex_within_limit(spark, grids, deep_router, limit):
    reference_graph = grids[1]
    origins = sorted(reference_graph.exits)[::40]
    origins_df = spark.createDataFrame(
        [(id_, id_) for id_ in [*origins, 123_456]], "search long, node_id long"
    )
    labels = [
        (origin, id_, float(label[0]))
        for origin in origins
        for id_, label in reference_graph.search(origin).items()
    ]
    assert_same_rows(
        deep_router.distances(origins_df, limit).drop("tie"),
        [row for row in labels if row[2] <= limit],
    )


def test_cells_respect_arc_limit_and_are_not_replicated_when_numerous(
    spark, tmp_path, monkeypatch
):
    graph, reference_graph = build_spark_and_reference_graphs(
        spark, tmp_path, *generate_irregular_grid(40)
    )
    copy_calls = record_calls(monkeypatch, overlay, "_copy_per_slice")
    router = Router.build(
        graph,
        limits=replace(
            TINY_OVERLAY_LIMITS,
            cell_vertices=32,
            max_cell_vertices=64,
            max_cell_arcs=120,
        ),
    )
    arc_counts_df = (
        router.overlay.levels[1]
        .arcs.filter("src_cell = dst_cell")
        .groupBy("src_cell")
        .count()
    )
    assert 60 < arc_counts_df.agg(F.max("count")).first()[0] <= 120
    (cells_df, _), _ = copy_calls[0]
    assert cells_df.agg(F.max("slices")).first()[0] == 1
    costs = {
        row[:2]: row.cost
        for row in router.route(
            create_requests_df(spark, generate_random_pairs(reference_graph, 30))
        ).collect()
    }
    assert all(
        close(costs[pair], expected[1])
        for pair, expected in reference_graph.answers(costs).items()
    )


def test_requests_with_same_origin_share_outbound_legs(
    spark, grids, deep_router, monkeypatch
):
    ids = sorted(grids[1].exits)
    stage_calls = record_calls(monkeypatch, searches, "stage")
    large_task_router = replace(
        deep_router,
        overlay=replace(
            deep_router.overlay, limits=OverlayLimits(searches_per_task=10**6)
        ),
    )
    large_task_router.route(
        create_requests_df(spark, [(ids[150], dst) for dst in ids[500:700]])
    )
    outbound_df = stage_calls[0][1].rows.filter("src IS NULL AND dst IS NOT NULL")
    boundary_vertex_count = outbound_df.select("dst").distinct().count()
    assert (
        boundary_vertex_count > 1 and outbound_df.count() == boundary_vertex_count + 200
    )


def test_search_for_nearby_pair_skips_distant_vertices(spark, grids, monkeypatch):
    graph, reference_graph = grids
    src = sorted(reference_graph.exits)[150]
    pair = src, max(
        vertex
        for vertex in plain.find_reachable(src, reference_graph.exits, 3)
        if vertex < 900
    )
    request_df = create_requests_df(spark, [pair])
    metres = reference_graph.answers([pair])[pair][1]
    distance_calls = record_calls(monkeypatch, Router, "distances")
    assert find_alternative_routes(graph, request_df).count() == 3
    build_calls = record_calls(monkeypatch, Router, "build")
    assert close(
        single.find_shortest_path(graph, *pair, min_vertices=10).first().metres, metres
    )
    assert (
        metres - 1e-6
        <= estimate_route_lengths(graph, request_df, min_vertices=10).first().est_metres
        <= 1.1 * metres
    )
    visited_dfs = [router.vertices for _, router in build_calls] + [
        labels_df for _, labels_df in distance_calls
    ]
    locations = [
        reference_graph.spots[row.node_id]
        for vertices_df in visited_dfs
        for row in vertices_df.collect()
    ]
    assert (
        max(
            plain.haversine(reference_graph.spots[src], location)
            for location in locations
        )
        < 5000
    )


@pytest.mark.parametrize(
    "pair", [(1, 2), (1, 9), (1, 404)], ids=["long way round", "unreachable", "unknown"]
)
def test_single_pair_search_expands_until_route_is_proven_optimal(
    spark, tmp_path, pair
):
    zigzag_nodes = [(id_, 0.001 * (-1) ** id_, 0.0) for id_ in range(10, 30)]
    nodes = [
        (1, 0.0, 0.0),
        (2, 0.0, 0.001),
        (3, 0.01, 0.0),
        (9, 0.0, 0.0005),
        *zigzag_nodes,
    ]
    distant_nodes = [(id_, 40.0, 0.001 * id_) for id_ in range(100, 200)]
    ways = [
        ([1, *range(10, 30), 2], ROAD_TAGS),
        ([1, 3, 2], ROAD_TAGS),
        ([9, 1], ONE_WAY_TAGS),
        (list(range(100, 200)), ROAD_TAGS),
    ]
    graph, reference_graph = build_spark_and_reference_graphs(
        spark, tmp_path, nodes + distant_nodes, ways
    )
    route = single.find_shortest_path(graph, *pair, min_vertices=2).first()
    status, _, path = reference_graph.answers([pair])[pair]
    assert (route.status, route.path and tuple(route.path)) == (status, path)


@pytest.mark.parametrize(
    ("layout", "limits"),
    [
        (generate_irregular_grid(16), replace(TINY_OVERLAY_LIMITS, top_vertices=60)),
        (tangle(12, 22), OverlayLimits(max_top_arcs=10)),
    ],
    ids=["levels", "joins"],
)
def test_closure_detours_can_use_any_overlay_level(spark, tmp_path, layout, limits):
    folder = write_tables(
        tmp_path,
        map_nodes=layout[0],
        map_ways=[(way_id, *way) for way_id, way in enumerate(layout[1])],
    )
    detours_df = compute_closure_detours(*load_nodes_and_ways(spark, folder), limits)
    assert_same_rows(detours_df.drop("effect"), plain.closure_detours(folder))


def test_cell_size_is_bounded_under_spatial_skew(spark, tmp_path):
    graph, reference_graph = build_spark_and_reference_graphs(
        spark, tmp_path, *tangle(900, 1300)
    )
    cost, weight = make_quantised_cost(reference_graph, 20_000)
    router = Router.build(
        graph,
        cost,
        limits=replace(TINY_OVERLAY_LIMITS, max_gate_share=1.0, cell_vertices=128),
    )
    assert (
        router.overlay.levels[0]
        .gates.groupBy("cell")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 128
    )
    assert_canonical_routes(
        spark,
        router,
        reference_graph,
        generate_random_pairs(reference_graph, 40),
        weight,
    )


def test_search_falls_back_to_joins_when_partitioning_cannot_shrink_graph(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frontier, "MAX_LABELS", 12_000)
    graph, reference_graph = build_spark_and_reference_graphs(
        spark, tmp_path, *tangle(120, 330)
    )
    cost, weight = make_quantised_cost(reference_graph, 40_000)
    limits = replace(
        TINY_OVERLAY_LIMITS, max_cell_vertices=48, max_gate_share=0.995, max_top_arcs=10
    )
    router = Router.build(graph, cost, limits=limits)
    assert router.overlay.levels[-1].n_arcs > limits.max_top_arcs
    assert_canonical_routes(
        spark,
        router,
        reference_graph,
        generate_random_pairs(reference_graph, 40),
        weight,
    )

    reverse_distances_df = router.distances(
        spark.createDataFrame([(0, 1)], "search long, node_id long"), reverse=True
    )
    expected_routes = reference_graph.answers(
        [(src, 1) for src in reference_graph.exits], weight
    )
    assert dict(reverse_distances_df.select("node_id", "cost").collect()) == {
        src: cost
        for (src, _), (status, cost, _) in expected_routes.items()
        if status == "ok"
    }


@pytest.mark.parametrize("max_corridor_edges", [500_000, 6])
def test_alternative_routes_handle_long_detours_and_fewer_than_k_paths(
    spark, tmp_path, max_corridor_edges
):
    nodes = [(id_, 0.0, 0.001 * id_) for id_ in range(1, 6)] + [
        (6, 0.1, 0.0),
        (7, 20.0, 0.0),
        (8, 0.0001, 0.003),
    ]
    ways = [
        ([1, 2, 3, 4, 5], ROAD_TAGS),
        ([2, 6, 4], ROAD_TAGS),
        ([1, 7, 4], ONE_WAY_TAGS),
        ([3, 8], ROAD_TAGS),
    ]
    graph, reference_graph = build_spark_and_reference_graphs(
        spark, tmp_path, nodes, ways
    )
    routes_df = find_alternative_routes(
        graph,
        create_requests_df(spark, [(1, 5), (5, 1), (3, 8), (2, 2)]),
        3,
        max_corridor_edges,
    )
    rows = sorted(
        routes_df.select("src", "dst", "position", "metres", "path").collect()
    )
    assert [row.path for row in rows] == [
        *([1, 2, 3, 4, 5], [1, 2, 6, 4, 5], [1, 7, 4, 5]),
        [3, 8],
        *([5, 4, 3, 2, 1], [5, 4, 6, 2, 1]),
    ]
    assert all(
        close(
            row.metres,
            plain.k_shortest_path_lengths(reference_graph, *row[:2], 3)[
                row.position - 1
            ],
        )
        for row in rows
    )


def test_shortcut_length_equals_sum_of_lower_level_arcs(spark, data_dir):
    arcs = {
        row[:3]: row
        for row in route_shortcut_index(spark, str(data_dir / "sf0.1")).collect()
    }
    shortcuts = [arc for arc in arcs.values() if arc.level > 0]
    assert 0 < len(shortcuts) < len(arcs) / 10
    for arc in shortcuts:
        ids = [arc.src, *map(int, arc.via.split()), arc.dst]
        assert arc.metres == sum(
            arcs[arc.level - 1, a, b].metres for a, b in zip(ids, ids[1:])
        )
