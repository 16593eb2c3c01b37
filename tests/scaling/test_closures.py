"""Test that detour searches for road closures share replicated map data."""

from dataclasses import replace

from tallyway.operators.routing import closures
from tallyway.queries.inputs import load_nodes_and_ways
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.maps import generate_irregular_grid
from tests.support.tables import write_tables
from tests.test_routing import TINY_OVERLAY_LIMITS, record_calls


def test_cells_are_not_replicated_per_neighbour(spark, tmp_path, monkeypatch):
    nodes, ways = generate_irregular_grid(14)
    folder = write_tables(
        tmp_path,
        map_nodes=nodes,
        map_ways=[(way_id, *way) for way_id, way in enumerate(ways)],
    )
    arcs_around_calls = record_calls(monkeypatch, closures, "_arcs_around")
    detours_df = closures.compute_closure_detours(
        *load_nodes_and_ways(spark, folder),
        replace(TINY_OVERLAY_LIMITS, top_vertices=150)
    )
    assert_same_rows(detours_df.drop("effect"), plain.closure_detours(folder))
    (_, replicas_df), _ = arcs_around_calls[0]
    assert 4 < replicas_df.count() < 1.5 * replicas_df.select("cell").distinct().count()
