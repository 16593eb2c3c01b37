"""Synthetic maps, built as both Spark graphs and pure-Python reference graphs."""

from itertools import product
from pathlib import Path
from random import Random

from tallyway.operators.roads.network import RoadGraph
from tallyway.queries.inputs import load_snapshot_graph
from tests.support import plain
from tests.support.awkward import ONE_WAY_TAGS, ROAD_TAGS, generate_town_grid
from tests.support.tables import write_tables


def build_spark_and_reference_graphs(
    spark, folder: Path, nodes: list[tuple], ways: list[tuple]
) -> tuple[RoadGraph, plain.Graph]:
    """Build a Spark graph and a reference graph from (id, lat, lon) nodes and (refs, tags) ways."""
    path = write_tables(
        folder,
        map_nodes=nodes,
        map_ways=[(way_id, *way) for way_id, way in enumerate(ways)],
    )
    return load_snapshot_graph(spark, path), plain.snapshot(path)


def generate_street_grids(seed: int = 0) -> tuple[list[tuple], list[tuple]]:
    """Generate regular town grids with many equal-length routes, linked by a few long roads. One town is disconnected."""
    rng = Random(seed)
    origins = [
        (-0.01, -0.01),
        (0.05, 0.03),
        (0.02, -0.4),
        (-60.0, 179.99),
        (30.0, 30.0),
    ]
    towns = [
        generate_town_grid(1000 * index - 100, lat, lon, 20 - 3 * index, rng)
        for index, (lat, lon) in enumerate(origins)
    ]
    nodes, ways = ([row for town in towns for row in town[part]] for part in (0, 1))
    for a, b in [(0, 1), (1, 0), (0, 1), (1, 2), (2, 0), (2, 3)]:
        ways.append(
            (
                [rng.choice(towns[a][0])[0], rng.choice(towns[b][0])[0]],
                rng.choice([ROAD_TAGS, ONE_WAY_TAGS]),
            )
        )
    for colocated_id, (node_id, lat, lon, _) in enumerate(rng.sample(nodes, 40), 9000):
        nodes.append((colocated_id, lat, lon))
        ways.append(([node_id, colocated_id, colocated_id], ROAD_TAGS))
    return nodes, ways


def tangle(
    n_nodes: int, n_roads: int, seed: int = 0, one_way_share: float = 0.5
) -> tuple[list[tuple], list[tuple]]:
    """Generate a random road network with no spatial locality. A third of the nodes share the same coordinates."""
    rng = Random(seed)
    nodes = [
        (id_, *((rng.random(), rng.random()) if id_ % 3 else (0.5, 0.5)))
        for id_ in range(n_nodes)
    ]
    ways = [
        (
            rng.sample(range(n_nodes), 2),
            ONE_WAY_TAGS if rng.random() < one_way_share else ROAD_TAGS,
        )
        for _ in range(n_roads)
    ]
    return nodes, ways


def generate_irregular_grid(
    side: int, seed: int = 0
) -> tuple[list[tuple], list[tuple]]:
    """Generate a mostly one-way grid with missing streets and a few nodes with outlier coordinates."""
    rng = Random(seed)
    ids = dict(
        zip(product(range(side), repeat=2), rng.sample(range(side * side), side * side))
    )
    nodes = [
        (id_, *((0.002 * i, 0.002 * j) if rng.random() > 0.03 else (0.0, 50.0)))
        for (i, j), id_ in ids.items()
    ]
    streets = [
        [ids[i, j], ids[neighbour]]
        for i, j in ids
        for neighbour in ((i, j + 1), (i + 1, j))
        if neighbour in ids
    ]
    sampled_streets = rng.sample(streets, len(streets) * 4 // 5)
    return nodes, [
        (rng.sample(endpoints, 2), rng.choice([ROAD_TAGS, ONE_WAY_TAGS, ONE_WAY_TAGS]))
        for endpoints in sampled_streets
    ]
