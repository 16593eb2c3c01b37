"""Straightforward pure-Python reference implementations used to independently verify the Spark jobs."""

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from itertools import pairwise
from xml.etree import ElementTree

from tests.support.tables import load


def words(text: str | None) -> list[str]:
    return re.findall("[^ \t\n\r\f]+", text or "")


@cache
def kept_words(folder: str) -> list[tuple[dict, list[str]]]:
    """Return each text line with its tokens, excluding stop words."""
    stop_words = {row["word"] for row in load(folder, "stop_words")}
    return [
        (row, [word for word in words(row["text"]) if word not in stop_words])
        for row in load(folder, "text_lines")
    ]


def get_tags(element: dict) -> list[tuple]:
    return [(tag["k"], tag["v"]) for tag in element["tags"] or [] if tag]


def get_first_tag(element: dict, key: str) -> str | None:
    return next((value for name, value in get_tags(element) if name == key), None)


def is_road(way: dict) -> bool:
    return any(key == "highway" for key, _ in get_tags(way))


def haversine(a: tuple, b: tuple) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(end - start) / 2) ** 2 for start, end in zip(a, b)
    )
    h = (
        lat_term
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * lon_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1)))


def get_valid_locations(nodes: Iterable[dict]) -> dict[int, tuple]:
    locations = {node["node_id"]: (node["lat"], node["lon"]) for node in nodes}
    return {
        id_: loc
        for id_, loc in locations.items()
        if None not in loc and abs(loc[0]) <= 90 and abs(loc[1]) <= 180
    }


class Graph:
    """Directed road graph: `exits[a][b]` is the length of edge a -> b, and `ways[a, b]` lists its source ways."""

    def __init__(self, nodes: Iterable[dict], ways: Iterable[dict]):
        self.spots = get_valid_locations(nodes)
        self.exits = {}
        self.ways = defaultdict(list)
        self.adjacency = {}
        for way in filter(is_road, ways):
            for segment in pairwise(way["refs"] or []):
                if None in segment:
                    continue
                for endpoint in segment:
                    self.adjacency.setdefault(endpoint, set())
                    if endpoint in self.spots:
                        self.exits.setdefault(endpoint, {})
                for a, b in (
                    [segment]
                    if ("oneway", "yes") in get_tags(way)
                    else [segment, segment[::-1]]
                ):
                    self.adjacency[a].add(b)
                    if a in self.spots and b in self.spots:
                        self.exits[a][b] = haversine(self.spots[a], self.spots[b])
                        self.ways[a, b].append(way)
        self.entries = {vertex: set() for vertex in self.exits}
        for a, b in self.ways:
            self.entries[b].add(a)
        self.neighbours = {
            v: (self.entries[v] | set(self.exits[v])) - {v} for v in self.exits
        }

    def length(self, a: int, b: int) -> float:
        return self.exits[a][b]

    def search(
        self, src: int, weight: Callable | None = None, targets: Iterable | None = None
    ) -> dict:
        """Run Dijkstra until all targets are settled. Return the minimum (cost, hops, path) per settled vertex."""
        weight = weight or self.length
        remaining = set(self.exits if targets is None else targets)
        settled, queue = {}, [(0, 0, (src,))]
        while queue and remaining:
            cost, hops, path = label = heapq.heappop(queue)
            if (vertex := path[-1]) not in settled:
                settled[vertex] = label
                remaining.discard(vertex)
                for neighbour in self.exits[vertex]:
                    if neighbour not in settled:
                        heapq.heappush(
                            queue,
                            (
                                cost + weight(vertex, neighbour),
                                hops + 1,
                                (*path, neighbour),
                            ),
                        )
        return settled

    def answers(
        self, pairs: Iterable[tuple], weight: Callable | None = None
    ) -> dict[tuple, tuple]:
        """Return the shortest-path result (status, cost, path) for each (src, dst) pair."""
        targets_by_src = defaultdict(set)
        for src, dst in pairs:
            targets_by_src[src].add(dst)
        results = {}
        for src, targets in targets_by_src.items():
            settled = (
                self.search(src, weight, filter(self.exits.__contains__, targets))
                if src in self.exits
                else {}
            )
            for dst in targets:
                if dst in settled:
                    results[src, dst] = "ok", settled[dst][0], settled[dst][2]
                elif dst not in self.exits:
                    results[src, dst] = "unknown_dst", None, None
                else:
                    results[src, dst] = (
                        "unreachable" if src in self.exits else "unknown_src",
                        None,
                        None,
                    )
        return results

    def cost_of(
        self, path_text: str, src: int, dst: int, weight: Callable | None = None
    ) -> float:
        """Return the cost of a serialized route, which must be a simple path from src to dst in the graph."""
        path = [int(id_) for id_ in path_text.split(" -> ")]
        assert (path[0], path[-1]) == (src, dst) and len(set(path)) == len(
            path
        ), path_text
        return sum((weight or self.length)(a, b) for a, b in pairwise(path))


def find_reachable(start: int, adjacency: dict, max_hops: float = math.inf) -> set[int]:
    """Return the vertices within `max_hops` hops of `start`, using breadth-first search."""
    visited, frontier = {start}, {start}
    while frontier and max_hops:
        frontier, max_hops = {
            v for u in frontier for v in adjacency[u] if v not in visited
        }, max_hops - 1
        visited |= frontier
    return visited


@cache
def snapshot(folder: str) -> Graph:
    return Graph(load(folder, "map_nodes"), load(folder, "map_ways"))


def requests(folder: str) -> dict[int, tuple]:
    return {
        row["request_id"]: (row["src"], row["dst"])
        for row in load(folder, "route_requests")
    }


def closure_detours(folder: str) -> list[tuple]:
    """Return (way_id, src, dst, open metres, closed metres) per road, searching with it open and then closed."""
    graph, rows = snapshot(folder), {}

    def compute_distance(src: int, dst: int, closed_id: int | None) -> float | None:
        def weight(a: int, b: int) -> float:
            return (
                graph.length(a, b)
                if any(way["way_id"] != closed_id for way in graph.ways[a, b])
                else math.inf
            )

        distance = graph.search(src, weight, [dst]).get(dst, [math.inf])[0]
        return distance if distance < math.inf else None

    for way in filter(is_road, load(folder, "map_ways")):
        src, dst = (way["refs"][0], way["refs"][-1]) if way["refs"] else (None, None)
        if src != dst and src in graph.exits and dst in graph.exits:
            rows[way["way_id"]] = (
                way["way_id"],
                src,
                dst,
                compute_distance(src, dst, None),
                compute_distance(src, dst, way["way_id"]),
            )
    return list(rows.values())


def components(graph: Graph) -> list[tuple]:
    rows = {}
    for vertex in sorted(graph.exits):
        if vertex not in rows:
            component = find_reachable(vertex, graph.neighbours)
            rows.update(
                {member: (member, vertex, len(component)) for member in component}
            )
    return list(rows.values())


def strong_components(graph: Graph) -> list[tuple]:
    scc_by_vertex = {}
    for vertex in sorted(graph.exits):
        if vertex not in scc_by_vertex:
            members = find_reachable(vertex, graph.exits) & find_reachable(
                vertex, graph.entries
            )
            scc_by_vertex.update(dict.fromkeys(members, (vertex, len(members))))
    if not scc_by_vertex:
        return []
    main_id, _ = min(scc_by_vertex.values(), key=lambda scc: (-scc[1], scc[0]))
    from_main = find_reachable(main_id, graph.exits)
    to_main = find_reachable(main_id, graph.entries)
    labels = {
        (True, True): "main",
        (True, False): "enter_only",
        (False, True): "leave_only",
        (False, False): "apart",
    }
    return [
        (vertex, *scc, labels[vertex in from_main, vertex in to_main])
        for vertex, scc in scc_by_vertex.items()
    ]


def bridges(graph: Graph) -> list[tuple]:
    """Find bridges by removing each undirected edge in turn and running bidirectional BFS between its endpoints."""
    sizes = {vertex: size for vertex, _, size in components(graph)}
    rows = []
    for a, b in {tuple(sorted(edge)) for edge in graph.ways if edge[0] != edge[1]}:
        searches = [({a}, {a}), ({b}, {b})]
        while searches[0][1] and searches[1][1].isdisjoint(searches[0][0]):
            (visited, frontier), other_search = searches
            frontier = {
                y
                for x in frontier
                for y in graph.neighbours[x]
                if y not in visited and {x, y} != {a, b}
            }
            visited |= frontier
            searches = [other_search, (visited, frontier)]
        if not searches[0][1]:
            rows.append(
                (a, b, min(len(searches[0][0]), sizes[a] - len(searches[0][0])))
            )
    return rows


def chains(graph: Graph) -> list[tuple]:
    def is_pass_through(v: int) -> bool:
        degrees = len(graph.exits[v]), len(graph.entries[v])
        return (
            v not in graph.exits[v]
            and len(graph.neighbours[v]) == 2
            and degrees in ((2, 2), (1, 1))
        )

    endpoints = {vertex for vertex in graph.exits if not is_pass_through(vertex)}
    component_rows = components(graph)
    endpoints |= {root for _, root, _ in component_rows} - {
        root for v, root, _ in component_rows if v in endpoints
    }
    rows = []
    for start in endpoints:
        for first_hop in graph.exits[start]:
            path = [start, first_hop]
            while path[-1] not in endpoints:
                path += graph.neighbours[path[-1]] - {path[-2]}
            rows.append(
                (
                    start,
                    first_hop,
                    path[-1],
                    len(path) - 1,
                    sum(graph.length(*e) for e in pairwise(path)),
                )
            )
    return rows


def k_shortest_path_lengths(graph: Graph, src: int, dst: int, k: int) -> list[float]:
    """Return the lengths of the k shortest simple paths, using Yen's algorithm."""

    def find_candidate(root: tuple, excluded: frozenset) -> list[tuple]:
        def weight(a: int, b: int) -> float:
            return (
                math.inf
                if b in root or (a == root[-1] and b in excluded)
                else graph.length(a, b)
            )

        cost, _, spur_path = graph.search(root[-1], weight, [dst]).get(
            dst, (math.inf, 0, ())
        )
        total_cost = cost + sum(graph.length(*edge) for edge in pairwise(root))
        return (
            [(total_cost, root[:-1] + spur_path, len(root), excluded)]
            if cost < math.inf
            else []
        )

    lengths = []
    candidates = find_candidate((src,), frozenset())
    while candidates:
        candidates.sort()
        length, path, root_size, excluded = candidates.pop(0)
        lengths.append(length)
        if len(lengths) == k:
            break
        for size in range(root_size, len(path)):
            candidates += find_candidate(
                path[:size],
                frozenset({path[size], *(excluded if size == root_size else ())}),
            )
    return lengths


def parse_long(text: str | None) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text or "") and -(2**63) <= int(text) < 2**63
        else None
    )


@cache
def map_elements(folder: str) -> tuple[list[dict], list[dict]]:
    """Parse the well-formed map files. Return the valid, deduplicated nodes and all ways in file order."""
    locations, counts, ways = {}, Counter(), []
    for row in sorted(load(folder, "map_files"), key=lambda row: row["file_id"]):
        try:
            root = ElementTree.fromstring((row["xml_text"] or "").encode())
        except ElementTree.ParseError:
            continue
        for node in root.findall("node"):
            node_id, raw_coords = parse_long(node.get("id")), [
                node.get(name, "") for name in ("lat", "lon")
            ]
            if node_id is not None and all(
                re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", c)
                for c in raw_coords
            ):
                location = tuple(map(float, raw_coords))
                if abs(location[0]) <= 90 and abs(location[1]) <= 180:
                    locations[node_id] = min(location, locations.get(node_id, location))
                    counts[node_id] += 1
        for way in root.findall("way"):
            refs = [parse_long(nd.get("ref")) for nd in way.findall("nd")]
            tags = [
                {"k": tag.get("k"), "v": tag.get("v")} for tag in way.findall("tag")
            ]
            ways.append(
                {
                    "way_id": parse_long(way.get("id")),
                    "file_id": row["file_id"],
                    "refs": refs,
                    "tags": tags,
                }
            )
    return [
        {"node_id": id_, "lat": lat, "lon": lon, "copies": counts[id_]}
        for id_, (lat, lon) in locations.items()
    ], ways
