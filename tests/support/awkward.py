"""Small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import math
from datetime import UTC, datetime, timedelta
from random import Random
from xml.sax.saxutils import quoteattr

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
ROAD_TAGS = [("highway", "residential")]
ONE_WAY_TAGS = [*ROAD_TAGS, ("oneway", "yes")]

# The last two words sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_WORDS = [
    *(
        "the",
        "The",
        "the,",
        '"quoted',
        "back\\slash",
        "\\N",
        "null",
        "NaN",
        "7",
        "-",
        "...",
        "x" * 3000,
    ),
    *(
        "no\N{NO-BREAK SPACE}break",
        "tab\vbed",
        "caf\xe9",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "line\N{LINE SEPARATOR}",
    ),
    *("\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"),
]


def _generate_timestamps(rng: Random) -> tuple[datetime | None, datetime]:
    """Return (event time, arrival time). Most events are on time; some are exactly a day late, later, or future-dated."""
    arrival_time = START_TIME + timedelta(minutes=15 * rng.randrange(500))
    delay = rng.choice(
        [timedelta(minutes=m) for m in (0, 1, 7, 90, 1440, 5000, -9000)]
        + [timedelta(1, 0, 1)]
    )
    return None if rng.random() < 0.05 else arrival_time - delay, arrival_time


def _with_duplicates(rows: list[tuple], rng: Random) -> list[tuple]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def generate_text_tables(rng: Random) -> dict[str, list[tuple]]:
    vocabulary = EDGE_CASE_WORDS + [f"w{number}" for number in range(400)]
    weights = [1 / (rank + 3) for rank in range(len(vocabulary))]

    def generate_text() -> str | None:
        words = rng.choices(vocabulary, weights, k=rng.choice([0, 1, 2, 9, 30]))
        line = "".join(
            word + rng.choice([" ", " ", "  ", "\t", "\r", "\f", "\n"])
            for word in words
        )
        return None if rng.random() < 0.05 else line

    line_numbers = [*range(1, 25), -5, 0, 65_535, 65_536, 2**32, 2**48 + 1, 2**63 - 1]
    sources = ["alpha", "alpha", "beta", "Gamma", "", None]
    lines = [
        (
            file_id,
            line_no,
            rng.choice([1, 1, 2, 2, 3, None]),
            rng.choice(sources),
            generate_text(),
            *_generate_timestamps(rng),
        )
        for file_id in (-10, -3, 0, 1, 2, 4, 5, 6, 7, 2**40)
        for line_no in line_numbers
    ]
    tied_words_text = " ".join(EDGE_CASE_WORDS[-2:] * 400)
    lines += [
        (8, 1, 1, "loner", "unshared", START_TIME, START_TIME),
        (9, 1, 2, "silent", "the", START_TIME, START_TIME),
    ]
    lines += [
        (11, 1, None, None, None, None, START_TIME),
        (12, 1, 1, "beta", tied_words_text, START_TIME, START_TIME),
    ]
    count_lines = [
        f"{rng.choice(vocabulary)}\t{rng.randint(-3, 40)}" for _ in range(200)
    ]
    count_lines += [f"{word} 99" for word in EDGE_CASE_WORDS[-2:]] + [
        "a 1 b +2\ra 007",
        "a 1 b",
        "a 1.0",
        "a",
        "",
        " ",
        None,
    ]
    count_lines += [f"big {2**63 - 1}", f"big {2**63}", "big 5", "big -9"]
    count_lines += ["a \N{ARABIC-INDIC DIGIT ONE}", "a 1\v", "a 1\x85"]
    spelling_variants = (
        "Hello, hello HELLO! (hello) it's --- İstanbul ΟΔΟΣ Straße 3.5% «été» "
    )
    return {
        "text_lines": _with_duplicates(lines, rng),
        "stop_words": list(
            enumerate(
                [
                    "the",
                    "the",
                    " w1",
                    "w2 w3",
                    "w4\rw5",
                    "",
                    None,
                    "w0",
                    "never",
                    "NULL",
                ]
            )
        ),
        "count_lines": [
            (line_no % 4, line_no, line) for line_no, line in enumerate(count_lines)
        ],
        "documents": [
            (0, spelling_variants * 2, "en"),
            (1, spelling_variants, None),
            (2, spelling_variants, "unknown"),
            (3, None, "en"),
        ]
        + [
            (doc_id, generate_text(), rng.choice(["en", "de"]))
            for doc_id in range(4, 40)
        ],
    }


def generate_town_grid(
    first_id: int, lat: float, lon: float, side: int, rng: Random, jitter: float = 0.0
):
    """Generate a square street grid with shuffled node ids. Without jitter, many routes have equal length."""
    ids = rng.sample(range(first_id, first_id + side * side), side * side)
    nodes = []
    for index, node_id in enumerate(ids):
        lat_offset, lon_offset = (
            0.001 * (step + jitter * rng.random()) for step in divmod(index, side)
        )
        tags = rng.choice(
            [None] * 6
            + [[("highway", "bus_stop")], [("amenity", "cafe"), ("name", "")]]
        )
        nodes.append(
            (node_id, lat + lat_offset, (lon + lon_offset + 180) % 360 - 180, tags)
        )
    streets = [ids[row * side : (row + 1) * side] for row in range(side)] + [
        ids[col::side] for col in range(side)
    ]
    extra_tags = [
        *([[]] * 5),
        *([("oneway", value)] for value in ("yes", "yes", "-1", "true", "Yes", "no")),
        *(
            [("maxspeed", value)]
            for value in ("30", "070", "20 mph", "0", "none", "1000", "50\n", None)
        ),
        [("junction", "roundabout")],
        [("highway", "footway")],
    ]
    return nodes, [
        (rng.choice([refs, refs[::-1]]), ROAD_TAGS + rng.choice(extra_tags))
        for refs in streets
    ]


def _generate_map_snapshot(rng: Random) -> tuple[list[tuple], list[tuple]]:
    towns = [
        generate_town_grid(100, -0.003, -0.003, 7, rng),
        generate_town_grid(2**33, 0.02, 0.01, 6, rng, jitter=0.4),
        generate_town_grid(-50, -45.0, 179.998, 4, rng, jitter=0.2),
        generate_town_grid(300, 89.9975, 10.0, 3, rng),
    ]
    nodes, ways = ([row for town in towns for row in town[part]] for part in (0, 1))
    nodes += [
        (node_id, 1.0 + node_id * 0.0005, 1.0 + node_id % 3 * 0.0007, None)
        for node_id in range(1, 30)
    ]
    nodes += [(40, None, 1.0, None), (41, math.nan, 1.0, [("amenity", "bank")])]
    nodes += [(42, 91.0, 0.0, []), (43, 0.0, 181.0, None)]
    nodes += [
        (node_id, 0.01, 0.01, [("highway", "bus_stop")]) for node_id in (50, 51, 52, 0)
    ]
    nodes += [(53, 0.01, 0.01005, None), (54, 90.0, -170.0, [("amenity", None)])]
    nodes += [(55, -45.0, -179.991, [("amenity", "x")])]
    nodes += [
        (
            56,
            20.0,
            20.0,
            [
                ("amenity", "x"),
                ("amenity", "x"),
                (None, "y"),
                None,
                ("highway", "bus_stop"),
            ],
        )
    ]
    ways += [
        ([100, 50, 51, 52, 0, 50, 2**33], ROAD_TAGS),
        ([101, 53], ROAD_TAGS),
        ([2**33 + 5, 1, 2, 3, 120], ONE_WAY_TAGS),
        ([110, 4, 5], ONE_WAY_TAGS),
        ([6, 7, 111], ONE_WAY_TAGS),
        ([8, 9, 10, 11, 8], ROAD_TAGS),
        ([14, 13, 12, 14], ONE_WAY_TAGS),
        ([130, 15, 16, 130], ROAD_TAGS),
        ([131, 17, 18, 131], ONE_WAY_TAGS),
        (
            [19, 19, 20, None, 21, 999, 22, 40, 41, 42, 43],
            [("highway", None), ("highway", "track")],
        ),
        ([23, 24, 23], ONE_WAY_TAGS),
        ([23, 24], ROAD_TAGS),
        ([24, 25], [("highway", "unknown"), ("oneway", "no"), ("oneway", "yes")]),
        (
            [25, 24],
            [
                *ROAD_TAGS,
                ("junction", "roundabout"),
                ("oneway", "no"),
                None,
                (None, None),
                (None, "x"),
            ],
        ),
        ([26], ROAD_TAGS),
        ([], ROAD_TAGS),
        (None, ROAD_TAGS),
        ([27, 28, 29, 27], [("building", "yes")]),
        ([27, 100], [("Highway", "primary")]),
        ([28, 100], None),
        ([None, 28, 29, None], []),
    ]
    return [(*node, 3) for node in nodes], [
        (way_id, *way, 3) for way_id, way in enumerate(ways, -5)
    ]


def _changes(snapshot: list[tuple], modify_fields, rng: Random) -> list[tuple]:
    rows = []
    for row in rng.sample(snapshot, len(snapshot) // 5) + [
        (9000 + n, *snapshot[n][1:]) for n in range(4)
    ]:
        for version in rng.sample(range(2, 7), rng.randint(1, 3)):
            operation = rng.choice(["create", "modify", "modify", "delete"])
            payload = (
                [None] * (len(row) - 2)
                if operation == "delete"
                else modify_fields(*row[1:-1])
            )
            rows.append(
                (row[0], *payload, version, operation, _generate_timestamps(rng)[1])
            )
    return _with_duplicates(rows, rng)


def to_osm_xml(nodes: list[tuple], ways: list[tuple]) -> str:
    def render_element(name: str, children: str = "", **attributes) -> str:
        attributes_xml = "".join(
            f" {key}={quoteattr(str(value))}"
            for key, value in attributes.items()
            if value is not None
        )
        return (
            f"<{name}{attributes_xml}>{children}</{name}>\n"
            if children
            else f"<{name}{attributes_xml}/>\n"
        )

    def render_tags(tags) -> str:
        return "".join(
            render_element("tag", k=tag[0], v=tag[1]) for tag in tags or [] if tag
        )

    body = [
        render_element("node", render_tags(tags), id=id_, lat=lat, lon=lon)
        for id_, lat, lon, tags, *_ in nodes
    ]
    for way_id, refs, tags, *_ in ways:
        ref_elements = "".join(render_element("nd", ref=ref) for ref in refs or [])
        body.append(render_element("way", ref_elements + render_tags(tags), id=way_id))
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n<osm version="0.6">\n'
        + "".join(body)
        + "</osm>\n"
    )


def _generate_map_files(nodes: list[tuple], ways: list[tuple]) -> list[tuple]:
    xml_fragment = '<node id="77" lat="1" lon="1"/><way id="77"><nd ref="77"/><nd ref="100"/><tag k="highway"/></way>'
    documents = [
        to_osm_xml(nodes[:100], ways[:30]),
        to_osm_xml(nodes[90:], ways[25:]).replace('"', "'").replace("\n", "\r\n"),
        to_osm_xml(
            [
                (100, -0.5, 0.0, None),
                ("new", 1, 1, None),
                (78, "1,5", 1, None),
                (79, "1f", 1, None),
            ],
            [],
        ),
        to_osm_xml(
            [],
            [
                (1, [100, "?", 26], [("note", ' <a> & "b"\n')]),
                (1, [5, 6], ROAD_TAGS),
                ("x", [26, 100], ROAD_TAGS),
            ],
        ),
        f"<osm><!-- {xml_fragment} --><![CDATA[{xml_fragment}]]><relation>{xml_fragment}</relation></osm>\n<!-- </osm> --><?done?>",
        '<map><node id="+80" lat="-.5" lon="5."/></map>',
        f"<osm>{xml_fragment}",
        f"<osm>{xml_fragment}</osm><osm></osm>",
        f"<osm>{xml_fragment}</osm> and more",
        f'<osm>{xml_fragment}<bounds a="1" a="2"/></osm>',
        *("<osm/>", "", " ", None, "no XML"),
    ]
    return list(zip([100, 20, 3, 9, *range(1000, 1100)], documents))


def generate_map_tables(rng: Random) -> dict[str, list[tuple]]:
    nodes, ways = _generate_map_snapshot(rng)
    ids = [node[0] for node in nodes]
    pairs = [(rng.choice([100, *ids[:90]]), rng.choice(ids)) for _ in range(120)]
    pairs += [(100, 148)] * 30 + [
        (None, 100),
        (100, None),
        (None, None),
        (999, 998),
        (21, 21),
        (26, 26),
    ]
    pairs += [(5, 110), (50, 0), (-50, -35), (300, 308), (8, 10), (12, 13)]
    paths = [refs for _, refs, _, _ in ways if refs and None not in refs]
    saved_routes = [
        (refs[0], refs[-1], " -> ".join(map(str, refs)))
        for refs in paths + [path[::-1] for path in paths]
    ]
    saved_routes += [(src, dst, "No path") for src, dst in pairs[-20:]]
    edge_case_lines = (
        "100",
        "+100",
        " 100",
        "100\n",
        "",
        None,
        "100 ->",
        "no path",
        "100 -> 999 -> 100",
    )
    saved_routes += [(100, 100, line) for line in edge_case_lines]
    request_bodies = [
        "100 148\n148 100\n100 148\n",
        "100\n120 5\v110\f999 1 1 999",
        "src dst\n1 2",
        "1 2 # 3 4",
    ]
    request_bodies += ["1 2 3", "1 2 3 x"]
    request_bodies += [
        f"+1 -50 {2**63} 1",
        f"1 {2**63}",
        "",
        " \n",
        None,
        " ".join(f"{a} {b}" for a, b in pairs[:40]),
    ]

    def modify_node(lat, lon, tags):
        return [
            None if lat is None else lat + rng.choice([0, 1e-9, 0.0004]),
            lon,
            rng.choice([tags, None]),
        ]

    def modify_way(refs, tags):
        return [
            refs and refs[rng.randrange(2) :] + [rng.choice(ids)],
            rng.choice([tags, ROAD_TAGS, ONE_WAY_TAGS, None]),
        ]

    return {
        "map_nodes": _with_duplicates(nodes, rng),
        "map_ways": _with_duplicates(ways, rng),
        "node_changes": _changes(nodes, modify_node, rng),
        "way_changes": _changes(ways, modify_way, rng),
        "map_files": _generate_map_files(nodes, ways),
        "request_files": list(zip([10, 9, *range(100, 200)], request_bodies)),
        "route_requests": _with_duplicates(
            [(n, *pair, *_generate_timestamps(rng)) for n, pair in enumerate(pairs)],
            rng,
        ),
        "saved_routes": [
            (route_id, *route)
            for route_id, route in enumerate([*saved_routes, (None, 100, "100")])
        ],
        "depots": [
            (n, "Depot", id_)
            for n, id_ in enumerate(
                [140, 2**33 + 20, 52, 50, 140, 9, 11, 5, 56, None], -2
            )
        ],
    }


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = generate_text_tables(rng) | generate_map_tables(rng)
    city_aliases = {
        "city_nodes": "map_nodes",
        "city_ways": "map_ways",
        "city_requests": "route_requests",
    }
    return tables | {
        alias: tables[source_name] for alias, source_name in city_aliases.items()
    }
