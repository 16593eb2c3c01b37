"""SQL for the queries on the map and its road graph."""

from tallyway.queries.inputs_sql import (
    UPDATED_GRAPH_CTES,
    GRAPH_CTES,
    MERGED_NODES,
    MERGED_WAYS,
    REFS_AS_TEXT,
    TAGS_AS_TEXT,
    has_tag,
    metres,
)

ROAD_WAYS = f"""
WITH {GRAPH_CTES}
SELECT way_id, road_class, oneway, coalesce(len(refs), 0)::INTEGER AS n_refs, refs[1] AS first_ref,
    refs[-1] AS last_ref
FROM roads
"""

ROAD_VERTICES = f"""
WITH {GRAPH_CTES}
SELECT *, (SELECT count(*) FROM edges WHERE src = node_id) AS out_degree,
    (SELECT count(*) FROM edges WHERE dst = node_id) AS in_degree
FROM vertices
"""

ROAD_GRAPH_EDGES = f"WITH {GRAPH_CTES} SELECT src, dst, metres FROM edges"

ROAD_GRAPH_TILES = f"""
WITH {GRAPH_CTES},
tiled AS (SELECT node_id, floor(lat * 10)::INTEGER AS tile_lat, floor(lon * 10)::INTEGER AS tile_lon FROM vertices)
SELECT a.tile_lat, a.tile_lon, count(DISTINCT a.node_id) AS n_vertices, count(dst) AS n_edges,
    count(*) FILTER (a.tile_lat <> b.tile_lat OR a.tile_lon <> b.tile_lon) AS n_leaving,
    coalesce(sum(metres), 0) AS metres
FROM tiled a LEFT JOIN edges ON src = a.node_id LEFT JOIN tiled b ON b.node_id = dst GROUP BY ALL
"""

ROAD_LENGTH_BY_CLASS = f"""
WITH {GRAPH_CTES},
measured AS (
    SELECT way_id, src, {metres("a", "b")} AS length
    FROM segments LEFT JOIN located a ON a.node_id = src LEFT JOIN located b ON b.node_id = dst)
SELECT coalesce(roads.road_class, 'unknown') AS road_class, count(DISTINCT way_id) AS n_ways,
    coalesce(sum(length), 0) AS metres, coalesce(sum(length) FILTER (oneway), 0) AS oneway_metres,
    count(src) - count(length) AS unmeasured
FROM roads LEFT JOIN measured USING (way_id) GROUP BY 1
"""

SPLIT_ROADS_AT_JUNCTIONS = f"""
WITH {GRAPH_CTES},
intact AS (SELECT * FROM roads WHERE len(refs) >= 2 AND list_count(refs) = len(refs)),
junctions AS (SELECT id FROM (SELECT unnest(refs) AS id FROM intact) GROUP BY id HAVING count(*) > 1),
numbered AS (
    SELECT way_id, place, src, dst, oneway, {metres("a", "b")} AS length,
        sum((place = 1 OR src IN (FROM junctions))::INTEGER) OVER (PARTITION BY way_id ORDER BY place) AS piece
    FROM segments SEMI JOIN intact USING (way_id)
    LEFT JOIN located a ON a.node_id = src LEFT JOIN located b ON b.node_id = dst)
SELECT way_id, piece::INTEGER AS piece_no, arg_min(src, place) AS from_node, arg_max(dst, place) AS to_node,
    count(*)::INTEGER AS n_segments, oneway, CASE WHEN count(length) = count(*) THEN sum(length) END AS metres
FROM numbered GROUP BY way_id, piece, oneway
"""

WAY_GEOMETRIES = f"""
WITH {GRAPH_CTES},
ways AS (SELECT DISTINCT way_id, refs FROM map_ways),
steps AS (SELECT way_id, unnest(refs) AS here, unnest(refs[2:]) AS there FROM ways),
extents AS (
    SELECT way_id, count(*) AS n, min(a.lat) AS min_lat, max(a.lat) AS max_lat, min(a.lon) AS min_lon,
        max(a.lon) AS max_lon, sum({metres("a", "b")}) AS length
    FROM steps JOIN located a ON a.node_id = here LEFT JOIN located b ON b.node_id = there GROUP BY way_id)
SELECT way_id, coalesce(n, 0)::INTEGER AS n_points, coalesce(n >= 2 AND n = len(refs), false) AS complete,
    coalesce(len(refs) >= 4 AND refs[1] = refs[-1], false) AS is_ring, min_lat, max_lat, min_lon, max_lon,
    CASE WHEN complete THEN length END AS metres
FROM ways LEFT JOIN extents USING (way_id)
"""

BROKEN_ROAD_REPORT = f"""
WITH {GRAPH_CTES},
listed AS (SELECT way_id, unnest(refs) AS node_id FROM roads),
used AS (SELECT DISTINCT * FROM listed WHERE node_id IS NOT NULL),
faults AS (
    SELECT way_id, 'too_few_refs' AS fault FROM roads WHERE coalesce(len(refs), 0) < 2
    UNION ALL SELECT way_id, 'null_ref' FROM listed WHERE node_id IS NULL
    UNION ALL SELECT way_id, 'missing_node' FROM used ANTI JOIN map_nodes USING (node_id)
    UNION ALL SELECT way_id, 'bad_coordinates'
        FROM used SEMI JOIN map_nodes USING (node_id) ANTI JOIN located USING (node_id)
    UNION ALL SELECT way_id, 'self_loop' FROM segments WHERE src = dst
    UNION ALL SELECT way_id, 'repeated_tag' FROM (SELECT way_id, unnest(tags) AS tag FROM roads)
        WHERE tag.k IS NOT NULL GROUP BY way_id, tag.k HAVING count(*) > 1)
SELECT way_id, fault, count(*) AS n FROM faults GROUP BY ALL
"""

OVERLAPPING_ROAD_SEGMENTS = f"""
WITH {GRAPH_CTES},
uses AS (
    SELECT least(src, dst) AS node_a, greatest(src, dst) AS node_b, way_id,
        [bool_or(src < dst OR NOT oneway), bool_or(src > dst OR NOT oneway)] AS directions
    FROM segments WHERE src <> dst GROUP BY 1, 2, 3)
SELECT node_a, node_b, count(*) AS n_ways, string_agg(way_id::VARCHAR, ' ' ORDER BY way_id) AS way_ids,
    count(DISTINCT directions) > 1 AS conflict
FROM uses GROUP BY ALL HAVING count(*) > 1
"""

WRONG_WAY_EDGES = f"""
WITH {GRAPH_CTES},
ruled AS (
    SELECT *, CASE WHEN {has_tag("oneway", "yes", "true", "1")} THEN 1 WHEN {has_tag("oneway", "-1")} THEN -1
        WHEN {has_tag("junction", "roundabout")} AND NOT {has_tag("oneway", "no")} THEN 1 ELSE 0 END AS direction
    FROM segments),
strict AS (SELECT src, dst, way_id FROM segments UNION SELECT dst, src, way_id FROM segments WHERE NOT oneway),
lawful AS (SELECT src, dst FROM ruled WHERE direction >= 0 UNION SELECT dst, src FROM ruled WHERE direction <= 0)
SELECT src, dst, min(way_id) AS way_id FROM strict ANTI JOIN lawful USING (src, dst) GROUP BY ALL
"""

TAG_USAGE = """
WITH tagged AS (
    SELECT 'node' AS kind, node_id AS id, unnest(tags) AS tag FROM map_nodes
    UNION SELECT 'way', way_id, unnest(tags) FROM map_ways),
favourites AS (
    SELECT kind, tag.k AS tag_key, tag.v AS top_value, count(*) AS n
    FROM tagged WHERE tag.v IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY kind, tag_key ORDER BY n DESC, top_value DESC) = 1),
by_key AS (
    SELECT kind, tag.k AS tag_key, count(DISTINCT id) AS n_elements, count(DISTINCT tag.v) AS n_values
    FROM tagged WHERE tag.k IS NOT NULL GROUP BY ALL)
SELECT by_key.*, top_value, coalesce(n, 0) AS top_elements FROM by_key LEFT JOIN favourites USING (kind, tag_key)
"""

SNAP_PLACES_TO_ROADS = f"""
WITH {GRAPH_CTES},
places AS (SELECT * FROM located WHERE node_id IN (SELECT node_id FROM map_nodes WHERE {has_tag("amenity")})),
nearest AS (
    SELECT p.node_id, v.node_id AS vertex_id, {metres("p", "v")} AS metres
    FROM places p JOIN vertices v ON v.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01 WHERE metres <= 1000
    QUALIFY row_number() OVER (PARTITION BY p.node_id ORDER BY metres, vertex_id) = 1)
SELECT node_id AS place_id, vertex_id, metres FROM places LEFT JOIN nearest USING (node_id)
"""

UNJOINED_DEAD_ENDS = f"""
WITH {GRAPH_CTES},
dead_ends AS (
    SELECT src AS node_id, min(dst) AS neighbour
    FROM (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges) WHERE src <> dst
    GROUP BY src HAVING count(*) = 1)
SELECT a.node_id, b.node_id AS near_id, {metres("a", "b")} AS metres
FROM dead_ends JOIN vertices a USING (node_id) JOIN vertices b ON b.lat BETWEEN a.lat - 0.0001 AND a.lat + 0.0001
WHERE metres <= 10 AND b.node_id NOT IN (a.node_id, neighbour)
"""

MERGE_NODE_CHANGES = f"SELECT node_id, version, lat, lon, {TAGS_AS_TEXT} AS tags, outcome FROM {MERGED_NODES}"

MERGE_WAY_CHANGES = f"""
SELECT way_id, version, coalesce({REFS_AS_TEXT}, '') AS refs, {TAGS_AS_TEXT} AS tags, outcome FROM {MERGED_WAYS}
"""

ROAD_GRAPH_CHANGES = f"""
SELECT src, dst, CASE WHEN old_metres IS NULL THEN 'added' WHEN new_metres IS NULL THEN 'removed'
                      WHEN abs(new_metres - old_metres) > 0.001 THEN 'resized' END AS effect,
    old_metres, new_metres
FROM (WITH {GRAPH_CTES} SELECT src, dst, metres AS old_metres FROM edges)
FULL JOIN (WITH {UPDATED_GRAPH_CTES} SELECT src, dst, metres AS new_metres FROM edges) USING (src, dst)
WHERE effect IS NOT NULL
"""
