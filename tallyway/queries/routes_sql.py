"""SQL for the route queries whose results do not depend on tie-breaking between equal-length routes."""

from tallyway.queries.inputs_sql import (
    UPDATED_GRAPH_CTES,
    GRAPH_CTES,
    REQUESTS_CTE,
    try_cast_long,
    distances,
    has_tag,
    metres,
)

CHECK_ROUTE_ENDPOINTS = f"""
WITH {GRAPH_CTES}, {REQUESTS_CTE}
SELECT *, EXISTS (FROM vertices WHERE node_id = src) AS src_known,
    EXISTS (FROM vertices WHERE node_id = dst) AS dst_known
FROM requests
"""

DEPOT_DISTANCE_MATRIX = f"""
WITH RECURSIVE {GRAPH_CTES}, {distances("SELECT node_id FROM depots")},
sites AS (SELECT *, EXISTS (FROM vertices v WHERE v.node_id = depots.node_id) AS known FROM depots)
SELECT a.depot_id AS from_depot, b.depot_id AS to_depot,
    CASE WHEN NOT b.known THEN 'unknown_dst' WHEN NOT a.known THEN 'unknown_src'
         WHEN metres IS NULL THEN 'unreachable' ELSE 'ok' END AS status,
    metres
FROM sites a JOIN sites b ON true LEFT JOIN best ON origin = a.node_id AND best.node_id = b.node_id
"""

NEAREST_DEPOT = f"""
WITH RECURSIVE {GRAPH_CTES}, {distances("SELECT node_id FROM depots")},
nearest AS (
    SELECT best.node_id, depot_id, metres FROM best JOIN depots ON depots.node_id = origin
    QUALIFY row_number() OVER (PARTITION BY best.node_id ORDER BY metres, depot_id) = 1)
SELECT node_id, depot_id, metres FROM vertices LEFT JOIN nearest USING (node_id)
"""

BUS_STOP_CATCHMENTS = f"""
WITH RECURSIVE {GRAPH_CTES},
stops AS (SELECT node_id FROM map_nodes WHERE {has_tag("highway", "bus_stop")}),
{distances("FROM stops", limit="1000")}
SELECT origin AS stop_id, limit_metres, count(*) AS n_vertices,
    count(*) FILTER (node_id <> origin AND node_id IN (FROM stops)) AS n_stops, max(metres) AS farthest_metres
FROM best JOIN (VALUES (250), (500), (1000)) limits(limit_metres) ON metres <= limit_metres GROUP BY 1, 2
"""

REQUEST_FLOWS = f"""
WITH {GRAPH_CTES}, {REQUESTS_CTE}
SELECT floor(a.lat * 10)::INTEGER AS from_lat, floor(a.lon * 10)::INTEGER AS from_lon,
    floor(b.lat * 10)::INTEGER AS to_lat, floor(b.lon * 10)::INTEGER AS to_lon,
    count(*) AS n_requests, count(DISTINCT (src, dst)) AS n_pairs, avg({metres("a", "b")}) AS mean_metres
FROM requests JOIN located a ON a.node_id = src JOIN located b ON b.node_id = dst GROUP BY ALL
"""


def _request_lengths_sql(graph_ctes: str, length_alias: str) -> str:
    return f"""(
WITH RECURSIVE {graph_ctes}, {REQUESTS_CTE}, {distances("SELECT src FROM requests")}
SELECT request_id, metres AS {length_alias} FROM requests LEFT JOIN best ON origin = src AND node_id = dst)"""


REROUTE_AFTER_CHANGES = f"""
SELECT *, CASE WHEN old_metres IS NULL AND new_metres IS NULL THEN 'no_route'
               WHEN old_metres IS NULL THEN 'gained' WHEN new_metres IS NULL THEN 'lost'
               WHEN abs(new_metres - old_metres) <= 0.001 THEN 'same'
               WHEN new_metres > old_metres THEN 'longer' ELSE 'shorter' END AS effect
FROM {_request_lengths_sql(GRAPH_CTES, "old_metres")} JOIN {_request_lengths_sql(UPDATED_GRAPH_CTES, "new_metres")} USING (request_id)
"""

_VALIDATION_CTES = f"""
parsed AS (
    SELECT *, list_transform(string_split(line, ' -> '), lambda id: {try_cast_long("id")}) AS ids FROM saved_routes),
steps AS (
    SELECT route_id, generate_subscripts(ids, 1) AS place, unnest(ids) AS here, unnest(ids[2:]) AS there
    FROM parsed),
walks AS (
    SELECT route_id, min(place) FILTER (node_id IS NULL) AS unknown_at,
        min(place) FILTER (there IS NOT NULL AND metres IS NULL) AS missing_at, coalesce(sum(metres), 0) AS length
    FROM steps LEFT JOIN vertices ON node_id = here LEFT JOIN edges ON src = here AND dst = there GROUP BY route_id),
validated AS (
    SELECT route_id, src, dst,
        CASE WHEN line = 'No path' THEN 'no_path'
             WHEN line IS NULL OR list_count(ids) < len(ids) THEN 'malformed'
             WHEN ids[1] IS DISTINCT FROM src OR ids[-1] IS DISTINCT FROM dst THEN 'wrong_ends'
             WHEN unknown_at IS NOT NULL THEN 'unknown_vertex'
             WHEN missing_at IS NOT NULL THEN 'missing_edge' ELSE 'valid' END AS verdict,
        CASE verdict WHEN 'unknown_vertex' THEN unknown_at WHEN 'missing_edge' THEN missing_at END AS bad_position,
        CASE WHEN verdict = 'valid' THEN length END AS saved_metres
    FROM parsed LEFT JOIN walks USING (route_id))
"""

VALIDATE_SAVED_ROUTES = f"""
WITH {GRAPH_CTES}, {_VALIDATION_CTES}
SELECT route_id, verdict, bad_position::INTEGER AS bad_position, saved_metres AS metres FROM validated
"""

SAVED_ROUTE_EXCESS = f"""
WITH RECURSIVE {GRAPH_CTES}, {_VALIDATION_CTES}, {distances("SELECT src FROM saved_routes")}
SELECT route_id, saved_metres, metres AS best_metres,
    CASE WHEN saved_metres IS NULL THEN CASE WHEN metres IS NULL THEN 'confirmed' ELSE 'missed' END
         WHEN saved_metres - metres <= 0.001 THEN 'shortest' ELSE 'detour' END AS verdict
FROM validated LEFT JOIN best ON origin = src AND node_id = dst WHERE validated.verdict IN ('valid', 'no_path')
"""
