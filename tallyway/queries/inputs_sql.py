"""Common table expressions and fragments that the SQL of several queries shares."""


def words_of(text: str) -> str:
    """The list of words in a text."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f]+')"


def as_long(token: str) -> str:
    """Signed ASCII digits within 64 bits as a number, else null."""
    return f"CASE WHEN regexp_full_match({token}, '[+-]?[0-9]+') THEN try_cast({token} AS BIGINT) END"


def has_tag(key: str, *values: str) -> str:
    """Whether `tags` holds the key, with one of the values if any are given."""
    wanted = f" AND t.v IN ({', '.join(map(repr, values))})" if values else ""
    return (
        f"coalesce(len(list_filter(tags, lambda t: t.k = '{key}'{wanted})) > 0, false)"
    )


def metres(a: str, b: str) -> str:
    """The haversine distance between two rows with `lat` and `lon`."""
    h = (
        f"(pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))"
    )
    return f"(2 * 6371000 * atan2(sqrt({h}), sqrt(greatest(1 - {h}, 0))))"


def utc_date(timestamp: str) -> str:
    """The UTC date of an instant."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def top(rows: str, columns: str, order: str, group: str = "", k: int = 20) -> str:
    """The first `k` rows, of each group if there is one, numbered as `position`."""
    partition = f"PARTITION BY {group} " if group else ""
    numbered = f"SELECT *, CAST(row_number() OVER ({partition}ORDER BY {order}) AS INTEGER) AS position FROM ({rows})"
    return f"SELECT {columns} FROM ({numbered}) WHERE position <= {k}"


# In UTF-16, the characters from U+E000 to U+FFFF sort after all those beyond U+FFFF.
RANKING_ORDER = """cnt DESC, list_transform(
    regexp_extract_all(word, '(?s).'),
    lambda c: unicode(c) + CASE WHEN unicode(c) BETWEEN 57344 AND 65535 THEN 2000000 ELSE 0 END) DESC"""


def ranking(counts: str) -> str:
    """The published ranking of a query with `word` and `cnt`."""
    return top(counts, "position, cnt, word", RANKING_ORDER)


REFS_AS_TEXT = """CASE WHEN refs IS NOT NULL THEN
    coalesce(array_to_string(list_transform(refs, lambda r: coalesce(r::VARCHAR, '?')), ' '), '') END"""

TAGS_AS_TEXT = """coalesce(array_to_string(
    list_transform(tags, lambda t: coalesce(t.k, '') || '=' || coalesce(t.v, '')), '|'), '')"""

NOT_STOPPED = "word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)"

WORDS = f"""
tokens AS (SELECT * EXCLUDE (text), unnest({words_of("text")}) AS word FROM text_lines),
kept AS (SELECT * FROM tokens WHERE {NOT_STOPPED}),
counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
by_source AS (SELECT source, word, count(*) AS cnt FROM kept WHERE source IS NOT NULL GROUP BY ALL),
by_corpus AS (
    SELECT word, count(*) FILTER (corpus = 1) AS cnt_1, count(*) FILTER (corpus = 2) AS cnt_2
    FROM kept WHERE corpus IN (1, 2) GROUP BY word),
common AS (SELECT word, greatest(cnt_1, cnt_2) AS cnt FROM by_corpus WHERE cnt_1 > 0 AND cnt_2 > 0)
"""

SAVED_COUNTS = f"""
split_lines AS (SELECT file_id, line_no, {words_of("line")} AS parts FROM count_lines),
slots AS (SELECT *, unnest(generate_series(1, (len(parts) + 1) // 2)) AS pair_no FROM split_lines),
parsed AS (SELECT *, parts[2 * pair_no - 1] AS word, {as_long("parts[2 * pair_no]")} AS cnt FROM slots),
judged AS (
    SELECT *, CASE WHEN len(parts) % 2 = 1 THEN 'missing_count'
                   WHEN bool_or(cnt IS NULL) OVER (PARTITION BY file_id, line_no) THEN 'bad_count'
                   ELSE 'ok' END AS status
    FROM parsed),
saved AS (SELECT * FROM judged WHERE status = 'ok')
"""


def graph(nodes: str = "map_nodes", ways: str = "map_ways") -> str:
    """`roads`, `segments`, `arcs` (also between unlocated ids), `located`, `vertices`, `edges` and `adjacency`."""
    return f"""
roads AS (
    SELECT DISTINCT way_id, refs, tags, {has_tag("oneway", "yes")} AS oneway,
        list_filter(tags, lambda t: t.k = 'highway')[1].v AS road_class
    FROM {ways} WHERE {has_tag("highway")}),
segments AS (
    SELECT * EXCLUDE (refs) FROM (
        SELECT *, generate_subscripts(refs, 1) AS place, unnest(refs) AS src, unnest(refs[2:]) AS dst FROM roads)
    WHERE src IS NOT NULL AND dst IS NOT NULL),
arcs AS (SELECT src, dst FROM segments UNION SELECT dst, src FROM segments WHERE NOT oneway),
ends AS (SELECT src AS node_id FROM segments UNION SELECT dst FROM segments),
located AS (SELECT DISTINCT node_id, lat, lon FROM {nodes} WHERE abs(lat) <= 90 AND abs(lon) <= 180),
vertices AS (SELECT * FROM located SEMI JOIN ends USING (node_id)),
edges AS MATERIALIZED (
    SELECT src, dst, {metres("a", "b")} AS metres
    FROM arcs JOIN vertices a ON a.node_id = src JOIN vertices b ON b.node_id = dst),
adjacency AS (
    SELECT node_id, concat_ws(' ', node_id, string_agg(dst::VARCHAR, ' ' ORDER BY dst)) AS line
    FROM ends LEFT JOIN arcs ON src = node_id GROUP BY node_id)
"""


GRAPH = graph()

REQUESTS = "requests AS (SELECT DISTINCT request_id, src, dst FROM route_requests)"


def merged(kind: str, content: str) -> str:
    """The snapshot of nodes or ways with its change feed applied."""
    return f"""(
    SELECT * EXCLUDE (change_type, changed) FROM (
        SELECT *, CASE WHEN NOT changed THEN 'unchanged'
                       WHEN bool_and(changed) OVER (PARTITION BY {kind}_id) THEN 'inserted'
                       ELSE 'updated' END AS outcome
        FROM (SELECT {kind}_id, version, {content}, 'keep' AS change_type, false AS changed FROM map_{kind}s
              UNION ALL SELECT {kind}_id, version, {content}, change_type, true FROM {kind}_changes)
        QUALIFY row_number() OVER (PARTITION BY {kind}_id ORDER BY version DESC, changed) = 1)
    WHERE change_type <> 'delete')"""


MERGED_NODES = merged("node", "lat, lon, tags")
MERGED_WAYS = merged("way", "refs, tags")
CHANGED_GRAPH = graph(MERGED_NODES, MERGED_WAYS)


def distances(origins: str, limit: str = "'infinity'") -> str:
    """The recursive `best(origin, node_id, metres)` from those `origins` that are vertices.

    Like the router, it adds lengths as multiples of 2**-26 metres, which makes the sums exact.
    """
    return f"""
best(origin, node_id, metres) USING KEY (origin, node_id) AS (
    SELECT node_id, node_id, 0::DOUBLE FROM vertices WHERE node_id IN ({origins})
    UNION ALL
    SELECT origin, node_id, offer FROM (
        SELECT b.origin, e.dst AS node_id, min(b.metres + round(e.metres * 67108864) / 67108864) AS offer
        FROM best b JOIN edges e ON e.src = b.node_id GROUP BY ALL) offers
    LEFT JOIN recurring.best known USING (origin, node_id)
    WHERE offer <= {limit} AND (known.metres IS NULL OR offer < known.metres))
"""
