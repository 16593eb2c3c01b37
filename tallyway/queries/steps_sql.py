"""SQL for the individual steps of the word and routing jobs."""

from tallyway.queries import files_sql
from tallyway.queries.inputs_sql import (
    GRAPH_CTES,
    REFS_AS_TEXT,
    SAVED_COUNTS_CTES,
    TAGS_AS_TEXT,
    WORD_CTES,
    has_tag,
    ranking,
)


def _exported_lines_sql(column: str) -> str:
    """Return SQL for a value's exported form: a single line, preceded by an empty line if it starts with a BOM."""
    single_line = f"translate(coalesce({column}, ''), chr(10) || chr(13), '  ')"
    return f"unnest(CASE WHEN starts_with({column}, chr(65279)) THEN ['', {single_line}] ELSE [{single_line}] END)"


READ_TEXT = f"SELECT {_exported_lines_sql('text')} AS text FROM text_lines"

READ_STOPWORDS = f"SELECT DISTINCT {_exported_lines_sql('word')} AS word FROM stop_words WHERE stop_words.word IS NOT NULL"

READ_COUNTS = f"WITH {SAVED_COUNTS_CTES} SELECT word, cnt FROM saved"

READ_ROUTE_REQUESTS = files_sql.LOAD_REQUEST_FILES

WRITE_COUNTS = f"""
WITH {WORD_CTES} SELECT row_number() OVER (ORDER BY word) AS position, word || chr(9) || cnt AS line FROM counts
"""

WRITE_RANKING = f"""
WITH {WORD_CTES} SELECT position::BIGINT AS position, cnt || chr(9) || word AS line FROM ({ranking("FROM common")})
"""

WRITE_ADJACENCY = f"WITH {GRAPH_CTES} SELECT row_number() OVER (ORDER BY node_id) AS position, line FROM adjacency"

TOKENIZE = f"WITH {WORD_CTES} SELECT file_id, line_no, word FROM tokens"

REMOVE_STOPWORDS = f"WITH {WORD_CTES} SELECT file_id, line_no, word FROM kept"

COUNT_TOKENS = (
    f"WITH {WORD_CTES} SELECT source, word, count(*) AS cnt FROM tokens GROUP BY ALL"
)

TAG_CORPORA = f"SELECT {_exported_lines_sql('text')} AS text, corpus FROM text_lines WHERE corpus IN (1, 2)"

CORPUS_COUNTS = f"WITH {WORD_CTES} SELECT word, cnt_1, cnt_2 FROM by_corpus"

COMMON_WORDS = f"WITH {WORD_CTES} SELECT word, cnt FROM common"

MAX_PER_WORD = (
    f"WITH {SAVED_COUNTS_CTES} SELECT word, max(cnt) AS cnt FROM saved GROUP BY word"
)

SORT_BY_KEY = f"WITH {WORD_CTES} SELECT row_number() OVER (ORDER BY word) AS position, word, cnt FROM counts"

TOP_K = f"WITH {WORD_CTES} {ranking('FROM counts')}"

FILTER_HIGHWAYS = f"""
SELECT way_id, {REFS_AS_TEXT} AS refs, {TAGS_AS_TEXT} AS tags FROM map_ways WHERE {has_tag("highway")}
"""

WAY_DIRECTION = f"""
SELECT way_id, {REFS_AS_TEXT} AS refs, {has_tag("oneway", "yes")} AS oneway FROM map_ways WHERE {has_tag("highway")}
"""

WAY_EDGES = f"""
WITH steps AS (
    SELECT way_id, tags, unnest(refs) AS src, unnest(refs[2:]) AS dst FROM map_ways WHERE {has_tag("highway")}),
segments AS (FROM steps WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT way_id, src, dst FROM segments
UNION ALL SELECT way_id, dst, src FROM segments WHERE NOT {has_tag("oneway", "yes")}
"""

DISTINCT_EDGES = f"WITH {GRAPH_CTES} SELECT src, dst FROM arcs"

ADJACENCY_LIST = f"WITH {GRAPH_CTES} SELECT node_id, line FROM adjacency"

WEIGHTED_EDGES = f"WITH {GRAPH_CTES} SELECT src, dst, metres FROM edges"

ROAD_GRAPH = f"WITH {GRAPH_CTES} SELECT node_id, lat, lon, dst, metres FROM vertices LEFT JOIN edges ON src = node_id"

CHECK_ENDPOINTS = f"""
WITH {GRAPH_CTES}
SELECT route_id, src, dst, EXISTS (FROM vertices WHERE node_id = src) AS src_known,
    EXISTS (FROM vertices WHERE node_id = dst) AS dst_known
FROM saved_routes
"""
