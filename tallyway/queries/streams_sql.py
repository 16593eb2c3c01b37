"""SQL for the final results of the streaming jobs."""

from tallyway.queries.inputs_sql import (
    CHANGED_GRAPH,
    NOT_STOPPED,
    WORDS,
    ranking,
    top,
    utc_date,
    words_of,
)

STREAM_WORD_COUNT = f"WITH {WORDS} SELECT word, cnt FROM counts"

STREAM_TOP_COMMON_WORDS = f"WITH {WORDS} {ranking('FROM common')}"

STREAM_DAILY_TOP_WORDS = f"""
WITH timely AS (SELECT DISTINCT * FROM text_lines WHERE epoch_us(arrived_at) - epoch_us(written_at) <= 86400000000),
tokens AS (SELECT {utc_date("written_at")} AS written_on, unnest({words_of("text")}) AS word FROM timely),
counts AS (SELECT written_on, word, count(*) AS cnt FROM tokens WHERE {NOT_STOPPED} GROUP BY ALL)
{top("FROM counts", "written_on, position, word, cnt", "cnt DESC, word DESC", "written_on")}
"""

STREAM_NEW_WORDS = f"""
WITH {WORDS}
SELECT word, arrived_at, file_id, line_no FROM tokens
QUALIFY row_number() OVER (PARTITION BY word ORDER BY arrived_at, file_id, line_no) = 1
"""

STREAM_ORIGIN_DEMAND = """
WITH timely AS (
    SELECT DISTINCT * FROM route_requests
    WHERE src IS NOT NULL AND epoch_us(arrived_at) - epoch_us(requested_at) <= 86400000000),
windows AS (
    SELECT src, dst, to_timestamp((floor(epoch_us(requested_at) / 9e8) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM timely)
SELECT window_start, src, count(*) AS n_requests, count(DISTINCT dst) AS n_destinations FROM windows GROUP BY ALL
"""

STREAM_ADJACENCY_UPKEEP = f"WITH {CHANGED_GRAPH} SELECT node_id, line FROM adjacency"
