"""SQL for the file-to-file jobs that do not read XML."""

from tallyway.queries.inputs_sql import (
    SAVED_COUNTS_CTES,
    WORD_CTES,
    try_cast_long,
    ranking,
)

WORD_COUNT_JOB = f"WITH {WORD_CTES} SELECT word, cnt FROM counts"

TOP_COMMON_WORDS_JOB = f"WITH {WORD_CTES} {ranking('FROM common')}"

COMMON_WORD_COUNTS_JOB = f"WITH {WORD_CTES} SELECT word, cnt FROM common"

RANK_SAVED_COUNTS_JOB = f"WITH {SAVED_COUNTS_CTES} {ranking('SELECT word, max(cnt) AS cnt FROM saved GROUP BY word')}"

MAX_SAVED_COUNTS = f"""
WITH {SAVED_COUNTS_CTES} SELECT word, max(cnt) AS cnt, count(DISTINCT file_id) AS n_files FROM saved GROUP BY word
"""

LOAD_SAVED_COUNTS = f"""
WITH {SAVED_COUNTS_CTES}
SELECT file_id, line_no, pair_no::INTEGER AS pair_no, word, cnt, status FROM saved
UNION ALL
SELECT DISTINCT file_id, line_no, 0, NULL, NULL, status FROM judged WHERE status <> 'ok'
"""

LOAD_REQUEST_FILES = rf"""
WITH bodies AS (SELECT file_id, regexp_extract_all(body, '[^ \t\n\v\f\r]+') AS parts FROM request_files),
tokens AS (SELECT file_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS token FROM bodies),
pairs AS (
    SELECT file_id, (place + 1) // 2 AS request_no,
        max({try_cast_long("token")}) FILTER (place % 2 = 1) AS src, max({try_cast_long("token")}) FILTER (place % 2 = 0) AS dst
    FROM tokens GROUP BY ALL),
reached AS (SELECT * FROM pairs QUALIFY bool_and(src IS NOT NULL) OVER (PARTITION BY file_id ORDER BY request_no))
SELECT * FROM reached QUALIFY bool_and(dst IS NOT NULL) OVER (PARTITION BY file_id)
"""
