"""SQL for the queries on the words of text."""

from tallyway.queries.inputs_sql import (
    NOT_STOPPED,
    RANKING_ORDER,
    SAVED_COUNTS,
    WORDS,
    ranking,
    top,
    words_of,
)

WORD_COUNT = f"WITH {WORDS} SELECT word, cnt FROM counts"

TOP_COMMON_WORDS = f"WITH {WORDS} {ranking('FROM common')}"

TOP_COMMON_WORDS_BY_MIN = f"""
WITH {WORDS} {ranking("SELECT word, least(cnt_1, cnt_2) AS cnt FROM by_corpus WHERE cnt > 0")}
"""

CORPUS_WORD_COUNTS = f"""
WITH {WORDS}
SELECT *, CASE WHEN cnt_2 = 0 THEN 'first' WHEN cnt_1 = 0 THEN 'second' ELSE 'both' END AS found_in FROM by_corpus
"""

DISTINCTIVE_CORPUS_WORDS = f"""
WITH {WORDS},
expected AS (
    SELECT *, sum(cnt_1) OVER () * (cnt_1 + cnt_2) / sum(cnt_1 + cnt_2) OVER () AS e1,
              sum(cnt_2) OVER () * (cnt_1 + cnt_2) / sum(cnt_1 + cnt_2) OVER () AS e2
    FROM by_corpus)
SELECT word, cnt_1, cnt_2,
    2 * (CASE WHEN cnt_1 > 0 THEN cnt_1 * ln(cnt_1 / e1) ELSE 0 END
       + CASE WHEN cnt_2 > 0 THEN cnt_2 * ln(cnt_2 / e2) ELSE 0 END) AS score,
    CASE WHEN cnt_1 > e1 THEN 1 ELSE 2 END AS corpus
FROM expected WHERE score >= 10.83
"""

TOP_WORDS_PER_SOURCE = f"""
WITH {WORDS} {top("FROM by_source", "source, position, word, cnt", "cnt DESC, word DESC", "source")}
"""

TOP_COMMON_WORDS_PER_SOURCE_PAIR = f"""
WITH {WORDS},
shared AS (
    SELECT a.source AS source_a, b.source AS source_b, word, greatest(a.cnt, b.cnt) AS cnt
    FROM by_source a JOIN by_source b USING (word) WHERE a.source < b.source)
{top("FROM shared", "source_a, source_b, position, word, cnt", RANKING_ORDER, "source_a, source_b")}
"""

WORDS_COMMON_TO_ALL_SOURCES = f"""
WITH {WORDS}
SELECT word, min(cnt) AS min_cnt, max(cnt) AS max_cnt, sum(cnt)::BIGINT AS total
FROM by_source GROUP BY word HAVING count(*) = (SELECT count(DISTINCT source) FROM by_source)
"""

SOURCE_VOCABULARY_OVERLAP = f"""
WITH {WORDS},
sizes AS (SELECT source, count(*) AS words, sqrt(sum(cnt * cnt)) AS norm FROM by_source GROUP BY source),
shared AS (
    SELECT a.source AS source_a, b.source AS source_b, count(*) AS n, sum(a.cnt * b.cnt) AS dot
    FROM by_source a JOIN by_source b USING (word) GROUP BY ALL)
SELECT a.source AS source_a, b.source AS source_b, coalesce(n, 0) AS shared_words,
    a.words - shared_words AS only_a, b.words - shared_words AS only_b,
    shared_words / (shared_words + only_a + only_b) AS jaccard, coalesce(dot, 0) / (a.norm * b.norm) AS cosine
FROM sizes a JOIN sizes b ON a.source < b.source
LEFT JOIN shared ON shared.source_a = a.source AND shared.source_b = b.source
"""

# DuckDB lowers one character at a time, so the two rules that need more are applied first.
FOLDED_WORD_COUNT_BY_LANGUAGE = rf"""
WITH tokens AS (SELECT coalesce(lang, 'unknown') AS lang, unnest({words_of("text")}) AS token FROM documents),
spellings AS (
    SELECT lang, token, count(*) AS n,
        regexp_replace(token, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g') AS stripped
    FROM tokens GROUP BY lang, token),
folded AS (
    SELECT *, lower(replace(
        regexp_replace(stripped, '([\p{{Lu}}\p{{Ll}}]\pM*)Σ(\pM*)$', '\1ς\2'), 'İ', 'i' || chr(775))) AS word
    FROM spellings WHERE stripped <> '')
SELECT lang, word, sum(n)::BIGINT AS cnt, count(*) AS n_spellings,
    first(token ORDER BY n DESC, token DESC) AS top_spelling
FROM folded GROUP BY lang, word
"""

WORD_FREQUENCY_RANKS = f"""
WITH {WORDS}
SELECT word, cnt, row_number() OVER ranked AS position, (sum(cnt) OVER ranked)::BIGINT AS covered,
    covered / sum(cnt) OVER () AS covered_share
FROM counts WINDOW ranked AS (ORDER BY cnt DESC, word DESC)
"""

_PLACED_WORDS = f"""
lines AS (SELECT file_id, line_no, {words_of("text")} AS words, count(*) AS copies FROM text_lines GROUP BY ALL),
placed AS (
    SELECT file_id, line_no, copies, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM lines)
"""

WORD_PAIR_COUNTS = f"""
WITH {_PLACED_WORDS},
pairs AS (
    SELECT word AS first_word, lead(word) OVER (PARTITION BY file_id ORDER BY line_no, place) AS second_word
    FROM placed)
SELECT first_word, second_word, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS share
FROM pairs WHERE second_word IS NOT NULL GROUP BY first_word, second_word
"""

WORD_COOCCURRENCE = f"""
WITH {_PLACED_WORDS},
ahead AS (
    SELECT word, copies, list(word) OVER (
        PARTITION BY file_id, line_no ORDER BY place ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS others
    FROM placed WHERE {NOT_STOPPED}),
pairs AS (
    SELECT least(word, other) AS word_a, greatest(word, other) AS word_b, sum(copies)::BIGINT AS cnt
    FROM (SELECT word, copies, unnest(others) AS other FROM ahead) WHERE word <> other GROUP BY ALL),
totals AS (SELECT word, sum(cnt) AS m FROM (SELECT unnest([word_a, word_b]) AS word, cnt FROM pairs) GROUP BY word)
SELECT word_a, word_b, cnt, 2 * (SELECT sum(cnt) FROM pairs) * cnt / (a.m * b.m) AS lift
FROM pairs JOIN totals a ON a.word = word_a JOIN totals b ON b.word = word_b WHERE cnt >= 2
"""

INVERTED_WORD_INDEX = f"""
WITH {_PLACED_WORDS}
SELECT word, file_id, count(*) AS cnt, array_to_string(list_sort(list(DISTINCT line_no)), ' ') AS line_nos,
    count(*) OVER (PARTITION BY word) AS n_files
FROM placed WHERE {NOT_STOPPED} GROUP BY word, file_id
"""

FILE_KEYWORDS = f"""
WITH {WORDS},
scored AS (
    SELECT file_id, word, count(*) AS cnt,
        count(*) * ln((SELECT count(DISTINCT file_id) FROM kept) / count(*) OVER (PARTITION BY word)) AS score
    FROM kept GROUP BY file_id, word)
{top("FROM scored", "file_id, position, word, cnt, score", "round(score, 6) DESC, word DESC", "file_id", 10)}
"""

STOP_LIST_REVIEW = f"""
WITH {WORDS},
usage AS (SELECT word, count(*) AS cnt, count(DISTINCT file_id) AS n_files FROM tokens GROUP BY word)
SELECT word, coalesce(cnt, 0) AS cnt, coalesce(n_files, 0) AS n_files,
    CASE WHEN usage.cnt IS NULL THEN 'unused' ELSE 'used' END AS verdict
FROM (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL) LEFT JOIN usage USING (word)
UNION ALL
SELECT word, cnt, n_files, 'candidate' FROM usage
WHERE {NOT_STOPPED} AND 2 * n_files >= (SELECT count(DISTINCT file_id) FROM text_lines)
"""

UPSERT_WORD_TOTALS = f"""
WITH {WORDS}, {SAVED_COUNTS}
SELECT word, (coalesce(held, 0) + coalesce(cnt, 0))::BIGINT AS total,
    CASE WHEN held IS NULL THEN 'inserted' WHEN cnt IS NULL THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (SELECT word, sum(cnt) AS held FROM saved GROUP BY word) FULL JOIN counts USING (word)
"""
