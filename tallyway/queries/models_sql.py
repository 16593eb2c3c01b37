"""SQL for the models that have a closed-form solution."""

from tallyway.queries.inputs_sql import GRAPH_CTES, WORD_CTES, distances, metres

CORPUS_CLASSIFIER = f"""
WITH {WORD_CTES},
training AS (
    SELECT word, count(*) FILTER (corpus = 1) + 1 AS c1, count(*) FILTER (corpus = 2) + 1 AS c2
    FROM kept WHERE corpus IN (1, 2) AND file_id % 5 <> 0 GROUP BY word),
weights AS (SELECT word, ln(c1 / sum(c1) OVER ()) - ln(c2 / sum(c2) OVER ()) AS weight FROM training),
scores AS (SELECT file_id, sum(weight) AS total FROM kept JOIN weights USING (word) GROUP BY file_id)
SELECT file_id, file_id % 5 = 0 AS held_out, coalesce(total, 0) AS log_odds,
    CASE WHEN log_odds >= 0 THEN 1 ELSE 2 END AS predicted
FROM (SELECT DISTINCT file_id FROM text_lines) LEFT JOIN scores USING (file_id)
"""

ROUTE_LENGTH_MODEL = f"""
WITH RECURSIVE {GRAPH_CTES}, {distances("SELECT src FROM route_requests")},
trips AS (
    SELECT {metres("a", "b")} AS straight, metres
    FROM (SELECT DISTINCT src, dst FROM route_requests) JOIN best ON origin = src AND best.node_id = dst
    JOIN vertices a ON a.node_id = src JOIN vertices b ON b.node_id = dst),
samples AS MATERIALIZED (SELECT ln(straight) AS x, ln(metres) AS y FROM trips WHERE straight >= 1),
fit AS (
    SELECT count(*) AS n_pairs, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
    FROM samples)
SELECT *, (SELECT sqrt(avg(pow(y - slope * x - intercept, 2))) FROM samples) AS rmse FROM fit
"""
