"""DuckDB statements of what the reports on teams, players, pages, phrases and feeds return."""

from scoreline.plans.game_sql import EVENTS_CTE

TEAM_STANDINGS_SQL = EVENTS_CTE + """
, added AS (
    SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, team, sum(score) AS score FROM events GROUP BY ALL
), totals AS (
    SELECT w.window_start, a.team, CAST(sum(a.score) AS BIGINT) AS total_score
    FROM (SELECT DISTINCT window_start FROM added) w JOIN added a ON a.window_start <= w.window_start GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY window_start ORDER BY total_score DESC) AS standing FROM totals
)
SELECT *, lag(standing) OVER (PARTITION BY team ORDER BY window_start) - standing AS climbed FROM ranked
"""

# The list of results as JSON text.
PLAYER_BESTS_SQL = EVENTS_CTE + """
, results AS (
    SELECT DISTINCT "user", score, timestamp_ms FROM events
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY score DESC, timestamp_ms) AS place FROM results
)
SELECT "user", '[' || string_agg('{"score":' || score || ',"timestamp_ms":' || timestamp_ms || '}', ',' ORDER BY place) || ']'
FROM ranked WHERE place <= 3 GROUP BY "user"
"""

SITE_TRAFFIC_SQL = """
WITH clicks AS (
    SELECT DISTINCT * FROM click_log
), timed AS (
    SELECT time_bucket(INTERVAL 1 HOUR, click_time) AS window_start, page, user_id FROM clicks
)
SELECT window_start, page, count(*), count(DISTINCT user_id), count(*) FILTER (user_id IS NULL)
FROM timed GROUP BY CUBE (window_start, page)
"""

PHRASES_SQL = r"""
WITH lines AS (
    SELECT regexp_extract_all(value, '\p{L}+') AS words FROM text_lines
), pairs AS (
    SELECT unnest(list_zip(words[1:-2], words[2:])) AS pair FROM lines WHERE len(words) > 1
), counts AS (
    SELECT pair[1] AS first_word, pair[2] AS second_word, count(*) AS n FROM pairs GROUP BY ALL
)
SELECT first_word, second_word, n,
    n::DOUBLE * sum(n) OVER () / (sum(n) OVER (PARTITION BY first_word)::DOUBLE * sum(n) OVER (PARTITION BY second_word))
FROM counts
"""

STREAM_HEALTH_SQL = r"""
WITH messages AS (
    SELECT message_id, any_value(publish_time) AS publish_time, any_value(value) AS value,
        any_value(attributes['timestamp_ms']) AS attribute, count(*) AS copies
    FROM game_messages GROUP BY message_id
), split_messages AS (
    SELECT *, list_transform(string_split(value, ','), lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS p,
        regexp_replace(attribute, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
    FROM messages
), judged AS (
    SELECT time_bucket(INTERVAL 1 HOUR, publish_time) AS window_start, copies, publish_time,
        coalesce(len(p) >= 4 AND regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
            AND regexp_full_match(p[4], '[+-]?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL, false) AS sound,
        CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS ms
    FROM split_messages
), delayed AS (
    SELECT *, CASE WHEN sound THEN CAST(floor(epoch_us(publish_time) / 1000.0) AS BIGINT) - ms END AS delay FROM judged
)
SELECT window_start, count(*), CAST(sum(copies - 1) AS BIGINT), count(*) FILTER (NOT sound), count(*) FILTER (sound AND ms IS NULL),
    quantile_disc(delay, 0.5), quantile_disc(delay, 0.99), max(delay)
FROM delayed GROUP BY window_start
"""
