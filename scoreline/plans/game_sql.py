"""DuckDB statements of what the batch game jobs compute, used as test oracles.

Each constant is a complete query over the input tables registered as views
under their table names.  They restate the rules independently of the Spark
code: fields split at commas, stripped of U+0000..U+0020, signed ASCII
integers, epoch-aligned windows, Pacific labels.
"""

# Accepted events of game_lines, as a common table expression.
EVENTS_CTE = r"""
WITH split_lines AS (
    SELECT file, value, string_split(value, ',') AS p FROM game_lines
), fields AS (
    SELECT file, value, len(p) AS n,
        regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
        regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
        regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
        regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
    FROM split_lines
), typed AS (
    SELECT file, value, n, f1, f2,
        CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS score,
        CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS ms
    FROM fields
), events AS (
    SELECT f1 AS "user", f2 AS team, score, ms AS timestamp_ms,
        make_timestamp(ms * 1000) AS event_time, value
    FROM typed
    WHERE n >= 4 AND score IS NOT NULL AND ms IS NOT NULL
)
"""

PACIFIC_LABEL = (
    "strftime(timezone('America/Los_Angeles', {ts}::timestamptz), '%Y-%m-%d %H:%M:%S.%g')"
)

INGESTED_GAME_EVENTS_SQL = EVENTS_CTE + """
SELECT "user", team, score, timestamp_ms, event_time FROM events
"""

REJECTED_GAME_LINES_SQL = r"""
WITH split_lines AS (
    SELECT file, value, string_split(value, ',') AS p FROM game_lines
), fields AS (
    SELECT file, value, len(p) AS n,
        regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
        regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
    FROM split_lines
)
SELECT file, value FROM fields
WHERE NOT (n >= 4
    AND coalesce(regexp_full_match(f3, '[+-]?[0-9]+') AND TRY_CAST(f3 AS INTEGER) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS BIGINT) IS NOT NULL, false))
"""

USER_TOTALS_SQL = EVENTS_CTE + """
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score,
    'user: ' || "user" || ', total_score: ' || CAST(sum(score) AS BIGINT) AS line
FROM events GROUP BY "user"
"""

TEAM_TOTALS_SQL = EVENTS_CTE + """
SELECT team, CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY team
"""

# Default range: Pacific 1970-01-01 00:00 and 2100-01-01 00:00 in epoch ms.
HOURLY_TEAM_TOTALS_SQL = EVENTS_CTE + """
, windowed AS (
    SELECT team, score, make_timestamp((timestamp_ms - (((timestamp_ms % 3600000) + 3600000) % 3600000)) * 1000) AS window_start
    FROM events WHERE timestamp_ms > 28800000 AND timestamp_ms < 4102473600000
), totals AS (
    SELECT team, window_start, CAST(sum(score) AS BIGINT) AS total_score FROM windowed GROUP BY team, window_start
)
SELECT team, window_start, total_score, """ + PACIFIC_LABEL.format(ts="window_start") + """ AS window_label,
    'team: ' || team || ', total_score: ' || total_score || ', window_start: ' || """ + PACIFIC_LABEL.format(ts="window_start") + """ AS line
FROM totals
"""

HOURLY_USER_TOTALS_SQL = EVENTS_CTE + """
SELECT "user", make_timestamp((timestamp_ms - (((timestamp_ms % 3600000) + 3600000) % 3600000)) * 1000) AS window_start,
    CAST(sum(score) AS BIGINT) AS total_score
FROM events GROUP BY 1, 2
"""

SPAMMERS_SQL = EVENTS_CTE + """
, totals AS (SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY "user")
SELECT "user", total_score FROM totals
WHERE CAST(total_score AS DOUBLE) > 2.5 * (SELECT avg(CAST(total_score AS DOUBLE)) FROM totals)
"""

WINDOWED_SPAMMERS_SQL = EVENTS_CTE + """
, totals AS (
    SELECT make_timestamp((timestamp_ms - (((timestamp_ms % 3600000) + 3600000) % 3600000)) * 1000) AS window_start,
        "user", CAST(sum(score) AS BIGINT) AS total_score
    FROM events GROUP BY 1, 2
), means AS (SELECT window_start, avg(CAST(total_score AS DOUBLE)) AS m FROM totals GROUP BY 1)
SELECT t.window_start, t."user", t.total_score FROM totals t JOIN means USING (window_start)
WHERE CAST(t.total_score AS DOUBLE) > 2.5 * m
"""

CLEAN_TEAM_TOTALS_SQL = EVENTS_CTE + """
, windowed AS (
    SELECT make_timestamp((timestamp_ms - (((timestamp_ms % 3600000) + 3600000) % 3600000)) * 1000) AS window_start,
        "user", team, score
    FROM events
), totals AS (SELECT window_start, "user", CAST(sum(score) AS BIGINT) AS total_score FROM windowed GROUP BY 1, 2
), means AS (SELECT window_start, avg(CAST(total_score AS DOUBLE)) AS m FROM totals GROUP BY 1
), flagged AS (
    SELECT t.window_start, t."user" FROM totals t JOIN means USING (window_start)
    WHERE CAST(t.total_score AS DOUBLE) > 2.5 * m
), clean AS (
    SELECT team, window_start, CAST(sum(score) AS BIGINT) AS total_score FROM windowed w
    WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.window_start = w.window_start AND f."user" = w."user")
    GROUP BY 1, 2
)
SELECT team, window_start, total_score, """ + PACIFIC_LABEL.format(ts="window_start") + """ AS window_label FROM clean
"""

# Sessions with a 5-minute gap: an event opens a session when it is at least
# the gap after the previous event of the same user.
SESSIONS_CTE = EVENTS_CTE + """
, ordered AS (
    SELECT "user", timestamp_ms AS t,
        lag(timestamp_ms) OVER (PARTITION BY "user" ORDER BY timestamp_ms) AS prev
    FROM events
), numbered AS (
    SELECT "user", t,
        sum(CASE WHEN prev IS NULL OR t - prev >= 300000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY "user" ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM ordered
), sessions AS (
    SELECT "user", min(t) AS start_ms, max(t) + 300000 AS end_ms, count(*) AS events
    FROM numbered GROUP BY "user", sid
)
"""

USER_SESSIONS_SQL = SESSIONS_CTE + """
SELECT "user", make_timestamp(start_ms * 1000) AS session_start, make_timestamp(end_ms * 1000) AS session_end,
    CAST(events AS BIGINT) AS events, CAST((end_ms - start_ms) // 60000 AS INTEGER) AS minutes
FROM sessions
"""

MEAN_SESSION_LENGTH_SQL = SESSIONS_CTE + """
, placed AS (
    SELECT make_timestamp(((end_ms - 1) - ((((end_ms - 1) % 1800000) + 1800000) % 1800000)) * 1000) AS window_start,
        CAST((end_ms - start_ms) // 60000 AS INTEGER) AS minutes
    FROM sessions
)
SELECT window_start, avg(CAST(minutes AS DOUBLE)) AS mean_duration,
    """ + PACIFIC_LABEL.format(ts="window_start") + """ AS window_label
FROM placed GROUP BY window_start
"""

TEAM_MILESTONES_SQL = EVENTS_CTE + """
, running AS (
    SELECT team, event_time, CAST(score AS BIGINT) AS score,
        sum(CAST(score AS BIGINT)) OVER (PARTITION BY team ORDER BY timestamp_ms, value
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_score
    FROM events
)
SELECT team, event_time, CAST(total_score AS BIGINT) AS total_score FROM running
WHERE trunc((total_score - score) / 5000) < trunc(total_score / 5000)
"""

APPENDED_EVENTS_SQL = EVENTS_CTE + """
SELECT "user", team, score, timestamp_ms FROM events
"""
