"""DuckDB statements of the live jobs' final results, used as test oracles.

Messages are read once per id, in publish-time order (ties by message id);
the watermark an event meets is the largest event time of earlier events.
"""

# Accepted events of game_messages with the largest earlier event time.
MESSAGE_EVENTS_CTE = r"""
WITH uniq AS (
    SELECT message_id, any_value(publish_time) AS publish_time, any_value(attributes) AS attributes,
        any_value(value) AS value
    FROM game_messages GROUP BY message_id
), split_lines AS (
    SELECT *, string_split(value, ',') AS p,
        regexp_replace(attributes['timestamp_ms'], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS attr
    FROM uniq
), fields AS (
    SELECT message_id, publish_time, value, len(p) AS n,
        regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
        regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
        regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
        regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4,
        CASE WHEN regexp_full_match(attr, '[+-]?[0-9]+') THEN TRY_CAST(attr AS BIGINT) END AS event_ms
    FROM split_lines
), events AS (
    SELECT message_id, publish_time, value, f1 AS "user", f2 AS team,
        CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS score,
        CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS timestamp_ms,
        event_ms
    FROM fields
    WHERE n >= 4 AND event_ms IS NOT NULL AND abs(event_ms) <= 9223372036854775
), accepted AS (
    SELECT * FROM events WHERE score IS NOT NULL AND timestamp_ms IS NOT NULL
), seen AS (
    SELECT *, max(event_ms) OVER (ORDER BY publish_time, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_ms,
        event_ms - (((event_ms % 3600000) + 3600000) % 3600000) AS ws
    FROM accepted
)
"""

INGESTED_MESSAGES_SQL = MESSAGE_EVENTS_CTE + """
SELECT message_id, "user", team, score, timestamp_ms, make_timestamp(event_ms * 1000) AS event_time FROM accepted
"""

LATE_EVENT_COUNTS_SQL = MESSAGE_EVENTS_CTE + """
SELECT make_timestamp(ws * 1000) AS window_start,
    count(*) FILTER (WHERE seen_ms IS NULL OR seen_ms < ws + 3600000) AS on_time_events,
    count(*) FILTER (WHERE NOT (seen_ms IS NULL OR seen_ms < ws + 3600000)
        AND seen_ms < ws + 3600000 + 7200000) AS late_events,
    count(*) FILTER (WHERE seen_ms >= ws + 3600000 + 7200000) AS dropped_events
FROM seen GROUP BY ws
"""

TEAM_LEADERBOARD_TOTALS_SQL = MESSAGE_EVENTS_CTE + """
SELECT team, make_timestamp(ws * 1000) AS window_start, CAST(sum(score) AS BIGINT) AS total_score
FROM seen WHERE seen_ms IS NULL OR seen_ms < ws + 3600000 + 7200000
GROUP BY team, ws
"""

USER_LEADERBOARD_TOTALS_SQL = MESSAGE_EVENTS_CTE + """
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM accepted GROUP BY "user"
"""

TAIL_LINES_SQL = """
SELECT 'Received at ' || value AS line FROM game_messages
"""
