"""DuckDB statements of what the text jobs compute, used as test oracles."""

WORDS_CTE = r"""
WITH occurrences AS (
    SELECT unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines
)
"""

WORD_COUNTS_SQL = WORDS_CTE + """
SELECT word, count(*) AS count, word || ': ' || count(*) AS line FROM occurrences GROUP BY word
"""

MATCHING_WORD_COUNTS_SQL = WORDS_CTE + """
SELECT word, count(*) AS count FROM occurrences
WHERE regexp_full_match(word, 'Flourish|stomach') GROUP BY word
"""

WORD_MATCH_TALLY_SQL = WORDS_CTE + """
, distinct_words AS (SELECT DISTINCT word FROM occurrences)
SELECT 'Flourish|stomach' AS pattern,
    count(*) FILTER (WHERE regexp_full_match(word, 'Flourish|stomach')) AS matched_words,
    count(*) FILTER (WHERE NOT regexp_full_match(word, 'Flourish|stomach')) AS unmatched_words
FROM distinct_words
"""

SPACE_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS token FROM text_lines)
GROUP BY token
"""

# UTF-16 length: code points plus one for each character beyond the BMP.
LINE_PROFILE_SQL = r"""
WITH measured AS (
    SELECT length(value) + len(regexp_extract_all(value, '[\x{10000}-\x{10FFFF}]')) AS n,
        regexp_full_match(value, '[\x00-\x20]*') AS blank
    FROM text_lines
)
SELECT count(*) AS lines, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_length,
    CAST(min(n) AS BIGINT) AS min_length, CAST(max(n) AS BIGINT) AS max_length,
    sum(n) / count(*) AS mean_length, count(*) FILTER (WHERE blank) AS blank_lines
FROM measured
"""

CONTENT_DIFFERENCES_SQL = """
WITH tagged AS (
    SELECT value, 1 AS n FROM game_lines
    UNION ALL
    SELECT value, -1 AS n FROM game_messages
), delta AS (SELECT value, sum(n) AS d FROM tagged GROUP BY value HAVING sum(n) <> 0)
SELECT CASE WHEN d > 0 THEN 'left' ELSE 'right' END AS side, value, CAST(abs(d) AS BIGINT) AS copies
FROM delta
"""
