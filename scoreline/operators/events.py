"""Parsing raw game event lines into typed events.

A line is ``user,team,score,timestamp_ms[,anything]``: split at every comma
with no quoting, each field stripped of U+0000..U+0020 at both ends.  A line
is accepted when it has at least four fields, the score is a signed 32-bit
integer and the time a signed 64-bit integer (ASCII digits, optional sign).
Anything else is rejected and kept, with its file, for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from scoreline.functions import millis_to_instant, parse_int32, parse_int64, strip_control

EVENT_COLUMNS = ["user", "team", "score", "timestamp_ms", "event_time"]
EVENT_SCHEMA = "user string, team string, score int, timestamp_ms bigint, event_time timestamp"


def _fields(value: Column) -> Column:
    # At most five parts: the fifth keeps the unsplit rest of the line, so a
    # long trailing field is never split into many array elements.
    return F.split(value, ",", 5)


def parse_game_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed event columns and an ``accepted`` flag to every line.

    Rows are never dropped here, so accepted plus rejected equals the input.
    The fields are produced by a one-element ``inline`` (a generator), so a
    later filter on ``accepted`` stays above it: Catalyst would otherwise
    inline the parsing into the filter, evaluating it twice, and push it
    below any repartition that spreads the lines over more tasks.
    """
    parts = _fields(F.col(value))

    def field(i: int) -> Column:
        return strip_control(F.get(parts, i))

    score = parse_int32(field(2))
    millis = parse_int64(field(3))
    parsed = F.struct(
        F.size(parts).alias("fields"),
        field(0).alias("user"),
        field(1).alias("team"),
        score.alias("score"),
        millis.alias("timestamp_ms"),
    )
    accepted = F.coalesce(
        (F.col("fields") >= 4) & F.col("score").isNotNull() & F.col("timestamp_ms").isNotNull(),
        F.lit(False),
    )
    return (
        lines.select("*", F.inline(F.array(parsed)))
        .withColumn("accepted", accepted)
        .drop("fields")
        .withColumn("event_time", millis_to_instant(F.col("timestamp_ms")))
    )


def observe_parse(parsed: DataFrame, observation: Observation | str | None) -> DataFrame:
    """Attach line and parse-error counters (a job metric) when asked for."""
    if observation is None:
        return parsed
    return parsed.observe(
        observation,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("accepted")).alias("parse_errors"),
    )


def accepted_events(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The typed events of accepted lines."""
    return parsed.where(F.col("accepted")).select(*EVENT_COLUMNS, *(keep or []))


def rejected_lines(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The raw rows of rejected lines, unchanged."""
    return parsed.where(~F.col("accepted")).select(*(keep or ["file", "value"]))


def game_events(
    lines: DataFrame, observation: Observation | str | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Accepted events of a frame of raw lines (``value`` column)."""
    return accepted_events(observe_parse(parse_game_lines(lines), observation), keep)
