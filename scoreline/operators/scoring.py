"""Score aggregation: per-key sums, fixed windows, spammer flags, clean totals.

Every aggregate is a built-in ``groupBy().agg()``, so Spark combines partial
sums on the map side before the shuffle: a hot key (a robot sending a large
share of all events) costs one partial row per task, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions import MAX_MILLIS, local_label, window_start_millis

HOUR_MS = 60 * 60 * 1000
MINUTE_MS = 60 * 1000

# A user is a spammer when the total exceeds this multiple of the mean total.
SPAM_FACTOR = 2.5


def key_column(key: str) -> str:
    """The grouping column for a key name; only ``user`` and ``team`` exist."""
    if key not in ("user", "team"):
        raise ValueError(f"unknown key {key!r}: expected 'user' or 'team'")
    return key


def sum_scores(events: DataFrame, key: str, by: list[str] | None = None) -> DataFrame:
    """64-bit total of ``score`` per key (and extra grouping columns)."""
    group = [*(by or []), key_column(key)]
    return events.groupBy(*group).agg(F.sum(F.col("score").cast("long")).alias("total_score"))


def with_window(
    events: DataFrame, length_ms: int, millis: str = "timestamp_ms", name: str = "window_start"
) -> DataFrame:
    """Add the start of the epoch-aligned window holding each event.

    Event times may be any 64-bit number.  Those that no timestamp can hold
    belong to no window; their events are left out here and count only in
    all-time totals.
    """
    ms = F.col(millis)
    start = window_start_millis(ms, length_ms)
    inside = ms.between(length_ms - MAX_MILLIS, MAX_MILLIS)
    return events.where(inside).withColumn(name, F.when(inside, F.timestamp_millis(start)))


def event_millis(events: DataFrame) -> DataFrame:
    """Ensure an ``event_ms`` column: epoch milliseconds of ``event_time``."""
    return events.withColumn("event_ms", F.unix_millis(F.col("event_time")))


def in_time_range(events: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Keep events strictly between the bounds (both exclusive)."""
    ms = F.col("timestamp_ms")
    return events.where((ms > F.lit(start_ms)) & (ms < F.lit(stop_ms)))


def add_label(frame: DataFrame, column: str = "window_start", name: str = "window_label") -> DataFrame:
    return frame.withColumn(name, local_label(F.col(column)))


def flag_spammers(totals: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Users whose ``total_score`` exceeds 2.5 x the mean total of their group.

    ``totals`` holds one row per user (per ``by`` group).  Without groups the
    mean is a scalar subquery, computed once and inlined as a literal.  Per
    window it is one row per window, joined back on the window and left to
    adaptive execution to broadcast.
    """
    by = by or []
    mean = F.avg(F.col("total_score").cast("double")).alias("mean_score")
    if by:
        joined = totals.join(totals.groupBy(*by).agg(mean), by)
    else:
        joined = totals.withColumn("mean_score", totals.select(mean).scalar())
    return joined.where(
        F.col("total_score").cast("double") > F.col("mean_score") * F.lit(SPAM_FACTOR)
    ).drop("mean_score")


def windowed_user_team_totals(events: DataFrame, length_ms: int) -> DataFrame:
    """Totals per window, user and team: the pre-aggregate behind spam removal."""
    windowed = with_window(events, length_ms, millis="event_ms")
    return windowed.groupBy("window_start", "user", "team").agg(
        F.sum(F.col("score").cast("long")).alias("total_score")
    )


def spammers_per_window(user_team: DataFrame) -> DataFrame:
    """Flagged users per window from per window/user/team totals.

    A user's total spans all the teams they scored for in the window.
    """
    per_user = user_team.groupBy("window_start", "user").agg(
        F.sum("total_score").alias("total_score")
    )
    return flag_spammers(per_user, by=["window_start"])


def clean_team_totals(user_team: DataFrame, flagged: DataFrame) -> DataFrame:
    """Team totals per window without the scores of that window's flagged users."""
    kept = user_team.join(flagged.select("window_start", "user"), ["window_start", "user"], "left_anti")
    return kept.groupBy("team", "window_start").agg(F.sum("total_score").alias("total_score"))
