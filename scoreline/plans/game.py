"""Batch jobs over raw game event files (table ``game_lines``).

Each job takes a session and the folder holding the input tables and returns
its result as a DataFrame; jobs that produce files or tables also take an
output location.  All of them parse lines with the same rules
(:mod:`scoreline.operators.events`), so totals agree across jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from scoreline.functions import local_minute_to_millis
from scoreline.operators import events as ev
from scoreline.operators import scoring
from scoreline.operators.milestones import DEFAULT_THRESHOLD, running_milestones
from scoreline.operators.sessions import sessions, sessions_by_end_window
from scoreline.session import configure, materialize
from scoreline.sinks import append_checked, write_lines, write_windowed_lines
from scoreline.sources import read_table, spread

MINUTE_MS = 60 * 1000
# Default time range of the hourly report, as Pacific local minutes.
DEFAULT_START = "1970-01-01-00-00"
DEFAULT_STOP = "2100-01-01-00-00"
# Report files per window in the hourly report.
REPORT_SHARDS = 3

APPENDED_SCHEMA = StructType(
    [
        StructField("user", StringType()),
        StructField("team", StringType()),
        StructField("score", IntegerType()),
        StructField("timestamp_ms", LongType()),
    ]
)


def _parsed(spark: SparkSession, data_dir: str, observation: Observation | str | None) -> DataFrame:
    configure(spark)
    lines = spread(read_table(spark, data_dir, "game_lines"), "value")
    return ev.observe_parse(ev.parse_game_lines(lines), observation)


def game_events(
    spark: SparkSession, data_dir: str, observation: Observation | str | None = None
) -> DataFrame:
    """Accepted, typed events of every line of ``game_lines``."""
    return ev.accepted_events(_parsed(spark, data_dir, observation))


def ingest_game_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    observation: Observation | str | None = None,
) -> DataFrame:
    """Parse raw lines into typed events and set rejected lines aside.

    With ``output`` the lines are written once, as Parquet partitioned by
    ``status``: ``status=accepted`` holds the events, ``status=rejected`` the
    raw rejected lines with their file.  One scan and one write serve both
    tables; readers of either get partition pruning.  Returns the events.
    """
    parsed = _parsed(spark, data_dir, observation)
    if output is None:
        return ev.accepted_events(parsed)
    status = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected"))
    (
        parsed.select(
            F.when(~F.col("accepted"), F.col("file")).alias("file"),
            F.when(~F.col("accepted"), F.col("value")).alias("value"),
            *ev.EVENT_COLUMNS,
            status.alias("status"),
        )
        .write.mode("errorifexists")
        .partitionBy("status")
        .parquet(output)
    )
    return spark.read.parquet(output).where(F.col("status") == "accepted").select(*ev.EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Rejected lines written by :func:`ingest_game_events`."""
    return spark.read.parquet(output).where(F.col("status") == "rejected").select("file", "value")


def rejected_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines (file, value) that the event parser rejects, repeats kept."""
    return ev.rejected_lines(_parsed(spark, data_dir, None))


def user_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    observation: Observation | str | None = None,
) -> DataFrame:
    """Total score per user over all events, with a ``user: u, total_score: n`` line."""
    totals = scoring.sum_scores(game_events(spark, data_dir, observation), "user")
    report = totals.withColumn(
        "line",
        F.concat(
            F.lit("user: "), F.col("user"), F.lit(", total_score: "), F.col("total_score").cast("string")
        ),
    )
    if output is not None:
        write_lines(report, output)
    return report


def team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total score per team over all events."""
    return scoring.sum_scores(game_events(spark, data_dir), "team")


def hourly_team_scores(
    spark: SparkSession,
    data_dir: str,
    window_minutes: int = 60,
    start_min: str = DEFAULT_START,
    stop_min: str = DEFAULT_STOP,
    output: str | None = None,
    observation: Observation | str | None = None,
) -> DataFrame:
    """Team totals per fixed window for events strictly inside a time range.

    The bounds are Pacific local minutes (``yyyy-MM-dd-HH-mm``), parsed once
    on the driver into epoch milliseconds.  With ``output`` the report lines
    are written as three files per window, in a folder named by the window's
    UTC bounds.
    """
    length_ms = window_minutes * MINUTE_MS
    events = scoring.in_time_range(
        game_events(spark, data_dir, observation),
        local_minute_to_millis(start_min),
        local_minute_to_millis(stop_min),
    )
    totals = scoring.sum_scores(scoring.with_window(events, length_ms), "team", by=["window_start"])
    report = scoring.add_label(totals).withColumn(
        "line",
        F.concat(
            F.lit("team: "),
            F.col("team"),
            F.lit(", total_score: "),
            F.col("total_score").cast("string"),
            F.lit(", window_start: "),
            F.col("window_label"),
        ),
    )
    report = report.select("team", "window_start", "total_score", "window_label", "line")
    if output is not None:
        write_windowed_lines(
            report.withColumn(
                "window_end", F.col("window_start") + F.make_dt_interval(mins=F.lit(window_minutes))
            ),
            output,
            shards=REPORT_SHARDS,
        )
    return report


def hourly_user_scores(spark: SparkSession, data_dir: str, window_minutes: int = 60) -> DataFrame:
    """Totals per user and fixed event-time window, across the user's teams."""
    events = scoring.with_window(game_events(spark, data_dir), window_minutes * MINUTE_MS)
    return scoring.sum_scores(events, "user", by=["window_start"]).select(
        "user", "window_start", "total_score"
    )


def spammer_users(
    spark: SparkSession, data_dir: str, observation: Observation | str | None = None
) -> DataFrame:
    """Users whose all-time total exceeds 2.5 x the mean user total.

    ``observation`` (if given) receives ``spammer_users``, the flagged count.
    """
    totals = scoring.sum_scores(game_events(spark, data_dir), "user")
    flagged = scoring.flag_spammers(totals).select("user", "total_score")
    if observation is not None:
        flagged = flagged.observe(observation, F.count(F.lit(1)).alias("spammer_users"))
    return flagged


def _windowed_user_team(spark: SparkSession, data_dir: str, window_minutes: int) -> DataFrame:
    """Totals per window, user and team, written once so that the lines are read once."""
    events = scoring.event_millis(game_events(spark, data_dir))
    return materialize(scoring.windowed_user_team_totals(events, window_minutes * MINUTE_MS), "window-totals")


def windowed_spammer_users(spark: SparkSession, data_dir: str, window_minutes: int = 60) -> DataFrame:
    """Per fixed window, users whose total exceeds 2.5 x that window's mean."""
    user_team = _windowed_user_team(spark, data_dir, window_minutes)
    return scoring.spammers_per_window(user_team).select("window_start", "user", "total_score")


def backfill_clean_team_scores(spark: SparkSession, data_dir: str, window_minutes: int = 60) -> DataFrame:
    """Team totals per window without the events of that window's spammers."""
    user_team = _windowed_user_team(spark, data_dir, window_minutes)
    flagged = scoring.spammers_per_window(user_team)
    clean = scoring.clean_team_totals(user_team, flagged)
    return scoring.add_label(clean).select("team", "window_start", "total_score", "window_label")


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 5) -> DataFrame:
    """Activity sessions per user: events closer than the gap share a session."""
    events = scoring.event_millis(game_events(spark, data_dir))
    return sessions(events, gap_ms=gap_minutes * MINUTE_MS)


def backfill_mean_session_length(
    spark: SparkSession, data_dir: str, window_minutes: int = 30, gap_minutes: int = 5
) -> DataFrame:
    """Mean session minutes per fixed window in which sessions end."""
    found = user_sessions(spark, data_dir, gap_minutes=gap_minutes)
    means = sessions_by_end_window(found, window_minutes * MINUTE_MS)
    return scoring.add_label(means).select("window_start", "mean_duration", "window_label")


def backfill_team_milestones(
    spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Events at which a team's running total passes a multiple of ``threshold``.

    Events are ordered by time, then by the raw line, so the result does not
    depend on file order.
    """
    configure(spark)
    parsed = ev.parse_game_lines(spread(read_table(spark, data_dir, "game_lines"), "value"))
    events = ev.accepted_events(parsed, keep=["value"]).select("team", "score", "timestamp_ms", "event_time", "value")
    # Both passes over the events read this table instead of parsing the lines again.
    events = materialize(events, "milestone-events")
    found = running_milestones(events, threshold=threshold, order=["value"])
    return found.select("team", "event_time", "total_score")


def guarded_append(
    spark: SparkSession, data_dir: str, database: str = "scoreline", table: str = "game_events"
) -> DataFrame:
    """Append accepted events to a catalog table, creating it when missing.

    A table with other column names, types or order fails the job before
    anything is written.  Returns the appended rows.
    """
    events = game_events(spark, data_dir).select(*APPENDED_SCHEMA.fieldNames())
    return append_checked(events, database, table)


__all__ = [
    "backfill_clean_team_scores",
    "backfill_mean_session_length",
    "backfill_team_milestones",
    "game_events",
    "guarded_append",
    "hourly_team_scores",
    "hourly_user_scores",
    "ingest_game_events",
    "read_quarantine",
    "rejected_game_lines",
    "spammer_users",
    "team_scores",
    "user_scores",
    "user_sessions",
    "windowed_spammer_users",
]
