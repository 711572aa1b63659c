"""Final results of the live game and log jobs, computed from stored messages.

The live jobs (:mod:`scoreline.streaming`) read a broker and decide, per
event, whether it is too late by the watermark at the moment it is read.
Over a stored table the same decisions follow from arrival order
(:func:`scoreline.operators.arrival.with_seen_max`), so these functions
produce the live jobs' final tables in one batch pass: for backfills, audits
and for checking the live jobs.  The watermark is the largest event time read
so far minus ``slack_minutes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions import MAX_MILLIS, local_label
from scoreline.operators import health, scoring
from scoreline.operators.arrival import counted_before, with_seen_max
from scoreline.operators.messages import (
    TIME_ATTRIBUTE,
    TIME_TEXT,
    message_faults,
    message_millis,
    parse_game_messages,
)
from scoreline.operators.milestones import running_milestones
from scoreline.operators.sessions import sessions, sessions_by_end_window
from scoreline.plans import logs as log_jobs
from scoreline.session import configure, materialize
from scoreline.sources import read_table, table_path

MINUTE_MS = 60_000
EVENT_COLUMNS = ["message_id", "user", "team", "score", "timestamp_ms", "event_time"]
# Processing-time cadence of the live triggers, in minutes.
EARLY_DELAY_MINUTES = 5
LATE_DELAY_MINUTES = 10
USER_REFRESH_MINUTES = 10


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id of ``game_messages``: id, publish time, payload, time attribute.

    Redelivered copies are identical rows, so a ``distinct`` over the columns
    the jobs use removes them; only the time attribute is kept from the
    attribute map, which cannot be a grouping key.  Copies are few, so looking
    for them before the shuffle would fill the memory of the reading tasks and
    spill nearly every message; the messages are dealt out by id first.
    """
    configure(spark)
    table = read_table(spark, data_dir, "game_messages")
    return table.select(
        "message_id",
        "publish_time",
        "value",
        F.try_element_at(F.col("attributes"), F.lit(TIME_ATTRIBUTE)).alias(TIME_TEXT),
    ).repartition("message_id").distinct()


def message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events with their arrival and ``event_ms``, the time by attribute."""
    return _accepted(spark, data_dir).select(
        "message_id", "user", "team", "score", "publish_time", F.unix_millis("event_time").alias("event_ms")
    )


_staged_events: dict[tuple, DataFrame] = {}


def seen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events with ``seen_ms``, the largest event time read before each.

    Every live-job result starts from this table, so it is computed once per
    session and input table and kept as Parquet under the checkpoint root;
    the jobs then read only the columns they need.
    """
    key = (spark.sparkContext.applicationId, data_dir, _table_version(spark, data_dir, "game_messages"))
    if key not in _staged_events:
        # Finding the maximum reads the events three times.
        events = with_seen_max(materialize(message_events(spark, data_dir), "message-events"))
        _staged_events[key] = materialize(events, "seen-events")
    return _staged_events[key]


def _table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Size and modification time of a table, so a replaced table is staged again."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path)
    modified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    return (status.getLength(), status.getFileCount(), modified.getModificationTime())


def _seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return seen_events(spark, data_dir)


def _windowed(frame: DataFrame, minutes: int) -> DataFrame:
    length = minutes * MINUTE_MS
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(length))
    # Windows whose bounds no timestamp can hold do not exist, here as in the batch jobs.
    return (
        frame.where(F.col("event_ms").between(length - MAX_MILLIS, MAX_MILLIS))
        .withColumn("window_start_ms", start)
        .withColumn("window_end_ms", start + F.lit(length))
    )


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events where their order of arrival does not matter."""
    return parse_game_messages(messages(spark, data_dir)).where(F.col("accepted"))


def ingest_game_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of accepted messages, one per message id, timed by their attribute."""
    return _accepted(spark, data_dir).select(*EVENT_COLUMNS)


def rejected_game_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that ingestion sets aside, each with its time attribute and all its faults."""
    return message_faults(messages(spark, data_dir)).where(F.size("reasons") > 0)


def _user_totals(events: DataFrame) -> DataFrame:
    return scoring.sum_scores(events, "user").withColumn("processing_time", F.current_timestamp())


def user_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time total per user over every accepted event; nothing is too late."""
    return _user_totals(_accepted(spark, data_dir))


def user_leaderboard_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refresh: users with new events in each 10-minute arrival period, full totals."""
    events = _accepted(spark, data_dir)
    period_us = USER_REFRESH_MINUTES * MINUTE_MS * 1000
    period = F.floor(F.unix_micros("publish_time") / F.lit(period_us)).cast("long")
    per_period = events.groupBy("user", period.alias("period")).agg(
        F.sum(F.col("score").cast("long")).alias("added")
    )
    so_far = Window.partitionBy("user").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return per_period.select(
        "user",
        F.sum("added").over(so_far).alias("total_score"),
        F.timestamp_micros((F.col("period") + 1) * F.lit(period_us)).alias("processing_time"),
    )


def _team_leaderboard_events(spark, data_dir, window_minutes, lateness_minutes, slack_minutes):
    seen = _windowed(_seen(spark, data_dir), window_minutes)
    limit = F.col("window_end_ms") + F.lit(lateness_minutes * MINUTE_MS)
    counted = seen.where(counted_before(limit, slack_ms=slack_minutes * MINUTE_MS))
    late = ~counted_before(F.col("window_end_ms"), slack_ms=slack_minutes * MINUTE_MS)
    return counted.withColumn("late", late)


def team_leaderboard(
    spark: SparkSession,
    data_dir: str,
    window_minutes: int = 60,
    lateness_minutes: int = 120,
    slack_minutes: int = 0,
) -> DataFrame:
    """Final total per team and hourly window, counting late data within the lateness.

    ``timing`` of the final emission is ``LATE`` when late events changed it
    after the window closed, else ``ON_TIME``.
    """
    counted = _team_leaderboard_events(spark, data_dir, window_minutes, lateness_minutes, slack_minutes)
    totals = counted.groupBy("team", "window_start_ms").agg(
        F.sum(F.col("score").cast("long")).alias("total_score"), F.max("late").alias("any_late")
    )
    start = F.timestamp_millis("window_start_ms")
    return totals.select(
        "team",
        start.alias("window_start"),
        "total_score",
        local_label(start).alias("window_label"),
        F.when(F.col("any_late"), F.lit("LATE")).otherwise(F.lit("ON_TIME")).alias("timing"),
        F.current_timestamp().alias("processing_time"),
    )


def team_leaderboard_panes(
    spark: SparkSession,
    data_dir: str,
    window_minutes: int = 60,
    lateness_minutes: int = 120,
    slack_minutes: int = 0,
) -> DataFrame:
    """Every emission: early panes each 5 arrival minutes, the on-time pane, late panes each 10.

    Totals accumulate: each pane carries the full total so far.
    """
    counted = _team_leaderboard_events(spark, data_dir, window_minutes, lateness_minutes, slack_minutes)
    early_us = EARLY_DELAY_MINUTES * MINUTE_MS * 1000
    late_us = LATE_DELAY_MINUTES * MINUTE_MS * 1000
    arrival = F.unix_micros("publish_time")
    pane = F.when(F.col("late"), F.floor(arrival / F.lit(late_us)) * F.lit(late_us) + F.lit(late_us)).otherwise(
        F.floor(arrival / F.lit(early_us)) * F.lit(early_us) + F.lit(early_us)
    )
    per_pane = counted.groupBy("team", "window_start_ms", "late", pane.alias("pane_us")).agg(
        F.sum(F.col("score").cast("long")).alias("added")
    )
    key = ["team", "window_start_ms"]
    order = Window.partitionBy(*key).orderBy("late", "pane_us").rowsBetween(Window.unboundedPreceding, 0)
    panes = per_pane.withColumn("total_score", F.sum("added").over(order)).withColumn(
        "timing", F.when(F.col("late"), F.lit("LATE")).otherwise(F.lit("EARLY"))
    )
    on_time = (
        per_pane.where(~F.col("late"))
        .groupBy(*key)
        .agg(F.sum("added").alias("total_score"), F.max("pane_us").alias("pane_us"))
        .withColumn("timing", F.lit("ON_TIME"))
    )
    start = F.timestamp_millis("window_start_ms")
    columns = [
        "team",
        start.alias("window_start"),
        "total_score",
        local_label(start).alias("window_label"),
        "timing",
        F.timestamp_micros("pane_us").alias("processing_time"),
    ]
    return panes.select(*columns).unionByName(on_time.select(*columns))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final team board (hourly windows with late data) and all-time user board, in one table.

    Both boards come from the same staged events, so messages are read and parsed once.
    """
    teams = team_leaderboard(spark, data_dir).select(
        F.lit("team").alias("board"),
        F.col("team").alias("name"),
        "window_start",
        "total_score",
        "window_label",
        "timing",
        "processing_time",
    )
    users = _user_totals(_seen(spark, data_dir)).select(
        F.lit("user").alias("board"),
        F.col("user").alias("name"),
        F.lit(None).cast("timestamp").alias("window_start"),
        "total_score",
        F.lit(None).cast("string").alias("window_label"),
        F.lit(None).cast("string").alias("timing"),
        "processing_time",
    )
    return teams.unionByName(users)


def late_event_counts(
    spark: SparkSession, data_dir: str, lateness_minutes: int = 120, slack_minutes: int = 0
) -> DataFrame:
    """Per hourly window: events read on time, late but within the lateness, and too late."""
    seen = _windowed(_seen(spark, data_dir), 60)
    slack = slack_minutes * MINUTE_MS
    on_time = counted_before(F.col("window_end_ms"), slack_ms=slack)
    accepted = counted_before(F.col("window_end_ms") + F.lit(lateness_minutes * MINUTE_MS), slack_ms=slack)
    return seen.groupBy("window_start_ms").agg(
        F.count_if(on_time).alias("on_time_events"),
        F.count_if(~on_time & accepted).alias("late_events"),
        F.count_if(~accepted).alias("dropped_events"),
    ).select(
        F.timestamp_millis("window_start_ms").alias("window_start"),
        "on_time_events",
        "late_events",
        "dropped_events",
    )


def clean_team_scores(
    spark: SparkSession, data_dir: str, window_minutes: int = 60, slack_minutes: int = 0
) -> DataFrame:
    """Hourly team totals of on-time events without each window's spammers."""
    seen = _windowed(_seen(spark, data_dir), window_minutes)
    counted = seen.where(counted_before(F.col("window_end_ms"), slack_ms=slack_minutes * MINUTE_MS))
    user_team = scoring.windowed_user_team_totals(counted, window_minutes * MINUTE_MS)
    clean = scoring.clean_team_totals(user_team, scoring.spammers_per_window(user_team))
    return scoring.add_label(clean).select(
        "team", "window_start", "total_score", "window_label", F.current_timestamp().alias("processing_time")
    )


def mean_session_length(
    spark: SparkSession,
    data_dir: str,
    gap_minutes: int = 5,
    window_minutes: int = 30,
    slack_minutes: int = 0,
) -> DataFrame:
    """Mean session minutes by half-hour window of session end, over events not too late.

    An event at time t is too late once the watermark has passed t + gap.
    """
    seen = _seen(spark, data_dir)
    limit = F.col("event_ms") + F.lit(gap_minutes * MINUTE_MS)
    counted = seen.where(counted_before(limit, slack_ms=slack_minutes * MINUTE_MS))
    found = sessions(counted, gap_ms=gap_minutes * MINUTE_MS)
    means = sessions_by_end_window(found, window_minutes * MINUTE_MS)
    return scoring.add_label(means).select("window_start", "mean_duration", "window_label")


def game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean team totals and mean session lengths from one message table, in one table."""
    teams = clean_team_scores(spark, data_dir).select(
        F.lit("team_scores").alias("output"),
        "team",
        "window_start",
        "total_score",
        F.lit(None).cast("double").alias("mean_duration"),
        "window_label",
        "processing_time",
    )
    means = mean_session_length(spark, data_dir).select(
        F.lit("sessions").alias("output"),
        F.lit(None).cast("string").alias("team"),
        "window_start",
        F.lit(None).cast("long").alias("total_score"),
        "mean_duration",
        "window_label",
        F.current_timestamp().alias("processing_time"),
    )
    return teams.unionByName(means)


def team_milestones(spark: SparkSession, data_dir: str, threshold: int = 5000) -> DataFrame:
    """Messages at which a team's running total, in arrival order, passes a multiple."""
    events = _seen(spark, data_dir).withColumn("arrival_us", F.unix_micros("publish_time"))
    found = running_milestones(
        events, threshold=threshold, order=["message_id"], time_ms="arrival_us", bucket_ms=60_000_000
    )
    return found.select("message_id", "team", "total_score", F.current_timestamp().alias("processing_time"))


def windowed_team_milestones(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 5000,
    window_minutes: int = 60,
    slack_minutes: int = 0,
) -> DataFrame:
    """Milestones of team totals restarting per hourly window, late events dropped."""
    seen = _windowed(_seen(spark, data_dir), window_minutes)
    counted = seen.where(counted_before(F.col("window_end_ms"), slack_ms=slack_minutes * MINUTE_MS))
    events = counted.withColumn("arrival_us", F.unix_micros("publish_time"))
    found = running_milestones(
        events,
        threshold=threshold,
        order=["message_id"],
        key=["team", "window_start_ms"],
        time_ms="arrival_us",
        bucket_ms=60_000_000,
    )
    return found.select(
        "message_id",
        "team",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        "total_score",
        F.current_timestamp().alias("processing_time"),
    )


def archive_stream_windows(
    spark: SparkSession, data_dir: str, window_minutes: int = 10, slack_minutes: int = 0
) -> DataFrame:
    """Raw payloads of messages with a valid time attribute, by 10-minute window, late ones dropped."""
    unique = messages(spark, data_dir)
    timed = unique.withColumn("event_ms", message_millis(unique))
    # Both bounds of an archived window name its files.
    timed = timed.where(F.col("event_ms").between(-MAX_MILLIS, MAX_MILLIS - window_minutes * MINUTE_MS))
    seen = _windowed(with_seen_max(materialize(timed, "timed-messages")), window_minutes)
    counted = seen.where(counted_before(F.col("window_end_ms"), slack_ms=slack_minutes * MINUTE_MS))
    return counted.select(
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        F.col("value").alias("line"),
    )


def stream_health(spark: SparkSession, data_dir: str, window_minutes: int = 60) -> DataFrame:
    """Messages, redelivered copies, faults and delays per window of arrival."""
    length_ms = window_minutes * MINUTE_MS
    deliveries = read_table(spark, data_dir, "game_messages")
    tallies = health.tally_messages(messages(spark, data_dir), length_ms)
    return health.report_health(health.add_tallies(tallies.unionByName(health.tally_deliveries(deliveries, length_ms))))


def tail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Received at <payload>`` for every delivery, redeliveries included."""
    configure(spark)
    rows = read_table(spark, data_dir, "game_messages")
    return rows.select(F.concat(F.lit("Received at "), F.col("value")).alias("line"))


def json_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid JSON-object log messages: (message_id, record)."""
    return log_jobs.json_logs(spark, data_dir)


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed log records per declared destination, without ``_Dest``."""
    return log_jobs.routed_logs(spark, data_dir)
