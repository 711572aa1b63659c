"""Structured Streaming jobs over game event messages.

Every job takes a streaming DataFrame with the message columns
(``message_id, publish_time, attributes, value``), an output and a checkpoint
folder, and returns the started :class:`StreamingQuery`.  The output is a
folder or a catalog table (:class:`scoreline.sinks.live.LiveTable`), written
by ``foreachBatch`` with one partition per micro-batch: a micro-batch that
runs again after a failure replaces its own rows, which together with the
checkpoint gives exactly-once results across restarts.  ``read_*`` functions
turn an output into the job's final result.

Jobs that only need events also take a stream of parsed events, such as
:mod:`scoreline.streaming.boards` keeps to feed two jobs from one parse.

Spark decides lateness with the watermark of the previous micro-batch, so a
late event is dropped up to two triggers' worth of event-time progress after
the watermark passed its window; keep triggers short against the lateness.

Watermarks.  A window job sets its watermark on the event time, with the
allowed lateness plus the slack as delay, and then works on the ``window``
column only: Spark's late-row filter and state eviction then both compare
the *window end* with the watermark, so an event is dropped exactly when the
watermark has passed its window end, and the message-id de-duplication,
keyed by (message_id, window), forgets ids on the same schedule.  Jobs
without windows look every message up in a stored table of ids
(:func:`scoreline.streaming.carried.unseen_messages`), so a copy adds nothing
however late it is read, and no message is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreline.functions import local_label, millis_to_instant
from scoreline.operators import scoring
from scoreline.operators.events import observe_parse
from scoreline.operators.messages import attribute_millis, parse_game_messages
from scoreline.operators.milestones import running_milestones
from scoreline.session import configure
from scoreline.sinks.files import BOUND_FORMAT, sharded_by_window, window_folder
from scoreline.sinks.live import LiveTable, beside, read_batches, write_batch
from scoreline.streaming.carried import Carried, add_to_totals, newest_events, unseen_messages

# Default watermark slack behind the largest event time read so far.
DEFAULT_SLACK_MINUTES = 0
EVENT_COLUMNS = ["message_id", "user", "team", "score", "timestamp_ms", "event_time"]


def _start(frame: DataFrame, write, checkpoint: str, trigger: dict | None, mode: str = "append", name=None):
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(write).start()


def _batch_writer(output: str | LiveTable, checkpoint: str, prepare=None, partition_by: list[str] | None = None):
    """foreachBatch function writing each micro-batch to ``output``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch, batch_id) if prepare else batch
        write_batch(rows, output, checkpoint, batch_id, partition_by)

    return write


# Name under which a running job reports how many messages it read and how many it could not parse.
PARSE_COUNTERS = "parse"


def parsed_messages(stream: DataFrame) -> DataFrame:
    """Parsed messages; the running job counts them and those that it rejects."""
    configure(stream.sparkSession)
    return observe_parse(parse_game_messages(stream), PARSE_COUNTERS)


def accepted_events(stream: DataFrame) -> DataFrame:
    """Accepted events of a stream of messages; a stream of events is taken as it is."""
    configure(stream.sparkSession)
    if "event_time" in stream.columns:
        return stream
    return parsed_messages(stream).where(F.col("accepted"))


def windowed_events(
    stream: DataFrame, length_minutes: int, lateness_minutes: int, slack_minutes: int
) -> DataFrame:
    """Accepted, de-duplicated events with a ``window`` column, event time dropped.

    An event is dropped once the watermark (largest event time read minus
    lateness and slack) has passed its window end.
    """
    watermarked = accepted_events(stream).withWatermark("event_time", f"{lateness_minutes + slack_minutes} minutes")
    windowed = watermarked.withColumn("window", F.window("event_time", f"{length_minutes} minutes"))
    timed = windowed.withColumn("event_ms", F.unix_millis("event_time"))
    return timed.drop("event_time").dropDuplicates(["message_id", "window"])


def _window_start(length_minutes: int = 0):
    return F.col("window.start")


def _for_each_batch(work, checkpoint: str):
    """foreachBatch function doing ``work`` on the messages that no earlier micro-batch had."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with unseen_messages(batch, checkpoint, batch_id) as messages:
            work(messages, batch_id)

    return write


# ---------------------------------------------------------------- ingestion


def start_ingest_messages(stream: DataFrame, output: str | LiveTable, checkpoint: str, trigger=None) -> StreamingQuery:
    """Typed events of accepted messages and quarantined rejected messages.

    Written per batch under ``status=accepted`` and ``status=rejected``.
    """

    def write(messages: DataFrame, batch_id: int) -> None:
        status = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected"))
        rows = messages.select(
            *EVENT_COLUMNS,
            F.when(~F.col("accepted"), F.col("value")).alias("value"),
            status.alias("status"),
        )
        write_batch(rows, output, checkpoint, batch_id, ["status"])

    return _start(parsed_messages(stream), _for_each_batch(write, checkpoint), checkpoint, trigger)


def read_ingested(spark, output: str | LiveTable) -> DataFrame:
    return read_batches(spark, output).where(F.col("status") == "accepted").select(*EVENT_COLUMNS)


def read_quarantined(spark, output: str | LiveTable) -> DataFrame:
    return read_batches(spark, output).where(F.col("status") == "rejected").select("message_id", "value")


# ------------------------------------------------------------- leaderboards


def start_user_leaderboard(
    stream: DataFrame, output: str | LiveTable, checkpoint: str, trigger=None
) -> StreamingQuery:
    """All-time total per user, re-emitted for users with new events at each trigger.

    No event is ever too late, and a copy never counts again.  In production
    use a processing-time trigger of about ten minutes; every refresh is
    appended as new rows.
    """

    def write(events: DataFrame, batch_id: int) -> None:
        _, totals = add_to_totals(events, ["user"], checkpoint, batch_id)
        changed = totals.join(events.select("user").distinct(), "user", "left_semi")
        rows = changed.select("user", "total_score", F.current_timestamp().alias("processing_time"))
        write_batch(rows, output, checkpoint, batch_id)

    return _start(accepted_events(stream), _for_each_batch(write, checkpoint), checkpoint, trigger)


def read_user_panes(spark, output: str | LiveTable) -> DataFrame:
    """Every refresh written by :func:`start_user_leaderboard`."""
    return read_batches(spark, output).select("user", "total_score", "processing_time", "batch")


def read_user_leaderboard(spark, output: str | LiveTable) -> DataFrame:
    """The latest total of every user."""
    panes = read_user_panes(spark, output)
    latest = panes.groupBy("user").agg(F.max_by(F.struct("total_score", "processing_time"), "batch").alias("p"))
    return latest.select("user", "p.total_score", "p.processing_time")


def start_team_leaderboard(
    stream: DataFrame,
    output: str | LiveTable,
    checkpoint: str,
    trigger=None,
    window_minutes: int = 60,
    lateness_minutes: int = 120,
    slack_minutes: int = DEFAULT_SLACK_MINUTES,
) -> StreamingQuery:
    """Team totals per event-time window, revised while late data is allowed.

    Each trigger appends the full total so far of every (team, window) that
    received events; ``timing`` is ``EARLY`` before the watermark reached the
    window end and ``LATE`` after.  Windows expire at end + lateness.
    """
    events = windowed_events(stream, window_minutes, lateness_minutes, slack_minutes)
    totals = events.groupBy("team", "window").agg(F.sum(F.col("score").cast("long")).alias("total_score"))
    holder: dict = {}

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        # The window closed once the largest event time read before this
        # batch, minus the slack, reached its end.  The previous batch's
        # progress holds that maximum; Spark's own watermark trails it by the
        # lateness as well.
        progress = holder["query"].lastProgress if "query" in holder else None
        times = (progress or {}).get("eventTime") or {}
        marks = [
            F.to_timestamp(F.lit(times["watermark"].replace("T", " ").rstrip("Z")))
            + F.make_dt_interval(mins=F.lit(lateness_minutes))
            if "watermark" in times
            else F.lit(None).cast("timestamp"),
            F.to_timestamp(F.lit(times["max"].replace("T", " ").rstrip("Z")))
            - F.make_dt_interval(mins=F.lit(slack_minutes))
            if "max" in times
            else F.lit(None).cast("timestamp"),
        ]
        closed_at = F.coalesce(F.greatest(*marks), F.lit(None).cast("timestamp"))
        timing = F.when(
            closed_at.isNull() | (F.col("window.end") > closed_at), F.lit("EARLY")
        ).otherwise(F.lit("LATE"))
        start = _window_start(window_minutes)
        return batch.select(
            "team",
            start.alias("window_start"),
            "total_score",
            local_label(start).alias("window_label"),
            timing.alias("timing"),
            F.current_timestamp().alias("processing_time"),
        )

    query = _start(totals, _batch_writer(output, checkpoint, prepare), checkpoint, trigger, mode="update")
    holder["query"] = query
    return query


def read_team_panes(spark, output: str | LiveTable) -> DataFrame:
    """Every emission written by :func:`start_team_leaderboard`."""
    return read_batches(spark, output)


def read_team_leaderboard(spark, output: str | LiveTable) -> DataFrame:
    """The last emission of every team and window."""
    panes = read_team_panes(spark, output)
    fields = ["total_score", "window_label", "timing", "processing_time"]
    latest = panes.groupBy("team", "window_start").agg(F.max_by(F.struct(*fields), "batch").alias("p"))
    return latest.select("team", "window_start", *[f"p.{f}" for f in fields])


# ------------------------------------------------------------- game stats


def start_clean_team_scores(
    stream: DataFrame,
    output: str | LiveTable,
    checkpoint: str,
    trigger=None,
    window_minutes: int = 60,
    slack_minutes: int = DEFAULT_SLACK_MINUTES,
) -> StreamingQuery:
    """Hourly team totals without the events of that window's spammers.

    Per (window, user, team) totals are emitted once, when the watermark
    passes the window end, so every micro-batch holds complete windows; the
    spam flagging and anti join then run as batch operations on them.  The
    flagged users of each batch are written next to the totals, to
    ``<output>_spammers``; :func:`flagged_users` counts them per window.
    """
    events = windowed_events(stream, window_minutes, 0, slack_minutes)
    per_user_team = events.groupBy("window", "user", "team").agg(
        F.sum(F.col("score").cast("long")).alias("total_score")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("window_start", _window_start(window_minutes)).drop("window").persist()
        try:
            flagged = scoring.spammers_per_window(rows)
            write_batch(flagged, beside(output, "_spammers"), checkpoint, batch_id)
            clean = scoring.clean_team_totals(rows, flagged).select(
                "team",
                "window_start",
                "total_score",
                local_label(F.col("window_start")).alias("window_label"),
                F.current_timestamp().alias("processing_time"),
            )
            write_batch(clean, output, checkpoint, batch_id)
        finally:
            rows.unpersist()

    return _start(per_user_team, write, checkpoint, trigger, mode="append")


def read_clean_team_scores(spark, output: str | LiveTable) -> DataFrame:
    return read_batches(spark, output).select(
        "team", "window_start", "total_score", "window_label", "processing_time"
    )


def flagged_users(spark, output: str | LiveTable) -> DataFrame:
    """The job's metric: how many users were flagged in each window."""
    flagged = read_batches(spark, beside(output, "_spammers"))
    return flagged.groupBy("window_start").agg(F.count(F.lit(1)).alias("flagged_users"))


def start_mean_session_length(
    stream: DataFrame,
    output: str | LiveTable,
    checkpoint: str,
    trigger=None,
    gap_minutes: int = 5,
    window_minutes: int = 30,
    slack_minutes: int = DEFAULT_SLACK_MINUTES,
) -> StreamingQuery:
    """Mean session minutes per window in which sessions end (two chained aggregates).

    Sessions use a gap one microsecond short, so covers that only touch stay
    apart; the microsecond is added back to the session end.
    """
    watermarked = accepted_events(stream).withWatermark("event_time", f"{slack_minutes} minutes")
    events = watermarked.dropDuplicates(["message_id", "event_time"])
    gap = f"{gap_minutes * 60 * 1_000_000 - 1} microseconds"
    found = events.groupBy("user", F.session_window("event_time", gap)).agg(F.count(F.lit(1)).alias("events"))
    start_us = F.unix_micros(F.col("session_window.start"))
    end_us = F.unix_micros(F.col("session_window.end")) + F.lit(1)
    minutes = ((end_us - start_us) / F.lit(60_000_000)).cast("int")
    sized = found.select(F.window_time("session_window").alias("session_time"), minutes.alias("minutes"))
    means = sized.groupBy(F.window("session_time", f"{window_minutes} minutes")).agg(
        F.avg(F.col("minutes").cast("double")).alias("mean_duration")
    )

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        start = F.col("window.start")
        return batch.select(
            start.alias("window_start"),
            "mean_duration",
            local_label(start).alias("window_label"),
            F.current_timestamp().alias("processing_time"),
        )

    return _start(means, _batch_writer(output, checkpoint, prepare), checkpoint, trigger, mode="append")


def read_mean_session_length(spark, output: str | LiveTable) -> DataFrame:
    return read_batches(spark, output).select("window_start", "mean_duration", "window_label")


# ------------------------------------------------------------- milestones


def _write_milestones(
    events: DataFrame, carried: DataFrame, key: list[str], threshold: int, output, checkpoint: str, batch_id: int
) -> None:
    """The milestones of a micro-batch, its events taken in order of publishing."""
    found = running_milestones(
        events.withColumn("arrival_us", F.unix_micros("publish_time")),
        threshold=threshold,
        order=["message_id"],
        key=key,
        time_ms="arrival_us",
        bucket_ms=60_000_000,
        carried=carried,
    )
    rows = found.select("message_id", *key, "total_score", F.current_timestamp().alias("processing_time"))
    write_batch(rows, output, checkpoint, batch_id)


def start_team_milestones(
    stream: DataFrame,
    output: str | LiveTable,
    checkpoint: str,
    trigger=None,
    threshold: int = 5000,
) -> StreamingQuery:
    """A row each time an event makes its team's running total pass a multiple.

    Events are taken in arrival order (publish time, then message id) within
    each micro-batch; the teams' totals are carried from batch to batch.  A
    busy team's events are summed minute by minute, so no task orders them all.
    """

    def write(events: DataFrame, batch_id: int) -> None:
        before, _ = add_to_totals(events, ["team"], checkpoint, batch_id)
        _write_milestones(events, before, ["team"], threshold, output, checkpoint, batch_id)

    return _start(accepted_events(stream), _for_each_batch(write, checkpoint), checkpoint, trigger)


def start_windowed_team_milestones(
    stream: DataFrame,
    output: str | LiveTable,
    checkpoint: str,
    trigger=None,
    threshold: int = 5000,
    window_minutes: int = 60,
    slack_minutes: int = DEFAULT_SLACK_MINUTES,
) -> StreamingQuery:
    """Milestones with the running total restarting in every event-time window.

    Late events (watermark past the window end) are dropped; a window's
    total is forgotten once it closes.
    """
    events = windowed_events(stream, window_minutes, 0, slack_minutes)
    keyed = events.select("team", "window", "message_id", "publish_time", "score", "event_ms")
    key = ["team", "window_start"]
    totals = Carried(checkpoint, "window-totals", "team string, window_start timestamp, total_score long")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("window_start", _window_start()).drop("window").persist()
        try:
            earlier, newest = newest_events(batch, checkpoint, batch_id)
            open_length = (window_minutes + slack_minutes) * 60_000
            start_ms = F.unix_millis("window_start")
            before = totals.before(batch.sparkSession, batch_id)
            punctual = batch.where(start_ms > earlier - open_length)
            _write_milestones(punctual, before, key, threshold, output, checkpoint, batch_id)
            sums = punctual.groupBy(*key).agg(F.sum(F.col("score").cast("long")).alias("total_score"))
            after = before.unionByName(sums).groupBy(*key).agg(F.sum("total_score").alias("total_score"))
            totals.after(after.where(start_ms > newest - open_length), batch_id)
        finally:
            batch.unpersist()

    return _start(keyed, write, checkpoint, trigger)


def read_milestones(spark, output: str | LiveTable, windowed: bool = False) -> DataFrame:
    columns = ["message_id", "team", *(["window_start"] if windowed else []), "total_score", "processing_time"]
    return read_batches(spark, output).select(*columns)


# ------------------------------------------------------------- raw payloads


def start_archive_windows(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    trigger=None,
    window_minutes: int = 10,
    shards: int | None = None,
    slack_minutes: int = DEFAULT_SLACK_MINUTES,
) -> StreamingQuery:
    """Raw payloads of messages with a valid time attribute, one file set per window.

    Files go under ``window=<start>--<end>`` (UTC bounds).  Without ``shards``
    they are written as messages arrive, in a folder ``batch=<id>`` for each
    micro-batch; one that runs again overwrites only its own.  With ``shards``
    a window's lines are kept beside the checkpoint until the watermark closes
    it, and then written to exactly that many files.  Late messages (watermark
    past the window end) are dropped.
    """
    configure(stream.sparkSession)
    timed = stream.withColumn("event_time", millis_to_instant(attribute_millis(F.col("attributes"))))
    events = timed.where(F.col("event_time").isNotNull()).withWatermark("event_time", f"{slack_minutes} minutes")
    windowed = events.withColumn("window", F.window("event_time", f"{window_minutes} minutes"))
    timed = windowed.withColumn("event_ms", F.unix_millis("event_time"))
    unique = timed.drop("event_time").dropDuplicates(["message_id", "window"])
    waiting = Carried(checkpoint, "open-windows", "window string, end_ms long, value string")

    def save(rows: DataFrame, *folders: str) -> None:
        files = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        files.partitionBy(*folders).text(output)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(
            window_folder(F.col("window.start"), F.col("window.end")).alias("window"),
            F.unix_millis("window.end").alias("end_ms"),
            "value",
            "event_ms",
        ).persist()
        try:
            earlier, newest = newest_events(lines, checkpoint, batch_id)
            punctual = lines.where(F.col("end_ms") > earlier - slack_minutes * 60_000)
            if not shards:
                save(punctual.select("window", F.lit(batch_id).alias("batch"), "value"), "window", "batch")
                return
            held = waiting.before(batch.sparkSession, batch_id).unionByName(punctual.drop("event_ms"))
            closed = F.col("end_ms") <= newest - slack_minutes * 60_000
            save(sharded_by_window(held.where(closed).select("window", "value"), shards), "window")
            waiting.after(held.where(~closed), batch_id)
        finally:
            lines.unpersist()

    return _start(unique, write, checkpoint, trigger)


def read_archive(spark, output: str) -> DataFrame:
    """Archived lines with their window bounds, read back from the folder names."""
    lines = spark.read.text(output)
    bounds = F.split(F.col("window"), "--")
    return lines.select(
        F.to_timestamp(bounds[0], BOUND_FORMAT).alias("window_start"),
        F.to_timestamp(bounds[1], BOUND_FORMAT).alias("window_end"),
        F.col("value").alias("line"),
    )


def start_tail(stream: DataFrame, output: str | LiveTable | None, checkpoint: str, trigger=None, console: bool = False):
    """``Received at <payload>`` for every delivery, as it arrives.

    With ``console`` the lines go to the console sink; with ``output`` they
    are also kept per batch.
    """
    lines = stream.select(F.concat(F.lit("Received at "), F.col("value")).alias("line"))
    if console:
        return (
            lines.writeStream.format("console").option("truncate", "false")
            .option("checkpointLocation", checkpoint).start()
        )
    return _start(lines, _batch_writer(output, checkpoint), checkpoint, trigger)


def read_tail(spark, output: str | LiveTable) -> DataFrame:
    return read_batches(spark, output).select("line")
