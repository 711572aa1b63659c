"""Labelled team-leaderboard panes: early, on-time and late totals per window.

For every (team, window) the live job keeps the running total and emits it
as a *pane*:

* ``EARLY`` about ``early_delay`` of processing time after the first
  unreported event, while the window is still open;
* ``ON_TIME`` once, when the watermark passes the window end;
* ``LATE`` about ``late_delay`` after unreported late events, until the
  watermark passes window end + allowed lateness, when the window is forgotten
  (emitting a last ``LATE`` pane if input is still unreported).

Panes accumulate: each carries the full total so far.  Every micro-batch sums
its scores per team and window and joins the sums with the open windows that
the micro-batch before it left, so the work on open windows does not grow
with the number of messages.  :func:`advance` is one such step, with the clock
and watermark passed in.  A pane is written by the first micro-batch after it
is due; a stream at rest writes none.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreline.functions import local_label
from scoreline.sinks.live import LiveTable, read_batches, write_batch
from scoreline.streaming.carried import Carried, newest_events
from scoreline.streaming.game import windowed_events

MINUTE_MS = 60_000
KEY = ["team", "window_start"]
# ``fire_at`` is when the next early or late pane is due, in milliseconds of processing time.
OPEN_WINDOWS = (
    "team string, window_start timestamp, total_score long, unreported boolean, on_time_sent boolean, fire_at long"
)


@dataclass(frozen=True)
class Rules:
    window_ms: int = 60 * MINUTE_MS
    lateness_ms: int = 120 * MINUTE_MS
    early_delay_ms: int = 5 * MINUTE_MS
    late_delay_ms: int = 10 * MINUTE_MS


def advance(windows: DataFrame, added: DataFrame, now_ms: int, watermark_ms: int, rules: Rules) -> DataFrame:
    """The open ``windows`` after adding the scores of ``added`` and moving the clock on.

    ``added`` has ``team, window_start`` and the summed ``score``.  Column
    ``timing`` labels the pane that a window emits now, null if it emits none;
    ``expired`` marks windows that are to be forgotten; ``added`` must hold no
    events of windows that expired before.
    """
    end = F.unix_millis("window_start") + rules.window_ms
    merged = windows.join(added, KEY, "full_outer").select(
        *KEY,
        (F.coalesce("total_score", F.lit(0)) + F.coalesce("score", F.lit(0))).alias("total_score"),
        (F.coalesce("unreported", F.lit(False)) | F.col("score").isNotNull()).alias("unreported"),
        F.coalesce("on_time_sent", F.lit(False)).alias("on_time_sent"),
        "fire_at",
    )
    delay = F.when(F.col("on_time_sent"), rules.late_delay_ms).otherwise(rules.early_delay_ms)
    due = F.when(F.col("unreported"), F.coalesce("fire_at", F.lit(now_ms) + delay))
    closes = ~F.col("on_time_sent") & (end <= watermark_ms)
    expired = end + rules.lateness_ms < watermark_ms
    timed = merged.withColumns({"fire_at": due, "closes": closes, "expired": expired})
    fires = F.coalesce(F.col("unreported") & ((F.col("fire_at") <= now_ms) | F.col("expired")), F.lit(False))
    timing: Column = (
        F.when(F.col("closes"), "ON_TIME")
        .when(fires & F.col("on_time_sent"), "LATE")
        .when(fires, "EARLY")
    )
    emits = F.col("timing").isNotNull()
    return timed.withColumn("timing", timing).select(
        *KEY,
        "total_score",
        (F.col("unreported") & ~emits).alias("unreported"),
        (F.col("on_time_sent") | F.col("closes")).alias("on_time_sent"),
        F.when(~emits, F.col("fire_at")).alias("fire_at"),
        "timing",
        "expired",
    )


def start_team_panes(
    stream: DataFrame,
    output: str | LiveTable,
    checkpoint: str,
    trigger: dict | None = None,
    window_minutes: int = 60,
    lateness_minutes: int = 120,
    slack_minutes: int = 0,
    early_delay_minutes: int = 5,
    late_delay_minutes: int = 10,
) -> StreamingQuery:
    """Start the labelled leaderboard; every pane is appended to ``output``.

    The watermark is the largest event time read so far minus
    ``slack_minutes``.  Events are dropped once it has passed the end of their
    window by more than the allowed lateness.
    """
    rules = Rules(
        window_ms=window_minutes * MINUTE_MS,
        lateness_ms=lateness_minutes * MINUTE_MS,
        early_delay_ms=early_delay_minutes * MINUTE_MS,
        late_delay_ms=late_delay_minutes * MINUTE_MS,
    )
    events = windowed_events(stream, window_minutes, lateness_minutes, slack_minutes)
    keyed = events.select("team", "window", "score", "event_ms")
    open_windows = Carried(checkpoint, "open-windows", OPEN_WINDOWS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            earlier, newest = newest_events(batch, checkpoint, batch_id)
            slack_ms = slack_minutes * MINUTE_MS
            allowed = F.unix_millis("window.end") + rules.lateness_ms >= earlier - slack_ms
            added = batch.where(allowed).groupBy("team", F.col("window.start").alias("window_start")).agg(
                F.sum(F.col("score").cast("long")).alias("score")
            )
            now_ms = int(time.time() * 1000)
            before = open_windows.before(batch.sparkSession, batch_id)
            after = advance(before, added, now_ms, newest - slack_ms, rules).persist()
            panes = after.where(F.col("timing").isNotNull()).select(
                *KEY,
                "total_score",
                local_label(F.col("window_start")).alias("window_label"),
                "timing",
                F.timestamp_millis(F.lit(now_ms)).alias("processing_time"),
            )
            write_batch(panes, output, checkpoint, batch_id)
            open_windows.after(after.where(~F.col("expired")).drop("timing", "expired"), batch_id)
            after.unpersist()
        finally:
            batch.unpersist()

    writer = keyed.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(write).start()


def read_final_panes(spark, output: str | LiveTable) -> DataFrame:
    """The last pane of every team and window."""
    fields = ["total_score", "window_label", "timing", "processing_time"]
    latest = read_batches(spark, output).groupBy(*KEY).agg(F.max_by(F.struct(*fields), "batch").alias("p"))
    return latest.select(*KEY, *[f"p.{f}" for f in fields])
