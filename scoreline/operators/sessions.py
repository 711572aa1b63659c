"""Activity sessions per user, split into time buckets so no user is one task.

Each event covers ``[t, t + gap)``; covers that overlap merge into a session,
covers that only touch do not.  Equivalently, sorted by time, an event opens
a new session when it is at least ``gap`` after the previous event.

A single user may send a large share of all events, so the ordered pass runs
per (user, time bucket) rather than per user.  What crosses a bucket
boundary -- the previous event time and the start of the session still open
-- is carried by small per-(user, bucket) tables with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions import MAX_MILLIS, millis_to_instant
from scoreline.session import materialize

MINUTE_MS = 60 * 1000
DEFAULT_GAP_MS = 5 * MINUTE_MS
# Time bucket of the ordered pass.  One bucket of a user is one task's sort of
# at most one row per millisecond, however many events the user sends.
DEFAULT_BUCKET_MS = 15 * MINUTE_MS


def sessions(
    events: DataFrame,
    gap_ms: int = DEFAULT_GAP_MS,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    key: str = "user",
) -> DataFrame:
    """One row per key and session.

    ``events`` needs ``key`` and ``event_ms`` (epoch milliseconds).  Returns
    ``key, session_start, session_end, events, minutes`` with
    ``session_end = last event + gap`` and whole minutes truncated.  Events
    without a time, or so late that no timestamp can hold the end of their
    session, belong to no session.
    """
    # Events of the same millisecond are one row, which bounds what a bucket has to sort.
    held = events.where(F.col("event_ms").between(-MAX_MILLIS, MAX_MILLIS - gap_ms))
    # They are written once, as three steps below read them.
    moments = materialize(held.groupBy(key, "event_ms").agg(F.count(F.lit(1)).alias("n")), "moments")
    timed = moments.withColumn("bucket", F.floor(F.col("event_ms") / F.lit(bucket_ms)))

    # Last event of every earlier bucket of the key (one row per key and bucket).
    per_bucket = timed.groupBy(key, "bucket").agg(F.max("event_ms").alias("bucket_last"))
    earlier = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("prior_last", F.max("bucket_last").over(earlier))

    in_bucket = Window.partitionBy(key, "bucket").orderBy("event_ms")
    upto_here = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = (
        timed.join(per_bucket.select(key, "bucket", "prior_last"), [key, "bucket"])
        .withColumn("previous", F.coalesce(F.lag("event_ms").over(in_bucket), F.col("prior_last")))
        .withColumn(
            "opens",
            F.col("previous").isNull() | (F.col("event_ms") - F.col("previous") >= F.lit(gap_ms)),
        )
        .withColumn(
            "local_start",
            F.max(F.when(F.col("opens"), F.col("event_ms"))).over(upto_here),
        )
    )

    # Start of the session still open at the end of every earlier bucket.
    opened = flagged.groupBy(key, "bucket").agg(
        F.max(F.when(F.col("opens"), F.col("event_ms"))).alias("last_opened")
    )
    opened = opened.withColumn(
        "carried_start", F.last("last_opened", ignorenulls=True).over(earlier)
    )

    assigned = flagged.join(opened.select(key, "bucket", "carried_start"), [key, "bucket"]).withColumn(
        "start_ms", F.coalesce(F.col("local_start"), F.col("carried_start"))
    )
    grouped = assigned.groupBy(key, "start_ms").agg(
        F.max("event_ms").alias("last_ms"), F.sum("n").alias("events")
    )
    end_ms = F.col("last_ms") + F.lit(gap_ms)
    return grouped.select(
        key,
        F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis(end_ms).alias("session_end"),
        "events",
        ((end_ms - F.col("start_ms")) / F.lit(MINUTE_MS)).cast("int").alias("minutes"),
    )


def sessions_by_end_window(sessions_df: DataFrame, length_ms: int) -> DataFrame:
    """Mean session minutes per window holding ``session_end - 1 ms``."""
    last_instant = F.unix_millis("session_end") - F.lit(1)
    start = last_instant - F.pmod(last_instant, F.lit(length_ms))
    return (
        sessions_df.withColumn("window_start", millis_to_instant(start))
        .where(F.col("window_start").isNotNull())
        .groupBy("window_start")
        .agg(F.avg(F.col("minutes").cast("double")).alias("mean_duration"))
    )
