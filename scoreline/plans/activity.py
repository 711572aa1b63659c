"""Reports on how people use the game and its web site: return, load and page flow."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions import millis_to_instant, window_start_millis
from scoreline.operators.combine import best_results, combine_per_key
from scoreline.operators.forecast import forecast_returns
from scoreline.operators.scoring import sum_scores, with_window
from scoreline.plans.game import game_events, user_sessions
from scoreline.session import configure, materialize
from scoreline.sources import read_table

MINUTE_MS = 60_000
DAY_MS = 24 * 60 * MINUTE_MS
# Clicks of one user are ordered within time buckets of this length.
CLICK_BUCKET_SECONDS = 15 * 60
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
FORECAST_FROM = datetime(2026, 11, 1, 12, tzinfo=timezone.utc)


def player_retention(spark: SparkSession, data_dir: str, period_ms: int = DAY_MS) -> DataFrame:
    """How many players of each starting period are active so many periods later.

    A player belongs to the period of their earliest event.  Events whose time
    no timestamp can hold are left out.
    """
    timed = game_events(spark, data_dir).where(F.col("event_time").isNotNull())
    period = window_start_millis(F.unix_millis("event_time"), period_ms)
    active = timed.select("user", period.alias("period")).distinct()
    cohort = F.min("period").over(Window.partitionBy("user"))
    later = ((F.col("period") - F.col("cohort")) / F.lit(period_ms)).cast("long")
    counts = (
        active.withColumn("cohort", cohort)
        .groupBy("cohort", later.alias("periods_later"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Everyone is active in their first period.
    size = F.max(F.when(F.col("periods_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", size).select(
        millis_to_instant(F.col("cohort")).alias("cohort_start"),
        "periods_later",
        "active_users",
        "cohort_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def peak_sessions(found: DataFrame, window_ms: int) -> DataFrame:
    """Greatest number of sessions in progress at one instant of each window, and when first.

    Starts and ends are summed per millisecond.  A running total over one row
    per window gives the sessions that each window begins with; within a window
    the total runs over that window's changes alone.
    """
    ends = F.array(
        F.struct(F.unix_millis("session_start").alias("at"), F.lit(1).cast("long").alias("change")),
        F.struct(F.unix_millis("session_end").alias("at"), F.lit(-1).cast("long").alias("change")),
    )
    changes = found.select(F.inline(ends)).groupBy("at").agg(F.sum("change").alias("change"))
    changes = materialize(
        changes.withColumn("window", window_start_millis(F.col("at"), window_ms)), "session-changes"
    )

    in_time = Window.orderBy("window")
    totals = (
        changes.groupBy("window")
        .agg(F.sum("change").alias("net"))
        .withColumn("after", F.sum("net").over(in_time))
        .withColumn("next", F.coalesce(F.lead("window").over(in_time), F.col("window") + F.lit(window_ms)))
    )
    # Sessions may run through windows in which none starts or ends.
    last = F.when(F.col("after") > 0, F.col("next") - F.lit(window_ms)).otherwise(F.col("window"))
    begins = totals.select(
        "after", "net", F.col("window").alias("changed"),
        F.explode(F.sequence("window", last, F.lit(window_ms))).alias("window"),
    ).select(
        "window",
        F.when(F.col("window") == F.col("changed"), F.col("after") - F.col("net")).otherwise(F.col("after")).alias("open"),
    )

    instants = (
        changes.select("window", "at", "change")
        .unionByName(begins.select("window", F.col("window").alias("at"), F.col("open").alias("change")))
        .groupBy("window", "at")
        .agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("window").orderBy("at")
    playing = instants.withColumn("players", F.sum("change").over(so_far))
    peaks = playing.groupBy("window").agg(F.max(F.struct("players", (-F.col("at")).alias("before"))).alias("peak"))
    return peaks.where(F.col("peak.players") > 0).select(
        millis_to_instant(F.col("window")).alias("window_start"),
        F.col("peak.players").alias("peak_players"),
        millis_to_instant(-F.col("peak.before")).alias("peak_time"),
    )


def concurrent_players(spark: SparkSession, data_dir: str, window_minutes: int = 60) -> DataFrame:
    """Peak number of players online at once in every window, for capacity planning."""
    return peak_sessions(user_sessions(spark, data_dir), window_minutes * MINUTE_MS)


def page_moves(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Entries, moves from page to page and exits, counted over all visits.

    A visit ends when its user is idle for more than the gap.  One account may
    make a large share of all clicks, so clicks are ordered per user and time
    bucket; the last click before and the first click after each bucket come
    from a table with one row per user and bucket.
    """
    click = F.struct("click_time", "click_event_id", "page")
    known = clicks.distinct().where(F.col("user_id").isNotNull())
    bucket = F.floor(F.unix_seconds("click_time") / F.lit(CLICK_BUCKET_SECONDS))
    ordered = known.select("user_id", bucket.alias("bucket"), click.alias("click"))

    by_bucket = Window.partitionBy("user_id").orderBy("bucket")
    edges = (
        ordered.groupBy("user_id", "bucket")
        .agg(F.min("click").alias("first"), F.max("click").alias("last"))
        .select(
            "user_id",
            "bucket",
            F.lag("last").over(by_bucket).alias("earlier"),
            F.lead("first").over(by_bucket).alias("later"),
        )
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("click")
    placed = ordered.join(edges, ["user_id", "bucket"]).select(
        "user_id",
        "click",
        F.coalesce(F.lag("click").over(in_bucket), F.col("earlier")).alias("previous"),
        F.coalesce(F.lead("click").over(in_bucket), F.col("later")).alias("next"),
    )
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def same_visit(a: str, b: str):
        return F.coalesce(F.col(f"{b}.click_time") <= F.col(f"{a}.click_time") + gap, F.lit(False))

    page = F.col("click.page")
    nowhere = F.lit(None).cast("string")
    arrival = F.struct(
        F.when(same_visit("previous", "click"), F.col("previous.page")).alias("from_page"), page.alias("to_page")
    )
    exit_ = F.struct(page.alias("from_page"), nowhere.alias("to_page"))
    moves = placed.select(
        "user_id", F.inline(F.when(same_visit("click", "next"), F.array(arrival)).otherwise(F.array(arrival, exit_)))
    )
    per_user = moves.groupBy("from_page", "to_page", "user_id").agg(F.count(F.lit(1)).alias("moves"))
    return per_user.groupBy("from_page", "to_page").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users")
    )


def page_flow(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How visitors move through the web site: entries, moves and exits per pair of pages."""
    configure(spark)
    return page_moves(read_table(spark, data_dir, "click_log"), gap_minutes)


def team_standings(spark: SparkSession, data_dir: str, window_minutes: int = 60) -> DataFrame:
    """The league table after every window: each team's score so far, its place and how far it climbed.

    Only windows with an event are listed.  A team is listed from its first
    event on; teams with equal scores share a place.
    """
    events = with_window(game_events(spark, data_dir), window_minutes * MINUTE_MS)
    added = materialize(sum_scores(events, "team", by=["window_start"]), "window-scores")
    first = added.groupBy("team").agg(F.min("window_start").alias("first_window"))
    listed = added.select("window_start").distinct()
    # One row for each row of the result: teams and windows are few, whatever the number of events.
    places = listed.join(first, F.col("window_start") >= F.col("first_window")).drop("first_window")
    by_time = Window.partitionBy("team").orderBy("window_start")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = places.join(added, ["window_start", "team"], "left").select(
        "window_start", "team", F.sum(F.coalesce("total_score", F.lit(0))).over(so_far).alias("total_score")
    )
    standing = F.rank().over(Window.partitionBy("window_start").orderBy(F.desc("total_score"))).cast("long")
    ranked = totals.withColumn("standing", standing)
    return ranked.withColumn("climbed", F.lag("standing").over(by_time) - F.col("standing"))


def player_bests(
    spark: SparkSession, data_dir: str, key: str = "user", merge: Callable[[list, list], list] = best_results
) -> DataFrame:
    """The results of every player merged to one value, by default the three best.

    ``merge`` takes two lists of ``score, timestamp_ms`` and returns one; see
    :func:`scoreline.operators.combine.combine_per_key` for other values.
    """
    events = game_events(spark, data_dir)
    result = F.array(F.struct("score", "timestamp_ms"))
    return combine_per_key(events, key, result, merge).withColumnRenamed("value", "best")


def return_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_FROM, horizon: timedelta = timedelta(hours=12)
) -> DataFrame:
    """How likely every player is to play again within the horizon after the cut-off, to win back the others.

    Lists the players seen before the cut-off and learns from events before it
    alone.  Events whose time no timestamp can hold are left out.
    """
    timed = game_events(spark, data_dir).where(F.col("event_time").isNotNull())
    millisecond = timedelta(milliseconds=1)
    return forecast_returns(
        timed.select("user", F.unix_millis("event_time").alias("ms")), (cutoff - EPOCH) // millisecond, horizon // millisecond
    )


def site_traffic(spark: SparkSession, data_dir: str, window_minutes: int = 60) -> DataFrame:
    """Clicks and distinct visitors per page and window, per page, per window and overall.

    Totals have a null ``window_start``, ``page`` or both.  Rows that are equal
    in every column are one click.
    """
    configure(spark)
    clicks = read_table(spark, data_dir, "click_log").distinct()
    start = millis_to_instant(window_start_millis(F.unix_millis("click_time"), window_minutes * MINUTE_MS))
    # Busy visitors become one row per page and window before the totals are formed.
    visits = clicks.groupBy(start.alias("window_start"), "page", "user_id").agg(F.count("*").alias("clicks"))
    return visits.cube("window_start", "page").agg(
        F.sum("clicks").alias("clicks"),
        F.count_distinct("user_id").alias("visitors"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("clicks"))), F.lit(0)).alias("anonymous_clicks"),
    )
