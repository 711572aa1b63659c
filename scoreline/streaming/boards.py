"""Live jobs that fill two tables from one parse of the message stream.

One query parses the messages and appends the accepted events to a Parquet
feed; Spark's file sink keeps a log of complete batches there.  The queries
that fill the tables read the feed as a stream, each with its own watermark,
state and checkpoint, so one of them can stop, restart or fall behind without
the other.  Restarting a job with the same arguments resumes all its queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreline.sinks.live import LiveTable
from scoreline.streaming import game, panes

FEED_COLUMNS = ["message_id", "publish_time", "user", "team", "score", "event_time"]
TEAM_BOARD, USER_BOARD = "team_board", "user_board"
TEAM_STATS, SESSION_STATS = "team_stats", "session_stats"


def start_event_feed(
    stream: DataFrame, feed: str, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, DataFrame]:
    """Keep the accepted events of ``stream`` under ``feed``; returns the query and a stream of the feed."""
    events = game.accepted_events(stream).select(*FEED_COLUMNS)
    writer = events.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    query = writer.start(feed)
    return query, stream.sparkSession.readStream.schema(events.schema).parquet(feed)


def start_leaderboard(
    stream: DataFrame, database: str, feed: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Hourly team totals and all-time user totals, in the tables ``team_board`` and ``user_board``.

    Team totals come as early, on-time and late panes, labelled in ``timing``.

    Returns the queries in the order in which events pass them: feed, teams, users.
    """
    parse, events = start_event_feed(stream, feed, f"{checkpoint}/feed", trigger)
    teams = LiveTable(database, TEAM_BOARD)
    users = LiveTable(database, USER_BOARD)
    return [
        parse,
        panes.start_team_panes(events, teams, f"{checkpoint}/{TEAM_BOARD}", trigger),
        game.start_user_leaderboard(events, users, f"{checkpoint}/{USER_BOARD}", trigger),
    ]


def start_game_stats(
    stream: DataFrame, database: str, feed: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Team totals without spammers and mean session lengths, in ``team_stats`` and ``session_stats``.

    The flagged users go to ``team_stats_spammers``.  Returns the queries in
    the order in which events pass them: feed, teams, sessions.
    """
    parse, events = start_event_feed(stream, feed, f"{checkpoint}/feed", trigger)
    teams = LiveTable(database, TEAM_STATS)
    sessions = LiveTable(database, SESSION_STATS)
    return [
        parse,
        game.start_clean_team_scores(events, teams, f"{checkpoint}/{TEAM_STATS}", trigger),
        game.start_mean_session_length(events, sessions, f"{checkpoint}/{SESSION_STATS}", trigger),
    ]
