"""Final results of the live jobs, computed from stored messages, against DuckDB."""

import pytest
from pyspark.sql import functions as F

from scoreline.plans import streams
from scoreline.plans import streams_sql as sql
from tests.oracle import assert_same_bag


def team_totals(spark, data_dir):
    return streams.team_leaderboard(spark, data_dir).select("team", "window_start", "total_score")


def user_totals(spark, data_dir):
    return streams.user_leaderboard(spark, data_dir).select("user", "total_score")


CASES = [
    (streams.ingest_game_messages, sql.INGESTED_MESSAGES_SQL),
    (streams.late_event_counts, sql.LATE_EVENT_COUNTS_SQL),
    (team_totals, sql.TEAM_LEADERBOARD_TOTALS_SQL),
    (user_totals, sql.USER_LEADERBOARD_TOTALS_SQL),
    (streams.tail_stream, sql.TAIL_LINES_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(job(spark, data_dir), data_dir, statement)


def test_laws(spark, sf001):
    counts = streams.late_event_counts(spark, sf001)
    total = counts.agg(F.sum(F.col("on_time_events") + F.col("late_events") + F.col("dropped_events"))).first()[0]
    assert total == streams.ingest_game_messages(spark, sf001).count()
    ids = streams.messages(spark, sf001).count()
    assert streams.ingest_game_messages(spark, sf001).count() + streams.rejected_game_messages(spark, sf001).count() == ids
    users = streams.user_leaderboard(spark, sf001).agg(F.sum("total_score")).first()[0]
    events = streams.ingest_game_messages(spark, sf001).agg(F.sum("score")).first()[0]
    assert users == events


def test_panes_end_at_final_totals(spark, sf001):
    panes = streams.team_leaderboard_panes(spark, sf001)
    last = panes.groupBy("team", "window_start").agg(F.max("total_score").alias("total_score"))
    final = streams.team_leaderboard(spark, sf001).select("team", "window_start", "total_score")
    assert last.exceptAll(final).count() == 0 and final.exceptAll(last).count() == 0
    user_last = streams.user_leaderboard_panes(spark, sf001).groupBy("user").agg(
        F.max_by("total_score", "processing_time").alias("total_score")
    )
    user_final = streams.user_leaderboard(spark, sf001).select("user", "total_score")
    assert user_last.exceptAll(user_final).count() == 0


def test_refreshes_deal_messages_out_by_id_before_looking_for_copies(spark, sf0001, monkeypatch):
    # Refreshes follow arrival alone: nothing is staged to find out what was late.
    monkeypatch.setattr(streams, "seen_events", None)
    assert streams.user_leaderboard_panes(spark, sf0001).count() > 0
    plan = streams.messages(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange hashpartitioning(message_id", 1)[1]
    assert "Aggregate" not in before_shuffle and "Exchange" not in before_shuffle


def test_both_boards_come_from_one_parse(spark, sf0001, monkeypatch):
    parsed = []

    def parse(messages, parse=streams.parse_game_messages):
        parsed.append(messages)
        return parse(messages)

    monkeypatch.setattr(streams, "parse_game_messages", parse)
    monkeypatch.setattr(streams, "_staged_events", {})
    boards = streams.leaderboard(spark, sf0001).groupBy("board").count().collect()
    assert {row.board for row in boards} == {"team", "user"} and len(parsed) == 1
