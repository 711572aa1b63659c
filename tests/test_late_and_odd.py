"""Messages that lag behind, windows that have closed, times beyond any timestamp, stuck programs."""

import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from scoreline.operators.external import Call, run_once
from scoreline.plans import activity, game, streams
from scoreline.session import fresh_folder, materialize
from scoreline.streaming import game as live
from tests.replay import MESSAGE, stream_of

START = datetime(2026, 10, 31, tzinfo=timezone.utc)


def message(number, event_minute, publish_minute, score=3):
    """An event message made up for the test."""
    ms = int((START + timedelta(minutes=event_minute)).timestamp() * 1000)
    line = f"ada_TealOtter,TealOtter,{score},{ms},2026-10-30 17:00:00.000"
    return (f"m{number}", START + timedelta(minutes=publish_minute), {"timestamp_ms": str(ms)}, line)


def test_messages_far_behind_the_newest_are_kept_once(spark, scratch_dir):
    batches = [[message(1, 0, 60)], [message(2, 0, 30), message(1, 0, 60)], [message(3, 0, 90)], [message(4, 0, 0)]]
    stream = stream_of(spark, os.path.join(scratch_dir, "in"), batches)
    output = os.path.join(scratch_dir, "out")
    live.start_ingest_messages(
        stream, output, os.path.join(scratch_dir, "state"), trigger={"availableNow": True}
    ).awaitTermination()
    assert sorted(row.message_id for row in live.read_ingested(spark, output).collect()) == ["m1", "m2", "m3", "m4"]


def test_windowed_milestones_drop_events_of_closed_windows(spark, scratch_dir):
    batches = [[message(1, 10, 10, 7)], [message(2, 130, 130, 7)], [message(3, 20, 131, 7)], [message(4, 140, 140, 7)]]
    stream = stream_of(spark, os.path.join(scratch_dir, "in"), batches)
    output = os.path.join(scratch_dir, "out")
    query = live.start_windowed_team_milestones(
        stream, output, os.path.join(scratch_dir, "state"), trigger={"availableNow": True}, threshold=5
    )
    query.awaitTermination()
    assert query.exception() is None
    totals = spark.read.parquet(output).groupBy("message_id").agg(F.max("total_score")).collect()
    assert {row[0]: row[1] for row in totals} == {"m1": 7, "m2": 7, "m4": 14}


@pytest.fixture()
def far_future(spark, scratch_dir):
    rows = [
        ("f", "ada_TealOtter,TealOtter,5,9223372036854775807,2026-10-31 00:00:00.000"),
        ("f", f"ada_TealOtter,TealOtter,2,{int(START.timestamp() * 1000)},2026-10-31 00:00:00.000"),
    ]
    spark.createDataFrame(rows, "file string, value string").write.parquet(os.path.join(scratch_dir, "game_lines.parquet"))
    return scratch_dir


def test_times_beyond_any_timestamp_count_only_in_all_time_totals(spark, far_future):
    assert [row.total_score for row in game.user_scores(spark, far_future).collect()] == [7]
    assert [row.total_score for row in game.hourly_user_scores(spark, far_future).collect()] == [2]
    assert game.user_sessions(spark, far_future).count() == 1
    assert all(row.window_start for row in game.backfill_clean_team_scores(spark, far_future).collect())
    assert game.backfill_mean_session_length(spark, far_future).count() == 1


def test_a_timeout_ends_the_children_of_a_program_too(scratch_dir):
    script, mark = os.path.join(scratch_dir, "stuck.sh"), os.path.join(scratch_dir, "alive")
    with open(script, "w") as file:
        file.write(f"#!/bin/sh\n(sleep 3; touch {mark}) &\nwait\n")
    os.chmod(script, 0o755)
    result, error = run_once(script, Call(program=script, timeout=1), "x")
    assert result is None and error.cause == "timeout"
    time.sleep(3)
    assert not os.path.exists(mark)


EXTREMES = [9223372036854775, -9223372036854775, 9223372036854775807, -9223372036854775808, 9223372036854775 - 200_000]
GAME_JOBS = [
    game.ingest_game_events, game.user_scores, game.hourly_team_scores, game.hourly_user_scores, game.spammer_users,
    game.windowed_spammer_users, game.user_sessions, game.backfill_mean_session_length, game.backfill_clean_team_scores,
    game.backfill_team_milestones, activity.player_retention, activity.concurrent_players, streams.ingest_game_messages,
    streams.user_leaderboard, streams.team_leaderboard, streams.leaderboard, streams.late_event_counts,
    streams.clean_team_scores, streams.mean_session_length, streams.game_stats, streams.team_milestones,
    streams.windowed_team_milestones, streams.archive_stream_windows,
]


@pytest.fixture(scope="module")
def ends_of_time(spark):
    """Made-up events at both ends of what numbers and timestamps can hold, and one ordinary event."""
    folder = fresh_folder(spark, "ends-of-time")
    times = [int(START.timestamp() * 1000), *EXTREMES]
    lines = [f"ada_TealOtter,TealOtter,6000,{ms},2026-10-31 00:00:00.000" for ms in times]
    spark.createDataFrame([("f", line) for line in lines], "file string, value string").write.parquet(f"{folder}/game_lines.parquet")
    messages = [(f"m{at}", START + timedelta(minutes=at), {"timestamp_ms": str(ms)}, lines[at]) for at, ms in enumerate(times)]
    spark.createDataFrame(messages, MESSAGE).write.parquet(f"{folder}/game_messages.parquet")
    return folder


@pytest.mark.parametrize("job", GAME_JOBS, ids=[job.__name__ for job in GAME_JOBS])
def test_jobs_survive_the_ends_of_time(spark, ends_of_time, job):
    result = job(spark, ends_of_time)
    assert materialize(result, "survived").columns == result.columns
