"""Live jobs over a small message stream agree with the arrival-order results.

The messages are made up for the test: a few players on two teams over four
hours, a spammer, redelivered copies, bad payloads, a missing time attribute,
and late events that are either still allowed or far too late.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scoreline.plans import streams
from scoreline.session import fresh_folder
from scoreline.sinks.live import LiveTable, read_batches, write_batch
from scoreline.streaming import boards
from scoreline.streaming import game as live
from scoreline.streaming import logs as live_logs
from scoreline.streaming import panes as labelled
from tests.replay import MESSAGE, add_batch, by_progress, open_stream, run, stream_of

BASE = dt.datetime(2026, 10, 31)
# Messages of a player in a far year end the stream: they close all earlier windows.
LAST_PLAYER = "last_player"
DAY = 24 * 60


def _message(i, event_min, publish_min, user, team, score, attrs=None, value=None):
    event = BASE + dt.timedelta(minutes=event_min, seconds=7)
    ms = int(event.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    payload = value if value is not None else f"{user},{team},{score},{ms},x"
    attributes = attrs if attrs is not None else {"timestamp_ms": str(ms)}
    return (f"m{i:05d}", BASE + dt.timedelta(minutes=publish_min, seconds=9), attributes, payload)


def script():
    rows = []
    i = 0
    for minute in range(0, 240, 3):
        for n, (user, team) in enumerate([("u1_red", "red"), ("u2_red", "red"), ("u3_blue", "blue"), ("u4_blue", "blue")]):
            if (minute // 3 + n) % 2 == 0:
                rows.append(_message(i, minute, minute, user, team, 3 + n))
                i += 1
        if 60 <= minute < 120:
            rows.append(_message(i, minute, minute, "spam_blue", "blue", 90))
            i += 1
    # Late but allowed for the leaderboard (window 0:00 ends 1:00; read at max 1:50).
    rows.append(_message(i, 10, 110, "u1_red", "red", 40))
    # Far too late (window 0:00 expires at 3:00; read at max 3:50).
    rows.append(_message(i + 1, 5, 230, "u3_blue", "blue", 70))
    # Bad payload and bad attribute.
    rows.append(_message(i + 2, 30, 30, "u1_red", "red", 1, value="broken,line"))
    rows.append(_message(i + 3, 31, 31, "u1_red", "red", 1, attrs={"Timestamp_ms": "1"}))
    # Redelivered copies.
    rows += [rows[5], rows[40]]
    return rows


def ending():
    return [
        [_message(90000 + i, 30000 * DAY + i, 30000 * DAY + i, LAST_PLAYER, LAST_PLAYER, 0)] for i in range(2)
    ]


@pytest.fixture(scope="module")
def game_dir(spark):
    folder = fresh_folder(spark, "scripted-messages")
    spark.createDataFrame(script(), MESSAGE).write.parquet(f"{folder}/game_messages.parquet")
    return folder


@pytest.fixture(scope="module")
def messages(spark):
    """Starts a stream of the scripted messages, in the order of publishing."""
    folder = fresh_folder(spark, "scripted-stream")
    stream_of(spark, folder, by_progress(script(), minutes=20) + ending())
    return lambda: open_stream(spark, folder)


def finish(spark, stream, start, **options):
    """Run a job over the whole stream; returns its output folder."""
    output = fresh_folder(spark, "live-output")
    run(start(stream, output, fresh_folder(spark, "live-checkpoint"), **options))
    return output


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (
        a.exceptAll(b).collect()[:5],
        b.exceptAll(a).collect()[:5],
    )


def test_team_leaderboard(spark, game_dir, messages):
    out = finish(spark, messages(), live.start_team_leaderboard)
    got = live.read_team_leaderboard(spark, out).where(f"team != '{LAST_PLAYER}'").select(
        "team", "window_start", "total_score"
    )
    want = streams.team_leaderboard(spark, game_dir).select("team", "window_start", "total_score")
    same(got, want)
    panes = live.read_team_panes(spark, out)
    assert panes.where(F.col("timing") == "LATE").count() >= 1


def test_labelled_team_panes(spark, game_dir, messages):
    out = finish(spark, messages(), labelled.start_team_panes)
    got = labelled.read_final_panes(spark, out).where(f"team != '{LAST_PLAYER}'").select(
        "team", "window_start", "total_score"
    )
    want = streams.team_leaderboard(spark, game_dir).select("team", "window_start", "total_score")
    same(got, want)
    timings = {r.timing for r in spark.read.parquet(out).select("timing").distinct().collect()}
    assert {"ON_TIME", "LATE"} <= timings


def test_user_leaderboard(spark, game_dir, messages):
    out = finish(spark, messages(), live.start_user_leaderboard)
    same(
        live.read_user_leaderboard(spark, out).where(f"user != '{LAST_PLAYER}'").select("user", "total_score"),
        streams.user_leaderboard(spark, game_dir).select("user", "total_score"),
    )


def test_clean_team_scores(spark, game_dir, messages):
    out = finish(spark, messages(), live.start_clean_team_scores)
    got = live.read_clean_team_scores(spark, out).select("team", "window_start", "total_score")
    want = streams.clean_team_scores(spark, game_dir).select("team", "window_start", "total_score")
    same(got, want)
    assert spark.read.parquet(f"{out}_spammers").where(F.col("user") == "spam_blue").count() == 1


def test_mean_session_length(spark, game_dir, messages):
    out = finish(spark, messages(), live.start_mean_session_length)
    same(
        live.read_mean_session_length(spark, out),
        streams.mean_session_length(spark, game_dir),
    )


def test_milestones(spark, game_dir, messages):
    out = finish(spark, messages(), live.start_team_milestones, threshold=100)
    same(
        live.read_milestones(spark, out).select("message_id", "team", "total_score"),
        streams.team_milestones(spark, game_dir, threshold=100).select("message_id", "team", "total_score"),
    )
    out = finish(spark, messages(), live.start_windowed_team_milestones, threshold=100)
    same(
        live.read_milestones(spark, out, windowed=True).select("message_id", "team", "window_start", "total_score"),
        streams.windowed_team_milestones(spark, game_dir, threshold=100).select(
            "message_id", "team", "window_start", "total_score"
        ),
    )


def test_ingest_archive_tail(spark, game_dir, messages):
    out = finish(spark, messages(), live.start_ingest_messages)
    same(live.read_ingested(spark, out).where(f"user != '{LAST_PLAYER}'"), streams.ingest_game_messages(spark, game_dir))
    assert live.read_quarantined(spark, out).count() == 2
    archived = streams.archive_stream_windows(spark, game_dir)
    for shards in (None, 2):
        out = finish(spark, messages(), live.start_archive_windows, shards=shards)
        same(live.read_archive(spark, out).where(f"line not like '{LAST_PLAYER}%'"), archived)
    files = spark.read.text(out).groupBy("window").agg(F.count_distinct("_metadata.file_path").alias("files"), F.count("*").alias("lines"))
    assert files.count() > 20 and files.where("files != least(lines, 2)").count() == 0
    out = finish(spark, messages(), live.start_tail)
    same(live.read_tail(spark, out).where(f"line not like '%{LAST_PLAYER}%'"), streams.tail_stream(spark, game_dir))


def run_all(queries):
    """Let the queries of a job read all there is, one after the other, then stop them."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


@pytest.fixture()
def halves(spark, scratch_dir):
    """Opens a stream of the punctual messages, first with one half, then with all of them."""
    on_time = [row for row in script() if "timestamp_ms" in row[2] and abs(_lag(row)) < 60]
    batches = by_progress(on_time, minutes=60) + ending()

    def more(part):
        half = len(batches) // 2
        for number in range(half) if part == 0 else range(half, len(batches)):
            add_batch(spark, scratch_dir, number, batches[number])
        return open_stream(spark, scratch_dir)

    more.table = spark.createDataFrame(on_time, MESSAGE)
    return more


def _lag(row):
    published = row[1].replace(tzinfo=dt.timezone.utc).timestamp()
    return published - int(row[2]["timestamp_ms"]) / 1000


def test_leaderboard_fills_two_tables_and_resumes(spark, halves):
    folders = fresh_folder(spark, "board-feed"), fresh_folder(spark, "board-checkpoint")
    for part in (0, 1):
        run_all(boards.start_leaderboard(halves(part), "live_boards", *folders))
    data_dir = fresh_folder(spark, "board-messages")
    halves.table.write.parquet(f"{data_dir}/game_messages.parquet")
    want = streams.leaderboard(spark, data_dir)
    teams = live.read_team_leaderboard(spark, LiveTable("live_boards", boards.TEAM_BOARD))
    users = live.read_user_leaderboard(spark, LiveTable("live_boards", boards.USER_BOARD))
    got = teams.selectExpr("'team' board", "team name", "window_start", "total_score").unionByName(
        users.selectExpr("'user' board", "user name", "null window_start", "total_score")
    )
    same(got.where(f"name != '{LAST_PLAYER}'"), want.select("board", "name", "window_start", "total_score"))
    assert "ON_TIME" in {row.timing for row in teams.select("timing").distinct().collect()}


def test_game_stats_fills_two_tables_and_resumes(spark, halves):
    folders = fresh_folder(spark, "stats-feed"), fresh_folder(spark, "stats-checkpoint")
    for part in (0, 1):
        run_all(boards.start_game_stats(halves(part), "live_stats", *folders))
    data_dir = fresh_folder(spark, "stats-messages")
    halves.table.write.parquet(f"{data_dir}/game_messages.parquet")
    want = streams.game_stats(spark, data_dir)
    team_table = LiveTable("live_stats", boards.TEAM_STATS)
    columns = ["team", "window_start", "total_score"]
    same(live.read_clean_team_scores(spark, team_table).select(*columns),
         want.where("output = 'team_scores'").select(*columns))
    columns = ["window_start", "mean_duration", "window_label"]
    same(live.read_mean_session_length(spark, LiveTable("live_stats", boards.SESSION_STATS)).select(*columns),
         want.where("output = 'sessions'").select(*columns))
    assert [row.flagged_users for row in live.flagged_users(spark, team_table).collect()] == [1]


def test_log_streams(spark, scratch_dir):
    # Log messages made up for the test.
    rows = [
        ("1", BASE, '{"_Dest": "T3", "X": "AAA", "Y": 123}'),
        ("2", BASE + dt.timedelta(hours=1), '{"_Dest": "T4", "X": "BBB", "Y": 456}'),
        ("3", BASE + dt.timedelta(hours=2), '{"_Dest": "T5"}'),
        ("4", BASE + dt.timedelta(hours=3), "not json"),
        ("2", BASE + dt.timedelta(hours=1), '{"_Dest": "T4", "X": "BBB", "Y": 456}'),
    ]
    schema = "message_id string, publish_time timestamp, value string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/backend_logs.parquet")
    stream = stream_of(spark, f"{scratch_dir}/stream", [[row] for row in rows], schema)

    run(live_logs.start_json_to_table(stream, "live_logs", f"{scratch_dir}/json"))
    same(live_logs.read_json_table(spark, "live_logs"), streams.json_stream_to_table(spark, scratch_dir))
    assert [r.message_id for r in live_logs.read_dead_letters(spark, "live_logs").collect()] == ["4"]

    run(live_logs.start_route_logs(stream, "live_routes", f"{scratch_dir}/route"))
    want = streams.route_logs(spark, scratch_dir)
    for name in ("T3", "T4"):
        same(live_logs.read_routed(spark, "live_routes", name), want.where(F.col("dest") == name).drop("dest"))
    unrouted = live_logs.read_unrouted(spark, "live_routes")
    assert sorted(r.reason for r in unrouted.collect()) == ["invalid_json", "undeclared"]
    with pytest.raises(ValueError):
        live_logs.start_route_logs(stream, "live_routes", f"{scratch_dir}/case", destinations=("T3", "t3"))


def test_copies_read_much_later_and_after_a_restart_add_nothing(spark, scratch_dir):
    first = _message(1, 0, 0, "u1_red", "red", 60)
    later = [[_message(at, 60 * at, 60 * at, "u1_red", "red", 0)] for at in range(2, 5)]
    jobs = {"users": live.start_user_leaderboard, "events": live.start_ingest_messages, "steps": live.start_team_milestones}
    for number, batches in enumerate([[[first], *later], [[first, first], [_message(9, 500, 500, "u1_red", "red", 50)]]]):
        for at, rows in enumerate(batches):
            add_batch(spark, f"{scratch_dir}/in", 10 * number + at, rows)
        for name, job in jobs.items():
            options = {"threshold": 100} if name == "steps" else {}
            run(job(open_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-state", **options))
    assert [row.total_score for row in live.read_user_leaderboard(spark, f"{scratch_dir}/users").collect()] == [110]
    assert live.read_ingested(spark, f"{scratch_dir}/events").count() == 5
    assert [(row.message_id, row.total_score) for row in live.read_milestones(spark, f"{scratch_dir}/steps").collect()] == [
        ("m00009", 110)
    ]


def test_a_repeated_batch_replaces_its_rows(spark):
    table = LiveTable("live_batches", "totals")
    for checkpoint, batch, value in [("a", 0, 1), ("a", 1, 2), ("b", 1, 3), ("a", 1, 4)]:
        write_batch(spark.createDataFrame([(value,)], "total int"), table, checkpoint, batch)
    assert sorted(row.total for row in read_batches(spark, table).collect()) == [1, 3, 4]
