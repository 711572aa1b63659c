"""Batch game jobs against DuckDB statements and against hand-built cases."""

import datetime as dt

import pytest

from scoreline.operators import events as ev
from scoreline.operators import scoring
from scoreline.operators.milestones import running_milestones
from scoreline.operators.sessions import sessions, sessions_by_end_window
from scoreline.plans import game
from scoreline.plans import game_sql as sql
from tests.oracle import assert_same_bag

CASES = [
    (game.game_events, sql.INGESTED_GAME_EVENTS_SQL),
    (game.rejected_game_lines, sql.REJECTED_GAME_LINES_SQL),
    (game.user_scores, sql.USER_TOTALS_SQL),
    (game.team_scores, sql.TEAM_TOTALS_SQL),
    (game.hourly_team_scores, sql.HOURLY_TEAM_TOTALS_SQL),
    (game.hourly_user_scores, sql.HOURLY_USER_TOTALS_SQL),
    (game.spammer_users, sql.SPAMMERS_SQL),
    (game.windowed_spammer_users, sql.WINDOWED_SPAMMERS_SQL),
    (game.backfill_clean_team_scores, sql.CLEAN_TEAM_TOTALS_SQL),
    (game.user_sessions, sql.USER_SESSIONS_SQL),
    (game.backfill_mean_session_length, sql.MEAN_SESSION_LENGTH_SQL),
    (game.backfill_team_milestones, sql.TEAM_MILESTONES_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(job(spark, data_dir), data_dir, statement)


def lines(spark, values):
    return spark.createDataFrame([("f", v) for v in values], "file string, value string")


# Event lines in the documented format.  The invalid ones are made up for the test.
BASE = 1447955630000
VALID = [
    f"user0_MagentaKangaroo,MagentaKangaroo,3,{BASE},2015-11-19 09:53:53.444",
    f"user13_ApricotQuokka,ApricotQuokka,15,{BASE},2015-11-19 09:53:53.444",
    f"user6_AmberNumbat,AmberNumbat,11,{BASE},2015-11-19 09:53:53.444",
    f"user7_AlmondWallaby,AlmondWallaby,15,{BASE},2015-11-19 09:53:53.444",
    f"user7_AndroidGreenKookaburra,AndroidGreenKookaburra,12,{BASE},2015-11-19 09:53:53.444",
    f"user7_AndroidGreenKookaburra,AndroidGreenKookaburra,11,{BASE},2015-11-19 09:53:53.444",
    f"user19_BisqueBilby,BisqueBilby,6,{BASE},2015-11-19 09:53:53.444",
    f"user19_BisqueBilby,BisqueBilby,8,{BASE},2015-11-19 09:53:53.444",
]
BAD = [
    "lena_TealOtter,TealOtter,9,yesterday,2015-11-19 10:07:12.001",
    "connection reset by peer",
    f"omar_TealOtter,TealOtter,seven,{BASE},2015-11-19 10:07:12.001",
]


def test_parse_keeps_valid_and_sets_bad_aside(spark):
    parsed = ev.parse_game_lines(lines(spark, VALID + BAD))
    events = ev.accepted_events(parsed)
    assert events.count() == 8
    assert sorted(r.value for r in ev.rejected_lines(parsed).collect()) == sorted(BAD)
    totals = {r.user: r.total_score for r in scoring.sum_scores(events, "user").collect()}
    assert totals["user7_AndroidGreenKookaburra"] == 23
    assert totals["user19_BisqueBilby"] == 14


def test_parse_edge_fields(spark):
    accepted = [
        f"a,b,1,{BASE}",  # four fields only
        f",team,2,{BASE},x",  # empty user
        f"\tu\t, t ,\t3\t, {BASE} ,x,extra",  # tab padded, extra fields
        f"u,t,+5,{BASE}",  # explicit sign
    ]
    rejected = [f"u,t,1.5,{BASE}", f"u,t,,{BASE}", f"u,t,2147483648,{BASE}", "", "u,t,1"]
    parsed = ev.parse_game_lines(lines(spark, accepted + rejected))
    got = ev.accepted_events(parsed).collect()
    assert len(got) == 4
    assert {(r.user, r.team, r.score) for r in got} == {
        ("a", "b", 1), ("", "team", 2), ("u", "t", 3), ("u", "t", 5)
    }
    assert ev.rejected_lines(parsed).count() == len(rejected)


def test_time_range_bounds_are_exclusive(spark):
    start, stop = BASE - 10, BASE + 10
    rows = [f"u,t,1,{start}", f"u,t,2,{BASE}", f"u,t,4,{stop}"]
    events = ev.accepted_events(ev.parse_game_lines(lines(spark, rows)))
    kept = scoring.in_time_range(events, start, stop).collect()
    assert [r.score for r in kept] == [2]


def test_hourly_windows_and_labels(spark):
    later = 1447965690000
    extra = [
        f"user0_AndroidGreenEchidna,AndroidGreenEchidna,0,{later},x",
        f"user0_MagentaKangaroo,MagentaKangaroo,4,{later},x",
        f"user2_AmberCockatoo,AmberCockatoo,13,{later},x",
        f"user18_BananaEmu,BananaEmu,7,{later},x",
        f"user18_BananaEmu,BananaEmu,1,{later},x",
        f"user3_BananaEmu,BananaEmu,17,{later},x",
        f"user18_ApricotCaneToad,ApricotCaneToad,14,{later},x",
    ]
    events = ev.accepted_events(ev.parse_game_lines(lines(spark, VALID + extra)))
    totals = scoring.add_label(
        scoring.sum_scores(scoring.with_window(events, 3600000), "team", by=["window_start"])
    ).collect()
    assert len(totals) == 11
    by_team = {(r.team, r.window_label): r.total_score for r in totals}
    assert by_team[("BananaEmu", "2015-11-19 12:00:00.000")] == 25
    assert by_team[("AndroidGreenEchidna", "2015-11-19 12:00:00.000")] == 0
    assert by_team[("AndroidGreenKookaburra", "2015-11-19 09:00:00.000")] == 23
    kept = scoring.in_time_range(events, 1447965680000, 2**62).count()
    assert kept == 7


def test_spammers_fixture(spark):
    rows = [("Robot-1", 116), ("Robot-2", 66), ("a", 23), ("a", 1), ("b", 14), ("c", 15), ("d", 25),
            ("e", 8), ("f", 6), ("g", 4), ("g", 3), ("h", 13), ("i", 15), ("j", 11), ("k", 4)]
    frame = spark.createDataFrame(rows, "user string, score int")
    flagged = scoring.flag_spammers(scoring.sum_scores(frame, "user")).collect()
    assert {(r.user, r.total_score) for r in flagged} == {("Robot-1", 116), ("Robot-2", 66)}


def test_spammers_equality_not_flagged(spark):
    frame = spark.createDataFrame([("a", 5), ("b", 1), ("c", 1), ("d", 1)], "user string, score int")
    assert scoring.flag_spammers(scoring.sum_scores(frame, "user")).count() == 0


def _events_at(spark, rows):
    return spark.createDataFrame(rows, "user string, event_ms long")


def test_sessions_touching_covers_split(spark):
    got = sessions(_events_at(spark, [("u", 0), ("u", 300000)])).collect()
    assert sorted((r.minutes, r.events) for r in got) == [(5, 1), (5, 1)]


def test_sessions_overlap_merges(spark):
    got = sessions(_events_at(spark, [("u", 0), ("u", 299999)])).collect()
    assert [(r.minutes, r.events) for r in got] == [(9, 2)]


def test_sessions_cross_buckets(spark):
    # A chain of events 4 minutes apart over several buckets is one session.
    rows = [("u", i * 240000) for i in range(40)] + [("v", 0), ("v", 0)]
    got = {r.user: r for r in sessions(_events_at(spark, rows), bucket_ms=600000).collect()}
    assert got["u"].events == 40
    assert got["u"].minutes == (39 * 240000 + 300000) // 60000
    assert got["v"].events == 2


def test_session_end_window(spark):
    rows = [("a", 25 * 60000), ("b", 25 * 60000 + 1)]
    means = sessions_by_end_window(sessions(_events_at(spark, rows)), 30 * 60000).collect()
    starts = sorted(r.window_start for r in means)
    assert starts == [dt.datetime(1970, 1, 1, 0, 0), dt.datetime(1970, 1, 1, 0, 30)]


@pytest.mark.parametrize(
    "scores,expected",
    [([99, 1, 0, 100, 201], [100, 200, 401]), ([5, -10, 10, -3, 3], []), ([60, -30, 80], [110])],
)
def test_milestones_one_team(spark, scores, expected):
    rows = [("red", s, i, str(i)) for i, s in enumerate(scores)]
    frame = spark.createDataFrame(rows, "team string, score int, timestamp_ms long, value string")
    got = running_milestones(frame, threshold=100, order=["value"], bucket_ms=2).orderBy("timestamp_ms")
    assert [r.total_score for r in got.collect()] == expected


def test_milestones_two_teams(spark):
    rows = [("red", 50, 1), ("red", 50, 2), ("blue", 70, 1), ("blue", 80, 2), ("blue", 50, 3)]
    frame = spark.createDataFrame(rows, "team string, score int, timestamp_ms long")
    got = {(r.team, r.total_score) for r in running_milestones(frame, threshold=100).collect()}
    assert got == {("red", 100), ("blue", 150), ("blue", 200)}


def test_ingest_writes_both_tables(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/ingested"
    events = game.ingest_game_events(spark, sf0001, output=out)
    rejected = game.read_quarantine(spark, out)
    total = spark.read.parquet(f"{sf0001}/game_lines.parquet").count()
    assert events.count() + rejected.count() == total


def test_hourly_report_files(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/hourly"
    report = game.hourly_team_scores(spark, sf0001, output=out)
    written = spark.read.text(out)
    assert sorted(r.value for r in written.select("value").collect()) == sorted(
        r.line for r in report.collect()
    )
    import os

    folders = [d for d in os.listdir(out) if d.startswith("window=")]
    assert len(folders) == written.select("window").distinct().count()
    for folder in folders:
        parts = [f for f in os.listdir(os.path.join(out, folder)) if f.startswith("part-")]
        assert len(parts) == min(3, spark.read.text(os.path.join(out, folder)).count())
        assert ":" not in folder


def test_guarded_append(spark, sf0001):
    first = game.guarded_append(spark, sf0001, database="guard_db", table="events_a")
    n = first.count()
    game.guarded_append(spark, sf0001, database="guard_db", table="events_a")
    assert spark.table("guard_db.events_a").count() == 2 * n
    spark.sql("CREATE TABLE guard_db.events_b (user string, team string, score bigint, timestamp_ms bigint) USING parquet")
    with pytest.raises(ValueError):
        game.guarded_append(spark, sf0001, database="guard_db", table="events_b")
    assert spark.table("guard_db.events_b").count() == 0
