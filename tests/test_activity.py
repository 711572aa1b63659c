"""Retention, concurrent players, page flow and word relevance against plain recounts."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from scoreline.plans import activity, game, text

DAY = 24 * 3600 * 1000


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def millis(frame, *columns):
    return frame.select(*[F.unix_millis(c).alias(c) if t == "timestamp" else c for c, t in frame.dtypes if c in columns])


def test_retention(spark, folder):
    days = defaultdict(set)
    for row in millis(game.game_events(spark, folder), "user", "event_time").collect():
        if row.event_time is not None:
            days[row.user].add(row.event_time // DAY)
    expected = Counter((min(d) * DAY, day - min(d)) for d in days.values() for day in d)
    got = activity.player_retention(spark, folder)
    rows = got.withColumn("cohort_start", F.unix_millis("cohort_start")).collect()
    assert {(r.cohort_start, r.periods_later): r.active_users for r in rows} == expected
    assert all(r.retention == r.active_users / expected[r.cohort_start, 0] for r in rows)


def peaks(sessions, length):
    """Sessions as (start, end); the count can only rise at a start or be carried into a window."""
    found = {}
    windows = {w for s, e in sessions for w in range(s // length * length, e, length)}
    starts = sorted({s for s, _ in sessions} | windows)
    for at in starts:
        playing = sum(s <= at < e for s, e in sessions)
        window = at // length * length
        if playing and playing > found.get(window, (0, 0))[0]:
            found[window] = (playing, at)
    return found


@pytest.mark.parametrize("minutes", [2, 60])
def test_concurrent_players(spark, minutes):
    # Sessions made up for the test: touching, nested, and one that runs through empty windows.
    minute = 60_000
    sessions = [(0, 5), (5, 10), (3, 6), (3, 6), (58, 64), (130, 400), (60, 64), (-7, -1)]
    sessions = [(a * minute, b * minute) for a, b in sessions]
    frame = spark.createDataFrame(sessions, "a long, b long").select(
        F.timestamp_millis("a").alias("session_start"), F.timestamp_millis("b").alias("session_end")
    )
    got = activity.peak_sessions(frame, minutes * minute)
    rows = got.select(F.unix_millis("window_start"), "peak_players", F.unix_millis("peak_time")).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == peaks(sessions, minutes * minute)


def test_page_flow(spark, folder):
    clicks = spark.read.parquet(f"{folder}/click_log.parquet").distinct().where("user_id IS NOT NULL").collect()
    by_user = defaultdict(list)
    for row in clicks:
        by_user[row.user_id].append((row.click_time, row.click_event_id, row.page))
    moves, users = Counter(), defaultdict(set)
    for user, rows in by_user.items():
        rows.sort()
        pairs = []
        for before, row in zip([None, *rows], rows):
            if before and row[0] - before[0] <= timedelta(minutes=30):
                pairs.append((before[2], row[2]))
            else:
                pairs += [(before[2], None)] if before else []
                pairs.append((None, row[2]))
        pairs.append((rows[-1][2], None))
        moves.update(pairs)
        for pair in pairs:
            users[pair].add(user)
    got = activity.page_flow(spark, folder).collect()
    assert {(r.from_page, r.to_page): (r.moves, r.users) for r in got} == {p: (n, len(users[p])) for p, n in moves.items()}


def test_word_relevance(spark, folder):
    rows = text.word_relevance(spark, folder).collect()
    totals, files, words = Counter(), defaultdict(set), Counter()
    for r in rows:
        totals[r.file] += r["count"]
        words[r.word] += r["count"]
        files[r.word].add(r.file)
    assert words == {r.word: r["count"] for r in text.word_count(spark, folder).collect()}
    number = spark.read.parquet(f"{folder}/text_lines.parquet").select("file").distinct().count()
    for r in rows:
        assert r.files_with_word == len(files[r.word])
        assert math.isclose(r.weight, r["count"] / totals[r.file] * math.log(number / len(files[r.word])), abs_tol=1e-12)
