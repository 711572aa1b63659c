"""Early, on-time and late panes of the team leaderboard, on an injected clock."""

from datetime import datetime

import pytest

from scoreline.streaming.panes import OPEN_WINDOWS, Rules, advance

MIN = 60_000
RULES = Rules(window_ms=20 * MIN, lateness_ms=60 * MIN)
START = datetime(1970, 1, 1)


class Board:
    """Drives one window (start 0) for several teams, one step at a time."""

    def __init__(self, spark):
        self.spark = spark
        self.now = 0
        self.watermark = 0
        self.windows = []
        self.emitted = []

    def step(self, added=()):
        windows = self.spark.createDataFrame(self.windows, OPEN_WINDOWS)
        scores = self.spark.createDataFrame(list(added), "team string, window_start timestamp, score long")
        rows = sorted(advance(windows, scores, self.now, self.watermark, RULES).collect())
        self.emitted += [(row.team, row.total_score, row.timing) for row in rows if row.timing]
        self.windows = [tuple(row)[:-2] for row in rows if not row.expired]

    def add(self, team, score):
        # Spark leaves out events of expired windows before they get here.
        if self.watermark <= RULES.window_ms + RULES.lateness_ms:
            self.step([(team, START, score)])

    def clock(self, minutes):
        self.now += int(minutes * MIN)
        self.step()

    def watermark_to(self, ms):
        self.watermark = ms
        self.step()


@pytest.fixture()
def board(spark):
    return Board(spark)


def test_on_time(board):
    b = board
    for team, score in [("blue", 3), ("blue", 2), ("red", 3), ("blue", 5)]:
        b.add(team, score)
    b.watermark_to(3 * MIN)
    b.add("red", 1)
    b.add("blue", 2)
    b.watermark_to(10**15)
    assert ("blue", 12, "ON_TIME") in b.emitted and ("red", 4, "ON_TIME") in b.emitted
    assert all(timing == "ON_TIME" for _, _, timing in b.emitted)


def test_early_panes(board):
    b = board
    b.add("blue", 3)
    b.add("blue", 2)
    b.clock(10)
    b.add("red", 5)
    b.clock(12)
    b.add("blue", 3)
    b.clock(10)
    b.add("red", 4)
    b.add("blue", 2)
    b.watermark_to(10**15)
    assert [e for e in b.emitted if e[2] == "EARLY"] == [("blue", 5, "EARLY"), ("red", 5, "EARLY"), ("blue", 8, "EARLY")]
    assert sorted(e for e in b.emitted if e[2] == "ON_TIME") == [("blue", 10, "ON_TIME"), ("red", 9, "ON_TIME")]


def test_late_allowed(board):
    b = board
    b.add("blue", 3)
    b.add("blue", 5)
    b.clock(10)
    b.watermark_to(3 * MIN)
    b.add("red", 3)
    b.add("red", 4)
    b.add("blue", 3)
    b.watermark_to(79 * MIN)
    for score in (2, 5, 3):
        b.add("red", score)
    b.clock(12)
    b.add("red", 9)
    b.add("red", 1)
    b.watermark_to(10**15)
    assert ("blue", 8, "EARLY") in b.emitted
    assert ("red", 7, "ON_TIME") in b.emitted and ("blue", 11, "ON_TIME") in b.emitted
    assert ("red", 17, "LATE") in b.emitted
    assert b.emitted[-1] == ("red", 27, "LATE")


def test_late_dropped_after_expiry(board):
    b = board
    b.add("blue", 12)
    b.add("red", 3)
    b.watermark_to(20 * MIN - 1)
    b.add("red", 4)
    b.add("blue", 3)
    b.add("blue", 3)
    b.watermark_to(20 * MIN)
    b.watermark_to(81 * MIN)
    b.add("blue", 3)
    b.add("red", 7)
    b.watermark_to(10**15)
    assert sorted(b.emitted) == [("blue", 18, "ON_TIME"), ("red", 7, "ON_TIME")]
