"""League table, site traffic, phrases, player bests and feed health against SQL and plain recounts."""

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scoreline.operators import combine
from scoreline.operators.external import Call, command_lines, ship
from scoreline.plans import activity, reports_sql, streams, text
from scoreline.streaming import game as live
from scoreline.streaming.counters import JobCounters
from scoreline.streaming.health import read_stream_health, start_stream_health
from tests.oracle import assert_same_bag
from tests.replay import add_batch, open_stream, run

CASES = [
    (activity.team_standings, reports_sql.TEAM_STANDINGS_SQL),
    (activity.player_bests, reports_sql.PLAYER_BESTS_SQL),
    (activity.site_traffic, reports_sql.SITE_TRAFFIC_SQL),
    (text.phrases, reports_sql.PHRASES_SQL),
    (streams.stream_health, reports_sql.STREAM_HEALTH_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    result = job(spark, data_dir)
    if "best" in result.columns:
        result = result.select("user", F.to_json("best"))
    assert_same_bag(result, data_dir, statement)


def test_a_hot_key_reaches_its_last_task_merged(spark, monkeypatch):
    monkeypatch.setattr(combine, "HELD_KEYS", 10)
    rows = spark.range(0, 20_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 300 > 0, F.col("id").cast("string")).alias("name"), "id"
    )
    merged = combine.combine_per_key(rows, "name", F.col("id"), lambda a, b: a + b)
    want = Counter()
    for number in range(20_000):
        want["hot" if number % 3 else str(number) if number % 300 else None] += number
    assert {row["name"]: row["value"] for row in merged.collect()} == want


def test_live_health_and_counters(spark, sf0001, scratch_dir):
    rows = spark.read.parquet(f"{sf0001}/game_messages.parquet").orderBy("publish_time").limit(400).collect()
    spark.createDataFrame(rows).write.parquet(f"{scratch_dir}/game_messages.parquet")
    counters = JobCounters()
    spark.streams.addListener(counters)
    try:
        for half in (0, 1):
            add_batch(spark, f"{scratch_dir}/in", half, rows[200 * half : 200 * half + 200])
            # The first row comes again after the restart.
            add_batch(spark, f"{scratch_dir}/in", 10 + half, rows[:half])
            query = start_stream_health(open_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/state")
            run(query)
        deadline = time.time() + 20
        while counters.totals[query.id]["lines"] < 401 and time.time() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(counters)
    want = {tuple(row) for row in streams.stream_health(spark, scratch_dir).collect()}
    got = {tuple(row) for row in read_stream_health(spark, f"{scratch_dir}/out").collect()}
    assert sum(row[2] for row in got) == sum(row[2] for row in want) + 1
    assert {row[:2] + row[3:] for row in got} == {row[:2] + row[3:] for row in want}
    rejected = live.parse_game_messages(spark.createDataFrame(rows)).where("not accepted").count()
    assert counters.totals[query.id]["lines"] == 401 and counters.totals[query.id]["parse_errors"] >= rejected


def test_all_tasks_of_a_worker_share_the_places_of_a_program(spark, scratch_dir):
    script, log = os.path.join(scratch_dir, "slow.sh"), os.path.join(scratch_dir, "log")
    with open(script, "w") as file:
        file.write(f'#!/bin/sh\necho + >> {log}\nsleep 0.2\necho - >> {log}\necho "$2" > "$1"\n')
    os.chmod(script, 0o755)
    rows = spark.range(16).selectExpr("string(id) key", "string(id) value").repartition(4)
    lines = command_lines(rows, Call(ship(spark, script), concurrency=2)).select("line").collect()
    assert len(lines) == 16
    running, most = 0, 0
    with open(log) as file:
        for step in file:
            running += 1 if step.strip() == "+" else -1
            most = max(most, running)
    assert most == 2 and running == 0
