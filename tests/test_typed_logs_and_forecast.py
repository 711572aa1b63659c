"""Typed log tables against a plain walk of the messages, and forecasts of returning players against what happened."""

import json
import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from scoreline.operators.forecast import forecast_returns
from scoreline.operators.logs import typed_fields
from scoreline.plans import activity, logs
from scoreline.plans.game import game_events
from scoreline.streaming.logs import read_typed, start_typed_logs

FIELDS = {"X": "string", "Y": "bigint", "ts_ms": "bigint"}
# Log records made up for the test: nested namesakes, misfits, long numbers and text that looks like a member.
RECORDS = [
    '{}',
    '{"X": "a", "Y": 1, "ts_ms": 2}',
    '{"o": {"X": "inner", "Y": 3}}',
    '{"o": {"X": "inner"}, "X": "outer", "z": [{"X": "deep"}]}',
    '{"X": {"X": "a"}, "Y": "7", "ts_ms": 1.0}',
    '{"Y": 9223372036854775807, "ts_ms": 9223372036854775808}',
    '{"Y": -9223372036854775808, "ts_ms": 1e3, "x": 0.12345678901234567890123456789012345678901234567890}',
    '{"X": null, "Y": null, "n": null}',
    '{"X": "say \\"Y\\": 5, \\\\", "Y": 5, "t": "\\"X\\": \\"b\\""}',
    '{ "a" : 1 , "\\u0058" : "\\u00e9\\n" , "y" : 2 }',
    '{"Y": true, "X": [], "ts_ms": -0}',
    '{"o": {"Y": 1.5, "ts_ms": 4}, "Y": 1, "ts_ms": 5}',
]


def number(text):
    return Decimal(text)


def expected(record):
    fields = json.loads(record, parse_float=number)
    typed, misfits = {}, []
    for name, kind in FIELDS.items():
        value = fields.get(name)
        if kind == "string":
            fits = isinstance(value, str)
        else:
            fits = type(value) is int and -(2**63) <= value < 2**63
        typed[name] = value if fits else None
        if fits or value is None:
            fields.pop(name, None)
        else:
            misfits.append(name)
    return typed, misfits, fields


def check(rows, records):
    assert len(rows) == len(records)
    for row in rows:
        found = ({name: row[name] for name in FIELDS}, row.misfits, json.loads(row.rest, parse_float=number))
        assert found == expected(records[row.message_id]), records[row.message_id]


def test_fields_are_typed_without_loss(spark):
    records = {str(at): record for at, record in enumerate(RECORDS)}
    rows = spark.createDataFrame([("T3", *item) for item in records.items()], "dest string, message_id string, record string")
    check(typed_fields(rows).collect(), records)


def test_fields_that_cannot_share_a_table(spark):
    rows = spark.createDataFrame([], "dest string, message_id string, record string")
    for fields in ({"X": "string", "x": "string"}, {"rest": "string"}, {"a b": "string"}, {"X": "double"}):
        with pytest.raises(ValueError):
            typed_fields(rows, fields)


@pytest.mark.parametrize("name", ["sf0001", "odd"])
def test_typed_logs(spark, request, name):
    folder = request.getfixturevalue(name)
    records = {row.message_id: row.record for row in logs.routed_logs(spark, folder).collect()}
    check(logs.typed_logs(spark, folder).collect(), records)


def test_live_typed_logs_survive_a_restart(spark, sf0001, scratch_dir):
    table = spark.read.parquet(f"{sf0001}/backend_logs.parquet")
    spark.sql("CREATE DATABASE IF NOT EXISTS typed_case")
    for part in (0, 1):
        table.where(F.crc32("message_id") % 2 == part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(table.schema).parquet(f"{scratch_dir}/in")
        start_typed_logs(stream, "typed_case", f"{scratch_dir}/state", {"availableNow": True}).awaitTermination()
    final = logs.typed_logs(spark, sf0001)
    for dest in ("T3", "T4"):
        stored = read_typed(spark, "typed_case", dest)
        wanted = final.where(F.col("dest") == dest).drop("dest")
        assert stored.count() == wanted.count() > 0
        assert stored.exceptAll(wanted).isEmpty()


def test_return_forecast_ranks_and_is_calibrated(spark):
    # Players made up for the test: each plays at a steady pace of their own.
    draw = random.Random(5)
    hour, cutoff = 3_600_000, 72 * 3_600_000
    events = []
    for user in range(2000):
        pace = draw.choice([0.005, 0.03, 0.2])
        events += [(f"u{user}", at * hour) for at in range(84) if draw.random() < pace]
    frame = spark.createDataFrame(events, "user string, ms long")
    got = {r.user: r.probability for r in forecast_returns(frame, cutoff, 12 * hour).collect()}
    assert got.keys() == {user for user, ms in events if ms < cutoff}
    back = {user for user, ms in events if ms >= cutoff}
    assert abs(sum(got.values()) / len(got) - len(back & got.keys()) / len(got)) < 0.05
    yes, no = [p for u, p in got.items() if u in back], [p for u, p in got.items() if u not in back]
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no) > 0.75
    earlier = {r.user: r.probability for r in forecast_returns(frame.where(F.col("ms") < cutoff), cutoff, 12 * hour).collect()}
    assert earlier.keys() == got.keys() and all(abs(earlier[user] - p) < 1e-6 for user, p in got.items())


@pytest.mark.parametrize(("events", "share"), [([], None), ([("a", 5)], 1 / 2), ([("a", -50), ("b", -60)], 1 / 4)])
def test_return_forecast_with_nothing_to_learn(spark, events, share):
    frame = spark.createDataFrame(events, "user string, ms long")
    got = [row.probability for row in forecast_returns(frame, 10, 10).collect()]
    assert got == [share] * len(events)


def test_return_forecast_lists_players_before_the_cutoff(spark, odd):
    got = activity.return_forecast(spark, odd, horizon=timedelta(hours=6)).collect()
    events = game_events(spark, odd).where("event_time < timestamp'2026-11-01 12:00:00'")
    assert sorted(r.user for r in got) == sorted(r.user for r in events.select("user").distinct().collect())
    assert all(0 <= row.probability <= 1 for row in got)
