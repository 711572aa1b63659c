"""Log validation and routing, query export and external programs."""

import json
import os
import stat

import pytest

from scoreline.operators import external as ext
from scoreline.operators import logs
from scoreline.plans import export, external, logs as log_jobs

# Log messages made up for the test: valid objects, broken text and odd destinations.
MESSAGES = [
    ("1", '{"_Dest": "T3", "X": "AAA", "Y": 123}'),
    ("2", '{"_Dest": "T4", "X": "BBB", "Y": 456}'),
    ("3", ' {"_Dest": "T5", "X": "C"}\n'),
    ("4", '{"_Dest": "t3", "X": "D"}'),
    ("5", '{"_Dest": " T4", "X": "E"}'),
    ("6", '{"X": "no destination"}'),
    ("7", '{"_Dest": null}'),
    ("8", '{"_Dest": 3}'),
    ("9", '{"_Dest": "T3", "X": 1} trailing'),
    ("10", "{'_Dest': 'T3'}"),
    ("11", '{"_Dest": "T3", "v": NaN}'),
    ("12", "[1, 2]"),
    ("13", ""),
    ("14", '{"_Dest": "T3", "X": "\\u00e9t\\u00e9", "raw": "été"}'),
    ("1", '{"_Dest": "T3", "X": "AAA", "Y": 123}'),
]


@pytest.fixture()
def log_dir(spark, scratch_dir):
    rows = [(m, v) for m, v in MESSAGES]
    frame = spark.createDataFrame(rows, "message_id string, value string").selectExpr(
        "message_id", "timestamp'2026-10-31 00:00:00' AS publish_time", "value"
    )
    frame.write.parquet(f"{scratch_dir}/backend_logs.parquet")
    return scratch_dir


def brute_force(destinations=("T3", "T4")):
    seen = {}
    for mid, value in MESSAGES:
        seen[mid] = value
    routed, unrouted = {}, {}
    for mid, value in seen.items():
        try:
            body = json.loads(value.strip(" \t\n\r"), parse_constant=lambda c: 1 / 0)
            ok = isinstance(body, dict)
        except (ValueError, ZeroDivisionError):
            ok = False
        if not ok:
            unrouted[mid] = "invalid_json"
        elif not isinstance(body.get("_Dest"), str):
            unrouted[mid] = "no_dest"
        elif body["_Dest"] not in destinations:
            unrouted[mid] = "undeclared"
        else:
            routed[mid] = (body.pop("_Dest"), body)
    return routed, unrouted


def test_routing_matches_brute_force(spark, log_dir):
    routed, unrouted = brute_force()
    got = {r.message_id: (r.dest, json.loads(r.record)) for r in log_jobs.routed_logs(spark, log_dir).collect()}
    assert got == routed
    got_un = {r.message_id: r.reason for r in log_jobs.unrouted_logs(spark, log_dir).collect()}
    assert got_un == unrouted
    valid = {r.message_id for r in log_jobs.json_logs(spark, log_dir).collect()}
    rejected = {r.message_id for r in log_jobs.rejected_json_logs(spark, log_dir).collect()}
    assert valid | rejected == {m for m, _ in MESSAGES} and not valid & rejected
    assert rejected == {m for m, r in unrouted.items() if r == "invalid_json"}


def test_json_gate(spark):
    # Messages made up for the test.
    good = ['{"a": {"b": 1}}', ' {"a": 1e400}\n', '{"a": "\\ud800"}', '{"a": ' + "7" * 50 + "}", "{}"]
    bad = ['{"a": 1, "a": 2}', '{"a": 1} x', '{"a": 1},', '{"a": 1}]', '{"a": 1}, {"b": 2}', '{"a": 01}', "{", "null", " "]
    frame = spark.createDataFrame([(v,) for v in good + bad + [None]], "value string")
    rows = logs.classify_json(frame).collect()
    assert [r.value for r in rows if r.error is None] == good
    assert all((r.record is None) == (r.error is not None) for r in rows)


def test_routed_records_keep_their_text(spark):
    # Records made up for the test: odd numbers, escapes, nested and escaped keys.
    cases = {
        '{"_Dest": "T3", "x": 1e400}': '{ "x": 1e400}',
        '{"x": 12345678901234567890123456789012345678901234567890, "_Dest":"T3"}':
            '{"x": 12345678901234567890123456789012345678901234567890}',
        '{"a": "\\ud800", "_Dest" : "T3", "b": 1.50}': '{"a": "\\ud800", "b": 1.50}',
        '{"_Dest": "T3"}': "{}",
        '{"in": {"_Dest": "T4"}, "_Dest": "T3", "l": [{"_Dest": "T3"}]}': '{"in": {"_Dest": "T4"}, "l": [{"_Dest": "T3"}]}',
        '{"in": {"_Dest": "T4"}, "\\u005fDest": "T3"}': '{"in": {"_Dest": "T4"}}',
        '{"s": "\\"_Dest\\": \\"T3\\"", "_Dest": "T3"}': '{"s": "\\"_Dest\\": \\"T3\\""}',
    }
    frame = spark.createDataFrame([(v,) for v in cases], "value string")
    routed = logs.route(logs.classify_json(frame)).select("value", "dest", logs.without_key(logs.F.col("record")).alias("r"))
    rows = routed.collect()
    assert {r.value: r.r for r in rows} == cases
    assert {r.dest for r in rows} == {"T3"}


def test_log_schema(spark, scratch_dir):
    # Log messages made up for the test.
    values = ['{"_Dest": "T3", "a/b": [1, 2.0, {"~": null}]}', '{"_Dest": "T3", "a/b": true}', '{"_Dest": 3}', '{"x": "y"}']
    frame = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "message_id string, value string")
    frame.selectExpr("message_id", "current_timestamp() AS publish_time", "value").write.parquet(
        f"{scratch_dir}/backend_logs.parquet"
    )
    rows = {tuple(r) for r in log_jobs.log_schema(spark, scratch_dir).collect()}
    assert rows == {
        ("T3", "/a~1b", "array", 1, 2),
        ("T3", "/a~1b", "boolean", 1, 2),
        ("T3", "/a~1b/*", "integer", 1, 2),
        ("T3", "/a~1b/*", "number", 1, 2),
        ("T3", "/a~1b/*", "object", 1, 2),
        ("T3", "/a~1b/*/~0", "null", 1, 2),
        (None, "/x", "string", 1, 2),
    }


def test_tables_agree(spark, sf001):
    ids = log_jobs.messages(spark, sf001).count()
    assert log_jobs.json_logs(spark, sf001).count() + log_jobs.rejected_json_logs(spark, sf001).count() == ids
    assert log_jobs.routed_logs(spark, sf001).count() + log_jobs.unrouted_logs(spark, sf001).count() == ids


def test_export_default(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/export"
    rows = export.export_query(spark, sf001, output=out).collect()
    assert len(rows) == 10
    for r in rows:
        assert json.loads(r.line) == {"user_id": r.user_id, "click_event_id": r.click_event_id}
    assert spark.read.text(out).count() == 10


def test_export_null_as_json_null(spark, sf001):
    got = export.export_query(
        spark, sf001, query="SELECT user_id, click_event_id FROM click_log WHERE user_id IS NULL LIMIT 3"
    ).collect()
    assert got and all(json.loads(r.line)["user_id"] is None for r in got)


@pytest.fixture()
def command_dir(spark, scratch_dir):
    rows = [(str(i), str(i)) for i in range(100)]
    # Odd values made up for the test: line breaks, shell characters, null, empty, too long.
    rows += [("a", "two\nlines"), ("b", "$(echo hi); 'q' \"d\" ✓"), ("c", None), ("d", ""), ("e", "x" * 140000)]
    spark.createDataFrame(rows, "key string, value string").write.parquet(f"{scratch_dir}/command_inputs.parquet")
    return scratch_dir


def test_command_lines_round_trip(spark, command_dir):
    got = sorted((r.key, r.line) for r in external.external_command_lines(spark, command_dir).collect())
    expected = [(str(i), str(i)) for i in range(100)]
    expected += [("a", "two"), ("a", "lines"), ("b", "$(echo hi); 'q' \"d\" ✓")]
    assert got == sorted(expected)


def test_failures_of_both_stages(spark, command_dir, scratch_dir):
    rows = external.failed_command_rows(spark, command_dir).collect()
    found = {r.key: (r.stage, r.cause, r.exit_code, r.error_line, r.output_line) for r in rows}
    assert found == {
        "b": (2, "exit", 3, "refused", None),
        "c": (1, "not_started", None, None, None),
        "d": (1, "exit", 3, "refused", None),
        "e": (1, "not_started", None, None, None),
    }
    assert {r.key: r.argument for r in rows}["e"] == "x" * 140000
    external.external_command_lines(spark, command_dir, failures=f"{scratch_dir}/failures")
    assert {r.key for r in spark.read.parquet(f"{scratch_dir}/failures").collect()} == {"c", "e"}


def test_command_bytes_and_chain(spark, command_dir):
    got = {r.key: bytes(r.result) for r in external.external_command_bytes(spark, command_dir).collect()}
    assert got["b"] == "$(echo hi); 'q' \"d\" ✓".encode()
    assert got["d"] == b""
    chained = sorted((r.key, r.line) for r in external.external_command_chain(spark, command_dir).collect())
    assert [(k, v) for k, v in chained if k.isdigit()] == sorted((str(i), str(i)) for i in range(100))


def test_command_failures(tmp_path):
    failing = tmp_path / "fail.sh"
    failing.write_text("#!/bin/sh\necho broken >&2\nexit 3\n")
    failing.chmod(failing.stat().st_mode | stat.S_IXUSR)
    assert ext.run_once(str(failing), ext.Call("fail.sh"), "v") == (None, ext.Failure("exit", 3, "broken"))
    slow = tmp_path / "slow.sh"
    slow.write_text("#!/bin/sh\nsleep 30\n")
    slow.chmod(slow.stat().st_mode | stat.S_IXUSR)
    assert ext.run_once(str(slow), ext.Call("slow.sh", timeout=0.5), "v") == (None, ext.Failure("timeout"))
    silent = tmp_path / "silent.sh"
    silent.write_text("#!/bin/sh\nexit 0\n")
    silent.chmod(silent.stat().st_mode | stat.S_IXUSR)
    assert ext.run_once(str(silent), ext.Call("silent.sh"), "v") == (None, ext.Failure("no_result", 0))
    assert not [p for p in os.listdir(os.getcwd()) if p.startswith("call-")]
