"""Text jobs against DuckDB statements and hand-built lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scoreline.operators import bags, words
from scoreline.plans import text
from scoreline.plans import text_sql as sql
from tests.oracle import assert_same_bag

CASES = [
    (text.word_count, sql.WORD_COUNTS_SQL),
    (text.filtered_word_count, sql.MATCHING_WORD_COUNTS_SQL),
    (text.word_match_counts, sql.WORD_MATCH_TALLY_SQL),
    (text.space_token_count, sql.SPACE_TOKEN_COUNTS_SQL),
    (text.line_profile, sql.LINE_PROFILE_SQL),
    (text.compare_contents, sql.CONTENT_DIFFERENCES_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, statement):
    data_dir = request.getfixturevalue(folder)
    assert_same_bag(job(spark, data_dir), data_dir, statement)


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_tokens(spark):
    got = words.words(frame(spark, [" some  input  words ", " ", " cool ", " foo", " bar"]))
    assert sorted(r.word for r in got.collect()) == sorted(["some", "input", "words", "cool", "foo", "bar"])


def test_counts(spark):
    rows = ["hi there", "hi", "hi sue bob", "hi sue", "", "bob hi"]
    counts = words.count_words(words.words(frame(spark, rows)))
    got = {r.word: r["count"] for r in counts.collect()}
    assert got == {"hi": 5, "there": 1, "sue": 2, "bob": 2}


def test_letters_only(spark):
    rows = ["don't co-op 42abc été αβγ \U00010400x"]
    got = [r.word for r in words.words(frame(spark, rows)).collect()]
    assert got == ["don", "t", "co", "op", "abc", "e", "té", "αβγ", "\U00010400x"]


def test_space_tokens(spark):
    rows = ["this is sample data", "this is yet another sample data"]
    counts = words.space_tokens(frame(spark, rows)).groupBy("token").count().collect()
    got = {r.token: r["count"] for r in counts}
    assert got == {"this": 2, "is": 2, "sample": 2, "data": 2, "yet": 1, "another": 1}
    edge = [r.token for r in words.space_tokens(frame(spark, ["", " a\t "])).collect()]
    assert sorted(edge) == sorted(["", "", "a\t", ""])


def test_whole_word_filter(spark, scratch_dir):
    text_dir = f"{scratch_dir}/data"
    rows = [("f", "Flourish Flourish Flourish stomach secret message here stomachs STOMACH flourish")]
    spark.createDataFrame(rows, "file string, value string").write.parquet(f"{text_dir}/text_lines.parquet")
    got = text.filtered_word_count(spark, text_dir, expected=[("Flourish", 3), ("stomach", 1)])
    assert {(r.word, r["count"]) for r in got.collect()} == {("Flourish", 3), ("stomach", 1)}
    with pytest.raises(bags.BagsDiffer):
        text.filtered_word_count(spark, text_dir, expected=[("Flourish", 2)])


def test_line_profile_units(spark):
    rows = ["ab", "\U0001F600", " \t ", ""]
    got = words.profile_lines(frame(spark, rows)).first()
    assert (got.lines, got.total_length, got.min_length, got.max_length, got.blank_lines) == (4, 7, 0, 3, 2)


def test_windowed_word_count_laws(spark, sf001, scratch_dir):
    lo, hi = dt.datetime(2026, 10, 31), dt.datetime(2026, 10, 31, 1)
    out = f"{scratch_dir}/windows"
    got = text.windowed_word_count(spark, sf001, min_time=lo, max_time=hi, output=out, shards=2)
    assert got.agg(F.min("window_start"), F.max("window_end")).first() == (lo, hi)
    totals = got.groupBy("word").agg(F.sum("count").alias("count"))
    plain = text.word_count(spark, sf001).select("word", "count")
    assert bags.bag_difference(totals, plain).count() == 0
    written = spark.read.text(out)
    assert written.count() == got.count()
    files = written.groupBy("window").agg(F.count_distinct("_metadata.file_path").alias("files")).collect()
    assert {row.files for row in files} == {2}


def test_bag_difference_sides(spark):
    left = frame(spark, ["a", "a", "b", "c"])
    right = frame(spark, ["a", "b", "b", "b", "d"])
    got = {(r.side, r.value, r.copies) for r in bags.bag_difference(left, right).collect()}
    assert got == {("left", "a", 1), ("right", "b", 2), ("left", "c", 1), ("right", "d", 1)}
    swapped = {(r.side, r.value, r.copies) for r in bags.bag_difference(right, left).collect()}
    flip = {"left": "right", "right": "left"}
    assert swapped == {(flip[s], v, c) for s, v, c in got}
