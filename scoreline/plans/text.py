"""Batch jobs over text lines (table ``text_lines``) and bag comparison."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import bags, words
from scoreline.functions import letter_runs, whole_match
from scoreline.session import configure, materialize
from scoreline.sinks import write_lines, write_windowed_lines
from scoreline.sources import read_table, spread

# Words kept by the filtered count unless another pattern is given.
DEFAULT_PATTERN = "Flourish|stomach"
WINDOW_MINUTES = 10


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return spread(read_table(spark, data_dir, "text_lines"), "value")


def word_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    observation: Observation | str | None = None,
) -> DataFrame:
    """Occurrences of every distinct word, with a ``word: n`` line.

    ``observation`` receives the line-length distribution and blank-line
    count of the input.  With ``output`` the lines are written as text.
    """
    lines = _lines(spark, data_dir)
    if observation is not None:
        lines = lines.observe(observation, *words.line_metrics(F.col("value")))
    counts = words.count_words(words.words(lines))
    report = counts.withColumn("line", words.count_line(F.col("word"), F.col("count")))
    if output is not None:
        write_lines(report, output)
    return report


def filtered_word_count(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_PATTERN,
    expected: list[tuple[str, int]] | None = None,
    observation: Observation | str | None = None,
) -> DataFrame:
    """Counts of the words that wholly match ``pattern`` (case-sensitive).

    The filter is on the grouping key, so Catalyst applies it before the
    shuffle.  With ``expected`` the job fails unless the rows equal it as a
    bag.  ``observation`` receives matched and unmatched distinct-word counts,
    which need every distinct word and so cost a second aggregation.
    """
    counts = words.count_words(words.words(_lines(spark, data_dir)))
    if observation is not None:
        matched = whole_match(F.col("word"), pattern)
        counts = counts.observe(
            observation,
            F.count_if(matched).alias("matched_words"),
            F.count_if(~matched).alias("unmatched_words"),
        )
    kept = counts.where(whole_match(F.col("word"), pattern)).select("word", "count")
    if expected is not None:
        want = spark.createDataFrame(expected, "word string, count bigint")
        bags.assert_same_bag(kept, want, ["word", "count"])
    return kept


def word_match_counts(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One row: how many distinct words wholly match ``pattern`` and how many do not."""
    distinct = words.words(_lines(spark, data_dir)).select("word").distinct()
    return words.match_counts(distinct, pattern)


def windowed_word_count(
    spark: SparkSession,
    data_dir: str,
    min_time: dt.datetime | None = None,
    max_time: dt.datetime | None = None,
    window_minutes: int = WINDOW_MINUTES,
    output: str | None = None,
    shards: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Word counts per fixed window after giving every line a random time.

    Each line (each repeated copy too) draws one instant uniformly from
    ``[min_time, max_time)`` (default: now to now + 1 hour, UTC); all its
    words share it.  The draw happens right after the scan, where
    ``rand(seed)`` sees a fixed split and row order, so retries repeat it.
    With ``output`` each window's ``word: n`` lines go to a folder named by
    its UTC bounds, optionally in ``shards`` files.
    """
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    lo = min_time or now
    hi = max_time or lo + dt.timedelta(hours=1)
    lo_ms = int(lo.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    hi_ms = int(hi.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    if hi_ms <= lo_ms:
        raise ValueError("max_time must be after min_time")
    length_ms = window_minutes * 60 * 1000
    drawn = F.lit(lo_ms) + F.floor(F.rand(seed) * F.lit(hi_ms - lo_ms)).cast("long")
    # Draw before any shuffle: rand is seeded per input split and the scan
    # order is fixed, so a retried task draws the same times.
    configure(spark)
    timed = spread(read_table(spark, data_dir, "text_lines").withColumn("line_ms", drawn), "value")
    start_ms = F.col("line_ms") - F.pmod(F.col("line_ms"), F.lit(length_ms))
    windowed = timed.withColumn("window_start", F.timestamp_millis(start_ms))
    counts = words.count_words(words.words(windowed, keep=["window_start"]), by=["window_start"])
    result = counts.select(
        "window_start",
        (F.col("window_start") + F.make_dt_interval(mins=F.lit(window_minutes))).alias("window_end"),
        "word",
        "count",
    )
    if output is not None:
        write_windowed_lines(
            result.withColumn("line", words.count_line(F.col("word"), F.col("count"))),
            output,
            shards=shards,
        )
    return result


def space_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token made by splitting lines at single spaces."""
    tokens = words.space_tokens(_lines(spark, data_dir))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row profiling line lengths (UTF-16 units) and blank lines."""
    return words.profile_lines(_lines(spark, data_dir))


def compare_contents(
    spark: SparkSession, data_dir: str, fail_on_difference: bool = False
) -> DataFrame:
    """Values whose copy counts differ between ``game_lines`` and ``game_messages``.

    With ``fail_on_difference`` the job raises when any row is returned.
    """
    configure(spark)
    left = read_table(spark, data_dir, "game_lines").select("value")
    right = read_table(spark, data_dir, "game_messages").select("value")
    if fail_on_difference:
        bags.assert_same_bag(left, right, ["value"])
    return bags.bag_difference(left, right, ["value"])


def word_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How characteristic each word is of each file: its share there, weighed by its rarity.

    The weight is the word's share of the file's words times the natural
    logarithm of all files over the files that hold the word.
    """
    lines = _lines(spark, data_dir)
    counts = materialize(words.count_words(words.words(lines, keep=["file"]), by=["file"]), "word-counts")
    totals = counts.groupBy("file").agg(F.sum("count").alias("file_words"))
    spread_of_word = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files_with_word"))
    files = read_table(spark, data_dir, "text_lines").select("file").distinct().count()
    share = F.col("count") / F.col("file_words")
    return (
        counts.join(totals, "file")
        .join(spread_of_word, "word")
        .select("file", "word", "count", "files_with_word",
                (share * F.log(F.lit(files) / F.col("files_with_word"))).alias("weight"))
    )


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of neighbouring words of a line, with how much more often it occurs than chance has it.

    ``lift`` is the pair's count times the number of all pairs, over the
    counts of pairs with the same first and with the same second word.
    """
    found = letter_runs(F.col("value"))
    pairs = F.transform(
        F.slice("found", 2, F.greatest(F.size("found") - 1, F.lit(0))),
        lambda word, at: F.struct(F.get("found", at).alias("first_word"), word.alias("second_word")),
    )
    words_of_line = _lines(spark, data_dir).select(found.alias("found")).where(F.size("found") > 1)
    counted = words_of_line.select(F.inline(pairs)).groupBy("first_word", "second_word").agg(F.count("*").alias("count"))
    counts = materialize(counted, "word-pairs")
    total = counts.select(F.sum("count")).scalar()
    firsts = counts.groupBy("first_word").agg(F.sum("count").alias("with_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("count").alias("with_second"))
    by_chance = F.col("with_first").cast("double") * F.col("with_second")
    return (
        counts.join(firsts, "first_word")
        .join(seconds, "second_word")
        .select("first_word", "second_word", "count", (F.col("count").cast("double") * total / by_chance).alias("lift"))
    )
