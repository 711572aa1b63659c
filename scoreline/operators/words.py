"""Word and token counting over lines of text.

A word is a maximal run of Unicode letters; everything else separates words.
Counting is a built-in ``groupBy().count()``, so frequent words are combined
on the map side and only one partial row per task and word is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.functions import letter_runs, strip_control, utf16_length, whole_match


def words(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence, case and form preserved."""
    return lines.select(*(keep or []), F.explode(letter_runs(F.col(value))).alias("word"))


def count_words(word_rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per distinct word (and extra grouping columns)."""
    return word_rows.groupBy(*(by or []), "word").agg(F.count(F.lit(1)).alias("count"))


def count_line(word: Column, count: Column) -> Column:
    """``word: n``"""
    return F.concat(word, F.lit(": "), count.cast("string"))


def line_metrics(value: Column) -> list[Column]:
    """Line-length distribution (UTF-16 units) and blank-line count, as aggregates."""
    length = utf16_length(value)
    return [
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(length), F.lit(0)).cast("long").alias("total_length"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        (F.sum(length) / F.count(F.lit(1))).cast("double").alias("mean_length"),
        F.count_if(strip_control(value) == F.lit("")).alias("blank_lines"),
    ]


def profile_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row: lines, total/min/max/mean length and blank lines."""
    return lines.agg(*line_metrics(F.col(value)))


def space_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per token of each line split at every single space."""
    return lines.select(F.explode(F.split(F.col(value), " ", -1)).alias("token"))


def match_counts(counts: DataFrame, pattern: str) -> DataFrame:
    """Distinct words that wholly match and do not match ``pattern``."""
    matched = whole_match(F.col("word"), pattern)
    return counts.agg(
        F.lit(pattern).alias("pattern"),
        F.count_if(matched).alias("matched_words"),
        F.count_if(~matched).alias("unmatched_words"),
    )
