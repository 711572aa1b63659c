"""Bag (multiset) comparison of two frames with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BagsDiffer(AssertionError):
    """Two collections that should hold the same rows do not."""


def bag_difference(left: DataFrame, right: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct row whose copy count differs between the two sides.

    ``side`` is ``left`` when the left holds more copies, else ``right``;
    ``copies`` is the absolute difference.  Each side is counted by a
    partially aggregated ``groupBy``, so a value repeated on every row costs
    one row per task before the shuffle.
    """
    columns = columns or left.columns
    tagged = left.select(*columns, F.lit(1).alias("_n")).unionByName(
        right.select(*columns, F.lit(-1).alias("_n"))
    )
    diff = tagged.groupBy(*columns).agg(F.sum("_n").alias("_delta")).where(F.col("_delta") != 0)
    return diff.select(
        F.when(F.col("_delta") > 0, F.lit("left")).otherwise(F.lit("right")).alias("side"),
        *columns,
        F.abs(F.col("_delta")).cast("long").alias("copies"),
    )


def assert_same_bag(left: DataFrame, right: DataFrame, columns: list[str] | None = None) -> None:
    """Raise :class:`BagsDiffer`, listing a few differences, unless the bags are equal."""
    diff = bag_difference(left, right, columns)
    sample = diff.limit(20).collect()
    if sample:
        raise BagsDiffer(f"collections differ, e.g. {[tuple(r) for r in sample]}")
