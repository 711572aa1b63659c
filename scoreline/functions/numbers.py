"""Strict integer parsing: optional sign, ASCII digits, range-checked."""

from __future__ import annotations

from pyspark.sql import Column

SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def parse_int32(col: Column) -> Column:
    """The value as a 32-bit int, or null when it is not a signed ASCII integer in range."""
    return _parse(col, "int")


def parse_int64(col: Column) -> Column:
    """The value as a 64-bit long, or null when it is not a signed ASCII integer in range."""
    return _parse(col, "long")


def _parse(col: Column, type_name: str) -> Column:
    from pyspark.sql import functions as F

    # try_cast alone would accept decimals in some modes; the regex gate keeps
    # only optional-sign digit strings, and try_cast rejects overflow.
    return F.when(col.rlike(SIGNED_DIGITS), col.try_cast(type_name))
