"""Text expressions: trimming, tokenising and whole-string matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set a Java-style trim removes.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# A word is a maximal run of Unicode letters (general category L).
LETTER_RUN = r"\p{L}+"


def strip_control(col: Column) -> Column:
    """Remove U+0000..U+0020 from both ends (Spark's ``trim`` removes only spaces)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def letter_runs(col: Column, pattern: str = LETTER_RUN) -> Column:
    """Array of the non-empty letter runs of a string, in order."""
    return F.regexp_extract_all(col, F.lit(pattern), 0)


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units; a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("long")


def whole_match(col: Column, pattern: str) -> Column:
    """True when ``pattern`` matches the entire string, not a part of it.

    ``rlike`` searches for a substring and ``$`` accepts a trailing line
    break, so the pattern is anchored with ``\\A`` and ``\\z``.
    """
    return col.rlike(r"\A(?:" + pattern + r")\z")
