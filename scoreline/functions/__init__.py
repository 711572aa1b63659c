"""Column expressions shared by the operators; all are built-in Spark SQL."""

from scoreline.functions.numbers import parse_int32, parse_int64
from scoreline.functions.text import (
    letter_runs,
    strip_control,
    utf16_length,
    whole_match,
)
from scoreline.functions.time import (
    LABEL_FORMAT,
    MAX_MILLIS,
    PACIFIC,
    local_label,
    local_minute_to_millis,
    millis_to_instant,
    window_start_millis,
)

__all__ = [
    "LABEL_FORMAT",
    "MAX_MILLIS",
    "PACIFIC",
    "letter_runs",
    "local_label",
    "local_minute_to_millis",
    "millis_to_instant",
    "parse_int32",
    "parse_int64",
    "strip_control",
    "utf16_length",
    "whole_match",
    "window_start_millis",
]
