"""Event-time expressions: instants, epoch-aligned windows and local labels."""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone and format of human-readable times in reports and tables.
PACIFIC = "America/Los_Angeles"
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Format of time-range parameters given as local minutes.
MINUTE_FORMAT = "%Y-%m-%d-%H-%M"

# Largest magnitude of epoch milliseconds whose microseconds fit a timestamp.
MAX_MILLIS = (2**63 - 1) // 1000


def millis_to_instant(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null where the value cannot be one."""
    return F.when(ms.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(ms))


def window_start_millis(ms: Column, length_ms: int) -> Column:
    """Start of the half-open, epoch-aligned window of ``length_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(length_ms))


def local_label(ts: Column, tz: str = PACIFIC, fmt: str = LABEL_FORMAT) -> Column:
    """Render an instant as local wall time (needs a UTC session).

    Null within a day of the first and last timestamp, where no timestamp can
    hold the local time.
    """
    day_ms = 24 * 60 * 60 * 1000
    held = F.unix_millis(ts).between(day_ms - MAX_MILLIS, MAX_MILLIS - day_ms)
    return F.when(held, F.date_format(F.from_utc_timestamp(ts, tz), fmt))


def local_minute_to_millis(text: str, tz: str = PACIFIC) -> int:
    """Parse ``yyyy-MM-dd-HH-mm`` local time to epoch milliseconds.

    In the repeated hour when clocks go back the earlier instant is taken.
    """
    local = datetime.strptime(text, MINUTE_FORMAT).replace(tzinfo=ZoneInfo(tz), fold=0)
    return int(local.timestamp()) * 1000
