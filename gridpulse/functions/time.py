"""Time bucketing and calendar slots as Spark column expressions."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
TEN_MINUTES = 600  # seconds in one arrival batch or event-time window


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: Column | str, seconds: int = TEN_MINUTES) -> Column:
    """Floor a timestamp to an epoch-aligned bucket of ``seconds``."""
    micros = F.unix_micros(_col(ts))
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


#: Epoch milliseconds beyond this, either way, are too far off for a timestamp.
MAX_TIMESTAMP_MS = 9_000_000_000_000_000


def has_window(ms: Column | str) -> Column:
    """Whether a device time fits a timestamp. One that doesn't is valid but belongs to no time window."""
    return _col(ms).between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def ms_bucket_start(ms: Column | str, seconds: int = TEN_MINUTES) -> Column:
    """Floor epoch milliseconds to an epoch-aligned bucket, as a timestamp; null if they don't fit one."""
    m = _col(ms)
    step = F.lit(seconds * 1000)
    return F.when(has_window(m), F.timestamp_millis(m - F.pmod(m, step)))


def epoch_ms(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))


def midnight_utc(day: str | dt.date) -> int:
    """Epoch seconds of 00:00:00 UTC on a ``YYYY-MM-DD`` date."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return calendar.timegm(d.timetuple())


# Calendar units: month 1-12, day of month 1-31, weekday 1 (Monday) to 7, hour 0-23.
SLOT_UNITS = {"m": (1, 12), "md": (1, 31), "wd": (1, 7), "h": (0, 23)}
_SLOT_TEXT = re.compile(r"^([0-9]{1,2})(m|md|wd|h)$")


def parse_slot(slot: str) -> tuple[int, str]:
    """Split slot text such as ``19h`` or ``1wd`` into (number, unit)."""
    m = _SLOT_TEXT.match(slot.strip())
    if not m:
        raise ValueError(f"slot {slot!r} is not a number followed by one of {sorted(SLOT_UNITS)}")
    n, unit = int(m.group(1)), m.group(2)
    lo, hi = SLOT_UNITS[unit]
    if not lo <= n <= hi:
        raise ValueError(f"slot {slot!r}: {unit} must lie in {lo}..{hi}")
    return n, unit


def slot_of(epoch_seconds: Column | str, unit: str) -> Column:
    """The calendar slot of an epoch-second time in UTC, as an int.

    Computed from the epoch number itself, so the session time zone does not
    matter: days since 1970-01-01 (a Thursday) give the weekday and the date.
    """
    if unit not in SLOT_UNITS:
        raise ValueError(f"unknown calendar unit {unit!r}")
    s = _col(epoch_seconds)
    day = F.floor(s / F.lit(86400))
    if unit == "h":
        return F.pmod(F.floor(s / F.lit(3600)), F.lit(24)).cast("int")
    if unit == "wd":
        return (F.pmod(day + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
    date = F.date_from_unix_date(day.cast("int"))
    return F.month(date) if unit == "m" else F.dayofmonth(date)
