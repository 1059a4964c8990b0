"""Strict text-to-value parsing as Spark column expressions.

Raw trip rows and message values are text produced by many app versions and
exporters. These helpers turn a field into a typed value or null, never
raising, so one bad row cannot fail a job even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one point,
# optional exponent. NaN, infinities and hexadecimal text do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# The characters those patterns allow, and the white space that ``\s`` matches.
DECIMAL_CHARS = "0123456789+-.eE"
INTEGER_CHARS = "0123456789+-"
WHITE_SPACE = " \t\n\x0b\f\r"
# Exactly yyyy-MM-dd HH:mm:ss: two-digit fields and a single space.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATETIME_LAYOUT = "dddd-dd-dd dd:dd:dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def _only(t: Column, chars: str) -> Column:
    """True when ``t`` holds nothing but ``chars``: a character scan, no regular expression."""
    return F.translate(t, chars, "") == F.lit("")


def plain_double(text: Column | str) -> Column:
    """A finite double from plain decimal text (``DECIMAL_PATTERN``), after trimming; else null.

    Text made only of digits, signs, points and exponent letters parses as
    a double exactly when it matches the pattern, so the character check
    plus ``try_cast`` stands in for the regular expression at a fraction of
    its cost; numbers too large for a double are rejected as infinite.
    """
    t = strip_space(text)
    value = t.try_cast("double")
    return F.when(_only(t, DECIMAL_CHARS) & (F.abs(value) < F.lit(float("inf"))), value)


def int32(text: Column | str) -> Column:
    """A signed 32-bit integer from decimal text (``INTEGER_PATTERN``), after trimming; else null."""
    t = strip_space(text)
    return F.when(_only(t, INTEGER_CHARS), t.try_cast("int"))


def int64(text: Column | str) -> Column:
    """A signed 64-bit integer from decimal text (``INTEGER_PATTERN``), after trimming; else null."""
    t = strip_space(text)
    return F.when(_only(t, INTEGER_CHARS), t.try_cast("long"))


def utc_epoch_seconds(text: Column | str) -> Column:
    """Epoch seconds of text written exactly as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Other layouts and impossible dates or times (Feb 31, hour 24) give null.
    The explicit ``+00:00`` offset makes the result independent of the
    session time zone.
    """
    t = _col(text)
    ts = F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    # The layout of DATETIME_PATTERN, checked by mapping every digit to "d".
    layout = F.translate(t, "0123456789", "dddddddddd") == F.lit(DATETIME_LAYOUT)
    return F.when(layout, F.unix_seconds(ts))


def field(parts: Column, i: int) -> Column:
    """Zero-based element of a split array, null when absent."""
    return F.get(parts, i)
