"""DuckDB expression builders for the checking SQL kept beside each query.

Each query that can state its result in SQL has a top-level ``*_SQL``
constant, written for DuckDB over views named like the tables. These
builders spell the shared pieces (strict parsing, the geohash grid, time
buckets) once, with the same order of floating-point operations as the
Spark expressions, so both engines agree to the last bit.
"""

from __future__ import annotations

from gridpulse.functions.geohash import ALPHABET, HALF, H, SIDE, W
from gridpulse.functions.parse import DECIMAL_PATTERN, INTEGER_PATTERN

_DEC = DECIMAL_PATTERN.strip("^$")
_INT = INTEGER_PATTERN.strip("^$")


def trimmed(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def double(x: str) -> str:
    t = trimmed(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_DEC}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def int32(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_INT}') THEN TRY_CAST({t} AS INTEGER) END)"


def int64(x: str) -> str:
    t = trimmed(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_INT}') THEN TRY_CAST({t} AS BIGINT) END)"


def epoch_seconds(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(epoch(try_strptime({x}, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END)"
    )


def ix(lon: str) -> str:
    return f"(CAST(floor(LEAST(GREATEST(({lon}) / {W!r}, {-HALF}.0), {HALF - 1}.0)) AS BIGINT) + {HALF})"


def iy(lat: str) -> str:
    return f"(CAST(floor(LEAST(GREATEST(({lat}) / {H!r}, {-HALF}.0), {HALF - 1}.0)) AS BIGINT) + {HALF})"


def key(lon: str, lat: str) -> str:
    """Grid key ``ix * 32768 + iy``; null when a coordinate is null or NaN."""
    return f"(CASE WHEN NOT isnan({lon}) AND NOT isnan({lat}) THEN {ix(lon)} * {SIDE} + {iy(lat)} END)"


def _spread(v: str) -> str:
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        v = f"((({v}) << {shift}) | ({v})) & {mask}"
    return f"({v})"


def key_code(k: str) -> str:
    """6-character geohash of a grid key."""
    bits = f"(({_spread(f'(({k}) >> 15)')} << 1) | {_spread(f'(({k}) & {SIDE - 1})')})"
    digits = [f"substr('{ALPHABET}', CAST(((({bits}) >> {5 * d}) & 31) + 1 AS INTEGER), 1)" for d in range(5, -1, -1)]
    return "(" + " || ".join(digits) + ")"


def cell(lon: str, lat: str) -> str:
    return key_code(key(lon, lat))


def code_valid(code: str) -> str:
    return f"regexp_full_match({code}, '[0-9b-hjkmnp-z]{{6}}')"


def code_bits(code: str) -> str:
    """30-bit number of a valid geohash (caller checks validity)."""
    terms = [f"(CAST(strpos('{ALPHABET}', substr({code}, {i + 1}, 1)) - 1 AS BIGINT) << {5 * (5 - i)})" for i in range(6)]
    return "(" + " | ".join(terms) + ")"


def _compact(v: str) -> str:
    v = f"(({v}) & {0x55555555})"
    for shift, mask in ((1, 0x33333333), (2, 0x0F0F0F0F), (4, 0x00FF00FF), (8, 0x0000FFFF)):
        v = f"(((({v}) >> {shift}) | ({v})) & {mask})"
    return v


def code_ix(code: str) -> str:
    return _compact(f"({code_bits(code)} >> 1)")


def code_iy(code: str) -> str:
    return _compact(code_bits(code))


def west(code: str) -> str:
    return f"(CAST({code_ix(code)} - {HALF} AS DOUBLE) * {W!r})"


def south(code: str) -> str:
    return f"(CAST({code_iy(code)} - {HALF} AS DOUBLE) * {H!r})"


def bounds(code: str) -> str:
    """north, south, east, west of a cell given by its code."""
    s, w = south(code), west(code)
    return f"{s} + {H!r} AS north, {s} AS south, {w} + {W!r} AS east, {w} AS west"


def bucket10(ts: str) -> str:
    """Epoch-aligned 10-minute floor of a TIMESTAMPTZ, as a naive UTC timestamp."""
    return f"(make_timestamp(CAST(floor(epoch_us({ts}) / 600000000) AS BIGINT) * 600000000) )"


def ms_bucket10(ms: str) -> str:
    return f"make_timestamp((({ms}) - (((({ms}) % 600000) + 600000) % 600000)) * 1000)"


def utc(ts: str) -> str:
    """A TIMESTAMPTZ as a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({ts}))"
