"""Geohash grid as Spark column expressions.

The grid bisects each axis 15 times, giving 32768 columns of width ``W`` degrees
and 32768 rows of height ``H`` degrees. A cell is addressed three ways:

* ``ix``/``iy``: column and row indexes, 0..32767, clamped at the edges;
* the grid key ``ix * 32768 + iy``: a ``LongType`` used inside plans, because
  grouping and distinct on a long is cheaper than on a string;
* the 6-character geohash: 30 interleaved bits (longitude bits on the odd
  positions) written in base 32, used only in results.

Every function here returns a ``Column`` built from built-in expressions, so
it runs inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 15
SIDE = 1 << BITS  # cells per axis
HALF = SIDE >> 1  # index of the cell whose lower edge is 0 degrees
W = 360.0 / SIDE  # cell width in degrees of longitude
H = 180.0 / SIDE  # cell height in degrees of latitude

# Geohash base-32 alphabet: digits, then the lower-case letters without a, i, l and o.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# Spark's conv() writes base-32 digits above 9 as these upper-case letters.
CONV_DIGITS = "ABCDEFGHIJKLMNOPQRSTUV"
CODE_PATTERN = "^[0-9b-hjkmnp-z]{6}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _index(v: Column, step: float) -> Column:
    """Clamped axis index; null for null or NaN input."""
    # Clamp in grid units before floor(), so huge values cannot overflow a long.
    units = F.least(F.greatest(v / F.lit(step), F.lit(float(-HALF))), F.lit(float(HALF - 1)))
    return F.when(v.isNotNull() & ~F.isnan(v), F.floor(units) + F.lit(HALF))


def lon_index(lon: Column | str) -> Column:
    return _index(_col(lon), W)


def lat_index(lat: Column | str) -> Column:
    return _index(_col(lat), H)


def grid_key(lon: Column | str, lat: Column | str) -> Column:
    """``ix * 32768 + iy`` of the cell holding (lon, lat)."""
    return lon_index(lon) * F.lit(SIDE) + lat_index(lat)


def key_ix(key: Column | str) -> Column:
    return F.shiftright(_col(key), BITS)


def key_iy(key: Column | str) -> Column:
    return _col(key).bitwiseAND(F.lit(SIDE - 1))


def _spread(v: Column) -> Column:
    """Move bit k of a 15-bit value to bit 2k (Morton spreading)."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        v = F.shiftleft(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask))
    return v


def _compact(v: Column) -> Column:
    """Inverse of ``_spread``: gather bits 0, 2, 4, ... into a 15-bit value."""
    v = v.bitwiseAND(F.lit(0x55555555))
    for shift, mask in ((1, 0x33333333), (2, 0x0F0F0F0F), (4, 0x00FF00FF), (8, 0x0000FFFF)):
        v = F.shiftright(v, shift).bitwiseOR(v).bitwiseAND(F.lit(mask))
    return v


def key_bits(key: Column | str) -> Column:
    """The 30 interleaved bits of a grid key, longitude first: they order cells as their codes sort."""
    k = _col(key)
    return F.shiftleft(_spread(key_ix(k)), 1).bitwiseOR(_spread(key_iy(k)))


def bits_to_code(bits: Column | str) -> Column:
    """Spell 30 interleaved cell bits as the 6-character geohash."""
    b = _col(bits)
    text = F.lpad(F.conv(b.cast("string"), 10, 32), 6, "0")
    return F.when(b.isNotNull(), F.translate(text, CONV_DIGITS, ALPHABET[10:]))


def key_to_code(key: Column | str) -> Column:
    """Spell a grid key as its 6-character geohash."""
    return bits_to_code(key_bits(key))


def cell_code(lon: Column | str, lat: Column | str) -> Column:
    """6-character geohash of (lon, lat); null when either is null or NaN."""
    return key_to_code(grid_key(lon, lat))


def code_to_bits(code: Column | str) -> Column:
    """The 30 interleaved bits of a geohash; null unless the code is 6 valid lower-case characters."""
    c = _col(code)
    return F.when(c.rlike(CODE_PATTERN), F.conv(F.translate(c, ALPHABET[10:], CONV_DIGITS), 32, 10).cast("long"))


def bits_to_key(bits: Column | str) -> Column:
    """Grid key of 30 interleaved cell bits. Mentions them many times: pass a column, not a long expression."""
    b = _col(bits)
    return _compact(F.shiftright(b, 1)) * F.lit(SIDE) + _compact(b)


def code_to_key(code: Column | str) -> Column:
    """Grid key of a geohash; null unless the code is 6 valid lower-case characters."""
    return bits_to_key(code_to_bits(code))


def west_of(key: Column | str) -> Column:
    """Lower longitude edge of a cell: the corner the original decoder returns."""
    return (key_ix(_col(key)) - F.lit(HALF)).cast("double") * F.lit(W)


def south_of(key: Column | str) -> Column:
    """Lower latitude edge of a cell."""
    return (key_iy(_col(key)) - F.lit(HALF)).cast("double") * F.lit(H)


def true_bounds(key: Column | str) -> list[Column]:
    """north, south, east and west of the cell, in that order and so named."""
    west = west_of(key)
    south = south_of(key)
    return [
        (south + F.lit(H)).alias("north"),
        south.alias("south"),
        (west + F.lit(W)).alias("east"),
        west.alias("west"),
    ]


# Half-height and half-width of the fixed box the original viewer drew around
# each cell's south-west corner.
LEGACY_HALF_HEIGHT = 0.00275
LEGACY_HALF_WIDTH = 0.0055


def legacy_bounds(key: Column | str) -> list[Column]:
    """The original viewer's box: fixed size, centred on the south-west corner."""
    west = west_of(key)
    south = south_of(key)
    return [
        (south + F.lit(LEGACY_HALF_HEIGHT)).alias("north"),
        (south - F.lit(LEGACY_HALF_HEIGHT)).alias("south"),
        (west + F.lit(LEGACY_HALF_WIDTH)).alias("east"),
        (west - F.lit(LEGACY_HALF_WIDTH)).alias("west"),
    ]
