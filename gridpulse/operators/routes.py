"""Routes: the cells a trip's straight line is credited to.

A route is an ``array<long>`` of grid keys computed per row with built-in
higher-order functions (``sequence`` + ``transform``), so no Python runs per
trip. Routes are computed only for clean trips, whose ends lie inside the
city box; their arrays are therefore short (about a hundred cells at most),
and the keys need no clamping.

Two covers exist:

* ``sampled``: the distinct cells of points stepped every 0.005 degrees along
  the line, the metric's historical definition. It skips cells, overshoots
  the end and drops some trips; it is kept because it defines the metric.
* ``exact``: every cell the segment crosses, column by column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.geohash import HALF, H, SIDE, W, key_to_code

STEP = 0.005  # sampling step of the sampled cover, in degrees


def _key_of_point(x: Column, y: Column) -> Column:
    """Grid key of an in-range point (no clamping: route points lie near the city box)."""
    ix = F.floor(x / F.lit(W)) + F.lit(HALF)
    iy = F.floor(y / F.lit(H)) + F.lit(HALF)
    return ix * F.lit(SIDE) + iy


def _sampled_params(pu_lon: Column, pu_lat: Column, do_lon: Column, do_lat: Column, step: float) -> list[Column]:
    """Start, steps and sample count of the sampled cover, as plain columns."""
    s = F.lit(step)
    dx = do_lon - pu_lon
    dy = do_lat - pu_lat
    zero = F.lit(0.0)
    x0 = F.when(dy == zero, F.least(pu_lon, do_lon)).otherwise(pu_lon)
    sy = F.when(dy == zero, zero).otherwise(F.signum(dy) * s)
    sx = F.when(dy == zero, s).when(dx == zero, zero).otherwise(s * dx / F.abs(dy))
    n = (
        F.when((dx == zero) & (dy == zero), F.lit(0))
        .when(dy == zero, F.floor(F.abs(dx) / s) + F.lit(2))
        .when(dx == zero, F.floor(F.abs(dy) / s) + F.lit(2))
        .otherwise(
            F.greatest(
                F.lit(0),
                F.least(F.floor(F.abs(dy) / s) + F.lit(2), F.floor((dx + sy) / sx) + F.lit(1)),
            )
        )
        .cast("int")
    )
    return [x0.alias("_x0"), pu_lat.alias("_y0"), sx.alias("_sx"), sy.alias("_sy"), n.alias("_n")]


def _sampled_keys() -> Column:
    """Distinct keys of the samples ``(x0 + i * sx, y0 + i * sy)``, ``i`` in ``0..n-1``."""
    x0, y0, sx, sy, n = (F.col(c) for c in ("_x0", "_y0", "_sx", "_sy", "_n"))
    points = F.transform(F.sequence(F.lit(0), n - F.lit(1)), lambda i: _key_of_point(x0 + i * sx, y0 + i * sy))
    # sequence(0, -1) is [0, -1], not empty, hence the guard on n.
    return F.when(n > 0, F.array_distinct(points)).otherwise(F.array().cast("array<long>"))


def _exact_params(pu_lon: Column, pu_lat: Column, do_lon: Column, do_lat: Column) -> list[Column]:
    """Segment ends in grid units, ordered west to east, as plain columns."""
    xp, yp = pu_lon / F.lit(W), pu_lat / F.lit(H)
    xd, yd = do_lon / F.lit(W), do_lat / F.lit(H)
    swap = xd < xp
    return [
        F.when(swap, xd).otherwise(xp).alias("_xa"),
        F.when(swap, yd).otherwise(yp).alias("_ya"),
        F.when(swap, xp).otherwise(xd).alias("_xb"),
        F.when(swap, yp).otherwise(yd).alias("_yb"),
    ]


def _exact_keys() -> Column:
    """Keys of every cell the segment crosses, column by column."""
    xa, ya, xb, yb = (F.col(c) for c in ("_xa", "_ya", "_xb", "_yb"))

    def y_at(x: Column) -> Column:
        return ya + (x - xa) * (yb - ya) / (xb - xa)

    def span(c: Column) -> Column:
        cd = c.cast("double")
        y1 = F.when(cd <= xa, ya).otherwise(y_at(cd))
        y2 = F.when(cd + F.lit(1.0) >= xb, yb).otherwise(y_at(cd + F.lit(1.0)))
        return F.struct(c.alias("c"), y1.alias("y1"), y2.alias("y2"))

    def cells(sp: Column) -> Column:
        lo = F.floor(F.least(sp["y1"], sp["y2"]))
        hi = F.floor(F.greatest(sp["y1"], sp["y2"]))
        col_part = (sp["c"] + F.lit(HALF)) * F.lit(SIDE) + F.lit(HALF)
        return F.transform(F.sequence(lo, hi), lambda r: col_part + r)

    spans = F.transform(F.sequence(F.floor(xa), F.floor(xb)), span)
    return F.flatten(F.transform(spans, cells))


def with_route(df: DataFrame, cover: str, name: str = "route", step: float = STEP) -> DataFrame:
    """Add the trip's route as ``array<long>`` of grid keys in column ``name``.

    ``sampled``: distinct cells of the points stepped every ``step`` degrees;
    the sample count is computed first, so a nearly north-south trip never
    builds a long list that is then cut. ``exact``: in grid units, with the
    ends ordered west to east, each column between the end columns holds the
    rows between the floors of the segment clipped to that column, using the
    endpoints' own latitudes in the first and last column.

    The line's parameters become plain columns first, so each lambda body is
    a few arithmetic operations on columns rather than a copy of their
    defining expressions.
    """
    ends = [F.col(c) for c in ("pu_lon", "pu_lat", "do_lon", "do_lat")]
    if cover == "sampled":
        params, keys = _sampled_params(*ends, step=step), _sampled_keys
    elif cover == "exact":
        params, keys = _exact_params(*ends), _exact_keys
    else:
        raise ValueError(f"unknown route cover {cover!r}; use 'sampled' or 'exact'")
    staged = df.select("*", *params)
    names = [c for c in staged.columns if c.startswith("_") and c not in df.columns]
    return staged.withColumn(name, keys()).drop(*names)


def _explode_route(df: DataFrame) -> DataFrame:
    """One row per route key; rows with an empty route disappear.

    ``explode_outer`` plus a filter on the generated key, rather than
    ``explode``: Catalyst infers ``size(route) > 0`` from a plain explode and
    pushes it below the projections, which would inline the whole route (and
    the text parsing beneath it) into a second, interpreted evaluation.
    """
    cols = [c for c in df.columns if c != "route"]
    return df.select(*cols, F.explode_outer("route").alias("cell_key")).filter(F.col("cell_key").isNotNull())


TRIP_ENDS = ["pickup_time", "dropoff_time", "pu_lon", "pu_lat", "do_lon", "do_lat"]


def trip_cells(clean: DataFrame, cover: str = "sampled") -> DataFrame:
    """One row per clean trip and route cell, with the route's size."""
    routed = with_route(clean.select(*TRIP_ENDS), cover).withColumn("n_cells", F.size("route"))
    exploded = _explode_route(routed.select(*TRIP_ENDS, "n_cells", "route"))
    return exploded.select(*TRIP_ENDS, key_to_code("cell_key").alias("cell"), "n_cells")


def trip_cell_keys(clean: DataFrame, cover: str = "sampled", extra: list[str] | None = None) -> DataFrame:
    """Clean trips exploded to (grid key, block time): the duration split evenly over the route.

    ``extra`` columns of the trip are carried along (for calendar slots).
    The route size is taken before the explode, so the array itself is not
    carried past the generator; trips with an empty route give no rows.
    """
    extra = extra or []
    base = clean.select("pickup_time", "dropoff_time", "duration", *extra, "pu_lon", "pu_lat", "do_lon", "do_lat")
    routed = with_route(base, cover).withColumn("n_cells", F.size("route"))
    exploded = _explode_route(routed.select("pickup_time", "dropoff_time", "duration", *extra, "n_cells", "route"))
    return exploded.select(
        "pickup_time",
        "dropoff_time",
        "duration",
        *extra,
        "cell_key",
        "n_cells",
        (F.col("duration") / F.col("n_cells")).alias("block_time"),
    )


def trip_cell_time(clean: DataFrame, cover: str = "sampled") -> DataFrame:
    """One row per clean trip and cell of its route with the trip's block time there."""
    return trip_cell_keys(clean, cover).select(
        "pickup_time",
        "dropoff_time",
        "duration",
        key_to_code("cell_key").alias("cell"),
        "n_cells",
        "block_time",
    )
