"""Drivers' movement from their pings: steps between pings, speed per cell, and how long drivers stay.

A step leads from one ping of a driver to the next, at most a minute later. So
pings can be put in order within 10-minute blocks, as long as each block also
sees the minute before and after it. An id that many devices share is then
split over as many tasks as it has blocks, instead of being sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_MS = 600_000
MAX_GAP_MS = 60_000
MAX_METRES_PER_SECOND = 50.0
EARTH_KM = 6371.0
LAST_MS = 253_402_300_799_999  # the end of the year 9999


def _block(ms: Column) -> Column:
    return ms - F.pmod(ms, F.lit(BLOCK_MS))


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance on a sphere by the haversine formula."""
    a, b = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    h = a * a + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * b * b
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def driver_steps(flow_pings: DataFrame) -> DataFrame:
    """Each ping with the step that leads on from it, if one counts.

    ``flow_pings`` has ``driver_id, lon, lat, ts_ms, cell_key``. Positions off the
    globe and times outside the years 1970 to 9999 are left out, and of a driver's
    pings at one time only the one with the smallest position counts. A step
    counts unless it takes over a minute or is faster than 50 m/s, as between two
    devices with one id. Returns ``driver_id, ts_ms, block, cell_key``, the step's
    ``gap_ms``, ``km`` and ``to_cell`` (null without one), and ``begins``: whether
    no counted step from the same cell leads to the ping.
    """
    usable = flow_pings.filter(
        F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90) & F.col("ts_ms").between(0, LAST_MS)
    )
    near = F.array_distinct(F.array(*(_block(F.col("ts_ms") + d) for d in (-MAX_GAP_MS, 0, MAX_GAP_MS))))
    seen = usable.select("driver_id", "ts_ms", F.struct("lon", "lat", "cell_key").alias("at"), F.explode(near).alias("block"))
    # One shuffle serves the removal of repeats and the order within a block.
    once = seen.repartition("driver_id", "block").groupBy("driver_id", "block", "ts_ms").agg(F.min("at").alias("at"))
    in_order = Window.partitionBy("driver_id", "block").orderBy("ts_ms")
    followed = once.select("*", F.lead(F.struct("ts_ms", "at")).over(in_order).alias("next"))
    km = great_circle_km(F.col("at.lon"), F.col("at.lat"), F.col("next.at.lon"), F.col("next.at.lat"))
    measured = followed.withColumn("gap_ms", F.col("next.ts_ms") - F.col("ts_ms")).withColumn("km", km)
    counts = (F.col("gap_ms") <= MAX_GAP_MS) & (F.col("km") * 1e6 / F.col("gap_ms") <= MAX_METRES_PER_SECOND)
    steps = measured.select(
        "driver_id",
        "ts_ms",
        "block",
        F.col("at.cell_key").alias("cell_key"),
        *(F.when(counts, F.col(c)).alias(name) for c, name in (("gap_ms", "gap_ms"), ("km", "km"), ("next.at.cell_key", "to_cell"))),
    )
    stays = F.coalesce(F.col("to_cell") == F.col("cell_key"), F.lit(False))
    begins = ~F.lag(stays, 1, False).over(in_order)
    return steps.withColumn("begins", begins).filter(_block(F.col("ts_ms")) == F.col("block"))


def cell_speed(steps: DataFrame) -> DataFrame:
    """Total distance over total time of the steps that start in each window and cell, in km/h."""
    per_driver = steps.filter(F.col("gap_ms").isNotNull()).groupBy("block", "cell_key", "driver_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("km").alias("km"), F.sum("gap_ms").alias("ms")
    )
    per_cell = per_driver.groupBy("block", "cell_key").agg(
        F.count(F.lit(1)).alias("n_drivers"), F.sum("n").alias("n_steps"), (F.sum("km") * 3.6e6 / F.sum("ms")).alias("speed_kmh")
    )
    return per_cell.select(F.timestamp_millis("block").alias("window_start"), "cell_key", "n_drivers", "n_steps", "speed_kmh")


def cell_dwell(steps: DataFrame) -> DataFrame:
    """Visits per window and cell, and how long those lasted that ended by driving to another cell.

    A visit's first and last ping meet within their block where they can. Only
    visits that cross a block's edge, at most one per driver and edge, are
    matched over the driver's whole time.
    """
    left_ms = F.when(F.col("to_cell") != F.col("cell_key"), F.col("ts_ms") + F.col("gap_ms"))
    ends = F.col("to_cell").isNull() | (F.col("to_cell") != F.col("cell_key"))
    edges = steps.select("driver_id", "block", "cell_key", "ts_ms", "begins", ends.alias("ends"), left_ms.alias("left_ms"))
    edges = edges.filter(F.col("begins") | F.col("ends"))
    in_block = Window.partitionBy("driver_id", "block").orderBy("ts_ms")
    end = F.struct("ends", "left_ms")
    met = edges.select("*", F.lead(end).over(in_block).alias("next"), F.lag("begins").over(in_block).alias("previous"))
    # Leaves out last pings whose first one was met.
    met = met.filter(F.col("begins") | F.col("previous").isNull())
    closing = F.when(F.col("ends"), end).otherwise(F.col("next"))
    visits = met.select("driver_id", "block", "cell_key", "ts_ms", "begins", F.when(F.col("begins"), closing).alias("end"), "left_ms")
    # A visit with both ends is a group of its own; the open ones of a driver are matched in order.
    over_edges = Window.partitionBy("driver_id", F.when(F.col("end").isNotNull(), F.col("ts_ms"))).orderBy("ts_ms")
    left = F.when(F.col("end").isNotNull(), F.col("end.left_ms")).otherwise(F.lead("left_ms").over(over_edges))
    stays = visits.select("*", (left - F.col("ts_ms")).alias("stay_ms")).filter("begins")
    agg = stays.groupBy("block", "cell_key").agg(
        F.count(F.lit(1)).alias("n_visits"),
        F.count("stay_ms").alias("n_left"),
        (F.avg("stay_ms") / 1000).alias("mean_stay_s"),
        (F.max("stay_ms") / 1000).alias("max_stay_s"),
    )
    return agg.select(F.timestamp_millis("block").alias("window_start"), "cell_key", "n_visits", "n_left", "mean_stay_s", "max_stay_s")
