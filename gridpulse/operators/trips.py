"""Trip parsing, cleaning and quarantine.

The congestion metric only uses trips that parse, last at least five seconds,
fall strictly inside the period and start and end strictly inside the city
box. ``trip_clean`` keeps those rows; ``trip_rejects`` keeps every other raw
row with the first rule it fails, so the two account for the input exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.parse import plain_double, utc_epoch_seconds
from gridpulse.functions.time import midnight_utc, parse_slot, slot_of


@dataclass(frozen=True)
class BBox:
    """An open box: both bounds exclusive."""

    west: float
    east: float
    south: float
    north: float


# The city box of the trip exports: longitude and latitude bounds of New York City.
NYC = BBox(west=-74.262611, east=-73.694086, south=40.492765, north=40.920628)
MIN_DURATION_S = 5

NORMALIZED = [
    "pickup_time",
    "dropoff_time",
    "pu_lon",
    "pu_lat",
    "do_lon",
    "do_lat",
    "payment_type",
    "trip_distance",
    "source_file",
]
CLEAN = [
    "pickup_time",
    "dropoff_time",
    "duration",
    "pu_lon",
    "pu_lat",
    "do_lon",
    "do_lat",
    "payment_type",
    "trip_distance",
    "source_file",
]
RAW_PASS_THROUGH = [
    "source_file",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]


def _parsed_columns() -> list[Column]:
    return [
        utc_epoch_seconds("tpep_pickup_datetime").alias("pickup_time"),
        utc_epoch_seconds("tpep_dropoff_datetime").alias("dropoff_time"),
        plain_double("pickup_longitude").alias("pu_lon"),
        plain_double("pickup_latitude").alias("pu_lat"),
        plain_double("dropoff_longitude").alias("do_lon"),
        plain_double("dropoff_latitude").alias("do_lat"),
    ]


def trip_normalize(raw: DataFrame) -> DataFrame:
    """Epoch-second times and double coordinates; bad text becomes null."""
    return raw.select(*_parsed_columns(), "payment_type", "trip_distance", "source_file")


def _inside(lon: Column, lat: Column, box: BBox) -> Column:
    return (lon > box.west) & (lon < box.east) & (lat > box.south) & (lat < box.north)


def reject_reason(start: str, end: str, box: BBox = NYC, min_duration: int = MIN_DURATION_S) -> Column:
    """First failing rule of a normalized trip row, or null for a clean trip."""
    parsed = F.col("pickup_time").isNotNull() & F.col("dropoff_time").isNotNull()
    for c in ("pu_lon", "pu_lat", "do_lon", "do_lat"):
        parsed = parsed & F.col(c).isNotNull()
    duration = F.col("dropoff_time") - F.col("pickup_time")
    in_period = (F.col("pickup_time") > F.lit(midnight_utc(start))) & (
        F.col("dropoff_time") < F.lit(midnight_utc(end))
    )
    in_area = _inside(F.col("pu_lon"), F.col("pu_lat"), box) & _inside(F.col("do_lon"), F.col("do_lat"), box)
    return (
        F.when(~parsed, F.lit("unparsable"))
        .when(duration < F.lit(min_duration), F.lit("too_short"))
        .when(~in_period, F.lit("out_of_period"))
        .when(~in_area, F.lit("out_of_area"))
    )


def trip_clean(
    trips: DataFrame, start: str, end: str, box: BBox = NYC, min_duration: int = MIN_DURATION_S
) -> DataFrame:
    """Normalized trips the congestion metric uses, with their duration.

    Written as plain comparisons so that Catalyst can push the period and box
    bounds into a Parquet scan of already-typed trips.
    """
    duration = F.col("dropoff_time") - F.col("pickup_time")
    keep = (
        (duration >= F.lit(min_duration))
        & (F.col("pickup_time") > F.lit(midnight_utc(start)))
        & (F.col("dropoff_time") < F.lit(midnight_utc(end)))
        & _inside(F.col("pu_lon"), F.col("pu_lat"), box)
        & _inside(F.col("do_lon"), F.col("do_lat"), box)
    )
    return trips.filter(keep).select(
        "pickup_time",
        "dropoff_time",
        duration.alias("duration"),
        "pu_lon",
        "pu_lat",
        "do_lon",
        "do_lat",
        "payment_type",
        "trip_distance",
        "source_file",
    )


def trip_rejects(raw: DataFrame, start: str, end: str, box: BBox = NYC, min_duration: int = MIN_DURATION_S) -> DataFrame:
    """Every raw row that is not a clean trip, verbatim, with its first failing rule."""
    typed = raw.select(*RAW_PASS_THROUGH, *_parsed_columns())
    return (
        typed.withColumn("reason", reject_reason(start, end, box, min_duration))
        .filter(F.col("reason").isNotNull())
        .select(*RAW_PASS_THROUGH, "reason")
    )


def trip_calendar_slice(clean: DataFrame, slot: str) -> DataFrame:
    """Clean trips whose UTC pickup falls in one recurring slot such as ``19h`` or ``1wd``."""
    n, unit = parse_slot(slot)
    return clean.filter(slot_of("pickup_time", unit) == F.lit(n))


def trip_quality_by_file(raw: DataFrame, start: str, end: str, box: BBox = NYC) -> DataFrame:
    """Per export file: clean rows, rejects by reason, exact repeats and rows filed under another month.

    Rows are first grouped by all their columns (nulls equal), so each
    distinct raw row is classified once and weighted by its count; the
    partial aggregation absorbs heavily repeated rows before the shuffle.
    """
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    typed = distinct_rows.select("source_file", "n", *_parsed_columns())
    reason = reject_reason(start, end, box)
    file_month = F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2})", 1)
    pickup_date = F.date_from_unix_date(F.floor(F.col("pickup_time") / F.lit(86400)).cast("int"))
    pickup_month = F.format_string("%04d-%02d", F.year(pickup_date), F.month(pickup_date))
    other_month = F.col("pickup_time").isNotNull() & (pickup_month != file_month)
    classified = typed.select("source_file", "n", reason.alias("reason"), other_month.alias("other_month"))

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    r = F.col("reason")
    return classified.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("n_rows"),
        weighted(r.isNull()).alias("n_clean"),
        weighted(r == "unparsable").alias("n_unparsable"),
        weighted(r == "too_short").alias("n_too_short"),
        weighted(r == "out_of_period").alias("n_out_of_period"),
        weighted(r == "out_of_area").alias("n_out_of_area"),
        F.sum(F.col("n") - F.lit(1)).cast("long").alias("n_repeats"),
        weighted(F.col("other_month")).alias("n_other_month"),
    )
