"""Live market metrics per cell: supply, demand, their ratio and the flow index.

Batches are 10-minute arrival buckets of ``kafka_ts``, as the live job cut
them; the same functions take any grouping column, so event-time windows and
arrival batches share one definition. Cells stay long grid keys until the
result is spelled, and every metric is a keyed partial-plus-final
aggregation, so a hot cell or a driver id shared by many devices is
pre-aggregated in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.geohash import SIDE, bits_to_key, code_to_bits, grid_key, key_ix, key_iy, key_to_code, legacy_bounds, true_bounds
from gridpulse.functions.time import MINUTE_MS, bucket_start, has_window, ms_bucket_start
from gridpulse.operators.messages import KAFKA_COLUMNS, floor_div, parsed_pings, parsed_requests

ALLOWED_LATENESS_MS = 120_000  # a windowed metric still counts a message until 2 minutes after the window


def ping_cells(pings: DataFrame) -> DataFrame:
    """Parsed pings (``ping_message_parse`` rows) tagged with their grid key."""
    return pings.withColumn("cell_key", grid_key("lon", "lat"))


def spell(df: DataFrame, key: str = "cell_key", name: str = "cell") -> DataFrame:
    """Replace the grid key column with the 6-character geohash, in place."""
    cols = [key_to_code(key).alias(name) if c == key else F.col(c) for c in df.columns]
    return df.select(*cols)


def with_batch(df: DataFrame, ts: str = "kafka_ts") -> DataFrame:
    return df.withColumn("batch_start", bucket_start(ts))


def supply_by(pings_cells: DataFrame, by: list[str]) -> DataFrame:
    """Pings per cell: every message valid for supply, not distinct drivers."""
    return pings_cells.groupBy(*by, "cell_key").agg(F.count(F.lit(1)).alias("supply"))


def demand_by(request_cells: DataFrame, by: list[str]) -> DataFrame:
    return request_cells.groupBy(*by, "cell_key").agg(F.count(F.lit(1)).alias("demand"))


def ratio_value(supply: Column, demand: Column) -> Column:
    """supply / demand when both are positive, supply when demand is 0, 0.0 when supply is 0."""
    return (
        F.when((supply > 0) & (demand > 0), supply / demand)
        .when(demand == 0, supply.cast("double"))
        .otherwise(F.lit(0.0))
    )


def supply_demand_by(pings_cells: DataFrame, request_cells: DataFrame, by: list[str]) -> DataFrame:
    """Full outer combination of supply and demand per cell, in one shuffle.

    Both sides are tagged and unioned, then grouped once; this equals a full
    outer join of the two counts with missing counts 0, without shuffling
    three times.
    """
    sides = pings_cells.select(*by, "cell_key", F.lit(1).alias("s"), F.lit(0).alias("d")).unionByName(
        request_cells.select(*by, "cell_key", F.lit(0).alias("s"), F.lit(1).alias("d"))
    )
    agg = sides.groupBy(*by, "cell_key").agg(
        F.sum("s").cast("long").alias("supply"), F.sum("d").cast("long").alias("demand")
    )
    return agg.withColumn("ratio", ratio_value(F.col("supply"), F.col("demand")))


def driver_minute_pings_by(flow_pings: DataFrame, by: list[str]) -> DataFrame:
    """Pings per cell, driver and device minute."""
    with_minute = flow_pings.withColumn("minute", floor_div(F.col("ts_ms"), MINUTE_MS))
    return with_minute.groupBy(*by, "cell_key", "driver_id", "minute").agg(F.count(F.lit(1)).alias("n_pings"))


def driver_cell_rate_by(minute_pings: DataFrame, by: list[str]) -> DataFrame:
    """Per driver and cell: active minutes, pings and pings per active minute."""
    agg = minute_pings.groupBy(*by, "cell_key", "driver_id").agg(
        F.count(F.lit(1)).alias("n_minutes"), F.sum("n_pings").cast("long").alias("n_pings")
    )
    return agg.withColumn("rate", F.col("n_pings") / F.col("n_minutes"))


def flow_index_by(rates: DataFrame, by: list[str]) -> DataFrame:
    """``drivers / sum(rate)``: the reciprocal of the mean pings-per-minute rate."""
    agg = rates.groupBy(*by, "cell_key").agg(
        F.count(F.lit(1)).alias("n_drivers"),
        F.sum("n_pings").cast("long").alias("n_pings"),
        F.sum("rate").alias("sum_rate"),
    )
    return agg.withColumn("flow_index", F.col("n_drivers") / F.col("sum_rate"))


def nearby_supply(ratios: DataFrame, by: list[str]) -> DataFrame:
    """Cells short of drivers with the supply and demand of the up to eight cells around them.

    Each cell hands its counts to its neighbours, which sum them: one shuffle of
    small rows instead of a join. ``area_ratio`` is over the cell and its
    neighbours; ``is_local`` tells that these together have enough drivers.
    """
    offsets = F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1))))
    x, y = key_ix("cell_key") + F.col("o.x"), key_iy("cell_key") + F.col("o.y")
    own = (F.col("o.x") == 0) & (F.col("o.y") == 0)
    given = ratios.select("*", offsets.alias("o")).filter(x.between(0, SIDE - 1) & y.between(0, SIDE - 1))
    given = given.select(*by, (x * SIDE + y).alias("cell_key"), own.alias("own"), "supply", "demand")
    agg = given.groupBy(*by, "cell_key").agg(
        *(F.sum(F.when(F.col("own"), F.col(c))).alias(c) for c in ("supply", "demand")),
        *(F.coalesce(F.sum(F.when(~F.col("own"), F.col(c))), F.lit(0)).alias(f"nearby_{c}") for c in ("supply", "demand")),
    )
    supply, demand = F.col("supply") + F.col("nearby_supply"), F.col("demand") + F.col("nearby_demand")
    short = agg.filter((F.col("demand") > 0) & (ratio_value(F.col("supply"), F.col("demand")) < 1))
    return short.withColumn("area_ratio", supply / demand).withColumn("is_local", supply >= demand)


def live_opacity(value: Column) -> Column:
    """Darker where the live value is lower: 0.01 above 1, 0.99 at 0, else 1 - value."""
    return F.when(value > 1, F.lit(0.01)).when(value == 0, F.lit(0.99)).otherwise(F.lit(1.0) - value)


def cell_rectangles(cells: DataFrame, legacy: bool = False) -> DataFrame:
    """Bounds of each distinct cell key: the true cell, or the original viewer's fixed box."""
    distinct = cells.select("cell_key").distinct()
    bounds = legacy_bounds("cell_key") if legacy else true_bounds("cell_key")
    return distinct.select(key_to_code("cell_key").alias("cell"), *bounds)


def with_bounds(df: DataFrame, cell: str = "cell") -> DataFrame:
    """The rows with the true bounds of their cell; each code is decoded once, into columns of its own."""
    keyed = df.withColumn("_bits", code_to_bits(cell)).withColumn("_key", bits_to_key("_bits"))
    return keyed.select(*df.columns, *true_bounds("_key"))


def message_status_counts(driver_messages: DataFrame, request_messages: DataFrame) -> DataFrame:
    """Per topic and arrival batch: all messages, the malformed ones and the driver messages usable only for supply."""
    d = parsed_pings(driver_messages).select("topic", "kafka_ts", "status")
    r = parsed_requests(request_messages).select("topic", "kafka_ts", "status")
    both = with_batch(d.unionByName(r))
    return both.groupBy("topic", "batch_start").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("status") == "malformed", 1)).alias("n_malformed"),
        F.count(F.when(F.col("status") == "coords_only", 1)).alias("n_supply_only"),
    )


def duplicate_messages(driver_messages: DataFrame, request_messages: DataFrame) -> DataFrame:
    """Groups of messages of one topic with the exact same non-empty value."""
    cols = ["topic", "value", "kafka_ts", "kafka_partition"]
    both = driver_messages.select(*cols).unionByName(request_messages.select(*cols))
    both = both.filter(F.col("value").isNotNull() & (F.col("value") != ""))
    agg = both.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"),
        F.size(F.collect_set("kafka_partition")).cast("long").alias("n_partitions"),
    )
    return agg.filter(F.col("n_copies") > 1)


def late_ping_report(flow_pings: DataFrame, lateness_ms: int = ALLOWED_LATENESS_MS) -> DataFrame:
    """Per event-time window: pings, those arriving after the window end plus the lateness, and the worst miss."""
    window_ms = 600_000
    start_ms = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(window_ms))
    deadline_us = (start_ms + F.lit(window_ms + lateness_ms)) * F.lit(1000)
    miss_us = F.unix_micros("kafka_ts") - deadline_us
    staged = flow_pings.filter(has_window("ts_ms")).select(ms_bucket_start("ts_ms").alias("window_start"), miss_us.alias("miss_us"))
    late = F.col("miss_us") >= 0
    return staged.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(F.when(late, floor_div(F.col("miss_us"), 1000))).alias("max_late_ms"),
    )


__all__ = [
    "KAFKA_COLUMNS",
    "ping_cells",
    "spell",
    "with_batch",
    "supply_by",
    "demand_by",
    "supply_demand_by",
    "driver_minute_pings_by",
    "driver_cell_rate_by",
    "flow_index_by",
    "nearby_supply",
    "live_opacity",
    "cell_rectangles",
    "with_bounds",
    "message_status_counts",
    "duplicate_messages",
    "late_ping_report",
]
