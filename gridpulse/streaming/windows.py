"""Event-time windowed live metrics: each 10-minute window emitted once, when final.

A message counts for its window only if it arrives (``kafka_ts``) before the
window's end plus the allowed lateness (2 minutes by default). That rule is
applied row by row, so the counts do not depend on how the stream is cut
into micro-batches. The watermark only decides when a window's state can be
emitted and dropped. Only the given clock moves it: the wall clock of a live
job, or the heartbeats of a replay. So no message, however wrong the times it
carries, drops another one. Without a clock, arrival times move it. It is delayed by ``arrival_skew``, the most
that one partition may lag behind another. Heartbeats advance it on a quiet
stream and close the last windows at the end of a replay; clock rows never
count. Heartbeats are
dropped only by filters on aggregated counts: Catalyst pushes a filter on a
grouping key below the watermark, where it would hide the heartbeat from it.

The flow index is three chained stateful aggregations (per minute, per
driver, per cell), so no group ever collects a list of values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpulse.functions.time import MINUTE_MS, bucket_start, has_window
from gridpulse.operators.market import ALLOWED_LATENESS_MS, ping_cells, ratio_value, spell
from gridpulse.operators.messages import floor_div, ping_message_parse, request_message_parse
from gridpulse.functions.geohash import grid_key

WINDOW_MS = 600_000
WINDOW_COLUMNS = ["deadline", "window_start", "kafka_ts", "cell_key", "driver_id", "minute", "side", "beat"]


def _windowed(df: DataFrame, time_ms, lateness_ms: int) -> DataFrame:
    start_ms = time_ms - F.pmod(time_ms, F.lit(WINDOW_MS))
    return df.withColumn("window_start", F.timestamp_millis(start_ms)).withColumn(
        "deadline", F.timestamp_millis(start_ms + F.lit(WINDOW_MS + lateness_ms))
    )


def _flow_rows(messages: DataFrame, lateness_ms: int) -> DataFrame:
    p = ping_cells(ping_message_parse(messages)).filter(F.col("for_flow") & has_window("ts_ms"))
    p = p.withColumn("minute", floor_div(F.col("ts_ms"), MINUTE_MS)).withColumn("side", F.lit(0))
    return _windowed(p, F.col("ts_ms"), lateness_ms).withColumn("beat", F.lit(False)).select(*WINDOW_COLUMNS)


def _request_rows(messages: DataFrame, lateness_ms: int) -> DataFrame:
    r = request_message_parse(messages).withColumn("cell_key", grid_key("lon", "lat"))
    r = r.select(
        "kafka_ts",
        "cell_key",
        F.lit(None).cast("int").alias("driver_id"),
        F.lit(None).cast("long").alias("minute"),
        F.lit(1).alias("side"),
    )
    return _windowed(r, F.unix_millis("kafka_ts"), lateness_ms).withColumn("beat", F.lit(False)).select(*WINDOW_COLUMNS)


def _beat_rows(clock: DataFrame) -> DataFrame:
    t = F.col("heartbeat_ts")
    return clock.select(
        t.alias("deadline"),
        t.alias("window_start"),
        t.alias("kafka_ts"),
        F.lit(None).cast("long").alias("cell_key"),
        F.lit(None).cast("int").alias("driver_id"),
        F.lit(None).cast("long").alias("minute"),
        F.lit(-1).alias("side"),
        F.lit(True).alias("beat"),
    )


def _counted(rows: DataFrame, messages: list[DataFrame], clock: DataFrame | None, arrival_skew: str) -> DataFrame:
    """The rows in time for their windows, with clock rows first: a union takes its watermark from its first side."""
    # Of arrival times, one clock row per minute and task survives the first partial aggregation.
    clocks = [m.select(bucket_start("kafka_ts", 60).alias("heartbeat_ts")) for m in messages] if clock is None else [clock]
    ticking = reduce(DataFrame.unionByName, map(_beat_rows, clocks)).withWatermark("deadline", arrival_skew)
    rows = ticking.unionByName(rows)
    return rows.filter(F.col("beat") | (F.col("kafka_ts") < F.col("deadline")))


def flow_index_windows(
    messages: DataFrame,
    clock: DataFrame | None = None,
    lateness_ms: int = ALLOWED_LATENESS_MS,
    arrival_skew: str = "10 minutes",
) -> DataFrame:
    """Streaming flow index per 10-minute device-time window and cell, in append mode."""
    rows = _counted(_flow_rows(messages, lateness_ms), [messages], clock, arrival_skew)
    keys = ["deadline", "window_start", "cell_key"]
    minutes = rows.groupBy(*keys, "driver_id", "minute").agg(F.count(F.when(~F.col("beat"), 1)).alias("n"))
    drivers = minutes.filter(F.col("n") > 0).groupBy(*keys, "driver_id").agg(
        F.count(F.lit(1)).alias("n_minutes"), F.sum("n").alias("n_pings")
    )
    cells = drivers.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_drivers"),
        F.sum("n_pings").cast("long").alias("n_pings"),
        F.sum(F.col("n_pings") / F.col("n_minutes")).alias("sum_rate"),
    )
    out = cells.withColumn("flow_index", F.col("n_drivers") / F.col("sum_rate"))
    return spell(out.select("window_start", "cell_key", "n_drivers", "n_pings", "flow_index"))


def supply_demand_windows(
    driver_messages: DataFrame,
    request_messages: DataFrame,
    clock: DataFrame | None = None,
    lateness_ms: int = ALLOWED_LATENESS_MS,
    arrival_skew: str = "10 minutes",
) -> DataFrame:
    """Streaming supply, demand and ratio per 10-minute window and cell, in append mode.

    Pings fall in the window of their device time, requests in the window
    of their arrival time.
    """
    rows = _flow_rows(driver_messages, lateness_ms).unionByName(_request_rows(request_messages, lateness_ms))
    rows = _counted(rows, [driver_messages, request_messages], clock, arrival_skew)
    agg = rows.groupBy("deadline", "window_start", "cell_key").agg(
        F.count(F.when(F.col("side") == 0, 1)).alias("supply"),
        F.count(F.when(F.col("side") == 1, 1)).alias("demand"),
    )
    out = agg.filter((F.col("supply") + F.col("demand")) > 0).withColumn("ratio", ratio_value(F.col("supply"), F.col("demand")))
    return spell(out.select("window_start", "cell_key", "supply", "demand", "ratio"))


def late_rows(driver_messages: DataFrame, request_messages: DataFrame | None = None, lateness_ms: int = ALLOWED_LATENESS_MS) -> DataFrame:
    """Messages that arrive too late to count for their window, with the window and side."""
    rows = _flow_rows(driver_messages, lateness_ms)
    if request_messages is not None:
        rows = rows.unionByName(_request_rows(request_messages, lateness_ms))
    return rows.filter(F.col("kafka_ts") >= F.col("deadline")).select("window_start", "side")


def start_late_counts(late: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Count late messages per window in every micro-batch; a retried batch overwrites its own counts."""

    def write(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("window_start", "side").agg(F.count(F.lit(1)).alias("n_late"))
        counts.write.mode("overwrite").parquet(f"{output}/epoch={epoch}")

    return late.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_late_counts(spark: SparkSession, output: str) -> DataFrame:
    """Late messages per window and side, summed over micro-batches."""
    counts = spark.read.schema("window_start timestamp, side int, n_late long, epoch long").parquet(output)
    return counts.groupBy("window_start", "side").agg(F.sum("n_late").alias("n_late"))


def start_append(df: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append final windows to a Parquet table; the file sink's log makes it exactly once across restarts."""
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
