"""Arrival-batch live metrics written as snapshot text, as the live map consumes them.

Each 10-minute arrival batch (``kafka_ts`` floored) gets, per kind, a
directory ``<out>/<kind>/<launch_ms>-<batch_ms>`` of ``(cell,value)`` lines,
where ``batch_ms`` is the batch's end. Kind ``ratio`` holds supply over
demand and kind ``congestion`` the flow index.

One stream reads each topic once and adds every micro-batch's counts per
batch, cell, driver and minute to ``<out>/_counts``. A batch completes once the
clock has passed its end by ``GRACE_MS``, also when nothing arrived in it. A message
that comes later still is counted too: its batch's snapshot gets a newer file
with all its cells, and another commit row. So no message is lost, however far a topic lags,
and no state has to be kept in memory. A retried micro-batch replaces its own counts.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpulse.functions.geohash import grid_key
from gridpulse.functions.time import MINUTE_MS, bucket_start
from gridpulse.operators.market import driver_cell_rate_by, flow_index_by, ratio_value, spell
from gridpulse.operators.messages import floor_div, parsed_pings, parsed_requests
from gridpulse.operators.snapshots import parse_dir
from gridpulse.sources.files import ensure_folder, path_exists, publish_files, read_string, write_string
from gridpulse.streaming.refresh import COMMIT_SCHEMA, latest_cells, read_version, write_version
from gridpulse.streaming.sources import END_OF_INPUT

BATCH_MS = 600_000
#: Counts are kept in a folder for each hour, so that a backfill makes few files and a live batch reads few.
HOUR_MS = 3_600_000
KINDS = ("ratio", "congestion")
#: How long after its end a batch completes. Messages read later cost a second write of the snapshot.
GRACE_MS = 120_000
COUNT_KEYS = ["batch_ms", "topic", "side", "status", "cell_key", "driver_id", "minute"]
COUNTS_SCHEMA = (
    "topic string, side int, status string, cell_key bigint, driver_id int, minute bigint, n bigint, batch_ms bigint, hour_ms bigint, epoch bigint"
)
PROGRESS_SCHEMA = "clock_ms bigint, first_ms bigint, last_ms bigint, next_ms bigint"


def launch_time(spark: SparkSession, checkpoint: str) -> int:
    """The job's launch time in epoch ms, fixed at its first start and kept with its checkpoint.

    Keeping it stable makes the snapshot directory of a batch the same after
    a restart, so a replayed batch overwrites rather than duplicates.
    """
    path = f"{checkpoint}/launch_ms"
    text = read_string(spark, path)
    if text is None:
        write_string(spark, path, str(int(time.time() * 1000)))
        text = read_string(spark, path)
    return int(text)


def _arrival_rows(driver_messages: DataFrame, request_messages: DataFrame) -> DataFrame:
    """Every message of both sides with its status; malformed ones have no cell, and only pings for the flow index a driver."""
    ok = F.col("status") == "ok"
    cell = F.when(F.col("status") != "malformed", grid_key("lon", "lat")).alias("cell_key")
    p = parsed_pings(driver_messages).select(
        "topic",
        "kafka_ts",
        F.lit(0).alias("side"),
        "status",
        cell,
        F.when(ok, F.col("driver_id")).alias("driver_id"),
        F.when(ok, floor_div(F.col("ts_ms"), MINUTE_MS)).alias("minute"),
    )
    r = parsed_requests(request_messages).select("topic", "kafka_ts", F.lit(1).alias("side"), "status", cell)
    return p.unionByName(r, allowMissingColumns=True)


def cell_sides(counts: DataFrame, by: list[str]) -> DataFrame:
    """Supply and demand per cell, from counts ``n``."""
    side = [F.coalesce(F.sum(F.when(F.col("side") == i, F.col("n"))), F.lit(0)) for i in (0, 1)]
    usable = counts.filter(F.col("cell_key").isNotNull())
    return usable.groupBy(*by, "cell_key").agg(side[0].alias("supply"), side[1].alias("demand"))


def _metrics(counts: DataFrame, by: list[str]) -> DataFrame:
    """Both kinds of value per cell, from counts ``n`` per cell, driver and minute."""
    usable = counts.filter(F.col("cell_key").isNotNull())
    ratio = cell_sides(counts, by)
    ratio = ratio.select(*by, "cell_key", F.lit("ratio").alias("kind"), ratio_value(F.col("supply"), F.col("demand")).alias("value"))
    pings = usable.filter((F.col("side") == 0) & (F.col("status") == "ok"))
    minutes = pings.groupBy(*by, "cell_key", "driver_id", "minute").agg(F.sum("n").alias("n_pings"))
    flow = flow_index_by(driver_cell_rate_by(minutes, by), by)
    return ratio.unionByName(flow.select(*by, "cell_key", F.lit("congestion").alias("kind"), F.col("flow_index").alias("value")))


def _lines(metrics: DataFrame, *keys: str) -> DataFrame:
    line = F.concat(F.lit("("), "cell", F.lit(","), F.col("value").cast("string"), F.lit(")"))
    return spell(metrics).select(*keys, line.alias("line"))


def snapshot_dir(out: str, kind: str, launch_ms: int, batch_ms: int) -> str:
    return f"{out.rstrip('/')}/{kind}/{launch_ms}-{batch_ms}"


def due_batches(seen: list[int], clock_ms: int, before: tuple | None) -> tuple[list[int], tuple]:
    """The starts of the batches to write now, and the progress to keep.

    ``seen`` are the batches that got messages and ``before`` the progress so
    far: clock, first and last batch with messages, next batch to complete.
    Due are all batches whose time is over by now, quiet ones included, and
    completed ones that got another message. The end of a replay
    completes batches up to the last message only.
    """
    clock, first, last, following = before or (0, None, None, None)
    clock = max(clock, clock_ms)
    again = []
    if seen:
        lowest = min(seen)
        if first is None:
            first = following = lowest
        again = [b for b in seen if b < following]
        again += range(lowest, first, BATCH_MS)
        first, last = min(first, lowest), max(seen) if last is None else max(last, *seen)
    if first is None:
        return [], (clock, None, None, None)
    over = (clock - GRACE_MS) // BATCH_MS * BATCH_MS
    if clock >= END_OF_INPUT.timestamp() * 1000:
        over = last + BATCH_MS
    new = range(following, over, BATCH_MS)
    return sorted({*again, *new}), (clock, first, last, max(following, over))


def live_due_batches(seen: list[int], clock_ms: int, before: tuple | None) -> tuple[list[int], tuple]:
    """``due_batches`` of a live job, which only the wall clock moves forward.

    A batch from before the job's start is due when it gets messages, and one
    that lies ahead when its time is over. So a record stamped years
    off is counted in its own batch, and the quiet ones between are not written.
    """
    clock, _, _, following = before or (0, None, None, None)
    clock = max(clock, clock_ms)
    over = (clock - GRACE_MS) // BATCH_MS * BATCH_MS
    following = over if following is None else following
    return sorted({*(b for b in seen if b < following), *range(following, over, BATCH_MS)}), (clock, None, None, max(following, over))


def batch_counts(spark: SparkSession, out: str, starts: list[int]) -> DataFrame | None:
    """The counts of some batches, given by their starts; None if no hour of theirs has any."""
    folder = f"{out.rstrip('/')}/_counts"
    hours = sorted({b // HOUR_MS * HOUR_MS for b in starts})
    paths = [p for h in hours if path_exists(spark, p := f"{folder}/hour_ms={h}")]
    if not paths:
        return None
    counts = spark.read.schema(COUNTS_SCHEMA).option("basePath", folder).parquet(*paths)
    return counts.filter(F.col("batch_ms").isin(starts))


def snapshot_writer(out: str, launch_ms: int, live: bool = False) -> Callable[[DataFrame, int], None]:
    """foreachBatch function adding a micro-batch to the counts and writing the snapshots that are due.

    In a ``live`` job, only clock rows tell the time; until the first one, it is the time of this machine.
    """
    root = out.rstrip("/")

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        start = F.unix_millis(bucket_start("kafka_ts")).alias("batch_ms")
        counts = batch.select(start, "*").groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("n"), F.max("kafka_ts").alias("newest"))
        counts = counts.persist()
        try:
            hour = F.col("batch_ms") - F.pmod("batch_ms", F.lit(HOUR_MS))
            messages = counts.filter("side >= 0").drop("newest").withColumn("hour_ms", hour).withColumn("epoch", F.lit(epoch).cast("long"))
            messages.hint("rebalance", "hour_ms").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "hour_ms", "epoch"
            ).parquet(f"{root}/_counts")
            # One number per ten minutes of messages read.
            newest = F.when(F.lit(not live) | (F.col("side") < 0), F.unix_millis("newest"))
            seen, clock = counts.agg(F.collect_set(F.when(F.col("side") >= 0, F.col("batch_ms"))), F.coalesce(F.max(newest), F.lit(0))).first()
        finally:
            counts.unpersist()
        before = read_version(spark, f"{root}/_progress", PROGRESS_SCHEMA, before=epoch).first()
        if live and not before:
            clock = clock or int(time.time() * 1000)
        due, progress = (live_due_batches if live else due_batches)(seen, clock, before and tuple(before))
        if due:
            publish(spark, due, epoch)
        write_version(spark.createDataFrame([progress], PROGRESS_SCHEMA).coalesce(1), f"{root}/_progress", epoch)

    def publish(spark: SparkSession, due: list[int], epoch: int) -> None:
        def target(kind: str, start: int) -> str:
            return f"{snapshot_dir(out, kind, launch_ms, start + BATCH_MS)}/part-{epoch:010d}"

        counts = batch_counts(spark, root, due)
        targets = {f"kind={k}/batch_ms={b}": target(k, b) for k in KINDS for b in due}
        if counts is not None:
            staging = f"{root}/_staging/{uuid4().hex}"
            lines = _lines(_metrics(counts, ["batch_ms"]), "kind", "batch_ms")
            lines.repartition("kind", "batch_ms").write.partitionBy("kind", "batch_ms").text(staging)
            for folder in publish_files(spark, staging, targets):
                del targets[folder]
        for quiet in targets.values():
            if not path_exists(spark, quiet):
                write_string(spark, quiet, "")
        for kind in KINDS:
            now = dt.datetime.now(dt.timezone.utc)
            commits = spark.createDataFrame([(snapshot_dir(out, kind, launch_ms, b + BATCH_MS), now) for b in due], COMMIT_SCHEMA)
            commits.coalesce(1).write.mode("overwrite").parquet(f"{root}/_commits/kind={kind}/epoch={epoch}")

    return write


def start_snapshot_job(
    spark: SparkSession,
    driver_messages: DataFrame,
    request_messages: DataFrame,
    output: str,
    checkpoint: str,
    clock: DataFrame | None = None,
    trigger: dict | None = None,
    live: bool = False,
) -> StreamingQuery:
    """Start the stream that writes both kinds of snapshot.

    Without a clock, only messages complete batches. In a ``live`` job, only the clock does.
    """
    rows = _arrival_rows(driver_messages, request_messages)
    if clock is not None:
        beats = clock.select(F.col("heartbeat_ts").alias("kafka_ts"), F.lit(-1).alias("side"))
        rows = rows.unionByName(beats, allowMissingColumns=True)
    for kind in KINDS:
        ensure_folder(spark, f"{output.rstrip('/')}/{kind}")
    return (
        rows.writeStream.foreachBatch(snapshot_writer(output, launch_time(spark, checkpoint), live))
        .option("checkpointLocation", f"{checkpoint}/snapshots")
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start()
    )


def read_snapshot_lines(spark: SparkSession, out: str) -> DataFrame:
    """Snapshot text under ``out`` as (snapshot_dir, part_file, line_no, line); line numbers are not kept."""
    text = spark.read.option("recursiveFileLookup", True).text([f"{out.rstrip('/')}/{kind}" for kind in KINDS])
    file = F.input_file_name()
    return text.select(
        F.regexp_extract(file, r"^(.*)/[^/]+$", 1).alias("snapshot_dir"),
        F.regexp_extract(file, r"[^/]+$", 0).alias("part_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def _batch_of_dir() -> list:
    return [F.timestamp_millis(F.col("batch_ms") - F.lit(BATCH_MS)).alias("batch_start"), F.col("kind")]


def read_snapshot_metrics(spark: SparkSession, out: str) -> DataFrame:
    """The metrics a snapshot job wrote: batch start, kind, cell and value, from the newest file of each snapshot."""
    cells = latest_cells(read_snapshot_lines(spark, out))
    return cells.select("cell", "value", *parse_dir()).select(*_batch_of_dir(), "cell", "value")


def read_message_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per topic and batch: all messages, malformed ones, and pings that count for supply only."""
    ensure_folder(spark, f"{out.rstrip('/')}/_counts")
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{out.rstrip('/')}/_counts")

    def having(status: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("n"))), F.lit(0))

    return counts.groupBy("topic", F.timestamp_millis("batch_ms").alias("batch_start")).agg(
        F.sum("n").alias("n_messages"), having("malformed").alias("n_malformed"), having("coords_only").alias("n_supply_only")
    )


def read_completions(spark: SparkSession, out: str) -> DataFrame:
    """One row per kind and completed batch, quiet ones included, with its messages and cells."""
    ensure_folder(spark, f"{out.rstrip('/')}/_commits")
    commits = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).parquet(f"{out.rstrip('/')}/_commits")
    done = commits.select("snapshot_dir").distinct().select(*parse_dir()).select(*_batch_of_dir())
    messages = read_message_counts(spark, out).groupBy("batch_start").agg(F.sum("n_messages").alias("n_messages"))
    cells = read_snapshot_metrics(spark, out).groupBy("batch_start", "kind").agg(F.count(F.lit(1)).alias("n_cells"))
    return done.join(messages, "batch_start", "left").join(cells, ["batch_start", "kind"], "left").fillna(0, ["n_messages", "n_cells"])


def processing_time_writer(out: str, launch_ms: int, interval_ms: int) -> Callable[[DataFrame, int], None]:
    """Both metrics over exactly the messages of each micro-batch, as first deployed.

    The snapshot time of micro-batch n is ``launch + (n + 1) * interval``, so
    a retried micro-batch writes the same directories again.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy("side", "status", "cell_key", "driver_id", "minute").agg(F.count(F.lit(1)).alias("n")).persist()
        try:
            metrics = _metrics(counts, [])
            batch_ms = launch_ms + (epoch + 1) * interval_ms
            for kind in KINDS:
                _lines(metrics.filter(F.col("kind") == kind)).write.mode("overwrite").text(
                    snapshot_dir(out, kind, launch_ms, batch_ms)
                )
        finally:
            counts.unpersist()

    return write


def start_processing_time_batches(
    spark: SparkSession,
    driver_messages: DataFrame,
    request_messages: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    interval_ms: int = BATCH_MS,
) -> StreamingQuery:
    """Micro-batches cut by the engine's clock (every 10 minutes by default), each batch on its own."""
    trigger = trigger or {"processingTime": f"{interval_ms // 1000} seconds"}
    launch_ms = launch_time(spark, checkpoint)
    rows = _arrival_rows(driver_messages, request_messages)
    return (
        rows.writeStream.foreachBatch(processing_time_writer(output, launch_ms, interval_ms))
        .option("checkpointLocation", f"{checkpoint}/processing_time")
        .trigger(**trigger)
        .start()
    )
