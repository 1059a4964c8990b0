"""Alerts for cells that run short of drivers, followed from batch to batch until the shortage ends.

The stream follows the completions of the snapshot job. For each completed
batch it keeps the cells whose requests outnumber their pings; an alert is a
run of such batches without a gap. What a micro-batch changes is written as
alerts raised, extended or closed. A retried micro-batch writes the same changes
to the same place, so a restart repeats none. When late messages change an
older batch, the alerts around it are worked out anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.operators.market import ratio_value, spell
from gridpulse.operators.snapshots import parse_dir
from gridpulse.sources.files import path_exists
from gridpulse.streaming.refresh import read_version, write_version
from gridpulse.streaming.snapshots import BATCH_MS, batch_counts, cell_sides, read_message_counts

#: A row without a cell says that the batch was looked at.
SHORT_SCHEMA = "batch_ms long, cell string, ratio double, shortfall long, epoch long"
#: The newest batch so far, and the micro-batch that saw the first batch of the oldest open alert.
PROGRESS_SCHEMA = "last_ms long, since long"


def _short(spark: SparkSession, snapshots: str, starts: list[int]) -> DataFrame:
    """Cells short of drivers in some batches, and a row without a cell for each batch."""
    seen = spark.createDataFrame([(b,) for b in starts], "batch_ms long")
    counts = batch_counts(spark, snapshots, starts)
    if counts is None:
        return seen
    ratio = cell_sides(counts, ["batch_ms"]).withColumn("ratio", ratio_value(F.col("supply"), F.col("demand")))
    short = spell(ratio.where("demand > 0 and ratio < 1"))
    return seen.unionByName(short.select("batch_ms", "cell", "ratio", (F.col("demand") - F.col("supply")).alias("shortfall")), allowMissingColumns=True)


def _alerts(short: DataFrame) -> DataFrame:
    """Runs of successive batches per cell; of a batch that was looked at again, the newest rows count."""
    newest = F.max("epoch").over(Window.partitionBy("batch_ms"))
    rows = short.withColumn("newest", newest).where("epoch = newest and cell is not null")
    step = F.row_number().over(Window.partitionBy("cell").orderBy("batch_ms")) * BATCH_MS
    return rows.withColumn("run", F.col("batch_ms") - step).groupBy("cell", "run").agg(
        F.min("batch_ms").alias("first_ms"),
        F.max("batch_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("n_batches"),
        F.min("ratio").alias("worst_ratio"),
        F.sum("shortfall").alias("shortfall"),
        F.min("epoch").alias("since"),
    )


def shortage_writer(snapshots: str, out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that takes completions of the snapshot job at ``snapshots`` and writes changes of alerts."""

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        ends = batch.select(*parse_dir()).where("batch_ms is not null").select("batch_ms").distinct().collect()
        starts = sorted(r["batch_ms"] - BATCH_MS for r in ends)
        if not starts:
            return
        _short(spark, snapshots, starts).coalesce(1).write.mode("overwrite").parquet(f"{out}/short/epoch={epoch}")
        before = read_version(spark, f"{out}/progress", PROGRESS_SCHEMA, before=epoch).first()
        again = before is not None and starts[0] <= before["last_ms"]
        since = 0 if again or before is None else before["since"]
        paths = [p for e in range(since, epoch + 1) if path_exists(spark, p := f"{out}/short/epoch={e}")]
        last = max(starts[-1], before["last_ms"] if before else starts[-1])
        short = spark.read.schema(SHORT_SCHEMA).option("basePath", f"{out}/short").parquet(*paths)
        now = _alerts(short).where(F.col("last_ms") >= starts[0] - BATCH_MS).persist()
        try:
            change = F.when(F.col("last_ms") < last, "closed").when(F.col("first_ms") >= starts[0], "raised").otherwise("extended")
            changes = now.select("cell", *_columns(), change.alias("change"))
            changes.coalesce(1).write.mode("overwrite").parquet(f"{out}/changes/epoch={epoch}")
            oldest = now.where(F.col("last_ms") == last).agg(F.min("since")).first()[0]
        finally:
            now.unpersist()
        progress = spark.createDataFrame([(last, epoch if oldest is None else oldest)], PROGRESS_SCHEMA)
        write_version(progress.coalesce(1), f"{out}/progress", epoch)

    return write


def _columns() -> list:
    return [
        F.timestamp_millis("first_ms").alias("first_batch"),
        F.timestamp_millis("last_ms").alias("last_batch"),
        "n_batches",
        "worst_ratio",
        "shortfall",
    ]


def read_alerts(spark: SparkSession, snapshots: str, out: str) -> DataFrame:
    """All alerts so far, one row each; open are those that reach the newest batch with any message."""
    if not path_exists(spark, f"{out}/short"):
        short = spark.createDataFrame([], SHORT_SCHEMA)
    else:
        short = spark.read.schema(SHORT_SCHEMA).parquet(f"{out}/short")
    newest = read_message_counts(spark, snapshots).agg(F.max("batch_start")).first()[0]
    return _alerts(short).select("cell", *_columns()).withColumn("is_open", F.col("last_batch") == F.lit(newest))
