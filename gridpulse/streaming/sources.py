"""Streaming sources: the Kafka topics, replays of landed message logs, and a heartbeat clock.

All message sources produce the same columns, so every streaming job runs
unchanged on a live topic or on a replay of its records:
``topic, kafka_partition, kafka_offset, kafka_ts, msg_key, value``.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.sources.files import path_exists

MESSAGE_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string"
)
HEARTBEAT_SCHEMA = "heartbeat_ts timestamp"
# A heartbeat this far ahead closes every open window: used to mark the end of a finite replay.
END_OF_INPUT = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)
DRIVER_TOPICS = "drivers-a,drivers-b"
REQUEST_TOPIC = "order"


def kafka_messages(
    spark: SparkSession, brokers: str, topics: str, starting_offsets: str = "earliest", **options: str
) -> DataFrame:
    """Subscribe to a comma-separated topic list. Needs the Spark Kafka connector on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def _stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-name glob."""
    fs_check = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_check.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_check) and fs.getFileStatus(fs_check).isFile():
        head, name = posixpath.split(path.rstrip("/"))
        return f"{head}/{{{name}}}"
    return path


def replay_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Message records landed as Parquet, read as a stream in file order."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def replay_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.readStream.schema(schema).parquet(_stream_path(spark, path))


def send_heartbeat(spark: SparkSession, folder: str, at: dt.datetime) -> None:
    """Append one heartbeat: a promise that no message older than ``at`` (by arrival) is still to come."""
    spark.createDataFrame([(at,)], HEARTBEAT_SCHEMA).write.mode("append").parquet(folder)


def heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """The heartbeat stream of ``folder``, created with a harmless first beat when new.

    Structured Streaming advances a watermark only when rows arrive, so the
    last windows of a quiet or finished stream would never close; a
    heartbeat row moves the watermark without adding to any metric. One
    heartbeat file is read per micro-batch, so two queued beats give two
    batches: the first raises the watermark, the second emits what it closed.
    """
    if not path_exists(spark, folder):
        send_heartbeat(spark, folder, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))
    return spark.readStream.schema(HEARTBEAT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def wall_clock(spark: SparkSession) -> DataFrame:
    """Heartbeats of a live job: one a second, so that time moves on when topics are quiet.

    Only for jobs whose micro-batches read all that the topics hold; with a
    limit per micro-batch the clock would run ahead of the messages.
    """
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("heartbeat_ts"))
