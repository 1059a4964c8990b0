"""Streaming jobs replayed over the message and snapshot tables, against their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from gridpulse.plans import streams
from gridpulse.session import fresh_dir
from gridpulse.sources.tables import table_path
from gridpulse.streaming import landing
from gridpulse.streaming.sources import replay_messages

CHECKED = [
    "driver_message_landing",
    "request_message_landing",
    "stream_flow_index_windows",
    "stream_supply_demand_windows",
    "stream_batch_snapshots_job",
    "live_batch_completions_job",
    "live_heat_refresh_job",
    "live_cell_state_merge",
]


@pytest.mark.parametrize("name", CHECKED)
def test_matches_sql(spark, sf_small, duck_small, name):
    assert assert_same_rows(getattr(streams, name)(spark, sf_small), duck_small, getattr(streams, name.upper() + "_SQL")) > 0


def test_landing_restart_adds_nothing_twice(spark, sf_small):
    root = fresh_dir(spark, "landing-restart")
    path = table_path(sf_small, "ride_request_messages")

    def run():
        rows = landing.request_landing_rows(replay_messages(spark, path))
        landing.start_landing(rows, f"{root}/table", f"{root}/checkpoint", streams.REPLAY).awaitTermination()
        return spark.read.parquet(f"{root}/table").count()

    first = run()
    assert first == spark.read.parquet(path).count()
    assert run() == first


def test_processing_time_batches_count_every_message_once(spark, sf_small):
    # A replay of the tables is one micro-batch, so every line carries the same snapshot time.
    out = streams.processing_time_batches(spark, sf_small)
    assert out.filter("kind = 'ratio'").count() > 0
    assert out.filter("kind = 'congestion'").count() > 0
    assert out.select("batch_ms").distinct().count() == 1


def test_snapshot_job_resumes_without_loss_or_double_counting(spark, sf_small, duck_small):
    from pyspark.sql import functions as F

    from gridpulse.streaming import snapshots
    from gridpulse.streaming.sources import END_OF_INPUT, heartbeats, send_heartbeat

    root = fresh_dir(spark, "snapshot-resume")
    drivers = spark.read.parquet(table_path(sf_small, "driver_ping_messages"))
    requests = spark.read.parquet(table_path(sf_small, "ride_request_messages"))
    lo, hi = drivers.agg(F.min("kafka_ts"), F.max("kafka_ts")).first()
    cut = lo + (hi - lo) / 2

    def land(before: bool) -> None:
        for df, name in ((drivers, "d"), (requests, "r")):
            part = df.filter(F.col("kafka_ts") < F.lit(cut)) if before else df.filter(F.col("kafka_ts") >= F.lit(cut))
            part.write.mode("append").parquet(f"{root}/{name}")

    def run() -> None:
        snapshots.start_snapshot_job(
            spark,
            replay_messages(spark, f"{root}/d"),
            replay_messages(spark, f"{root}/r"),
            f"{root}/out",
            f"{root}/checkpoint",
            heartbeats(spark, f"{root}/clock"),
            streams.REPLAY,
        ).awaitTermination()

    land(True)
    run()
    first = snapshots.read_snapshot_metrics(spark, f"{root}/out").count()
    assert first > 0
    land(False)
    for _ in range(2):
        send_heartbeat(spark, f"{root}/clock", END_OF_INPUT)
    run()
    got = snapshots.read_snapshot_metrics(spark, f"{root}/out")
    assert assert_same_rows(got, duck_small, streams.STREAM_BATCH_SNAPSHOTS_JOB_SQL) > first
