"""Shortage alerts: against SQL, and over restarts and late messages with results worked out by hand. All messages are made up."""

from __future__ import annotations

import time

from conftest import assert_same_rows
from gridpulse.plans import streams
from gridpulse.session import fresh_dir
from gridpulse.sources.files import ensure_folder, write_string
from gridpulse.streaming import alerts, refresh, snapshots
from gridpulse.streaming.sources import heartbeats, replay_messages, send_heartbeat
from test_live_edges import at, land, ping, request


def test_matches_sql(spark, sf_small, duck_small):
    assert assert_same_rows(streams.shortage_alert_job(spark, sf_small), duck_small, streams.SHORTAGE_ALERT_JOB_SQL) > 0


def test_alert_is_raised_once_followed_and_closed(spark):
    root = fresh_dir(spark, "alerts")

    def run(clock: str) -> dict:
        send_heartbeat(spark, f"{root}/clock", at(clock))
        d, r = replay_messages(spark, f"{root}/d"), replay_messages(spark, f"{root}/r")
        beats = heartbeats(spark, f"{root}/clock")
        snapshots.start_snapshot_job(spark, d, r, f"{root}/out", f"{root}/checkpoint", beats, streams.REPLAY).awaitTermination()
        writer = alerts.shortage_writer(f"{root}/out", f"{root}/alerts")
        commits = streams._live_commits(spark, f"{root}/out", "ratio")

        def twice(batch, epoch: int) -> None:
            """Each micro-batch runs again, as after a stop in its middle."""
            writer(batch, epoch)
            writer(batch, epoch)

        refresh.start_commit_stream(commits, twice, f"{root}/alerts/_checkpoint", streams.REPLAY).awaitTermination()
        found = alerts.read_alerts(spark, f"{root}/out", f"{root}/alerts").collect()
        return {r["first_batch"].minute: (r["last_batch"].minute, r["n_batches"], r["worst_ratio"], r["shortfall"], r["is_open"]) for r in found}

    def changes() -> list:
        rows = spark.read.parquet(f"{root}/alerts/changes").collect()
        return sorted((r["epoch"], r["first_batch"].minute, r["change"]) for r in rows)

    land(spark, f"{root}/d", [ping(0, "12:01:00")])
    land(spark, f"{root}/r", [request(i, "12:02:00") for i in range(2)])
    assert run("12:13:00") == {0: (0, 1, 0.5, 1, True)}
    land(spark, f"{root}/r", [request(i, "12:12:00") for i in range(10, 13)])
    assert run("12:23:00") == {0: (10, 2, 0.0, 4, True)}
    land(spark, f"{root}/d", [ping(1, "12:21:00")])
    assert run("12:33:00") == {0: (10, 2, 0.0, 4, False)}
    assert [c[1:] for c in changes()] == [(0, "raised"), (0, "extended"), (0, "closed")]
    # Drivers whose messages come late end the shortage of the second batch after the fact.
    land(spark, f"{root}/d", [ping(i, "12:15:00") for i in range(20, 23)])
    assert run("12:34:00") == {0: (0, 1, 0.5, 1, False)}


def test_finding_the_newest_of_many_versions_is_quick(spark):
    folder = fresh_dir(spark, "versions")
    ensure_folder(spark, folder)
    import os

    for v in range(10_000):
        os.makedirs(f"{folder}/v={v}")
    write_string(spark, f"{folder}/v=9000/_SUCCESS", "")
    write_string(spark, f"{folder}/v=9990/_SUCCESS", "")
    start = time.time()
    assert refresh.newest_version(spark, folder) == 9990
    assert time.time() - start < 1
    assert refresh.newest_version(spark, folder, before=9001) == 9000
