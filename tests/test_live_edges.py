"""Edge cases of the live and loading jobs, with results worked out by hand. All messages and trips here are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridpulse.plans import jobs, market, streams
from gridpulse.session import fresh_dir
from gridpulse.sources.tables import read_trip_rows
from gridpulse.streaming import refresh, snapshots, windows
from gridpulse.streaming.sources import END_OF_INPUT, MESSAGE_SCHEMA, heartbeats, replay_messages, send_heartbeat

DAY = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
POSITION = "-73.98,40.75"


def at(clock: str) -> dt.datetime:
    h, m, s = map(int, clock.split(":"))
    return DAY + dt.timedelta(hours=h, minutes=m, seconds=s)


def ping(offset: int, arrived: str, driver: int = 1, device: str | int | None = None) -> tuple:
    ms = device if isinstance(device, int) else int(at(device or arrived).timestamp() * 1000)
    return ("drivers-a", 0, offset, at(arrived), str(driver), f"{driver},{POSITION},{ms}")


def request(offset: int, arrived: str) -> tuple:
    return ("order", 0, offset, at(arrived), None, f"{10**13 + offset},{POSITION}")


def land(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_message_behind_a_batch_boundary_still_counts(spark):
    root = fresh_dir(spark, "boundary")

    def run() -> None:
        d, r = replay_messages(spark, f"{root}/d"), replay_messages(spark, f"{root}/r")
        clock = heartbeats(spark, f"{root}/clock")
        snapshots.start_snapshot_job(spark, d, r, f"{root}/out", f"{root}/checkpoint", clock, streams.REPLAY).awaitTermination()

    land(spark, f"{root}/d", [ping(0, "12:01:00"), ping(2, "12:10:01")])
    land(spark, f"{root}/r", [request(0, "12:00:30")])
    run()
    land(spark, f"{root}/d", [ping(1, "12:09:59"), ping(3, "12:12:00")])
    land(spark, f"{root}/r", [request(1, "12:08:00")])
    run()
    for _ in range(2):
        send_heartbeat(spark, f"{root}/clock", END_OF_INPUT)
    run()
    got = snapshots.read_snapshot_metrics(spark, f"{root}/out").filter("kind = 'ratio'")
    assert {(r["batch_start"].minute, r["value"]) for r in got.collect()} == {(0, 1.0), (10, 2.0)}


def test_a_message_hours_behind_still_counts_and_quiet_batches_complete(spark):
    root = fresh_dir(spark, "straggler")

    def run() -> dict:
        d, r = replay_messages(spark, f"{root}/d"), replay_messages(spark, f"{root}/r")
        clock = heartbeats(spark, f"{root}/clock")
        snapshots.start_snapshot_job(spark, d, r, f"{root}/out", f"{root}/checkpoint", clock, streams.REPLAY).awaitTermination()
        rows = snapshots.read_completions(spark, f"{root}/out").filter("kind = 'ratio'").collect()
        return {r["batch_start"].minute: (r["n_messages"], r["n_cells"]) for r in rows}

    land(spark, f"{root}/d", [ping(0, "12:01:00"), ping(1, "12:25:00")])
    land(spark, f"{root}/r", [request(0, "12:00:30")])
    assert run() == {0: (2, 1), 10: (0, 0)}
    send_heartbeat(spark, f"{root}/clock", at("12:45:00"))
    assert run() == {0: (2, 1), 10: (0, 0), 20: (1, 1), 30: (0, 0)}
    land(spark, f"{root}/d", [ping(2, "12:09:59")])
    assert run() == {0: (3, 1), 10: (0, 0), 20: (1, 1), 30: (0, 0)}
    got = snapshots.read_snapshot_metrics(spark, f"{root}/out").filter("kind = 'ratio'")
    assert {(r["batch_start"].minute, r["value"]) for r in got.collect()} == {(0, 2.0), (20, 1.0)}


def test_a_fast_device_clock_drops_nobody_else(spark):
    root = fresh_dir(spark, "fast-clock")

    def run() -> None:
        df = windows.flow_index_windows(replay_messages(spark, f"{root}/d"), heartbeats(spark, f"{root}/clock"))
        windows.start_append(df, f"{root}/out", f"{root}/checkpoint", streams.REPLAY).awaitTermination()

    land(spark, f"{root}/d", [ping(0, "12:01:00"), ping(1, "12:02:00", driver=2, device="15:00:00")])
    run()
    for i in range(5):
        land(spark, f"{root}/d", [ping(2 + i, f"12:0{3 + i}:00")])
        run()
    for _ in range(2):
        send_heartbeat(spark, f"{root}/clock", END_OF_INPUT)
    run()
    got = {r["window_start"].hour: (r["n_pings"], r["flow_index"]) for r in spark.read.parquet(f"{root}/out").collect()}
    assert got == {12: (6, 1.0), 15: (1, 1.0)}


def test_records_stamped_years_off_change_no_other_batch(spark):
    root = fresh_dir(spark, "wrong-stamps")
    old, ahead = (dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (1970, 2025))
    wrong = [("drivers-a", 0, 10 + i, t, "9", f"9,{POSITION},{int(at('12:01:00').timestamp() * 1000)}") for i, t in enumerate((old, ahead))]

    def run() -> dict:
        d, r = replay_messages(spark, f"{root}/d"), replay_messages(spark, f"{root}/r")
        clock = heartbeats(spark, f"{root}/clock")
        snapshots.start_snapshot_job(spark, d, r, f"{root}/out", f"{root}/checkpoint", clock, streams.REPLAY, live=True).awaitTermination()
        rows = snapshots.read_completions(spark, f"{root}/out").filter("kind = 'ratio'").collect()
        return {r["batch_start"].strftime("%Y %H:%M"): r["n_messages"] for r in rows}

    send_heartbeat(spark, f"{root}/clock", at("12:02:00"))
    land(spark, f"{root}/d", [ping(0, "12:01:00"), *wrong])
    land(spark, f"{root}/r", [request(0, "12:00:30")])
    assert run() == {"1970 00:00": 1}
    send_heartbeat(spark, f"{root}/clock", at("12:23:00"))
    land(spark, f"{root}/d", [ping(1, "12:09:00")])
    assert run() == {"1970 00:00": 1, "2024 12:00": 3, "2024 12:10": 0}


def test_a_record_stamped_hours_ahead_closes_no_window(spark):
    root = fresh_dir(spark, "ahead")

    def run() -> None:
        df = windows.flow_index_windows(replay_messages(spark, f"{root}/d"), heartbeats(spark, f"{root}/clock"))
        windows.start_append(df, f"{root}/out", f"{root}/checkpoint", streams.REPLAY).awaitTermination()

    land(spark, f"{root}/d", [ping(0, "12:01:00"), ping(1, "15:02:00", driver=2)])
    run()
    for i in range(3):
        land(spark, f"{root}/d", [ping(2 + i, f"12:0{3 + i}:00")])
        run()
    for _ in range(2):
        send_heartbeat(spark, f"{root}/clock", END_OF_INPUT)
    run()
    assert {r["window_start"].hour: r["n_pings"] for r in spark.read.parquet(f"{root}/out").collect()} == {12: 4, 15: 1}


def test_device_times_beyond_any_timestamp(spark):
    folder = fresh_dir(spark, "far-times")
    rows = [ping(0, "12:01:00"), ping(1, "12:01:30", 2, 2**63 - 1), ping(2, "12:02:00", 3, -(2**63))]
    land(spark, f"{folder}/driver_ping_messages.parquet", rows)
    land(spark, f"{folder}/ride_request_messages.parquet", [request(0, "12:00:30")])
    assert [r["n_pings"] for r in market.late_ping_report(spark, folder).collect()] == [1]
    assert [r["n_pings"] for r in market.distinct_drivers_approx(spark, folder).collect()] == [1]
    assert [(r["arrival_supply"], r["event_supply"]) for r in market.arrival_vs_event_supply_drift(spark, folder).collect()] == [(3, 1)]
    assert [(r["supply"], r["demand"]) for r in streams.stream_supply_demand_windows(spark, folder).collect()] == [(1, 1)]
    minutes = {r["driver_id"]: r["minute"] for r in market.driver_minute_pings(spark, folder).collect()}
    assert (minutes[2], minutes[3]) == ((2**63 - 1) // 60_000, -(2**63) // 60_000)


HEADER = "tpep_pickup_datetime,tpep_dropoff_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,payment_type,trip_distance"


def trips(spark, folder: str, name: str, rows: list[str], header: str = HEADER) -> None:
    from gridpulse.sources.files import write_string

    write_string(spark, f"{folder}/{name}", "\n".join([header, *rows]) + "\n")


def test_csv_columns_in_another_order(spark):
    folder = fresh_dir(spark, "csv")
    row = "2015-01-01 10:00:00,2015-01-01 10:10:00,-73.98,40.75,-73.97,40.76,1,1.0"
    trips(spark, folder, "a.csv", [row])
    trips(spark, folder, "b.csv", [",".join(reversed(row.split(",")))], ",".join(reversed(HEADER.split(","))))
    got = read_trip_rows(spark, folder)
    assert got.count() == 2
    assert got.select(*HEADER.split(",")).distinct().count() == 1


def test_a_corrected_file_replaces_all_its_rows(spark):
    root = fresh_dir(spark, "reload")
    paths = jobs.IngestPaths(f"{root}/trips", f"{root}/quarantine")
    good = "2015-{}-01 10:00:00,2015-{}-01 10:10:00,-73.98,40.75,-73.97,40.76,1,1.0"
    trips(spark, f"{root}/old", "t.csv", [good.format("01", "01"), good.format("02", "02"), "never" + good.format("01", "01")])
    trips(spark, f"{root}/new", "t.csv", [good.format("01", "01")])
    assert [tuple(r) for r in jobs.trip_csv_ingest(spark, f"{root}/old", paths).collect()] == [("t.csv", 2, 1)]
    assert [tuple(r) for r in jobs.trip_csv_ingest(spark, f"{root}/new", paths).collect()] == [("t.csv", 1, 0)]
    assert jobs.read_ingested(spark, paths.table).count() == 1


def test_live_layers_change_as_a_whole(spark):
    root = fresh_dir(spark, "layers")
    lines = spark.createDataFrame(
        [("m/ratio/1-600000", "part-0", 1, "(dr5ru6,0.5)"), ("m/ratio/1-1200000", "part-0", 1, "(dr5ru7,2.0)"), ("m/congestion/1-600000", "part-0", 1, "(dr5ru6,0.25)")],
        "snapshot_dir string, part_file string, line_no int, line string",
    )
    write = refresh.heat_refresh_writer(spark, refresh.lines_table(lines), f"{root}/layers", f"{root}/state")

    def commits(*dirs: str):
        return spark.createDataFrame([(d, at(f"12:0{i}:00")) for i, d in enumerate(dirs)], streams.COMMITS_SCHEMA)

    write(commits("m/ratio/1-600000", "m/congestion/1-600000"), 0)
    write(commits("m/congestion/1-600000", "m/ratio/1-1200000"), 1)
    got = refresh.read_layers(spark, f"{root}/layers").select("kind", "cell", F.round("opacity", 2)).collect()
    assert {tuple(r) for r in got} == {("congestion", "dr5ru6", 0.75), ("ratio", "dr5ru7", 0.01)}


def test_many_snapshot_folders_are_read_in_one_scan(spark, tmp_path):
    dirs = [f"{'file://' if i % 2 else ''}{tmp_path}/a b/supply/1-{i}" for i in range(40)]
    for i in range(41):
        folder = tmp_path / "a b" / "supply" / f"1-{i}"
        folder.mkdir(parents=True)
        (folder / "part-0").write_text(f"line {i}\n")
    lines = refresh.snapshot_text_lines(spark)(spark.createDataFrame([(d,) for d in dirs], "snapshot_dir string"))
    assert {tuple(r) for r in lines.collect()} == {(d, "part-0", None, f"line {i}") for i, d in enumerate(dirs)}
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
