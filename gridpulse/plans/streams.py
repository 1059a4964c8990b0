"""Streaming jobs: entry points for live topics, and replays of the message tables.

The ``run_*`` functions are what a deployment starts: they subscribe to the
Kafka topics and keep running. The query functions of (spark, folder) run
the same jobs over the message and snapshot tables in ``<folder>`` read as
streams, until the input is exhausted (``availableNow``), then return what
the job's sink holds. The end of a finite replay is marked with a heartbeat,
so that the last windows close as they would when later data arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpulse.plans import duck as d
from gridpulse.plans import market as mq
from gridpulse.plans import snapshots as sq
from gridpulse.session import fresh_dir, work_root
from gridpulse.sources.files import ensure_folder
from gridpulse.sources.tables import read_table, table_path
from gridpulse.streaming import alerts, landing, refresh, snapshots, windows
from gridpulse.streaming.sources import (
    DRIVER_TOPICS,
    END_OF_INPUT,
    REQUEST_TOPIC,
    heartbeats,
    kafka_messages,
    replay_messages,
    replay_table,
    send_heartbeat,
    wall_clock,
)

REPLAY = {"availableNow": True}


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def replay_to_end(start: Callable[[], list[StreamingQuery]], clock_dir: str | None = None) -> None:
    """Run streams over all available input; with a clock, close the remaining windows too.

    Two end-of-input heartbeats are queued before the run. The heartbeat
    source reads one file per micro-batch, so the batch after the one that
    raises the watermark exists (a run over available input adds no empty
    batch) and emits and evicts every remaining window, all in one run.
    """
    if clock_dir is not None:
        spark = SparkSession.getActiveSession()
        for _ in range(2):
            send_heartbeat(spark, clock_dir, END_OF_INPUT)
    _await(start())


def _drivers(spark: SparkSession, folder: str) -> DataFrame:
    return replay_messages(spark, table_path(folder, "driver_ping_messages"))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return replay_messages(spark, table_path(folder, "ride_request_messages"))


# ------------------------------------------------------------------ landing

def driver_message_landing(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "driver_message_landing")
    rows = landing.driver_landing_rows(_drivers(spark, folder))
    replay_to_end(lambda: [landing.start_landing(rows, f"{root}/table", f"{root}/checkpoint", REPLAY)])
    return spark.read.parquet(f"{root}/table").select(*landing.DRIVER_LANDING_COLUMNS)


def request_message_landing(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "request_message_landing")
    rows = landing.request_landing_rows(_requests(spark, folder))
    replay_to_end(lambda: [landing.start_landing(rows, f"{root}/table", f"{root}/checkpoint", REPLAY)])
    return spark.read.parquet(f"{root}/table").select(*landing.REQUEST_LANDING_COLUMNS)


def run_message_landing(spark: SparkSession, brokers: str, table_root: str, checkpoint_root: str) -> list[StreamingQuery]:
    """Land the driver topics and the order topic from their earliest offsets; runs until stopped."""
    drivers = landing.driver_landing_rows(kafka_messages(spark, brokers, DRIVER_TOPICS))
    requests = landing.request_landing_rows(kafka_messages(spark, brokers, REQUEST_TOPIC))
    trigger = {"processingTime": "1 minute"}
    return [
        landing.start_landing(drivers, f"{table_root}/drivers", f"{checkpoint_root}/drivers", trigger),
        landing.start_landing(requests, f"{table_root}/requests", f"{checkpoint_root}/requests", trigger),
    ]


# ------------------------------------------------------------ event windows

def stream_flow_index_windows(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "stream_flow_index_windows")
    clock_dir = f"{root}/clock"

    def start():
        df = windows.flow_index_windows(_drivers(spark, folder), heartbeats(spark, clock_dir))
        return [windows.start_append(df, f"{root}/out", f"{root}/checkpoint", REPLAY)]

    replay_to_end(start, clock_dir)
    return spark.read.parquet(f"{root}/out")


def stream_supply_demand_windows(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "stream_supply_demand_windows")
    clock_dir = f"{root}/clock"

    def start():
        d, r = _drivers(spark, folder), _requests(spark, folder)
        df = windows.supply_demand_windows(d, r, heartbeats(spark, clock_dir))
        late = windows.late_rows(_drivers(spark, folder), _requests(spark, folder))
        return [
            windows.start_append(df, f"{root}/out", f"{root}/checkpoint/windows", REPLAY),
            windows.start_late_counts(late, f"{root}/late", f"{root}/checkpoint/late", REPLAY),
        ]

    replay_to_end(start, clock_dir)
    return spark.read.parquet(f"{root}/out")


def run_event_windows(spark: SparkSession, brokers: str, output: str, checkpoint: str) -> list[StreamingQuery]:
    """Windowed supply/demand and flow index from live topics; windows close on time on quiet topics too."""
    trigger = {"processingTime": "1 minute"}
    d = kafka_messages(spark, brokers, DRIVER_TOPICS)
    r = kafka_messages(spark, brokers, REQUEST_TOPIC)
    ratio = windows.supply_demand_windows(d, r, wall_clock(spark))
    flow = windows.flow_index_windows(d, wall_clock(spark))
    return [
        windows.start_append(ratio, f"{output}/supply_demand", f"{checkpoint}/supply_demand", trigger),
        windows.start_append(flow, f"{output}/flow_index", f"{checkpoint}/flow_index", trigger),
        windows.start_late_counts(windows.late_rows(d, r), f"{output}/late", f"{checkpoint}/late", trigger),
    ]


# ---------------------------------------------------------- arrival batches

def _replayed_snapshots(spark: SparkSession, folder: str, name: str) -> str:
    """Run the snapshot job over both message tables and return its output folder."""
    root = fresh_dir(spark, name)
    clock_dir = f"{root}/clock"

    def start():
        d, r = _drivers(spark, folder), _requests(spark, folder)
        return [snapshots.start_snapshot_job(spark, d, r, f"{root}/out", f"{root}/checkpoint", heartbeats(spark, clock_dir), REPLAY)]

    replay_to_end(start, clock_dir)
    return f"{root}/out"


def stream_batch_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Supply/demand ratio and flow index per arrival batch and cell, as the snapshot job wrote them."""
    return snapshots.read_snapshot_metrics(spark, _replayed_snapshots(spark, folder, "stream_batch_snapshots_job"))


def live_batch_completions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which batches the snapshot job completed, quiet ones included, with their messages and cells."""
    return snapshots.read_completions(spark, _replayed_snapshots(spark, folder, "live_batch_completions_job"))


def shortage_alert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for cells short of drivers, from the batches that the snapshot job completes."""
    root = _replayed_snapshots(spark, folder, "shortage_alert_job")
    fn = alerts.shortage_writer(root, f"{root}-alerts")
    replay_to_end(lambda: [refresh.start_commit_stream(_live_commits(spark, root, "ratio"), fn, f"{root}-alerts/_checkpoint", REPLAY)])
    return alerts.read_alerts(spark, root, f"{root}-alerts")


def run_shortage_alerts(spark: SparkSession, snapshot_root: str, output: str) -> StreamingQuery:
    """Follow the live snapshot job and write each change of a shortage alert under ``<output>/changes``."""
    fn = alerts.shortage_writer(snapshot_root, output)
    return refresh.start_commit_stream(_live_commits(spark, snapshot_root, "ratio"), fn, f"{output}/_checkpoint", {"processingTime": "30 seconds"})


def run_stream_batch_snapshots(
    spark: SparkSession, brokers: str, driver_topics: str, output: str, checkpoint: str | None = None
) -> StreamingQuery:
    """The live snapshot job: subscribe to the driver topics and ``order``, write snapshots under ``output``."""
    checkpoint = checkpoint or f"{work_root(spark)}/stream_batch_snapshots"
    d = kafka_messages(spark, brokers, driver_topics)
    r = kafka_messages(spark, brokers, REQUEST_TOPIC)
    return snapshots.start_snapshot_job(spark, d, r, output, checkpoint, wall_clock(spark), live=True)


def processing_time_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each micro-batch on its own, as first deployed; a replay of the tables is one micro-batch."""
    root = fresh_dir(spark, "processing_time_batches")

    def start():
        return [
            snapshots.start_processing_time_batches(
                spark, _drivers(spark, folder), _requests(spark, folder), f"{root}/out", f"{root}/checkpoint", REPLAY
            )
        ]

    replay_to_end(start)
    lines = snapshots.read_snapshot_lines(spark, f"{root}/out")
    from gridpulse.operators.snapshots import classify_lines

    c = classify_lines(lines).filter(F.col("reason").isNull())
    return c.select("launch_ms", "batch_ms", "kind", "cell", "value")


def run_processing_time_batches(spark: SparkSession, brokers: str, driver_topics: str, output: str, checkpoint: str) -> StreamingQuery:
    """The live metrics exactly as first deployed: wall-clock batches from the latest offsets."""
    d = kafka_messages(spark, brokers, driver_topics, starting_offsets="latest")
    r = kafka_messages(spark, brokers, REQUEST_TOPIC, starting_offsets="latest")
    return snapshots.start_processing_time_batches(spark, d, r, output, checkpoint)


# ------------------------------------------------------ snapshot consumers

COMMITS_SCHEMA = "snapshot_dir string, committed_at timestamp"


def _live_commits(spark: SparkSession, snapshot_root: str, kind: str | None = None) -> DataFrame:
    """Completions as they come, of one kind or both; the consumers may start before the first snapshot."""
    folder = f"{snapshot_root.rstrip('/')}/_commits" + (f"/kind={kind}" if kind else "")
    ensure_folder(spark, folder)
    return spark.readStream.schema(COMMITS_SCHEMA).parquet(folder)


def live_heat_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "live_heat_refresh_job")
    lines = read_table(spark, folder, "snapshot_lines")
    commits = replay_table(spark, table_path(folder, "snapshot_commits"), COMMITS_SCHEMA)
    fn = refresh.heat_refresh_writer(spark, refresh.lines_table(lines), f"{root}/layers", f"{root}/state")
    replay_to_end(lambda: [refresh.start_commit_stream(commits, fn, f"{root}/checkpoint", REPLAY)])
    return refresh.read_layers(spark, f"{root}/layers")


def run_live_heat_refresh(spark: SparkSession, snapshot_root: str, layer_out: str) -> StreamingQuery:
    """Rebuild the current layer of a snapshot root and kind whenever one of its snapshots completes."""
    commits = _live_commits(spark, snapshot_root)
    fn = refresh.heat_refresh_writer(spark, refresh.snapshot_text_lines(spark), f"{layer_out}/layers", f"{layer_out}/_state")
    return refresh.start_commit_stream(commits, fn, f"{layer_out}/_checkpoint", {"processingTime": "30 seconds"})


def live_cell_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "live_cell_state_merge")
    lines = read_table(spark, folder, "snapshot_lines")
    commits = replay_table(spark, table_path(folder, "snapshot_commits"), COMMITS_SCHEMA)
    fn = refresh.cell_state_merger(spark, refresh.lines_table(lines), f"{root}/state")
    replay_to_end(lambda: [refresh.start_commit_stream(commits, fn, f"{root}/checkpoint", REPLAY)])
    return refresh.read_cell_state(spark, f"{root}/state")


def run_live_cell_state_merge(spark: SparkSession, snapshot_root: str, state: str) -> StreamingQuery:
    commits = _live_commits(spark, snapshot_root)
    fn = refresh.cell_state_merger(spark, refresh.snapshot_text_lines(spark), f"{state}/state")
    return refresh.start_commit_stream(commits, fn, f"{state}/_checkpoint", {"processingTime": "30 seconds"})


# ---------------------------------------------------------------- checking SQL

DRIVER_MESSAGE_LANDING_SQL = f"""
WITH {mq.PINGS_CTE}
SELECT topic, kafka_partition, kafka_offset, {d.utc('kafka_ts')} AS kafka_ts, id_f AS driver_id, lon, lat,
       ts_f AS ts_ms,
       CASE WHEN lon IS NULL OR lat IS NULL THEN 'malformed'
            WHEN id_f IS NULL OR ts_f IS NULL THEN 'coords_only' ELSE 'ok' END AS status, value
FROM ping_parsed"""

REQUEST_MESSAGE_LANDING_SQL = f"""
WITH {mq.REQUESTS_CTE}
SELECT topic, kafka_partition, kafka_offset, {d.utc('kafka_ts')} AS kafka_ts, request_id, lon, lat,
       CASE WHEN lon IS NULL OR lat IS NULL THEN 'malformed' ELSE 'ok' END AS status, value
FROM req_parsed"""

# Device-time windows of flow pings; a ping counts when it arrives before the window end plus two minutes.
_COUNTED_PINGS_CTE = """
fw AS (SELECT *, ts_ms - (((ts_ms % 600000) + 600000) % 600000) AS ws FROM flow),
counted AS (SELECT * FROM fw WHERE epoch_us(kafka_ts) < (ws + 720000) * 1000)"""

STREAM_FLOW_INDEX_WINDOWS_SQL = f"""
WITH {mq.PINGS_CTE}, {_COUNTED_PINGS_CTE},
mins AS (SELECT ws, k, driver_id, minute, count(*) AS n FROM counted GROUP BY ALL),
drv AS (SELECT ws, k, driver_id, count(*) AS m, sum(n) AS p FROM mins GROUP BY ALL),
cel AS (SELECT ws, k, count(*) AS n_drivers, CAST(sum(p) AS BIGINT) AS n_pings, count(*) / sum(p / m) AS flow_index
        FROM drv GROUP BY ALL)
SELECT make_timestamp(ws * 1000) AS window_start, {d.key_code('k')} AS cell, n_drivers, n_pings, flow_index FROM cel"""

STREAM_SUPPLY_DEMAND_WINDOWS_SQL = f"""
WITH {mq.PINGS_CTE}, {mq.REQUESTS_CTE}, {_COUNTED_PINGS_CTE},
sides AS (SELECT ws, k, 1 AS s, 0 AS q FROM counted
          UNION ALL SELECT epoch_us(batch_start) // 1000, k, 0, 1 FROM requests),
agg AS (SELECT ws, k, CAST(sum(s) AS BIGINT) AS supply, CAST(sum(q) AS BIGINT) AS demand FROM sides GROUP BY ALL)
SELECT make_timestamp(ws * 1000) AS window_start, {d.key_code('k')} AS cell, supply, demand,
       CASE WHEN supply > 0 AND demand > 0 THEN supply / demand WHEN demand = 0 THEN CAST(supply AS DOUBLE)
            ELSE 0.0 END AS ratio
FROM agg"""

STREAM_BATCH_SNAPSHOTS_JOB_SQL = f"""
WITH {mq.BATCH_METRICS_CTE}
SELECT batch_start, kind, cell, value FROM metrics"""

SHORTAGE_ALERT_JOB_SQL = f"""
WITH short AS ({mq.SHORTAGE_CELLS_SQL}),
runs AS (SELECT *, batch_start - row_number() OVER (PARTITION BY cell ORDER BY batch_start) * INTERVAL 10 MINUTE AS run FROM short),
newest AS (SELECT max(time_bucket(INTERVAL 10 MINUTE, {d.utc('kafka_ts')})) AS b
           FROM (SELECT kafka_ts FROM driver_ping_messages UNION ALL SELECT kafka_ts FROM ride_request_messages))
SELECT cell, min(batch_start) AS first_batch, max(batch_start) AS last_batch, count(*) AS n_batches, min(ratio) AS worst_ratio,
       CAST(sum(shortfall) AS BIGINT) AS shortfall, max(batch_start) = (SELECT b FROM newest) AS is_open
FROM runs GROUP BY cell, run"""

LIVE_BATCH_COMPLETIONS_JOB_SQL = f"""
WITH {mq.BATCH_METRICS_CTE},
arrived AS (SELECT time_bucket(INTERVAL 10 MINUTE, {d.utc('kafka_ts')}) AS b FROM driver_ping_messages
            UNION ALL SELECT time_bucket(INTERVAL 10 MINUTE, {d.utc('kafka_ts')}) FROM ride_request_messages),
steps AS (SELECT unnest(generate_series(min(b), max(b), INTERVAL 10 MINUTE)) AS b FROM arrived),
msgs AS (SELECT b, count(*) AS n FROM arrived GROUP BY b),
cells_of AS (SELECT batch_start, kind, count(*) AS n FROM metrics GROUP BY ALL)
SELECT s.b AS batch_start, k.kind, coalesce(m.n, 0) AS n_messages, coalesce(c.n, 0) AS n_cells
FROM steps s CROSS JOIN (VALUES ('ratio'), ('congestion')) k(kind)
LEFT JOIN msgs m ON m.b = s.b LEFT JOIN cells_of c ON c.batch_start = s.b AND c.kind = k.kind"""

LIVE_HEAT_REFRESH_JOB_SQL = f"""
WITH {sq.COMPLETE_CELLS_CTE},
cur_dir AS (
  SELECT snapshot_dir FROM (
    SELECT snapshot_dir, row_number() OVER (PARTITION BY root, kind ORDER BY committed_at DESC, batch_ms DESC,
                                                 launch_ms DESC) AS rn
    FROM done_parsed WHERE root IS NOT NULL) WHERE rn = 1)
SELECT root, kind, batch_ms, cell, value,
       CASE WHEN value > 1 THEN 0.01 WHEN value = 0 THEN 0.99 ELSE 1.0 - value END AS opacity, {d.bounds('cell')}
FROM cells WHERE snapshot_dir IN (SELECT snapshot_dir FROM cur_dir)"""

LIVE_CELL_STATE_MERGE_SQL = sq.LIVE_CELL_STATE_SQL
