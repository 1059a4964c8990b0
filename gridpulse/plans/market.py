"""Message-table queries, each a function of (spark, folder).

They read the whole ``driver_ping_messages`` and ``ride_request_messages``
tables from ``<folder>`` as batch tables; the streaming jobs in
``gridpulse.streaming`` compute the same metrics from the topics as streams.
Batches are 10-minute arrival buckets of ``kafka_ts``; windows are 10-minute
buckets of device time. SQL constants state the results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.time import bucket_start, has_window, ms_bucket_start
from gridpulse.operators import congestion as cg
from gridpulse.operators import market as mk
from gridpulse.operators import movement as mv
from gridpulse.operators.routes import trip_cell_keys
from gridpulse.operators.messages import floor_div, ping_message_parse, request_message_parse
from gridpulse.functions.geohash import grid_key
from gridpulse.plans import duck as d
from gridpulse.plans import trips as tq
from gridpulse.sources.tables import read_table

BATCH = ["batch_start"]


def driver_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "driver_ping_messages")


def request_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ride_request_messages")


def _pings(spark, folder):
    return mk.ping_cells(ping_message_parse(driver_messages(spark, folder)))


def _flow_pings(spark, folder):
    return _pings(spark, folder).filter(F.col("for_flow"))


def _requests(spark, folder):
    return request_message_parse(request_messages(spark, folder)).withColumn("cell_key", grid_key("lon", "lat"))


def ping_message_parse_query(spark: SparkSession, folder: str) -> DataFrame:
    return ping_message_parse(driver_messages(spark, folder))


def request_message_parse_query(spark: SparkSession, folder: str) -> DataFrame:
    return request_message_parse(request_messages(spark, folder))


def ping_cells(spark: SparkSession, folder: str) -> DataFrame:
    p = _pings(spark, folder)
    return mk.spell(p.select("topic", "kafka_partition", "kafka_offset", "driver_id", "lon", "lat", "ts_ms", "cell_key"))


def request_cells(spark: SparkSession, folder: str) -> DataFrame:
    r = _requests(spark, folder)
    return mk.spell(r.select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "request_id", "lon", "lat", "cell_key"))


def cell_supply(spark: SparkSession, folder: str) -> DataFrame:
    return mk.spell(mk.supply_by(mk.with_batch(_pings(spark, folder)), BATCH))


def cell_demand(spark: SparkSession, folder: str) -> DataFrame:
    return mk.spell(mk.demand_by(mk.with_batch(_requests(spark, folder)), BATCH))


def _minute_pings(spark, folder):
    return mk.driver_minute_pings_by(mk.with_batch(_flow_pings(spark, folder)), BATCH)


def driver_minute_pings(spark: SparkSession, folder: str) -> DataFrame:
    return mk.spell(_minute_pings(spark, folder).select("batch_start", "cell_key", "driver_id", "minute", "n_pings"))


def driver_cell_rate(spark: SparkSession, folder: str) -> DataFrame:
    r = mk.driver_cell_rate_by(_minute_pings(spark, folder), BATCH)
    return mk.spell(r.select("batch_start", "cell_key", "driver_id", "n_minutes", "n_pings", "rate"))


def _flow_index(spark, folder):
    return mk.flow_index_by(mk.driver_cell_rate_by(_minute_pings(spark, folder), BATCH), BATCH)


def cell_flow_index(spark: SparkSession, folder: str) -> DataFrame:
    return mk.spell(_flow_index(spark, folder).select("batch_start", "cell_key", "n_drivers", "flow_index"))


def _ratio(spark, folder):
    return mk.supply_demand_by(mk.with_batch(_pings(spark, folder)), mk.with_batch(_requests(spark, folder)), BATCH)


def supply_demand_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return mk.spell(_ratio(spark, folder))


def shortage_cells(spark: SparkSession, folder: str) -> DataFrame:
    r = supply_demand_ratio(spark, folder).filter((F.col("demand") > 0) & (F.col("ratio") < 1))
    return r.withColumn("shortfall", F.col("demand") - F.col("supply"))


def shortage_nearby_supply(spark: SparkSession, folder: str) -> DataFrame:
    return mk.spell(mk.nearby_supply(_ratio(spark, folder), BATCH))


def cell_speed_from_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean speed of the drivers in each cell and 10-minute window of device time."""
    return mk.spell(mv.cell_speed(mv.driver_steps(_flow_pings(spark, folder))))


def driver_cell_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """How long drivers stay in each cell, by the 10-minute window in which they came."""
    return mk.spell(mv.cell_dwell(mv.driver_steps(_flow_pings(spark, folder))))


def shortage_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    short = (F.col("demand") > 0) & (F.col("ratio") < 1)
    agg = _ratio(spark, folder).groupBy("cell_key").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count(F.when(short, 1)).alias("n_shortage"),
        F.min(F.when(short, F.col("ratio"))).alias("worst_ratio"),
        F.sum("demand").cast("long").alias("total_demand"),
        F.sum("supply").cast("long").alias("total_supply"),
    )
    return mk.spell(agg)


def driver_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    p = _flow_pings(spark, folder).withColumn("minute", floor_div(F.col("ts_ms"), 60_000))
    seen = p.groupBy("driver_id", "minute", "cell_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last")
    )
    agg = seen.groupBy("driver_id").agg(
        F.sum("n").alias("n_pings"),
        F.countDistinct("minute").alias("n_minutes"),
        F.countDistinct("cell_key").alias("n_cells"),
        F.min("first").alias("first_ts_ms"),
        F.max("last").alias("last_ts_ms"),
    )
    return agg.withColumn("pings_per_minute", F.col("n_pings") / F.col("n_minutes"))


def distinct_drivers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ per window and cell: a mergeable sketch, so hot cells never gather their ids."""
    p = _flow_pings(spark, folder).filter(has_window("ts_ms")).withColumn("window_start", ms_bucket_start("ts_ms"))
    agg = p.groupBy("window_start", "cell_key").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.approx_count_distinct("driver_id", rsd=0.02).cast("long").alias("n_drivers_est"),
    )
    return mk.spell(agg)


def late_ping_report(spark: SparkSession, folder: str) -> DataFrame:
    return mk.late_ping_report(_flow_pings(spark, folder))


def malformed_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    return mk.message_status_counts(driver_messages(spark, folder), request_messages(spark, folder))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return mk.duplicate_messages(driver_messages(spark, folder), request_messages(spark, folder))


def arrival_vs_event_supply_drift(spark: SparkSession, folder: str) -> DataFrame:
    p = _pings(spark, folder)
    arrival = p.select(bucket_start("kafka_ts").alias("bucket_start"), "cell_key", F.lit(1).alias("a"), F.lit(0).alias("e"))
    event = p.filter(F.col("for_flow") & has_window("ts_ms")).select(
        ms_bucket_start("ts_ms").alias("bucket_start"), "cell_key", F.lit(0).alias("a"), F.lit(1).alias("e")
    )
    agg = arrival.unionByName(event).groupBy("bucket_start", "cell_key").agg(
        F.sum("a").cast("long").alias("arrival_supply"), F.sum("e").cast("long").alias("event_supply")
    )
    return mk.spell(agg.withColumn("diff", F.col("arrival_supply") - F.col("event_supply")))


def cell_rectangles(spark: SparkSession, folder: str) -> DataFrame:
    return mk.cell_rectangles(_pings(spark, folder))


def cell_rectangles_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return mk.cell_rectangles(_pings(spark, folder), legacy=True)


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Both live metrics per arrival batch and cell: kind ``ratio`` and kind ``congestion`` (flow index)."""
    ratio = _ratio(spark, folder).select("batch_start", F.lit("ratio").alias("kind"), "cell_key", F.col("ratio").alias("value"))
    flow = _flow_index(spark, folder).select(
        "batch_start", F.lit("congestion").alias("kind"), "cell_key", F.col("flow_index").alias("value")
    )
    return ratio.unionByName(flow)


def flow_vs_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Live flow index per cell, averaged over its batches, beside its 2015 trip congestion."""
    congestion = cg.congestion_by_key(trip_cell_keys(tq.clean_trips(spark, folder), "sampled"))
    return cg.flow_vs_congestion(congestion, _flow_index(spark, folder))


def window_heat_layers(spark: SparkSession, folder: str) -> DataFrame:
    m = mk.spell(batch_metrics(spark, folder))
    return mk.with_bounds(m.withColumn("opacity", mk.live_opacity(F.col("value"))))


# ---------------------------------------------------------------- checking SQL

PINGS_CTE = f"""
ping_fields AS (SELECT *, string_split(value, ',') AS p FROM driver_ping_messages),
ping_parsed AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, value,
         {d.int32('p[1]')} AS id_f, {d.double('p[2]')} AS lon, {d.double('p[3]')} AS lat, {d.int64('p[4]')} AS ts_f
  FROM ping_fields),
pings AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN id_f IS NOT NULL AND ts_f IS NOT NULL THEN id_f END AS driver_id, lon, lat,
         CASE WHEN id_f IS NOT NULL AND ts_f IS NOT NULL THEN ts_f END AS ts_ms,
         (id_f IS NOT NULL AND ts_f IS NOT NULL) AS for_flow,
         {d.key('lon', 'lat')} AS k, {d.bucket10('kafka_ts')} AS batch_start
  FROM ping_parsed WHERE lon IS NOT NULL AND lat IS NOT NULL),
flow AS (SELECT *, CAST(floor(ts_ms / 60000.0) AS BIGINT) AS minute FROM pings WHERE for_flow)"""

REQUESTS_CTE = f"""
req_fields AS (SELECT *, string_split(value, ',') AS p FROM ride_request_messages),
req_parsed AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, value,
         CASE WHEN {d.trimmed('p[1]')} <> '' THEN {d.trimmed('p[1]')} END AS request_id,
         {d.double('p[2]')} AS lon, {d.double('p[3]')} AS lat
  FROM req_fields),
requests AS (
  SELECT *, {d.key('lon', 'lat')} AS k, {d.bucket10('kafka_ts')} AS batch_start
  FROM req_parsed WHERE lon IS NOT NULL AND lat IS NOT NULL)"""

PING_MESSAGE_PARSE_QUERY_SQL = f"""
WITH {PINGS_CTE}
SELECT topic, kafka_partition, kafka_offset, {d.utc('kafka_ts')} AS kafka_ts, driver_id, lon, lat, ts_ms, for_flow
FROM pings"""

REQUEST_MESSAGE_PARSE_QUERY_SQL = f"""
WITH {REQUESTS_CTE}
SELECT topic, kafka_partition, kafka_offset, {d.utc('kafka_ts')} AS kafka_ts, request_id, lon, lat FROM requests"""

PING_CELLS_SQL = f"""
WITH {PINGS_CTE}
SELECT topic, kafka_partition, kafka_offset, driver_id, lon, lat, ts_ms, {d.key_code('k')} AS cell FROM pings"""

REQUEST_CELLS_SQL = f"""
WITH {REQUESTS_CTE}
SELECT topic, kafka_partition, kafka_offset, {d.utc('kafka_ts')} AS kafka_ts, request_id, lon, lat,
       {d.key_code('k')} AS cell FROM requests"""

CELL_SUPPLY_SQL = f"""
WITH {PINGS_CTE}, agg AS (SELECT batch_start, k, count(*) AS supply FROM pings GROUP BY ALL)
SELECT batch_start, {d.key_code('k')} AS cell, supply FROM agg"""

CELL_DEMAND_SQL = f"""
WITH {REQUESTS_CTE}, agg AS (SELECT batch_start, k, count(*) AS demand FROM requests GROUP BY ALL)
SELECT batch_start, {d.key_code('k')} AS cell, demand FROM agg"""

_MINUTES_CTE = """
minutes AS (SELECT batch_start, k, driver_id, minute, count(*) AS n_pings FROM flow GROUP BY ALL),
rates AS (SELECT batch_start, k, driver_id, count(*) AS n_minutes, CAST(sum(n_pings) AS BIGINT) AS n_pings,
                 sum(n_pings) / count(*) AS rate FROM minutes GROUP BY ALL),
flow_index AS (SELECT batch_start, k, count(*) AS n_drivers, count(*) / sum(rate) AS flow_index FROM rates GROUP BY ALL)"""

DRIVER_MINUTE_PINGS_SQL = f"""
WITH {PINGS_CTE}, {_MINUTES_CTE}
SELECT batch_start, {d.key_code('k')} AS cell, driver_id, minute, n_pings FROM minutes"""

DRIVER_CELL_RATE_SQL = f"""
WITH {PINGS_CTE}, {_MINUTES_CTE}
SELECT batch_start, {d.key_code('k')} AS cell, driver_id, n_minutes, n_pings, rate FROM rates"""

CELL_FLOW_INDEX_SQL = f"""
WITH {PINGS_CTE}, {_MINUTES_CTE}
SELECT batch_start, {d.key_code('k')} AS cell, n_drivers, flow_index FROM flow_index"""

_RATIO_CTE = """
sides AS (SELECT batch_start, k, 1 AS s, 0 AS q FROM pings UNION ALL SELECT batch_start, k, 0, 1 FROM requests),
ratio AS (
  SELECT batch_start, k, CAST(sum(s) AS BIGINT) AS supply, CAST(sum(q) AS BIGINT) AS demand
  FROM sides GROUP BY ALL),
ratio_v AS (
  SELECT *, CASE WHEN supply > 0 AND demand > 0 THEN supply / demand WHEN demand = 0 THEN CAST(supply AS DOUBLE)
                 ELSE 0.0 END AS ratio FROM ratio)"""

SUPPLY_DEMAND_RATIO_SQL = f"""
WITH {PINGS_CTE}, {REQUESTS_CTE}, {_RATIO_CTE}
SELECT batch_start, {d.key_code('k')} AS cell, supply, demand, ratio FROM ratio_v"""

SHORTAGE_CELLS_SQL = f"""
WITH {PINGS_CTE}, {REQUESTS_CTE}, {_RATIO_CTE}
SELECT batch_start, {d.key_code('k')} AS cell, supply, demand, ratio, demand - supply AS shortfall
FROM ratio_v WHERE demand > 0 AND ratio < 1"""

SHORTAGE_NEARBY_SUPPLY_SQL = f"""
WITH {PINGS_CTE}, {REQUESTS_CTE}, {_RATIO_CTE},
placed AS (SELECT *, k >> 15 AS x, k & 32767 AS y FROM ratio_v),
near AS (
  SELECT s.batch_start, s.k, s.supply, s.demand, CAST(coalesce(sum(n.supply), 0) AS BIGINT) AS nearby_supply,
         CAST(coalesce(sum(n.demand), 0) AS BIGINT) AS nearby_demand
  FROM placed s LEFT JOIN placed n
    ON n.batch_start = s.batch_start AND abs(n.x - s.x) <= 1 AND abs(n.y - s.y) <= 1 AND n.k <> s.k
  WHERE s.demand > 0 AND s.ratio < 1 GROUP BY ALL)
SELECT batch_start, {d.key_code('k')} AS cell, supply, demand, nearby_supply, nearby_demand,
       (supply + nearby_supply) / (demand + nearby_demand) AS area_ratio,
       supply + nearby_supply >= demand + nearby_demand AS is_local FROM near"""

_STEPS_CTE = f"""
usable AS (
  SELECT driver_id, ts_ms, lon, lat, k FROM pings
  WHERE for_flow AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND ts_ms BETWEEN 0 AND 253402300799999
  QUALIFY row_number() OVER (PARTITION BY driver_id, ts_ms ORDER BY lon, lat) = 1),
followed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, lead(k) OVER w AS next_k, lead(lon) OVER w AS lon2, lead(lat) OVER w AS lat2
  FROM usable WINDOW w AS (PARTITION BY driver_id ORDER BY ts_ms)),
measured AS (
  SELECT *, 6371000 * 2 * asin(least(1, sqrt(pow(sin(radians(lat2 - lat) / 2), 2)
              + cos(radians(lat)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon) / 2), 2)))) AS metres FROM followed),
steps AS (SELECT *, coalesce(gap <= 60000 AND metres / (gap / 1000) <= 50, false) AS counts FROM measured)"""

CELL_SPEED_FROM_PINGS_SQL = f"""
WITH {PINGS_CTE}, {_STEPS_CTE},
agg AS (
  SELECT {d.ms_bucket10('ts_ms')} AS window_start, k, count(DISTINCT driver_id) AS n_drivers, count(*) AS n_steps,
         sum(metres) / (sum(gap) / 1000) * 3.6 AS speed_kmh
  FROM steps WHERE counts GROUP BY ALL)
SELECT window_start, {d.key_code('k')} AS cell, n_drivers, n_steps, speed_kmh FROM agg"""

DRIVER_CELL_DWELL_SQL = f"""
WITH {PINGS_CTE}, {_STEPS_CTE},
marked AS (
  SELECT *, CASE WHEN lag(counts AND next_k = k) OVER w THEN 0 ELSE 1 END AS begins
  FROM steps WINDOW w AS (PARTITION BY driver_id ORDER BY ts_ms)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY driver_id ORDER BY ts_ms) AS visit FROM marked),
visits AS (
  SELECT driver_id, visit, k, min(ts_ms) AS first_ms, max(CASE WHEN counts AND next_k <> k THEN ts_ms + gap END) AS left_ms
  FROM numbered GROUP BY ALL),
agg AS (
  SELECT {d.ms_bucket10('first_ms')} AS window_start, k, count(*) AS n_visits, count(left_ms) AS n_left,
         avg((left_ms - first_ms) / 1000) AS mean_stay_s, max((left_ms - first_ms) / 1000) AS max_stay_s
  FROM visits GROUP BY ALL)
SELECT window_start, {d.key_code('k')} AS cell, n_visits, n_left, mean_stay_s, max_stay_s FROM agg"""

SHORTAGE_WINDOW_COUNTS_SQL = f"""
WITH {PINGS_CTE}, {REQUESTS_CTE}, {_RATIO_CTE},
agg AS (
  SELECT k, count(*) AS n_batches, count(*) FILTER (WHERE demand > 0 AND ratio < 1) AS n_shortage,
         min(ratio) FILTER (WHERE demand > 0 AND ratio < 1) AS worst_ratio,
         CAST(sum(demand) AS BIGINT) AS total_demand, CAST(sum(supply) AS BIGINT) AS total_supply
  FROM ratio_v GROUP BY k)
SELECT {d.key_code('k')} AS cell, n_batches, n_shortage, worst_ratio, total_demand, total_supply FROM agg"""

DRIVER_ACTIVITY_SUMMARY_SQL = f"""
WITH {PINGS_CTE}
SELECT driver_id, count(*) AS n_pings, count(DISTINCT minute) AS n_minutes, count(DISTINCT k) AS n_cells,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) / count(DISTINCT minute) AS pings_per_minute
FROM flow GROUP BY driver_id"""

LATE_PING_REPORT_SQL = f"""
WITH {PINGS_CTE},
w AS (SELECT ts_ms - (((ts_ms % 600000) + 600000) % 600000) AS ws, epoch_us(kafka_ts) AS arr FROM flow),
m AS (SELECT ws, arr - (ws + 720000) * 1000 AS miss_us FROM w)
SELECT make_timestamp(ws * 1000) AS window_start, count(*) AS n_pings, count(*) FILTER (WHERE miss_us >= 0) AS n_late,
       max(miss_us // 1000) FILTER (WHERE miss_us >= 0) AS max_late_ms
FROM m GROUP BY ws"""

MALFORMED_MESSAGE_COUNTS_SQL = f"""
WITH {PINGS_CTE}, {REQUESTS_CTE},
st AS (
  SELECT topic, kafka_ts,
         CASE WHEN lon IS NULL OR lat IS NULL THEN 'malformed'
              WHEN id_f IS NULL OR ts_f IS NULL THEN 'coords_only' ELSE 'ok' END AS status FROM ping_parsed
  UNION ALL
  SELECT topic, kafka_ts, CASE WHEN lon IS NULL OR lat IS NULL THEN 'malformed' ELSE 'ok' END FROM req_parsed)
SELECT topic, {d.bucket10('kafka_ts')} AS batch_start, count(*) AS n_messages,
       count(*) FILTER (WHERE status = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE status = 'coords_only') AS n_supply_only
FROM st GROUP BY ALL"""

DUPLICATE_MESSAGE_REPORT_SQL = f"""
WITH m AS (SELECT topic, value, kafka_ts, kafka_partition FROM driver_ping_messages
           UNION ALL SELECT topic, value, kafka_ts, kafka_partition FROM ride_request_messages)
SELECT topic, value, count(*) AS n_copies, {d.utc('min(kafka_ts)')} AS first_kafka_ts,
       {d.utc('max(kafka_ts)')} AS last_kafka_ts, count(DISTINCT kafka_partition) AS n_partitions
FROM m WHERE value IS NOT NULL AND value <> '' GROUP BY topic, value HAVING count(*) > 1"""

ARRIVAL_VS_EVENT_SUPPLY_DRIFT_SQL = f"""
WITH {PINGS_CTE},
sides AS (SELECT batch_start AS b, k, 1 AS a, 0 AS e FROM pings
          UNION ALL SELECT {d.ms_bucket10('ts_ms')}, k, 0, 1 FROM flow),
agg AS (SELECT b, k, CAST(sum(a) AS BIGINT) AS arrival_supply, CAST(sum(e) AS BIGINT) AS event_supply
        FROM sides GROUP BY ALL)
SELECT b AS bucket_start, {d.key_code('k')} AS cell, arrival_supply, event_supply,
       arrival_supply - event_supply AS diff FROM agg"""

CELL_RECTANGLES_SQL = f"""
WITH {PINGS_CTE}, c AS (SELECT DISTINCT {d.key_code('k')} AS cell FROM pings)
SELECT cell, {d.bounds('cell')} FROM c"""

CELL_RECTANGLES_LEGACY_SQL = f"""
WITH {PINGS_CTE}, c AS (SELECT DISTINCT {d.key_code('k')} AS cell FROM pings)
SELECT cell, {d.south('cell')} + 0.00275 AS north, {d.south('cell')} - 0.00275 AS south,
       {d.west('cell')} + 0.0055 AS east, {d.west('cell')} - 0.0055 AS west FROM c"""

BATCH_METRICS_CTE = f"""
{PINGS_CTE}, {REQUESTS_CTE}, {_RATIO_CTE}, {_MINUTES_CTE},
metrics AS (
  SELECT batch_start, 'ratio' AS kind, {d.key_code('k')} AS cell, ratio AS value FROM ratio_v
  UNION ALL
  SELECT batch_start, 'congestion', {d.key_code('k')}, flow_index FROM flow_index)"""

WINDOW_HEAT_LAYERS_SQL = f"""
WITH {BATCH_METRICS_CTE}
SELECT batch_start, kind, cell, value,
       CASE WHEN value > 1 THEN 0.01 WHEN value = 0 THEN 0.99 ELSE 1.0 - value END AS opacity, {d.bounds('cell')}
FROM metrics"""

FLOW_VS_CONGESTION_SQL = f"""
WITH cc AS ({tq.CELL_CONGESTION_SQL}),
fi AS ({CELL_FLOW_INDEX_SQL}),
f AS (SELECT cell, avg(flow_index) AS mean_flow_index, count(*) AS n_batches FROM fi GROUP BY cell)
SELECT cc.cell, cc.avg_block_time, cc.n_trips, f.mean_flow_index, f.n_batches FROM cc JOIN f USING (cell)"""
