"""Trip-table queries, each a function of (spark, folder) over ``taxi_trip_rows``.

Every function reads the whole raw trip table from ``<folder>`` and returns a
lazy DataFrame; nothing is collected. The default period is the year 2015 and
the heat threshold 300 seconds. SQL constants beside the functions state the
same results for DuckDB over a view named ``taxi_trip_rows``; tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.functions.time import midnight_utc
from gridpulse.operators import congestion as cg
from gridpulse.operators import routes as rt
from gridpulse.operators import trips as tp
from gridpulse.plans import duck as d
from gridpulse.sources.tables import read_trip_rows, table_path

START, END = "2015-01-01", "2016-01-01"
THRESHOLD = 300.0


def raw_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_trip_rows(spark, table_path(folder, "taxi_trip_rows"), fmt="parquet")


def clean_trips(spark: SparkSession, folder: str, start: str = START, end: str = END) -> DataFrame:
    return tp.trip_clean(tp.trip_normalize(raw_trips(spark, folder)), start, end)


def trip_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return tp.trip_normalize(raw_trips(spark, folder))


def trip_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_trips(spark, folder)


def trip_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return tp.trip_rejects(raw_trips(spark, folder), START, END)


def trip_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return tp.trip_quality_by_file(raw_trips(spark, folder), START, END)


def trip_calendar_slice(spark: SparkSession, folder: str) -> DataFrame:
    return tp.trip_calendar_slice(clean_trips(spark, folder), "1wd")


def trip_cells_sampled(spark: SparkSession, folder: str) -> DataFrame:
    return rt.trip_cells(clean_trips(spark, folder), "sampled")


def trip_cells_exact(spark: SparkSession, folder: str) -> DataFrame:
    return rt.trip_cells(clean_trips(spark, folder), "exact")


def trip_cell_time(spark: SparkSession, folder: str) -> DataFrame:
    return rt.trip_cell_time(clean_trips(spark, folder))


def cell_congestion(spark: SparkSession, folder: str) -> DataFrame:
    return cg.cell_congestion(clean_trips(spark, folder))


def cell_congestion_exact(spark: SparkSession, folder: str) -> DataFrame:
    return cg.cell_congestion(clean_trips(spark, folder), cover="exact")


def cell_congestion_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return cg.cell_congestion_by_calendar(clean_trips(spark, folder), "h")


def slowest_cells_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return cg.slowest_cells_top_k(cell_congestion(spark, folder), 20)


def congestion_period_change(spark: SparkSession, folder: str) -> DataFrame:
    return cg.congestion_period_change(clean_trips(spark, folder, "2015-01-01", "2016-01-01"), midnight_utc("2015-07-01"))


def peak_hour_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    return cg.peak_hour_per_cell(cell_congestion_by_calendar(spark, folder))


def cell_block_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return cg.cell_block_time_quantiles(clean_trips(spark, folder))


def trip_endpoint_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cg.trip_endpoint_cell_counts(clean_trips(spark, folder))


def trip_origin_destination(spark: SparkSession, folder: str) -> DataFrame:
    return cg.trip_origin_destination(clean_trips(spark, folder))


def route_cover_gap(spark: SparkSession, folder: str) -> DataFrame:
    return cg.route_cover_gap(clean_trips(spark, folder))


def congested_cell_zones(spark: SparkSession, folder: str) -> DataFrame:
    return cg.congested_cell_zones(cell_congestion(spark, folder), THRESHOLD)


def trip_heat_layer(spark: SparkSession, folder: str) -> DataFrame:
    return cg.trip_heat_layer(cell_congestion(spark, folder), THRESHOLD)


# ---------------------------------------------------------------- checking SQL

_BOX = tp.NYC
_T0, _T1 = 1420070400, 1451606400  # 2015-01-01 and 2016-01-01 at 00:00:00 UTC

NORMALIZED_CTE = f"""
normalized AS (
  SELECT {d.epoch_seconds('tpep_pickup_datetime')} AS pickup_time,
         {d.epoch_seconds('tpep_dropoff_datetime')} AS dropoff_time,
         {d.double('pickup_longitude')} AS pu_lon, {d.double('pickup_latitude')} AS pu_lat,
         {d.double('dropoff_longitude')} AS do_lon, {d.double('dropoff_latitude')} AS do_lat,
         payment_type, trip_distance, source_file,
         tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude, pickup_latitude,
         dropoff_longitude, dropoff_latitude
  FROM taxi_trip_rows)"""


def clean_cte(t0: int = _T0, t1: int = _T1, name: str = "clean") -> str:
    b = _BOX
    return f"""
{name} AS MATERIALIZED (
  SELECT row_number() OVER () AS trip_id, pickup_time, dropoff_time, dropoff_time - pickup_time AS duration,
         pu_lon, pu_lat, do_lon, do_lat, payment_type, trip_distance, source_file
  FROM normalized
  WHERE dropoff_time - pickup_time >= 5 AND pickup_time > {t0} AND dropoff_time < {t1}
    AND pu_lon > {b.west} AND pu_lon < {b.east} AND pu_lat > {b.south} AND pu_lat < {b.north}
    AND do_lon > {b.west} AND do_lon < {b.east} AND do_lat > {b.south} AND do_lat < {b.north})"""


def sampled_cte(src: str = "clean", name: str = "sampled") -> str:
    """Distinct sampled-route keys per trip, with the route size."""
    return f"""
{name}_params AS (
  SELECT *, do_lon - pu_lon AS dx, do_lat - pu_lat AS dy FROM {src}),
{name}_steps AS (
  SELECT *,
    CASE WHEN dy = 0 THEN LEAST(pu_lon, do_lon) ELSE pu_lon END AS x0,
    CASE WHEN dy = 0 THEN 0.0 ELSE sign(dy) * 5e-3 END AS sy,
    CASE WHEN dy = 0 THEN 5e-3 WHEN dx = 0 THEN 0.0 ELSE 5e-3 * dx / abs(dy) END AS sx
  FROM {name}_params),
{name}_n AS (
  SELECT *,
    CAST(CASE WHEN dx = 0 AND dy = 0 THEN 0
         WHEN dy = 0 THEN floor(abs(dx) / 5e-3) + 2
         WHEN dx = 0 THEN floor(abs(dy) / 5e-3) + 2
         ELSE GREATEST(0, LEAST(floor(abs(dy) / 5e-3) + 2, floor((dx + sy) / sx) + 1)) END AS BIGINT) AS n
  FROM {name}_steps),
{name}_pts AS (
  SELECT DISTINCT trip_id,
    (CAST(floor((x0 + i * sx) / {d.W!r}) AS BIGINT) + {d.HALF}) * {d.SIDE}
      + CAST(floor((pu_lat + i * sy) / {d.H!r}) AS BIGINT) + {d.HALF} AS k
  FROM {name}_n, LATERAL (SELECT unnest(range(n)) AS i) WHERE n > 0),
{name} AS (
  SELECT p.trip_id, p.k, count(*) OVER (PARTITION BY p.trip_id) AS n_cells FROM {name}_pts p)"""


def exact_cte(src: str = "clean", name: str = "exact") -> str:
    """Exact-route keys per trip, with the route size."""
    return f"""
{name}_ends AS (
  SELECT trip_id,
    CASE WHEN do_lon / {d.W!r} < pu_lon / {d.W!r} THEN do_lon / {d.W!r} ELSE pu_lon / {d.W!r} END AS xa,
    CASE WHEN do_lon / {d.W!r} < pu_lon / {d.W!r} THEN do_lat / {d.H!r} ELSE pu_lat / {d.H!r} END AS ya,
    CASE WHEN do_lon / {d.W!r} < pu_lon / {d.W!r} THEN pu_lon / {d.W!r} ELSE do_lon / {d.W!r} END AS xb,
    CASE WHEN do_lon / {d.W!r} < pu_lon / {d.W!r} THEN pu_lat / {d.H!r} ELSE do_lat / {d.H!r} END AS yb
  FROM {src}),
{name}_cols AS (
  SELECT trip_id, xa, ya, xb, yb, c FROM {name}_ends,
    LATERAL (SELECT unnest(range(CAST(floor(xa) AS BIGINT), CAST(floor(xb) AS BIGINT) + 1)) AS c)),
{name}_span AS (
  SELECT trip_id, c,
    CASE WHEN CAST(c AS DOUBLE) <= xa THEN ya ELSE ya + (CAST(c AS DOUBLE) - xa) * (yb - ya) / (xb - xa) END AS y1,
    CASE WHEN CAST(c AS DOUBLE) + 1.0 >= xb THEN yb
         ELSE ya + (CAST(c AS DOUBLE) + 1.0 - xa) * (yb - ya) / (xb - xa) END AS y2
  FROM {name}_cols),
{name}_pts AS (
  SELECT trip_id, (c + {d.HALF}) * {d.SIDE} + r + {d.HALF} AS k FROM {name}_span,
    LATERAL (SELECT unnest(range(CAST(floor(LEAST(y1, y2)) AS BIGINT), CAST(floor(GREATEST(y1, y2)) AS BIGINT) + 1)) AS r)),
{name} AS (
  SELECT trip_id, k, count(*) OVER (PARTITION BY trip_id) AS n_cells FROM {name}_pts)"""


TRIP_NORMALIZE_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT pickup_time, dropoff_time, pu_lon, pu_lat, do_lon, do_lat, payment_type, trip_distance, source_file
FROM normalized"""

TRIP_CLEAN_SQL = f"""
WITH {NORMALIZED_CTE}, {clean_cte()}
SELECT pickup_time, dropoff_time, duration, pu_lon, pu_lat, do_lon, do_lat, payment_type, trip_distance, source_file
FROM clean"""

TRIP_REJECTS_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT * FROM (
  SELECT source_file, tpep_pickup_datetime, tpep_dropoff_datetime, pickup_longitude, pickup_latitude,
         dropoff_longitude, dropoff_latitude,
    CASE WHEN pickup_time IS NULL OR dropoff_time IS NULL OR pu_lon IS NULL OR pu_lat IS NULL
              OR do_lon IS NULL OR do_lat IS NULL THEN 'unparsable'
         WHEN dropoff_time - pickup_time < 5 THEN 'too_short'
         WHEN NOT (pickup_time > {_T0} AND dropoff_time < {_T1}) THEN 'out_of_period'
         WHEN NOT (pu_lon > {_BOX.west} AND pu_lon < {_BOX.east} AND pu_lat > {_BOX.south} AND pu_lat < {_BOX.north}
               AND do_lon > {_BOX.west} AND do_lon < {_BOX.east} AND do_lat > {_BOX.south} AND do_lat < {_BOX.north})
              THEN 'out_of_area'
    END AS reason
  FROM normalized) WHERE reason IS NOT NULL"""

TRIP_QUALITY_BY_FILE_SQL = f"""
WITH {NORMALIZED_CTE},
classified AS (
  SELECT source_file, pickup_time,
    CASE WHEN pickup_time IS NULL OR dropoff_time IS NULL OR pu_lon IS NULL OR pu_lat IS NULL
              OR do_lon IS NULL OR do_lat IS NULL THEN 'unparsable'
         WHEN dropoff_time - pickup_time < 5 THEN 'too_short'
         WHEN NOT (pickup_time > {_T0} AND dropoff_time < {_T1}) THEN 'out_of_period'
         WHEN NOT (pu_lon > {_BOX.west} AND pu_lon < {_BOX.east} AND pu_lat > {_BOX.south} AND pu_lat < {_BOX.north}
               AND do_lon > {_BOX.west} AND do_lon < {_BOX.east} AND do_lat > {_BOX.south} AND do_lat < {_BOX.north})
              THEN 'out_of_area'
    END AS reason
  FROM normalized),
per_file AS (
  SELECT source_file, count(*) AS n_rows,
    count(*) FILTER (WHERE reason IS NULL) AS n_clean,
    count(*) FILTER (WHERE reason = 'unparsable') AS n_unparsable,
    count(*) FILTER (WHERE reason = 'too_short') AS n_too_short,
    count(*) FILTER (WHERE reason = 'out_of_period') AS n_out_of_period,
    count(*) FILTER (WHERE reason = 'out_of_area') AS n_out_of_area,
    count(*) FILTER (WHERE pickup_time IS NOT NULL
      AND strftime(make_timestamp(pickup_time * 1000000), '%Y-%m') <> regexp_extract(source_file, '([0-9]{{4}}-[0-9]{{2}})', 1))
      AS n_other_month
  FROM classified GROUP BY source_file),
distinct_rows AS (
  SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM taxi_trip_rows) GROUP BY source_file)
SELECT p.source_file, p.n_rows, p.n_clean, p.n_unparsable, p.n_too_short, p.n_out_of_period, p.n_out_of_area,
       p.n_rows - q.n_distinct AS n_repeats, p.n_other_month
FROM per_file p JOIN distinct_rows q USING (source_file)"""

TRIP_CALENDAR_SLICE_SQL = f"""
WITH {NORMALIZED_CTE}, {clean_cte()}
SELECT pickup_time, dropoff_time, duration, pu_lon, pu_lat, do_lon, do_lat, payment_type, trip_distance, source_file
FROM clean WHERE isodow(make_timestamp(pickup_time * 1000000)) = 1"""

TRIP_CELLS_SAMPLED_SQL = f"""
WITH {NORMALIZED_CTE}, {clean_cte()}, {sampled_cte()}
SELECT c.pickup_time, c.dropoff_time, c.pu_lon, c.pu_lat, c.do_lon, c.do_lat, {d.key_code('s.k')} AS cell,
       CAST(s.n_cells AS INTEGER) AS n_cells
FROM clean c JOIN sampled s USING (trip_id)"""

TRIP_CELLS_EXACT_SQL = f"""
WITH {NORMALIZED_CTE}, {clean_cte()}, {exact_cte()}
SELECT c.pickup_time, c.dropoff_time, c.pu_lon, c.pu_lat, c.do_lon, c.do_lat, {d.key_code('e.k')} AS cell,
       CAST(e.n_cells AS INTEGER) AS n_cells
FROM clean c JOIN exact e USING (trip_id)"""

TRIP_CELL_TIME_SQL = f"""
WITH {NORMALIZED_CTE}, {clean_cte()}, {sampled_cte()}
SELECT c.pickup_time, c.dropoff_time, c.duration, {d.key_code('s.k')} AS cell, CAST(s.n_cells AS INTEGER) AS n_cells,
       c.duration / s.n_cells AS block_time
FROM clean c JOIN sampled s USING (trip_id)"""


def _congestion_sql(route_cte: str, route: str, t0: int = _T0, t1: int = _T1) -> str:
    return f"""
WITH {NORMALIZED_CTE}, {clean_cte(t0, t1)}, {route_cte}
SELECT {d.key_code('k')} AS cell, avg(c.duration / r.n_cells) AS avg_block_time, count(*) AS n_trips
FROM clean c JOIN {route} r USING (trip_id) GROUP BY k"""


CELL_CONGESTION_SQL = _congestion_sql(sampled_cte(), "sampled")
CELL_CONGESTION_EXACT_SQL = _congestion_sql(exact_cte(), "exact")

CELL_CONGESTION_BY_CALENDAR_SQL = f"""
WITH {NORMALIZED_CTE}, {clean_cte()}, {sampled_cte()}
SELECT CAST(hour(make_timestamp(c.pickup_time * 1000000)) AS INTEGER) AS slot, {d.key_code('s.k')} AS cell,
       avg(c.duration / s.n_cells) AS avg_block_time, count(*) AS n_trips
FROM clean c JOIN sampled s USING (trip_id) GROUP BY 1, s.k"""

SLOWEST_CELLS_TOP_K_SQL = f"""
WITH cc AS ({CELL_CONGESTION_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_block_time DESC, cell ASC) AS INTEGER) AS rank, cell, avg_block_time, n_trips
FROM cc ORDER BY rank LIMIT 20"""

CONGESTION_PERIOD_CHANGE_SQL = f"""
WITH a AS ({_congestion_sql(sampled_cte(), 'sampled', _T0, 1435708800)}),
     b AS ({_congestion_sql(sampled_cte(), 'sampled', 1435708800, _T1)})
SELECT coalesce(a.cell, b.cell) AS cell, a.avg_block_time AS avg_a, a.n_trips AS n_a,
       b.avg_block_time AS avg_b, b.n_trips AS n_b, b.avg_block_time - a.avg_block_time AS change
FROM a FULL OUTER JOIN b ON a.cell = b.cell"""

PEAK_HOUR_PER_CELL_SQL = f"""
WITH h AS ({CELL_CONGESTION_BY_CALENDAR_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cell ORDER BY avg_block_time DESC, slot ASC) AS rn,
                  count(*) OVER (PARTITION BY cell) AS n_hours FROM h)
SELECT cell, slot AS peak_hour, avg_block_time, n_trips, n_hours FROM ranked WHERE rn = 1"""

TRIP_ENDPOINT_CELL_COUNTS_SQL = f"""
WITH {NORMALIZED_CTE}, {clean_cte()},
ends AS (SELECT {d.key('pu_lon', 'pu_lat')} AS k, 1 AS p, 0 AS q FROM clean
         UNION ALL SELECT {d.key('do_lon', 'do_lat')}, 0, 1 FROM clean),
agg AS (SELECT k, CAST(sum(p) AS BIGINT) AS n_pickups, CAST(sum(q) AS BIGINT) AS n_dropoffs FROM ends GROUP BY k)
SELECT {d.key_code('k')} AS cell, n_pickups, n_dropoffs FROM agg"""

TRIP_ORIGIN_DESTINATION_SQL = f"""
WITH {NORMALIZED_CTE}, {clean_cte()},
pairs AS (SELECT {d.key('pu_lon', 'pu_lat')} AS p, {d.key('do_lon', 'do_lat')} AS q, dropoff_time - pickup_time AS s FROM clean),
agg AS (SELECT p, q, count(*) AS n_trips, avg(s) AS mean_duration FROM pairs GROUP BY p, q)
SELECT {d.key_code('p')} AS pickup_cell, {d.key_code('q')} AS dropoff_cell, n_trips, mean_duration FROM agg"""

ROUTE_COVER_GAP_SQL = f"""
WITH {NORMALIZED_CTE}, {clean_cte()},
moving AS (SELECT * FROM clean WHERE do_lon <> pu_lon OR do_lat <> pu_lat),
{sampled_cte('moving')}, {exact_cte('moving')}
SELECT (SELECT count(*) FROM moving) AS n_moving_trips,
       (SELECT count(*) FROM exact) AS pairs_exact,
       (SELECT count(*) FROM sampled) AS pairs_sampled,
       (SELECT count(*) FROM exact e ANTI JOIN sampled s ON e.trip_id = s.trip_id AND e.k = s.k) AS pairs_missed,
       (SELECT count(*) FROM sampled s ANTI JOIN exact e ON e.trip_id = s.trip_id AND e.k = s.k) AS pairs_added,
       (SELECT count(*) FROM moving m WHERE NOT EXISTS (SELECT 1 FROM sampled s WHERE s.trip_id = m.trip_id))
         AS trips_no_sampled_route"""

TRIP_HEAT_LAYER_SQL = f"""
WITH cc AS ({CELL_CONGESTION_SQL})
SELECT cell, avg_block_time AS value,
       CASE WHEN avg_block_time > 300.0 THEN 1.0 ELSE avg_block_time / 300.0 END AS opacity, {d.bounds('cell')}
FROM cc"""
