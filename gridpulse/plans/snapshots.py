"""Snapshot-table queries, each a function of (spark, folder).

They read ``snapshot_lines`` (text lines of snapshot files) and
``snapshot_commits`` (completion markers) from ``<folder>``. SQL constants
state the results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.operators import snapshots as sn
from gridpulse.plans import duck as d
from gridpulse.sources.tables import read_table


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_lines")


def commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_commits")


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    return sn.snapshot_scan(lines(spark, folder))


def snapshot_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sn.snapshot_bad_lines(lines(spark, folder))


def snapshot_latest_per_kind(spark: SparkSession, folder: str) -> DataFrame:
    return sn.snapshot_latest_per_kind(lines(spark, folder), commits(spark, folder))


def snapshot_incomplete_dirs(spark: SparkSession, folder: str) -> DataFrame:
    return sn.snapshot_incomplete_dirs(lines(spark, folder), commits(spark, folder))


def live_layer_staleness(spark: SparkSession, folder: str) -> DataFrame:
    return sn.live_layer_staleness(lines(spark, folder), commits(spark, folder))


def snapshot_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sn.snapshot_summary(lines(spark, folder), commits(spark, folder))


def snapshot_cell_history(spark: SparkSession, folder: str) -> DataFrame:
    return sn.snapshot_cell_history(lines(spark, folder), commits(spark, folder))


def live_heat_layer(spark: SparkSession, folder: str) -> DataFrame:
    return sn.live_heat_layer(lines(spark, folder), commits(spark, folder))


def run_restart_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return sn.run_restart_gaps(lines(spark, folder), commits(spark, folder))


def cell_corner_points(spark: SparkSession, folder: str) -> DataFrame:
    return sn.cell_corner_points(lines(spark, folder))


# ---------------------------------------------------------------- checking SQL

_DIR = r"^(.*)/([^/]+)/([0-9]+)-([0-9]+)$"


def _dir_cols(col: str = "snapshot_dir") -> str:
    launch = f"TRY_CAST(regexp_extract({col}, '{_DIR}', 3) AS BIGINT)"
    batch = f"TRY_CAST(regexp_extract({col}, '{_DIR}', 4) AS BIGINT)"
    ok = f"(regexp_matches({col}, '{_DIR}') AND {launch} IS NOT NULL AND {batch} IS NOT NULL)"
    return (
        f"CASE WHEN {ok} THEN regexp_extract({col}, '{_DIR}', 1) END AS root, "
        f"CASE WHEN {ok} THEN regexp_extract({col}, '{_DIR}', 2) END AS kind, "
        f"CASE WHEN {ok} THEN {launch} END AS launch_ms, CASE WHEN {ok} THEN {batch} END AS batch_ms"
    )


CLASSIFIED_CTE = f"""
split_lines AS (
  SELECT snapshot_dir, part_file, line_no, line, {_dir_cols()},
         string_split(replace(replace(line, '(', ''), ')', ''), ',') AS parts FROM snapshot_lines),
classified AS (
  SELECT snapshot_dir, part_file, line_no, line, root, kind, launch_ms, batch_ms,
         parts[1] AS cell, {d.double('parts[2]')} AS value,
         CASE WHEN root IS NULL THEN 'directory'
              WHEN coalesce({d.trimmed('line')}, '') = '' THEN 'blank'
              WHEN len(parts) <> 2 THEN 'fields'
              WHEN NOT {d.code_valid('parts[1]')} THEN 'cell'
              WHEN {d.double('parts[2]')} IS NULL THEN 'value' END AS reason
  FROM split_lines)"""

COMPLETIONS_CTE = f"""
done AS (SELECT snapshot_dir, min(committed_at) AS committed_at FROM snapshot_commits GROUP BY snapshot_dir),
done_parsed AS (SELECT snapshot_dir, committed_at, {_dir_cols()} FROM done)"""

COMPLETE_CELLS_CTE = f"""
{CLASSIFIED_CTE}, {COMPLETIONS_CTE},
ranked AS (
  SELECT c.*, dn.committed_at,
         row_number() OVER (PARTITION BY c.snapshot_dir, c.cell ORDER BY c.part_file DESC, c.line_no DESC) AS rn
  FROM classified c JOIN done dn USING (snapshot_dir) WHERE c.reason IS NULL),
cells AS (SELECT * FROM ranked WHERE rn = 1)"""

SNAPSHOT_SCAN_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT root, kind, launch_ms, batch_ms, part_file, line_no, cell, value FROM classified WHERE reason IS NULL"""

SNAPSHOT_BAD_LINES_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT snapshot_dir, part_file, line_no, line, reason FROM classified WHERE reason IS NOT NULL"""

CURRENT_CTE = f"""
{COMPLETIONS_CTE},
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY root, kind ORDER BY committed_at DESC, batch_ms DESC, launch_ms DESC) AS rn
    FROM done_parsed WHERE root IS NOT NULL) WHERE rn = 1)"""

SNAPSHOT_LATEST_PER_KIND_SQL = f"""
WITH {CLASSIFIED_CTE}, {CURRENT_CTE},
counts AS (SELECT snapshot_dir, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS n_bad FROM classified GROUP BY snapshot_dir)
SELECT cur.root, cur.kind, cur.launch_ms, cur.batch_ms, {d.utc('cur.committed_at')} AS committed_at,
       coalesce(n_valid, 0) AS n_valid, coalesce(n_bad, 0) AS n_bad
FROM cur LEFT JOIN counts USING (snapshot_dir)"""

LIVE_LAYER_STALENESS_SQL = f"""
WITH {CURRENT_CTE},
dirs AS (SELECT snapshot_dir FROM snapshot_lines UNION SELECT snapshot_dir FROM snapshot_commits),
parsed AS (SELECT {_dir_cols()} FROM dirs),
latest AS (SELECT max(batch_ms) AS latest_batch_ms FROM parsed)
SELECT k.root, k.kind, cur.batch_ms, latest_batch_ms, latest_batch_ms - cur.batch_ms AS age_ms
FROM (SELECT DISTINCT root, kind FROM parsed WHERE root IS NOT NULL) k CROSS JOIN latest
LEFT JOIN cur ON cur.root = k.root AND cur.kind = k.kind"""

SNAPSHOT_INCOMPLETE_DIRS_SQL = f"""
WITH per_dir AS (SELECT snapshot_dir, count(*) AS n_lines FROM snapshot_lines GROUP BY snapshot_dir)
SELECT snapshot_dir, {_dir_cols()}, n_lines FROM per_dir
WHERE snapshot_dir NOT IN (SELECT snapshot_dir FROM snapshot_commits)"""

SNAPSHOT_SUMMARY_SQL = f"""
WITH {CLASSIFIED_CTE}, {COMPLETIONS_CTE},
stats AS (
  SELECT snapshot_dir, count(*) FILTER (WHERE reason IS NULL) AS n_cells,
         min(value) FILTER (WHERE reason IS NULL) AS min_value, max(value) FILTER (WHERE reason IS NULL) AS max_value,
         avg(value) FILTER (WHERE reason IS NULL) AS mean_value, count(*) FILTER (WHERE reason IS NOT NULL) AS n_bad
  FROM classified GROUP BY snapshot_dir)
SELECT p.root, p.kind, p.launch_ms, p.batch_ms, coalesce(s.n_cells, 0) AS n_cells, s.min_value, s.max_value,
       s.mean_value, coalesce(s.n_bad, 0) AS n_bad, epoch_us(p.committed_at) // 1000 - p.batch_ms AS commit_delay_ms
FROM done_parsed p LEFT JOIN stats s USING (snapshot_dir) WHERE p.root IS NOT NULL"""

SNAPSHOT_CELL_HISTORY_SQL = f"""
WITH {COMPLETE_CELLS_CTE}
SELECT root, kind, cell, launch_ms, batch_ms, value,
       lag(batch_ms) OVER w AS prev_batch_ms, lag(value) OVER w AS prev_value, value - lag(value) OVER w AS delta
FROM cells WINDOW w AS (PARTITION BY root, kind, cell ORDER BY batch_ms, launch_ms)"""

LIVE_HEAT_LAYER_SQL = f"""
WITH {COMPLETE_CELLS_CTE}
SELECT root, kind, launch_ms, batch_ms, cell, value,
       CASE WHEN value > 1 THEN 0.01 WHEN value = 0 THEN 0.99 ELSE 1.0 - value END AS opacity, {d.bounds('cell')}
FROM cells"""

LIVE_CELL_STATE_SQL = f"""
WITH {COMPLETE_CELLS_CTE},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY root, kind, cell ORDER BY committed_at DESC, batch_ms DESC, launch_ms DESC) AS last_rn,
         row_number() OVER (PARTITION BY root, kind, cell ORDER BY committed_at, batch_ms, launch_ms) AS first_rn,
         count(*) OVER (PARTITION BY root, kind, cell) AS n_snapshots
  FROM cells)
SELECT l.root, l.kind, l.cell, l.value, l.batch_ms, f.batch_ms AS first_batch_ms, l.n_snapshots
FROM ordered l JOIN ordered f ON l.root = f.root AND l.kind = f.kind AND l.cell = f.cell AND f.first_rn = 1
WHERE l.last_rn = 1"""

RUN_RESTART_GAPS_SQL = f"""
WITH dirs AS (SELECT snapshot_dir FROM snapshot_lines UNION SELECT snapshot_dir FROM snapshot_commits),
parsed AS (
  SELECT snapshot_dir, {_dir_cols()},
         snapshot_dir IN (SELECT snapshot_dir FROM snapshot_commits) AS done FROM dirs),
runs AS (
  SELECT root, kind, launch_ms, min(batch_ms) AS first_batch_ms, max(batch_ms) AS last_batch_ms,
         count(*) AS n_snapshots, count(*) FILTER (WHERE done) AS n_complete
  FROM parsed WHERE root IS NOT NULL GROUP BY ALL)
SELECT *, lead(launch_ms) OVER w AS next_launch_ms, lead(first_batch_ms) OVER w - last_batch_ms AS gap_ms
FROM runs WINDOW w AS (PARTITION BY root, kind ORDER BY launch_ms)"""

CELL_CORNER_POINTS_SQL = f"""
WITH codes AS (
  SELECT DISTINCT string_split(replace(replace(line, '(', ''), ')', ''), ',')[1] AS code FROM snapshot_lines),
valid AS (SELECT code, CASE WHEN {d.code_valid('code')} THEN {d.west('code')} END AS corner_lon,
                       CASE WHEN {d.code_valid('code')} THEN {d.south('code')} END AS corner_lat
          FROM codes WHERE code IS NOT NULL AND code <> '')
SELECT code, corner_lon, corner_lat, corner_lon + {d.W / 2!r} AS centre_lon, corner_lat + {d.H / 2!r} AS centre_lat
FROM valid"""


def live_cell_state(spark: SparkSession, folder: str) -> DataFrame:
    """The merged live state computed in one pass; the streaming upsert job must end in the same rows."""
    return sn.live_cell_state(lines(spark, folder), commits(spark, folder))
