"""Batch jobs with outputs: trip heat layers and the trip-table load.

Each job is a plain function a scheduler calls with its input path,
parameters and output path. The ``*_query`` functions run a job over the
trip table in ``<folder>`` into a fresh folder under the session's work root
and return what it wrote.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.parse import plain_double, utc_epoch_seconds
from gridpulse.functions.time import parse_slot
from gridpulse.operators import congestion as cg
from gridpulse.operators import trips as tp
from gridpulse.operators.heat import FRAGMENT_TEMPLATE, heat_fragments, with_fragment
from gridpulse.plans import duck as d
from gridpulse.plans import trips as tq
from gridpulse.session import fresh_dir
from gridpulse.sources.files import require_absent, write_lines
from gridpulse.sources.tables import read_trip_rows, table_path

LAYER_COLUMNS = ["cell", "avg_block_time", "n_trips", "opacity", "north", "south", "east", "west", "fragment"]


def _layer(congestion: DataFrame, threshold: float, template: str, legacy: bool = False) -> DataFrame:
    layer = cg.trip_heat_layer(congestion, threshold, carry=["avg_block_time", "n_trips"], legacy=legacy).drop("value")
    return with_fragment(layer, template).select(*LAYER_COLUMNS)


def _write_layer(spark: SparkSession, layer: DataFrame, out_dir: str) -> DataFrame:
    """Write the structured layer as Parquet beside the text, then the fragments from it.

    The per-cell layer is computed once and read back for the text, so the
    trip scan and route explode run a single time.
    """
    layer_dir = out_dir + ".layer"
    require_absent(spark, out_dir)
    require_absent(spark, layer_dir)
    layer.write.mode("errorifexists").parquet(layer_dir)
    written = spark.read.parquet(layer_dir)
    write_lines(written, "fragment", out_dir)
    return written


def batch_congestion_heat_job(
    spark: SparkSession,
    input_path: str,
    start: str,
    end: str,
    threshold: float,
    output: str,
    fmt: str = "csv",
    template: str = FRAGMENT_TEMPLATE,
    cover: str = "sampled",
    legacy: bool = False,
) -> DataFrame:
    """Trip CSV rows to a congestion heat layer over ``[start, end)``.

    Writes one fragment per line to ``<output>/congestion-<start>to<end>``
    and fails if that folder exists. ``cover`` chooses sampled or exact routes,
    ``legacy`` the fixed boxes of older maps in place of the cells' bounds. The raw rows are registered as the view
    ``tripdata`` for ad-hoc SQL alongside the job.
    """
    out_dir = f"{output.rstrip('/')}/congestion-{start}to{end}"
    require_absent(spark, out_dir)
    raw = read_trip_rows(spark, input_path, fmt)
    raw.createOrReplaceTempView("tripdata")
    clean = tp.trip_clean(tp.trip_normalize(spark.table("tripdata")), start, end)
    return _write_layer(spark, _layer(cg.cell_congestion(clean, cover), threshold, template, legacy), out_dir)


def calendar_congestion_heat_job(
    spark: SparkSession,
    input_path: str,
    start: str,
    end: str,
    slot: str,
    threshold: float,
    output: str,
    fmt: str = "csv",
    template: str = FRAGMENT_TEMPLATE,
    cover: str = "sampled",
    legacy: bool = False,
) -> DataFrame:
    """The congestion heat layer of one recurring slot (``19h``, ``1wd``, ``1md``, ``1m``) within a period.

    Writes fragments to ``<output>/congestion-<start>to<end>-<slot>``; an
    unknown slot unit is rejected before anything is read. ``cover`` and
    ``legacy`` are as for the layer of a whole period.
    """
    n, unit = parse_slot(slot)
    out_dir = f"{output.rstrip('/')}/congestion-{start}to{end}-{n}{unit}"
    require_absent(spark, out_dir)
    raw = read_trip_rows(spark, input_path, fmt)
    clean = tp.trip_calendar_slice(tp.trip_clean(tp.trip_normalize(raw), start, end), slot)
    return _write_layer(spark, _layer(cg.cell_congestion(clean, cover), threshold, template, legacy), out_dir)


def heat_map_migration_job(
    spark: SparkSession, input_path: str, start: str, end: str, threshold: float, output: str, fmt: str = "csv"
) -> DataFrame:
    """The congestion map as it used to be drawn and as it should be, and how each cell changes between them.

    The old map has sampled routes and fixed boxes and goes to ``<output>/old``;
    the new one has every cell on a trip's line and true bounds and goes to ``<output>/new``. Clean trips are
    parsed once, into the work folder. Returns a row per cell on either map with its average,
    trips and opacity on both; those of a map that lacks the cell are null.
    """
    maps = {"old": ("sampled", True), "new": ("exact", False)}
    for name in maps:
        require_absent(spark, f"{output.rstrip('/')}/{name}")
    parsed = fresh_dir(spark, "clean-trips")
    tp.trip_clean(tp.trip_normalize(read_trip_rows(spark, input_path, fmt)), start, end).write.parquet(parsed)
    sides = []
    for name, (cover, legacy) in maps.items():
        layer = _layer(cg.cell_congestion(spark.read.parquet(parsed), cover), threshold, FRAGMENT_TEMPLATE, legacy)
        layer = _write_layer(spark, layer, f"{output.rstrip('/')}/{name}")
        values = {"avg": "avg_block_time", "trips": "n_trips", "opacity": "opacity"}
        sides.append(layer.select("cell", *(F.col(c).alias(f"{name}_{n}") for n, c in values.items())))
    return sides[0].join(sides[1], "cell", "full")


@dataclass(frozen=True)
class IngestPaths:
    table: str
    quarantine: str


INGEST_COLUMNS = tp.NORMALIZED + ["pickup_month"]


def trip_csv_ingest(
    spark: SparkSession, input_path: str, paths: IngestPaths, fmt: str = "csv"
) -> DataFrame:
    """Load trip exports into a typed table partitioned by pickup month; returns per-file counts.

    Rows whose times or coordinates do not parse go to the quarantine table
    with their raw fields. Every load adds partitions of its own and then,
    in the ``_loads`` table beside the trips, names itself as the current one
    of its files. Readers keep to current loads, so loading a file again
    replaces all its rows at once, and a load that failed is never seen.
    """
    load = time.time_ns()
    raw = read_trip_rows(spark, input_path, fmt)
    typed = raw.select(
        *tp.RAW_PASS_THROUGH,
        "payment_type",
        "trip_distance",
        utc_epoch_seconds("tpep_pickup_datetime").alias("pickup_time"),
        utc_epoch_seconds("tpep_dropoff_datetime").alias("dropoff_time"),
        plain_double("pickup_longitude").alias("pu_lon"),
        plain_double("pickup_latitude").alias("pu_lat"),
        plain_double("dropoff_longitude").alias("do_lon"),
        plain_double("dropoff_latitude").alias("do_lat"),
    )
    parsed = F.lit(True)
    for c in ("pickup_time", "dropoff_time", "pu_lon", "pu_lat", "do_lon", "do_lat"):
        parsed = parsed & F.col(c).isNotNull()
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("pickup_time") / F.lit(86400)).cast("int")), "month")
    good = typed.filter(parsed).select(*tp.NORMALIZED, month.alias("pickup_month"))
    bad = typed.filter(~parsed).select(*tp.RAW_PASS_THROUGH, "payment_type", "trip_distance")
    (
        good.withColumn("load", F.lit(load))
        .write.mode("append")
        .partitionBy("pickup_month", "source_file", "load")
        .parquet(paths.table)
    )
    (
        bad.withColumn("load", F.lit(load))
        .write.mode("append")
        .partitionBy("source_file", "load")
        .parquet(paths.quarantine)
    )
    files = raw.select("source_file").distinct()
    files.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(f"{paths.table}_loads")
    return ingest_counts(spark, paths, files)


INGEST_SCHEMA = (
    "pickup_time bigint, dropoff_time bigint, pu_lon double, pu_lat double, do_lon double, do_lat double, "
    "payment_type string, trip_distance string, pickup_month date, source_file string, load bigint"
)
QUARANTINE_SCHEMA = (
    "tpep_pickup_datetime string, tpep_dropoff_datetime string, pickup_longitude string, pickup_latitude string, "
    "dropoff_longitude string, dropoff_latitude string, payment_type string, trip_distance string, source_file string, load bigint"
)


def _current(spark: SparkSession, table: str, schema: str, trips: str) -> DataFrame:
    """The rows of each file's newest finished load."""
    loads = spark.read.schema("source_file string, load bigint").parquet(f"{trips}_loads")
    newest = loads.groupBy("source_file").agg(F.max("load").alias("load"))
    return spark.read.schema(schema).parquet(table).join(newest, ["source_file", "load"], "left_semi")


def ingest_counts(spark: SparkSession, paths: IngestPaths, files: DataFrame) -> DataFrame:
    """Loaded and quarantined rows per source file, counted from the written tables."""
    loaded = _current(spark, paths.table, INGEST_SCHEMA, paths.table).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_loaded")
    )
    held = _current(spark, paths.quarantine, QUARANTINE_SCHEMA, paths.table).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_quarantined")
    )
    counts = files.join(loaded, "source_file", "left").join(held, "source_file", "left")
    return counts.select(
        "source_file",
        F.coalesce("n_loaded", F.lit(0)).alias("n_loaded"),
        F.coalesce("n_quarantined", F.lit(0)).alias("n_quarantined"),
    )


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return _current(spark, table, INGEST_SCHEMA, table).select(*INGEST_COLUMNS)


# ----------------------------------------------------------------- queries

def _trip_rows_path(folder: str) -> str:
    return table_path(folder, "taxi_trip_rows")


def batch_congestion_heat_job_query(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "batch_congestion_heat_job")
    return batch_congestion_heat_job(spark, _trip_rows_path(folder), "2015-01-01", "2016-01-01", 300.0, out, fmt="parquet")


def calendar_congestion_heat_job_query(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "calendar_congestion_heat_job")
    return calendar_congestion_heat_job(
        spark, _trip_rows_path(folder), "2015-01-01", "2016-01-01", "19h", 300.0, out, fmt="parquet"
    )


def heat_map_migration_job_query(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "heat_map_migration_job")
    return heat_map_migration_job(spark, _trip_rows_path(folder), "2015-01-01", "2016-01-01", 300.0, out, fmt="parquet")


def heat_fragments_query(spark: SparkSession, folder: str) -> DataFrame:
    return heat_fragments(tq.trip_heat_layer(spark, folder))


def trip_csv_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "trip_csv_ingest")
    paths = IngestPaths(table=f"{root}/trips", quarantine=f"{root}/quarantine")
    trip_csv_ingest(spark, _trip_rows_path(folder), paths, fmt="parquet")
    return read_ingested(spark, paths.table)



# ---------------------------------------------------------------- checking SQL

# The fragment template in DuckDB's printf, filling the same five numbers.
_DUCK_FRAGMENT = FRAGMENT_TEMPLATE.replace("'", "''")


def _layer_sql(congestion_sql: str) -> str:
    return f"""
WITH cc AS ({congestion_sql}),
h AS (SELECT cell, avg_block_time, n_trips,
             CASE WHEN avg_block_time > 300.0 THEN 1.0 ELSE avg_block_time / 300.0 END AS opacity, {d.bounds('cell')}
      FROM cc)
SELECT *, printf('{_DUCK_FRAGMENT}', opacity, north, south, east, west) AS fragment FROM h"""


BATCH_CONGESTION_HEAT_JOB_SQL = _layer_sql(tq.CELL_CONGESTION_SQL)

CALENDAR_CONGESTION_HEAT_JOB_SQL = _layer_sql(f"""
WITH {tq.NORMALIZED_CTE}, {tq.clean_cte()},
slot_clean AS (SELECT * FROM clean WHERE hour(make_timestamp(pickup_time * 1000000)) = 19),
{tq.sampled_cte('slot_clean')}
SELECT {d.key_code('k')} AS cell, avg(c.duration / r.n_cells) AS avg_block_time, count(*) AS n_trips
FROM slot_clean c JOIN sampled r USING (trip_id) GROUP BY k""")

HEAT_MAP_MIGRATION_JOB_SQL = f"""
WITH a AS ({tq.CELL_CONGESTION_SQL}), b AS ({tq.CELL_CONGESTION_EXACT_SQL})
SELECT coalesce(a.cell, b.cell) AS cell, a.avg_block_time AS old_avg, a.n_trips AS old_trips,
       least(a.avg_block_time / 300.0, 1.0 + 0 * a.n_trips) AS old_opacity, b.avg_block_time AS new_avg, b.n_trips AS new_trips,
       least(b.avg_block_time / 300.0, 1.0 + 0 * b.n_trips) AS new_opacity
FROM a FULL OUTER JOIN b ON a.cell = b.cell"""

HEAT_FRAGMENTS_SQL = f"""
WITH hl AS ({tq.TRIP_HEAT_LAYER_SQL})
SELECT cell, printf('{_DUCK_FRAGMENT}', opacity, north, south, east, west) AS fragment FROM hl"""

TRIP_CSV_INGEST_SQL = f"""
WITH {tq.NORMALIZED_CTE}
SELECT pickup_time, dropoff_time, pu_lon, pu_lat, do_lon, do_lat, payment_type, trip_distance, source_file,
       CAST(date_trunc('month', make_timestamp(pickup_time * 1000000)) AS DATE) AS pickup_month
FROM normalized
WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL AND pu_lon IS NOT NULL AND pu_lat IS NOT NULL
  AND do_lon IS NOT NULL AND do_lat IS NOT NULL"""
