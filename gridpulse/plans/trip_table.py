"""Congestion answered from kept tables, so that a trip export is parsed once and not for every question.

``trip_table_congestion_job`` reads the typed trip table that the load of
exports keeps. ``monthly_congestion_job`` keeps sums per export file, month and
cell, which can be taken back when a corrected file arrives.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.geohash import key_to_code
from gridpulse.functions.time import midnight_utc
from gridpulse.operators.congestion import congestion_by_key
from gridpulse.operators.routes import trip_cell_keys
from gridpulse.operators.trips import trip_clean, trip_normalize
from gridpulse.plans import duck as d
from gridpulse.plans import trips as tq
from gridpulse.plans.jobs import IngestPaths, read_ingested, trip_csv_ingest
from gridpulse.session import fresh_dir
from gridpulse.sources.files import path_exists, require_absent
from gridpulse.sources.tables import read_trip_rows, table_path


def _months(start: str, end: str) -> list[dt.date]:
    """The first days of the months that a period touches; the end is not part of it."""
    month, found = dt.date.fromisoformat(start).replace(day=1), []
    while month < dt.date.fromisoformat(end):
        found.append(month)
        month = (month + dt.timedelta(days=31)).replace(day=1)
    return found


def period_trips(spark: SparkSession, table: str, periods: list[tuple[str, str]]) -> DataFrame:
    """Clean trips of the loaded table, once for each period ``(start, end)`` that holds them; other months are not read."""
    months = sorted({m for p in periods for m in _months(*p)})
    trips = read_ingested(spark, table).where(F.col("pickup_month").isin(months))
    clean = trip_clean(trips, min(s for s, _ in periods), max(e for _, e in periods))
    held = [
        F.when(
            (F.col("pickup_time") > midnight_utc(start)) & (F.col("dropoff_time") < midnight_utc(end)),
            F.struct(F.lit(start).cast("date").alias("period_start"), F.lit(end).cast("date").alias("period_end")),
        )
        for start, end in periods
    ]
    return clean.withColumn("period", F.explode(F.array_compact(F.array(*held)))).select("*", "period.*").drop("period")


def trip_table_congestion_job(spark: SparkSession, table: str, periods: list[tuple[str, str]], output: str) -> DataFrame:
    """Congestion per cell of several periods, which may overlap, from the loaded trip table in one pass.

    Writes and returns ``period_start``, ``period_end``, ``cell``, ``avg_block_time`` and ``n_trips``; fails if ``output`` exists.
    """
    if not periods:
        raise ValueError("no period given")
    require_absent(spark, output)
    by = ["period_start", "period_end"]
    sums = congestion_by_key(trip_cell_keys(period_trips(spark, table, periods), extra=by), by)
    sums.select(*by, key_to_code("cell_key").alias("cell"), "avg_block_time", "n_trips").write.parquet(output)
    return spark.read.parquet(output)


# ------------------------------------------------------------ monthly table

SUMS_SCHEMA = "cell_key long, total double, n long, month date, source_file string, load long"
MONTHS_SCHEMA = "cell string, avg_block_time double, n_trips long, month date, load long"
LOADS_SCHEMA = "source_file string, mark string, month date, load long"


def _marks(spark: SparkSession, input_path: str, fmt: str) -> DataFrame:
    """Each export file with a mark that changes when the file does: its size and time, or for landed rows a digest of them."""
    if fmt == "csv":
        files = spark.read.format("binaryFile").load(input_path)
        mark = F.concat_ws("-", "length", F.unix_micros("modificationTime"))
        return files.select(F.regexp_extract("path", r"[^/]+$", 0).alias("source_file"), mark.alias("mark"), "path")
    rows = read_trip_rows(spark, input_path, fmt)
    digest = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))
    marks = rows.groupBy("source_file").agg(F.concat_ws("-", F.count(F.lit(1)), digest).alias("mark"))
    return marks.withColumn("path", F.lit(None).cast("string"))


def _newest(loads: DataFrame, *key: str) -> DataFrame:
    return loads.where(F.col(key[0]).isNotNull()).groupBy(*key).agg(F.max_by("mark", "load").alias("mark"), F.max("load").alias("load"))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def monthly_congestion_job(spark: SparkSession, input_path: str, table: str, fmt: str = "csv") -> DataFrame:
    """Bring the table of each month's congestion up to date with the export files; returns the whole table.

    Only files that are new or changed are parsed. What a file contributed
    before is taken back in every month, and only months that the old or the new version of a
    loaded file touches are written again. One commit at the end makes all of it
    visible, so a failed run leaves the table as it was. Runs must follow one another.
    """
    load = time.time_ns()
    loads = _read(spark, f"{table}/loads", LOADS_SCHEMA)
    files = _newest(loads, "source_file")
    new = _marks(spark, input_path, fmt).join(files.select("source_file", "mark"), ["source_file", "mark"], "left_anti").collect()
    if not new:
        return read_monthly_congestion(spark, table)
    names = [r["source_file"] for r in new]
    rows = read_trip_rows(spark, [r["path"] for r in new] if fmt == "csv" else input_path, fmt).where(F.col("source_file").isin(names))
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("pickup_time") / 86400).cast("int")), "month")

    def midnight(day: Column) -> Column:
        return F.unix_date(day).cast("long") * 86400

    clean = trip_clean(trip_normalize(rows), "0001-01-01", "9999-12-31").withColumn("month", month)
    clean = clean.where((F.col("pickup_time") > midnight(F.col("month"))) & (F.col("dropoff_time") < midnight(F.add_months("month", 1))))
    sums = trip_cell_keys(clean, extra=["month", "source_file"]).groupBy("month", "source_file", "cell_key")
    sums = sums.agg(F.sum("block_time").alias("total"), F.count(F.lit(1)).alias("n")).withColumn("load", F.lit(load))
    sums.write.mode("append").partitionBy("month", "source_file", "load").parquet(f"{table}/sums")

    kept = _read(spark, f"{table}/sums", SUMS_SCHEMA)
    before = kept.join(files, ["source_file", "load"], "left_semi")
    now = kept.where(F.col("load") == load)
    changed = before.where(F.col("source_file").isin(names)).unionByName(now).select("month").distinct()
    months = [r["month"] for r in changed.collect()]
    current = before.where(~F.col("source_file").isin(names)).unionByName(now).where(F.col("month").isin(months))
    cells = current.groupBy("month", "cell_key").agg((F.sum("total") / F.sum("n")).alias("avg_block_time"), F.sum("n").alias("n_trips"))
    cells = cells.select(key_to_code("cell_key").alias("cell"), "avg_block_time", "n_trips", "month", F.lit(load).alias("load"))
    cells.write.mode("append").partitionBy("month", "load").parquet(f"{table}/months")

    commit = [(r["source_file"], r["mark"], None, load) for r in new] + [(None, None, m, load) for m in months]
    spark.createDataFrame(commit, LOADS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table}/loads")
    return read_monthly_congestion(spark, table)


def read_monthly_congestion(spark: SparkSession, table: str) -> DataFrame:
    """Per month and cell the mean block time, the trips, and the mean of the same month a year before."""
    newest = _newest(_read(spark, f"{table}/loads", LOADS_SCHEMA), "month").select("month", "load")
    months = _read(spark, f"{table}/months", MONTHS_SCHEMA).join(newest, ["month", "load"], "left_semi").drop("load")
    year_ago = months.select(F.add_months("month", 12).alias("month"), "cell", F.col("avg_block_time").alias("year_ago_avg"))
    return months.join(year_ago, ["month", "cell"], "left").select("month", "cell", "avg_block_time", "n_trips", "year_ago_avg")


# ----------------------------------------------------------------- queries

#: A month, a period over the turn of the year, and a month that overlaps it.
PERIODS = [("2015-01-01", "2015-02-01"), ("2015-12-15", "2016-01-15"), ("2016-01-01", "2016-02-01")]


def trip_table_congestion_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder's trips into a new table and answer three periods from it."""
    root = fresh_dir(spark, "trip_table_congestion_job")
    paths = IngestPaths(table=f"{root}/trips", quarantine=f"{root}/quarantine")
    trip_csv_ingest(spark, table_path(folder, "taxi_trip_rows"), paths, fmt="parquet")
    return trip_table_congestion_job(spark, paths.table, PERIODS, f"{root}/answers")


def monthly_congestion_job_query(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly table of all the folder's trips, from a first run."""
    return monthly_congestion_job(spark, table_path(folder, "taxi_trip_rows"), fresh_dir(spark, "monthly_congestion_job"), fmt="parquet")


# ------------------------------------------------------------ checking SQL

TRIP_TABLE_CONGESTION_JOB_SQL = " UNION ALL ".join(
    f"SELECT DATE '{start}' AS period_start, DATE '{end}' AS period_end, * FROM ("
    f"{tq._congestion_sql(tq.sampled_cte(), 'sampled', midnight_utc(start), midnight_utc(end))})"
    for start, end in PERIODS
)

MONTHLY_CONGESTION_JOB_SQL = f"""
WITH {tq.NORMALIZED_CTE}, {tq.clean_cte(-(10**12), 10**12, 'anytime')},
dated AS (SELECT *, date_trunc('month', make_timestamp(pickup_time * 1000000)) AS m FROM anytime),
clean AS (SELECT * FROM dated WHERE pickup_time > epoch(m) AND dropoff_time < epoch(m + INTERVAL 1 MONTH)),
{tq.sampled_cte()},
monthly AS (SELECT CAST(m AS DATE) AS month, {d.key_code('k')} AS cell, avg(c.duration / r.n_cells) AS avg_block_time, count(*) AS n_trips
            FROM clean c JOIN sampled r USING (trip_id) GROUP BY m, k)
SELECT a.*, b.avg_block_time AS year_ago_avg
FROM monthly a LEFT JOIN monthly b ON a.cell = b.cell AND a.month = b.month + INTERVAL 1 YEAR"""
