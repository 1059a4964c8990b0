"""Readers for the tables the jobs consume.

Every reader takes the path it reads as an argument. Parquet scans stay lazy,
so Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.sources.files import first_lines

# Raw trip CSV columns the jobs read by header name; all others are ignored.
TRIP_TEXT_COLUMNS = [
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "trip_distance",
]


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_trip_rows(spark: SparkSession, path: str | list[str], fmt: str = "csv") -> DataFrame:
    """Raw trip rows with every field as text.

    ``fmt="csv"`` reads exports with a header, by column name and without
    schema inference; each file may order them its own way; ``source_file`` becomes the file name when the files do
    not carry it. ``fmt="parquet"`` reads rows already landed as text columns.
    """
    if fmt == "csv":
        reader = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
        # Spark takes the first file's header for all, so files are read in groups of equal headers.
        by_header: dict[str, list[str]] = {}
        files = [row["path"] for row in spark.read.format("binaryFile").load(path).select("path").collect()]
        for file, header in first_lines(spark, files).items():
            by_header.setdefault(header, []).append(file)
        if not by_header:
            raise ValueError(f"no trip rows under {path}")
        groups = [reader.csv(files) for files in by_header.values()]
        raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups)
        if "source_file" not in raw.columns:
            raw = raw.withColumn("source_file", F.regexp_extract(F.input_file_name(), r"[^/]+$", 0))
    elif fmt == "parquet":
        raw = spark.read.parquet(*([path] if isinstance(path, str) else path))
    else:
        raise ValueError(f"unsupported trip row format {fmt!r}")
    missing = [c for c in TRIP_TEXT_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"trip rows lack columns {missing}")
    return raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
