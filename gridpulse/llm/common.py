"""Helpers shared by the text operators: written intermediate tables, shared-folder files, gapless numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.session import fresh_dir

#: White space between words: the space and the ASCII controls from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared work folder and read back.

    Cuts the lineage so that a lost executor costs a re-read, and gives the
    next join a side whose size is known and whose hot keys can be split.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_prefix(df: DataFrame) -> str:
    """Underscores that no column of the table starts with, for names of helper columns beside its own."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


def file_system(path: str):
    """The pyarrow file system of a path or URI as Spark spells it, and the path within it."""
    from pyarrow import fs

    if re.match(r"file:/(?!/)", path):
        path = path.replace("file:/", "file:///", 1)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def numbered(rows: DataFrame, group: str, order: list[Column], name: str, per_part: int = 100_000) -> DataFrame:
    """Number the rows of each group from 0 without a gap, as the long column ``name``.

    A group is dealt to parts by a hash of the order columns, each part is
    numbered on its own, and parts start where the ones before them end. So no
    task sorts a whole group, however large it is. Rows that tie in all order
    columns get distinct numbers. ``rows`` is read twice and should be a
    written table.
    """
    n = rows.count()
    parts = max(1, -(-n // per_part))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_group"), F.col("_part").alias("_p"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    placed = dealt.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p")), "left")
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return placed.withColumn(name, F.col("_start") + within - 1).drop("_part", "_group", "_p", "_start")
