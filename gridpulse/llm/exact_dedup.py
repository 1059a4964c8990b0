"""Exact duplicates by merging text digests up a tree.

The digests of each input partition form a run, sorted by digest, each with its
row's id. Runs meet in rounds, ``fan_in`` at a time: each round merges its runs
in order of their digests and keeps, of neighbours that agree, one row with the
smallest id so far. A text that a third of all rows share is thus one row per
run from the first round on, and no task ever gathers its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.common import SPACE, written


def exact_duplicates(
    docs: DataFrame, runs: int = 256, fan_in: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with the row that stays of its group of equal texts.

    Texts are equal when identical after each run of ASCII white space became
    one space; null counts as empty. Beside SHA-256, a group's rows must agree
    in length and in a second hash, which verifies every merge. Returns the id
    column, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and
    ``text_sha256``. Rows that repeat an id and a text are all marked kept if
    that id stays; null ids stay only in a group without any other id.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE, " ")
    own = docs.select(F.col(id_col).alias("id"), plain.alias("plain"), F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"))
    same = ["digest", "length", "check"]
    rows = written(
        own.select(
            "id",
            "run",
            F.unhex(F.sha2("plain", 256)).alias("digest"),
            F.octet_length("plain").alias("length"),
            F.xxhash64("plain").alias("check"),
        ).sortWithinPartitions("digest", "id"),
        "digests",
    )
    # The least of a struct is found by a sort-based aggregation, which folds neighbours of a sorted run. Null ids come last.
    first = F.struct(F.col("id").isNull().alias("no_id"), "id")
    merged = rows.groupBy("run", *same).agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size"))
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", *same)
            .agg(F.min("first").alias("first"), F.sum("group_size").alias("group_size"))
        )
    groups = written(merged.where("group_size > 1").drop("run"), "groups").select(
        *(F.col(c).alias(f"g_{c}") for c in same), F.col("first.id").alias("keep_id"), "group_size"
    )
    grouped = rows.join(groups, [F.col(c) == F.col(f"g_{c}") for c in same], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return grouped.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
