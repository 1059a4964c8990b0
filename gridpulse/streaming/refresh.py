"""Streams that react to snapshot completions: the current heat layer and the merged cell state.

Both consume the commit markers as a stream and do their work in
``foreachBatch``. Their own state (which snapshots are complete, which are
current, which are merged, the cell state) lives in versioned Parquet
folders ``<folder>/v=<epoch>``: micro-batch ``n`` reads the newest version
older than ``n`` and writes version ``n``, so a retried micro-batch
recomputes the same version and a restart resumes from the checkpoint.
Snapshot input is only ever read.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpulse.operators.market import live_opacity, with_bounds
from gridpulse.operators.snapshots import SNAPSHOT_KEY, cell_state, classify_lines, parse_dir
from gridpulse.sources.files import remove_written

COMMIT_SCHEMA = "snapshot_dir string, committed_at timestamp"
COMPLETION_SCHEMA = "snapshot_dir string, committed_at timestamp, root string, kind string, launch_ms bigint, batch_ms bigint"
LinesOf = Callable[[DataFrame], DataFrame]


#: Versions of a folder that stay after newer ones were written, for readers that still use them.
KEPT_VERSIONS = 20
#: What this process wrote, by folder.
_written: dict[str, list[int]] = {}


def newest_version(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The newest finished version of a folder (older than ``before``): one listing, then a look at the newest ones only."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    # All names in one text, as asking for each would take longer than the listing.
    names = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p)))
    found = sorted((int(v) for v in re.findall(r"/v=(\d+)(?=[,}])", names)), reverse=True)
    of_age = (v for v in found if before is None or v < before)
    return next((v for v in of_age if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/v={v}/_SUCCESS"))), None)


def read_version(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete version of a versioned folder (older than ``before``), or an empty frame."""
    version = newest_version(spark, folder, before)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/v={version}")


def write_version(df: DataFrame, folder: str, epoch: int) -> None:
    """Write a version; of those that this process wrote before, the newest ``KEPT_VERSIONS`` stay."""
    df.write.mode("overwrite").parquet(f"{folder}/v={epoch}")
    own = _written.setdefault(folder, [])
    if epoch not in own:
        own.append(epoch)
    while len(own) > KEPT_VERSIONS:
        remove_written(df.sparkSession, f"{folder}/v={own.pop(0)}")


def _merge_completions(spark: SparkSession, folder: str, batch: DataFrame, epoch: int) -> DataFrame:
    """All complete snapshots seen so far, each with its earliest commit time."""
    prev = read_version(spark, folder, COMPLETION_SCHEMA, before=epoch).select("snapshot_dir", "committed_at")
    both = prev.unionByName(batch.select("snapshot_dir", "committed_at"))
    merged = both.groupBy("snapshot_dir").agg(F.min("committed_at").alias("committed_at"))
    merged = merged.select("snapshot_dir", "committed_at", *parse_dir())
    write_version(merged, folder, epoch)
    return read_version(spark, folder, COMPLETION_SCHEMA, before=epoch + 1)


def latest_cells(lines: DataFrame) -> DataFrame:
    """Valid lines, one per snapshot and cell: the last by part file, then line number."""
    valid = classify_lines(lines).filter(F.col("reason").isNull())
    last = F.max_by(F.struct("value"), F.struct("part_file", "line_no"))
    agg = valid.groupBy("snapshot_dir", "cell").agg(last.alias("l"))
    return agg.select("snapshot_dir", "cell", F.col("l.value").alias("value"))


LAYER_SCHEMA = (
    "batch_ms bigint, cell string, value double, opacity double, north double, south double, east double, "
    "west double, root string, kind string"
)
CURRENT_SCHEMA = COMPLETION_SCHEMA


def heat_refresh_writer(spark: SparkSession, lines_of: LinesOf, layer_out: str, state: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function replacing the layer of every root and kind whose current snapshot changed.

    All current layers, at most one row per root, kind and grid cell, are
    written together as a new version. Readers take the newest finished one, so
    they see either the old layers or the new ones. Every layer holds a header row (null cell) with
    the snapshot's batch time, so an empty snapshot still replaces the old
    layer and a stale layer shows its age.
    """

    def refresh(batch: DataFrame, epoch: int) -> None:
        done = _merge_completions(spark, f"{state}/completions", batch, epoch).filter(F.col("root").isNotNull())
        order = F.struct("committed_at", "batch_ms", "launch_ms")
        best = done.groupBy("root", "kind").agg(F.max_by(F.struct(*done.columns), order).alias("b")).select("b.*")
        best = best.select(*done.columns)
        prev = read_version(spark, f"{state}/current", CURRENT_SCHEMA, before=epoch)
        # A snapshot committed again was written again, with messages that came late.
        same = prev.join(batch.select("snapshot_dir"), "snapshot_dir", "left_anti")
        changed = best.join(same.select("root", "kind", "snapshot_dir"), ["root", "kind", "snapshot_dir"], "left_anti")
        changed = changed.persist()
        try:
            if not changed.isEmpty():
                cells = latest_cells(lines_of(changed.select("snapshot_dir")))
                of = changed.select("snapshot_dir", "root", "kind", "batch_ms")
                layer = cells.join(of, "snapshot_dir").withColumn("opacity", live_opacity(F.col("value")))
                header = of.select("root", "kind", "batch_ms")
                others = read_version(spark, layer_out, LAYER_SCHEMA, before=epoch).join(header, ["root", "kind"], "left_anti")
                new = with_bounds(layer).drop("snapshot_dir").unionByName(header, allowMissingColumns=True)
                write_version(others.unionByName(new), layer_out, epoch)
            write_version(best, f"{state}/current", epoch)
        finally:
            changed.unpersist()

    return refresh


def read_layers(spark: SparkSession, layer_out: str) -> DataFrame:
    """Current heat layers: one row per root, kind and cell, with the snapshot's batch time."""
    layers = read_version(spark, layer_out, LAYER_SCHEMA).filter(F.col("cell").isNotNull())
    return layers.select("root", "kind", "batch_ms", "cell", "value", "opacity", "north", "south", "east", "west")


STATE_SCHEMA = (
    "root string, kind string, cell string, "
    "last struct<value: double, batch_ms: bigint, committed_at: timestamp, launch_ms: bigint>, "
    "first_batch_ms bigint, first_order struct<committed_at: timestamp, batch_ms: bigint, launch_ms: bigint>, "
    "n_snapshots bigint"
)
MERGED_SCHEMA = "snapshot_dir string"


def cell_state_merger(spark: SparkSession, lines_of: LinesOf, state: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function merging every newly completed snapshot into the cell state as an upsert.

    Snapshots already merged are skipped, so a repeated commit marker is a
    no-op. New snapshots are reduced to one partial state per cell, which
    is then combined with the previous state by the same order-independent
    rule: the value of the latest merge order wins, first appearances keep
    the earliest, counts add up.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        done = _merge_completions(spark, f"{state}/completions", batch, epoch).filter(F.col("root").isNotNull())
        merged = read_version(spark, f"{state}/merged", MERGED_SCHEMA, before=epoch)
        new = done.join(merged, "snapshot_dir", "left_anti").persist()
        try:
            prev = read_version(spark, f"{state}/cells", STATE_SCHEMA, before=epoch)
            if new.isEmpty():
                write_version(prev, f"{state}/cells", epoch)
                write_version(merged, f"{state}/merged", epoch)
                return
            cells = latest_cells(lines_of(new.select("snapshot_dir"))).join(new, "snapshot_dir")
            partial = cell_state(cells.select("snapshot_dir", "committed_at", *SNAPSHOT_KEY, "cell", "value"))
            both = prev.unionByName(partial)
            combined = both.groupBy("root", "kind", "cell").agg(
                F.max_by("last", F.struct("last.committed_at", "last.batch_ms", "last.launch_ms")).alias("last"),
                F.min_by("first_batch_ms", "first_order").alias("first_batch_ms"),
                F.min("first_order").alias("first_order"),
                F.sum("n_snapshots").alias("n_snapshots"),
            )
            write_version(combined, f"{state}/cells", epoch)
            write_version(merged.unionByName(new.select("snapshot_dir")).distinct(), f"{state}/merged", epoch)
        finally:
            new.unpersist()

    return merge


def read_cell_state(spark: SparkSession, state: str) -> DataFrame:
    s = read_version(spark, f"{state}/cells", STATE_SCHEMA)
    return s.select(
        "root",
        "kind",
        "cell",
        F.col("last.value").alias("value"),
        F.col("last.batch_ms").alias("batch_ms"),
        "first_batch_ms",
        "n_snapshots",
    )


def start_commit_stream(commits: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        commits.select("snapshot_dir", "committed_at")
        .writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def snapshot_text_lines(spark: SparkSession) -> LinesOf:
    """Read the lines of the given snapshot directories straight from their text files."""

    def lines_of(dirs: DataFrame) -> DataFrame:
        # Only names of folders come here, as for any list of files to read; a backfill has thousands, so all are one scan.
        paths = [r.snapshot_dir for r in dirs.collect()]
        if not paths:
            return spark.createDataFrame([], "snapshot_dir string, part_file string, line_no int, line string")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(paths[0]).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        named = [(p, re.sub("^file:/+", "file:/", fs.makeQualified(path(p)).toUri().toString())) for p in paths]
        folders = spark.createDataFrame(named, "snapshot_dir string, folder string")
        file = F.regexp_replace(F.input_file_name(), "^file:/+", "file:/")
        text = spark.read.text(paths).select(
            F.regexp_extract(file, r"^(.*)/[^/]+$", 1).alias("folder"),
            F.regexp_extract(file, r"[^/]+$", 0).alias("part_file"),
            F.lit(None).cast("int").alias("line_no"),
            F.col("value").alias("line"),
        )
        return text.join(folders, "folder").select("snapshot_dir", "part_file", "line_no", "line")

    return lines_of


def lines_table(lines: DataFrame) -> LinesOf:
    """Take snapshot lines from a table of lines instead of files."""

    def lines_of(dirs: DataFrame) -> DataFrame:
        return lines.join(dirs, "snapshot_dir", "left_semi")

    return lines_of

