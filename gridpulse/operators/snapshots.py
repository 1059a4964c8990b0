"""Metric snapshots: text lines ``(cell,value)`` written by the live job.

A snapshot is a directory ``<root>/<kind>/<launch_ms>-<batch_ms>``; ``kind``
is ``congestion`` (flow index) or ``ratio`` (supply/demand). It is complete
once a commit marker names it; duplicate markers count once, and a
snapshot's completion time is its earliest marker. Lines are parsed with
built-in expressions, and every bad line is kept with a reason instead of
failing the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.functions.geohash import CODE_PATTERN, H, HALF, W, code_to_key, key_ix, key_iy
from gridpulse.functions.parse import plain_double, strip_space
from gridpulse.operators.market import live_opacity, with_bounds

DIR_PATTERN = r"^(.*)/([^/]+)/([0-9]+)-([0-9]+)$"
SNAPSHOT_KEY = ["root", "kind", "launch_ms", "batch_ms"]


def parse_dir(col: str = "snapshot_dir") -> list[Column]:
    """root, kind, launch_ms and batch_ms of a snapshot directory; all null unless it matches."""
    d = F.col(col)
    ok = d.rlike(DIR_PATTERN)
    launch = F.regexp_extract(d, DIR_PATTERN, 3).try_cast("long")
    batch = F.regexp_extract(d, DIR_PATTERN, 4).try_cast("long")
    ok = ok & launch.isNotNull() & batch.isNotNull()
    return [
        F.when(ok, F.regexp_extract(d, DIR_PATTERN, 1)).alias("root"),
        F.when(ok, F.regexp_extract(d, DIR_PATTERN, 2)).alias("kind"),
        F.when(ok, launch).alias("launch_ms"),
        F.when(ok, batch).alias("batch_ms"),
    ]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed directory, cell and value, and the first failing check or null."""
    parts = F.split(F.translate(F.col("line"), "()", ""), ",")
    staged = lines.select(
        "snapshot_dir",
        "part_file",
        "line_no",
        "line",
        *parse_dir(),
        F.size(parts).alias("_n"),
        F.get(parts, 0).alias("_cell"),
        plain_double(F.get(parts, 1)).alias("_value"),
    )
    reason = (
        F.when(F.col("root").isNull(), F.lit("directory"))
        .when(F.coalesce(strip_space("line"), F.lit("")) == "", F.lit("blank"))
        .when(F.col("_n") != 2, F.lit("fields"))
        .when(~F.col("_cell").rlike(CODE_PATTERN), F.lit("cell"))
        .when(F.col("_value").isNull(), F.lit("value"))
    )
    return staged.select(
        "snapshot_dir",
        "part_file",
        "line_no",
        "line",
        *SNAPSHOT_KEY,
        F.col("_cell").alias("cell"),
        F.col("_value").alias("value"),
        reason.alias("reason"),
    )


def snapshot_scan(lines: DataFrame) -> DataFrame:
    """Valid lines of complete and incomplete snapshots alike."""
    c = classify_lines(lines).filter(F.col("reason").isNull())
    return c.select(*SNAPSHOT_KEY, "part_file", "line_no", "cell", "value")


def snapshot_bad_lines(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines).filter(F.col("reason").isNotNull())
    return c.select("snapshot_dir", "part_file", "line_no", "line", "reason")


def completions(commits: DataFrame) -> DataFrame:
    """One row per committed directory with its earliest commit time and parsed key."""
    first = commits.groupBy("snapshot_dir").agg(F.min("committed_at").alias("committed_at"))
    return first.select("snapshot_dir", "committed_at", *parse_dir())


def complete_cells(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Valid lines of complete snapshots, one per snapshot and cell: the last by part file, then line.

    The commit table is small next to the lines (one row per snapshot), so
    Spark may broadcast it by its own size estimate; nothing here forces it.
    """
    valid = classify_lines(lines).filter(F.col("reason").isNull())
    done = completions(commits).select("snapshot_dir", "committed_at")
    joined = valid.join(done, "snapshot_dir")
    last = F.max_by(F.struct("value", "part_file", "line_no"), F.struct("part_file", "line_no"))
    per_cell = joined.groupBy("snapshot_dir", "committed_at", *SNAPSHOT_KEY, "cell").agg(last.alias("l"))
    return per_cell.select("snapshot_dir", "committed_at", *SNAPSHOT_KEY, "cell", F.col("l.value").alias("value"))


def current_snapshots(commits: DataFrame) -> DataFrame:
    """Per root and kind, the complete snapshot with the latest completion, ties to the larger batch_ms."""
    c = completions(commits).filter(F.col("root").isNotNull())
    order = F.struct("committed_at", "batch_ms", "launch_ms")
    best = F.max_by(F.struct("snapshot_dir", "launch_ms", "batch_ms", "committed_at"), order)
    agg = c.groupBy("root", "kind").agg(best.alias("b"))
    return agg.select("root", "kind", "b.snapshot_dir", "b.launch_ms", "b.batch_ms", "b.committed_at")


def snapshot_latest_per_kind(lines: DataFrame, commits: DataFrame) -> DataFrame:
    cur = current_snapshots(commits)
    counts = (
        classify_lines(lines)
        .groupBy("snapshot_dir")
        .agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_bad"),
        )
    )
    joined = cur.join(counts, "snapshot_dir", "left")
    return joined.select(
        "root",
        "kind",
        "launch_ms",
        "batch_ms",
        "committed_at",
        F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
        F.coalesce("n_bad", F.lit(0)).alias("n_bad"),
    )


def live_layer_staleness(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each root's and kind's current snapshot is behind the latest batch of any directory, in ms.

    Both are null where no snapshot is complete yet.
    """
    seen = lines.select("snapshot_dir", F.lit(None).cast("timestamp").alias("committed_at"))
    dirs = seen.unionByName(commits.select("snapshot_dir", "committed_at")).groupBy("snapshot_dir").agg(F.min("committed_at").alias("done"))
    parsed = dirs.select("done", *parse_dir()).filter(F.col("root").isNotNull())
    current = F.max(F.when(F.col("done").isNotNull(), F.struct("done", "batch_ms")))
    kinds = parsed.groupBy("root", "kind").agg(current["batch_ms"].alias("batch_ms"), F.max("batch_ms").alias("last_ms"))
    latest = F.max("last_ms").over(Window.partitionBy())  # one row per root and kind
    return kinds.select("root", "kind", "batch_ms", latest.alias("latest_batch_ms"), (latest - F.col("batch_ms")).alias("age_ms"))


def snapshot_incomplete_dirs(lines: DataFrame, commits: DataFrame) -> DataFrame:
    per_dir = lines.groupBy("snapshot_dir").agg(F.count(F.lit(1)).alias("n_lines"))
    open_dirs = per_dir.join(commits.select("snapshot_dir").distinct(), "snapshot_dir", "left_anti")
    return open_dirs.select("snapshot_dir", *parse_dir(), "n_lines")


def snapshot_summary(lines: DataFrame, commits: DataFrame) -> DataFrame:
    c = completions(commits).filter(F.col("root").isNotNull())
    stats = (
        classify_lines(lines)
        .groupBy("snapshot_dir")
        .agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("n_cells"),
            F.min(F.when(F.col("reason").isNull(), F.col("value"))).alias("min_value"),
            F.max(F.when(F.col("reason").isNull(), F.col("value"))).alias("max_value"),
            F.avg(F.when(F.col("reason").isNull(), F.col("value"))).alias("mean_value"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_bad"),
        )
    )
    joined = c.join(stats, "snapshot_dir", "left")
    return joined.select(
        *SNAPSHOT_KEY,
        F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
        "min_value",
        "max_value",
        "mean_value",
        F.coalesce("n_bad", F.lit(0)).alias("n_bad"),
        (F.unix_millis("committed_at") - F.col("batch_ms")).alias("commit_delay_ms"),
    )


def snapshot_cell_history(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Each cell's value per complete snapshot with the previous appearance, across restarts.

    A window over (root, kind, cell) ordered by batch time: each partition is
    one cell's series, one row per snapshot holding it, and ``lag`` streams
    through it without buffering the whole series.
    """
    cells = complete_cells(lines, commits)
    w = Window.partitionBy("root", "kind", "cell").orderBy("batch_ms", "launch_ms")
    hist = cells.select(
        "root",
        "kind",
        "cell",
        "launch_ms",
        "batch_ms",
        "value",
        F.lag("batch_ms").over(w).alias("prev_batch_ms"),
        F.lag("value").over(w).alias("prev_value"),
    )
    return hist.withColumn("delta", F.col("value") - F.col("prev_value"))


def live_heat_layer(lines: DataFrame, commits: DataFrame) -> DataFrame:
    cells = complete_cells(lines, commits)
    return with_bounds(cells.select(*SNAPSHOT_KEY, "cell", "value", live_opacity(F.col("value")).alias("opacity")))


def merge_order() -> Column:
    """Order in which complete snapshots merge into the live cell state."""
    return F.struct("committed_at", "batch_ms", "launch_ms")


def cell_state(cells: DataFrame) -> DataFrame:
    """Each cell's latest value per root and kind over the snapshot cells given, as a grouped aggregate.

    Merging in snapshot order and keeping the last value equals taking the
    value of the greatest merge order, so the state is order independent:
    an upsert stream and a batch recomputation agree.
    """
    o = merge_order()
    return cells.groupBy("root", "kind", "cell").agg(
        F.max_by(F.struct("value", "batch_ms", "committed_at", "launch_ms"), o).alias("last"),
        F.min_by(F.col("batch_ms"), o).alias("first_batch_ms"),
        F.min(o).alias("first_order"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )


def live_cell_state(lines: DataFrame, commits: DataFrame) -> DataFrame:
    s = cell_state(complete_cells(lines, commits))
    return s.select(
        "root", "kind", "cell", F.col("last.value").alias("value"), F.col("last.batch_ms").alias("batch_ms"),
        "first_batch_ms", "n_snapshots",
    )


def run_restart_gaps(lines: DataFrame, commits: DataFrame) -> DataFrame:
    dirs = lines.select("snapshot_dir").unionByName(commits.select("snapshot_dir")).distinct()
    done = commits.select("snapshot_dir").distinct().withColumn("done", F.lit(1))
    parsed = dirs.join(done, "snapshot_dir", "left").select("snapshot_dir", *parse_dir(), "done")
    runs = (
        parsed.filter(F.col("root").isNotNull())
        .groupBy("root", "kind", "launch_ms")
        .agg(
            F.min("batch_ms").alias("first_batch_ms"),
            F.max("batch_ms").alias("last_batch_ms"),
            F.count(F.lit(1)).alias("n_snapshots"),
            F.count("done").alias("n_complete"),
        )
    )
    w = Window.partitionBy("root", "kind").orderBy("launch_ms")
    return runs.select(
        "root",
        "kind",
        "launch_ms",
        "first_batch_ms",
        "last_batch_ms",
        "n_snapshots",
        "n_complete",
        F.lead("launch_ms").over(w).alias("next_launch_ms"),
        (F.lead("first_batch_ms").over(w) - F.col("last_batch_ms")).alias("gap_ms"),
    )


def cell_corner_points(lines: DataFrame) -> DataFrame:
    """Every distinct code written in snapshots, decoded to its south-west corner and centre."""
    first = F.get(F.split(F.translate(F.col("line"), "()", ""), ","), 0)
    codes = lines.select(first.alias("code")).filter(F.col("code").isNotNull() & (F.col("code") != "")).distinct()
    k = code_to_key("code")
    corner_lon = (key_ix(k) - F.lit(HALF)).cast("double") * F.lit(W)
    corner_lat = (key_iy(k) - F.lit(HALF)).cast("double") * F.lit(H)
    return codes.select(
        "code",
        corner_lon.alias("corner_lon"),
        corner_lat.alias("corner_lat"),
        (corner_lon + F.lit(W / 2)).alias("centre_lon"),
        (corner_lat + F.lit(H / 2)).alias("centre_lat"),
    )
