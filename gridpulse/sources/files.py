"""File-system helpers for jobs that write outputs, through Hadoop's FileSystem API.

Paths may be on any file system Spark can write (HDFS, object stores, local).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail before any work when an output folder already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row from ``column``."""
    df.select(column).write.mode(mode).text(path)


def write_string(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file holding ``text``; fails if it exists."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_string(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_written(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller wrote in this run."""
    fs, p = _fs_path(spark, folder)
    fs.delete(p, True)


def first_lines(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """The first line of each text file, compressed or not; empty files are left out.

    Files are opened side by side and closed after one line, so that thousands take seconds and no Spark job.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first(path: str) -> str | None:
        p = jvm.org.apache.hadoop.fs.Path(path)
        stream = p.getFileSystem(conf).open(p)
        try:
            codec = codecs.getCodec(p)
            text = codec.createInputStream(stream) if codec else stream
            return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
        finally:
            stream.close()

    with ThreadPoolExecutor(32) as pool:
        return {path: line for path, line in zip(paths, pool.map(first, paths), strict=True) if line}


def publish_files(spark: SparkSession, staging: str, targets: dict[str, str]) -> list[str]:
    """Move the one data file of each folder of a write partitioned by two columns to its target path.

    ``targets`` maps folders below ``staging`` to files; they need not all have
    been written. A target that exists is an earlier attempt's file
    with the same lines and stays. ``staging`` must be a folder that the caller
    wrote in this run; it is removed at the end. Files move side by side, as a
    backfill has thousands. Returns the folders that were written.
    """
    fs, root = _fs_path(spark, staging)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(folder: str) -> None:
        source, dst = path(root, folder), path(targets[folder])
        if fs.exists(dst):
            return
        files = [f.getPath() for f in fs.listStatus(source) if f.getPath().getName().startswith("part-")]
        fs.mkdirs(dst.getParent())
        if len(files) != 1 or not fs.rename(files[0], dst):
            raise OSError(f"could not move the file of {source} to {targets[folder]}")

    written = [
        f"{kind.getPath().getName()}/{part.getPath().getName()}"
        for kind in fs.listStatus(root)
        if kind.isDirectory()
        for part in fs.listStatus(kind.getPath())
    ]
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(move, written))
    fs.delete(root, True)
    return written
