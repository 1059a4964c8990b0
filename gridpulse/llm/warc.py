"""WARC archives: pages to whole-file gzip archives, those to one gzip member per record, and back.

Spark's text writer makes the first form: each row is a record, and a file is
one gzip stream. Such a file can only be read from its start. The normaliser
inflates it once, in small pieces, and writes every record again as a gzip
member of its own, with a sidecar index of where each begins. Readers can then
fetch any record alone.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterator
from hashlib import sha1
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import file_system, written
from gridpulse.session import fresh_dir

PIECE = 1 << 20
END = "\r\n\r\n"


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` as whole-file gzip archives under ``path``.

    The payload is the page in UTF-8; null is an empty one. Of records with
    equal payloads of at least ``min_bytes``, the one with the largest page_id
    is a response and the others are revisits of it, without a payload. A null
    page_id revisits any other. ``date`` is written as the capture date.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    own = pages.select(
        "page_id",
        F.translate(F.coalesce("url", F.lit("")), "\r\n", "").alias("url"),
        html.alias("html"),
        F.sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).alias("size"),
    )
    long_ones = written(own.where(F.col("size") >= min_bytes).select("page_id", "digest"), "payloads")
    first = written(long_ones.groupBy("digest").agg(F.max("page_id").alias("to")), "first").withColumnRenamed("digest", "d")
    repeats = long_ones.join(first, F.col("digest") == F.col("d")).where(~F.col("page_id").eqNullSafe(F.col("to")))
    repeats = written(repeats.select(F.col("page_id").alias("p"), "d", "to").distinct(), "revisits")
    rows = own.join(repeats, F.col("page_id").eqNullSafe(F.col("p")) & (F.col("digest") == F.col("d")), "left")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    revisit = F.col("to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("size")), F.lit("\r\n")
    )
    body = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.lit(date)),
        F.when(F.col("url") != "", line("WARC-Target-URI", F.col("url"))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(
            revisit,
            F.concat(
                line("WARC-Refers-To", name("to")),
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ),
        ).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(http) + F.octet_length(body)),
        F.lit("\r\n"),
        http,
        body,
    )
    rows.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", END).text(path)


def read_head(stream) -> dict[str, str] | None:
    """The next header block of a stream as lower-case names and values; None at its end."""
    head: dict[str, str] = {}
    first = stream.readline()
    while first in (b"\r\n", b"\n"):
        first = stream.readline()
    if not first:
        return None
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        key, _, value = line.decode("utf-8", "replace").partition(":")
        head[key.strip().lower()] = value.strip()
    return head | {"": first.decode("utf-8", "replace").strip()}


def normalise(source: str, folder: str) -> tuple[str, str, int]:
    """Rewrite one archive with a gzip member per record, beside a sidecar index, under new names in ``folder``.

    Holds one piece of a record at a time, so neither the archive's size nor a
    record's matters. Returns the archive's path, the index's path and the
    number of records. The index has a JSON line per record: offset, length, id
    and type. Raises EOFError on an archive that ends within a record.
    """
    fs, inner = file_system(source)
    out_fs, out = file_system(folder)
    out_fs.create_dir(out)
    name = f"{source.rsplit('/', 1)[-1].split('.')[0]}-{uuid4().hex}"
    offset = n = 0
    with (
        fs.open_input_stream(inner, compression=None) as packed,
        gzip.GzipFile(fileobj=packed) as stream,
        out_fs.open_output_stream(f"{out}/{name}.warc.gz", compression=None) as archive,
        out_fs.open_output_stream(f"{out}/{name}.idx", compression=None) as index,
    ):
        while head := read_head(stream):
            left, member, length = int(head["content-length"]), zlib.compressobj(wbits=31), 0
            lines = [head[""], *(f"{k}: {v}" for k, v in head.items() if k)]
            length += archive.write(member.compress("\r\n".join([*lines, "", ""]).encode()))
            while left:
                piece = stream.read(min(left, PIECE))
                if not piece:
                    raise EOFError(f"{source} ends within {head.get('warc-record-id')}")
                left -= len(piece)
                length += archive.write(member.compress(piece))
            length += archive.write(member.compress(END.encode()) + member.flush())
            entry = {"offset": offset, "length": length, "id": head.get("warc-record-id"), "type": head.get("warc-type")}
            index.write(json.dumps(entry).encode() + b"\n")
            offset, n = offset + length, n + 1
    return f"{folder}/{name}.warc.gz", f"{folder}/{name}.idx", n


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Normalise all ``.gz`` archives under ``source`` into ``folder``, one per task; returns ``archive, index, records``.

    Only the files that the result names count: a repeated or lost task leaves others behind.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path in b.column(0).to_pylist():
                archive, index, n = normalise(path, folder)
                yield pa.RecordBatch.from_pydict({"archive": [archive], "index": [index], "records": [n]})

    return written(files.mapInArrow(run, "archive string, index string, records long"), "archives")


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def read_record(member: bytes) -> dict:
    """What one gzip member says of its page; raises ValueError if its payload doesn't match its digest."""
    inflate = zlib.decompressobj(wbits=31)
    data = inflate.decompress(member)
    start = data.index(END.encode()) + 4
    head = dict(x.split(": ", 1) for x in data[:start].decode("utf-8", "replace").lower().split("\r\n") if ": " in x)
    body = data[start : start + int(head["content-length"])]
    http, _, payload = body.partition(END.encode())
    kind, digest = head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response":
        size = len(payload)
        if sha1(payload).hexdigest() != digest:
            raise ValueError(f"{head['warc-record-id']} doesn't match its digest")
    else:
        size = int(http.lower().rpartition(b"content-length:")[2])
    to = _page(head.get("warc-refers-to"))
    return {"page_id": _page(head["warc-record-id"]), "payload_bytes": size, "payload_digest": digest, "record_type": kind, "refers_to": to}


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, fetched by its place in the sidecar index and checked.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1),
    ``record_type`` and ``refers_to``. A revisit tells size and digest of the
    payload that it repeats.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = pa.schema([(n, pa.string() if n in ("payload_digest", "record_type") else pa.int64()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for archive, index in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                fs, inner = file_system(archive)
                with fs.open_input_stream(file_system(index)[1], compression=None) as lines, fs.open_input_file(inner) as f:
                    rows = []
                    for line in gzip.io.BufferedReader(lines):
                        at = json.loads(line)
                        f.seek(at["offset"])
                        rows.append(read_record(f.read(at["length"])))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, kinds)

    n = archives.count()
    return archives.select("archive", "index").repartitionByRange(max(n, 1), "archive").mapInArrow(run, schema)


def archived_pages(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Archive the pages, normalise the archives, and return what they say of each page when read back."""
    spark = pages.sparkSession
    whole, folder = fresh_dir(spark, "warc-whole"), fresh_dir(spark, "warc")
    write_archives(pages, whole, min_bytes)
    return read_archives(normalise_archives(spark, whole, folder))
