"""Near-duplicate texts by SimHash, linked through shared variants of their fingerprints.

A fingerprint has one bit per majority of its shingles' hashes. Two
fingerprints within ``radius`` bits of each other always share a variant that
lies half-way: each one emits every fingerprint within half the radius of
itself, equal variants meet in one shuffle, and the pairs that meet are
checked. Work is per distinct fingerprint, so thousands of exact copies cost as
much as one text, and a variant has at most as many owners as its own ball has
points (65 for a radius of 2), so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpulse.llm.common import free_prefix, written

BITS = 64
SEED = 42
_SLICE = 1 << 16


def fingerprint(text: bytes | None, width: int) -> int:
    """The SimHash of a UTF-8 text over shingles of ``width`` lower-cased words, as an unsigned integer.

    Fewer words than that make one shingle. A text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(width)), strict=False) if len(words) >= width else [words]
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, _SLICE):
        part = np.ascontiguousarray(hashes[i : i + _SLICE])
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, a hash of its text, and its fingerprint's 64 bits as a signed long; a null text counts as empty."""
    own = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text"))
    schema = T.StructType([*own.schema.fields[:2], T.StructField("bits", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([fingerprint(t.as_py(), width) for t in b.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(bits, pa.int64())], ["id", "text_hash", "bits"])

    return own.mapInArrow(run, schema)


def near_links(bits: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``radius`` bits of each other into the same components.

    ``bits`` holds distinct fingerprints. Each emits its variants within half
    the radius, rounded up; those within half, rounded down, are its inner
    ones. An inner owner of a variant is within the radius of every other
    owner, so linking all owners to the smallest inner one loses no link and
    needs no pair of the others.
    """
    masks = [sum(1 << i for i in c) for k in range((radius + 1) // 2 + 1) for c in combinations(range(BITS), k)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    mask = F.explode(F.array(*map(F.lit, signed)))
    variants = bits.select("bits", mask.alias("mask")).select(
        "bits",
        F.col("bits").bitwiseXOR(F.col("mask")).alias("variant"),
        (F.bit_count("mask") <= radius // 2).alias("inner"),
    )
    hub = F.min(F.when(F.col("inner"), F.col("bits"))).over(Window.partitionBy("variant"))
    met = variants.select(F.col("bits").alias("a"), hub.alias("b")).where("a != b")
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``(node, root)``.

    Alternates two star rounds: each node hands its larger neighbours, then its
    smaller ones, to the least of them, until the links no longer change. The
    number of rounds grows with the logarithm of the longest chain. Every
    round is written to the shared folder, where the next one reads it.
    """

    def least(pairs: DataFrame) -> DataFrame:
        low = written(pairs.groupBy("a").agg(F.min("b").alias("m")), "least").select(F.col("a").alias("k"), "m")
        return pairs.join(low, F.col("a") == F.col("k"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, after = None, state(now)
    while before != after and after[0]:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = least(both).where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b"))
        large = written(large.distinct(), "links")
        small = least(large).select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("p"))
        now = written(small.select("p.a", F.col("p.m").alias("b")).where("a != b").distinct(), "links")
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document with its fingerprint and its group of near duplicates.

    Returns the id column, ``fingerprint`` (16 hex digits), ``component_id``:
    the smallest id reachable over links of at most ``radius`` differing bits,
    the document's own included, and ``text_hash``, the text's ``xxhash64``. Null, empty and
    wordless texts have fingerprint zero and are linked like any other. Rows
    that repeat an id each get a row; a null id gets one too but never names a
    group unless all ids of the group are null.
    """
    rows = written(fingerprints(docs, width, id_col, text_col), "fingerprints")
    first = written(rows.groupBy("bits").agg(F.min("id").alias("first_id")), "classes")
    roots = written(components(near_links(first.select("bits"), radius)), "roots")
    # A root has no row of its own among the links.
    linked = roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
    named = linked.join(first, F.col("node") == F.col("bits")).select("node", "root", "first_id")
    groups = named.groupBy("root").agg(F.min("first_id").alias("group_id"))
    moved = named.join(groups.withColumnRenamed("root", "r"), F.col("root") == F.col("r")).select("node", "group_id")
    of = written(
        first.join(moved, F.col("bits") == F.col("node"), "left").select(
            F.col("bits").alias("k"), F.coalesce("group_id", "first_id").alias("component_id")
        ),
        "groups",
    )
    return rows.join(of, F.col("bits") == F.col("k")).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", "text_hash"
    )


def without_near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with its own columns; the others go.

    It is the one with the smallest id, null last. Of rows that repeat that id,
    or have none, one stays too. The documents are written once with a row number to tell them apart.
    """
    row = f"{free_prefix(docs)}row"
    own = written(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    groups = near_duplicates(own.select(key.alias("key"), F.col(text_col).alias("text")), width, radius, "key", "text")
    gone = written(groups.where("key.row != component_id.row").select(F.col("key.row").alias("k")), "near-duplicates")
    return own.join(gone, own[row] == gone["k"], "left_anti").select(*(own[c] for c in docs.columns))
