"""Shards of near-equal size by best-fit-decreasing packing of indivisible groups.

Groups are sorted by size, largest first, and each enters the bin with the
least room that still holds it, found in a balanced tree. Placing billions of
groups one by one would need one machine to see them all. But only few can be
large: those above ``total / (shards * grain)`` number at most ``shards *
grain``. These are packed one by one; the many small ones are bundled by a hash
into as many bundles, which are packed like groups. So the packing sees a
bounded list, however large the corpus, and the bundles fill the gaps.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.common import free_prefix, numbered, written


class Bins:
    """Bins ordered by the room left, as a treap: a search tree kept balanced by hashed priorities."""

    def __init__(self) -> None:
        self.root: list | None = None

    @classmethod
    def _split(cls, node: list | None, key: tuple) -> tuple:
        """Nodes below ``key``, and the rest."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = cls._split(node[3], key)
            return node, rest
        low, node[2] = cls._split(node[2], key)
        return low, node

    @classmethod
    def _merge(cls, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = cls._merge(low[3], high)
            return low
        high[2] = cls._merge(low, high[2])
        return high

    def add(self, room: int, number: int) -> None:
        priority = blake2b(b"%d %d" % (room, number), digest_size=8).digest()
        low, high = self._split(self.root, (room, number))
        self.root = self._merge(self._merge(low, [(room, number), priority, None, None]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        first = high
        while first[2] is not None:
            first = first[2]
        _, rest = self._split(high, (first[0][0], first[0][1] + 1))
        self.root = self._merge(low, rest)
        return first[0]


def pack(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each of the sizes, which descend; a size above the capacity gets a bin of its own."""
    bins, placed, n = Bins(), [], 0
    for size in sizes:
        room, number = bins.take(size) or (max(capacity, size), n)
        n = max(n, number + 1)
        placed.append(number)
        bins.add(room - size, number)
    return placed


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """The shard of each of the descending sizes, for the least capacity at which ``shards`` bins suffice.

    A size above an even share of what is left takes a shard of its own first.
    """
    rest, own = sum(sizes), 0
    while own < min(shards - 1, len(sizes)) and sizes[own] * (shards - own) > rest:
        rest -= sizes[own]
        own += 1
    tail, n = sizes[own:], shards - own
    low = max([-(-rest // n), *tail[:1]])
    high, best = 2 * low + 1, None
    while best is None or high - low > low // 20_000:
        capacity = high if best is None else (low + high) // 2
        found = pack(tail, capacity)
        if max(found, default=0) < n:
            high, best = capacity, found
        else:
            low = capacity + 1
    return [*range(own), *(own + b for b in best)]


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 plus 8 for its frame; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def with_shards(docs: DataFrame, shards: int, grain: int = 200, text_col: str = "text", size_col: str | None = None) -> DataFrame:
    """The rows with the int column ``shard``; rows of equal texts share one.

    ``docs`` is read twice and not shuffled: a row finds its shard by a hash of
    its text in two broadcast tables of at most ``shards * grain`` rows each. A
    column named ``shard`` is replaced. Null is a text of its own. With
    ``size_col``, ``text_col`` holds a 64-bit hash of the text already.
    """
    key = F.col(text_col) if size_col else F.xxhash64(F.coalesce(text_col, F.lit("")), F.col(text_col).isNull())
    size = F.col(size_col) if size_col else text_size(F.col(text_col))
    parts = shards * grain
    groups = written(docs.select(key.alias("k"), size.alias("size")).groupBy("k").agg(F.sum("size").alias("size")), "groups")
    least = (groups.agg(F.sum("size")).first()[0] or 0) // parts + 1
    large = groups.where(F.col("size") >= least).select("k", F.lit(None).cast("long").alias("bundle"), "size")
    small = groups.where(F.col("size") < least).groupBy(F.pmod("k", F.lit(parts)).alias("bundle")).agg(F.sum("size").alias("size"))
    items = large.unionByName(small, allowMissingColumns=True).collect()
    items.sort(key=lambda r: (-r["size"], r["k"] is None, r["k"] or 0, r["bundle"] or 0))
    places = list(zip(items, pack_evenly([r["size"] for r in items], shards), strict=True))
    spark = docs.sparkSession
    key_name, k, large_name, bundle, small_name = (free_prefix(docs) + c for c in ("key", "k", "large", "bundle", "small"))
    of_large = spark.createDataFrame([(r["k"], s) for r, s in places if r["k"] is not None], f"{k} long, {large_name} int")
    of_small = spark.createDataFrame([(r["bundle"], s) for r, s in places if r["k"] is None], f"{bundle} long, {small_name} int")
    placed = docs.withColumn(key_name, key)
    placed = placed.join(F.broadcast(of_large), F.col(key_name) == F.col(k), "left")
    placed = placed.join(F.broadcast(of_small), F.pmod(key_name, F.lit(parts)) == F.col(bundle), "left")
    return placed.withColumn("shard", F.coalesce(large_name, small_name)).drop(key_name, k, large_name, bundle, small_name)


def shard_manifest(docs: DataFrame, shards: int, grain: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and its gapless ``slot`` in the shard.

    Slots follow from ids and texts alone, so reruns agree. Null texts have a
    size of 8 and the checksum of no bytes.
    """
    text = F.col(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"),
        text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(text, F.lit("")), text.isNull()).alias("key"),
    )
    placed = written(with_shards(written(rows, "sizes"), shards, grain, "key", "size"), "placed")
    return numbered(placed, "shard", [F.col("id"), F.col("key")], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )
