"""Pieces of documents packed into training sequences by a grouping genetic algorithm on islands.

Pieces are dealt at random to blocks of a bounded number. For each block some
islands breed solutions of their own: a child takes over whole well-filled
sequences of one parent, loses those of the other that share a piece with them,
and the pieces set free go where they fit best. Between epochs the best
solution of each island moves on to the next one. The emptiest sequences of a
block are opened again, and their pieces meet those of other blocks in the next
level of a tree, so that what is left over does not grow with the number of blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.byte_tokens import token_pieces
from gridpulse.llm.common import written

#: Pieces of a block, on average.
BLOCK = 2000
#: Solutions that an island keeps.
POPULATION = 4
#: Share of a parent's sequences that a child takes over.
INJECTED = 0.06
#: Share of a block's pieces, those in its emptiest sequences, that go on to the next level.
LOOSE = 1 / 8


def best_fit(lengths: list[int], loose: list[int], bins: list[int], fill: list[int], size: int) -> None:
    """Put each loose piece into the fullest sequence that has room for it, else into a new one; updates ``bins`` and ``fill``."""
    by_room, rooms = defaultdict(list), 0
    for b, used in enumerate(fill):
        by_room[size - used].append(b)
        rooms |= 1 << (size - used)
    for i in loose:
        n = lengths[i]
        fitting = rooms >> n
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + n
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = size, len(fill)
            fill.append(0)
        bins[i] = b
        fill[b] += n
        by_room[room - n].append(b)
        rooms |= 1 << (room - n)


def cross(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """A child of ``a`` with some of the best-filled sequences of ``b``; solutions name the sequence of each piece."""
    fill = np.bincount(b, lengths)
    n = max(1, int(len(fill) * INJECTED))
    # Of two drawn at random, the fuller one.
    drawn = rng.integers(0, len(fill), (n, 2))
    taken = np.zeros(len(fill), bool)
    taken[np.where(fill[drawn[:, 0]] >= fill[drawn[:, 1]], drawn[:, 0], drawn[:, 1])] = True
    moved = taken[b]
    broken = np.zeros(a.max() + 1, bool)
    broken[a[moved]] = True
    # The emptiest sequence is opened too, so that it can vanish.
    broken[np.argmin(np.bincount(a, lengths))] = True
    free = broken[a] & ~moved
    child = np.where(moved, len(broken) + b, a)
    kept = ~free
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    used = np.bincount(child[kept], lengths[kept]).astype(int).tolist()
    bins = child.tolist()
    best_fit(lengths.tolist(), np.flatnonzero(free).tolist(), bins, used, size)
    return np.array(bins)


def fitness(bins: np.ndarray, lengths: np.ndarray, size: int) -> float:
    """Fewer sequences first, then those with the room that is left in few of them."""
    fill = np.bincount(bins, lengths) / size
    return float(np.mean(fill**2)) - len(fill)


def evolve(lengths: np.ndarray, solutions: list[np.ndarray], size: int, generations: int, rng: np.random.Generator) -> list[np.ndarray]:
    """The island's solutions after some generations, best first. ``lengths`` fall; an island without solutions is settled first."""
    pool = [(fitness(s, lengths, size), s) for s in solutions]
    while len(pool) < POPULATION:
        # Largest first, for all but the first solution only roughly.
        blur = 1 + 0.2 * len(pool) * rng.random(len(lengths)) if pool else 1
        bins: list[int] = [0] * len(lengths)
        best_fit(lengths.tolist(), np.argsort(-lengths * blur, kind="stable").tolist(), bins, [], size)
        pool.append((fitness(np.array(bins), lengths, size), np.array(bins)))
    least = -(-int(lengths.sum()) // size)
    for _ in range(generations):
        pool.sort(key=lambda p: -p[0])
        if pool[0][1].max() + 1 == least:
            break
        a, b = rng.choice(POPULATION, 2, replace=False)
        child = cross(pool[a][1], pool[b][1], lengths, size, rng)
        pool[-1] = (fitness(child, lengths, size), child)
    return [s for _, s in sorted(pool, key=lambda p: -p[0])]


def _evolved(islands: DataFrame, size: int, generations: int, seed: int) -> DataFrame:
    """Each island, ``(block, island, lengths, solutions, migrant)``, after some generations, with the fitness of its best solution."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                lengths = np.array(row["lengths"])
                solutions = [np.array(s) for s in row["solutions"]]
                if row["migrant"]:
                    solutions[-1] = np.array(row["migrant"])
                rng = np.random.default_rng([seed, row["block"], row["island"]])
                solutions = evolve(lengths, solutions, size, generations, rng)
                best = fitness(solutions[0], lengths, size)
                own = [[row["block"]], [row["island"]], [row["lengths"]], [[s.tolist() for s in solutions]], [best]]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(own, types, strict=True)], names)

    types = [pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.list_(pa.int32())), pa.float64()]
    names = ["block", "island", "lengths", "solutions", "fitness"]
    return islands.mapInArrow(run, "block long, island int, lengths array<int>, solutions array<array<int>>, fitness double")


def packed(pieces: DataFrame, size: int = 2048, islands: int = 3, epochs: int = 2, generations: int = 12, seed: int = 0) -> DataFrame:
    """The ``sequence_id`` of each piece and its ``offset`` there, from rows ``(key, length)`` with unique keys.

    Lengths are from 1 to ``size``; no sequence holds more than ``size``. Pieces of full length
    are sequences of their own. ``pieces`` is read more than once and should be a written table.
    """
    full = pieces.where(F.col("length") >= size)
    done = full.select("key", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose = pieces.where(F.col("length") < size).select("key", "length")
    level = 0
    while True:
        blocks = max(1, -(-loose.count() // BLOCK))
        block = F.pmod(F.xxhash64(F.lit(seed + level), "key"), F.lit(blocks)).alias("block")
        rows = F.sort_array(F.collect_list(F.struct(F.col("length").cast("int").alias("length"), "key")), asc=False).alias("rows")
        problems = written(loose.select(block, "length", "key").groupBy("block").agg(rows), "blocks")
        tasks = min(10_000, -(-blocks * islands // 8))
        state = problems.select(
            "block",
            F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
            F.col("rows.length").alias("lengths"),
            F.array().cast("array<array<int>>").alias("solutions"),
            F.array().cast("array<int>").alias("migrant"),
        )
        ring = Window.partitionBy("block").orderBy("island")
        around = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        for epoch in range(epochs):
            if epoch:
                best = F.col("solutions")[0]
                migrant = F.coalesce(F.lag(best).over(ring), F.last(best).over(around))
                state = state.withColumn("migrant", migrant).drop("fitness")
            spread = state.repartition(tasks, "block", "island")
            state = written(_evolved(spread, size, generations, seed + level * epochs + epoch), "islands")
        best = state.groupBy("block").agg(F.max_by(F.col("solutions")[0], F.struct("fitness", -F.col("island"))).alias("bins"))
        own = best.withColumnRenamed("block", "of")
        solved = problems.join(own, F.col("block") == F.col("of")).select("block", F.posexplode(F.arrays_zip("rows", "bins")).alias("i", "p"))
        placed = solved.select("block", "i", F.col("p.rows.key").alias("key"), F.col("p.rows.length").cast("long").alias("length"), F.col("p.bins").alias("bin"))
        inside = Window.partitionBy("block", "bin")
        placed = placed.withColumn("offset", F.sum("length").over(inside.orderBy("i")) - F.col("length"))
        placed = placed.withColumn("fill", F.sum("length").over(inside))
        sequence = F.lit(level << 56) + F.shiftleft("block", 12) + F.col("bin")
        # Emptiest sequences first, up to a share of the block's pieces.
        order = Window.partitionBy("block").orderBy("fill", "bin", "i")
        last = F.max(F.row_number().over(order)).over(inside) if blocks > 1 else F.lit(1)
        share = F.count(F.lit(1)).over(Window.partitionBy("block")) * LOOSE if blocks > 1 else F.lit(0)
        placed = placed.withColumn("again", (last <= share) & (F.col("fill") < size)).withColumn("sequence_id", sequence)
        placed = written(placed.select("key", "length", "sequence_id", "offset", "again"), "placed")
        done = done.union(placed.where("not again").select("key", "sequence_id", "offset"))
        if blocks == 1:
            return done
        loose, level = placed.where("again").select("key", "length"), level + 1


def packed_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents, see ``token_pieces``, with the sequence and the offset where each belongs.

    Rows that repeat an id, or have none, are documents of their own.
    """
    pieces = written(token_pieces(docs, tokenizer, size, end, id_col, text_col), "pieces")
    places = packed(pieces.select("key", "length"), size).withColumnRenamed("key", "place")
    return pieces.join(places, F.col("key") == F.col("place")).drop("place", "key")


def sequences(pieces: DataFrame) -> DataFrame:
    """The training sequences themselves, from the result of ``packed_documents``: ``sequence_id`` and its ``ids``, little-endian uint32."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return pieces.groupBy("sequence_id").agg(F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), "")).alias("ids"))
