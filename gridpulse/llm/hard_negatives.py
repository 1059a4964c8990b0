"""Hard negatives of anchor vectors, found through rotated one-bit codes.

Each vector is rotated into a space of more dimensions, where a code keeps one
bit for each sign. Beside it stand how the code, turned back, aligns with the
vector, and the length of the rest that it misses. An anchor's product with a code is
estimated by counting bits. The Cauchy-Schwarz inequality bounds what the
vector's rest can add, so every score lies in a known interval. Vectors whose
interval cannot matter are passed over, and the others are scored exactly, in integers.

Anchors are compared with all vectors: tasks hold blocks of vectors and read
the table of anchors, which grows with the corpus and is never broadcast, piece by piece from the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.common import file_system, written
from gridpulse.session import fresh_dir

#: Bits of a code for each dimension of the vectors, and bits to which an anchor's rotated components are rounded.
BITS, PLANES = 8, 6
#: Vectors that a task holds at a time, and anchors that it compares with them at a time.
HELD, ANCHORS = 20_000, 16
#: Codes compared at a time, few enough for a processor's cache.
TILE = 2048
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Scaled components from here on could overflow a score.
LARGEST = float(1 << 24)


@cache
def rotation(dimensions: int) -> np.ndarray:
    """The first columns of a random rotation of a space with ``BITS`` times the dimensions, in whole words of 64."""
    wide = -(-dimensions * BITS // 64) * 64
    return np.linalg.qr(np.random.default_rng(7).standard_normal((wide, dimensions)))[0]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-bit codes of vectors, and per vector: the turned-back code's length, its share in the vector, and the rest's length."""
    turn = rotation(vectors.shape[1])
    signs = vectors @ turn.T > 0
    back = np.where(signs, 1.0, -1.0) @ turn / np.sqrt(len(turn))
    length = np.sqrt((back**2).sum(axis=1))
    share = (vectors * back).sum(axis=1) / length**2
    rest = np.sqrt(np.maximum((vectors**2).sum(axis=1) - (share * length) ** 2, 0))
    return np.packbits(signs, axis=1, bitorder="little").view(np.uint64), np.column_stack([length, share, rest])


def _weights(steps: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Per anchor and code, the sum of the anchor's steps where the code has a bit, by counting bits plane by plane."""
    planes = [np.packbits(steps >> p & 1, axis=1, bitorder="little").view(np.uint64) for p in range(PLANES)]
    weight = np.zeros((len(steps), codes.shape[1]), np.int32)
    for start in range(0, codes.shape[1], TILE):
        tile = codes[:, start : start + TILE]
        shape = (len(steps), tile.shape[1])
        both, ones = np.empty(shape, np.uint64), np.empty(shape, np.uint8)
        for p, plane in enumerate(planes):
            found = np.zeros(shape, np.uint32)
            for word, column in zip(plane.T, tile, strict=True):
                np.bitwise_and(word[:, None], column, out=both)
                np.add(found, np.bitwise_count(both, out=ones), out=found)
            weight[:, start : start + TILE] += (found << p).astype(np.int32)
    return weight


def intervals(anchors: np.ndarray, codes: np.ndarray, aligned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the products of all anchors with the vectors behind the codes."""
    turned = anchors @ rotation(anchors.shape[1]).T
    wide = turned.shape[1]
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-300)
    steps = np.rint((turned - low) / step).astype(np.uint8)
    off = np.abs(turned - low - steps * step).sum(axis=1, keepdims=True) / np.sqrt(wide)
    weight = _weights(steps, np.ascontiguousarray(codes.T))
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    met = (low * (2 * ones - wide) + step * (2 * weight - steps.sum(axis=1, keepdims=True, dtype=np.int64))) / np.sqrt(wide)
    length, share, rest = aligned.T
    squares = (anchors**2).sum(axis=1, keepdims=True)
    beside = np.sqrt(np.maximum(squares - (np.maximum(np.abs(met) - off, 0) / length) ** 2, 0))
    # The last term covers rounding in floating point.
    around = rest * beside + np.abs(share) * off + 1e-9 * np.sqrt(squares) * (np.abs(share) * length + rest) + 1e-6
    return met * share - around, met * share + around


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:n]


class _Block:
    """Vectors held by a task, ready to be compared with anchors."""

    def __init__(self, rows: pa.Table, dimensions: int) -> None:
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(rows["vector"], dimensions)
        self.codes, self.aligned = encode(self.vectors.astype(np.float64))
        # Products are exact in floating point as long as all sums stay below 2^53.
        most = float(np.abs(self.vectors).max(initial=0))
        self.exact = np.float64 if most * LARGEST * max(1, dimensions) < 2**53 else np.int64
        self.vectors = self.vectors.astype(self.exact)

    def scores(self, anchor: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (self.vectors[at] @ anchor.astype(self.exact)).astype(np.int64)

    def positives(self, anchor: dict, vector: np.ndarray, low: np.ndarray, high: np.ndarray, n: int) -> list[tuple]:
        """The best others of the anchor's label."""
        own = np.flatnonzero((self.labels == anchor["label"]) & (self.ids != anchor["id"]))
        if len(own) > n:
            likely = own[np.argpartition(-low[own], n - 1)[:n]]
            own = own[high[own] >= self.scores(vector, likely).min()]
        scores = self.scores(vector, own)
        return [(anchor["key"], 0, int(self.ids[own[i]]), int(scores[i])) for i in _first(scores, self.ids[own], n)]

    def negatives(self, anchor: dict, vector: np.ndarray, low: np.ndarray, high: np.ndarray, n: int, least: int) -> list[tuple]:
        """For each positive, the best rows of other labels that score at least ``least`` percent of it, and no more than it."""
        tops = np.array([p["score"] for p in anchor["positives"]])
        near = (self.labels != anchor["label"]) & (high * 100 >= tops.min() * least) & (low <= tops.max())
        others = np.flatnonzero(near)
        scores = self.scores(vector, others)
        found = []
        for i, top in enumerate(tops.tolist()):
            fit = np.flatnonzero((least * top <= 100 * scores) & (scores <= top))
            best = fit[_first(scores[fit], self.ids[others[fit]], n)]
            found += [(anchor["key"], i, int(self.ids[others[j]]), int(scores[j])) for j in best]
        return found


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    rows = np.zeros((len(lists), dimensions), np.int64)
    rows[np.arange(dimensions) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def _compared(vectors: DataFrame, anchors: str, dimensions: int, n: int, least: int | None) -> DataFrame:
    """Each block's best matches of all anchors, ``(key, positive, id, score)``: positives, or with ``least`` negatives."""

    def matches(block: _Block) -> Iterator[pa.RecordBatch]:
        from pyarrow import dataset

        fs, inner = file_system(anchors)
        for some in dataset.dataset(inner, filesystem=fs, format="parquet").to_batches(batch_size=ANCHORS, batch_readahead=1, fragment_readahead=1):
            if not len(some):
                continue
            rows = _matrix(pa.chunked_array([some["vector"]]), dimensions)
            low, high = intervals(rows.astype(np.float64), block.codes, block.aligned)
            found = []
            for i, anchor in enumerate(some.drop_columns("vector").to_pylist()):
                bounds = (anchor, rows[i], low[i], high[i], n)
                found += block.positives(*bounds) if least is None else block.negatives(*bounds, least)
            columns = np.array(found, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.T], ["key", "positive", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            held.append(b)
            if sum(map(len, held)) >= HELD:
                yield from matches(_Block(pa.Table.from_batches(held), dimensions))
                held = []
        if sum(map(len, held)):
            yield from matches(_Block(pa.Table.from_batches(held), dimensions))

    return vectors.mapInArrow(run, "key long, positive long, id long, score long")


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the hardest negatives.

    ``anchors`` tells which rows are anchors. A score is the inner product of two vectors with
    components ``floor(256 * x)``. An anchor's positives are the rows of its label that
    score highest, its negatives for one of them the highest rows of other
    labels with ``least`` to 100 percent of the positive's score; ties go to smaller ids. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector take no part, nor do those with a
    component that is null, not finite, or at least 2^16 in size, where scores could overflow.
    Shorter vectors count as filled up with zeros. Each row that repeats an anchor's id is an anchor of
    its own, but none of them is a positive of another.
    """
    spark = vectors.sparkSession
    sound = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < LARGEST))
    own = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"),
        F.xxhash64(label_col).alias("label"),
        F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    )
    tasks = max(-(-vectors.count() // HELD), spark.sparkContext.defaultParallelism)
    rows = written(own.repartition(tasks), "vectors")
    dimensions = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    others = rows.select("id", "label", "vector").repartition(tasks)

    first, second = fresh_dir(spark, "anchors"), fresh_dir(spark, "anchors")
    rows.where("is_anchor").select(F.monotonically_increasing_id().alias("key"), "id", "label", "vector").write.parquet(first)
    asked = spark.read.parquet(first)
    near = _best(_compared(others, first, dimensions, positives, None), positives)
    lists = near.groupBy(F.col("key").alias("of")).agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    asked.join(lists, F.col("key") == F.col("of")).drop("of").write.parquet(second)

    hard = _best(_compared(others, second, dimensions, negatives, least), negatives)
    hard = hard.select(F.col("key").alias("of"), "positive", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    found = spark.read.parquet(second).select("key", F.col("id").alias("anchor_id"), "positives")
    pair = F.col("positives")[F.col("positive").cast("int")]
    return found.join(hard, F.col("key") == F.col("of")).select(
        "anchor_id", pair["id"].alias("positive_id"), "rank", "negative_id", pair["score"].alias("positive_score"), "negative_score"
    )


def _best(matches: DataFrame, n: int) -> DataFrame:
    """The ``n`` best of all blocks' matches, with their rank from 1."""
    order = Window.partitionBy("key", "positive").orderBy(F.desc("score"), "id")
    return written(matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n), "matches")
