"""Language identification by a convolutional network over bytes, trained in numpy.

Filters of several widths slide over a window of bytes, each keeps its highest
response, and a softmax over these gives the language. A text is cut into
windows of fixed length, all of them are scored in batches, and the text gets
the mean of their answers, weighted by how much each window has to say.

Training uses short excerpts of a bounded sample of labelled texts on the
driver. For scoring, a filter's response is a sum of one number per byte or byte
pair, which are laid out in tables once, so that no multiplication is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of a window.
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
#: Windows scored at a time, few enough for their responses to stay in the processor's cache.
TOGETHER = 64


def windows(text: str) -> np.ndarray:
    """The lower-cased text's UTF-8 bytes as rows of a window each, the last one filled up with spaces."""
    data = text.lower().encode("utf-8", "replace")
    data += b" " * (-len(data) % WINDOW or WINDOW * (not data))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW)


class ByteNetwork:
    """Byte embedding, convolutions of several widths, max pooling, softmax."""

    def __init__(self, labels: list[str], seed: int = 0) -> None:
        r = np.random.default_rng(seed)
        self.labels = labels
        self.weights = {"bytes": r.normal(0, 0.5, (256, EMBEDDING))}
        for w in WIDTHS:
            self.weights[f"filter{w}"] = r.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS))
        self.weights["out"] = r.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(labels)))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.tables: dict[int, list[np.ndarray]] = {}

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
        """Class probabilities, pooled responses, and per width the patches where the responses peaked."""
        codes, pooled, peaks = self.weights["bytes"][x], [], {}
        for w in WIDTHS:
            patches = np.concatenate([codes[:, k : x.shape[1] - w + 1 + k] for k in range(w)], axis=2)
            response = patches @ self.weights[f"filter{w}"]
            at = response.argmax(axis=1)
            peaks[w] = at, np.take_along_axis(patches[:, :, None, :], at[:, None, :, None], axis=1)[:, 0]
            pooled.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
        h = np.maximum(np.hstack(pooled), 0)
        return softmax(self._out(h)), h, peaks

    def _out(self, h: np.ndarray) -> np.ndarray:
        return h @ self.weights["out"][:-1] + self.weights["out"][-1]

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, h, peaks = self._forward(x)
        error = (p - np.eye(len(self.labels), dtype=np.float32)[y]) / np.float32(len(x))
        to_h = (error @ self.weights["out"][:-1].T) * (h > 0)
        grads = {"out": np.vstack([h.T @ error, error.sum(axis=0)]), "bytes": np.zeros_like(self.weights["bytes"])}
        for i, w in enumerate(WIDTHS):
            own, (at, patches) = to_h[:, i * FILTERS : (i + 1) * FILTERS], peaks[w]
            grads[f"filter{w}"] = np.einsum("nf,nfd->df", own, patches)
            to_codes = (own[:, :, None] * self.weights[f"filter{w}"].T[None]).reshape(-1, EMBEDDING)
            np.add.at(grads["bytes"], x[np.arange(len(x))[:, None, None], at[:, :, None] + np.arange(w)].ravel(), to_codes)
        return grads

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on random batches, with the rate falling to zero."""
        r = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for t in range(1, steps + 1):
            pick = r.integers(0, len(x), batch)
            for k, g in self._gradients(x[pick], y[pick]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                step = mean[k] / (1 - 0.9**t) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-8)
                self.weights[k] -= rate * (1 - t / (steps + 1)) * step
        for w in WIDTHS:
            parts = np.split(self.weights[f"filter{w}"], w)
            one = [(self.weights["bytes"] @ p).astype(np.float32) for p in parts]
            two = [(a[:, None] + b[None]).reshape(1 << 16, FILTERS) for a, b in zip(one[::2], one[1::2], strict=False)]
            self.tables[w] = two + one[len(two) * 2 :]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities of each window, from the tables."""
        out = np.empty((len(x), len(WIDTHS) * FILTERS), np.float32)
        for i in range(0, len(x), TOGETHER):
            # Places first, then windows: sums and maxima then run over long stretches of memory.
            one = np.ascontiguousarray(x[i : i + TOGETHER].T, np.intp)
            two = (one[:-1] << 8) + one[1:]
            for j, w in enumerate(WIDTHS):
                n = WINDOW - w + 1
                at = [two[2 * k : 2 * k + n] for k in range(w // 2)] + [one[w - 1 : w - 1 + n]] * (w % 2)
                total = self.tables[w][0].take(at[0], axis=0, mode="clip")
                for table, places in zip(self.tables[w][1:], at[1:], strict=True):
                    total += table.take(places, axis=0, mode="clip")
                out[i : i + TOGETHER, j * FILTERS : (j + 1) * FILTERS] = total.max(axis=0)
        return softmax(self._out(np.maximum(out, 0)))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fold(id_col: str, folds: int = 4) -> Column:
    """The fold of a row: CRC-32 of its id as text, by remainder."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def train_network(
    docs: DataFrame, per_label: int = 1500, excerpt: int = WINDOW, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id"
) -> ByteNetwork | None:
    """A network trained on about ``per_label`` labelled texts of each label, chosen by a hash of their ids.

    From each comes one excerpt of ``excerpt`` characters at a hashed place. This
    is the bound of what reaches the driver. Rows without text or label don't
    count. Returns None if nothing is labelled.
    """
    known = docs.where(F.col(text_col).rlike(r"\p{L}") & F.col(label_col).isNotNull())
    counts = {r[label_col]: r["count"] for r in docs.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, min(1.0, per_label / n)))), F.col(label_col))
    luck = F.xxhash64(F.lit("sample"), id_col)
    sample = known.where(F.pmod(luck, F.lit(1 << 20)) < share * (1 << 20))
    start = F.pmod(F.xxhash64(F.lit("place"), id_col), F.greatest(F.length(text_col) - excerpt + 1, F.lit(1))).cast("int") + 1
    rows = sample.select(F.col(label_col).alias("label"), F.substring(F.col(text_col), start, F.lit(excerpt)).alias("text")).collect()
    rows = sorted((r["label"], r["text"]) for r in rows if any(map(str.isalpha, r["text"])))
    if not rows:
        return None
    network = ByteNetwork(sorted({label for label, _ in rows}))
    x = np.vstack([windows(text)[0] for _, text in rows])
    network.train(x, np.array([network.labels.index(label) for label, _ in rows]))
    return network


def predict(network: ByteNetwork | None, text: str | None) -> tuple[str, float]:
    """The language of a whole text and how sure the network is; ``und`` and 0 without a letter."""
    if network is None or not text or not any(map(str.isalpha, text)):
        return "und", 0.0
    x = windows(text)
    # Letters of a window: ASCII ones, and bytes beyond ASCII.
    weight = ((x >= 97) & (x <= 122) | (x >= 128)).sum(axis=1) + 1e-3
    p = weight @ network.score(x) / weight.sum()
    best = int(p.argmax())
    return network.labels[best], float(min(1.0, p[best]))


def with_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """The rows with ``lang_pred`` and ``score`` for the whole text; columns of these names are replaced."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(network)
    own = docs.drop("lang_pred", "score")
    place = own.columns.index(text_col)
    schema = T.StructType([*own.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [predict(shared.value, t.as_py()) for t in b.column(place)]
            more = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*b.columns, *more], names=[*b.schema.names, "lang_pred", "score"])

    return own.mapInArrow(run, schema)


def in_some_language(docs: DataFrame, network: ByteNetwork | None, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows whose text has a language with a score of at least ``least``, with their own columns."""
    place = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [predict(shared.value, t.as_py()) for t in b.column(place)]
            yield b.filter(pa.array([label != "und" and score >= least for label, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def languages(docs: DataFrame, held_out: int = 2, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """Per document the language of its text, by a network that never saw fold ``held_out`` of the ids.

    Returns the id column, ``held_out``, ``lang_pred`` and ``score``. Null texts
    and texts without a letter are ``und``, as all are if no row is labelled.
    """
    network = train_network(docs.where(fold(id_col) != held_out), text_col=text_col, label_col=label_col, id_col=id_col)
    out = with_language(docs.select(id_col, (fold(id_col) == held_out).alias("held_out"), text_col), network, text_col)
    return out.drop(text_col)
