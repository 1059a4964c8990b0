"""Main text of web pages by a tree-structured graphical model over their elements.

Every block element is either content or not. How it is named, how much text
and how many links it holds speak for one or the other, and potentials between
parent and child make a whole article hang together. On a tree, sum-product
messages, once from the leaves upward and once from the root downward, give each
element's exact probability. The weights are trained from labelled pages by the
likelihood of their labels. All pages of a batch are solved together, one level
of depth at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.html_tree import Node, Page, parse
from gridpulse.llm.labelled_pages import labelled_pages

#: Places of the hashed weight table; place 0 is not used.
WEIGHTS = 1 << 14
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that begin a part of their own: their tie to the parent has other potentials.
PARTS = frozenset("article aside body div footer form header main nav ol section table ul".split())


@lru_cache(1 << 16)
def _place(clue: str) -> int:
    return crc32(clue.encode()) % (WEIGHTS - 1) + 1


def _named(node: Node) -> list[str]:
    return [w.lower() for key in ("class", "id", "role", "itemprop") if key in node.names for w in _WORDS.findall(node.names[key])]


def _clues(node: Node, parent: Node, total: int, linked: int) -> list[str]:
    """Words that describe an element; ``total`` and ``linked`` count the characters below it too."""
    size, own = min(int(total).bit_length() // 2, 5), min(int(node.chars).bit_length() // 2, 5)
    links = min(4 * linked // max(total, 1), 4)
    kind = f"{node.tag} in {parent.tag}"
    plain = ["any", f"tag {node.tag}", f"links {links}", f"size {size}", f"own {own}", kind, f"{node.tag} {own > 0}", f"{kind} {links} {own > 0}"]
    return [*plain, *(f"name {w}" for w in _named(node)), *(f"below {w}" for w in _named(parent))]


class Forest:
    """The elements of many pages as arrays, parents before children."""

    def __init__(self, pages: list[Page]) -> None:
        parents, depths, ties, clues, sizes = [], [], [], [], []
        self.starts = []
        for page in pages:
            base = len(parents)
            self.starts.append(base)
            total, linked = [n.chars for n in page.nodes], [n.linked for n in page.nodes]
            for i in range(len(page.nodes) - 1, 0, -1):
                total[page.nodes[i].parent] += total[i]
                linked[page.nodes[i].parent] += linked[i]
            for i, n in enumerate(page.nodes):
                parents.append(base + n.parent)
                depths.append(n.depth)
                ties.append(int(n.tag in PARTS))
                places = [_place(c) for c in _clues(n, page.nodes[n.parent], total[i], linked[i])]
                clues += places
                sizes.append(len(places))
        self.parent, depth, self.tie = np.array(parents), np.array(depths), np.array(ties)
        # The clues of all elements in one row, and how many each has.
        self.clues, self.sizes = np.array(clues), np.array(sizes)
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[1:]

    def marginals(self, weights: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each element's probability of being content, and the joint ones with its parent's label.

        ``pair[t, a, b]`` is the potential of a child of kind ``t`` with label
        ``b`` below a parent with label ``a``. A message is how much the log-odds
        of content change by what lies on its sender's side.
        """
        below = np.add.reduceat(weights[self.clues], np.cumsum(self.sizes) - self.sizes)
        p = pair[self.tie]
        up = np.zeros_like(below)
        for level in reversed(self.levels):
            own, u = p[level], below[level]
            up[level] = np.logaddexp(own[:, 1, 0], own[:, 1, 1] + u) - np.logaddexp(own[:, 0, 0], own[:, 0, 1] + u)
            np.add.at(below, self.parent[level], up[level])
        odds, above = below.copy(), np.zeros_like(below)
        for level in self.levels:
            own, c = p[level], odds[self.parent[level]] - up[level]
            above[level] = c
            odds[level] += np.logaddexp(own[:, 0, 1], own[:, 1, 1] + c) - np.logaddexp(own[:, 0, 0], own[:, 1, 0] + c)
        label = np.arange(2)
        joint = p + above[:, None, None] * label[:, None] + below[:, None, None] * label
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50))), joint / joint.sum(axis=(1, 2), keepdims=True)


class ContentModel:
    """Weights of the clues and of the ties between parents and children."""

    def __init__(self) -> None:
        self.weights = np.zeros(WEIGHTS)
        self.pair = np.zeros((2, 2, 2))

    def train(self, pages: Iterable[str], steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> ContentModel:
        """Fit pages whose elements carry ``data-main="1"`` or ``"0"``; an element without it is like its parent.
        A page without any such mark is all content.

        Climbs the likelihood of all labels by Adam. The slope is the difference between what the
        labels have and what the marginals expect.
        """
        parsed = [parse(p) for p in pages]
        forest, labels = Forest(parsed), []
        for page in parsed:
            own = [int(not any("data-main" in n.names for n in page.nodes))]
            for n in page.nodes[1:]:
                own.append(int(n.names.get("data-main", own[n.parent])))
            labels += own
        y, children = np.array(labels), np.concatenate(forest.levels)
        seen = np.zeros((len(y), 2, 2))
        seen[children, y[forest.parent[children]], y[children]] = 1
        fitted = np.concatenate([self.weights, self.pair.ravel()])
        mean, square = np.zeros_like(fitted), np.zeros_like(fitted)
        for t in range(1, steps + 1):
            p, joint = forest.marginals(fitted[:WEIGHTS], fitted[WEIGHTS:].reshape(2, 2, 2))
            ties = np.zeros((2, 2, 2))
            np.add.at(ties, forest.tie[children], (seen - joint)[children])
            slope = np.concatenate([np.bincount(forest.clues, np.repeat(y - p, forest.sizes), WEIGHTS), ties.ravel()]) / len(parsed)
            slope -= decay * fitted
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            fitted += rate * (1 - t / (steps + 1)) * mean / (1 - 0.9**t) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
        self.weights, self.pair = fitted[:WEIGHTS], fitted[WEIGHTS:].reshape(2, 2, 2)
        return self

    def texts(self, pages: list[str]) -> list[str]:
        """The main text of each page: its content blocks in page order, joined by one space."""
        parsed = [parse(p) for p in pages]
        if not parsed:
            return []
        forest = Forest(parsed)
        main = forest.marginals(self.weights, self.pair)[0] >= 0.5
        return [" ".join(t for i, t in p.blocks if main[s + i]) for p, s in zip(parsed, forest.starts, strict=True)]


def main_texts(pages: DataFrame, model: ContentModel | None = None, together: int = 64) -> DataFrame:
    """One row per page: ``page_id``, ``url``, its main ``text`` and ``n_chars``.

    Null and empty pages, and pages without content, have an empty text. Whole
    pages are read, ``together`` at a time. Without a model, one is trained on the
    labelled pages of this package.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or ContentModel().train(labelled_pages()))
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, together):
                b = batch.slice(i, together)
                texts = shared.value.texts([h or "" for h in b.column(2).to_pylist()])
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    return own.mapInArrow(run, "page_id long, url string, text string, n_chars long")
