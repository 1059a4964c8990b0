"""Hard negatives against integer scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.llm import hard_negatives as module
from gridpulse.llm.hard_negatives import encode, hard_negatives, intervals

SCHEMA = "vec_id long, embedding array<float>, label int, key string, vector int"


def expected(rows, anchors, least=80):
    rows = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) and abs(x) < 2**16 for x in r[1])]
    wide = max(len(r[1]) for r in rows)
    vectors = np.array([np.pad(np.floor(np.array(r[1], np.float64) * 256), (0, wide - len(r[1]))) for r in rows]).astype(np.int64)
    found = []
    for i, (anchor, _, label, *_) in enumerate(rows):
        if not anchors(anchor):
            continue
        scores = vectors @ vectors[i]
        ranked = sorted(range(len(rows)), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in ranked if rows[j][2] == label and rows[j][0] != anchor][:5]:
            fit = [j for j in ranked if rows[j][2] != label and least * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            found += [(anchor, rows[p][0], k, rows[j][0], int(scores[p]), int(scores[j])) for k, j in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("held", [20_000, 50])
def test_equals_scores_of_all_pairs(spark, monkeypatch, held):
    monkeypatch.setattr(module, "HELD", held)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 20))
    rows = [(i, (centres[i % 6] + 0.5 * rng.standard_normal(20)).astype(np.float32).tolist(), int(rng.integers(3)), "", 0) for i in range(400)]
    # Ties, rows that take no part, zeros, a short vector and a large one.
    rows += [(400 + i, rows[i][1], (rows[i][2] + i) % 3, "", 0) for i in range(40)]
    rows += [(500, None, 1, "", 0), (None, rows[0][1], 1, "", 0), (520, rows[0][1], None, "", 0), (540, [0.0] * 20, 1, "", 0)]
    rows += [(560, [float("nan")] * 20, 1, "", 0), (580, [None] * 20, 1, "", 0), (600, [1.0, 2.0], 1, "", 0), (620, [60_000.0] * 20, 2, "", 0)]
    rows += [(640, [float("inf")] * 20, 1, "", 0), (660, [1e30] * 20, 1, "", 0), (680, [], 1, "", 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect())
    assert got == expected(rows, lambda i: i % 20 == 0)
    assert len(got) > 100


def test_every_score_lies_in_its_interval():
    rng = np.random.default_rng(1)
    vectors = np.vstack([np.floor(rng.standard_normal((3000, 48)) * rng.choice([1, 50, 1e6], (3000, 1))), np.zeros((1, 48)), np.eye(48)])
    anchors = vectors[:: len(vectors) // 40]
    low, high = intervals(anchors, *encode(vectors))
    scores = anchors @ vectors.T
    assert ((low <= scores) & (scores <= high)).all()


def test_no_rows_or_no_anchors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1, "", 0)], SCHEMA), F.lit(False)).count() == 0
