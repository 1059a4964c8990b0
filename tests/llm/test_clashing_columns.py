"""Columns of the documents that have the names of helper columns come back with their own values."""

from __future__ import annotations

from gridpulse.llm.mixture import mixed
from gridpulse.llm.shards import with_shards
from gridpulse.llm.simhash import without_near_duplicates

NAMES = ["_row", "_k", "_key", "_copy", "_large", "_small", "_bundle", "row", "k", "copies"]


def test_stages_keep_all_columns(spark):
    # Made-up documents; the values of the extra columns tell their row.
    rows = [(i, f"text number {i} of many, " * (i + 1), "ab"[i % 2], *[1000 + i] * len(NAMES)) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` long" for n in NAMES))
    for stage in (mixed, without_near_duplicates, lambda d: with_shards(d, 3)):
        found = stage(docs)
        assert found.columns[: len(docs.columns)] == docs.columns
        kept = [tuple(r)[: len(docs.columns)] for r in found.collect()]
        assert kept and set(kept) <= set(rows)
