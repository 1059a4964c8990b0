"""Token pieces against whole-text encoding, and packings against their own rules."""

from __future__ import annotations

import os
import zlib
from itertools import groupby

import numpy as np
import pytest

from gridpulse.llm.sequence_packing import BLOCK, packed, packed_documents, sequences

SCHEMA = "doc_id long, text string, key int, place string"
TEXTS = ["", None, "one two", "one two", "it's 12 o'clock\n\n  <|endoftext|> é́", "long text here " * 900, "x" * 40_000, " " * 30_000 + "y"]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_sequences_hold_all_tokens_of_all_documents(spark, tokenizer):
    from tokenizers import Tokenizer

    rows = [(i, text, 0, "") for i, text in enumerate(TEXTS)] + [(2, "one two", 0, ""), (None, "no id", 0, "")]
    placed = packed_documents(spark.createDataFrame(rows, SCHEMA), tokenizer, size=512)
    pieces = placed.collect()
    whole = Tokenizer.from_file(tokenizer)
    made = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in sequences(placed).collect()}
    for doc_id, text in {(r[0], r[1]) for r in rows}:
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        own = own[:: 2 if doc_id == 2 else 1]
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        found = [made[p["sequence_id"]][p["offset"] : p["offset"] + p["length"]] for p in own]
        assert np.concatenate(found).tolist() == ids.tolist()
        assert [p["ids_crc32"] for p in own] == [zlib.crc32(f.tobytes()) for f in found]
        assert [p["start"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1].tolist()]
        assert all(p["length"] == 512 for p in own[1:])
    assert sum(map(len, made.values())) == sum(p["length"] for p in pieces)
    assert max(map(len, made.values())) <= 512


def test_packing_is_tight_whole_and_repeatable(spark):
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(5.5, 1, 3 * BLOCK).astype(int) + 1, 2048).tolist()
    pieces = spark.createDataFrame(list(enumerate(lengths)), "key long, length long").repartition(4)
    rows = packed(pieces).collect()
    assert sorted(r["key"] for r in rows) == list(range(len(lengths)))
    rows.sort(key=lambda r: (r["sequence_id"], r["offset"]))
    used = 0
    for _, own in groupby(rows, key=lambda r: r["sequence_id"]):
        end = 0
        for r in own:
            assert r["offset"] == end
            end += lengths[r["key"]]
        assert end <= 2048
        used += 1
    assert used <= 1.005 * sum(lengths) / 2048 + 1
    assert {tuple(r) for r in packed(pieces).collect()} == {tuple(r) for r in rows}


def test_empty_table(spark, tokenizer):
    assert packed_documents(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0
