"""Collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import count

from gridpulse.llm import collocations as module
from gridpulse.llm import common
from gridpulse.llm.collocations import collocations, phrase_counts

SCHEMA = "doc_id long, text string, lang string, _k int"


def expected(rows, longest=3, least=10, absorbed=50, top=2000):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = [w for w in re.split(rb"[\x20\x09]+", piece) if w]
            for k in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, c in counts.items():
        n = sum(v for k, v in c.items() if len(k) == 1)
        candidates = {k: v for k, v in c.items() if len(k) > 1 and v >= least}
        ranked = []
        for phrase, a in candidates.items():
            held = [
                v for k, v in candidates.items()
                if len(k) > len(phrase) and any(k[i : i + len(phrase)] == phrase for i in range(len(k) - len(phrase) + 1))
            ]
            if held and 100 * max(held) >= absorbed * a:
                continue
            score, k = min((1_000_000 * a * a // (c[phrase[:k]] * c[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, b" ".join(phrase), c[phrase[:k]], c[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def made_up_rows():
    """Invented sentences with phrases of several strengths, ties, and odd texts."""
    rows = [("the red fox, the red fox. The RED fox runs\tfast", "en")] * 7
    rows += [("big bang theory of the big bang", "en"), ("new york", "en"), ("a b c d", "en")] * 6
    rows += [("über alles über alles; straße", "de"), ("über  alles", None), ("", "en"), (None, "en"), ("!?", "de")] * 5
    return rows + [("of the " * 500 + "x" * 5000, "en"), ("tie one tie one tie one", "")] * 4


def test_equals_a_count_of_every_phrase(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, text, lang, 1) for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(3)
    for longest, top in ((3, 2000), (4, 2), (2, 5)):
        got = sorted(tuple(r) for r in collocations(docs, longest=longest, top=top).collect())
        assert got == expected(rows, longest, top=top)


def test_counts_hold_when_hashes_collide_and_tasks_pass_counts_on_early(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, text, lang, 1) for i, (text, lang) in enumerate(rows)], SCHEMA)
    whole = {tuple(r) for r in phrase_counts(docs)[0].collect()}
    monkeypatch.setattr(module, "_HELD", 5)
    monkeypatch.setattr(module, "_SLICE", 20)
    assert {tuple(r) for r in phrase_counts(docs, slots=2)[0].collect()} == whole
    assert len(whole) == 20


def test_tables_in_between_stay_small(spark, tmp_path, monkeypatch):
    """Made-up texts of 200,000 words, half of them common, counted in many steps: what is written is less than the texts."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghij", k=7)) for _ in range(20_000)]
    texts = [" ".join(pick.choice(words[: pick.choice((100, 20_000))]) for _ in range(1000)) for _ in range(200)]
    docs = spark.createDataFrame([(i, text, "en", 1) for i, text in enumerate(texts)], SCHEMA).repartition(2)
    monkeypatch.setattr(module, "_HELD", 10_000)
    folders = (f"{tmp_path}/{i}" for i in count())
    for place in (module, common):
        monkeypatch.setattr(place, "fresh_dir", lambda spark, name: next(folders))
    counts, sizes = phrase_counts(docs)
    got = {(r.phrase.decode(), r.words): r.f for r in counts.collect()}
    assert {r.lang: r.n for r in sizes.collect()}["en"] == 200_000
    every = Counter()
    for text in texts:
        w = text.split()
        every.update((" ".join(w[i : i + k]), k) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    assert got == {phrase: n for phrase, n in every.items() if n >= 10}
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(map(len, texts))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
