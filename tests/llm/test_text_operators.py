"""Text operators on small, made-up rows, against brute force: nulls, empty and long texts, ties, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridpulse.llm.decontaminate import contamination_report, without_benchmark
from gridpulse.llm.exact_dedup import exact_duplicates
from gridpulse.llm.html_content import WEIGHTS, ContentModel, Forest, _place, main_texts
from gridpulse.llm.html_tree import parse
from gridpulse.llm.labelled_pages import labelled_pages
from gridpulse.llm.language import fold, in_some_language, languages
from gridpulse.llm.licences import known_licences, licence_scan
from gridpulse.llm.mixture import mixed, mixed_counts
from gridpulse.llm.shards import pack, pack_evenly, shard_manifest, with_shards
from gridpulse.llm.simhash import components, near_duplicates, near_links, without_near_duplicates
from gridpulse.llm.token_files import pack_blocks, read_file, tokenized, unpack_blocks, write_file
from gridpulse.llm.warc import archived_pages

DOCS = "doc_id long, text string, lang string, source string, fingerprint string, shard string"
WORDS = "the of cat dog sat on a mat with some more words and very few new ones under old trees".split()


def _texts() -> list[str | None]:
    r = random.Random(1)
    long = " ".join(r.choice(WORDS) for _ in range(5000))
    base = [" ".join(r.choice(WORDS) for _ in range(r.randint(1, 80))) for _ in range(40)]
    near = [f"{long} tail{i}" for i in range(4)]
    return [None, "", "   ", "12 34 !!", "Word", "word", "É Σ x\x0by", long, long.upper(), *near, *base, *base[:9], base[0].replace(" ", "\n")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None, "a"][i % 4], "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def rows(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], radius: int) -> list[int]:
    """The smallest index that each fingerprint reaches."""
    of = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and of[j] < of[i]:
                    of[i], changed = of[j], True
    return of


def test_near_duplicates(docs, empty):
    prints = [simhash(t) for t in _texts()]
    want = [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups(prints, 2), strict=True))]
    assert rows(near_duplicates(docs), "doc_id", "fingerprint", "component_id") == want
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert rows(left, "doc_id") == sorted({(g,) for *_, g in want})
    assert near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_null(docs):
    want = rows(without_near_duplicates(docs), "doc_id")
    assert rows(without_near_duplicates(docs.union(docs)), "doc_id") == want
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert without_near_duplicates(unnamed.union(unnamed)).count() == len(want)
    assert rows(without_near_duplicates(unnamed.union(docs)), "doc_id") == want


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_join_all_fingerprints_within_the_radius(spark, radius):
    r = random.Random(radius)
    prints = [r.getrandbits(64) for _ in range(8)]
    for _ in range(32):
        p = r.choice(prints)
        for b in r.sample(range(64), r.randint(1, 4)):
            p ^= 1 << b
        prints.append(p)
    prints = sorted(set(prints), key=lambda p: p - (p >> 63 << 64))
    signed = [p - (p >> 63 << 64) for p in prints]
    root = {n: t for n, t in components(near_links(spark.createDataFrame([(p,) for p in signed], "bits long"), radius)).collect()}
    assert [root.get(p, p) for p in signed] == [signed[g] for g in groups(prints, radius)]


def test_exact_duplicates(docs, empty):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in _texts()]
    want = [(i, plain.index(p), plain.count(p), plain.index(p) == i, hashlib.sha256(p.encode()).hexdigest()) for i, p in enumerate(plain)]
    for runs, fan_in in ((256, 16), (7, 2), (1, 2)):
        assert rows(exact_duplicates(docs, runs, fan_in), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want
    assert exact_duplicates(empty).count() == 0
    twice = exact_duplicates(docs.union(docs).withColumn("doc_id", F.lit(None).cast("long")))
    assert twice.where("kept").count() == 2 * len(want)


def test_contamination(spark, docs, empty):
    long = _texts()[7].split()
    items = [("q1", " ".join(long[100:130])), ("q2", "Word"), ("q3", None), (None, "!!"), ("q4", " ".join(long[1995:2006]).upper()), ("q1", "mat with")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = re.findall(pattern, ascii_lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item or "")
    want = []
    for i, text in enumerate(_texts()):
        w, hit, found = re.findall(pattern, ascii_lower(text)), set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= of
        want.append((i, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows(contamination_report(docs, bench), *columns) == want
    assert rows(without_benchmark(docs, bench), "doc_id") == [(w[0],) for w in want if not w[5]]
    cut = without_benchmark(docs, bench, whole_documents=False)
    assert cut.columns == docs.columns
    sizes = {r["doc_id"]: len(re.findall(pattern, ascii_lower(r["text"]))) for r in cut.collect()}
    assert sizes == {w[0]: w[1] - w[2] for w in want}
    assert contamination_report(empty, bench).count() == 0
    assert contamination_report(docs, bench.limit(0)).where("contaminated").count() == 0


def test_mixture(spark, docs, empty):
    r = random.Random(2)
    own = [(i, " ".join("w" * r.randint(1, 60)), "src%d" % min(r.randint(0, 9), 4)) for i in range(3000)]
    many = spark.createDataFrame(own, "doc_id long, text string, source string")
    counts = mixed_counts(many)
    total = sum(len(t.split()) for _, t, _ in own)
    by = counts.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(b["target"] for b in by) == pytest.approx(total)
    assert all(abs(b["taken"] - b["target"]) <= 60 and b["most"] <= 3 for b in by)
    assert rows(counts, "doc_id", "copies") == rows(mixed_counts(many.repartition(7)), "doc_id", "copies")
    assert mixed(docs).columns == docs.columns
    assert mixed_counts(docs).count() == docs.count()
    assert mixed_counts(empty).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_mixture_meets_its_targets_when_all_ids_are_equal(spark, doc_id):
    r = random.Random(6)
    own = [(doc_id, " ".join("w" * r.randint(1, 60)), "src%d" % r.randint(0, 2)) for _ in range(3000)]
    many = spark.createDataFrame(own, "doc_id long, text string, source string")
    counts = mixed_counts(many)
    assert counts.count() == len(own)
    want = counts.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert all(abs(w["taken"] - w["target"]) <= 60 for w in want)
    taken = mixed(many).groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("n")).collect()
    assert sorted(t["n"] for t in taken) == pytest.approx(sorted(w["target"] for w in want), abs=60)


def test_small_documents_make_up_for_a_large_one(spark):
    r = random.Random(8)
    sizes = [(s, n) for s in ("a", "b", "c", None) for n in [900, 700, 2000, *(r.randint(1, 30) for _ in range(400))]]
    own = [(i, "w " * n, s) for i, (s, n) in enumerate(sizes)]
    for seed in range(3):
        counts = mixed_counts(spark.createDataFrame(own, "doc_id long, text string, source string"), seed=seed)
        by = counts.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"))
        assert counts.count() == len(own)
        assert all(abs(b["taken"] - b["target"]) <= max(15, 0.001 * b["target"]) and b["most"] <= 3 for b in by.collect())


def test_mixture_stops_at_three_times_a_source(spark):
    own = [(0, "a " * 1000, "a"), (1, "b " * 10, "b"), (2, "c " * 90, "c")]
    got = rows(mixed_counts(spark.createDataFrame(own, "doc_id long, text string, source string"), weights=(1, 5, 2)), "doc_id", "target")
    assert got == [(0, 800.0), (1, 30.0), (2, 270.0)]


def test_packing():
    assert pack([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert pack([12, 4], 10) == [0, 1]
    r = random.Random(3)
    sizes = sorted((r.randint(1, 1000) for _ in range(3000)), reverse=True)
    loads = np.bincount(pack_evenly(sizes, 24), sizes, 24)
    assert loads.max() - loads.min() < 0.01 * loads.mean()
    assert np.bincount(pack_evenly([500, *[1] * 90], 10), [500, *[1] * 90]).tolist() == [500, *[10] * 9]
    assert pack_evenly([], 5) == []


def test_shards(docs, empty):
    got = shard_manifest(docs, 5).toPandas().set_index("doc_id").sort_index()
    data = [(t or "").encode() for t in _texts()]
    assert got["size"].tolist() == [len(d) + 8 for d in data]
    assert got["text_crc32"].tolist() == [zlib.crc32(d) for d in data]
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    of: dict = {}
    for i, t in enumerate(_texts()):
        of.setdefault(t, set()).add(got["shard"][i])
    assert all(len(s) == 1 for s in of.values())
    assert with_shards(docs, 5).columns[:-1] == [c for c in docs.columns if c != "shard"]
    assert shard_manifest(empty, 5).count() == 0


def test_warc(spark):
    big = "<p>é</p>" * 200
    own = [(1, "http://a", big), (2, None, big), (3, "x\r\ny", None), (4, "", "short"), (5, "u", "short"), (6, "u", big + "\r\n\r\nWARC/1.1\r\n"), (None, "u", big)]
    pages = spark.createDataFrame(own, "page_id long, url string, html string").repartition(3)
    want = []
    for page, _, html in own:
        data = (html or "").encode()
        to = 2 if html == big and page != 2 else None
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if to else "response", to))
    got = archived_pages(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert archived_pages(pages.limit(0)).count() == 0


def test_blocks_give_back_any_ids(tmp_path):
    r = np.random.default_rng(4)
    wide = r.integers(0, 2**32, 1000, dtype=np.uint32)
    for ids in (np.zeros(1, np.uint32), wide, r.integers(0, 300, 777).astype(np.uint32), np.where(r.random(5000) < 0.05, 2**32 - 1, 7).astype(np.uint32)):
        assert (unpack_blocks(pack_blocks(ids))[: len(ids)] == ids).all()
    written = [(None, wide[:0]), (3, wide[:5]), (4, np.tile(wide, 700)), (9, wide)]
    write_file(str(tmp_path / "x"), iter(written))
    got = list(read_file(str(tmp_path / "x")))
    assert [n for n, _ in got] == [n for n, _ in written]
    assert all((a == b).all() and len(a) == len(b) for (_, a), (_, b) in zip(got, written, strict=True))


def test_token_files_equal_the_tokenizer(spark, docs, empty):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    odd = ["It's 3.5% off... A.B. don't, ΟΔΟΣ <|ENDOFTEXT|> <|endoftext|>.", "İstanbul, ÀÉ.\té. naïve?! x.,y .z\x1cq w", "end."]
    texts = _texts() + odd
    more = spark.createDataFrame([(len(_texts()) + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    start, want = 0, []
    for i, t in enumerate(texts):
        ids = np.array([*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows(tokenized(docs.select("doc_id", "text").union(more), path), "doc_id", "start", "n_tokens", "ids_crc32") == want
    assert tokenized(empty, path).count() == 0


def test_languages(spark, docs, empty):
    r = random.Random(5)
    kinds = {"xx": "ka to mi ru se", "yy": "lorp wynt glaf drux", "zz": "été çaî où ñô"}
    own = [(i, lang, " ".join(r.choice(kinds[lang].split()) for _ in range(r.randint(3, 200)))) for i in range(900) for lang in [r.choice(list(kinds))]]
    known = spark.createDataFrame([*own, (900, "xx", None), (901, "xx", "12 !")], "doc_id long, lang string, text string")
    got = languages(known).join(known, "doc_id")
    assert got.where("held_out and lang = lang_pred").count() > 0.97 * got.where("held_out and doc_id < 900").count() > 150
    assert rows(got.where("doc_id >= 900"), "lang_pred", "score") == [("und", 0.0)] * 2
    assert got.where("score < 0 or score > 1").count() == 0
    assert known.where(fold("doc_id") == 2).where(F.expr("crc32(string(doc_id)) % 4 != 2")).count() == 0
    assert languages(empty).count() == 0
    assert in_some_language(docs, None).count() == 0


def test_licences(spark, docs, empty):
    known = known_licences(spark)
    from pathlib import Path

    import gridpulse.llm

    mit = (Path(gridpulse.llm.__file__).parent / "licence_texts" / "MIT.txt").read_text()
    same = mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "1999 Somebody, Inc.").replace("\n", "\r\n  ")
    own = [(1, same), (2, mit + " and more"), (3, "Some words.\n* licensed under the Apache Licence, version 2.0\nMore."), (4, None), (5, "")]
    got = licence_scan(spark.createDataFrame(own, "doc_id long, text string"), known)
    assert rows(got, "doc_id", "licences") == [(1, ["MIT"]), (2, []), (3, ["Apache-2.0"]), (4, []), (5, [])]
    assert [r["doc_id"] for r in got.where("whole_licence is not null").collect()] == [1]
    assert licence_scan(docs.union(docs), known).count() == 2 * docs.count()
    assert licence_scan(empty, known).count() == 0


def test_rows_without_an_id_keep_their_own_licences(spark):
    texts = ["Some words\nLicensed under the MIT License\nmore words", "Some words Licensed under the MIT License more words"]
    got = licence_scan(spark.createDataFrame([(None, t) for t in texts * 2], "doc_id long, text string"), known_licences(spark))
    assert sorted(r["licences"] for r in got.collect()) == [[], [], ["MIT"], ["MIT"]]


MIT_TEXT = """Copyright (c) 2019 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""


def test_the_mit_licence_is_known_under_each_heading(spark):
    heads = ["", "MIT License\n\n", "The MIT License (MIT)\n\n", "(The MIT License)\n"]
    own = [(i, h + MIT_TEXT) for i, h in enumerate(heads)] + [(9, MIT_TEXT.replace("SOFTWARE.\n", ""))]
    got = licence_scan(spark.createDataFrame(own, "doc_id long, text string"), known_licences(spark))
    assert rows(got.where("whole_licence = 'MIT'"), "doc_id") == [(i,) for i in range(len(heads))]


def test_licence_notices_in_their_usual_wordings(spark):
    notices = {
        "Licensed under the MIT License.": "MIT",
        "// SPDX-License-Identifier: MIT": "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "Released under the Apache License, Version 2.0.": "Apache-2.0",
        '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache-2.0",
        "Distributed under the terms of the BSD 3-Clause License": "BSD-3-Clause",
        "This program is released under the GPLv2 or later.": "GPL-2.0",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "This text is available under the Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0 (https://creativecommons.org/licenses/by-nc/4.0/)": "CC-BY-NC-4.0",
        "Published under the GNU Free Documentation Licence, version 1.3": "GFDL-1.3",
        "License: ISC": "ISC",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is not licensed under the MIT License.": None,
        "MIT License": None,
        "Available under the counter.": None,
    }
    own = [(i, f"Some words.\n{line}\nMore.") for i, line in enumerate(notices)]
    got = licence_scan(spark.createDataFrame(own, "doc_id long, text string"), known_licences(spark))
    assert rows(got, "doc_id", "licences") == [(i, [x] if x else []) for i, x in enumerate(notices.values())]


def test_common_licence_texts_with_other_holders(spark):
    bsd = """Copyright (c) 2012, Some Body. All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY SOME BODY "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL SOME BODY BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    third = """* Neither the name of Some Body nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""
    isc = """The ISC License

Copyright (c) 2001 Some Body

Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND SOME BODY DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL SOME BODY BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
    own = [(1, bsd.format("")), (2, "New BSD License\n" + bsd.format(third)), (3, isc)]
    got = licence_scan(spark.createDataFrame(own, "doc_id long, text string"), known_licences(spark))
    assert rows(got, "doc_id", "whole_licence") == [(1, "BSD-2-Clause"), (2, "BSD-3-Clause"), (3, "ISC")]


def test_page_texts(spark):
    pages = {
        1: '<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two<b>three</b><br>four<p>Five.</article><footer>&copy; me</footer>',
        2: '<div class="header">Site</div><div class="content"><h2>Title</h2><p>A story, and it goes on.</p><script>var x="</p>";</script><p>Short.</p></div>'
        '<div class="comments"><p>Nice post, thanks for all of it</p></div><div class="footer">(c) me</div>',
        3: None,
        4: "",
        5: "<article><p>" + "long words " * 50_000 + "</p></article>",
    }
    own = spark.createDataFrame([(k, "u", v) for k, v in pages.items()], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_texts(own).collect()}
    assert got == {1: "A & B One twothree four Five.", 2: "Title A story, and it goes on. Short.", 3: "", 4: "", 5: ("long words " * 50_000).strip()}
    assert main_texts(own.limit(0)).count() == 0


@pytest.mark.parametrize(
    "before",
    [
        '<form><datalist id="x"><option value="a"><option value="b"></datalist></form>',
        "<form><select><option>One<option>Two</select></form>",
        "<div><button>Send</div>",
        "<button>Send",
        "<noscript>Turn on scripts",
        '<object data="x"><canvas>',
        "<button><div>Send</div></button><svg><title>x</title><text>y</text></svg><script>'</p><button>'</script>",
    ],
)
def test_hidden_elements_without_an_end_tag_leave_the_rest_of_the_page(before):
    page = parse(f"<body>{before}<article><p>The story.</p><p>More <button>OK</button>of it.</p></article><p>End<button>Go</button></body>")
    assert [text for _, text in page.blocks] == ["The story.", "More of it.", "End"]


def test_content_model_on_pages_it_has_not_seen():
    model, pages = ContentModel().train(labelled_pages()), list(labelled_pages(200, seed=11))
    bare = [re.sub(r' data-main="\d"', "", p) for p in pages]
    assert model.texts(pages) == model.texts(bare)
    # With only its main part left, a page should give the same text again in most cases.
    assert sum(bool(t) for t in model.texts(bare)) > 180


def test_names_after_a_long_class_list_count():
    many = " ".join(f"u{chr(97 + i)}x-v{chr(97 + i)}y" for i in range(12))
    weights = np.zeros(WEIGHTS)
    weights[_place("name comments")], weights[_place("below comments")] = -3, -2
    page = parse(f'<div class="{many}" id="comments"><p class="{many}">Nice post</p></div>')
    sure = Forest([page]).marginals(weights, np.zeros((2, 2, 2)))[0]
    assert sure[1:] == pytest.approx([1 / (1 + np.exp(3)), 1 / (1 + np.exp(2))])
