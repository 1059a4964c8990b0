"""Input that once cost text, memory or time: stray quotes in tags, passages without spaces, large benchmarks."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from gridpulse.llm import decontaminate, token_files
from gridpulse.llm.html_tree import parse
from gridpulse.llm.token_files import LONGEST, WordEncoder, tokenized


@pytest.mark.parametrize("tag", ['<a href="x"">', "<a title=it's>", "<a title='>'>", '<a "x" href = "a>b">', '<a href=">'])
def test_stray_quotes_in_tags_hide_no_text(tag):
    page = parse(f"<p>One {tag}two</a></p><p>Three</p><p>Four {tag}five</a></p><p>Six</p>")
    if tag == '<a href=">':  # A value that is never closed runs to the next quote, as in browsers.
        assert page.blocks[-1][1] == "Six"
    else:
        assert [text for _, text in page.blocks] == ["One two", "Three", "Four five", "Six"]


def test_passages_without_spaces_are_not_remembered():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = WordEncoder(os.path.join(folder, "word_bpe_49k.json"), 1)
    for i in range(2000):
        # Made-up text in a script that has no spaces.
        text = "".join(chr(0x4E00 + (i * 37 + k * k) % 20_000) for k in range(LONGEST + 1 + i % 300))
        ids = next(encoder.encode([text])).tolist()
        if i % 100 == 0:
            assert ids == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert not encoder and not encoder.old


def test_tasks_keep_the_words_of_earlier_tasks(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")

    def known(batches):
        from gridpulse.llm.token_files import word_encoder

        for b in batches:
            held = word_encoder.cache_info().currsize and "quillwort" in word_encoder(path, 1)
            yield pa.RecordBatch.from_pydict({"known": pa.array([bool(held)] * b.num_rows)})

    docs = spark.range(64).selectExpr("id AS doc_id", "'Some quillwort.' AS text")
    assert tokenized(docs, path).count() == 64
    assert spark.range(0, 64, 1, 16).mapInArrow(known, "known boolean").where("known").count() > 0


def test_words_with_any_punctuation_keep_their_ids_in_bounded_memory(monkeypatch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(token_files, "REMEMBERED", 50_000)
    encoder = WordEncoder(os.path.join(folder, "word_bpe_49k.json"), 1)
    r = random.Random(3)
    # Made-up words with signs, marks and white space in odd places.
    signs = [*map(chr, range(32, 127)), "\u0301", "\u0338", "\u00a0", "\t", "\r\n", "\u00bd", "\u00df", "\u00c9", "\u4e00", "'s", "'LL", "...", "\u03a3", " ", " "]
    texts = ["".join(r.choice(signs) if r.random() < 0.4 else r.choice("etaoinSHR ") for _ in range(r.randint(0, 60))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert len(encoder) < 400 and len(encoder.old) < 400


def test_marks_on_capitals_are_composed_before_lower_casing():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = WordEncoder(os.path.join(folder, "word_bpe_49k.json"), 1)
    texts = ["J\u030c W\u030a", "a T\u0308b.", "E\u0301t\u00e9", "\u0130\u033c", "\u0130\u0591", "e\u0301 x", "\u0399\u0308\u0301"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_hash_set_of_any_size_finds_the_same_passages(spark, monkeypatch):
    words = [f"w{i % 97}x{i % 89}" for i in range(4000)]
    items = [(f"i{k}", " ".join(words[k * 40 : k * 40 + 30])) for k in range(60)]
    docs = [(k, " ".join(words[k * 25 : k * 25 + 60])) for k in range(100)] + [(None, None), (7, ""), (7, "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    documents = spark.createDataFrame(docs, "doc_id long, text string")

    def report() -> list:
        return sorted(map(str, decontaminate.contamination_report(documents, benchmark).collect()))

    usual = report()
    windows = {tuple(t.split()[i : i + 10]) for _, t in items for i in range(21)}
    hit = sum(any(tuple((t or "").split()[i : i + 10]) in windows for i in range(len((t or "").split()) - 9)) for _, t in docs)
    assert sum("contaminated=True" in r for r in usual) == hit > 10
    monkeypatch.setattr(decontaminate, "SLOTS", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert report() == usual
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
