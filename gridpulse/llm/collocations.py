"""Collocations by dynamic itemset counting: phrases of words that stand together more often than apart.

The corpus is dealt to a few shards that are scanned in turn, over and over.
Words are counted from the first scan on. A longer phrase joins in as soon as
both phrases that it holds, without its last and without its first word, have
come up often enough, and is counted until each shard has been scanned once
since. So all lengths are counted side by side, and most phrases, which hold a
rare word, are never counted at all.

At first a phrase is only a hash with a count, a few bytes, for most phrases
turn out to be rare. Once its hash came up often enough, the phrase itself is counted,
through one more scan of each shard, so every result is exact. Which hashes did so
is kept in a table of fixed size that every task gets. Phrases that share an
entry of it cost work but change no result.

Hashes and phrases are dealt to buckets and shuffled once per scan, in compressed
form. Only the sums of each bucket are written, so the space needed on disk stays near
that of the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import compress, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.common import written
from gridpulse.session import fresh_dir

#: Small letters for A-Z, a space for the tab, and a line feed for what ends a piece of text.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
#: Stands between pieces; no word holds one.
_STOP = b"."
#: Words whose phrases a task counts before it passes the counts on.
_HELD = 1 << 20
#: Bytes of text that are split into words at a time.
_SLICE = 1 << 20
#: Bytes of text for each bucket of hashes, so that one bucket's fit into a task.
_BUCKET = 1 << 25
_NEVER = 255
#: What tasks count: per bucket, hashes with their numbers, or phrases of a language with theirs.
_COUNTS = "bucket int, turn int, hashes binary, lang string, phrases binary, n binary"
#: The sums of a bucket: rare hashes with their numbers, entries of frequent ones, and phrases.
_SUMS = "bucket int, turn int, hashes binary, n binary, entry long, lang string, phrase binary, f long"
_TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _slices(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, with a stop where a piece ends, some at a time."""
    text = text.translate(_PLAIN).replace(b"\n", b" . ")
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _rows(columns: str, **given: pa.Array | np.ndarray | list) -> pa.RecordBatch:
    """Rows of the given columns; the others are null."""
    n = len(next(iter(given.values())))
    schema = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, columns.split(","))])
    arrays = {c: v.cast(schema.field(c).type) if isinstance(v, pa.Array) else pa.array(v, schema.field(c).type) for c, v in given.items()}
    return pa.RecordBatch.from_arrays([arrays[f.name] if f.name in given else pa.nulls(n, f.type) for f in schema], schema=schema)


def _packed(data: bytes | pa.Buffer) -> bytes:
    """Bytes in compressed form, after their size."""
    return len(data).to_bytes(4, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[4:], int.from_bytes(data[:4], "little"), codec="zstd", asbytes=True)


def _packed_numbers(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32 in compressed form: first the lowest byte of each, last the highest, mostly zero."""
    return _packed(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_unpacked(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _packed_hashes(low: np.ndarray) -> bytes:
    """Ascending hashes below 2^32 in compressed form, as the steps between them."""
    return _packed_numbers(np.diff(low, prepend=low.dtype.type(0)))


def _unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked_numbers(data), dtype=np.uint32)


class _Words:
    """Consecutive words of texts, with stops between pieces, and the language of each."""

    def __init__(self) -> None:
        self.words: list[bytes] = []
        self.langs: list[str] = []
        self.sizes: list[int] = []

    def add(self, lang: str, words: list[bytes]) -> None:
        self.words += words
        self.langs.append(lang)
        self.sizes.append(len(words))

    def hashes(self) -> np.ndarray:
        """The hash of each word and its language, 0 for a stop.

        Python's own hash is by far the fastest. Spark starts all Python workers with the same
        hash seed, 0 unless PYTHONHASHSEED says otherwise, and relies on it for its own partitioning by key.
        """
        if os.environ.get("PYTHONHASHSEED", "random") == "random":
            raise RuntimeError("set PYTHONHASHSEED to the same number in all Python workers")
        words = np.fromiter(map(hash, self.words), np.int64, len(self.words)).view(np.uint64)
        langs = np.array([hash(("language", lang)) for lang in self.langs], np.int64).view(np.uint64)
        return np.where(words == np.array(hash(_STOP)).astype(np.uint64), np.uint64(0), (words ^ np.repeat(langs, self.sizes)) | np.uint64(1))

    def tail(self, n: int) -> _Words:
        """The last ``n`` words on their own."""
        rest = _Words()
        of = np.repeat(np.arange(len(self.sizes)), self.sizes)
        for i, word in zip(of[len(of) - n :].tolist(), self.words[len(of) - n :], strict=True):
            rest.add(self.langs[i], [word])
        return rest


class _Counter:
    """Counts phrases of up to ``longest`` words in one scan, the ``turn``-th of all scans."""

    def __init__(self, longest: int, turn: int, shards: int, buckets: int, reached: np.ndarray) -> None:
        self.longest, self.turn, self.shards, self.buckets, self.reached = longest, turn, shards, buckets, reached
        #: The bits of a hash that its bucket and its place there tell.
        self.known = np.uint64((buckets << 32) - 1)

    def __getstate__(self) -> dict:
        """What tasks get: the table of frequent hashes is mostly empty and sent in compressed form."""
        return vars(self) | {"reached": zlib.compress(self.reached, 1)}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, reached=np.frombuffer(zlib.decompress(state["reached"]), np.uint8))

    def due(self, since: np.ndarray) -> np.ndarray:
        """Whether what began after some scan is still being counted."""
        return (since < self.turn) & (self.turn <= since.astype(np.int64) + self.shards)

    def count(self, held: _Words, upto: int) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases that start before ``upto``: hashes with their number, and phrases whose hash came up often."""
        own = held.hashes()
        lang = np.repeat(np.arange(len(held.sizes)), held.sizes)
        hashes, whole, since, hashed, frequent = own, own != 0, np.zeros(len(own), np.uint8), [], []
        if self.turn <= self.shards:
            n = np.bincount(lang[:upto][whole[:upto]], minlength=len(held.langs))
            sizes = pa.table({"lang": pa.array(held.langs, pa.string()), "n": n}).group_by("lang").aggregate([("n", "sum")])
            # The number of all words goes with the phrase of no words.
            numbers = [_packed_numbers(np.array([size])) for size in sizes["n_sum"].to_pylist()]
            yield self.rows(bucket=[0] * len(sizes), lang=sizes["lang"].to_pylist(), phrases=[_packed(b"\n")] * len(sizes), n=numbers)
        for length in range(1, self.longest + 1):
            if length > 1:
                since = np.maximum(often[:-1], often[1:])
                whole = whole[:-1] & (own[length - 1 :] != 0)
                hashes = (hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + own[length - 1 :]
            one, two = _entries(hashes & self.known, len(self.reached))
            often = np.maximum(self.reached[one], self.reached[two])
            hashed.append(hashes[:upto][(whole & self.due(since) & (often == _NEVER))[:upto]])
            at = np.flatnonzero((whole & self.due(often))[:upto])
            frequent.append((at, self.bucket(hashes[at])))
        yield self.by_bucket(np.concatenate(hashed))
        yield from self.phrases(held, lang, frequent)

    def rows(self, **given: np.ndarray | list) -> pa.RecordBatch:
        return _rows(_COUNTS, turn=[self.turn] * len(given["bucket"]), **given)

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        """The buckets of hashes, given by the bits above the lower 32."""
        return ((hashes & self.known) >> np.uint64(32)).astype(np.int64)

    def phrases(self, held: _Words, lang: np.ndarray, frequent: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """The phrases that start at some places, given with their buckets by length, and the number of each."""
        needed = np.zeros(len(lang), bool)
        for length, (at, _) in enumerate(frequent, 1):
            for i in range(length):
                needed[at + i] = True
        langs = {name: i for i, name in enumerate(dict.fromkeys(held.langs))}
        of = np.array([langs[name] for name in held.langs], np.int64)[lang] if len(lang) else lang
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        ids = np.zeros(len(lang), np.int64)
        ids[needed] = [numbers[word] for word in compress(held.words, needed.tolist())]
        words, names = pa.array(numbers, pa.binary()), list(langs)
        groups, phrases, times = [], [], []
        for length, (at, bucket) in enumerate(frequent, 1):
            if len(at):
                code = of[at]
                for i in range(length):
                    code = (np.unique(code, return_inverse=True)[1] if i > 1 else code) * len(words) + ids[at + i]
                _, first, n = np.unique(code, return_index=True, return_counts=True)
                parts = [words.take(pa.array(ids[at[first] + i])) for i in range(length)]
                phrases.append(pc.binary_join_element_wise(*parts, b" ") if length > 1 else parts[0])
                groups.append(bucket[first] * len(names) + of[at[first]])
                times.append(n)
        if groups:
            group, n = np.concatenate(groups), np.concatenate(times)
            order = np.argsort(group, kind="stable")
            group, n = group[order], n[order]
            lines = pc.binary_join_element_wise(pa.concat_arrays(phrases).take(pa.array(order)), b"", b"\n")
            _, ends, text = lines.buffers()
            ends = np.frombuffer(ends, np.int32, len(lines) + 1)
            cuts = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(group)]
            yield self.rows(
                bucket=group[cuts[:-1]] // len(names),
                lang=[names[i] for i in (group[cuts[:-1]] % len(names)).tolist()],
                phrases=[_packed(text[int(ends[a]) : int(ends[b])]) for a, b in pairwise(cuts)],
                n=[_packed_numbers(n[a:b]) for a, b in pairwise(cuts)],
            )

    def by_bucket(self, hashes: np.ndarray) -> pa.RecordBatch:
        """Per bucket, the lower 32 bits of distinct hashes and their numbers up to 255."""
        found, n = np.unique(hashes & self.known, return_counts=True)
        low, n, bucket = found.astype(np.uint32), np.minimum(n, 255), self.bucket(found)
        cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
        return self.rows(
            bucket=bucket[cuts[:-1]],
            hashes=[_packed_hashes(low[a:b]) for a, b in pairwise(cuts)],
            n=[_packed_numbers(n[a:b]) for a, b in pairwise(cuts)],
        )


def _scan(shard: DataFrame, counter: _Counter) -> DataFrame:
    """The counts of a shard in one turn, by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Words()
        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                for words in _slices(text.as_py()):
                    held.add(lang, words)
                    if len(held.words) > _HELD:
                        # The last words wait for those that follow.
                        rest = held.tail(counter.longest - 1)
                        yield from counter.count(held, len(held.words) - len(rest.words))
                        held = rest
                held.add(lang, [_STOP])
        held.add("", [_STOP] * counter.longest)
        yield from counter.count(held, len(held.words) - counter.longest)

    return shard.mapInArrow(run, _COUNTS)


def _entries(hashes: np.ndarray, slots: int) -> list[np.ndarray]:
    """The two entries of each hash in a table of ``slots``, a power of two."""
    shift = np.uint64(65 - slots.bit_length())
    return [((hashes * np.uint64(odd)) >> shift).astype(np.int64) for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def _sums(counts: DataFrame, turn: int, least: int, slots: int) -> DataFrame:
    """The sums of each bucket's counts of a turn, with the hashes of earlier turns that are still being counted.

    Hashes that came up ``least`` times in all these turns are given as their entries in a table of ``slots``.
    """

    def run(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        low, times, now = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)], [np.zeros(0, bool)]
        phrases = defaultdict(list)
        for of, hashes, lang, lines, n in zip(*(rows[c].to_pylist() for c in ("turn", "hashes", "lang", "phrases", "n")), strict=True):
            if hashes is None:
                phrases[lang].append((_unpacked(lines), _unpacked_numbers(n)))
            else:
                low.append(_unpacked_hashes(hashes))
                times.append(_unpacked_numbers(n))
                now.append(np.full(len(low[-1]), of == turn))
        found, at = np.unique(np.concatenate(low), return_inverse=True)
        n = np.concatenate(times)
        often = np.bincount(at, n, len(found)) >= least
        own = np.bincount(at, n * np.concatenate(now), len(found))
        rare = ~often & (own > 0)
        entries = np.unique(np.concatenate(_entries(found[often] + np.uint64(bucket << 32), slots)))
        sums = [
            _rows(_SUMS, bucket=[bucket], turn=[turn], hashes=[_packed_hashes(found[rare])], n=[_packed_numbers(own[rare])]),
            _rows(_SUMS, entry=entries),
        ]
        for lang, parts in phrases.items():
            lines = b"".join(text for text, _ in parts)
            ends = np.concatenate([[0], np.flatnonzero(np.frombuffer(lines, np.uint8) == ord("\n")) + 1])
            phrase = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(lines)])
            both = pa.table({"phrase": phrase, "n": np.concatenate([n for _, n in parts])}).group_by("phrase").aggregate([("n", "sum")])
            phrase = pc.binary_slice(both["phrase"].combine_chunks(), 0, -1)
            sums.append(_rows(_SUMS, lang=[lang] * len(both), phrase=phrase, f=both["n_sum"].to_numpy()))
        return pa.Table.from_batches(sums)

    return counts.groupBy("bucket").applyInArrow(run, _SUMS)


def phrase_counts(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    shards: int = 2,
    slots: int = 1 << 25,
    lang_col: str = "lang",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that come up at least ``least`` times (at most 255) in a language, and the languages' sizes.

    Returns the tables ``(lang, phrase, words, f)``, with phrases as UTF-8, and
    ``(lang, n)``, the number of words. Phrases don't run over stops, commas, colons, exclamation
    and question marks or line ends. A null language is ``und``; null and empty
    texts have no words. ``slots``, a power of two, is the size in bytes of the table of frequent hashes; in
    a corpus with many more frequent phrases than that, more of the rare ones are counted too.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "corpus-shards")
    text = F.col(text_col).cast("binary")
    docs.where(text.isNotNull()).select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        text.alias("text"),
        F.octet_length(text).cast("long").alias("size"),
        (F.monotonically_increasing_id() % shards).cast("int").alias("shard"),
    ).write.partitionBy("shard").parquet(path, compression="zstd")
    corpus = spark.read.schema("lang string, text binary, size long, shard int").parquet(path)
    buckets = 1 << max(0, (corpus.agg(F.sum("size")).first()[0] or 0) // _BUCKET).bit_length()
    reached = np.full(slots, _NEVER, np.uint8)
    sums: list[DataFrame] = []
    turn = last = 0
    while turn < last + shards:
        turn += 1
        shard = corpus.where(F.col("shard") == (turn - 1) % shards).select("lang", "text")
        counts = _scan(shard, _Counter(longest, turn, shards, buckets, reached))
        for earlier in sums[max(0, turn - shards) :]:
            rare = earlier.where("hashes is not null").select("bucket", "turn", "hashes", "n")
            counts = counts.unionByName(rare, allowMissingColumns=True)
        sums.append(written(_sums(counts, turn, least, slots), "phrases"))
        new = sums[-1].where("entry is not null").select("entry").distinct().toArrow()["entry"].to_numpy()
        new = new[reached[new] == _NEVER]
        reached[new] = turn
        last = turn if len(new) else last
    found = reduce(DataFrame.union, sums).where("phrase is not null")
    words = F.size(F.split(F.col("phrase").cast("string"), " ")).alias("words")
    frequent = found.where(F.octet_length("phrase") > 0).groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    sizes = found.where(F.octet_length("phrase") == 0).groupBy("lang").agg(F.sum("f").alias("n"))
    return written(frequent.select("lang", "phrase", words, "f"), "frequent"), written(sizes, "sizes")


def collocations(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    absorbed: int = 50,
    top: int = 2000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of each language whose parts belong together most.

    A phrase of 2 to ``longest`` words that comes up ``a`` times, at least
    ``least``, is cut in two where that makes the lowest score, a million times
    ``a * a / (l * r)`` rounded down, with ``l`` and ``r`` the counts of the parts; the
    first such cut counts. Phrases go if a longer one that holds them makes up
    ``absorbed`` percent of their occurrences. Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (all words of the language) and ``score``, ranked by score,
    count and phrase. Counts are exact up to 10^15.
    """
    counts, sizes = phrase_counts(docs, longest, least, lang_col=lang_col, text_col=text_col)
    phrases = counts.where("words > 1").withColumn("w", F.split(F.col("phrase").cast("string"), " "))

    def part(first: Column | int, n: Column | int) -> Column:
        return F.array_join(F.slice("w", first, n), " ").cast("binary")

    k = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "w", "words", k)
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words")).alias("right"))
    one = counts.select(F.col("lang").alias("l_lang"), F.col("phrase").alias("l_phrase"), F.col("f").alias("l"))
    two = counts.select(F.col("lang").alias("r_lang"), F.col("phrase").alias("r_phrase"), F.col("f").alias("r"))
    cuts = cuts.join(one, (F.col("lang") == F.col("l_lang")) & (F.col("left") == F.col("l_phrase")))
    cuts = cuts.join(two, (F.col("lang") == F.col("r_lang")) & (F.col("right") == F.col("r_phrase")))
    a, left, right = (F.col(c).cast("decimal(15,0)") for c in "alr")
    exact = cuts.withColumn("over", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("under", left * right)
    scored = exact.withColumn("score", F.expr("over div under"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    lengths = F.explode(F.sequence(F.lit(2), F.col("words") - 1))
    longer = phrases.where("words > 2").select("lang", "f", "w", "words", lengths.alias("n"))
    longer = longer.select("lang", "f", "w", "n", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("n") + 1)).alias("i"))
    inside = longer.select(F.col("lang").alias("i_lang"), part(F.col("i"), F.col("n")).alias("i_phrase"), "f")
    inside = inside.groupBy("i_lang", "i_phrase").agg(F.max("f").alias("longer"))
    same = (F.col("lang") == F.col("i_lang")) & (F.col("phrase") == F.col("i_phrase"))
    left_over = weakest.join(inside, same & (100 * F.col("longer") >= absorbed * F.col("a")), "left_anti")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left_over.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = sizes.select(F.col("lang").alias("n_lang"), "n")
    return ranked.join(sizes, F.col("lang") == F.col("n_lang")).select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("phrase").cast("string").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"
    )
