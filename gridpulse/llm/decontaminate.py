"""Removal of benchmark passages from training text by shared word windows.

Every run of ``length`` words of a benchmark item goes into a hash set of bits,
which is sent to all tasks and has the same bound however large the benchmark is. Documents are scanned
window by window against it. Only windows that hit it are looked up in the table of all benchmark
windows, which verifies them by their words; no others are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.common import written

#: Words are runs of ASCII digits and letters and of everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words scanned at a time, so that a very long document needs no array of all its windows.
BLOCK = 2000

#: Rows of 64 bits in the hash set of benchmark windows, a power of two (about 40 MB when all are in use).
SLOTS = 1 << 20


def _slot(window: Column) -> tuple[Column, Column]:
    """The row of a window in the hash set, and its bit there."""
    hashed = F.xxhash64(window)
    return hashed.bitwiseAND(F.lit(SLOTS - 1).cast("long")), F.shiftrightunsigned(hashed, 40).bitwiseAND(F.lit(63).cast("long")).cast("int")


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def _runs(tokens: Column, length: int, limit: Column) -> Column:
    """The first ``limit`` windows of ``length`` words as (index, length, words joined by spaces)."""
    last = F.least(F.size(tokens) - length + 1, limit)
    at = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        at,
        lambda i: F.struct(
            (i - 1).alias("at"), F.lit(length).alias("length"), F.array_join(F.slice(tokens, i, length), " ").alias("window")
        ),
    )


def benchmark_windows(benchmark: DataFrame, length: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each distinct window of the items, its number of words, and the ids of the items that hold it.

    An item of fewer words is one window; one without words has none. A null id counts as an empty one.
    """
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), words(F.col(text_col)).alias("w"))
    n = F.size("w")
    whole = F.array(F.struct(F.lit(0).alias("at"), n.alias("length"), F.array_join("w", " ").alias("window")))
    runs = F.when(n >= length, _runs(F.col("w"), length, n)).when(n > 0, whole)
    return (
        items.select("item", F.explode(runs).alias("r"))
        .groupBy(F.col("r.window").alias("known"))
        .agg(F.first("r.length").alias("n"), F.collect_set("item").alias("items"))
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, a hash of its text, ``n_words``, the hit ``spans`` and the ``items`` they come from.

    A span is (first word, number of words); spans are sorted and may overlap.
    Equal rows are scanned alike and each get a row. Null texts have no words.
    """
    known = written(benchmark_windows(benchmark, length), "benchmark")
    lengths = known.agg(F.sort_array(F.collect_set("n"))).first()[0]
    slot, bit = _slot(F.col("known"))
    marks = known.select(slot.alias("slot"), bit.alias("bit")).groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks"))
    longest = max([*lengths, length])
    tokens = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words(F.col(text_col)).alias("w"))
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0)), F.lit(BLOCK)))
    blocks = tokens.select("id", "text_hash", "w", starts.alias("start")).select(
        "id",
        "text_hash",
        "start",
        F.size("w").alias("n_words"),
        F.slice("w", F.col("start") + 1, BLOCK + longest - 1).alias("w"),
    )
    # A first entry without a window stands for the document itself and passes the joins unmatched.
    itself = F.when(
        F.col("start") == 0,
        F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).alias("length"), F.lit(None).cast("string").alias("window"))),
    ).otherwise(F.array())
    runs = F.concat(itself, *(_runs(F.col("w"), k, F.lit(BLOCK)) for k in lengths))
    scanned = blocks.select("id", "text_hash", "start", "n_words", F.explode(runs).alias("r"))
    slot, bit = _slot(F.col("r.window"))
    placed = scanned.withColumn("at", slot).withColumn("bit", bit)
    likely = placed.join(F.broadcast(marks), F.col("at") == F.col("slot"), "left").where("bit_get(marks, bit) = 1 or r.window is null")
    # Entries without a window are spread by their text; no window starts with a zero byte.
    key = F.coalesce("r.window", F.concat(F.lit("\0"), F.col("text_hash").cast("string")))
    likely = likely.select("id", "text_hash", "start", "n_words", "r", key.alias("key"))
    met = likely.join(known, F.col("key") == F.col("known"), "left").where("known is not null or r.window is null")
    hit = F.when(F.col("known").isNotNull(), F.struct((F.col("start") + F.col("r.at")).alias("first"), F.col("r.length").alias("n")))
    found = met.groupBy("id", "text_hash", "n_words").agg(
        F.array_sort(F.collect_set(hit)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.count(F.when(F.col("known").isNull(), 1)).cast("int").alias("rows"),
    )
    return found.withColumn("rows", F.explode(F.sequence(F.lit(1), "rows"))).drop("rows")


def covered(spans: Column) -> Column:
    """The number of words inside any of the sorted spans."""

    def add(seen: Column, s: Column) -> Column:
        end = s["first"] + s["n"]
        more = F.greatest(end - F.greatest(seen["end"], s["first"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["n"] + more).alias("n"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add, lambda seen: seen["n"])


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items they come from as count and digest."""
    found = contamination(docs, benchmark, length, id_col, text_col)
    n_hit = covered(F.col("spans")).cast("long")
    return found.select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 10,
    whole_documents: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents without benchmark passages, with their own columns.

    Drops every document with a hit, or, with ``whole_documents`` off, cuts the
    hit words and the separators after them and keeps the rest. Documents
    without a hit stay exactly as they are.
    """
    found = contamination(docs, benchmark, length, id_col, text_col).where(F.size("spans") > 0)
    hits = written(found.select("id", "text_hash", "spans").distinct(), "hits")
    same = docs[id_col].eqNullSafe(hits["id"]) & (F.xxhash64(docs[text_col]) == hits["text_hash"])
    if whole_documents:
        return docs.join(hits, same, "left_anti")
    separators = WORD.replace("[^", "[")[:-1] + "*"
    pieces = F.regexp_extract_all(docs[text_col], F.lit(f"{WORD}{separators}"), F.lit(0))

    def inside(i: Column) -> Column:
        return F.exists(hits["spans"], lambda s: (i >= s["first"]) & (i < s["first"] + s["n"]))

    rest = F.concat(
        F.regexp_extract(docs[text_col], f"^{separators}", 0), F.array_join(F.filter(pieces, lambda _, i: ~inside(i)), "")
    )
    cut = F.when(hits["spans"].isNull(), docs[text_col]).otherwise(rest)
    return docs.join(hits, same, "left").select(*((cut if c == text_col else docs[c]).alias(c) for c in docs.columns))
