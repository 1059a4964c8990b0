"""Mixing of sources to target shares by pivotal rounding of copy counts.

Each source gets a target number of words. A document should be taken
``target / source size`` times; the whole part of that is certain, and the rest
is a probability that has to become 0 or 1 for each document without moving the
source's total. Documents meet in pairs: words move at random from one to the
other until one of the two is settled, and the open one goes on. Blocks of a
few dozen documents do so side by side, and what stays open of each block meets
in the next level of a tree, until one document per source is left. What that
one still owes its source is made up for by smaller documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.common import WORD, free_prefix, written

#: Documents, or open ones of lower blocks, that meet in a block.
FAN_IN = 64
#: Documents of a source that make up for its last open one, in one go, and the share of a target that need not be made up.
PAYERS, CLOSE = 256, 0.001

#: One step of a block: ``a.open`` and ``x`` meet. The winner takes words of the other until it is full or the other empty.
_MEET = """
aggregate(
  slice(items, 2, size(items)),
  named_struct('done', slice(array(named_struct('row', items[0].row, 'key', items[0].key, 'id', items[0].id, 'size', items[0].size, 'up', 0)), 1, 0), 'open', items[0]),
  (a, x) -> transform(
    array(if(
      (pmod(xxhash64({seed}, a.open.key, x.key), 1048576) + 0.5D) / 1048576
        * (least(a.open.size - a.open.mass, x.mass) + least(a.open.mass, x.size - x.mass))
        < least(a.open.mass, x.size - x.mass),
      named_struct('w', a.open, 'l', x, 'both', a.open.mass + x.mass),
      named_struct('w', x, 'l', a.open, 'both', a.open.mass + x.mass)
    )),
    p -> if(p.both >= p.w.size,
      named_struct(
        'done', concat(a.done, array(named_struct('row', p.w.row, 'key', p.w.key, 'id', p.w.id, 'size', p.w.size, 'up', 1))),
        'open', named_struct('size', p.l.size, 'key', p.l.key, 'row', p.l.row, 'id', p.l.id, 'mass', p.both - p.w.size)),
      named_struct(
        'done', concat(a.done, array(named_struct('row', p.l.row, 'key', p.l.key, 'id', p.l.id, 'size', p.l.size, 'up', 0))),
        'open', named_struct('size', p.w.size, 'key', p.w.key, 'row', p.w.row, 'id', p.w.id, 'mass', p.both)))
  )[0]
)
"""


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """Per source its ``source_size``, number of documents and ``target``, from rows ``(source, size)``.

    Sources in code-point order, null last, get the weights in turn and share
    the total size by them. A target stops at ``max_copies`` times its source's
    size, and the excess goes to the others by weight until none is above.
    With the sources sorted by the share at which they stop, the final share per
    weight is the largest that the remaining size gives at any point.
    """
    own = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    limit = max_copies * F.col("source_size")
    by_stop = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    after = by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    share = own.withColumn("weight", weight).withColumn("share", left / F.sum("weight").over(after))
    target = F.least(limit.cast("double"), F.col("weight") * F.max("share").over(everything))
    return share.withColumn("target", target).select("source", "source_size", "n", "target")


def _payers(settled: DataFrame, owed: DataFrame) -> DataFrame:
    """Rows of documents to round the other way, so that their sources meet their targets, as ``(paid)``.

    ``owed`` has ``of``, ``target``, and the words ``owes`` that a source lacks,
    or has too many if ``over`` is 1. The largest documents that fit change first,
    ``PAYERS`` at a time, so that no task sorts a whole source. When none fits any
    more, one that is too large changes if that comes closer.
    """
    seen = F.lit(None).cast("struct<size:long,key:long>").alias("seen")
    open_ = written(owed.where(F.col("owes") > CLOSE * F.col("target")).select("of", "owes", seen, "target", "over"), "owed")
    own = F.col("source").eqNullSafe(F.col("of"))
    item = F.struct("size", "key", "row")
    # Documents of twice what is owed or more can never bring a source closer.
    spare = settled.where("size > 0").select("source", "size", "key", "row", "up")
    spare = written(spare.join(open_.select("of", "owes", "over"), own).where("up = over and size < 2 * owes").select("source", "size", "key", "row"), "spare")
    paid = spare.select(F.col("row").alias("paid")).limit(0)
    left = open_.select("of", "owes")
    while open_.head(1):
        fits = spare.join(open_, own).where("size <= owes and (seen is null or struct(size, key) < seen)")
        place = F.row_number().over(Window.partitionBy("of").orderBy(F.desc("size"), F.desc("key")))
        groups = fits.withColumn("place", place).where(F.col("place") <= PAYERS).groupBy("of", "owes", "target")
        met = groups.agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
        pay = """aggregate(items, named_struct('owes', owes, 'rows', slice(items.row, 1, 0)), (a, x) ->
                 if(x.size <= a.owes, named_struct('owes', a.owes - x.size, 'rows', concat(a.rows, array(x.row))), a))"""
        met = written(met.withColumn("r", F.expr(pay)).withColumn("last", F.element_at("items", -1)).drop("items"), "payers")
        paid = paid.union(met.select(F.explode("r.rows")))
        now = met.select("of", F.col("r.owes").alias("owes"), F.struct("last.size", "last.key").alias("seen"), "target")
        left = left.union(now.select("of", "owes"))
        open_ = now.where(F.col("owes") > CLOSE * F.col("target"))
    left = left.groupBy("of").agg(F.min("owes").alias("owes"))
    unpaid = spare.join(paid, F.col("row") == F.col("paid"), "left_anti")
    larger = unpaid.join(left, own).where("size > owes and size < 2 * owes").groupBy("of").agg(F.min(item).alias("item"))
    return written(paid.union(larger.select("item.row")), "paid")


def mixed_counts(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    row_col: str | None = None,
) -> DataFrame:
    """One row per document with how often the mix takes it.

    Returns the id column, ``size`` in words, ``source_size``, ``target`` and
    ``copies``. A source's taken words differ from its target by at most a
    thousandth, or half of its smallest document that can still be rounded the
    other way. Coins are hashes of ids and texts, so reruns agree. Null and wordless texts have size 0 and are taken as often as the whole part says. Null is a
    source of its own. Rows with the same id, or none, and the same text are told apart by a row
    number: that of ``row_col``, which is then returned as ``row``, or else one given here.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    own = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(id_col, text_col).alias("hash"), row.alias("row")
    )
    rows = written(own, "sizes")
    repeated = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    repeated = written(repeated.select(F.col("hash").alias("again")), "repeated")
    key = F.when(F.col("again").isNull(), F.col("hash")).otherwise(F.xxhash64("hash", "row"))
    targets = written(source_targets(rows, weights, max_copies), "targets")
    most = targets.agg(F.max("n")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))).otherwise(0.0)
    of = targets.select(
        F.col("source").alias("of"), "source_size", "target", rate.alias("rate"), F.ceil(F.col("n") / FAN_IN).alias("blocks")
    )
    keyed = rows.join(repeated, F.col("hash") == F.col("again"), "left").withColumn("key", key)
    known = keyed.join(of, F.col("source").eqNullSafe(F.col("of"))).withColumn("whole", F.floor("rate"))
    mass = (F.col("rate") - F.col("whole")) * F.col("size")
    kept = ["source", "source_size", "target", "whole"]
    settled = known.where(mass <= 0).select("row", "key", "id", "size", *kept, F.lit(0).alias("up"))
    still = known.where(mass > 0).select(
        *kept,
        F.pmod(F.xxhash64(F.lit(seed), "key"), "blocks").alias("block"),
        F.struct("size", "key", "row", "id", mass.alias("mass")).alias("item"),
    )
    blocks = -(-most // FAN_IN)
    while True:
        # Largest first: what stays open in the end then tends to be small.
        items = F.sort_array(F.collect_list("item"), asc=False).alias("items")
        met = written(still.groupBy(*kept, "block").agg(items).withColumn("r", F.expr(_MEET.format(seed=seed))).drop("items"), "block")
        done = met.select(*kept, F.explode("r.done").alias("d"))
        settled = settled.union(done.select("d.row", "d.key", "d.id", "d.size", *kept, "d.up"))
        still = met.select(*kept, F.floor(F.col("block") / FAN_IN).alias("block"), F.col("r.open").alias("item"))
        if blocks <= 1:
            break
        blocks = -(-blocks // FAN_IN)
    over = F.when(2 * F.col("item.mass") >= F.col("item.size"), 1).otherwise(0)
    settled = written(settled.union(still.select("item.row", "item.key", "item.id", "item.size", *kept, over)), "settled")
    owes = F.least(F.col("item.mass"), F.col("item.size") - F.col("item.mass"))
    paid = _payers(settled, still.select(F.col("source").alias("of"), owes.alias("owes"), "target", over.alias("over")))
    settled = settled.join(paid, F.col("row") == F.col("paid"), "left")
    copies = (F.col("whole") + F.when(F.col("paid").isNull(), F.col("up")).otherwise(1 - F.col("up"))).alias("copies")
    return settled.select(*(["row"] if row_col else []), F.col("id").alias(id_col), "size", "source_size", "target", copies)


def mixed(docs: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, with the columns of ``docs``.

    The documents are written once with a row number, by which their counts find them again.
    """
    row = f"{free_prefix(docs)}row"
    own = written(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    counts = mixed_counts(own, id_col=id_col, row_col=row, **how).where("copies > 0")
    counts = written(counts.select("row", F.col("copies").cast("int").alias("copies")), "copies")
    copies = F.explode(F.sequence(F.lit(1), counts["copies"]))
    # Nearly every document has a count, so this side grows with the corpus and is never one to broadcast.
    taken = own.join(counts.hint("merge"), own[row] == counts["row"])
    return taken.select(*(own[c] for c in docs.columns), copies.alias(row)).drop(row)
