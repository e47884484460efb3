"""Mixing sources to target weights by a low-discrepancy schedule.

Only DataFrame functions run here.  Every source's documents are shuffled and laid
end to end, again and again if the source has to repeat, and cut into blocks of
equal length.  Slot ``i`` of the training order belongs to the source on whose
share of [0, 1) the fractional part of ``i`` times the golden ratio falls; such
points spread so evenly that any stretch of the order holds all sources in
proportion.  A source's first slot takes its first block, and so on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.bundles import unused_name
from tallyloom.llm.components import numbered, stored

_GOLDEN = (math.sqrt(5) - 1) / 2
# Rows that one task puts in order at a time, on average.
_RUN_ROWS = 20_000
# A word with the white space after it, and before it at the start of a text.
_WORD_AND_SPACE = r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_shares(sources: DataFrame, most_repeats: float) -> DataFrame:
    """``sources`` (size, weight) with the words the mix should take from each, ``target``.

    The weights share out the words of all sources together.  No source gives more
    than ``most_repeats`` times its size; what it cannot give goes to the others by
    weight until nobody is above.  The sources that reach their cap are those with
    the smallest cap for their weight.  With the first of them capped, the others get
    a level of words for each unit of weight, which rises until the right ones are
    capped and falls after that.
    """
    cap = F.col("size") * F.lit(float(most_repeats))
    order = Window.orderBy(F.try_divide(cap, "weight").asc_nulls_last(), "key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = F.try_divide(left, F.sum("weight").over(rest))
    highest = sources.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    target = F.when(F.col("weight") > 0, F.least(F.col("level") * F.col("weight"), cap)).otherwise(0.0)
    return highest.withColumn("target", target).drop("level")


def running_before(rows: DataFrame, key: str, run: Column, order: str, value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the earlier rows of the same ``key``.

    Rows are ordered by ``run`` and then by ``order``.  Each run is summed by
    itself and then moved by the runs before it, so a key of any size is spread
    over as many tasks as it has runs.
    """
    rows = rows.withColumn("run", run).withColumn("value", value)
    runs = rows.groupBy(key, "run").agg(F.sum("value").alias("total"))
    earlier = Window.partitionBy(key).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(key, "run", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("moved"))
    within = Window.partitionBy(key, "run").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum("value").over(within), F.lit(0))
    return rows.withColumn("own", own).join(runs, [key, "run"]).withColumn(
        name, F.col("own") + F.col("moved")).drop("run", "value", "own", "moved")


def mixing_schedule(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source: str = "source", text: str = "text",
    block_words: int = 2048, most_repeats: int = 3, seed: int = 0, row: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The mix as ``(documents, pieces)``.

    ``weights`` has a row ``(source, weight)`` for each source, NULL being a source
    of its own; sources that it lacks, or gives no positive weight, are not taken.
    ``documents`` has a row for each document: ``row``, ``id``, ``source``, ``size`` in
    words, ``source_size`` and ``target``, the words its source should give.  ``pieces``
    has a row for each stretch of a document in the training order: ``slot``, ``row``,
    ``id``, ``start`` (first word, from 0) and ``words``.  Each source gives its target
    to the word, whole rounds before any repeat, so no document is used more than
    ``most_repeats`` times.  ``row`` tells documents apart, also those whose ids are
    NULL or repeat; it is the column of that name, or a new number without one.  The
    order follows ids and texts, so the same input and seed give the same schedule.
    Texts without words and NULL texts have no pieces.
    """
    sizes = stored(docs.select((F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
                               F.col(id_col).alias("id"), F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size"), F.xxhash64(text).alias("content")), "sizes")
    weights = weights.select(F.col(source).alias("name"), F.greatest("weight", F.lit(0)).alias("weight"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    totals = totals.join(weights, totals["source"].eqNullSafe(weights["name"]), "left").select(
        "source", "size", "rows", F.coalesce("weight", F.lit(0)).alias("weight"),
        F.xxhash64("source", F.col("source").isNull()).alias("key"))
    shares = stored(capped_shares(totals, most_repeats).withColumn("goal", F.round("target").cast("long")), "shares")
    all_rows, all_words = shares.agg(F.sum("rows"), F.sum("goal")).first()
    runs, slots = -(-(all_rows or 0) // _RUN_ROWS) or 1, -(-(all_words or 0) // block_words)

    placed = sizes.withColumn("key", F.xxhash64("source", F.col("source").isNull())).withColumn(
        "shuffled", F.struct(F.xxhash64(F.lit(seed), "id", "content").alias("hash"), "id", "size", "row"))
    placed = running_before(placed, "key", F.pmod(F.col("shuffled.hash"), F.lit(runs)), "shuffled", F.col("size"), "first")
    lengths = shares.select("key", F.col("size").alias("source_size"), "target", "goal")
    placed = placed.join(lengths, "key")

    rounds = placed.where("size > 0 AND goal > 0").withColumn(
        "first", F.explode(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)),
                                       lambda turn: F.col("first") + turn * F.col("source_size"))))
    used = F.least(F.col("first") + F.col("size"), F.col("goal"))
    rounds = rounds.withColumn("end", used).where("first < end")
    cut = rounds.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("first") / block_words), F.floor((F.col("end") - 1) / block_words))))
    begin = F.greatest("first", F.col("block") * block_words)
    pieces = cut.select("key", "block", "row", "id", (begin - F.col("first")).alias("start"),
                        (F.least("end", (F.col("block") + 1) * block_words) - begin).alias("words"))

    blocks = _slots(docs, shares, slots)
    slot = F.coalesce("slot", F.lit(slots) + F.col("block"))  # blocks that found no slot end the order
    return (
        placed.select("row", "id", "source", "size", "source_size", "target"),
        pieces.join(blocks, ["key", "block"], "left").select(slot.alias("slot"), "row", "id", "start", "words"),
    )


def mixed_texts(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source: str = "source", text: str = "text",
    block_words: int = 2048, most_repeats: int = 3, seed: int = 0,
) -> DataFrame:
    """The texts of the mix: a row of ``docs`` for each of its pieces in ``mixing_schedule``.

    ``text`` holds the words of the piece and the white space after them, so the
    pieces of one use of a document add up to its text.  ``slot``, ``start`` and
    ``words`` are added; columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("slot", "start", "words")
    row = unused_name(docs, "row")
    kept = numbered(docs, row)
    _, pieces = mixing_schedule(kept, weights, id_col, source, text, block_words, most_repeats, seed, row)
    uses = unused_name(docs, "uses")
    by_row = pieces.groupBy(F.col("row").alias(row)).agg(F.collect_list(F.struct("slot", "start", "words")).alias(uses))
    words = F.regexp_extract_all(text, F.lit(_WORD_AND_SPACE), F.lit(0))
    piece = lambda every, use: F.struct(
        F.array_join(F.slice(every, use["start"].cast("int") + 1, use["words"].cast("int")), "").alias("text"),
        use["slot"].alias("slot"), use["start"].alias("start"), use["words"].alias("words"))
    # As the variable of a lambda, the words of a text are found once for all of its pieces.
    cut = F.transform(F.array(words), lambda every: F.transform(uses, lambda use: piece(every, use)))[0]
    found = kept.join(by_row, row).select(*(c for c in docs.columns if c != text), F.explode(cut).alias(uses))
    return found.select(*(F.col(uses)["text"].alias(c) if c == text else c for c in docs.columns),
                        f"{uses}.slot", f"{uses}.start", f"{uses}.words")


def _slots(docs: DataFrame, shares: DataFrame, slots: int) -> DataFrame:
    """``(key, block, slot)``: which block of which source each slot takes."""
    upto = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("goal").over(Window.partitionBy())
    parts = shares.where("goal > 0").select(
        "key", (F.sum("goal").over(upto) / total).alias("high"), ((F.sum("goal").over(upto) - F.col("goal")) / total).alias("low"),
        (F.count("*").over(Window.partitionBy()) * 4).alias("cells"))
    # Sources and points meet in equal cells of [0, 1), which makes the lookup an equality join.
    cells = stored(parts.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * F.col("cells")), F.floor(F.col("high") * F.col("cells"))))), "shares-by-cell")
    n_cells = (cells.agg(F.max("cells")).first()[0]) or 1
    points = docs.sparkSession.range(slots).select(
        F.col("id").alias("slot"), F.pmod((F.col("id") + 1) * F.lit(_GOLDEN), F.lit(1.0)).alias("point"))
    dealt = points.withColumn("cell", F.floor(F.col("point") * n_cells)).join(cells, "cell").where(
        (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))).select("key", "slot")
    ranked = running_before(dealt, "key", F.floor(F.col("slot") / _RUN_ROWS), "slot", F.lit(1), "block")
    return ranked.select("key", "block", "slot")
