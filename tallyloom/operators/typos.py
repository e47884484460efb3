"""Keys that differ by one or two typing errors, found without comparing all pairs.

Two texts at most two edits apart share nearly all their pieces of five characters: an
edit changes five of them at most.  So among the eleven rarest pieces of each there is
one that both have, and only texts that share such a piece are compared.  Short texts
have too few pieces; they are matched by what is left of them without one or two
characters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.keys import all_not_null, col_of

_PIECE, _EDITS = 5, 2
_RAREST = _PIECE * _EDITS + 1
# Texts from this length on have enough pieces; short ones overlap with them by the edits' number.
_LONG = _RAREST + _PIECE - 1
_BETWEEN = "\u0001"


def _pieces(text: Column) -> Column:
    places = F.sequence(F.lit(1), F.char_length(text) - (_PIECE - 1))
    return F.transform(places, lambda i: F.struct(F.substring(text, i, F.lit(_PIECE)).alias("piece"), i.alias("at")))


def _without_one(text: Column) -> Column:
    """The text itself and all texts that lack one of its characters."""
    cut = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))
    return F.transform(F.sequence(F.lit(0), F.char_length(text)), lambda i: F.when(i == 0, text).otherwise(cut(i)))


def typo_pairs(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Pairs of unmatched keys that differ by one or two edits: ``old_*``, ``new_*``, ``distance``.

    An edit inserts, deletes or replaces a character (a code point) of one key part;
    ``distance`` adds up the parts' edits.  A key is unmatched if the other side lacks it.
    Keys with a NULL part never pair, repeated ones count once, and no pair is missed.
    """
    distinct = lambda df: df.where(all_not_null(keys)).select(F.struct(*[col_of(k) for k in keys]).alias("key")).distinct()
    a, b = distinct(old), distinct(new)
    text = F.concat_ws(_BETWEEN, *[F.col("key")[k] for k in keys])
    sides = [x.join(y, "key", "left_anti").select("key", text.alias("text"), F.lit(side).alias("side"))
             for x, y, side in ((a, b, "old"), (b, a, "new"))]
    alone = sides[0].unionByName(sides[1]).checkpoint()

    long = alone.where(F.char_length("text") >= _LONG).select("*", F.explode(_pieces(F.col("text"))).alias("p"))
    common = long.groupBy("p.piece").agg(F.count(F.lit(1)).alias("times"))
    ranked = long.select("*", "p.piece").join(common, "piece").groupBy("side", "key", "text").agg(
        F.array_sort(F.collect_list(F.struct("times", "piece", "p.at"))).alias("pieces"))
    upto = lambda piece: F.struct(piece["times"], piece["piece"])  # with all repeats of the last one
    rarest = F.filter("pieces", lambda p: upto(p) <= upto(F.element_at("pieces", _RAREST)))
    signs = ranked.select("side", "key", "text", F.explode(rarest).alias("r")).select(
        "side", "key", "text", F.col("r.piece").alias("sign"), F.col("r.at").alias("at"))
    short = alone.where(F.char_length("text") < _LONG + _EDITS)
    left = F.array_distinct(F.flatten(F.transform(_without_one(F.col("text")), _without_one)))
    # A longer mark keeps what is left of short texts apart from pieces.
    signs = signs.unionByName(short.select("side", "key", "text", F.explode(left).alias("left")).select(
        "side", "key", "text", F.concat(F.lit("left over: "), "left").alias("sign"), F.lit(0).alias("at")))

    one, other = signs.where("side = 'old'").alias("a"), signs.where("side = 'new'").alias("b")
    near = (F.abs(F.col("a.at") - F.col("b.at")) <= _EDITS) & (
        F.abs(F.char_length("a.text") - F.char_length("b.text")) <= _EDITS)
    edits = reduce(lambda x, y: x + y, [F.levenshtein(F.col("a.key")[k], F.col("b.key")[k]) for k in keys])
    pairs = one.join(other, (F.col("a.sign") == F.col("b.sign")) & near).where(F.levenshtein("a.text", "b.text", _EDITS) >= 0)
    pairs = pairs.select(F.col("a.key").alias("old"), F.col("b.key").alias("new"), edits.alias("distance"))
    return pairs.where(F.col("distance") <= _EDITS).distinct().select(
        *[F.col("old")[k].alias(f"old_{k}") for k in keys], *[F.col("new")[k].alias(f"new_{k}") for k in keys], "distance")
