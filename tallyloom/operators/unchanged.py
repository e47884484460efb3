"""Leaving out what two snapshots share before they are compared.

Lines are dealt to parts by the hash of their key, and each part is summed up by numbers
that do not depend on the order of its lines.  Only parts whose sums differ need to be
joined, so a delivery that repeats nearly all of the last one shuffles little of either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.keys import all_not_null, col_of
from tallyloom.operators.components import stored

# Part of the lines whose key has a NULL part: they have no partner, so they are always changes.
_UNMATCHED = -1


def _line_hash(columns: list[str]) -> Column:
    """Hash of a line that tells NULL from a missing value further on."""
    return F.xxhash64(*[col_of(c) for c in columns], *[col_of(c).isNull() for c in columns])


def without_unchanged_parts(
    old: DataFrame, new: DataFrame, keys: list[str], columns: list[str] | None = None, parts: int = 1 << 16,
) -> tuple[DataFrame, DataFrame]:
    """Both snapshots without the parts in which comparing them by ``keys`` finds no change.

    A part goes if both sides hold the same lines there, each as often, and no key has
    two different ones; such a key differs from itself.  Lines are told apart by a 64-bit
    hash of ``columns`` (all of ``old`` by default).  At most ``parts`` rows are broadcast.
    """
    columns = columns or old.columns
    key = F.xxhash64(*[col_of(k) for k in keys])
    part = lambda key: F.pmod(key, F.lit(parts)).cast("int")
    matchable = all_not_null(keys)

    def summed(df: DataFrame, sign: int) -> DataFrame:
        line = _line_hash(columns)
        halves = line.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(line, 32)
        return df.where(matchable).select(part(key).alias("part"), F.lit(sign).alias("n"), *[
            (half * sign).alias(name) for half, name in zip(halves, ("low", "high"), strict=True)])

    sums = summed(old, 1).union(summed(new, -1)).groupBy("part").agg(*[F.sum(c).alias(c) for c in ("n", "low", "high")])
    changed = sums.where("n != 0 OR low != 0 OR high != 0").select("part")
    lines = old.where(matchable).select(key.alias("key"), _line_hash(columns).alias("line"))
    several = lines.groupBy("key").agg(F.min("line").alias("least"), F.max("line").alias("most")).where("least != most")
    unmatched = old.sparkSession.range(1).select(F.lit(_UNMATCHED).alias("part"))
    open_parts = stored(changed.union(several.select(part(F.col("key")))).union(unmatched).distinct(), "changed-parts")

    def kept(df: DataFrame) -> DataFrame:
        own = F.when(matchable, part(key)).otherwise(_UNMATCHED)
        return df.withColumn("_part", own).join(
            F.broadcast(open_parts.withColumnRenamed("part", "_part")), "_part", "left_semi").select(
            *[col_of(c) for c in df.columns])

    return kept(old), kept(new)
