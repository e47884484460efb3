"""Reducing repeated deliveries of a key to one line.

The newest (or oldest) line of a key is found with one grouped MAX (or MIN) over a
struct whose first fields are the ordering columns.  This is an aggregation, not a
window: Spark combines map-side before the shuffle, so a key delivered a million
times moves one row per task instead of a million rows into one sorted partition.
Lines with a NULL key part never share a key and are kept one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.keys import all_not_null, col_of

_PICK = "_pick"


def pick_per_key(df: DataFrame, keys: list[str], order: list[str], newest: bool = True,
                 keep_null_keys: bool = True) -> DataFrame:
    """One line per all-non-NULL key: largest (or smallest) ``order`` tuple.

    Ties on the whole tuple are impossible when ``order`` ends in a unique column.
    Lines with a NULL key part each form their own group (they are kept one by
    one), so both kinds of line go through the same single aggregation and the
    input is read once.  Output columns keep the input's order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[col_of(c) for c in order + rest])
    agg = F.max(packed) if newest else F.min(packed)
    source = df if keep_null_keys else df.filter(all_not_null(keys))
    solo = F.when(~all_not_null(keys), F.monotonically_increasing_id()) if keep_null_keys else F.lit(None).cast("long")
    return (
        source.groupBy(*[col_of(k) for k in keys], solo.alias("_solo"))
        .agg(agg.alias(_PICK))
        .select(*[col_of(k) for k in keys], *[F.col(f"{_PICK}.{c}").alias(c) for c in order + rest])
        .select(*[col_of(c) for c in df.columns])
    )


def first_and_current(df: DataFrame, keys: list[str], order: list[str], value_cols: list[str]) -> DataFrame:
    """Per all-non-NULL key, the first and the current line's ``order`` and values.

    Columns: keys, then ``first_<c>`` and ``current_<c>`` for ``order + value_cols``.
    One aggregation computes both ends.
    """
    packed = F.struct(*[col_of(c) for c in order + value_cols])
    return (
        df.filter(all_not_null(keys))
        .groupBy(*[col_of(k) for k in keys])
        .agg(F.min(packed).alias("_first"), F.max(packed).alias("_current"))
        .select(
            *[col_of(k) for k in keys],
            *[F.col(f"_first.{c}").alias("first_" + c) for c in order + value_cols],
            *[F.col(f"_current.{c}").alias("current_" + c) for c in order + value_cols],
        )
    )
