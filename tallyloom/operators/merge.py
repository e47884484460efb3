"""Keyed upsert of a source DataFrame into a target DataFrame.

Semantics (update all, insert all, never delete):

* key on both sides        - every matching target row takes the source values
  (NULLs included); target-only columns keep their values;
* key only in the source   - inserted, target-only columns NULL;
* key only in the target   - kept, source-only columns NULL;
* NULL in any key part     - never matches, so the source row is inserted;
* a source key repeated and matching the target - ``MergeConflictError``.

The plan is ``target LEFT JOIN source`` for updates plus ``source LEFT ANTI JOIN
target`` for inserts.  Both joins are shapes adaptive execution can split when a
key is skewed on the big (target) side, and both broadcast the source at run time
when it turns out small; a full outer join allows neither.  It moves the target's keys
and the source only once, though, so ``whole_load`` asks for it where a source is about as
large as the target and neither would help.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.keys import all_not_null, col_of


class MergeConflictError(RuntimeError):
    """Several source rows match one target row."""


class SchemaMismatchError(TypeError):
    """A shared column's type cannot be reconciled with the table's."""


_INTEGRAL = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def _widens(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst or isinstance(src, T.NullType):
        return True
    ints = [type(t) for t in (src, dst)]
    if all(t in _INTEGRAL for t in ints):
        return _INTEGRAL.index(ints[0]) <= _INTEGRAL.index(ints[1])
    if isinstance(dst, T.DoubleType) and isinstance(src, (T.FloatType, *[t for t in _INTEGRAL])):
        return True
    if isinstance(dst, T.DecimalType) and type(src) in _INTEGRAL:
        return dst.precision - dst.scale >= {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}[type(src)]
    if isinstance(dst, T.TimestampType) and isinstance(src, T.DateType):
        return True
    return False


def align_to(target_schema: T.StructType, source: DataFrame) -> DataFrame:
    """Rename source columns to the table's spelling and cast shared ones to its types.

    Names compare without regard to case.  Columns the table lacks are kept as
    they are (they widen the table).  Raises ``SchemaMismatchError`` when a shared
    column cannot be cast without loss.
    """
    fields = {f.name.lower(): f for f in target_schema.fields}
    out = []
    for f in source.schema.fields:
        tf = fields.get(f.name.lower())
        if tf is None:
            out.append(col_of(f.name))
        elif f.dataType == tf.dataType:
            out.append(col_of(f.name).alias(tf.name))
        elif _widens(f.dataType, tf.dataType):
            out.append(col_of(f.name).cast(tf.dataType).alias(tf.name))
        else:
            raise SchemaMismatchError(
                f"column {f.name!r}: source type {f.dataType.simpleString()} does not fit "
                f"table type {tf.dataType.simpleString()}"
            )
    return source.select(*out)


def conflicting_source_keys(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source keys that repeat and match the target, which would make the merge fail.

    Columns: the keys, ``source_lines`` and ``target_rows``.  Both sides are counted
    per key before the join, so the join sees one row per key.
    """
    s = (
        source.filter(all_not_null(keys))
        .groupBy(*[col_of(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("source_lines"))
        .filter(F.col("source_lines") >= 2)
    )
    t = target.filter(all_not_null(keys)).groupBy(*[col_of(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("target_rows")
    )
    return s.join(t, keys, "inner")


def check_no_conflicts(source: DataFrame, target: DataFrame, keys: list[str]) -> None:
    """Raise ``MergeConflictError`` if a repeated source key matches the target."""
    bad = conflicting_source_keys(source, target, keys).limit(5).collect()
    if bad:
        raise MergeConflictError(f"source keys repeat and match the target, e.g. {[tuple(r) for r in bad]}")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], whole_load: bool = False) -> DataFrame:
    """The target after upserting ``source`` on ``keys`` (see module doc).

    Columns: the target's, in order, then source-only columns.  The caller checks
    conflicts first (``check_no_conflicts``); this function does not.
    """
    source = align_to(target.schema, source)
    t_names = target.columns
    t_lower = {c.lower() for c in t_names}
    s_names = source.columns
    s_by_lower = {c.lower(): c for c in s_names}
    extra = [c for c in s_names if c.lower() not in t_lower]
    key_names = [next(c for c in t_names if c.lower() == k.lower()) for k in keys]

    s_alias = {c: f"_s{i}" for i, c in enumerate(s_names)}
    src = source.select(*[col_of(c).alias(s_alias[c]) for c in s_names], F.lit(True).alias("_hit"))
    cond = reduce(lambda a, b: a & b, [target[k] == src[s_alias[s_by_lower[k.lower()]]] for k in key_names])

    t_types = {f.name: f.dataType for f in target.schema.fields}
    s_types = {f.name: f.dataType for f in source.schema.fields}

    if whole_load:
        joined = target.withColumn("_old", F.lit(True)).join(src, cond, "full")

        def merged_col(c: str):
            sc = s_by_lower.get(c.lower())
            if sc is None:
                return target[c].alias(c)
            taken = F.col("_old").isNull() if c in key_names else F.col("_hit")
            return F.when(taken, F.col(s_alias[sc])).otherwise(target[c]).alias(c)

        return joined.select(*[merged_col(c) for c in t_names], *[F.col(s_alias[c]).alias(c) for c in extra])

    def updated_col(c: str):
        sc = s_by_lower.get(c.lower())
        if sc is None or c in key_names:
            return target[c].alias(c)
        return F.when(F.col("_hit"), F.col(s_alias[sc])).otherwise(target[c]).alias(c)

    updated = target.join(src, cond, "left").select(
        *[updated_col(c) for c in t_names],
        *[F.when(F.col("_hit"), F.col(s_alias[c])).alias(c) for c in extra],
    )

    t_keys = target.select(*[target[k].alias(f"_t{i}") for i, k in enumerate(key_names)])
    anti = reduce(
        lambda a, b: a & b,
        [src[s_alias[s_by_lower[k.lower()]]] == t_keys[f"_t{i}"] for i, k in enumerate(key_names)],
    )

    def inserted_col(c: str):
        sc = s_by_lower.get(c.lower())
        if sc is None:
            return F.lit(None).cast(t_types[c]).alias(c)
        return F.col(s_alias[sc]).alias(c)

    inserted = src.join(t_keys, anti, "left_anti").select(
        *[inserted_col(c) for c in t_names],
        *[F.col(s_alias[c]).cast(s_types[c]).alias(c) for c in extra],
    )
    return updated.unionByName(inserted)
