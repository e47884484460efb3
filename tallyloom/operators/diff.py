"""Keyed snapshot diff: which rows were added, removed or modified.

Two snapshots are aligned on a composite key compared with ``=`` (a NULL key part
never matches).  Every old line pairs with every new line of the same key:

* ``NUEVO``      - a new line whose key has no partner in the old snapshot;
* ``ELIMINADO``  - an old line whose key has no partner in the new snapshot;
* ``MODIFICADO`` - a pair whose non-key values differ, NULL equal to NULL.

Unchanged pairs are dropped.  Identical lines are counted on each side before the
joins, so the shuffles carry distinct rows only and a key repeated a million times
costs one row; the counts are multiplied back afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.keys import all_not_null, col_of
from tallyloom.operators.expand import expand_counts

# Change labels, as the reports publish them: added, removed, modified.
ADDED = "NUEVO"
REMOVED = "ELIMINADO"
MODIFIED = "MODIFICADO"
LABEL_COLUMN = "TIPO_CAMBIO"

_N_OLD, _N_NEW, _MULT = "_n_old", "_n_new", "_mult"


class DiffSchemaError(ValueError):
    """The new snapshot lacks a column of the old one."""


def _columns(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str] | None) -> list[str]:
    cols = list(columns) if columns else list(old.columns)
    lower_new = {c.lower() for c in new.columns}
    missing = [c for c in cols if c.lower() not in lower_new]
    if missing:
        raise DiffSchemaError(f"new snapshot lacks column(s) {missing}")
    absent_keys = [k for k in keys if k.lower() not in {c.lower() for c in cols}]
    if absent_keys:
        raise DiffSchemaError(f"key column(s) {absent_keys} not among the compared columns")
    return cols


def counted_lines(df: DataFrame, columns: list[str], line: str, count: str) -> DataFrame:
    """Each distinct line as one struct column, with how often it occurs."""
    return df.select(F.struct(*[col_of(c).alias(c) for c in columns]).alias(line)).groupBy(line).agg(
        F.count(F.lit(1)).alias(count))


def counted_matches(old: DataFrame, new: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Every old line with every new one of its key, and the lines that find none: ``was``, ``now``, ``_mult``.

    Identical lines are one row with the number of pairs they stand for.  A left join from the
    old lines and an anti join from the new ones give the pairs; adaptive execution can split
    a skewed key in both.
    """
    before, after = counted_lines(old, cols, "was", _N_OLD), counted_lines(new, cols, "now", _N_NEW)
    same_key = reduce(lambda a, b: a & b, [F.col("was")[k] == F.col("now")[k] for k in keys])
    kept = before.join(after, same_key, "left").select(
        "was", "now", (F.col(_N_OLD) * F.coalesce(_N_NEW, F.lit(1))).alias(_MULT))
    added = after.join(before.select("was"), same_key, "left_anti")
    return kept.unionByName(added.select("now", F.col(_N_NEW).alias(_MULT)), allowMissingColumns=True)


def _side_by_side(cols: list[str]) -> list[Column]:
    return [F.col(line)[c].alias(side + c) for line, side in (("was", "old_"), ("now", "new_")) for c in cols]


def counted_pairs(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Change rows with a multiplicity instead of repeats.

    Columns: ``old_<c>`` and ``new_<c>`` for every compared column, ``TIPO_CAMBIO``
    and ``_mult`` (how many change rows the row stands for).
    """
    cols = _columns(old, new, keys, columns)
    values = [c for c in cols if c.lower() not in {k.lower() for k in keys}]
    gone, fresh = F.col("now").isNull(), F.col("was").isNull()
    label = F.when(gone, REMOVED).when(fresh, ADDED).when(differs(F.col("was"), F.col("now"), values), MODIFIED)
    matches = counted_matches(old, new, keys, cols).withColumn(LABEL_COLUMN, label)
    return matches.where(F.col(LABEL_COLUMN).isNotNull()).select(*_side_by_side(cols), LABEL_COLUMN, _MULT)


def snapshot_diff(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """All change rows: every ``old_*`` column, every ``new_*`` column, ``TIPO_CAMBIO``.

    Columns are taken from the old snapshot (or ``columns``); extra new columns are
    ignored and a missing one raises ``DiffSchemaError``.  Repeated keys give every
    pairing, so a file with duplicated keys can differ from itself.
    """
    return expand_counts(counted_pairs(old, new, keys, columns), _MULT)


def diff_summary(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str] | None = None,
                 by: list[str] | None = None) -> DataFrame:
    """Number of change rows per ``TIPO_CAMBIO`` (and optional key columns ``by``).

    Computed with aggregations only, no join and no pair ever materialised.  Per
    distinct line (NULL equal to NULL) the old and new copies are counted; per
    matchable key, with A old lines, B new lines and S pairs of identical lines:
    modified = A*B - S when both sides exist, removed = A when there is no new
    line, added = B when there is no old line.  Lines whose key has a NULL part
    never pair: each distinct such line is its own group and counts as removed
    or added.  One scan, two aggregations; labels with no change get no row.
    """
    cols = _columns(old, new, keys, columns)
    tagged = old.select(*[col_of(c) for c in cols], F.lit(1).alias(SIDE)).unionByName(
        new.select(*[col_of(c) for c in cols], F.lit(2).alias(SIDE))
    )
    return tagged_summary(tagged, keys, cols, by)


SIDE = "_side"


def tagged_summary(tagged: DataFrame, keys: list[str], columns: list[str], by: list[str] | None = None) -> DataFrame:
    """``diff_summary`` over one DataFrame whose ``_side`` column is 1 (old) or 2 (new).

    Lets a caller that derives both snapshots from one scan pass a single input.
    """
    cols = list(columns)
    group = list(by or [])
    side = SIDE
    per_line = tagged.groupBy(*[col_of(c) for c in cols]).agg(
        F.count(F.when(F.col(side) == 1, F.lit(1))).alias("_a"),
        F.count(F.when(F.col(side) == 2, F.lit(1))).alias("_b"),
    )
    solo = F.when(~all_not_null(keys), F.monotonically_increasing_id())
    per_key = per_line.groupBy(*[col_of(k) for k in keys], solo.alias("_solo")).agg(
        F.sum("_a").alias("_A"), F.sum("_b").alias("_B"), F.sum(F.col("_a") * F.col("_b")).alias("_S")
    )
    alone = F.col("_solo").isNotNull()
    both = (F.col("_A") > 0) & (F.col("_B") > 0) & ~alone
    keyed = per_key.select(
        *[col_of(g) for g in group],
        F.array(
            F.struct(F.lit(MODIFIED).alias("l"), F.when(both, F.col("_A") * F.col("_B") - F.col("_S")).alias("n")),
            F.struct(F.lit(REMOVED).alias("l"), F.when(alone | (F.col("_B") == 0), F.col("_A")).alias("n")),
            F.struct(F.lit(ADDED).alias("l"), F.when(alone | (F.col("_A") == 0), F.col("_B")).alias("n")),
        ).alias("_c"),
    )
    counts = keyed.select(*[col_of(g) for g in group], F.explode("_c").alias("_e"))
    return (
        counts.groupBy(*[col_of(g) for g in group], F.col("_e.l").alias(LABEL_COLUMN))
        .agg(F.sum("_e.n").cast("bigint").alias("count"))
        .filter(F.col("count") > 0)
    )


def consecutive_summary(lines: DataFrame, step: str, keys: list[str], columns: list[str], first: int, last: int) -> DataFrame:
    """``diff_summary`` of every snapshot from ``first`` to ``last`` with the one before it, in one go.

    ``lines`` holds all snapshots, told apart by the whole number in ``step``.  Each distinct
    line is one row with its copies in every snapshot, so no line is moved once for the
    comparison it is new in and again for the one it is old in.
    """
    steps, pairs = range(first - 1, last + 1), range(first, last + 1)
    per_line = lines.groupBy(*[col_of(c) for c in columns]).agg(
        *[F.count(F.when(col_of(step) == s, F.lit(1))).alias(f"_n{s}") for s in steps])
    per_key = per_line.groupBy(*[col_of(k) for k in keys]).agg(
        *[F.sum(f"_n{s}").alias(f"_n{s}") for s in steps],
        *[F.sum(F.col(f"_n{s - 1}") * F.col(f"_n{s}")).alias(f"_same{s}") for s in pairs])
    alone, counts = ~all_not_null(keys), {}
    for s in pairs:
        old, new = F.col(f"_n{s - 1}"), F.col(f"_n{s}")
        counts[s, MODIFIED] = F.when(~alone, old * new - F.col(f"_same{s}"))
        counts[s, REMOVED] = F.when(alone | (new == 0), old)
        counts[s, ADDED] = F.when(alone | (old == 0), new)
    totals = per_key.agg(*[F.sum(n).alias(f"{label}{s}") for (s, label), n in counts.items()])
    rows = F.array(*[F.struct(F.lit(s).alias(step), F.lit(label).alias(LABEL_COLUMN), F.col(f"{label}{s}").alias("count"))
                     for s, label in counts])
    return totals.select(F.inline(rows)).where("count > 0")


def change_keys(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Key columns taken from the old side when not NULL, else from the new side."""
    return changes.select(
        *[F.coalesce(col_of("old_" + k), col_of("new_" + k)).alias(k) for k in keys], LABEL_COLUMN
    )


def prefix_columns(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    """Project ``columns`` renamed with ``prefix`` (``old_`` or ``new_``)."""
    return df.select([col_of(c).alias(prefix + c) for c in columns])


def differs(one: Column, other: Column, fields: list[str]) -> Column:
    """True when two lines disagree in any of ``fields``, NULL being a value like any other."""
    if not fields:
        return F.lit(False)
    part = lambda line: F.struct(*[line[f].alias(f) for f in fields])
    return ~part(one).eqNullSafe(part(other))


def aligned_snapshots(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Both snapshots side by side, changed or not: ``old_*`` then ``new_*`` columns.

    Lines of equal ``keys`` stand together in every pairing; a line without a partner,
    like any whose key has a NULL part, has NULLs on the other side.
    """
    cols = _columns(old, new, keys, columns)
    return expand_counts(counted_matches(old, new, keys, cols).select(*_side_by_side(cols), _MULT), _MULT)
