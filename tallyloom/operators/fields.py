"""Added fields and row filters, written as SQL text or as columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.keys import col_of


def _expr(e: str | Column) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def add_fields(df: DataFrame, fields: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Add or replace columns one after another.

    Each field sees the fields before it; a name equal (ignoring case) to an
    existing column replaces it in place.  Expressions may be any Spark SQL
    expression text, including window functions (``rank() OVER (...)``) and one
    generator per field (``explode(...)``), or a ``Column``.  Fields are applied one
    ``withColumn`` at a time on purpose: one ``withColumns`` call would let every
    field see only the original columns.
    """
    for name, expression in fields:
        df = df.withColumn(name, _expr(expression))
    return df


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep the rows where the predicate is TRUE (NULL drops the row)."""
    return df.filter(_expr(predicate))


def rank_within(df: DataFrame, group: list[str], value: str, name: str = "rank") -> DataFrame:
    """Add ``1 + the number of rows of the same group with a larger value``.

    NULL values rank after all numbers, tied together (``rank()`` with NULLS LAST).
    Computed from counts per (group, value): the window runs over distinct values,
    not lines, and the ranks are joined back, so a group holding most lines never
    lands in a single sorted partition.
    """
    counts = df.groupBy(*[col_of(g) for g in group], col_of(value)).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*[col_of(g) for g in group]).orderBy(col_of(value).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.withColumn(name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    keys = group + [value]
    right = ranks.select(*[col_of(c).alias(f"_r{i}") for i, c in enumerate(keys)], col_of(name).alias("_rank"))
    on = [col_of(c).eqNullSafe(F.col(f"_r{i}")) for i, c in enumerate(keys)]
    joined = df.join(right, on, "left")
    return joined.select(*[col_of(c) for c in df.columns], F.col("_rank").alias(name))
