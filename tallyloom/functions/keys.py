"""Helpers for composite keys compared as exact text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(name: str, alias: str | None = None) -> Column:
    """Reference a column by name, back-quoted so dots and spaces are safe."""
    quoted = "`" + name.replace("`", "``") + "`"
    return F.col(f"{alias}.{quoted}" if alias else quoted)


def all_not_null(cols: list[str]) -> Column:
    """True when every key part is non-NULL (such keys can match)."""
    return reduce(lambda a, b: a & b, [col_of(c).isNotNull() for c in cols])


def any_null(cols: list[str]) -> Column:
    """True when some key part is NULL (such keys never match)."""
    return ~all_not_null(cols)


def null_safe_equal(left: Column, right: Column) -> Column:
    """Equality where NULL equals NULL; never NULL itself."""
    return left.eqNullSafe(right)
