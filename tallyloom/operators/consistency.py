"""Total-equals-parts check on long-format measures.

Long format keeps one row per group and category, with the total stored as one
more category.  The check widens each group with one aggregation (MAX of the
value per listed label, one shuffle, partial aggregation before it) and keeps the
groups whose total is missing, whose parts are missing, or whose total differs
from the sum of its parts.  A sum that overflows 64 bits counts as differing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.keys import col_of
from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.sources.census import BOTH_SEXES, MEN, WOMEN

# Census labels and the column each becomes once widened.
SEX_LABELS = {BOTH_SEXES: "ambos_sexos", MEN: "hombres", WOMEN: "mujeres"}
SEX_TOTAL = "ambos_sexos"
SEX_PARTS = ["hombres", "mujeres"]
GROUP_COLUMNS = ["provincia", "municipio"]


def conditional_pivot(df: DataFrame, group_cols: list[str], category: str, value: Column | str,
                      labels: dict[str, str], presence: bool = False) -> DataFrame:
    """Long to wide: per group, MAX of ``value`` over the rows of each label.

    Labels match exactly; other categories are ignored; NULL group keys form their
    own group.  With ``presence`` an extra boolean ``has_<alias>`` column says
    whether the group has any row of that label, whatever its value.
    """
    v = F.col(value) if isinstance(value, str) else value
    aggs = []
    for label, alias in labels.items():
        aggs.append(F.max(F.when(col_of(category) == F.lit(label), v)).alias(alias))
        if presence:
            aggs.append(F.max(col_of(category) == F.lit(label)).alias("has_" + alias))
    return df.groupBy(*[col_of(c) for c in group_cols]).agg(*aggs)


def sum_of(parts: list[str]) -> Column:
    """Sum of the part columns, NULL if any is NULL or the sum leaves 64 bits."""
    return reduce(lambda a, b: F.try_add(a, b), [F.col(p) for p in parts])


def holds(total: str, parts: list[str]) -> Column:
    """True only when the total and all parts are present and total = sum(parts)."""
    return F.coalesce(F.col(total) == sum_of(parts), F.lit(False))


def violations(wide: DataFrame, total: str, parts: list[str]) -> DataFrame:
    """Groups where the total or a part is NULL or the total differs from the sum."""
    return wide.filter(~holds(total, parts))


@dataclass(frozen=True)
class PartsRule:
    """Within equal ``keys``, the ``value`` of the label ``total`` is the sum of those of ``parts``."""

    name: str
    keys: tuple[str, ...]
    category: str
    value: str
    total: str
    parts: tuple[str, ...]


def broken_totals(lines: DataFrame, rule: PartsRule) -> DataFrame:
    """Groups that break ``rule``: its keys, ``total_value`` and ``parts_sum``.

    A label counts with its largest number.  ``parts_sum`` is NULL if a part has no
    number or the sum leaves 64 bits.
    """
    names = {label: f"part_{i}" for i, label in enumerate(rule.parts)} | {rule.total: "total_value"}
    wide = conditional_pivot(lines, list(rule.keys), rule.category, parse_grouped_int(rule.value), names)
    # Added up as decimals, the order of the parts does not matter even near the limits.
    whole = reduce(lambda a, b: a + b, [F.col(names[p]).cast("decimal(25,0)") for p in rule.parts])
    summed = wide.select(*[col_of(k) for k in rule.keys], "total_value", whole.try_cast("bigint").alias("parts_sum"))
    return violations(summed, "total_value", ["parts_sum"])


def sex_wide(lines: DataFrame, group_cols: list[str] | None = None, presence: bool = False) -> DataFrame:
    """Census lines widened to ambos_sexos, hombres, mujeres per group."""
    groups = group_cols or GROUP_COLUMNS
    return conditional_pivot(lines, groups, "sexo", parse_grouped_int("total"), SEX_LABELS, presence)


def sex_violations(lines: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Groups whose both-sexes total is not men plus women (or a value is missing)."""
    return violations(sex_wide(lines, group_cols), SEX_TOTAL, SEX_PARTS)


def violation_reason() -> Column:
    """Why a widened group (built with ``presence``) breaks the rule, or NULL if it holds.

    ``no_known_label`` - no line with any known label; ``missing_part`` - a label has
    no line; ``unparsable`` - a value is NULL; ``wrong_sum`` - the sum differs.
    """
    present = [F.coalesce(F.col("has_" + a), F.lit(False)) for a in SEX_LABELS.values()]
    values_null = reduce(lambda a, b: a | b, [F.col(a).isNull() for a in SEX_LABELS.values()])
    return (
        F.when(holds(SEX_TOTAL, SEX_PARTS), F.lit(None).cast("string"))
        .when(~reduce(lambda a, b: a | b, present), F.lit("no_known_label"))
        .when(~reduce(lambda a, b: a & b, present), F.lit("missing_part"))
        .when(values_null, F.lit("unparsable"))
        .otherwise(F.lit("wrong_sum"))
    )
