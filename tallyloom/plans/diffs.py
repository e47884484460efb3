"""Keyed comparisons between deliveries: republication, consecutive years, table drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.operators.diff import (
    LABEL_COLUMN,
    MODIFIED,
    change_keys,
    consecutive_summary,
    counted_pairs,
    diff_summary,
    snapshot_diff,
)
from tallyloom.operators.gate import quality_gate
from tallyloom.operators.typos import typo_pairs
from tallyloom.operators.unchanged import without_unchanged_parts
from tallyloom.plans.sqltext import diff_sql, n_sql
from tallyloom.session import new_run_dir
from tallyloom.sources.census import (
    FILE_COLUMNS,
    FIRST_YEAR,
    KEY_COLUMNS,
    LAST_YEAR,
    by_sex,
    census_table,
    file_year,
    year_file_name,
    year_lines,
)


def _old_2024(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    return year_lines(census_table(spark, root, "census_rows"), year)


def _revision(spark: SparkSession, root: str) -> DataFrame:
    return census_table(spark, root, "census_revisions").select(*FILE_COLUMNS)


_OLD_2024_SQL = "SELECT provincia, municipio, sexo, total FROM census_rows WHERE source_file = 'poblacion2024.csv'"
_REVISION_SQL = "SELECT provincia, municipio, sexo, total FROM census_revisions"
REVISION_DIFF_SQL = diff_sql(_OLD_2024_SQL, _REVISION_SQL, FILE_COLUMNS, KEY_COLUMNS)


def revision_diff(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Change rows between a yearly file and its republication."""
    return snapshot_diff(_old_2024(spark, root, year), _revision(spark, root), KEY_COLUMNS)


def republication_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change rows between the 2024 file and its republication, joining only the parts of them that differ."""
    old, new = without_unchanged_parts(_old_2024(spark, root), _revision(spark, root), KEY_COLUMNS)
    return snapshot_diff(old, new, KEY_COLUMNS)


def revision_diff_gate(spark: SparkSession, root: str, report_path: str | None = None,
                       raise_on_failure: bool = False) -> DataFrame:
    """Gate the 2024 file against its republication.

    Every change row is exported as a ';'-separated CSV report with a header,
    replacing any earlier report (rewritten also when the gate passes), and counted
    per change type.  With ``raise_on_failure`` a non-empty change set raises
    ``GateFailed``; the change rows are returned either way.
    """
    run = new_run_dir(spark, "revision-diff-gate")
    result = quality_gate(
        spark, revision_diff(spark, root), report_path or f"{run}/report", f"{run}/changes",
        summary_by=LABEL_COLUMN, sample_order=["old_" + k for k in KEY_COLUMNS] + ["new_" + k for k in KEY_COLUMNS],
    )
    if raise_on_failure:
        result.raise_if_failed()
    return result.offending_rows


def revision_diff_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of change rows per change type, 2024 file against its republication."""
    return diff_summary(_old_2024(spark, root), _revision(spark, root), KEY_COLUMNS)


REVISION_DIFF_SUMMARY_SQL = f"SELECT TIPO_CAMBIO, COUNT(*) AS count FROM ({REVISION_DIFF_SQL}) d GROUP BY 1"


def diff_change_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each change row by its key, taken from whichever side has it."""
    return change_keys(revision_diff(spark, root), KEY_COLUMNS)


DIFF_CHANGE_KEYS_SQL = (
    "SELECT COALESCE(old_provincia, new_provincia) AS provincia, COALESCE(old_municipio, new_municipio) AS municipio, "
    f"COALESCE(old_sexo, new_sexo) AS sexo, TIPO_CAMBIO FROM ({REVISION_DIFF_SQL}) d"
)


def revision_change_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Modified pairs split into formatting-only changes and real value changes.

    ``format_only``: both totals read as the same number; ``value``: both read as
    numbers that differ; ``unparsable``: either does not read as a number.
    """
    pairs = counted_pairs(_old_2024(spark, root), _revision(spark, root), KEY_COLUMNS).filter(
        F.col(LABEL_COLUMN) == MODIFIED
    )
    a, b = parse_grouped_int("old_total"), parse_grouped_int("new_total")
    kind = (
        F.when(a.isNull() | b.isNull(), F.lit("unparsable"))
        .when(a == b, F.lit("format_only"))
        .otherwise(F.lit("value"))
    )
    return pairs.groupBy(kind.alias("kind")).agg(F.sum("_mult").cast("bigint").alias("count"))


REVISION_CHANGE_KINDS_SQL = (
    "SELECT kind, COUNT(*) AS count FROM (SELECT CASE "
    f"WHEN {n_sql('old_total')} IS NULL OR {n_sql('new_total')} IS NULL THEN 'unparsable' "
    f"WHEN {n_sql('old_total')} = {n_sql('new_total')} THEN 'format_only' ELSE 'value' END AS kind "
    f"FROM ({REVISION_DIFF_SQL}) d WHERE TIPO_CAMBIO = 'MODIFICADO') k GROUP BY kind"
)


def year_over_year_diff(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Change rows between the files of ``year - 1`` and ``year``, repeats included."""
    lines = census_table(spark, root, "census_rows")
    return snapshot_diff(year_lines(lines, int(year) - 1), year_lines(lines, int(year)), KEY_COLUMNS)


YEAR_OVER_YEAR_DIFF_SQL = diff_sql(
    "SELECT provincia, municipio, sexo, total FROM census_rows WHERE source_file = 'poblacion2023.csv'",
    _OLD_2024_SQL,
    FILE_COLUMNS,
    KEY_COLUMNS,
)


def year_over_year_diff_all(spark: SparkSession, root: str, first: int = FIRST_YEAR + 1,
                            last: int = LAST_YEAR) -> DataFrame:
    """Change counts between every pair of consecutive yearly files, in one job.

    Lines are counted by year and content in a single scan, and all comparisons are
    taken from those counts, with no join.
    """
    files = [year_file_name(year) for year in range(first - 1, last + 1)]
    lines = census_table(spark, root, "census_rows").where(F.col("source_file").isin(files))
    return consecutive_summary(lines.select(file_year().alias("year"), *FILE_COLUMNS), "year", KEY_COLUMNS, FILE_COLUMNS, first, last)


_YEARLY_LINES = (
    "SELECT CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INTEGER) AS y, provincia, municipio, sexo, total "
    "FROM census_rows WHERE regexp_full_match(source_file, 'poblacion[0-9]{4}\\.csv')"
)
YEAR_OVER_YEAR_DIFF_ALL_SQL = (
    "SELECT CAST(COALESCE(old_year, new_year) AS INTEGER) AS year, TIPO_CAMBIO, COUNT(*) AS count FROM ("
    + diff_sql(
        f"SELECT y + 1 AS year, provincia, municipio, sexo, total FROM ({_YEARLY_LINES}) l WHERE y + 1 BETWEEN 2016 AND 2024",
        f"SELECT y AS year, provincia, municipio, sexo, total FROM ({_YEARLY_LINES}) l WHERE y BETWEEN 2016 AND 2024",
        ["year"] + FILE_COLUMNS,
        ["year"] + KEY_COLUMNS,
    )
    + ") d GROUP BY 1, 2"
)


def keyed_table_drift(spark: SparkSession, root: str, year: object = "2023") -> DataFrame:
    """Where the keyed table no longer reflects the by-sex lines of a yearly file."""
    table = census_table(spark, root, "census_keyed").select(*FILE_COLUMNS)
    lines = by_sex(year_lines(census_table(spark, root, "census_rows"), year))
    return snapshot_diff(table, lines, KEY_COLUMNS)


KEYED_TABLE_DRIFT_SQL = diff_sql(
    "SELECT provincia, municipio, sexo, total FROM census_keyed",
    "SELECT provincia, municipio, sexo, total FROM census_rows WHERE source_file = 'poblacion2023.csv' "
    "AND sexo <> 'Ambos sexos'",
    FILE_COLUMNS,
    KEY_COLUMNS,
)


def key_typo_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Removed and new keys of the 2024 republication that differ by a typing error only."""
    return typo_pairs(_old_2024(spark, root), _revision(spark, root), KEY_COLUMNS)
