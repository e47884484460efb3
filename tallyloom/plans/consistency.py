"""Both-sexes-equals-men-plus-women checks over the census files.

Every check widens lines per (province, municipality) with one grouped MAX per
label (partial aggregation before the single shuffle) and keeps the groups whose
both-sexes total is missing or is not men plus women.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.keys import all_not_null
from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.operators.consistency import (
    SEX_LABELS,
    SEX_PARTS,
    SEX_TOTAL,
    holds,
    sex_violations,
    sex_wide,
    violation_reason,
    violations,
)
from tallyloom.operators.gate import quality_gate
from tallyloom.operators.sample import sample_per_group
from tallyloom.plans.sqltext import VIOLATES_SQL, n_sql, wide_sql
from tallyloom.session import new_run_dir
from tallyloom.sources.census import census_table, year_lines

FILE_GROUPS = ["source_file", "provincia", "municipio"]
WIDE_COLUMNS = ["ambos_sexos", "hombres", "mujeres"]


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return census_table(spark, root, "census_rows")


def sex_consistency_all_files(spark: SparkSession, root: str) -> DataFrame:
    """Violating (file, province, municipality) groups over every yearly file at once."""
    return sex_violations(_rows(spark, root), FILE_GROUPS)


SEX_CONSISTENCY_ALL_FILES_SQL = (
    f"SELECT * FROM ({wide_sql('census_rows', 'source_file, provincia, municipio')}) w WHERE {VIOLATES_SQL}"
)


def sex_pivot_wide(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """One yearly file widened to one row per municipality, violating or not."""
    return sex_wide(year_lines(_rows(spark, root), year))


SEX_PIVOT_WIDE_SQL = wide_sql(
    "(SELECT * FROM census_rows WHERE source_file = 'poblacion2024.csv')", "provincia, municipio"
)


def year_violations(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Violating groups of one yearly file."""
    return sex_violations(year_lines(_rows(spark, root), year))


SEX_CONSISTENCY_2024_SQL = f"SELECT * FROM ({SEX_PIVOT_WIDE_SQL}) w WHERE {VIOLATES_SQL}"


def sex_violation_sample(spark: SparkSession, root: str, year: object = "2024", size: int = 10) -> DataFrame:
    """The first ``size`` violations of a yearly file by province then municipality.

    NULL sorts first; text compares by code point.  Spark plans the ordered limit as
    a per-partition top-k followed by a merge of ``size`` rows per partition.
    """
    v = year_violations(spark, root, year)
    return v.orderBy(F.col("provincia").asc_nulls_first(), F.col("municipio").asc_nulls_first()).limit(size)


SEX_VIOLATION_SAMPLE_SQL = (
    f"SELECT * FROM ({SEX_CONSISTENCY_2024_SQL}) v "
    "ORDER BY provincia COLLATE \"C\" ASC NULLS FIRST, municipio COLLATE \"C\" ASC NULLS FIRST LIMIT 10"
)


def sex_consistency_gate(spark: SparkSession, root: str, year: object = "2024",
                         report_path: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Gate one yearly file on the consistency rule.

    Violations are exported as a ';'-separated CSV report with a header (replacing
    any earlier report) and the first ten by province and municipality are kept as
    the display sample.  With ``raise_on_failure`` the gate raises ``GateFailed``
    when any violation exists; otherwise the violations are returned either way.
    """
    run = new_run_dir(spark, "sex-consistency-gate")
    result = quality_gate(
        spark,
        year_violations(spark, root, year),
        report_path or f"{run}/report",
        f"{run}/violations",
        sample_order=["provincia", "municipio"],
    )
    if raise_on_failure:
        result.raise_if_failed()
    return result.offending_rows


def revision_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Violating groups of the corrected 2024 republication."""
    return sex_violations(census_table(spark, root, "census_revisions"))


REVISION_CONSISTENCY_SQL = f"SELECT * FROM ({wide_sql('census_revisions', 'provincia, municipio')}) w WHERE {VIOLATES_SQL}"


def province_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per file and province, summed both-sexes totals against summed men plus women.

    Municipality values are cleaned and widened first; the province sums add the
    non-NULL values (NULL when there are none, or when a sum leaves 64 bits).
    """
    wide = sex_wide(_rows(spark, root), FILE_GROUPS)
    sums = wide.groupBy("source_file", "provincia").agg(
        F.try_sum("ambos_sexos").alias("sum_ambos"),
        F.try_sum("hombres").alias("sum_hombres"),
        F.try_sum("mujeres").alias("sum_mujeres"),
    )
    return sums.filter(~holds("sum_ambos", ["sum_hombres", "sum_mujeres"]))


PROVINCE_CONSISTENCY_SQL = (
    "SELECT source_file, provincia, CAST(SUM(ambos_sexos) AS BIGINT) AS sum_ambos, "
    "CAST(SUM(hombres) AS BIGINT) AS sum_hombres, CAST(SUM(mujeres) AS BIGINT) AS sum_mujeres "
    f"FROM ({wide_sql('census_rows', 'source_file, provincia, municipio')}) w GROUP BY source_file, provincia "
    "HAVING SUM(ambos_sexos) IS NULL OR SUM(hombres) IS NULL OR SUM(mujeres) IS NULL "
    "OR SUM(ambos_sexos) <> SUM(hombres) + SUM(mujeres)"
)


def violation_rate_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Per file and province: municipality groups, violating groups and their rate."""
    wide = sex_wide(_rows(spark, root), FILE_GROUPS)
    return (
        wide.groupBy("source_file", "provincia")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.sum(F.when(holds(SEX_TOTAL, SEX_PARTS), 0).otherwise(1)).cast("bigint").alias("violating"),
        )
        .withColumn("rate", F.col("violating").cast("double") / F.col("groups").cast("double"))
    )


VIOLATION_RATE_BY_PROVINCE_SQL = (
    "SELECT source_file, provincia, COUNT(*) AS groups, "
    f"CAST(SUM(CASE WHEN {VIOLATES_SQL} THEN 1 ELSE 0 END) AS BIGINT) AS violating, "
    f"SUM(CASE WHEN {VIOLATES_SQL} THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) AS rate "
    f"FROM ({wide_sql('census_rows', 'source_file, provincia, municipio')}) w GROUP BY source_file, provincia"
)


def violation_reasons(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Number of violating groups of a yearly file per reason.

    Reasons, in order of precedence: ``no_known_label``, ``missing_part``,
    ``unparsable``, ``wrong_sum``.
    """
    wide = sex_wide(year_lines(_rows(spark, root), year), presence=True)
    return (
        wide.select(violation_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("groups"))
    )


_N = n_sql("total")
VIOLATION_REASONS_SQL = (
    "SELECT reason, COUNT(*) AS groups FROM (SELECT CASE "
    "WHEN NOT (has_a OR has_h OR has_m) THEN 'no_known_label' "
    "WHEN NOT (has_a AND has_h AND has_m) THEN 'missing_part' "
    "WHEN ambos_sexos IS NULL OR hombres IS NULL OR mujeres IS NULL THEN 'unparsable' "
    "ELSE 'wrong_sum' END AS reason FROM ("
    "SELECT provincia, municipio, "
    f"MAX(CASE WHEN sexo = 'Ambos sexos' THEN {_N} END) AS ambos_sexos, "
    f"MAX(CASE WHEN sexo = 'Hombres' THEN {_N} END) AS hombres, "
    f"MAX(CASE WHEN sexo = 'Mujeres' THEN {_N} END) AS mujeres, "
    "COALESCE(BOOL_OR(sexo = 'Ambos sexos'), false) AS has_a, COALESCE(BOOL_OR(sexo = 'Hombres'), false) AS has_h, "
    "COALESCE(BOOL_OR(sexo = 'Mujeres'), false) AS has_m "
    "FROM census_rows WHERE source_file = 'poblacion2024.csv' GROUP BY provincia, municipio) w "
    f"WHERE {VIOLATES_SQL}) r GROUP BY reason"
)


def current_sex_consistency(spark: SparkSession, root: str) -> DataFrame:
    """The consistency check per yearly file after late corrections replace what they correct.

    Of each (file, province, municipality, sex) the newest ``ingested_at`` counts, ties
    to the larger ``row_id``; lines with a NULL key part replace nothing, so the largest
    of them counts.  Both come out of the one grouped aggregation that widens the lines.
    """
    number = parse_grouped_int("total")
    newest = F.struct("ingested_at", "row_id", number.alias("number"))
    of = lambda label, value: F.max(F.when(F.col("sexo") == label, value))
    value = lambda label: F.when(all_not_null(FILE_GROUPS), of(label, newest)["number"]).otherwise(of(label, number))
    wide = _rows(spark, root).groupBy(*FILE_GROUPS).agg(*[value(label).alias(name) for label, name in SEX_LABELS.items()])
    return violations(wide, SEX_TOTAL, SEX_PARTS)


CURRENT_LINES_SQL = (
    "SELECT row_id, source_file, ingested_at, provincia, municipio, sexo, total FROM ("
    "SELECT *, row_number() OVER (PARTITION BY source_file, provincia, municipio, sexo "
    "ORDER BY ingested_at DESC, row_id DESC) AS rn FROM census_rows "
    "WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL) t WHERE rn = 1 "
    "UNION ALL SELECT row_id, source_file, ingested_at, provincia, municipio, sexo, total FROM census_rows "
    "WHERE provincia IS NULL OR municipio IS NULL OR sexo IS NULL"
)
CURRENT_SEX_CONSISTENCY_SQL = (
    f"SELECT * FROM ({wide_sql('(' + CURRENT_LINES_SQL + ')', 'source_file, provincia, municipio')}) w WHERE {VIOLATES_SQL}"
)


def violation_review_sample(spark: SparkSession, root: str, k: int = 20, seed: int = 0) -> DataFrame:
    """``k`` violating groups of each reason from all yearly files, drawn at random.

    ``reason_groups`` counts all groups with that reason, so the sample can be
    extrapolated.
    """
    wide = sex_wide(_rows(spark, root), FILE_GROUPS, presence=True).withColumn("reason", violation_reason())
    found = wide.where(F.col("reason").isNotNull()).select("reason", *FILE_GROUPS, *WIDE_COLUMNS).checkpoint()
    counts = found.groupBy("reason").agg(F.count(F.lit(1)).alias("reason_groups"))
    return sample_per_group(found, "reason", FILE_GROUPS, k, seed).join(counts, "reason")
