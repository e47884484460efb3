"""Checks that decide whether data is fit for use, and a load that only takes what passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.keys import all_not_null
from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.operators.consistency import (
    GROUP_COLUMNS,
    SEX_PARTS,
    SEX_TOTAL,
    PartsRule,
    broken_totals,
    holds,
    sex_violations,
    sex_wide,
)
from tallyloom.operators.diff import LABEL_COLUMN, snapshot_diff
from tallyloom.operators.gate import GateFailed, quality_gate
from tallyloom.operators.latest import pick_per_key
from tallyloom.plans.loads import KEYED_TABLE, TABLE_COLUMNS, seeded_store, stamp
from tallyloom.plans.sqltext import VIOLATES_SQL, n_sql, wide_sql
from tallyloom.session import new_run_dir
from tallyloom.sources.census import (
    BOTH_SEXES,
    FILE_COLUMNS,
    KEY_COLUMNS,
    MEN,
    WOMEN,
    census_table,
    require_rows,
    year_file_name,
    year_lines,
)

_PLACE = ("source_file", "provincia", "municipio")
AGE_AND_SEX_RULES = (
    PartsRule("sexo", (*_PLACE, "edad"), "sexo", "total", BOTH_SEXES, (MEN, WOMEN)),
    PartsRule("edad", (*_PLACE, "sexo"), "edad", "total", "Todas las edades", ("0-15", "16-64", "65 y más")),
)


def total_parts_check(spark: SparkSession, root: str, table: str = "census_by_age",
                      rules: tuple[PartsRule, ...] = AGE_AND_SEX_RULES) -> DataFrame:
    """Groups of a long-format table whose total is not the sum of its parts, under any of ``rules``.

    The keys of all rules have to agree but for the last, which comes back as ``other``.
    """
    lines, found = census_table(spark, root, table), None
    for rule in rules:
        own = broken_totals(lines, rule).withColumnRenamed(rule.keys[-1], "other").select(
            F.lit(rule.name).alias("rule"), *rule.keys[:-1], "other", "total_value", "parts_sum")
        found = own if found is None else found.unionByName(own)
    return found


def _parts_sql(rule: PartsRule) -> str:
    value = lambda label: f"MAX(CASE WHEN {rule.category} = '{label}' THEN {n_sql(rule.value)} END)"
    parts = " + ".join(f"CAST({value(p)} AS HUGEINT)" for p in rule.parts)
    return (
        f"SELECT '{rule.name}' AS rule, source_file, provincia, municipio, {rule.keys[-1]} AS other, "
        f"{value(rule.total)} AS total_value, TRY_CAST({parts} AS BIGINT) AS parts_sum "
        f"FROM census_by_age GROUP BY source_file, provincia, municipio, {rule.keys[-1]}"
    )


TOTAL_PARTS_CHECK_SQL = (
    f"SELECT * FROM ({' UNION ALL '.join(map(_parts_sql, AGE_AND_SEX_RULES))}) g "
    "WHERE total_value IS NULL OR parts_sum IS NULL OR total_value <> parts_sum"
)


def yearly_quality_suite(spark: SparkSession, root: str, year: object = "2024", report_dir: str | None = None,
                         raise_on_failure: bool = False) -> DataFrame:
    """Changes against the year before and the sum check of one year: a verdict for each.

    Both checks run and write their ';' separated report under ``report_dir``, each
    with its verdict beside it, whatever the other finds.  After that the folder
    ``run-status`` tells whether the run passed, and ``raise_on_failure`` raises
    ``GateFailed`` if it did not.
    """
    run = new_run_dir(spark, "yearly-quality-suite")
    reports = report_dir or f"{run}/reports"
    lines = census_table(spark, root, "census_rows")
    before, now = (require_rows(year_lines(lines, y), year_file_name(y)) for y in (int(str(year)) - 1, year))
    gates = {
        "diff": quality_gate(spark, snapshot_diff(before, now, KEY_COLUMNS), f"{reports}/diff", f"{run}/diff",
                             summary_by=LABEL_COLUMN),
        "consistency": quality_gate(spark, sex_violations(now), f"{reports}/consistency", f"{run}/consistency",
                                    sample_order=GROUP_COLUMNS),
    }
    verdicts = []
    for name, gate in gates.items():
        told = [f"{label}: {n}" for label, n in gate.summary] or [
            ", ".join(f"{k}={v}" for k, v in row.asDict().items()) for row in gate.sample]
        verdicts.append((name, gate.passed, gate.offenders, None if gate.passed else "; ".join(told)))
    failed = [name for name, gate in gates.items() if not gate.passed]
    status = "failed: " + ", ".join(failed) if failed else "passed"
    spark.createDataFrame([(status,)], "status string").coalesce(1).write.mode("overwrite").text(f"{reports}/run-status")
    if failed and raise_on_failure:
        raise GateFailed(f"{status}; reports are in {reports}")
    return spark.createDataFrame(verdicts, "check_name string, passed boolean, problems bigint, summary string")


def validated_population_load(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Upsert a year's lines by sex into the keyed table, but only of municipalities whose numbers add up.

    Each key counts with its newest delivery.  Lines of other municipalities, with
    labels beyond the three known ones or with a NULL key part are written whole to
    the run's ``quarantine`` folder.  Every line is judged and written down before
    the table is touched.
    """
    run = new_run_dir(spark, "validated-population-load")
    lines = year_lines(census_table(spark, root, "census_rows"), year, None)
    current = pick_per_key(lines, KEY_COLUMNS, ["ingested_at", "row_id"])
    sound = sex_wide(current.where(all_not_null(GROUP_COLUMNS))).where(holds(SEX_TOTAL, SEX_PARTS)).select(
        *GROUP_COLUMNS, F.lit(True).alias("adds_up"))
    known = F.coalesce(F.col("sexo").isin(BOTH_SEXES, MEN, WOMEN), F.lit(False))
    current.join(sound, GROUP_COLUMNS, "left").withColumn(
        "accepted", known & F.coalesce("adds_up", F.lit(False))).drop("adds_up").write.parquet(f"{run}/judged")
    judged = spark.read.parquet(f"{run}/judged")
    judged.where(~F.col("accepted")).select(*lines.columns).write.parquet(f"{run}/quarantine")
    store = seeded_store(spark, root, run)
    source = judged.where("accepted").where(F.col("sexo") != BOTH_SEXES).select(*FILE_COLUMNS)
    store.upsert(KEYED_TABLE, stamp(source), KEY_COLUMNS, unique_source=True)
    return store.read(KEYED_TABLE).select(*TABLE_COLUMNS)


_CURRENT_SQL = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provincia, municipio, sexo ORDER BY ingested_at DESC, "
    "row_id DESC) AS rn FROM census_rows WHERE source_file = 'poblacion2024.csv' AND provincia IS NOT NULL "
    "AND municipio IS NOT NULL AND sexo IS NOT NULL) r WHERE rn = 1)"
)
VALIDATED_POPULATION_LOAD_SQL = (
    f"WITH c AS {_CURRENT_SQL}, sound AS (SELECT provincia, municipio FROM ({wide_sql('c', 'provincia, municipio')}) w "
    f"WHERE NOT {VIOLATES_SQL}), s AS (SELECT c.* FROM c JOIN sound USING (provincia, municipio) "
    "WHERE sexo IN ('Hombres', 'Mujeres')) "
    "SELECT t.provincia, t.municipio, t.sexo, CASE WHEN s.sexo IS NULL THEN t.total ELSE s.total END AS total, "
    "CASE WHEN s.sexo IS NULL THEN t.domain ELSE 'demography' END AS domain, "
    "CASE WHEN s.sexo IS NULL THEN t.load_date ELSE current_date END AS load_date, t.quality_flag "
    "FROM census_keyed t LEFT JOIN s ON t.provincia = s.provincia AND t.municipio = s.municipio AND t.sexo = s.sexo "
    "UNION ALL SELECT provincia, municipio, sexo, total, 'demography', current_date, NULL FROM s WHERE NOT EXISTS "
    "(SELECT 1 FROM census_keyed t WHERE t.provincia = s.provincia AND t.municipio = s.municipio AND t.sexo = s.sexo)"
)


ALL_AGES = "Todas las edades"


def age_file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose total in a file by age differs from the yearly file's, or can't be compared.

    The file by age counts with the largest number of the line for all ages, the yearly
    one with its newest line.  ``kind`` is ``missing`` without such a line, ``unreadable``
    if a number is none, else ``different``.
    """
    number, known = parse_grouped_int("total"), F.col("sexo").isin(BOTH_SEXES, MEN, WOMEN) & all_not_null(KEY_COLUMNS)
    key = ["source_file", *KEY_COLUMNS]
    by_age = census_table(spark, root, "census_by_age").where(known & (F.col("edad") == ALL_AGES)).groupBy(*key).agg(
        F.max(number).alias("by_age"))
    file_name = F.replace("source_file", F.lit("poblacion_edad"), F.lit("poblacion")).alias("yearly")
    newest = census_table(spark, root, "census_rows").where(known).groupBy(F.col("source_file").alias("yearly"), *KEY_COLUMNS).agg(
        F.max(F.struct("ingested_at", "row_id", number.alias("number"))).alias("newest"))
    both = by_age.select("*", file_name).join(newest, ["yearly", *KEY_COLUMNS], "left").withColumn("by_census", F.col("newest.number"))
    kind = F.when(F.col("newest").isNull(), "missing").when(
        F.col("by_age").isNull() | F.col("by_census").isNull(), "unreadable").when(F.col("by_age") != F.col("by_census"), "different")
    return both.select(*key, "by_age", "by_census", kind.alias("kind")).where("kind IS NOT NULL")


AGE_FILE_RECONCILIATION_SQL = (
    f"WITH a AS (SELECT source_file, provincia, municipio, sexo, MAX({n_sql('total')}) AS by_age FROM census_by_age "
    f"WHERE edad = '{ALL_AGES}' GROUP BY ALL), c AS (SELECT *, {n_sql('total')} AS by_census, true AS found FROM (SELECT *, "
    "row_number() OVER (PARTITION BY source_file, provincia, municipio, sexo ORDER BY ingested_at DESC, row_id DESC) AS rn "
    "FROM census_rows) x WHERE rn = 1) SELECT * FROM (SELECT a.source_file, a.provincia, a.municipio, a.sexo, by_age, by_census, "
    "CASE WHEN found IS NULL THEN 'missing' WHEN by_age IS NULL OR by_census IS NULL THEN 'unreadable' "
    "WHEN by_age <> by_census THEN 'different' END AS kind FROM a LEFT JOIN c ON c.source_file = replace(a.source_file, '_edad', '') "
    "AND a.provincia = c.provincia AND a.municipio = c.municipio AND a.sexo = c.sexo WHERE a.provincia IS NOT NULL AND "
    "a.municipio IS NOT NULL AND a.sexo IN ('Ambos sexos', 'Hombres', 'Mujeres')) r WHERE kind IS NOT NULL"
)
