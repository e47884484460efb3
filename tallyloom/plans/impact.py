"""How much corrections move published totals, per province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.operators.consistency import sex_wide
from tallyloom.operators.latest import first_and_current
from tallyloom.plans.sqltext import n_sql, wide_sql
from tallyloom.sources.census import BOTH_SEXES, census_table, year_lines

GROUPS = ["provincia", "municipio"]


def revision_impact_by_province(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Per province: municipalities, how many the republication changed, and population before and after.

    Both-sexes values per (province, municipality) are widened as the checks do
    (MAX of the cleaned total) on the yearly file and on its republication, then
    aligned NULL-safely by municipality.  ``changed`` counts municipalities whose
    value differs (a municipality present on one side only counts as changed);
    ``before`` and ``after`` sum the values present (NULL when none) and
    ``net_change`` is their difference.
    """
    before = sex_wide(year_lines(census_table(spark, root, "census_rows"), year)).select(
        *GROUPS, F.col("ambos_sexos").alias("before"), F.lit(True).alias("_b")
    )
    after = sex_wide(census_table(spark, root, "census_revisions")).select(
        *[F.col(g).alias("_a_" + g) for g in GROUPS], F.col("ambos_sexos").alias("after"), F.lit(True).alias("_a")
    )
    cond = [before[g].eqNullSafe(after["_a_" + g]) for g in GROUPS]
    both = before.join(after, cond, "full").select(
        F.coalesce("provincia", "_a_provincia").alias("provincia"),
        "before", "after",
        (~(F.col("_b").isNotNull() & F.col("_a").isNotNull() & F.col("before").eqNullSafe(F.col("after")))).alias("_changed"),
    )
    return both.groupBy("provincia").agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.count(F.when(F.col("_changed"), F.lit(1))).alias("changed"),
        F.try_sum("before").alias("before"),
        F.try_sum("after").alias("after"),
    ).withColumn("net_change", F.try_subtract("after", "before"))


_BEFORE_SQL = wide_sql("(SELECT * FROM census_rows WHERE source_file = 'poblacion2024.csv')", "provincia, municipio")
_AFTER_SQL = wide_sql("census_revisions", "provincia, municipio")
REVISION_IMPACT_BY_PROVINCE_SQL = (
    f"WITH b AS (SELECT *, true AS pb FROM ({_BEFORE_SQL}) x), a AS (SELECT *, true AS pa FROM ({_AFTER_SQL}) y), "
    "j AS (SELECT COALESCE(b.provincia, a.provincia) AS provincia, b.ambos_sexos AS before, a.ambos_sexos AS after, "
    "COALESCE(b.pb AND a.pa AND b.ambos_sexos IS NOT DISTINCT FROM a.ambos_sexos, false) AS same FROM b FULL JOIN a "
    "ON b.provincia IS NOT DISTINCT FROM a.provincia AND b.municipio IS NOT DISTINCT FROM a.municipio) "
    "SELECT provincia, COUNT(*) AS municipalities, COUNT(*) FILTER (WHERE NOT same) AS changed, "
    "CAST(SUM(before) AS BIGINT) AS before, CAST(SUM(after) AS BIGINT) AS after, "
    "CAST(SUM(after) - SUM(before) AS BIGINT) AS net_change FROM j GROUP BY provincia"
)


def province_correction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per file and province: both-sexes population as first delivered and as currently corrected.

    For each (file, province, municipality) both-sexes key the first delivery
    (oldest ``ingested_at``, then smallest ``row_id``) and the current one (newest,
    then largest) are found in one aggregation; the province sums of their cleaned
    totals show how far late corrections moved it.  Columns: source_file,
    provincia, first_population, current_population, moved, corrected (keys whose
    total text changed).
    """
    lines = census_table(spark, root, "census_rows").filter(F.col("sexo") == F.lit(BOTH_SEXES))
    ends = first_and_current(lines, ["source_file", "provincia", "municipio", "sexo"], ["ingested_at", "row_id"], ["total"])
    return (
        ends.groupBy("source_file", "provincia")
        .agg(
            F.try_sum(parse_grouped_int("first_total")).alias("first_population"),
            F.try_sum(parse_grouped_int("current_total")).alias("current_population"),
            F.count(F.when(~F.col("first_total").eqNullSafe(F.col("current_total")), F.lit(1))).alias("corrected"),
        )
        .withColumn("moved", F.try_subtract("current_population", "first_population"))
        .select("source_file", "provincia", "first_population", "current_population", "moved", "corrected")
    )


PROVINCE_CORRECTION_TOTALS_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY source_file, provincia, municipio ORDER BY ingested_at, row_id) AS f, "
    "row_number() OVER (PARTITION BY source_file, provincia, municipio ORDER BY ingested_at DESC, row_id DESC) AS c "
    "FROM census_rows WHERE sexo = 'Ambos sexos' AND provincia IS NOT NULL AND municipio IS NOT NULL), "
    "k AS (SELECT source_file, provincia, municipio, MAX(CASE WHEN f = 1 THEN total END) AS ft, "
    "MAX(CASE WHEN c = 1 THEN total END) AS ct "
    "FROM r GROUP BY 1, 2, 3) "
    f"SELECT source_file, provincia, CAST(SUM({n_sql('ft')}) AS BIGINT) AS first_population, "
    f"CAST(SUM({n_sql('ct')}) AS BIGINT) AS current_population, "
    f"CAST(SUM({n_sql('ct')}) - SUM({n_sql('ft')}) AS BIGINT) AS moved, "
    "COUNT(*) FILTER (WHERE ft IS DISTINCT FROM ct) AS corrected FROM k GROUP BY 1, 2"
)
