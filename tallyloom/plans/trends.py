"""Municipal population across the yearly files: wide tables, changes, rankings, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.operators.running import running_totals
from tallyloom.plans.sqltext import n_sql
from tallyloom.sources.census import BOTH_SEXES, FIRST_YEAR, LAST_YEAR, census_table, file_year, year_lines

YEARS = list(range(FIRST_YEAR, LAST_YEAR + 1))
# log2 of the register count of the distinct-count sketch (DataSketches HLL):
# relative standard error about 1.04 / 2**(16/2) = 0.4 %, exact while a group is small.
DISTINCT_LG_K = 16
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return census_table(spark, root, "census_rows")


def _both_sexes(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("sexo") == F.lit(BOTH_SEXES))


def municipal_population_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per municipality with its both-sexes population of every year side by side.

    One aggregation per municipality with a conditional MAX per year, so the table
    is built in a single shuffle with partial aggregation.
    """
    lines = _both_sexes(_rows(spark, root)).filter(F.col("municipio").isNotNull())
    n, y = parse_grouped_int("total"), file_year()
    return lines.groupBy("municipio").agg(*[F.max(F.when(y == F.lit(yr), n)).alias(f"y{yr}") for yr in YEARS])


MUNICIPAL_POPULATION_WIDE_SQL = (
    "SELECT municipio, "
    + ", ".join(
        f"MAX(CASE WHEN source_file = 'poblacion{yr}.csv' THEN {n_sql('total')} END) AS y{yr}" for yr in YEARS
    )
    + " FROM census_rows WHERE sexo = 'Ambos sexos' AND municipio IS NOT NULL GROUP BY municipio"
)


def population_change_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's year-over-year change of both-sexes population.

    Built from the wide table: each (municipality, year) row reads the value of
    the year and of the year before from the same row, so no self-join is needed.
    """
    wide = municipal_population_wide(spark, root)
    pairs = F.array(
        *[
            F.struct(F.lit(yr).alias("year"), F.col(f"y{yr}").alias("value"), F.col(f"y{yr - 1}").alias("prev"))
            for yr in YEARS[1:]
        ]
    )
    long = wide.select("municipio", F.explode(pairs).alias("p")).select("municipio", "p.*").filter(
        F.col("value").isNotNull()
    )
    change = F.try_subtract(F.col("value"), F.col("prev"))
    return long.select(
        "municipio",
        F.col("year").cast("int"),
        "value",
        "prev",
        change.alias("change"),
        F.when(F.col("prev") != 0, change.cast("double") / F.col("prev").cast("double")).alias("pct"),
    )


POPULATION_CHANGE_YOY_SQL = (
    "WITH v AS (SELECT municipio, CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INTEGER) AS year, "
    f"MAX({n_sql('total')}) AS value FROM census_rows WHERE sexo = 'Ambos sexos' AND municipio IS NOT NULL "
    "GROUP BY 1, 2) SELECT a.municipio, a.year, a.value, b.value AS prev, a.value - b.value AS change, "
    "CASE WHEN b.value <> 0 THEN (a.value - b.value)::DOUBLE / b.value END AS pct FROM v a "
    "LEFT JOIN v b ON a.municipio = b.municipio AND b.year = a.year - 1 "
    "WHERE a.value IS NOT NULL AND a.year BETWEEN 2016 AND 2024"
)


def top_municipalities_per_province(spark: SparkSession, root: str, year: object = "2024", k: int = 5) -> DataFrame:
    """The ``k`` most populous municipalities of each province in a yearly file.

    Ranked by value descending, ties by municipality text in code-point order.
    The rank filter lets Spark cut each partition to its top ``k`` rows per province
    before the window's shuffle.
    """
    lines = _both_sexes(year_lines(_rows(spark, root), year)).filter(
        F.col("provincia").isNotNull() & F.col("municipio").isNotNull()
    )
    values = (
        lines.groupBy("provincia", "municipio")
        .agg(F.max(parse_grouped_int("total")).alias("value"))
        .filter(F.col("value").isNotNull())
    )
    w = Window.partitionBy("provincia").orderBy(F.col("value").desc(), F.col("municipio").asc())
    return (
        values.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("provincia", F.col("rank").cast("int"), "municipio", "value")
    )


TOP_MUNICIPALITIES_PER_PROVINCE_SQL = (
    "SELECT provincia, CAST(rank AS INTEGER) AS rank, municipio, value FROM (SELECT *, row_number() OVER "
    "(PARTITION BY provincia ORDER BY value DESC, municipio COLLATE \"C\" ASC) AS rank FROM ("
    f"SELECT provincia, municipio, MAX({n_sql('total')}) AS value FROM census_rows "
    "WHERE source_file = 'poblacion2024.csv' AND sexo = 'Ambos sexos' AND provincia IS NOT NULL "
    "AND municipio IS NOT NULL GROUP BY 1, 2) m WHERE value IS NOT NULL) r WHERE rank <= 5"
)


def approx_distinct_municipalities(spark: SparkSession, root: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct municipality texts per file and province (HLL sketch).

    The sketch keeps bounded state per group (at most 2**lg_k one-byte registers)
    and merges map-side, so memory does not grow with lines or municipalities; it
    counts exactly while a group holds few distinct values.  NULL is not counted.
    """
    sketch = F.hll_sketch_agg(F.col("municipio"), lg_k)
    return (
        _rows(spark, root)
        .groupBy("source_file", "provincia")
        .agg(sketch.alias("_s"))
        .select("source_file", "provincia", F.hll_sketch_estimate("_s").cast("double").alias("municipalities"))
    )


APPROX_DISTINCT_MUNICIPALITIES_SQL = (
    "SELECT source_file, provincia, CAST(COUNT(DISTINCT municipio) AS DOUBLE) AS municipalities "
    "FROM census_rows GROUP BY 1, 2"
)


def approx_population_quantiles(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of municipal both-sexes population per file and province.

    ``n`` is exact; p50 and p90 are sketch estimates whose rank error is at most
    ``n / accuracy``, and each is one of the observed values.
    """
    values = (
        _both_sexes(_rows(spark, root))
        .filter(F.col("municipio").isNotNull() & F.col("provincia").isNotNull())
        .groupBy("source_file", "provincia", "municipio")
        .agg(F.max(parse_grouped_int("total")).alias("value"))
        .filter(F.col("value").isNotNull())
    )
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        values.groupBy("source_file", "provincia")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("source_file", "provincia", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def _municipality_years(spark: SparkSession, root: str) -> DataFrame:
    return (
        _rows(spark, root)
        .filter(F.col("municipio").isNotNull())
        .groupBy("municipio", file_year().alias("year"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def municipality_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Each municipality's first and last year, years present and lines delivered."""
    return _municipality_years(spark, root).groupBy("municipio").agg(
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("years"),
        F.sum("_n").cast("bigint").alias("lines"),
    )


MUNICIPALITY_LIFECYCLE_SQL = (
    "SELECT municipio, MIN(y) AS first_year, MAX(y) AS last_year, CAST(COUNT(DISTINCT y) AS INTEGER) AS years, "
    "COUNT(*) AS lines FROM (SELECT municipio, CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INTEGER) AS y "
    "FROM census_rows WHERE municipio IS NOT NULL) t GROUP BY municipio"
)


def municipality_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """(municipality, year) pairs missing between a municipality's first and last year.

    The set of years per municipality is bounded by the fixed range of yearly files.
    """
    per = _municipality_years(spark, root).groupBy("municipio").agg(F.collect_set("year").alias("_ys"))
    span = F.sequence(F.array_min("_ys"), F.array_max("_ys"))
    gaps = per.select("municipio", F.explode(F.array_except(span, F.col("_ys"))).alias("_year"))
    return gaps.select("municipio", F.col("_year").cast("int").alias("year"))


MUNICIPALITY_YEAR_GAPS_SQL = (
    "WITH p AS (SELECT DISTINCT municipio, CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INTEGER) AS y "
    "FROM census_rows WHERE municipio IS NOT NULL), s AS (SELECT municipio, MIN(y) AS a, MAX(y) AS b FROM p GROUP BY 1) "
    "SELECT s.municipio, CAST(g.year AS INTEGER) AS year FROM s, LATERAL (SELECT unnest(range(s.a + 1, s.b)) AS year) g "
    "WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.municipio = s.municipio AND p.y = g.year)"
)


def population_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Every municipality's rank in its yearly file and the share that it and all larger ones hold.

    Equal populations are ranked by province and municipality.  A file is ranked by
    ranges of population, so no task has to sort a whole file.
    """
    lines = _both_sexes(_rows(spark, root)).where(F.col("provincia").isNotNull() & F.col("municipio").isNotNull())
    towns = lines.groupBy("source_file", "provincia", "municipio").agg(F.max(parse_grouped_int("total")).alias("population"))
    ranked = running_totals(towns.where("population >= 1"), ["source_file"], [F.desc("population"), F.col("provincia"), F.col("municipio")],
                            {"running": F.col("population").cast("decimal(28,0)")}, place="rank")
    return ranked.select("source_file", "provincia", "municipio", "population", "rank", F.col("running").cast("decimal(38,0)").alias("running"),
                         (F.col("running").cast("double") / F.col("running_whole").cast("double")).alias("share"))


POPULATION_CONCENTRATION_SQL = (
    f"WITH t AS (SELECT source_file, provincia, municipio, MAX({n_sql('total')}) AS population FROM census_rows "
    "WHERE sexo = 'Ambos sexos' AND provincia IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL HAVING population >= 1), "
    "r AS (SELECT *, row_number() OVER w AS rank, SUM(population) OVER w AS running, SUM(population) OVER (PARTITION BY source_file) "
    "AS whole FROM t WINDOW w AS (PARTITION BY source_file ORDER BY population DESC, provincia, municipio)) "
    "SELECT source_file, provincia, municipio, population, rank, running, running::DOUBLE / whole::DOUBLE AS share FROM r"
)
