"""Models over the census: trend anomalies, name matching and raking of the sex split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.functions.text import case_fold, match_key, nfc, normalize_name
from tallyloom.operators.consistency import sex_wide
from tallyloom.sources.census import BOTH_SEXES, census_table, file_year

# A yearly total is flagged when it departs from the trend by more than this many
# robust standard deviations and by more than MIN_RELATIVE of the trend value.
ANOMALY_SCORE = 4.0
MIN_RELATIVE = 0.05
MIN_YEARS = 4
# 1.4826 * median absolute deviation estimates a standard deviation for normal noise.
MAD_TO_SD = 1.4826


def _line(points: Column) -> Column:
    """Least-squares line through an array of (x, y): a struct of ``a`` (at x = 0) and ``b`` (per year)."""
    total = lambda value: F.aggregate(F.transform(points, value), F.lit(0.0), lambda s, v: s + v)
    n, sx, sy = F.size(points), total(lambda p: p["x"]), total(lambda p: p["y"])
    spread = n * total(lambda p: p["x"] * p["x"]) - sx * sx
    slope = F.when(spread != 0, (n * total(lambda p: p["x"] * p["y"]) - sx * sy) / spread).otherwise(0.0)
    return F.struct(F.try_divide(sy - slope * sx, n).alias("a"), slope.alias("b"))


def _off(line: Column, point: Column) -> Column:
    return F.abs(point["y"] - (line["a"] + line["b"] * point["x"]))


def _median_off(line: Column, points: Column) -> Column:
    """The middle distance of the points from the line (the lower one of two)."""
    return F.get(F.array_sort(F.transform(points, lambda p: _off(line, p))), F.floor((F.size(points) - 1) / 2).cast("int"))


def total_anomaly_model(spark: SparkSession, root: str, score_limit: float = ANOMALY_SCORE) -> DataFrame:
    """Flag yearly both-sexes totals that depart from their municipality's trend.

    Per municipality a straight-line trend over the years is fitted twice: once on
    all years, then again without the years whose residual exceeds three robust
    standard deviations (median absolute deviation of the first residuals), so a
    single bad total does not bend its own trend.  A year is an anomaly when its
    residual against the second fit exceeds ``score_limit`` robust deviations and
    ``MIN_RELATIVE`` of the trend value.  Municipalities with fewer than
    ``MIN_YEARS`` readable years have no trend: their rows have NULL ``expected``,
    ``residual`` and ``score`` and are not flagged.  Every year in which a municipality
    has lines has a row; without a readable both-sexes total its ``value``,
    ``residual`` and ``score`` are NULL.  Lines without a municipality belong to
    none.  A municipality's years, one point each, are gathered in one array and
    fitted there.

    Columns: municipio, year, value, expected, residual, score, is_anomaly.
    """
    lines = census_table(spark, root, "census_rows").filter(F.col("municipio").isNotNull())
    total = F.when(F.col("sexo") == F.lit(BOTH_SEXES), parse_grouped_int("total"))
    years = lines.groupBy("municipio", file_year().alias("year")).agg(F.max(total).alias("value"))
    point = F.struct(F.col("year").cast("double").alias("x"), F.col("value").cast("double").alias("y"), "year", "value")
    series = years.groupBy("municipio").agg(F.collect_list(point).alias("points"))
    series = series.withColumn("known", F.filter("points", lambda p: p["y"].isNotNull()))
    series = series.withColumn("first", _line(F.col("known")))
    series = series.withColumn("limit", 3 * MAD_TO_SD * _median_off(F.col("first"), F.col("known")) + 1e-9)
    series = series.withColumn("inliers", F.filter("known", lambda p: _off(F.col("first"), p) <= F.col("limit")))
    series = series.withColumn("trend", F.when(F.size("known") >= MIN_YEARS, _line(F.col("inliers"))))
    series = series.withColumn("spread", MAD_TO_SD * _median_off(F.col("trend"), F.col("inliers")))
    rows = series.select("municipio", "trend", "spread", F.explode("points").alias("p")).select(
        "municipio", F.col("p.year").cast("int").alias("year"), "p.value", "spread",
        (F.col("trend.a") + F.col("trend.b") * F.col("p.x")).alias("expected"))
    rows = rows.withColumn("residual", F.col("value") - F.col("expected"))
    scale = F.greatest(F.col("spread"), F.lit(MIN_RELATIVE) * F.abs("expected") / score_limit, F.lit(1.0))
    rows = rows.withColumn("score", F.when(F.col("expected").isNotNull(), F.abs("residual") / scale))
    flag = (F.col("score") > score_limit) & (F.abs("residual") > MIN_RELATIVE * F.abs("expected"))
    return rows.select("municipio", "year", "value", "expected", "residual", "score",
                       F.coalesce(flag, F.lit(False)).alias("is_anomaly"))


def municipality_name_matching(spark: SparkSession, root: str) -> DataFrame:
    """Match municipality texts that denote the same place across the three tables.

    Each distinct (province, municipality text) is split into its code and name.
    A coded text's place is its code.  A text without a code is matched to the code
    whose coded texts, in the same province (compared caseless and space-normalised),
    carry the same name once case, accents, Unicode form and spacing are ignored -
    provided exactly one code does; otherwise it stays unmatched (``ambiguous`` when
    several codes share the name).  The canonical text of a code is its most
    frequent NFC spelling.  Columns: provincia_key, municipio, code, canonical,
    method ('code', 'name', 'ambiguous', 'unmatched'), lines.
    """
    cols = ["provincia", "municipio"]
    tables = ["census_rows", "census_revisions", "census_keyed"]
    texts = None
    for t in tables:
        part = census_table(spark, root, t).select(*cols)
        texts = part if texts is None else texts.unionByName(part)
    distinct = (
        texts.filter(F.col("municipio").isNotNull())
        .groupBy("provincia", "municipio")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("provincia_key", case_fold(normalize_name("provincia")))
        .groupBy("provincia_key", "municipio")
        .agg(F.sum("lines").cast("bigint").alias("lines"))
        .withColumn("_t", nfc("municipio"))
        .withColumn("_code", F.regexp_extract("_t", r"^\s*([0-9]+) ", 1))
        .withColumn("_name", F.when(F.col("_code") != "", F.regexp_replace("_t", r"^\s*[0-9]+ ", "")).otherwise(F.col("_t")))
        .withColumn("_key", match_key("_name"))
    )
    coded = distinct.filter(F.col("_code") != "")
    by_name = coded.groupBy("provincia_key", "_key").agg(
        F.countDistinct("_code").alias("_codes"), F.min("_code").alias("_only")
    )
    spelling = (
        coded.groupBy("_code", normalize_name("_t").alias("_spelling"))
        .agg(F.sum("lines").alias("_n"))
        .groupBy("_code")
        .agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_spelling").alias("s"))).alias("_best"))
        .select(F.col("_code").alias("_c"), F.col("_best.s").alias("canonical"))
    )
    named = distinct.join(by_name, ["provincia_key", "_key"], "left")
    code = F.when(F.col("_code") != "", F.col("_code")).when(F.col("_codes") == 1, F.col("_only"))
    method = (
        F.when(F.col("_code") != "", F.lit("code"))
        .when(F.col("_codes") == 1, F.lit("name"))
        .when(F.col("_codes") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("unmatched"))
    )
    matched = named.select("provincia_key", "municipio", code.alias("code"), method.alias("method"), "lines")
    return matched.join(spelling, matched["code"] == spelling["_c"], "left").select(
        "provincia_key", "municipio", "code", "canonical", "method", "lines"
    )


def sex_split_raking(spark: SparkSession, root: str, checkpoint_every: int = 4, tolerance: float = 1e-6) -> DataFrame:
    """Rake men and women per municipality to both-sexes totals and province totals.

    Iterative proportional fitting on the municipality x sex table of each file and
    province: alternately scale each sex across the province to its target, and each
    municipality's men and women to its both-sexes total.  The province targets split
    the province's summed both-sexes totals in the proportion of its reported men and
    women, so both margins agree.  Missing parts, and parts that are all zero, start
    from that proportion.  Every ``checkpoint_every`` rounds the largest miss of a
    province target, relative to it, is measured; fitting ends once that is within
    ``tolerance`` or has stopped shrinking.  The last step is always the
    municipalities', so they add up and ``province_gap`` says what their province
    still misses.  Municipalities without a both-sexes total come back with NULLs.

    Columns: source_file, provincia, municipio, ambos_sexos, hombres, mujeres
    (reported), hombres_adj, mujeres_adj, row_gap (|adj sum - both sexes|), province_gap.
    """
    wide = sex_wide(census_table(spark, root, "census_rows"), ["source_file", "provincia", "municipio"])
    wide = wide.withColumn("prov", F.struct("source_file", "provincia"))
    usable = F.coalesce(F.col("ambos_sexos") >= 0, F.lit(False))
    total = F.col("ambos_sexos").cast("double")
    both = F.col("hombres").isNotNull() & F.col("mujeres").isNotNull()
    share = wide.where(usable).groupBy("prov").agg(
        F.sum(total).alias("all"), F.sum(F.when(both, F.col("hombres").cast("double"))).alias("h"),
        F.sum(F.when(both, F.col("mujeres").cast("double"))).alias("m"))
    share = share.withColumn("p", F.coalesce(F.try_divide(F.col("h"), F.col("h") + F.col("m")), F.lit(0.5))).select(
        F.col("prov").alias("of"), "p", (F.col("all") * F.col("p")).alias("t_h"), (F.col("all") * (1 - F.col("p"))).alias("t_m"))
    cells = wide.where(usable).join(share, F.col("prov").eqNullSafe(F.col("of"))).drop("of")
    seed = lambda part, p: F.greatest(F.coalesce(F.col(part).cast("double"), total * p), F.lit(0.0))
    cells = cells.withColumns({"h": seed("hombres", F.col("p")), "m": seed("mujeres", 1 - F.col("p"))})
    empty = F.col("h") + F.col("m") == 0
    cells = cells.withColumns({"h": F.when(empty, total * F.col("p")).otherwise(F.col("h")),
                               "m": F.when(empty, total * (1 - F.col("p"))).otherwise(F.col("m"))})

    def with_sums(cells: DataFrame) -> DataFrame:
        sums = cells.groupBy(F.col("prov").alias("of")).agg(F.sum("h").alias("sh"), F.sum("m").alias("sm"))
        return cells.join(sums, F.col("prov").eqNullSafe(F.col("of"))).drop("of")

    miss = F.greatest(F.abs(F.col("sh") - F.col("t_h")), F.abs(F.col("sm") - F.col("t_m")))
    last = float("inf")
    while True:
        for _ in range(checkpoint_every):
            cells = with_sums(cells)
            h = F.coalesce(F.try_divide(F.col("h") * F.col("t_h"), "sh"), F.col("h"))
            m = F.coalesce(F.try_divide(F.col("m") * F.col("t_m"), "sm"), F.col("m"))
            cells = cells.withColumns({"h": h, "m": m}).drop("sh", "sm")
            fit = F.coalesce(F.try_divide(total, F.col("h") + F.col("m")), F.lit(0.0))
            cells = cells.withColumn("fit", fit).withColumns(
                {"h": F.col("h") * F.col("fit"), "m": F.col("m") * F.col("fit")}).drop("fit")
        cells = cells.checkpoint(eager=True)
        gap = with_sums(cells).agg(F.max(miss / F.greatest(F.col("t_h") + F.col("t_m"), F.lit(1.0)))).first()[0] or 0.0
        if gap <= tolerance or gap > 0.9 * last:
            break
        last = gap
    columns = ["source_file", "provincia", "municipio", "ambos_sexos", "hombres", "mujeres"]
    fitted = with_sums(cells).select(*columns, F.col("h").alias("hombres_adj"), F.col("m").alias("mujeres_adj"),
                                     F.abs(F.col("h") + F.col("m") - total).alias("row_gap"), miss.alias("province_gap"))
    none = {c: F.lit(None).cast("double") for c in ("hombres_adj", "mujeres_adj", "row_gap", "province_gap")}
    return fitted.unionByName(wide.where(~usable).select(*columns).withColumns(none))
