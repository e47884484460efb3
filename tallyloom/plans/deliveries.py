"""Reports on delivered lines: repeats, late deliveries, parsing, labels and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.keys import all_not_null
from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.functions.text import case_fold, collapse_space, nfc, normalize_name, strip_space
from tallyloom.operators.latest import first_and_current, pick_per_key
from tallyloom.plans.consistency import CURRENT_LINES_SQL
from tallyloom.plans.sqltext import n_sql
from tallyloom.session import new_run_dir
from tallyloom.sources.census import BOTH_SEXES, FILE_COLUMNS, MEN, WOMEN, census_table
from tallyloom.sources.deliveries import read_deliveries

LINE_KEY = ["source_file", "provincia", "municipio", "sexo"]
KNOWN_LABELS = [BOTH_SEXES, MEN, WOMEN]
# A line is late when it lands more than this many seconds (30 days) after its file first landed.
LATE_AFTER_SECONDS = 30 * 86400


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return census_table(spark, root, "census_rows")


def census_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every yearly file reduced to its current line per key (late re-deliveries win)."""
    return pick_per_key(_rows(spark, root), ["source_file", "provincia", "municipio", "sexo"], ["ingested_at", "row_id"])


CENSUS_CURRENT_ROWS_SQL = CURRENT_LINES_SQL


def province_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned population per file, province and known sex label, on current lines.

    ``population`` sums the totals that read as numbers (NULL if none);
    ``unparsed`` counts the lines whose total does not.
    """
    current = pick_per_key(_rows(spark, root), LINE_KEY, ["ingested_at", "row_id"], keep_null_keys=False)
    n = parse_grouped_int("total")
    return (
        current.filter(F.col("sexo").isin(*KNOWN_LABELS))
        .groupBy("source_file", "provincia", "sexo")
        .agg(
            F.try_sum(n).alias("population"),
            F.count(F.when(n.isNull(), F.lit(1))).alias("unparsed"),
        )
    )


PROVINCE_YEAR_TOTALS_SQL = (
    f"SELECT source_file, provincia, sexo, CAST(SUM({n_sql('total')}) AS BIGINT) AS population, "
    f"COUNT(*) FILTER (WHERE {n_sql('total')} IS NULL) AS unparsed FROM ("
    "SELECT *, row_number() OVER (PARTITION BY source_file, provincia, municipio, sexo "
    "ORDER BY ingested_at DESC, row_id DESC) AS rn FROM census_rows "
    "WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL) t "
    "WHERE rn = 1 AND sexo IN ('Ambos sexos', 'Hombres', 'Mujeres') GROUP BY 1, 2, 3"
)


def late_correction_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose current line's total differs from the first delivered one."""
    ends = first_and_current(_rows(spark, root), LINE_KEY, ["ingested_at", "row_id"], ["total"])
    return ends.filter(~F.col("first_total").eqNullSafe(F.col("current_total"))).select(
        *LINE_KEY,
        "first_total",
        "current_total",
        F.col("first_ingested_at").alias("first_at"),
        F.col("current_ingested_at").alias("current_at"),
    )


LATE_CORRECTION_CHANGES_SQL = (
    "SELECT f.source_file, f.provincia, f.municipio, f.sexo, f.total AS first_total, c.total AS current_total, "
    "f.ingested_at AS first_at, c.ingested_at AS current_at FROM "
    "(SELECT *, row_number() OVER (PARTITION BY source_file, provincia, municipio, sexo ORDER BY ingested_at, row_id) AS rn "
    "FROM census_rows WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL) f JOIN "
    "(SELECT *, row_number() OVER (PARTITION BY source_file, provincia, municipio, sexo ORDER BY ingested_at DESC, row_id DESC) AS rn "
    "FROM census_rows WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL) c "
    "ON f.source_file = c.source_file AND f.provincia = c.provincia AND f.municipio = c.municipio AND f.sexo = c.sexo "
    "WHERE f.rn = 1 AND c.rn = 1 AND f.total IS DISTINCT FROM c.total"
)


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines that landed more than 30 days after their file first landed.

    The first landing per file is a tiny aggregate joined back on the file name;
    Spark's adaptive execution broadcasts it once its real size is known.
    """
    rows = _rows(spark, root)
    first = rows.groupBy("source_file").agg(F.min("ingested_at").alias("_first"))
    lag = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("ingested_at"))
    return (
        rows.select("row_id", "source_file", "ingested_at")
        .join(first, "source_file")
        .filter(lag > F.lit(LATE_AFTER_SECONDS * 1_000_000))
        .select("row_id", "source_file", "ingested_at", F.floor(lag / F.lit(86_400_000_000)).cast("int").alias("lag_days"))
    )


LATE_ROW_REPORT_SQL = (
    "SELECT row_id, r.source_file, ingested_at, "
    "CAST(floor(date_diff('microsecond', f, ingested_at) / 86400000000) AS INTEGER) AS lag_days "
    "FROM census_rows r JOIN (SELECT source_file, MIN(ingested_at) AS f FROM census_rows GROUP BY 1) m "
    "ON r.source_file = m.source_file WHERE date_diff('microsecond', f, ingested_at) > 2592000000000"
)


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Line contents delivered two or more times within the same file."""
    cols = ["source_file"] + FILE_COLUMNS
    # Counting hashes takes a fraction of the memory of counting texts; only lines with a repeated one can have copies.
    lines = _rows(spark, root).withColumn("_hash", F.xxhash64(*cols))
    repeated = lines.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    return (
        lines.join(repeated, "_hash", "left_semi")
        .groupBy(*cols)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter(F.col("copies") >= 2)
    )


DUPLICATE_LINE_REPORT_SQL = (
    "SELECT source_file, provincia, municipio, sexo, total, COUNT(*) AS copies, "
    "MIN(ingested_at) AS first_ingested_at, MAX(ingested_at) AS last_ingested_at "
    "FROM census_rows GROUP BY ALL HAVING COUNT(*) >= 2"
)


def conflicting_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys carrying two or more different totals within the same file.

    Counted in two aggregations: lines per (key, total), then per key; the second
    only sees distinct totals, so repeated lines never pile up in one group.
    """
    per_total = (
        _rows(spark, root)
        .filter(all_not_null(LINE_KEY))
        .groupBy(*LINE_KEY, "total")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_total.groupBy(*LINE_KEY)
        .agg(
            F.sum("_n").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("distinct_totals"),
            F.array_sort(F.collect_list("total")).alias("totals"),
        )
        .filter(F.col("distinct_totals") >= 2)
    )


CONFLICTING_KEY_REPORT_SQL = (
    "SELECT source_file, provincia, municipio, sexo, COUNT(*) AS lines, "
    "COUNT(DISTINCT total) + MAX(CASE WHEN total IS NULL THEN 1 ELSE 0 END) AS distinct_totals, "
    "list_sort(list_distinct(list(total))) AS totals FROM census_rows "
    "WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND sexo IS NOT NULL GROUP BY 1, 2, 3, 4 "
    "HAVING COUNT(DISTINCT total) + MAX(CASE WHEN total IS NULL THEN 1 ELSE 0 END) >= 2"
)


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct keys per file and landing day (date as stored, no zone shift)."""
    per_key = (
        _rows(spark, root)
        .withColumn("day", F.to_date("ingested_at"))
        .groupBy("source_file", "day", "provincia", "municipio", "sexo")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_key.groupBy("source_file", "day").agg(
        F.sum("_n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("distinct_keys")
    )


FILE_ROW_COUNTS_SQL = (
    "SELECT source_file, CAST(ingested_at AS DATE) AS day, COUNT(*) AS lines, "
    "COUNT(DISTINCT (provincia, municipio, sexo)) AS distinct_keys FROM census_rows GROUP BY 1, 2"
)


def total_text_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered total next to its 64-bit reading (NULL when not a clean number)."""
    return _rows(spark, root).select("row_id", "total", parse_grouped_int("total").alias("total_num"))


TOTAL_TEXT_PARSE_SQL = f"SELECT row_id, total, {n_sql('total')} AS total_num FROM census_rows"


def total_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Distinct present total texts that do not read as numbers, with lines per file."""
    return (
        _rows(spark, root)
        .filter(F.col("total").isNotNull() & parse_grouped_int("total").isNull())
        .groupBy("source_file", "total")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


TOTAL_PARSE_FAILURES_SQL = (
    f"SELECT source_file, total, COUNT(*) AS lines FROM census_rows WHERE total IS NOT NULL "
    f"AND {n_sql('total')} IS NULL GROUP BY 1, 2"
)


def sex_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every sex label spelling per file, and whether it is one the checks recognise."""
    return (
        _rows(spark, root)
        .groupBy("source_file", "sexo")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("known", F.coalesce(F.col("sexo").isin(*KNOWN_LABELS), F.lit(False)))
    )


SEX_LABEL_AUDIT_SQL = (
    "SELECT source_file, sexo, COUNT(*) AS lines, "
    "COALESCE(sexo IN ('Ambos sexos', 'Hombres', 'Mujeres'), false) AS known FROM census_rows GROUP BY 1, 2"
)


def canonical_spellings(values: DataFrame, column: str) -> DataFrame:
    """Most frequent normalised spelling per case-folded form of ``column``.

    Returns (``_fold``, ``_canonical``); ties go to the smallest text in code-point
    order.  Built from per-spelling counts, so its size is the number of distinct
    spellings, never the number of lines.
    """
    norm = normalize_name(F.col(column))
    counts = (
        values.select(norm.alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy("_v")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_fold", case_fold("_v"))
    )
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_v").alias("v")))
    return counts.groupBy("_fold").agg(best.alias("_b")).select("_fold", F.col("_b.v").alias("_canonical"))


def _per_distinct(values: DataFrame, column: str, outputs: dict) -> DataFrame:
    """Evaluate expressions once per distinct value of ``column`` (NULL included).

    Text normalisation calls into ICU; doing it per distinct spelling instead of
    per line turns millions of calls into thousands.  The result is joined back
    on the raw value (NULL-safe); adaptive execution broadcasts it when small.
    """
    distinct = values.select(column).distinct()
    return distinct.select(F.col(column).alias("_raw"), *[e.alias(n) for n, e in outputs.items()])


def census_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Province, municipality and sex text of every line normalised for comparison.

    All three: NFC, trimmed, inner white space collapsed, empty as NULL.  Province
    also takes the letter case of the most frequent spelling of its case-folded
    form; sex maps caseless matches of the three labels to their published form and
    anything else to NULL; municipality keeps its case.  Each distinct raw value is
    normalised once and joined back to the lines.
    """
    rows = _rows(spark, root).select("row_id", "provincia", "municipio", "sexo")
    prov_counts = (
        rows.groupBy("provincia").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_v", normalize_name("provincia"))
        .withColumn("_fold", case_fold("_v"))
    )
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_v").alias("v")))
    canon = (
        prov_counts.filter(F.col("_v").isNotNull())
        .groupBy("_fold", "_v").agg(F.sum("_n").alias("_n"))
        .groupBy("_fold").agg(best.alias("_b"))
        .select("_fold", F.col("_b.v").alias("_canonical"))
    )
    prov_map = prov_counts.join(canon, "_fold", "left").select(F.col("provincia").alias("_raw"), "_canonical")
    sex_fold = case_fold(normalize_name("sexo"))
    sex_map = _per_distinct(rows, "sexo", {
        "_sexo": F.when(sex_fold == F.lit("ambos sexos"), F.lit(BOTH_SEXES))
        .when(sex_fold == F.lit("hombres"), F.lit(MEN))
        .when(sex_fold == F.lit("mujeres"), F.lit(WOMEN))
    })
    muni_map = _per_distinct(rows, "municipio", {"_municipio": normalize_name("municipio")})
    out = rows
    for raw, mapping in (("provincia", prov_map), ("municipio", muni_map), ("sexo", sex_map)):
        out = out.join(mapping, out[raw].eqNullSafe(mapping["_raw"]), "left").drop("_raw")
    return out.select(
        "row_id", F.col("_canonical").alias("provincia"), F.col("_municipio").alias("municipio"),
        F.col("_sexo").alias("sexo"),
    )


def null_key_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Split lines into loadable ones and a quarantine of lines missing a key part.

    A part is missing when NULL or empty after trimming; the reason names the first
    missing part (province, then municipality, then sex).  Both sets are written as
    separate Parquet outputs under ``out_dir`` and the quarantine is returned.
    """
    out = out_dir or new_run_dir(spark, "null-key-quarantine")
    rows = _rows(spark, root)
    missing = [(c, F.coalesce(strip_space(F.col(c)) == F.lit(""), F.lit(True))) for c in ["provincia", "municipio", "sexo"]]
    reason = F.when(missing[0][1], F.lit("provincia")).when(missing[1][1], F.lit("municipio")).when(
        missing[2][1], F.lit("sexo")
    )
    tagged = rows.withColumn("_reason", reason)
    tagged.filter(F.col("_reason").isNull()).drop("_reason").write.parquet(f"{out}/loadable")
    tagged.filter(F.col("_reason").isNotNull()).select(
        "row_id", "source_file", F.col("_reason").alias("reason")
    ).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


NULL_KEY_QUARANTINE_SQL = (
    "SELECT row_id, source_file, CASE "
    "WHEN provincia IS NULL OR regexp_replace(provincia, '^\\s+|\\s+$', '', 'g') = '' THEN 'provincia' "
    "WHEN municipio IS NULL OR regexp_replace(municipio, '^\\s+|\\s+$', '', 'g') = '' THEN 'municipio' "
    "ELSE 'sexo' END AS reason FROM census_rows WHERE "
    "provincia IS NULL OR regexp_replace(provincia, '^\\s+|\\s+$', '', 'g') = '' OR "
    "municipio IS NULL OR regexp_replace(municipio, '^\\s+|\\s+$', '', 'g') = '' OR "
    "sexo IS NULL OR regexp_replace(sexo, '^\\s+|\\s+$', '', 'g') = ''"
)


def unicode_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Province and municipality spellings that differ only by Unicode form, case or spacing.

    Counts lines per raw value over the three census tables first, so the folding
    and the grouping by folded form run over distinct spellings only.
    """
    tables = [census_table(spark, root, t) for t in ("census_rows", "census_revisions", "census_keyed")]
    values = None
    for t in tables:
        part = t.select(
            F.explode(
                F.array(
                    F.struct(F.lit("provincia").alias("column"), F.col("provincia").alias("raw")),
                    F.struct(F.lit("municipio").alias("column"), F.col("municipio").alias("raw")),
                )
            ).alias("v")
        ).select("v.column", "v.raw")
        values = part if values is None else values.unionByName(part)
    counts = (
        values.filter(F.col("raw").isNotNull())
        .groupBy("column", "raw")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("folded", case_fold(collapse_space(nfc("raw"))))
    )
    spread = counts.groupBy("column", "folded").agg(F.count(F.lit(1)).alias("_raws")).filter(F.col("_raws") >= 2)
    return counts.join(spread, ["column", "folded"]).select("column", "folded", "raw", "lines")


def municipality_code_split(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct municipality text split into its numeric code and its name.

    The code is the leading run of ASCII digits when a space follows it (after NFC);
    the name is the rest after that space, or the whole trimmed text without a code.
    """
    counts = (
        _rows(spark, root)
        .filter(F.col("municipio").isNotNull())
        .groupBy("municipio")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    split = counts.withColumn("_t", nfc("municipio")).withColumn("_c", F.regexp_extract("_t", r"^([0-9]+) ", 1))
    has_code = F.col("_c") != F.lit("")
    return split.select(
        "municipio",
        F.when(has_code, F.col("_c")).alias("code"),
        F.when(has_code, F.expr("substring(_t, length(_c) + 2)")).otherwise(strip_space("_t")).alias("name"),
        "lines",
    )


MUNICIPALITY_CODE_SPLIT_SQL = (
    "SELECT municipio, CASE WHEN c <> '' THEN c END AS code, "
    "CASE WHEN c <> '' THEN substr(t, length(c) + 2) ELSE regexp_replace(t, '^\\s+|\\s+$', '', 'g') END AS name, "
    "lines FROM (SELECT municipio, nfc_normalize(municipio) AS t, "
    "regexp_extract(nfc_normalize(municipio), '^([0-9]+) ', 1) AS c, COUNT(*) AS lines "
    "FROM census_rows WHERE municipio IS NOT NULL GROUP BY municipio) m"
)


def _line_hash():
    parts = []
    for c in FILE_COLUMNS:
        parts += [F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))]
    return F.xxhash64(*parts)


def snapshot_fingerprints(snapshots: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Order-free 64-bit fingerprint of each snapshot's multiset of lines.

    Each distinct line hashes to 64 bits (NULL marked apart from any text); the
    snapshot's fingerprint mixes the exact (decimal, never wrapping) sums of the
    low and high 32-bit halves, weighted by each line's count, with the line count.
    Equal multisets always agree; any change of a value or a count changes the sums.
    """
    per_line = snapshots.groupBy(file_col, *FILE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    h = _line_hash()
    lo = h.bitwiseAND(F.lit(0xFFFFFFFF)).cast("decimal(20,0)")
    hi = F.shiftrightunsigned(h, 32).cast("decimal(20,0)")
    n = F.col("_n").cast("decimal(20,0)")
    sums = per_line.groupBy(file_col).agg(
        F.sum("_n").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(lo * n).alias("_lo"),
        F.sum(hi * n).alias("_hi"),
    )
    return sums.select(
        file_col,
        "line_count",
        "distinct_lines",
        F.xxhash64(F.col("_lo").cast("string"), F.col("_hi").cast("string"), F.col("line_count")).alias("fingerprint"),
    )


def snapshot_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every delivered file of both line tables."""
    cols = ["source_file"] + FILE_COLUMNS
    lines = _rows(spark, root).select(*cols).unionByName(census_table(spark, root, "census_revisions").select(*cols))
    return snapshot_fingerprints(lines)


def raw_delivery_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the yearly files in ``folder``, whatever the order of their columns.

    Lines with too few or too many fields come back whole in ``raw``.  The files are
    read once; what they hold is written to the folders ``ragged=false`` and
    ``ragged=true``, the second being the quarantine.
    """
    lines = read_deliveries(spark, folder, FILE_COLUMNS)
    out = f"{new_run_dir(spark, 'raw-delivery-intake')}/lines"
    lines.withColumn("ragged", F.col("raw").isNotNull()).write.partitionBy("ragged").parquet(out)
    return spark.read.schema(lines.schema).parquet(out).drop("ragged")


def clean_population_release(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row for each municipality and yearly file, with what can be told of its population.

    Spellings of a label or municipality are joined, the newest number of each label
    counts, and one that is missing is derived from the other two.  ``status`` is
    ``delivered``, ``derived``, ``conflict`` (the numbers don't add up) or ``incomplete``.
    Lines without a code, a known label or a number are set aside whole in ``set_aside``
    under ``out_dir``, next to the clean table.
    """
    out, rows = out_dir or new_run_dir(spark, "clean-population-release"), _rows(spark, root)
    clean, space = normalize_name("municipio"), F.instr(F.col("_clean"), " ")
    code = F.when(space > 0, F.substring(F.col("_clean"), F.lit(1), space - 1)).otherwise(F.col("_clean"))
    towns = rows.select("municipio").distinct().withColumn("_clean", clean).select(
        F.struct("municipio").alias("_town"), F.when(code.rlike("^[0-9]{10}$"), code).alias("code"),
        F.when(space > 0, F.nullif(F.substring(F.col("_clean"), space + 1, F.length("_clean")), F.lit(""))).alias("name"))
    folded, labels = case_fold(normalize_name("sexo")), {BOTH_SEXES: "ambos_sexos", MEN: "hombres", WOMEN: "mujeres"}
    label = F.coalesce(*[F.when(folded == text.lower(), F.lit(column)) for text, column in labels.items()])
    sexes = rows.select("sexo").distinct().select(F.struct("sexo").alias("_sex"), label.alias("label"))
    number = parse_grouped_int("total")
    # A struct of NULL equals itself, so lines without a text find its row too.
    read = rows.withColumns({"_town": F.struct("municipio"), "_sex": F.struct("sexo"), "number": F.when(number >= 0, number)}).join(
        towns, "_town").join(sexes, "_sex")
    whole = F.col("code").isNotNull() & F.col("label").isNotNull() & F.col("number").isNotNull()
    read.where(~whole).select(*rows.columns).write.parquet(f"{out}/set_aside")

    newest = lambda c: F.max(F.when(F.col("label") == c, F.struct("ingested_at", "row_id", "number")))["number"].alias(c)
    numbers = read.where(whole).groupBy("source_file", "code").agg(*map(newest, labels.values()))
    all_, men, women = (F.col(c) for c in labels.values())
    known = sum((F.col(c).isNotNull().cast("int") for c in labels.values()), F.lit(0))
    fits = lambda value: F.when(value >= 0, value)
    derived = {"ambos_sexos": F.try_add(men, women), "hombres": fits(all_ - women), "mujeres": fits(all_ - men)}
    filled = numbers.select("source_file", "code", known.alias("known"), *[
        F.when(known == 2, F.coalesce(F.col(c), value)).otherwise(F.col(c)).alias(c) for c, value in derived.items()])
    complete = all_.isNotNull() & men.isNotNull() & women.isNotNull()
    status = F.when(~complete, "incomplete").when(F.col("known") == 2, "derived").when(
        F.coalesce(F.try_add(men, women) == all_, F.lit(False)), "delivered").otherwise("conflict")

    # Texts are counted before they are joined: places are few beside the lines that name them.
    places = rows.groupBy("municipio", "provincia").agg(F.count(F.lit(1)).alias("lines"))
    coded = places.withColumn("_town", F.struct("municipio")).join(towns.where(F.col("code").isNotNull()), "_town")
    provinces = rows.select("provincia").distinct().select(F.struct("provincia").alias("_province"), normalize_name("provincia").alias("province"))
    names = _most_frequent(coded, "name").join(_most_frequent(
        coded.withColumn("_province", F.struct("provincia")).join(provinces, "_province"), "province"), "code", "full")
    released = filled.join(names, "code", "left").select(
        "source_file", "code", F.col("province").alias("provincia"), "name", *labels.values(), status.alias("status"))
    released.write.parquet(f"{out}/population")
    return spark.read.schema(released.schema).parquet(f"{out}/population")


def _most_frequent(rows: DataFrame, column: str) -> DataFrame:
    """Each code's most frequent text in ``column`` by ``lines``; the smallest of equally frequent ones."""
    counts = rows.where(F.col(column).isNotNull()).groupBy("code", column).agg((-F.sum("lines")).alias("n"))
    return counts.groupBy("code").agg(F.min(F.struct("n", column))[column].alias(column))


_CLEAN_SQL = "nullif(regexp_replace(regexp_replace(nfc_normalize({0}), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'), '')"
_LATEST_SQL = "arg_max(n, (ingested_at, row_id)) FILTER (WHERE label = '{}') AS {}"
CLEAN_POPULATION_RELEASE_SQL = (
    f"WITH l AS (SELECT *, {_CLEAN_SQL.format('municipio')} AS m, {_CLEAN_SQL.format('provincia')} AS p, "
    f"lower({_CLEAN_SQL.format('sexo')}) AS label, {n_sql('total')} AS n FROM census_rows), "
    "c AS (SELECT *, split_part(m, ' ', 1) AS code, nullif(substr(m, length(split_part(m, ' ', 1)) + 2), '') AS name FROM l "
    "WHERE regexp_full_match(split_part(m, ' ', 1), '[0-9]{10}')), "
    "v AS (SELECT source_file, code, " + ", ".join(_LATEST_SQL.format(*x) for x in (("ambos sexos", "a"), ("hombres", "h"), ("mujeres", "w")))
    + " FROM c WHERE n >= 0 AND label IN ('ambos sexos', 'hombres', 'mujeres') GROUP BY ALL), "
    "f AS (SELECT *, (a IS NOT NULL)::INT + (h IS NOT NULL)::INT + (w IS NOT NULL)::INT AS k, "
    "COALESCE(a, TRY_CAST(h::HUGEINT + w AS BIGINT)) AS a2, COALESCE(h, CASE WHEN a >= w THEN a - w END) AS h2, "
    "COALESCE(w, CASE WHEN a >= h THEN a - h END) AS w2 FROM v), "
    "names AS (SELECT code, name FROM (SELECT code, name, row_number() OVER (PARTITION BY code ORDER BY COUNT(*) DESC, name) AS r FROM c "
    "WHERE name IS NOT NULL GROUP BY code, name) x WHERE r = 1), "
    "provinces AS (SELECT code, p FROM (SELECT code, p, row_number() OVER (PARTITION BY code ORDER BY COUNT(*) DESC, p) AS r FROM c "
    "WHERE p IS NOT NULL GROUP BY code, p) x WHERE r = 1) "
    "SELECT source_file, f.code, p AS provincia, name, a2 AS ambos_sexos, h2 AS hombres, w2 AS mujeres, "
    "CASE WHEN a2 IS NULL OR h2 IS NULL OR w2 IS NULL THEN 'incomplete' WHEN k = 2 THEN 'derived' "
    "WHEN a2 = h2::HUGEINT + w2 THEN 'delivered' ELSE 'conflict' END AS status "
    "FROM f LEFT JOIN names USING (code) LEFT JOIN provinces USING (code)"
)
