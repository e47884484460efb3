"""Jobs that exercise one building block each over the census tables.

They are small on purpose: each shows one reader, writer, projection, join or
aggregation of the library on real tables, so its behaviour can be checked on
its own.  Writers work in a fresh run folder and read their result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.operators.consistency import sex_violations
from tallyloom.operators.diff import aligned_snapshots, diff_summary, differs, prefix_columns
from tallyloom.operators.fields import add_fields, filter_rows
from tallyloom.operators.latest import pick_per_key
from tallyloom.operators.running import running_totals
from tallyloom.plans.loads import DOMAIN, TABLE_COLUMNS, _with_columns, stamp
from tallyloom.plans.sqltext import n_sql
from tallyloom.session import new_run_dir
from tallyloom.sinks.files import EXACT_CSV, export_report, write_file
from tallyloom.sinks.tables import TableStore
from tallyloom.sources.census import FILE_COLUMNS, KEY_COLUMNS, by_sex, census_table, year_lines
from tallyloom.sources.files import scan_file

_Y2024 = "source_file = 'poblacion2024.csv'"


def _lines(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    return year_lines(census_table(spark, root, "census_rows"), year)


# -- readers -------------------------------------------------------------------------

def scan_any_file(spark: SparkSession, root: str) -> DataFrame:
    """A table read through the generic reader (format and options as parameters)."""
    return scan_file(spark, f"{root}/census_revisions.parquet", "parquet", {"mergeSchema": "false"})


SCAN_ANY_FILE_SQL = "SELECT * FROM census_revisions"


def scan_typed_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Typed Parquet read: the keyed table with its date column."""
    return spark.read.parquet(f"{root}/census_keyed.parquet")


SCAN_TYPED_PARQUET_SQL = "SELECT * FROM census_keyed"


def table_read_back(spark: SparkSession, root: str) -> DataFrame:
    """A table's current rows read through the store after a widening append.

    Appended republication rows carry ``source_file``; the table's earlier rows
    read it as NULL (schema merging on read).
    """
    store = TableStore(spark, f"{new_run_dir(spark, 'table-read')}/tables")
    store.adopt("keyed", census_table(spark, root, "census_keyed"))
    rev = by_sex(census_table(spark, root, "census_revisions")).select(*FILE_COLUMNS, "source_file")
    store.append("keyed", rev)
    return _with_columns(store.read("keyed"), TABLE_COLUMNS + ["source_file"], {"load_date": T.DateType()})


TABLE_READ_BACK_SQL = (
    "SELECT provincia, municipio, sexo, total, domain, load_date, quality_flag, NULL AS source_file FROM census_keyed "
    "UNION ALL SELECT provincia, municipio, sexo, total, NULL, NULL, NULL, source_file FROM census_revisions "
    "WHERE sexo <> 'Ambos sexos'"
)


# -- writers -------------------------------------------------------------------------

def overwrite_file(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite replaces a file dataset: 2023 rows written, then 2024 rows over them."""
    path = f"{new_run_dir(spark, 'sink-overwrite')}/latest"
    write_file(stamp(_lines(spark, root, "2023")), path, "json", "overwrite", options={"ignoreNullFields": "false"})
    rows = stamp(_lines(spark, root, "2024"))
    write_file(rows, path, "json", "overwrite", options={"ignoreNullFields": "false"})
    return spark.read.schema(rows.schema).json(path)


OVERWRITE_FILE_SQL = (
    "SELECT provincia, municipio, sexo, total, 'demography' AS domain, current_date AS load_date "
    f"FROM census_rows WHERE {_Y2024}"
)


def append_file(spark: SparkSession, root: str) -> DataFrame:
    """Append adds to a file dataset: writing the same rows twice doubles them."""
    path = f"{new_run_dir(spark, 'sink-append')}/history"
    rows = _lines(spark, root)
    for _ in range(2):
        write_file(rows, path, "parquet", "append")
    return spark.read.parquet(path)


APPEND_FILE_SQL = (
    f"SELECT provincia, municipio, sexo, total FROM census_rows WHERE {_Y2024} "
    f"UNION ALL SELECT provincia, municipio, sexo, total FROM census_rows WHERE {_Y2024}"
)


def partitioned_file(spark: SparkSession, root: str) -> DataFrame:
    """All lines written partitioned by file, then one partition read back (pruned)."""
    path = f"{new_run_dir(spark, 'sink-partitioned')}/lines"
    lines = census_table(spark, root, "census_rows").select(*FILE_COLUMNS, "source_file")
    write_file(lines, path, "parquet", "errorifexists", partition_by="source_file")
    return spark.read.parquet(path).filter(F.col("source_file") == "poblacion2024.csv")


PARTITIONED_FILE_SQL = f"SELECT provincia, municipio, sexo, total, source_file FROM census_rows WHERE {_Y2024}"


def report_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """A ';' CSV report with header of a check's offending rows, read back."""
    path = f"{new_run_dir(spark, 'report')}/violations"
    offenders = sex_violations(_lines(spark, root))
    export_report(offenders, path)
    reader = spark.read.schema(offenders.schema).option("header", "true").option("sep", ";")
    for k, v in EXACT_CSV.items():
        reader = reader.option(k, v)
    return reader.csv(path)


# -- projections, filters, joins -----------------------------------------------------------

def by_sex_filter(spark: SparkSession, root: str) -> DataFrame:
    """A SQL predicate from a document: rows where ``sexo != 'Ambos sexos'`` is TRUE."""
    return filter_rows(stamp(_lines(spark, root)), "sexo != 'Ambos sexos'")


BY_SEX_FILTER_SQL = (
    "SELECT provincia, municipio, sexo, total, 'demography' AS domain, current_date AS load_date "
    f"FROM census_rows WHERE {_Y2024} AND sexo <> 'Ambos sexos'"
)


def old_side_projection(spark: SparkSession, root: str) -> DataFrame:
    """The old snapshot's columns projected as ``old_*``."""
    return prefix_columns(_lines(spark, root), FILE_COLUMNS, "old_")


OLD_SIDE_PROJECTION_SQL = (
    "SELECT provincia AS old_provincia, municipio AS old_municipio, sexo AS old_sexo, total AS old_total "
    f"FROM census_rows WHERE {_Y2024}"
)


def _old_new(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _lines(spark, root), census_table(spark, root, "census_revisions").select(*FILE_COLUMNS)


def aligned_revision(spark: SparkSession, root: str) -> DataFrame:
    """Full outer alignment of the 2024 file and its republication on the key."""
    old, new = _old_new(spark, root)
    return aligned_snapshots(old, new, KEY_COLUMNS)


ALIGNED_REVISION_SQL = (
    "SELECT o.provincia AS old_provincia, o.municipio AS old_municipio, o.sexo AS old_sexo, o.total AS old_total, "
    "n.provincia AS new_provincia, n.municipio AS new_municipio, n.sexo AS new_sexo, n.total AS new_total "
    f"FROM (SELECT * FROM census_rows WHERE {_Y2024}) o FULL OUTER JOIN census_revisions n "
    "ON o.provincia = n.provincia AND o.municipio = n.municipio AND o.sexo = n.sexo"
)


def changed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every key pairing of the two snapshots with whether a value changed (NULL equal to NULL)."""
    pairs = aligned_revision(spark, root).filter(F.col("old_provincia").isNotNull() & F.col("new_provincia").isNotNull())
    return pairs.withColumn("changed", differs(F.struct(F.col("old_total").alias("total")), F.struct(F.col("new_total").alias("total")), ["total"]))


CHANGED_PAIRS_SQL = (
    "SELECT o.provincia AS old_provincia, o.municipio AS old_municipio, o.sexo AS old_sexo, o.total AS old_total, "
    "n.provincia AS new_provincia, n.municipio AS new_municipio, n.sexo AS new_sexo, n.total AS new_total, "
    "o.total IS DISTINCT FROM n.total AS changed "
    f"FROM (SELECT * FROM census_rows WHERE {_Y2024}) o JOIN census_revisions n "
    "ON o.provincia = n.provincia AND o.municipio = n.municipio AND o.sexo = n.sexo"
)


def merge_match(spark: SparkSession, root: str) -> DataFrame:
    """How an upsert would split rows: matched target rows, target-only rows, source-only rows.

    Target: the keyed table; source: the 2024 by-sex lines, newest per key.  Keys
    match with ``=``; a NULL key part never matches.  Columns: the key and ``side``.
    """
    target = census_table(spark, root, "census_keyed").select(*KEY_COLUMNS)
    source = pick_per_key(
        by_sex(census_table(spark, root, "census_rows").filter(F.col("source_file") == "poblacion2024.csv")),
        KEY_COLUMNS, ["ingested_at", "row_id"],
    ).select(*KEY_COLUMNS)
    s_keys = source.filter(F.col("provincia").isNotNull() & F.col("municipio").isNotNull() & F.col("sexo").isNotNull())
    s_keys = s_keys.select(*[F.col(k).alias("_s_" + k) for k in KEY_COLUMNS]).distinct().withColumn("_hit", F.lit(True))
    cond = [target[k] == s_keys["_s_" + k] for k in KEY_COLUMNS]
    targets = target.join(s_keys, cond, "left").select(
        *KEY_COLUMNS, F.when(F.col("_hit"), F.lit("matched")).otherwise(F.lit("target_only")).alias("side")
    )
    t_keys = target.select(*[F.col(k).alias("_t_" + k) for k in KEY_COLUMNS])
    inserts = source.join(t_keys, [source[k] == t_keys["_t_" + k] for k in KEY_COLUMNS], "left_anti").select(
        *KEY_COLUMNS, F.lit("source_only").alias("side")
    )
    return targets.unionByName(inserts)


MERGE_MATCH_SQL = (
    "WITH s AS (SELECT provincia, municipio, sexo FROM (SELECT *, row_number() OVER (PARTITION BY provincia, municipio, "
    f"sexo ORDER BY ingested_at DESC, row_id DESC) AS rn FROM census_rows WHERE {_Y2024} AND sexo <> 'Ambos sexos' "
    "AND provincia IS NOT NULL AND municipio IS NOT NULL) x WHERE rn = 1 UNION ALL SELECT provincia, municipio, sexo "
    f"FROM census_rows WHERE {_Y2024} AND sexo <> 'Ambos sexos' AND (provincia IS NULL OR municipio IS NULL)) "
    "SELECT t.provincia, t.municipio, t.sexo, CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.provincia = t.provincia AND "
    "s.municipio = t.municipio AND s.sexo = t.sexo) THEN 'matched' ELSE 'target_only' END AS side FROM census_keyed t "
    "UNION ALL SELECT provincia, municipio, sexo, 'source_only' FROM s WHERE NOT EXISTS (SELECT 1 FROM census_keyed t "
    "WHERE s.provincia = t.provincia AND s.municipio = t.municipio AND s.sexo = t.sexo)"
)


# -- aggregates and fields ---------------------------------------------------------------

def offending_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many rows each check offends with: 2024 consistency and 2024 revision diff."""
    old, new = _old_new(spark, root)
    v = sex_violations(old).agg(F.count(F.lit(1)).alias("rows")).select(F.lit("sex_consistency").alias("check"), "rows")
    d = diff_summary(old, new, KEY_COLUMNS).agg(F.sum("count").cast("bigint").alias("rows")).select(
        F.lit("revision_diff").alias("check"), F.coalesce("rows", F.lit(0)).alias("rows")
    )
    return v.unionByName(d)


def literal_field(spark: SparkSession, root: str) -> DataFrame:
    """A constant field from a document: ``domain = 'demography'``."""
    return add_fields(_lines(spark, root), [("domain", f"'{DOMAIN}'")])


LITERAL_FIELD_SQL = f"SELECT provincia, municipio, sexo, total, 'demography' AS domain FROM census_rows WHERE {_Y2024}"


def load_date_field(spark: SparkSession, root: str) -> DataFrame:
    """The processing date stamped on every row: ``load_date = current_date()``."""
    return add_fields(_lines(spark, root), [("load_date", "current_date()")])


LOAD_DATE_FIELD_SQL = f"SELECT provincia, municipio, sexo, total, current_date AS load_date FROM census_rows WHERE {_Y2024}"


def window_fields(spark: SparkSession, root: str) -> DataFrame:
    """Ranks and running sums within province and sex, worked out by ranges so that no province is one task's work.

    ``rank_in_prov`` ranks cleaned totals within province and sex; ``prov_total``
    sums them over the same window; ``running`` is a framed running sum in
    descending order of total (ties by municipality).
    """
    lines = add_fields(_lines(spark, root), [("total_num", parse_grouped_int("total"))])
    order = [F.desc_nulls_last("total_num"), F.asc_nulls_first("municipio"), F.asc_nulls_first("total")]
    summed = running_totals(lines, ["provincia", "sexo"], order, {"running": F.col("total_num")})
    equal = F.struct("provincia", "sexo", "total_num")
    ranks = summed.groupBy(equal.alias("equal")).agg(F.min("place").cast("int").alias("rank_in_prov"))
    return summed.withColumn("equal", equal).join(ranks, "equal").select(
        *FILE_COLUMNS, "total_num", "rank_in_prov", F.col("running_whole").alias("prov_total"), "running")


WINDOW_FIELDS_SQL = (
    "SELECT provincia, municipio, sexo, total, total_num, "
    "CAST(rank() OVER (PARTITION BY provincia, sexo ORDER BY total_num DESC NULLS LAST) AS INTEGER) AS rank_in_prov, "
    "CAST(sum(total_num) OVER (PARTITION BY provincia, sexo) AS BIGINT) AS prov_total, "
    "CAST(sum(total_num) OVER (PARTITION BY provincia, sexo ORDER BY total_num DESC NULLS LAST, "
    "municipio COLLATE \"C\" ASC NULLS FIRST, total COLLATE \"C\" ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running "
    f"FROM (SELECT *, {n_sql('total')} AS total_num FROM census_rows WHERE {_Y2024}) x"
)
