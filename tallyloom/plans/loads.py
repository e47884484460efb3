"""Yearly census loads: dataflow runs, keyed-table writes, replays and restarts.

The yearly dataflow stamps a file's lines with ``domain`` and ``load_date``,
writes a latest JSON copy (overwrite) and a JSON history (append, partitioned by
load date), upserts the by-sex lines into the keyed table on (province,
municipality, sex) and appends them to the raw table.  Delivered files are read
from the ``census_rows`` line table through a landing that serves ``/landing/``
paths; everything written goes to a fresh run folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.keys import any_null
from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.operators.diff import diff_summary
from tallyloom.operators.fields import add_fields, rank_within
from tallyloom.operators.latest import pick_per_key
from tallyloom.operators.merge import MergeConflictError, conflicting_source_keys
from tallyloom.plans.dataflow import DataflowRunner
from tallyloom.plans.document import document_check
from tallyloom.plans.sqltext import n_sql
from tallyloom.session import new_run_dir
from tallyloom.sinks.files import write_file
from tallyloom.sinks.parts import PartedTable, hashed_parts
from tallyloom.sinks.tables import TableStore
from tallyloom.sources.files import fill_placeholders
from tallyloom.sources.census import (
    FILE_COLUMNS,
    KEY_COLUMNS,
    LineTableLanding,
    by_sex,
    census_table,
    year_file_name,
    year_lines,
)

LANDING_PREFIX = "/landing/"
KEYED_TABLE = "census_by_sex"
RAW_TABLE = "census_by_sex_raw"
YEARLY_DOCUMENT = "census-yearly"
CHAINED_DOCUMENT = "census-two-flows"
DOMAIN = "demography"
TABLE_COLUMNS = ["provincia", "municipio", "sexo", "total", "domain", "load_date", "quality_flag"]
STAMPED_COLUMNS = FILE_COLUMNS + ["domain", "load_date"]


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return census_table(spark, root, "census_rows")


def document_text(spark: SparkSession, root: str, name: str) -> str:
    """The text of the submitted document called ``name`` (one small row)."""
    row = census_table(spark, root, "dataflow_docs").filter(F.col("name") == name).orderBy(
        F.col("submitted_at").desc()
    ).select("document").first()
    if row is None:
        raise LookupError(f"no submitted document named {name!r}")
    return row[0]


def stamp(df: DataFrame, load_date=None) -> DataFrame:
    """Add ``domain`` and ``load_date`` (today unless a date column is given)."""
    return add_fields(df, [("domain", F.lit(DOMAIN)), ("load_date", load_date if load_date is not None else F.current_date())])


def _with_columns(df: DataFrame, columns: list[str], types: dict[str, T.DataType] | None = None) -> DataFrame:
    present = {c.lower(): c for c in df.columns}
    types = types or {}
    return df.select(
        *[F.col(present[c.lower()]).alias(c) if c.lower() in present else F.lit(None).cast(types.get(c, T.StringType())).alias(c)
          for c in columns]
    )


def _runner(spark: SparkSession, root: str, run: str, store: TableStore | None = None) -> DataflowRunner:
    landing = LineTableLanding(_rows(spark, root), prefix=LANDING_PREFIX)
    return DataflowRunner(spark, f"{run}/files", store or TableStore(spark, f"{run}/tables"), [landing])


def seeded_store(spark: SparkSession, root: str, run: str, name: str = KEYED_TABLE) -> TableStore:
    store = TableStore(spark, f"{run}/tables")
    store.attach(name, f"{root.rstrip('/')}/census_keyed.parquet")
    return store


def bucketed_table(spark: SparkSession, root: str, run: str, buckets: int = 64) -> PartedTable:
    """The keyed table in buckets by key: an upsert writes only those that its rows fall into."""
    return PartedTable(spark, f"{run}/{KEYED_TABLE}", KEY_COLUMNS, hashed_parts(KEY_COLUMNS, buckets, "total"),
                       base=f"{root.rstrip('/')}/census_keyed.parquet")


# -- reading and stamping --------------------------------------------------------

def census_year_scan(spark: SparkSession, root: str, year: object = "2024",
                     template: str = "poblacion{{ year }}.csv") -> DataFrame:
    """One year's file, chosen by filling the year into the file name template.

    Values stay text.  A year naming no file, or a template with another
    unresolved placeholder, is an error rather than an empty result.
    """
    landing = LineTableLanding(_rows(spark, root))
    return landing.read(fill_placeholders(template, {"year": year}))


CENSUS_YEAR_SCAN_SQL = "SELECT provincia, municipio, sexo, total FROM census_rows WHERE source_file = 'poblacion2024.csv'"


def stamped_fields_chain(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Ordered added fields: later fields see earlier ones; ``total`` is replaced in place."""
    lines = year_lines(_rows(spark, root), year)
    return add_fields(
        lines,
        [
            ("domain", "'demography'"),
            ("total", "regexp_replace(total, '^\\\\s+|\\\\s+$', '')"),
            ("total_num", "try_cast(replace(total, '.', '') AS BIGINT)"),
        ],
    )


STAMPED_FIELDS_CHAIN_SQL = (
    "SELECT provincia, municipio, sexo, t AS total, 'demography' AS domain, "
    "CASE WHEN regexp_full_match(replace(t, '.', ''), '[+-]?[0-9]+') THEN TRY_CAST(replace(t, '.', '') AS BIGINT) END "
    "AS total_num FROM (SELECT *, regexp_replace(total, '^\\s+|\\s+$', '', 'g') AS t FROM census_rows "
    "WHERE source_file = 'poblacion2024.csv') x"
)


def generator_field_explode(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """A generator field: one row per space-separated piece of the municipality text."""
    lines = year_lines(_rows(spark, root), year)
    return add_fields(lines, [("word", "explode(split(municipio, ' ', -1))")])


GENERATOR_FIELD_EXPLODE_SQL = (
    "SELECT provincia, municipio, sexo, total, unnest(string_split(municipio, ' ')) AS word FROM census_rows "
    "WHERE source_file = 'poblacion2024.csv' AND municipio IS NOT NULL"
)


def window_field_rank(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Each line's rank within its province and sex label by cleaned total (largest first)."""
    lines = add_fields(year_lines(_rows(spark, root), year), [("total_num", parse_grouped_int("total"))])
    return rank_within(lines, ["provincia", "sexo"], "total_num", "rank_in_prov")


WINDOW_FIELD_RANK_SQL = (
    "SELECT provincia, municipio, sexo, total, total_num, CAST(rank() OVER (PARTITION BY provincia, sexo "
    "ORDER BY total_num DESC NULLS LAST) AS INTEGER) AS rank_in_prov FROM "
    f"(SELECT *, {n_sql('total')} AS total_num FROM census_rows WHERE source_file = 'poblacion2024.csv') x"
)


def sql_expression_fields(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Every SQL field and filter of all valid submitted documents, evaluated over a yearly file.

    Expressions run as written: casts, string functions, windows, generators.  No
    output is written; a dataflow that reads an earlier one's copy gets its rows.
    Columns: ``doc_id``, ``dataflow``, ``step`` and ``row``, each row of the step as JSON.
    """
    valid = dataflow_document_check(spark, root).filter("valid").select("doc_id")
    runner, steps = _runner(spark, root, new_run_dir(spark, "sql-expression-fields")), None
    for d in census_table(spark, root, "dataflow_docs").join(valid, "doc_id").orderBy("doc_id").toLocalIterator():
        for (flow, step), rows in runner.evaluate(d.document, {"year": year}).items():
            text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
            own = rows.select(F.lit(d.doc_id).alias("doc_id"), F.lit(flow).alias("dataflow"), F.lit(step).alias("step"),
                              text.alias("row"))
            steps = own if steps is None else steps.unionByName(own)
    return steps if steps is not None else spark.createDataFrame([], "doc_id bigint, dataflow string, step string, row string")


# -- dataflow runs ------------------------------------------------------------------

def population_dataflow_run(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Run the yearly census document for one year and return the stamped rows.

    The keyed table starts as ``census_keyed``.  If the upsert finds a repeated
    source key matching the table, that write fails, the table is left as it was
    and the raw append is skipped; the earlier copies stay written.
    """
    run = new_run_dir(spark, "population-dataflow-run")
    store = seeded_store(spark, root, run)
    runner = _runner(spark, root, run, store)
    report = runner.run(document_text(spark, root, YEARLY_DOCUMENT), {"year": year}, on_error="stop")
    _raise_unless_conflict(report)
    flow = next(iter(report.datasets.values()))
    return flow["stamped"].select(*STAMPED_COLUMNS)


def _raise_unless_conflict(report) -> None:
    """Fail if an output failed for any reason but a keyed merge's repeated source keys."""
    failed = [o for o in report.outputs if o.status == "failed" and not o.error.startswith(MergeConflictError.__name__)]
    if failed:
        raise RuntimeError(f"output {failed[0].name!r} failed: {failed[0].error}")


def population_dataflow_run_report(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """What each output of the yearly run did: status and rows written."""
    run = new_run_dir(spark, "population-dataflow-run")
    store = seeded_store(spark, root, run)
    report = _runner(spark, root, run, store).run(
        document_text(spark, root, YEARLY_DOCUMENT), {"year": year}, on_error="stop"
    )
    return _report_frame(spark, report.rows())


_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("dataflow", T.StringType()),
        T.StructField("output_index", T.IntegerType()),
        T.StructField("output", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("save_mode", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _report_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def chained_dataflow_run(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Run a two-dataflow document: the second copies the latest copy the first wrote.

    The keyed tables start absent (the first upsert is a first load).  The first
    dataflow finishes all its outputs before the second starts; the second
    dataflow's copy is read back with the schema it was written with.
    """
    run = new_run_dir(spark, "chained-dataflow-run")
    runner = _runner(spark, root, run)
    report = runner.run(document_text(spark, root, CHAINED_DOCUMENT), {"year": year})
    last_flow = list(report.datasets)[-1]
    copies = [o for o in report.outputs if o.dataflow == last_flow and o.kind == "file" and o.status == "written"]
    if not copies:
        raise RuntimeError(f"dataflow {last_flow!r} wrote no file copy")
    target = copies[-1].target
    return spark.read.schema(runner.written_schema(target)).json(target).select(*STAMPED_COLUMNS)


CHAINED_DATAFLOW_RUN_SQL = (
    "SELECT provincia, municipio, sexo, total, 'demography' AS domain, current_date AS load_date "
    "FROM census_rows WHERE source_file = 'poblacion2024.csv'"
)
POPULATION_DATAFLOW_RUN_SQL = CHAINED_DATAFLOW_RUN_SQL


def dataflow_document_check(spark: SparkSession, root: str) -> DataFrame:
    """Every submitted document checked against the document shape: valid and first problem."""
    docs = census_table(spark, root, "dataflow_docs")
    return docs.select("doc_id", document_check(F.col("document")).alias("c")).select("doc_id", "c.valid", "c.problem")


def dataflow_document_run(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Run every valid submitted document for ``year`` and report each output.

    Each document runs in its own folder and creates its keyed tables; a failing output stops its document only.  Rows: doc_id,
    name, then dataflow, output position and name, kind, target, save mode,
    status, rows written and error.
    """
    checked = dataflow_document_check(spark, root).filter("valid").select("doc_id")
    docs = census_table(spark, root, "dataflow_docs").join(checked, "doc_id").orderBy("doc_id")
    rows = []
    for d in docs.select("doc_id", "name", "document").toLocalIterator():
        run = new_run_dir(spark, f"document-{d.doc_id}")
        runner = _runner(spark, root, run)
        report = runner.run(d.document, {"year": year}, on_error="stop")
        rows += [(d.doc_id, d.name) + r for r in report.rows()]
    fields = [T.StructField("doc_id", T.LongType()), T.StructField("name", T.StringType())]
    return spark.createDataFrame(rows, T.StructType(fields + _REPORT_SCHEMA.fields))


# -- keyed table ---------------------------------------------------------------------

def _by_sex_stamped(spark: SparkSession, root: str, year: object) -> DataFrame:
    return stamp(by_sex(year_lines(_rows(spark, root), year)))


def keyed_table_first_load(spark: SparkSession, root: str, year: object = "2015") -> DataFrame:
    """Create the keyed table from one year's by-sex rows, exactly as delivered.

    The table is written only if it does not exist yet; no key check is made.
    """
    run = new_run_dir(spark, "keyed-first-load")
    store = TableStore(spark, f"{run}/tables")
    store.first_load(KEYED_TABLE, _by_sex_stamped(spark, root, year))
    return store.read(KEYED_TABLE).select(*STAMPED_COLUMNS)


KEYED_TABLE_FIRST_LOAD_SQL = (
    "SELECT provincia, municipio, sexo, total, 'demography' AS domain, current_date AS load_date "
    "FROM census_rows WHERE source_file = 'poblacion2015.csv' AND sexo <> 'Ambos sexos'"
)


def keyed_table_append(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Append one year's by-sex rows to the keyed table without matching keys."""
    run = new_run_dir(spark, "keyed-append")
    store = seeded_store(spark, root, run)
    store.append(KEYED_TABLE, _by_sex_stamped(spark, root, year))
    return _with_columns(store.read(KEYED_TABLE), TABLE_COLUMNS)


KEYED_TABLE_APPEND_SQL = (
    "SELECT provincia, municipio, sexo, total, domain, load_date, quality_flag FROM census_keyed UNION ALL "
    "SELECT provincia, municipio, sexo, total, 'demography', current_date, NULL FROM census_rows "
    "WHERE source_file = 'poblacion2024.csv' AND sexo <> 'Ambos sexos'"
)


def keyed_table_overwrite(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Replace the keyed table with one year's by-sex rows.

    The new rows are written as a new version while the old one stays current, so
    a failed write loses nothing and a reader never sees a half-written table.
    """
    run = new_run_dir(spark, "keyed-overwrite")
    store = seeded_store(spark, root, run)
    store.overwrite(KEYED_TABLE, _by_sex_stamped(spark, root, year))
    return _with_columns(store.read(KEYED_TABLE), TABLE_COLUMNS)


KEYED_TABLE_OVERWRITE_SQL = (
    "SELECT provincia, municipio, sexo, total, 'demography' AS domain, current_date AS load_date, "
    "CAST(NULL AS VARCHAR) AS quality_flag FROM census_rows WHERE source_file = 'poblacion2024.csv' "
    "AND sexo <> 'Ambos sexos'"
)


def _newest_revision(spark: SparkSession, root: str, keep_null_keys: bool = True) -> DataFrame:
    rev = by_sex(census_table(spark, root, "census_revisions"))
    return pick_per_key(rev, KEY_COLUMNS, ["published_at", "row_id"], keep_null_keys=keep_null_keys)


def keyed_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the republication's by-sex rows into the keyed table.

    The source is reduced to the newest publication per key (NULL-key lines all
    stay and are inserted).  Matched rows, every copy, take the source total,
    domain and load date and keep their quality flag; the rest are inserted.
    """
    table = bucketed_table(spark, root, new_run_dir(spark, "keyed-upsert"))
    table.upsert(stamp(_newest_revision(spark, root).select(*FILE_COLUMNS)), unique_source=True)
    return _with_columns(table.read(), TABLE_COLUMNS)


_NEWEST_REVISION_SQL = (
    "(SELECT provincia, municipio, sexo, total, source_file FROM (SELECT *, row_number() OVER (PARTITION BY "
    "provincia, municipio, sexo ORDER BY published_at DESC, row_id DESC) AS rn FROM census_revisions "
    "WHERE sexo <> 'Ambos sexos' AND provincia IS NOT NULL AND municipio IS NOT NULL) r WHERE rn = 1 "
    "UNION ALL SELECT provincia, municipio, sexo, total, source_file FROM census_revisions "
    "WHERE sexo <> 'Ambos sexos' AND (provincia IS NULL OR municipio IS NULL))"
)
KEYED_TABLE_UPSERT_SQL = (
    f"WITH s AS {_NEWEST_REVISION_SQL} "
    "SELECT t.provincia, t.municipio, t.sexo, CASE WHEN s.sexo IS NOT NULL THEN s.total ELSE t.total END AS total, "
    "CASE WHEN s.sexo IS NOT NULL THEN 'demography' ELSE t.domain END AS domain, "
    "CASE WHEN s.sexo IS NOT NULL THEN current_date ELSE t.load_date END AS load_date, t.quality_flag "
    "FROM census_keyed t LEFT JOIN s ON t.provincia = s.provincia AND t.municipio = s.municipio AND t.sexo = s.sexo "
    "UNION ALL SELECT provincia, municipio, sexo, total, 'demography', current_date, NULL FROM s WHERE NOT EXISTS "
    "(SELECT 1 FROM census_keyed t WHERE t.provincia = s.provincia AND t.municipio = s.municipio AND t.sexo = s.sexo)"
)


def keyed_table_schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Upsert rows carrying a column the keyed table lacks (``source_file``), widening it.

    Matched rows take the source total and file and keep the rest; other table
    rows get a NULL file; inserted rows have NULL domain, load date and flag.
    """
    table = bucketed_table(spark, root, new_run_dir(spark, "keyed-schema-evolution"))
    table.upsert(_newest_revision(spark, root).select(*FILE_COLUMNS, "source_file"), unique_source=True)
    return _with_columns(table.read(), TABLE_COLUMNS + ["source_file"], {"load_date": T.DateType()})


KEYED_TABLE_SCHEMA_EVOLUTION_SQL = (
    f"WITH s AS {_NEWEST_REVISION_SQL} "
    "SELECT t.provincia, t.municipio, t.sexo, CASE WHEN s.sexo IS NOT NULL THEN s.total ELSE t.total END AS total, "
    "t.domain, t.load_date, t.quality_flag, s.source_file "
    "FROM census_keyed t LEFT JOIN s ON t.provincia = s.provincia AND t.municipio = s.municipio AND t.sexo = s.sexo "
    "UNION ALL SELECT provincia, municipio, sexo, total, NULL, NULL, NULL, source_file FROM s WHERE NOT EXISTS "
    "(SELECT 1 FROM census_keyed t WHERE t.provincia = s.provincia AND t.municipio = s.municipio AND t.sexo = s.sexo)"
)


def upsert_source_key_check(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Source keys of a yearly upsert that repeat and match the keyed table.

    An empty result means the merge may proceed.
    """
    source = by_sex(year_lines(_rows(spark, root), year))
    return conflicting_source_keys(source, census_table(spark, root, "census_keyed"), KEY_COLUMNS)


UPSERT_SOURCE_KEY_CHECK_SQL = (
    "SELECT s.provincia, s.municipio, s.sexo, s.n AS source_lines, t.n AS target_rows FROM "
    "(SELECT provincia, municipio, sexo, COUNT(*) AS n FROM census_rows WHERE source_file = 'poblacion2024.csv' "
    "AND sexo <> 'Ambos sexos' AND provincia IS NOT NULL AND municipio IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2) s "
    "JOIN (SELECT provincia, municipio, sexo, COUNT(*) AS n FROM census_keyed GROUP BY 1, 2, 3) t "
    "ON s.provincia = t.provincia AND s.municipio = t.municipio AND s.sexo = t.sexo"
)


def upsert_then_diff_check(spark: SparkSession, root: str) -> DataFrame:
    """Verify an upsert: diff the upserted table against its source.

    Only ``ELIMINADO`` rows may remain - table keys the source does not carry.
    """
    run = new_run_dir(spark, "upsert-then-diff")
    keyed = census_table(spark, root, "census_keyed")
    target = pick_per_key(keyed, KEY_COLUMNS, ["load_date", "total", "domain", "quality_flag"], keep_null_keys=False)
    source = _newest_revision(spark, root, keep_null_keys=False).select(*FILE_COLUMNS)
    store = TableStore(spark, f"{run}/tables")
    store.adopt(KEYED_TABLE, target)
    store.upsert(KEYED_TABLE, source, KEY_COLUMNS)
    return diff_summary(store.read(KEYED_TABLE).select(*FILE_COLUMNS), source, KEY_COLUMNS)


UPSERT_THEN_DIFF_CHECK_SQL = (
    "SELECT 'ELIMINADO' AS TIPO_CAMBIO, COUNT(*) AS count FROM (SELECT DISTINCT provincia, municipio, sexo "
    "FROM census_keyed WHERE provincia IS NOT NULL AND municipio IS NOT NULL) t WHERE NOT EXISTS "
    "(SELECT 1 FROM census_revisions r WHERE r.sexo <> 'Ambos sexos' AND r.provincia = t.provincia "
    "AND r.municipio = t.municipio AND r.sexo = t.sexo) HAVING COUNT(*) > 0"
)


# -- replays of requested loads ---------------------------------------------------------

def requests_to_apply(spark: SparkSession, root: str, done_only: bool, min_sinks: int | None = None) -> list:
    req = census_table(spark, root, "load_requests")
    ok = F.col("outcome") == "done"
    if min_sinks is not None:
        ok = ok | ((F.col("outcome") == "stopped") & (F.col("sinks_done") >= min_sinks))
    return req.filter(ok).orderBy("requested_at", "run_id").select("run_id", "year", "requested_at").collect()


def _lines_per_file(spark: SparkSession, root: str) -> dict[str, tuple[int, int]]:
    """(lines, by-sex lines) per delivered file, in one aggregation (one row per file)."""
    counts = _rows(spark, root).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("sexo") != F.lit("Ambos sexos"), F.lit(1))).alias("by_sex"),
    )
    return {r.source_file: (r.lines, r.by_sex) for r in counts.collect()}


def _newest_delivery(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The newest line of each key, and the lines with a NULL key part, which all stay.

    Kept apart, the former are grouped by the key alone, so a join on the key need not
    move them again.
    """
    lines = lines.select(*FILE_COLUMNS, "ingested_at", "row_id")
    newest = pick_per_key(lines, KEY_COLUMNS, ["ingested_at", "row_id"], keep_null_keys=False)
    return newest.select(*FILE_COLUMNS), lines.where(any_null(KEY_COLUMNS)).select(*FILE_COLUMNS)


def replay_keyed_loads(spark: SparkSession, root: str, store: TableStore, requests: list,
                       raw: bool = False) -> None:
    """Apply requested loads in order: newest delivery per key upserted, then (optionally) raw append.

    Requests are the small ordered load schedule; each one is its own upsert (and
    append), written before the next starts.  A year with no file is skipped.
    Line counts for the audit come from one aggregation per file up front.
    """
    per_file = _lines_per_file(spark, root)
    for r in requests:
        name = year_file_name(r.year)
        if name not in per_file:
            continue
        kept = by_sex(_rows(spark, root).filter(F.col("source_file") == name))
        rows_in = per_file[name][1]
        newest, keyless = _newest_delivery(kept)
        run_date = F.to_date(F.lit(r.requested_at))
        store.upsert(KEYED_TABLE, stamp(newest, run_date), KEY_COLUMNS, run_id=r.run_id, rows_in=rows_in,
                     unique_source=True, whole_load=True, only_inserted=stamp(keyless, run_date))
        if raw:
            store.append(RAW_TABLE, stamp(kept.select(*FILE_COLUMNS), run_date), run_id=r.run_id)


def population_dataflow_replay(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table left by replaying every request whose keyed upsert ran, in order."""
    run = new_run_dir(spark, "population-dataflow-replay")
    store = seeded_store(spark, root, run)
    replay_keyed_loads(spark, root, store, requests_to_apply(spark, root, done_only=False, min_sinks=3))
    return _with_columns(store.read(KEYED_TABLE), TABLE_COLUMNS)


def load_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The audit of replaying completed requests: one record per table write."""
    run = new_run_dir(spark, "load-audit-log")
    store = seeded_store(spark, root, run)
    replay_keyed_loads(spark, root, store, requests_to_apply(spark, root, done_only=True), raw=True)
    role = F.when(F.col("table_name") == KEYED_TABLE, "keyed").otherwise("raw")
    return store.history().select(
        F.col("seq").cast("int"), "run_id", role.alias("table_name"), "operation", "rows_in", "rows_after"
    )


def raw_table_replay(spark: SparkSession, root: str) -> DataFrame:
    """The append-only raw table after replaying completed requests, one copy per request.

    The completed requests (a small schedule) are joined to the lines on the file
    name each one asks for, so every request's copy is produced by one scan and
    appended in one write; a year asked for twice appears twice, a year with no
    file contributes nothing.  Earlier rows are never rewritten.
    """
    run = new_run_dir(spark, "raw-table-replay")
    store = TableStore(spark, f"{run}/tables")
    req = census_table(spark, root, "load_requests").filter(F.col("outcome") == "done").select(
        "run_id",
        F.concat(F.lit("poblacion"), F.col("year"), F.lit(".csv")).alias("_file"),
        F.to_date("requested_at").alias("_date"),
    )
    lines = by_sex(_rows(spark, root)).select("source_file", *FILE_COLUMNS)
    rows = lines.join(req, lines["source_file"] == req["_file"]).select(
        "run_id", *FILE_COLUMNS, F.lit(DOMAIN).alias("domain"), F.col("_date").alias("load_date")
    )
    store.append(RAW_TABLE, rows)
    return store.read(RAW_TABLE).select("run_id", *STAMPED_COLUMNS)


RAW_TABLE_REPLAY_SQL = (
    "SELECT q.run_id, c.provincia, c.municipio, c.sexo, c.total, 'demography' AS domain, "
    "CAST(q.requested_at AS DATE) AS load_date FROM load_requests q JOIN census_rows c "
    "ON c.source_file = 'poblacion' || q.year || '.csv' WHERE q.outcome = 'done' AND c.sexo <> 'Ambos sexos'"
)


def population_dataflow_restart(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Resume stopped loads: write only each stopped request's missing outputs.

    All requests write to the same copies and tables under ``run_dir``.  Every output
    is put down in the ``request_log`` once it is written, so another restart in the
    same folder writes only what is still missing, and nothing if all went well.  The
    keyed table takes the newest delivery of each key.  Rows: what this restart wrote.
    """
    run = run_dir or new_run_dir(spark, "population-dataflow-restart")
    store, log = TableStore(spark, f"{run}/tables"), TableStore(spark, f"{run}/log")
    written = {tuple(r) for r in log.read("request_log").collect()} if log.exists("request_log") else set()
    stopped = census_table(spark, root, "load_requests").filter("outcome = 'stopped'").orderBy("requested_at", "run_id")
    per_file, rows = _lines_per_file(spark, root), []
    for r in stopped.collect():
        name = year_file_name(r.year)
        if name not in per_file:
            continue
        lines = _rows(spark, root).filter(F.col("source_file") == name)
        stamped, kept = stamp(lines.select(*FILE_COLUMNS)), by_sex(lines)
        newest, keyless = _newest_delivery(kept)
        outputs = {
            "latest": lambda: write_file(stamped, f"{run}/files/latest", "json", "overwrite"),
            "history": lambda: write_file(stamped, f"{run}/files/history", "json", "append", "load_date"),
            "keyed": lambda: store.upsert(KEYED_TABLE, stamp(newest), KEY_COLUMNS, run_id=r.run_id,
                                          rows_in=per_file[name][1], unique_source=True, whole_load=True,
                                          only_inserted=stamp(keyless)),
            "raw": lambda: store.append(RAW_TABLE, stamp(kept.select(*FILE_COLUMNS)), run_id=r.run_id),
        }
        for place, (output, write) in enumerate(outputs.items()):
            if place < (r.sinks_done or 0) or (r.run_id, output) in written:
                continue
            write()
            log.append("request_log", spark.createDataFrame([(r.run_id, output)], "run_id bigint, output string"))
            rows.append((r.run_id, output, per_file[name][place >= 2]))
        if (r.run_id, "done") not in written:
            log.append("request_log", spark.createDataFrame([(r.run_id, "done")], "run_id bigint, output string"))
    return spark.createDataFrame(rows, "run_id bigint, output string, rows_written bigint")


POPULATION_DATAFLOW_RESTART_SQL = (
    "WITH q AS (SELECT run_id, year, sinks_done FROM load_requests WHERE outcome = 'stopped'), "
    "c AS (SELECT q.run_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE c.sexo <> 'Ambos sexos') AS by_sex FROM q "
    "JOIN census_rows c ON c.source_file = 'poblacion' || q.year || '.csv' GROUP BY 1), "
    "o AS (SELECT * FROM (VALUES (1, 'latest'), (2, 'history'), (3, 'keyed'), (4, 'raw')) t(i, output)) "
    "SELECT q.run_id, o.output, CASE WHEN o.i <= 2 THEN c.lines ELSE c.by_sex END AS rows_written "
    "FROM q JOIN c ON q.run_id = c.run_id JOIN o ON o.i > COALESCE(q.sinks_done, 0)"
)


_FLOWS = ("struct<dataflows:array<struct<inputs:array<struct<config:struct<path:string>>>,"
          "outputs:array<struct<type:string,config:struct<path:string>>>>>>")


def load_request_preflight(spark: SparkSession, root: str) -> DataFrame:
    """Which requested loads can run, and how many lines each would read; nothing is written.

    ``problem`` is ``document`` if the request's document is missing or invalid, ``input`` if
    one of its inputs is no delivered file and no earlier dataflow writes it.  The year
    only ever fills a file's name, whatever characters it holds.
    """
    requests = census_table(spark, root, "load_requests").select("run_id", "doc_id", "year")
    valid = dataflow_document_check(spark, root).where("valid").select("doc_id")
    docs = census_table(spark, root, "dataflow_docs").join(valid, "doc_id")
    flows = requests.join(docs, "doc_id").select("run_id", "year", F.posexplode(F.from_json("document", _FLOWS)["dataflows"]).alias("nth", "flow"))

    def filled(text: Column) -> Column:
        for mark in ("{{ year }}", "{{year}}"):
            text = F.replace(text, F.lit(mark), F.col("year"))
        return text

    path = F.col("step.config.path")
    inputs = flows.select("run_id", "year", "nth", F.posexplode("flow.inputs").alias("place", "step")).select(
        "run_id", "nth", "place", filled(path).alias("path"), filled(F.substring_index(path, "/", -1)).alias("source_file"))
    written = flows.select("run_id", "year", "nth", F.explode("flow.outputs").alias("step")).where("step.type = 'file'").groupBy(
        "run_id", filled(path).alias("path")).agg(F.min("nth").alias("since"))
    files = [census_table(spark, root, t).select("source_file") for t in ("census_rows", "census_revisions")]
    sizes = files[0].unionByName(files[1]).groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    found = F.col("lines").isNotNull() | F.coalesce(F.col("since") < F.col("nth"), F.lit(False))
    read = inputs.join(sizes, "source_file", "left").join(written, ["run_id", "path"], "left").groupBy("run_id").agg(
        F.min(found).alias("all_found"), F.sum("lines").alias("lines"))
    problem = F.when(F.col("valid").isNull(), "document").when(~F.coalesce("all_found", F.lit(True)), "input")
    judged = requests.join(valid.withColumn("valid", F.lit(True)), "doc_id", "left").join(read, "run_id", "left")
    return judged.select("run_id", problem.alias("problem"), F.when(problem.isNull(), F.coalesce("lines", F.lit(0))).alias("lines"))
