"""What loads did to the keyed table: its state after a load, its changes, and writes limited to what changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.keys import all_not_null
from tallyloom.operators.latest import pick_per_key
from tallyloom.plans.loads import KEYED_TABLE, TABLE_COLUMNS, replay_keyed_loads, requests_to_apply, seeded_store, stamp
from tallyloom.session import new_run_dir
from tallyloom.sinks.parts import PartedTable, value_parts
from tallyloom.sources.census import FILE_COLUMNS, KEY_COLUMNS, by_sex, census_table, year_lines

# Requests that reached the keyed table, the third output of the yearly document.
APPLIED = "outcome = 'done' OR (outcome = 'stopped' AND sinks_done >= 3)"


def keyed_table_as_of(spark: SparkSession, root: str, run_id: int = 9000000001313) -> DataFrame:
    """The keyed table as the load request ``run_id`` left it, from the table's kept versions.

    Every request is replayed and leaves a version, later ones too.  A request that
    wrote nothing shows the version before it; an unknown one is an error.
    """
    asked = census_table(spark, root, "load_requests").where(F.col("run_id") == run_id).select("requested_at").first()
    if asked is None:
        raise LookupError(f"no load request {run_id}")
    store = seeded_store(spark, root, new_run_dir(spark, "keyed-table-as-of"))
    version, requests = store.current_version(KEYED_TABLE), requests_to_apply(spark, root, done_only=False, min_sinks=3)
    replay_keyed_loads(spark, root, store, requests)
    so_far = [r.run_id for r in requests if (r.requested_at, r.run_id) <= (asked.requested_at, run_id)]
    written = store.history().where((F.col("table_name") == KEYED_TABLE) & F.col("run_id").isin(so_far))
    return store.read(KEYED_TABLE, written.agg(F.max("version")).first()[0] or version).select(*TABLE_COLUMNS)


_REQUESTED_SQL = (
    "q AS (SELECT run_id, requested_at, 'poblacion' || year || '.csv' AS source_file FROM load_requests "
    f"WHERE {APPLIED}), n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, provincia, municipio, "
    "sexo ORDER BY ingested_at DESC, row_id DESC) AS rn FROM census_rows WHERE sexo <> 'Ambos sexos') x "
    "WHERE rn = 1 OR provincia IS NULL OR municipio IS NULL), "
    "a AS (SELECT q.run_id, q.requested_at, n.provincia, n.municipio, n.sexo, n.total FROM q JOIN n USING (source_file))"
)
KEYED_TABLE_AS_OF_SQL = (
    f"WITH {_REQUESTED_SQL}, u AS (SELECT * FROM a WHERE (requested_at, run_id) <= "
    "(SELECT (requested_at, run_id) FROM load_requests WHERE run_id = 9000000001313)), "
    "l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provincia, municipio, sexo ORDER BY requested_at DESC, "
    "run_id DESC) AS nr FROM u WHERE provincia IS NOT NULL AND municipio IS NOT NULL) y WHERE nr = 1) "
    "SELECT t.provincia, t.municipio, t.sexo, CASE WHEN l.nr IS NULL THEN t.total ELSE l.total END AS total, "
    "CASE WHEN l.nr IS NULL THEN t.domain ELSE 'demography' END AS domain, "
    "CASE WHEN l.nr IS NULL THEN t.load_date ELSE CAST(l.requested_at AS DATE) END AS load_date, t.quality_flag "
    "FROM census_keyed t LEFT JOIN l ON t.provincia = l.provincia AND t.municipio = l.municipio AND t.sexo = l.sexo "
    "UNION ALL SELECT provincia, municipio, sexo, total, 'demography', CAST(requested_at AS DATE), NULL FROM l WHERE NOT "
    "EXISTS (SELECT 1 FROM census_keyed t WHERE t.provincia = l.provincia AND t.municipio = l.municipio AND t.sexo = l.sexo) "
    "UNION ALL SELECT provincia, municipio, sexo, total, 'demography', CAST(requested_at AS DATE), NULL FROM u "
    "WHERE provincia IS NULL OR municipio IS NULL"
)


def load_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every row that each load inserted into the keyed table or gave another total.

    No table is rewritten for it: a key's total before a load is what the load before
    it brought, or what the table held at the start.  So the loads of a key, one row
    each, are put in order, and only what changes is joined to the table's rows.
    """
    requests = census_table(spark, root, "load_requests").where(APPLIED).select(
        "run_id", "requested_at", F.concat(F.lit("poblacion"), "year", F.lit(".csv")).alias("source_file"))
    lines = by_sex(census_table(spark, root, "census_rows")).join(requests.select("source_file").distinct(), "source_file")
    newest = pick_per_key(lines, ["source_file", *KEY_COLUMNS], ["ingested_at", "row_id"])
    loads = newest.join(requests, "source_file").select("run_id", "requested_at", *FILE_COLUMNS)

    row = lambda change, old: [F.col("run_id"), *map(F.col, KEY_COLUMNS), change.alias("change"), old.alias("old_total"),
                               F.col("total").alias("new_total")]
    never_match = loads.where(~all_not_null(KEY_COLUMNS)).select(*row(F.lit("insert"), F.lit(None).cast("string")))
    order = Window.partitionBy(*KEY_COLUMNS).orderBy("requested_at", "run_id")
    steps = loads.where(all_not_null(KEY_COLUMNS)).select(
        "*", F.row_number().over(order).alias("nth"), F.lag("total").over(order).alias("before"))
    steps = steps.where((F.col("nth") == 1) | ~F.col("total").eqNullSafe(F.col("before")))
    stored = census_table(spark, root, "census_keyed").select(
        *KEY_COLUMNS, F.col("total").alias("at_start"), F.lit(True).alias("in_table"))
    first = F.col("nth") == 1
    new, old = first & F.col("in_table").isNull(), F.when(first, F.col("at_start")).otherwise(F.col("before"))
    changed = steps.join(stored, KEY_COLUMNS, "left").where(new | ~F.col("total").eqNullSafe(old))
    return changed.select(*row(F.when(new, "insert").otherwise("update"), old)).unionByName(never_match)


def late_correction_upsert(spark: SparkSession, root: str, year: object = "2023") -> DataFrame:
    """Upsert the newest day of a file's deliveries, writing only the provinces that it touches.

    Returns what happened to each province.
    """
    run = new_run_dir(spark, "late-correction-upsert")
    table = PartedTable(spark, f"{run}/{KEYED_TABLE}", KEY_COLUMNS, value_parts("provincia"),
                        base=f"{root.rstrip('/')}/census_keyed.parquet")
    before = table.read()

    lines = by_sex(year_lines(census_table(spark, root, "census_rows"), year, None))
    last_day = year_lines(census_table(spark, root, "census_rows"), year, None).agg(F.to_date(F.max("ingested_at"))).first()[0]
    newest = pick_per_key(lines.where(F.to_date("ingested_at") == F.lit(last_day)), KEY_COLUMNS, ["ingested_at", "row_id"])
    source = stamp(newest.select(*FILE_COLUMNS)).checkpoint()
    version = table.upsert(source, unique_source=True)
    written = table.written(version) if version else before.limit(0)

    hits = source.where(all_not_null(KEY_COLUMNS)).select(*KEY_COLUMNS, F.lit(1).alias("hit"))
    before = before.join(hits, KEY_COLUMNS, "left").select("provincia", F.lit(1).alias("old"), "hit", F.lit(0).alias("new"))
    after = written.select("provincia", F.lit(0).alias("old"), F.lit(0).alias("hit"), F.lit(1).alias("new"))
    counts = before.unionByName(after).groupBy("provincia").agg(
        F.sum("old").alias("rows_before"), F.coalesce(F.sum("hit"), F.lit(0)).alias("updated"), F.sum("new").alias("new"))
    rows_after = F.when(F.col("new") > 0, F.col("new")).otherwise(F.col("rows_before"))
    return counts.select("provincia", "rows_before", "updated", (rows_after - F.col("rows_before")).alias("inserted"),
                         rows_after.alias("rows_after"), (F.col("new") > 0).alias("rewritten"))


LATE_CORRECTION_UPSERT_SQL = (
    "WITH f AS (SELECT * FROM census_rows WHERE source_file = 'poblacion2023.csv'), s AS (SELECT * FROM (SELECT *, "
    "row_number() OVER (PARTITION BY provincia, municipio, sexo ORDER BY ingested_at DESC, row_id DESC) AS rn FROM f "
    "WHERE CAST(ingested_at AS DATE) = (SELECT CAST(MAX(ingested_at) AS DATE) FROM f) AND sexo <> 'Ambos sexos') x "
    "WHERE rn = 1 OR provincia IS NULL OR municipio IS NULL), "
    "e AS (SELECT t.provincia, 1 AS old, CASE WHEN EXISTS (SELECT 1 FROM s WHERE t.provincia = s.provincia AND "
    "t.municipio = s.municipio AND t.sexo = s.sexo) THEN 1 ELSE 0 END AS hit, 0 AS ins FROM census_keyed t "
    "UNION ALL SELECT provincia, 0, 0, 1 FROM s WHERE NOT EXISTS (SELECT 1 FROM census_keyed t WHERE "
    "t.provincia = s.provincia AND t.municipio = s.municipio AND t.sexo = s.sexo)) "
    "SELECT provincia, SUM(old) AS rows_before, SUM(hit) AS updated, SUM(ins) AS inserted, SUM(old + ins) AS rows_after, "
    "SUM(hit + ins) > 0 AS rewritten FROM e GROUP BY provincia"
)


# Parts of the key space by which lines are told apart before they are moved.
_KEY_PARTS = 1 << 20


def suspect_row_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered line behind the keyed table's rows that are flagged as suspect.

    ``in_table`` says whether the table holds the line's total for its key.  Lines are
    first held against the hashes of the suspect keys, at most ``_KEY_PARTS`` numbers that
    every task gets, so that only lines that may have such a key are moved for the join.
    """
    table = census_table(spark, root, "census_keyed").where(all_not_null(KEY_COLUMNS))
    suspect = table.where("quality_flag = 'suspect'").select(*KEY_COLUMNS).distinct()
    totals = table.join(suspect, KEY_COLUMNS, "left_semi").groupBy(*KEY_COLUMNS).agg(
        F.collect_set("total").alias("totals"), F.max(F.col("total").isNull()).alias("has_null"))
    found = None
    for name, delivered in (("census_rows", "ingested_at"), ("census_revisions", "published_at")):
        own = census_table(spark, root, name).select(
            F.lit(name).alias("source"), "row_id", "source_file", F.col(delivered).alias("delivered_at"), *FILE_COLUMNS)
        found = own if found is None else found.unionByName(own)
    part = F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(_KEY_PARTS)).cast("int").alias("part")
    found = found.withColumn("part", part).join(F.broadcast(suspect.select(part).distinct()), "part", "left_semi")
    known = F.when(F.col("total").isNull(), F.col("has_null")).otherwise(F.array_contains("totals", F.col("total")))
    return found.join(totals, KEY_COLUMNS).select(
        "source", "row_id", "source_file", "delivered_at", *FILE_COLUMNS, known.alias("in_table"))


_DELIVERED_SQL = (
    "SELECT 'census_rows' AS source, row_id, source_file, ingested_at AS delivered_at, provincia, municipio, sexo, total FROM census_rows "
    "UNION ALL SELECT 'census_revisions', row_id, source_file, published_at, provincia, municipio, sexo, total FROM census_revisions"
)
SUSPECT_ROW_TRACE_SQL = (
    f"SELECT d.*, EXISTS (SELECT 1 FROM census_keyed k WHERE k.provincia = d.provincia AND k.municipio = d.municipio AND "
    f"k.sexo = d.sexo AND k.total IS NOT DISTINCT FROM d.total) AS in_table FROM ({_DELIVERED_SQL}) d WHERE EXISTS (SELECT 1 FROM "
    "census_keyed k WHERE k.quality_flag = 'suspect' AND k.provincia = d.provincia AND k.municipio = d.municipio AND k.sexo = d.sexo)"
)
