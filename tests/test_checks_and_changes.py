"""Yearly verdicts, the change feed, recovery from history, register changes, restarts and document expressions."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tallyloom.operators.gate import GateFailed
from tallyloom.plans import changes, checks, consistency, diffs, exports, loads, recovery, register

KEYS = ["provincia", "municipio", "sexo"]


def test_suite_tells_why_each_check_failed(spark, sf001, tmp_dir):
    rows = {r.check_name: r for r in checks.yearly_quality_suite(spark, sf001, report_dir=tmp_dir).collect()}
    before, now = (loads.census_year_scan(spark, sf001, y) for y in (2023, 2024))
    kinds = {r.TIPO_CAMBIO: r["count"] for r in diffs.diff_summary(before, now, KEYS).collect()}
    assert rows["diff"].problems == sum(kinds.values()) and not rows["diff"].passed
    assert all(f"{kind}: {n}" in rows["diff"].summary for kind, n in kinds.items())
    violations = consistency.year_violations(spark, sf001).count()
    assert rows["consistency"].problems == violations and rows["consistency"].summary.count("municipio=") == min(10, violations)
    assert spark.read.option("header", "true").option("sep", ";").csv(f"{tmp_dir}/consistency").count() == violations
    assert spark.read.text(f"{tmp_dir}/run-status").first()[0] == "failed: diff, consistency"
    with pytest.raises(GateFailed):
        checks.yearly_quality_suite(spark, sf001, raise_on_failure=True)
    with pytest.raises(LookupError):
        checks.yearly_quality_suite(spark, sf001, year=2015)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_applied_to_the_first_table_gives_the_last(spark, request, folder):
    root = request.getfixturevalue(folder)
    order = dict(pd.read_parquet(f"{root}/load_requests.parquet")[["run_id", "requested_at"]].values)
    table = defaultdict(Counter)
    for row in spark.read.parquet(f"{root}/census_keyed.parquet").select(*KEYS, "total").collect():
        table[tuple(row[:3])][row.total] += 1
    feed = changes.load_change_feed(spark, root).collect()
    for r in sorted(feed, key=lambda r: (order[r.run_id], r.run_id)):
        totals = table[r.provincia, r.municipio, r.sexo]
        if r.change == "update":
            assert totals[r.old_total] > 0 and r.old_total != r.new_total
            totals[r.old_total] -= 1
        totals[r.new_total] += 1
    last = Counter(tuple(r) for r in loads.population_dataflow_replay(spark, root).select(*KEYS, "total").collect())
    assert Counter({(*k, t): n for k, totals in table.items() for t, n in totals.items() if n}) == last


def test_table_as_of_an_unknown_load_is_an_error(spark, sf001):
    with pytest.raises(LookupError):
        changes.keyed_table_as_of(spark, sf001, run_id=1)


def test_recovery_takes_the_newest_load_of_each_key(spark, sf001):
    newest, alone = {}, Counter()

    def number(text):
        digits = (text or "").strip().replace(".", "")
        return int(digits) if digits.isdigit() and int(digits) < 2**63 else -1

    for date, line in pd.read_parquet(f"{sf001}/history_lines.parquet")[["load_date", "line"]].values:
        try:
            o = json.loads(line)
        except ValueError:
            continue
        if o.get("sexo") in (None, "Ambos sexos"):
            continue
        total = None if o.get("total") is None else str(o["total"])
        key = tuple(o.get(k) for k in KEYS)
        if None in key:
            alone[(*key, total, date)] += 1
        else:
            newest[key] = max(newest.get(key, ("",)), (date, number(total), total or "", total is not None))
    want = alone + Counter((*k, t if there else None, date) for k, (date, _, t, there) in newest.items())
    found = recovery.keyed_table_recovery(spark, sf001).collect()
    assert {r.domain for r in found} == {"demography"}
    assert Counter((r.provincia, r.municipio, r.sexo, r.total, str(r.load_date)) for r in found) == want


def test_vanished_codes_pair_with_new_ones(spark, tmp_dir):
    rows = [
        (2020, "Ávila", "1", "Río Alto", 10), (2020, "avila", "2", "Peña", 20), (2021, "AVILA ", "3", "rio  alto-PENA", 31),
        (2020, "Soria", "4", "Lugar", None), (2021, "Soria", "5", "Lugar", 5), (2021, "Soria", "5", "Lugar", 7),
        (2020, "Soria", "6", "Salta", 1), (2022, "Soria", "6", "Salta", 1), (2021, "Soria", "7", "Salta", 2),
        (2020, "Soria", "8", " ", 1), (2021, "Soria", "9", " ", 1), (2020, None, "10", "Nada", 1), (2021, None, "11", "Nada", 1),
        (2021, "Soria", None, "Lugar", 3),
    ]
    spark.createDataFrame(rows, "edition int, provincia string, code string, name string, population bigint").write.parquet(
        f"{tmp_dir}/municipal_register.parquet")
    assert sorted(tuple(r) for r in register.municipality_merge_history(spark, tmp_dir).collect()) == [
        ("1", "3", 2021, "merger", 10, 31), ("2", "3", 2021, "merger", 20, 31), ("4", "5", 2021, "recoding", None, 7)]


def test_a_second_restart_writes_nothing(spark, sf001, tmp_dir):
    first = loads.population_dataflow_restart(spark, sf001, tmp_dir).collect()
    assert first and loads.population_dataflow_restart(spark, sf001, tmp_dir).count() == 0
    raw = spark.read.parquet(f"{tmp_dir}/tables/{loads.RAW_TABLE}/v*").count()
    assert raw == sum(r.rows_written for r in first if r.output == "raw")


def test_every_expression_of_the_documents_is_evaluated(spark, sf001):
    found = loads.sql_expression_fields(spark, sf001)
    docs = dict(pd.read_parquet(f"{sf001}/dataflow_docs.parquet")[["doc_id", "document"]].values)
    valid = [r.doc_id for r in loads.dataflow_document_check(spark, sf001).where("valid").collect()]
    steps = {(d, f["name"], t["name"]) for d in valid for f in json.loads(docs[d])["dataflows"] for t in f["transformations"]}
    assert {tuple(r) for r in found.select("doc_id", "dataflow", "step").distinct().collect()} == steps
    ranked = found.where("dataflow = 'census-ranked' AND step = 'by_sex'").limit(50).collect()
    assert ranked and all(json.loads(r.row)["rank_in_prov"] >= 1 for r in ranked)
    assert all(json.loads(r.row)["sexo"] != "Ambos sexos" for r in ranked)


def test_csv_tells_backslashes_from_null(spark, tmp_dir):
    # Texts made up to look like the NULL marker and like escapes.
    texts = [None, "", "\\N", "\\\\N", "\\", 'a "b" \\', " x ", "a\nb"]
    df = spark.createDataFrame([(t, "end") for t in texts], "provincia string, rest string").selectExpr(
        "provincia", "rest AS municipio", "rest AS sexo", "rest AS total", "'poblacion2024.csv' AS source_file")
    df.write.parquet(f"{tmp_dir}/census_rows.parquet")
    assert all(r.same_values for r in exports.export_format_roundtrip(spark, tmp_dir).collect())
