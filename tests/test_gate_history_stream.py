"""Quality gate, JSON history parsing and the streaming jobs on built rows."""

from __future__ import annotations

import csv
import glob

from tallyloom.operators.gate import GateFailed, quality_gate
from tallyloom.sinks.tables import TableStore
from tallyloom.streaming import census_stream as cs


def test_gate_exports_and_fails(spark, tmp_dir):
    offenders = spark.createDataFrame([("b", None, 1), ("a", "", 2), ("a", " padded ", 3)], "p string, m string, n int")
    result = quality_gate(spark, offenders, f"{tmp_dir}/report", f"{tmp_dir}/stage", single_file=True, summary_by="p",
                          sample_order=["p", "m"])
    assert not result.passed and result.offenders == 3
    files = glob.glob(f"{tmp_dir}/report/part-*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        rows = list(csv.reader(fh, delimiter=";"))
    assert rows[0] == ["p", "m", "n"] and len(rows) == 4
    assert [" padded " in r for r in rows].count(True) == 1
    assert [tuple(r) for r in result.sample][0] == ("a", "", 2)
    assert result.summary == [("a", 2), ("b", 1)]
    try:
        result.raise_if_failed()
        raise AssertionError("gate should fail")
    except GateFailed:
        pass


def test_gate_passes_and_rewrites_report(spark, tmp_dir):
    bad = spark.createDataFrame([("x",)], "p string")
    quality_gate(spark, bad, f"{tmp_dir}/report", f"{tmp_dir}/s1")
    ok = quality_gate(spark, bad.limit(0), f"{tmp_dir}/report", f"{tmp_dir}/s2")
    assert ok.passed
    content = "".join(open(f).read() for f in glob.glob(f"{tmp_dir}/report/part-*"))
    assert "x" not in content.splitlines()[1:]


def _stage(spark, folder, rows):
    spark.createDataFrame(rows, cs.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_streams_survive_restart(spark, tmp_dir):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1, 9, 0, 0)
    # made-up delivered lines: a repeat, a late correction of the same key, a NULL key
    first = [
        (1, "poblacion2024.csv", t0, "Norte", "Alba", "Hombres", "700"),
        (2, "poblacion2024.csv", t0 + dt.timedelta(seconds=1), "Norte", "Alba", "Mujeres", "800"),
        (3, "poblacion2024.csv", t0 + dt.timedelta(seconds=2), "Norte", "Alba", "Ambos sexos", "1.500"),
    ]
    second = [
        (4, "poblacion2024.csv", t0 + dt.timedelta(days=40), "Norte", "Alba", "Hombres", "701"),
        (5, "poblacion2024.csv", t0 + dt.timedelta(days=41), "Norte", "Alba", "Mujeres", "800"),
        (6, "poblacion2024.csv", t0 + dt.timedelta(days=42), None, "Alba", "Hombres", "1"),
    ]
    landing = f"{tmp_dir}/landing"
    store = TableStore(spark, f"{tmp_dir}/tables")
    for batch in (first, second):
        _stage(spark, landing, batch)
        for q in (
            cs.land_raw(cs.line_stream(spark, landing, 1), f"{tmp_dir}/raw", f"{tmp_dir}/cp_raw"),
            cs.upsert_keyed(cs.line_stream(spark, landing, 1), f"{tmp_dir}/keyed", f"{tmp_dir}/cp_keyed"),
            cs.dedup_lines(cs.line_stream(spark, landing, 1), f"{tmp_dir}/dedup", f"{tmp_dir}/cp_dedup"),
            cs.running_sex_consistency(cs.line_stream(spark, landing, 1), store, "viol", f"{tmp_dir}/cp_viol"),
            cs.running_file_counts(cs.line_stream(spark, landing, 1), store, "counts", f"{tmp_dir}/cp_counts"),
        ):
            cs.run_until_caught_up(q)
    assert sorted(r.row_id for r in cs.read_raw(spark, f"{tmp_dir}/raw").collect()) == [1, 2, 3, 4, 5, 6]
    keyed = {(r.provincia, r.sexo): r.total for r in cs.read_keyed(spark, f"{tmp_dir}/keyed").collect()}
    assert keyed == {("Norte", "Hombres"): "701", ("Norte", "Mujeres"): "800", (None, "Hombres"): "1"}
    dedup = sorted(r.row_id for r in cs.read_dedup(spark, f"{tmp_dir}/dedup").collect())
    assert dedup == [1, 2, 3, 4, 6]
    viol = {(r.provincia, r.municipio): (r.ambos_sexos, r.hombres, r.mujeres) for r in store.read("viol").collect()}
    assert viol == {("Norte", "Alba"): (1500, 701, 800), (None, "Alba"): (None, 1, None)}
    counts = store.read("counts").collect()
    assert [(r.source_file, r.lines) for r in counts] == [("poblacion2024.csv", 6)]


def test_watermark_drops_lines_later_than_the_delay(spark, tmp_dir):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1, 9, 0, 0)
    landing = f"{tmp_dir}/landing"
    # made-up arrivals: the third batch carries a line from 10 hours before the watermark
    batches = [
        [(1, "f.csv", t0, "a", "b", "Hombres", "1")],
        [(2, "f.csv", t0 + dt.timedelta(hours=12), "a", "b", "Hombres", "1")],
        [(3, "f.csv", t0 + dt.timedelta(minutes=5), "a", "b", "Hombres", "1"),
         (4, "f.csv", t0 + dt.timedelta(hours=30), "a", "b", "Hombres", "1")],
        [(5, "f.csv", t0 + dt.timedelta(hours=40), "a", "b", "Hombres", "1")],
    ]
    for b in batches:
        _stage(spark, landing, b)
        cs.run_until_caught_up(cs.hourly_counts(cs.line_stream(spark, landing, 1), f"{tmp_dir}/hourly", f"{tmp_dir}/cp"))
    got = {(r.hour_start.hour, r.lines) for r in cs.read_hourly(spark, f"{tmp_dir}/hourly").collect()}
    assert (9, 1) in got and (9, 2) not in got
    assert len(cs.read_hourly(spark, f"{tmp_dir}/hourly").collect()) == 4  # the hours still open are there too


def test_dedup_keeps_the_smaller_row_of_equal_times_across_batches(spark, tmp_dir):
    import datetime as dt

    # made-up delivery: the same line twice at one time, the smaller row in the later batch
    for row_id in (9, 3):
        _stage(spark, f"{tmp_dir}/in", [(row_id, "f.csv", dt.datetime(2025, 1, 1), "a", "b", "Hombres", "1")])
        cs.run_until_caught_up(cs.dedup_lines(cs.line_stream(spark, f"{tmp_dir}/in", 1), f"{tmp_dir}/out", f"{tmp_dir}/cp"))
    assert [r.row_id for r in cs.read_dedup(spark, f"{tmp_dir}/out").collect()] == [3]


def test_running_consistency_keeps_no_groups_between_batches(spark, tmp_dir):
    import datetime as dt
    import os

    store = TableStore(spark, f"{tmp_dir}/tables")
    # made-up deliveries: a group that is complete only with its late line, one without a province, another file
    batches = [[(1, "f.csv", "a", "Ambos sexos", "3"), (2, "f.csv", "a", "Hombres", "1"), (3, "f.csv", None, "Hombres", "1"),
                (4, "g.csv", "a", "Hombres", "5")],
               [(5, "f.csv", "a", "Mujeres", "2")]]
    for n, rows in enumerate(batches):
        _stage(spark, f"{tmp_dir}/in", [(i, f, dt.datetime(2025, 1, 1 + n), p, "m", sex, total) for i, f, p, sex, total in rows])
        cs.run_until_caught_up(cs.running_sex_consistency(cs.line_stream(spark, f"{tmp_dir}/in", 1), store, "viol", f"{tmp_dir}/cp"))
    assert {tuple(r) for r in store.read("viol").collect()} == {("f.csv", None, "m", None, 1, None), ("g.csv", "a", "m", None, 5, None)}
    assert not os.path.exists(f"{tmp_dir}/cp/state")


def _first_sorted_by(df):
    """The first column of every sort in the plan."""
    return {part.split("#")[0] for part in df._jdf.queryExecution().executedPlan().toString().split(" Sort [")[1:]}


def test_first_copies_are_sorted_by_what_tells_lines_apart(spark):
    # made-up lines: two copies, and one that differs only in which column is NULL
    lines = spark.createDataFrame([(2, "f", None, "x", None, "s", "1"), (1, "f", None, "x", None, "s", "1"), (3, "f", None, None, "x", "s", "1")],
                                  cs.LINE_SCHEMA)
    first = cs.first_copies(lines)
    assert _first_sorted_by(first) == {"municipio"}
    assert sorted(r.row_id for r in first.collect()) == [1, 3]


def test_gate_writes_its_verdict(spark, tmp_dir):
    import json

    bad = spark.createDataFrame([(f"x{i:02d}", "k") for i in range(12)], "p string, kind string")
    quality_gate(spark, bad, f"{tmp_dir}/report", f"{tmp_dir}/s", summary_by="kind", sample_order=["p"])
    verdict = json.loads("".join(open(f).read() for f in glob.glob(f"{tmp_dir}/report-verdict/part-*")))
    assert (verdict["passed"], verdict["offenders"], verdict["summary"]) == (False, 12, {"k": 12})
    assert [r["p"] for r in verdict["sample"]] == [f"x{i:02d}" for i in range(10)]
