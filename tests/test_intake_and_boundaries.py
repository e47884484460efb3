"""Preflight of requested loads, constant boundaries, parameters in SQL, compaction and violation episodes."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import defaultdict

import pytest

from tallyloom.plans.loads import dataflow_document_check, load_request_preflight
from tallyloom.plans.register import constant_boundary_series
from tallyloom.sinks.folders import committed
from tallyloom.streaming import census_stream as cs


def _rows(spark, root, table):
    return spark.read.parquet(f"{root}/{table}.parquet").collect()


def _preflight(spark, root):
    valid = {r.doc_id for r in dataflow_document_check(spark, root).collect() if r.valid}
    docs = {r.doc_id: json.loads(r.document) for r in _rows(spark, root, "dataflow_docs") if r.doc_id in valid}
    sizes = defaultdict(int)
    for table in ("census_rows", "census_revisions"):
        for r in spark.read.parquet(f"{root}/{table}.parquet").groupBy("source_file").count().collect():
            sizes[r.source_file] += r["count"]
    for r in _rows(spark, root, "load_requests"):
        fill = lambda text, year=r.year: text.replace("{{ year }}", year).replace("{{year}}", year)
        if r.doc_id not in docs:
            yield r.run_id, "document", None
            continue
        written, lines, found = set(), 0, True
        for flow in docs[r.doc_id]["dataflows"]:
            for step in flow["inputs"]:
                name = fill(step["config"]["path"].rsplit("/", 1)[-1])
                found &= name in sizes or fill(step["config"]["path"]) in written
                lines += sizes.get(name, 0)
            written |= {fill(o["config"]["path"]) for o in flow["outputs"] if o["type"] == "file"}
        yield (r.run_id, None, lines) if found else (r.run_id, "input", None)


def test_preflight_tells_which_loads_can_run(spark, sf001, odd):
    for root in (sf001, odd):
        got = {tuple(r) for r in load_request_preflight(spark, root).collect()}
        assert got == set(_preflight(spark, root))
        assert {r[1] for r in got} >= {None, "input"}


def _boundaries(entries):
    """Areas by joining codes one link at a time."""
    plain = lambda t: re.sub(r"\s+", " ", "".join(c for c in unicodedata.normalize("NFD", t or "") if not unicodedata.combining(c))).strip().casefold()
    codes = defaultdict(list)
    for e in entries:
        if e.code is not None:
            codes[e.code].append(e)
    area = {c: c for c in codes}
    starts = defaultdict(list)
    for code, own in codes.items():
        first = min(e.edition for e in own)
        for e in own:
            if e.edition == first and plain(e.provincia):
                for name in {plain(n) for n in [e.name or "", *(e.name or "").split("-")]} - {""}:
                    starts[first, plain(e.provincia), name].append(code)
    for code, own in codes.items():
        last = max(e.edition for e in own)
        for e in own:
            if e.edition == last:
                for other in starts.get((last + 1, plain(e.provincia), plain(e.name)), []):
                    old, new = sorted((area[code], area[other]))
                    area = {c: old if a == new else a for c, a in area.items()} if old != new else area
    out = defaultdict(dict)
    for code, own in codes.items():
        for e in own:
            held = out[area[code], e.edition]
            held[code] = max((p for p in (held.get(code), e.population) if p is not None), default=None)
    return {(a, y, len(c), sum(p for p in c.values() if p is not None) if any(p is not None for p in c.values()) else None,
             sum(p is None for p in c.values())) for (a, y), c in out.items()}


def test_areas_keep_their_boundaries(spark, sf001, odd):
    for root in (sf001, odd):
        got = constant_boundary_series(spark, root)
        assert got.columns == ["area", "edition", "codes", "population", "missing"]
        assert {tuple(r) for r in got.collect()} == _boundaries(_rows(spark, root, "municipal_register"))


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, cs.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")


def _line(row_id, day, sexo, total, town="Alba"):
    return (row_id, "f.csv", dt.datetime(2025, 1, day, 9), "Norte", town, sexo, total)


def test_compaction_stores_each_key_once_and_changes_nothing(spark, tmp_dir):
    # Made-up lines: one key corrected twice, another that stays.
    seen = lambda: {(r.sexo, r.total) for r in cs.read_keyed(spark, f"{tmp_dir}/keyed").collect()}
    for i, total in enumerate(("1", "2", "3")):
        _arrive(spark, tmp_dir, [_line(i, 1 + i, "Hombres", total)] + ([_line(9, 1, "Mujeres", "8")] if i == 0 else []))
        cs.run_until_caught_up(cs.upsert_keyed(cs.line_stream(spark, f"{tmp_dir}/in", 1), f"{tmp_dir}/keyed", f"{tmp_dir}/cp"))
        if i == 1:
            for _ in range(2):
                cs.compact(spark, f"{tmp_dir}/keyed", cs.read_keyed)
                assert seen() == {("Hombres", "2"), ("Mujeres", "8")}
            kept = committed(spark, f"{tmp_dir}/keyed", "compacted=")
            assert len(kept) == 1 and spark.read.parquet(*kept.values()).count() == 2
    assert seen() == {("Hombres", "3"), ("Mujeres", "8")}


def test_corrections_open_and_close_violations(spark, tmp_dir):
    # Made-up lines: complete on the 2nd, wrong on the 4th, unreadable on the 5th, mended on the 7th.
    days = [[_line(1, 1, "Ambos sexos", "10"), _line(2, 1, "Hombres", "4")], [_line(3, 2, "Mujeres", "6")],
            [_line(4, 4, "Hombres", "3")], [_line(5, 5, "Hombres", "?")], [_line(6, 7, "Hombres", "9"), _line(7, 7, "Hombres", "4")],
            [_line(8, 8, "Varones", "4", "Beta")]]
    for day in days:
        _arrive(spark, tmp_dir, day)
        cs.run_until_caught_up(cs.land_daily_numbers(cs.line_stream(spark, f"{tmp_dir}/in", 1), f"{tmp_dir}/daily", f"{tmp_dir}/cp"))
        cs.compact(spark, f"{tmp_dir}/daily", cs.read_daily_numbers)
    landed = cs.read_daily_numbers(spark, f"{tmp_dir}/daily")._jdf.queryExecution().executedPlan().toString()
    assert " Sort [municipio#" in landed and " Sort [source_file#" not in landed  # one file has most lines of a batch
    got = {(r.municipio, r.opened_on.day, r.closed_on and r.closed_on.day) for r in cs.violation_episodes(spark, f"{tmp_dir}/daily").collect()}
    assert got == {("Alba", 1, 2), ("Alba", 4, 7), ("Beta", 8, None)}
