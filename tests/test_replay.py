"""Replays of the load schedule against a plain-Python simulation of sequential upserts."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from tallyloom.plans import loads

KEY = ["provincia", "municipio", "sexo"]


def _present(r) -> bool:
    return all(isinstance(r[k], str) for k in KEY)


def _simulate(root: str, include_stopped: bool):
    rows = pd.read_parquet(f"{root}/census_rows.parquet")
    keyed = pd.read_parquet(f"{root}/census_keyed.parquet")
    req = pd.read_parquet(f"{root}/load_requests.parquet").sort_values(["requested_at", "run_id"])
    files = set(rows.source_file)
    table = [dict(r) for r in keyed.to_dict("records")]
    raw = 0
    audit = []
    for q in req.itertuples():
        ok = q.outcome == "done" or (include_stopped and q.outcome == "stopped" and q.sinks_done >= 3)
        name = f"poblacion{q.year}.csv"
        if not ok or name not in files:
            continue
        src = rows[(rows.source_file == name) & rows.sexo.notna() & (rows.sexo != "Ambos sexos")].to_dict("records")
        newest, loose = {}, []
        for r in src:
            if _present(r):
                k = tuple(r[c] for c in KEY)
                if k not in newest or (r["ingested_at"], r["row_id"]) > (newest[k]["ingested_at"], newest[k]["row_id"]):
                    newest[k] = r
            else:
                loose.append(r)
        day = q.requested_at.date()
        hit = set()
        for t in table:
            k = tuple(t[c] for c in KEY)
            if _present(t) and k in newest:
                t.update(total=newest[k]["total"], domain="demography", load_date=day)
                hit.add(k)
        for r in [r for k, r in newest.items() if k not in hit] + loose:
            table.append({**{c: r[c] for c in KEY + ["total"]}, "domain": "demography", "load_date": day, "quality_flag": None})
        raw += len(src)
        audit += [(q.run_id, "keyed", "merge", len(src), len(table)), (q.run_id, "raw", "append", len(src), raw)]
    return table, audit


def _norm(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if hasattr(v, "date") and callable(v.date) and type(v).__name__ == "Timestamp":
        return v.date()
    return v


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_replay_matches_sequential_simulation(spark, small):
    table, _ = _simulate(small, include_stopped=True)
    expected = Counter(tuple(_norm(t[c]) for c in loads.TABLE_COLUMNS) for t in table)
    got = Counter(tuple(_norm(x) for x in r) for r in loads.population_dataflow_replay(spark, small).collect())
    assert got == expected


def test_audit_log_matches_simulation(spark, small):
    _, audit = _simulate(small, include_stopped=False)
    got = [tuple(r)[1:] for r in loads.load_audit_log(spark, small).orderBy("seq").collect()]
    assert got == audit
