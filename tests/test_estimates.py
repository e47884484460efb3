"""Models checked against planted errors and exact margins on built tables."""

from __future__ import annotations

import random
import unicodedata

import pytest

from tallyloom.plans import estimates
from tallyloom.sources.census import file_year


def _write_rows(spark, folder, rows):
    schema = ("row_id bigint, source_file string, ingested_at timestamp_ntz, provincia string, "
              "municipio string, sexo string, total string")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/census_rows.parquet")


def _fmt(n: int) -> str:
    return f"{n:,}".replace(",", ".")


@pytest.fixture()
def planted(spark, tmp_dir):
    """Made-up census: 40 municipalities with smooth trends, 12 planted errors."""
    import datetime as dt

    rnd = random.Random(7)
    rows, planted_errors, rid = [], set(), 0
    bad = {(m, 2015 + rnd.randrange(10)) for m in rnd.sample(range(40), 12)}
    for m in range(40):
        base, slope = rnd.randint(800, 50_000), rnd.uniform(-0.02, 0.03)
        name = f"{m:010d} Villa {m}"
        for y in range(2015, 2025):
            v = int(base * (1 + slope * (y - 2015)) + rnd.gauss(0, base * 0.004))
            text = _fmt(v)
            if (m, y) in bad:
                text = str(v * 10) if m % 2 else _fmt(v // 10)
                planted_errors.add((name, y))
            rid += 1
            rows.append((rid, f"poblacion{y}.csv", dt.datetime(y + 1, 1, 15), "Norte", name, "Ambos sexos", text))
    _write_rows(spark, tmp_dir, rows)
    return tmp_dir, planted_errors


def test_anomaly_model_finds_planted_errors(spark, planted):
    root, errors = planted
    flagged = {(r.municipio, r.year) for r in estimates.total_anomaly_model(spark, root).filter("is_anomaly").collect()}
    assert len(flagged & errors) / len(errors) >= 0.9
    assert len(flagged - errors) <= 2


def test_models_return_every_group(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/census_rows.parquet")
    wide = lines.select("source_file", "provincia", "municipio").distinct().count()
    raked = estimates.sex_split_raking(spark, sf001)
    assert raked.count() == wide
    assert raked.where("row_gap > 0.5").count() == 0
    towns = estimates.total_anomaly_model(spark, sf001)
    assert towns.select("municipio").distinct().count() > towns.where("score is not null").select("municipio").distinct().count()
    years = lines.where("municipio is not null").select("municipio", file_year().alias("year")).distinct()
    assert towns.count() == years.count() and years.join(towns, ["municipio", "year"], "left_anti").isEmpty()
    assert towns.where("value is null").where("residual is not null or score is not null or is_anomaly").isEmpty()


def test_raking_meets_both_margins(spark, tmp_dir):
    import datetime as dt

    # made-up inconsistent table: municipality totals disagree with men + women
    rows, rid = [], 0
    for m, (a, h, w) in enumerate([(100, 40, 50), (300, 160, 150), (55, 30, 30), (10, 4, None)]):
        for label, v in (("Ambos sexos", a), ("Hombres", h), ("Mujeres", w)):
            if v is not None:
                rid += 1
                rows.append((rid, "poblacion2024.csv", dt.datetime(2025, 1, 2), "Sur", f"m{m}", label, str(v)))
    _write_rows(spark, tmp_dir, rows)
    out = estimates.sex_split_raking(spark, tmp_dir).collect()
    for r in out:
        assert abs(r.hombres_adj + r.mujeres_adj - r.ambos_sexos) < 1e-6
    total = sum(r.ambos_sexos for r in out)
    reported_h = sum(r.hombres for r in out if r.mujeres is not None)
    reported_m = sum(r.mujeres for r in out if r.mujeres is not None)
    target_h = total * reported_h / (reported_h + reported_m)
    assert abs(sum(r.hombres_adj for r in out) - target_h) < 1e-3


def test_name_matching_links_code_less_and_decomposed_texts(spark, tmp_dir):
    import datetime as dt

    t = dt.datetime(2025, 1, 2)
    # made-up names: one coded, its code-less, upper-cased and decomposed variants, and an ambiguous name
    rows = [
        (1, "poblacion2024.csv", t, "Norte", "0100000001 Peñaolmos", "Hombres", "1"),
        (2, "poblacion2024.csv", t, "NORTE", "PEÑAOLMOS", "Hombres", "1"),
        (3, "poblacion2024.csv", t, "Norte", unicodedata.normalize("NFD", "Peñaolmos"), "Hombres", "1"),
        (4, "poblacion2024.csv", t, "Norte", "0100000002 Rebollar", "Hombres", "1"),
        (5, "poblacion2024.csv", t, "Norte", "0100000003 Rebollar", "Hombres", "1"),
        (6, "poblacion2024.csv", t, "Norte", "Rebollar", "Hombres", "1"),
        (7, "poblacion2024.csv", t, "Sur", "Peñaolmos", "Hombres", "1"),
    ]
    _write_rows(spark, tmp_dir, rows)
    empty = spark.createDataFrame([], "provincia string, municipio string")
    empty.write.parquet(f"{tmp_dir}/census_revisions.parquet")
    empty.write.parquet(f"{tmp_dir}/census_keyed.parquet")
    got = {(r.provincia_key, r.municipio): (r.code, r.method) for r in estimates.municipality_name_matching(spark, tmp_dir).collect()}
    assert got[("norte", "PEÑAOLMOS")] == ("0100000001", "name")
    assert got[("norte", unicodedata.normalize("NFD", "Peñaolmos"))] == ("0100000001", "name")
    assert got[("norte", "Rebollar")] == (None, "ambiguous")
    assert got[("sur", "Peñaolmos")] == (None, "unmatched")
