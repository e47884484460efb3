"""The dataflow runner on real files: the four-output census flow, run twice."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.consistency import sex_violations

SAMPLE = """provincia;municipio;sexo;total
Norte;Alba;Ambos sexos;1.500
Norte;Alba;Hombres;700
Norte;Alba;Mujeres;800
Norte;Brezo;Ambos sexos;100
Norte;Brezo;Hombres;40
Norte;Brezo;Mujeres;50
Sur;Cañada;Ambos sexos;30
Sur;Cañada;Hombres;30
Sur;Duna;Ambos sexos;n/a
Sur;Duna;Hombres;1
Sur;Duna;Mujeres;2
Sur;Era;;9
"""

DOCUMENT = {
    "dataflows": [
        {
            "name": "census",
            "inputs": [
                {
                    "name": "lines",
                    "type": "file",
                    "config": {"path": "/in/poblacion{{ year }}.csv", "format": "csv"},
                    "spark_options": {"header": "true", "delimiter": ";"},
                }
            ],
            "transformations": [
                {
                    "name": "stamped",
                    "type": "add_fields",
                    "input": "lines",
                    "config": {"fields": [{"name": "domain", "expression": "'demography'"},
                                          {"name": "load_date", "expression": "current_date()"}]},
                },
                {"name": "by_sex", "type": "filter", "input": "stamped", "config": {"filter": "sexo != 'Ambos sexos'"}},
            ],
            "outputs": [
                {"name": "last", "type": "file", "input": "stamped",
                 "config": {"path": "/out/last", "format": "json", "save_mode": "overwrite"}},
                {"name": "historic", "type": "file", "input": "stamped",
                 "config": {"path": "/out/historic", "format": "json", "save_mode": "append", "partition": "load_date"}},
                {"name": "keyed", "type": "delta", "input": "by_sex",
                 "config": {"table": "keyed", "save_mode": "merge", "primary_key": ["provincia", "municipio", "sexo"]}},
                {"name": "raw", "type": "delta", "input": "by_sex", "config": {"table": "raw", "save_mode": "append"}},
            ],
        }
    ]
}


@pytest.fixture()
def base(tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/poblacion2024.csv", "w", encoding="utf-8") as fh:
        fh.write(SAMPLE)
    return tmp_dir


def test_consistency_of_the_sample(spark, base):
    lines = spark.read.option("header", "true").option("sep", ";").csv(f"{base}/in/poblacion2024.csv")
    got = {tuple(r) for r in sex_violations(lines).collect()}
    assert got == {
        ("Norte", "Brezo", 100, 40, 50),
        ("Sur", "Cañada", 30, 30, None),
        ("Sur", "Duna", None, 1, 2),
        ("Sur", "Era", None, None, None),
    }


def test_duplicate_collapses_by_max(spark, base):
    with open(f"{base}/in/poblacion2024.csv", "a", encoding="utf-8") as fh:
        fh.write("Norte;Alba;Hombres;5\n")
    lines = spark.read.option("header", "true").option("sep", ";").csv(f"{base}/in/poblacion2024.csv")
    assert sex_violations(lines).count() == 4


def test_command_line_runs_and_checks(spark, base, capsys):
    from tallyloom.run_document import main

    doc_path = f"{base}/doc.json"
    with open(doc_path, "w", encoding="utf-8") as fh:
        json.dump(DOCUMENT, fh)
    assert main([doc_path, "--check"]) == 0
    assert main([doc_path, "--param", "year=2024", "--base", base]) == 0
    out = capsys.readouterr().out.strip().splitlines()
    assert len(out) == 5 and all("\twritten\t" in line for line in out[1:])
    bad = json.loads(json.dumps(DOCUMENT))
    bad["dataflows"][0]["outputs"][0]["type"] = "jdbc"
    with open(doc_path, "w", encoding="utf-8") as fh:
        json.dump(bad, fh)
    assert main([doc_path, "--param", "year=2024", "--base", base]) == 2


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_consistency_sample_under_both_ansi_modes(spark, base, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        lines = spark.read.option("header", "true").option("sep", ";").csv(f"{base}/in/poblacion2024.csv")
        assert sex_violations(lines).count() == 4
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
