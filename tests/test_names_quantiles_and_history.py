"""Spelling variants, estimated quantiles, fingerprints, histories and document runs against plain Python."""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date

from tallyloom.plans import deliveries, loads, trends
from tests.oracle import duckdb_rows


def test_name_variants_against_plain_python(spark, odd):
    lines = Counter()
    for column in ("provincia", "municipio"):
        tables = " UNION ALL ".join(f"SELECT {column} FROM {t}" for t in ("census_rows", "census_revisions", "census_keyed"))
        lines.update({(column, raw): n for raw, n in duckdb_rows(odd, f"SELECT {column}, count(*) FROM ({tables}) GROUP BY 1")[1] if raw is not None})
    spellings = defaultdict(list)
    for column, raw in lines:
        spellings[column, " ".join(unicodedata.normalize("NFC", raw).split()).casefold()].append(raw)
    expected = {(c, raw, lines[c, raw]) for (c, _), raws in spellings.items() if len(raws) > 1 for raw in raws}
    found = deliveries.unicode_name_variants(spark, odd).collect()
    assert expected and {(r["column"], r.raw, r.lines) for r in found} == expected
    assert len(found) == len(expected)


def test_estimated_quantiles_are_close_in_rank(spark, odd):
    values = defaultdict(dict)
    lines = "SELECT source_file, provincia, municipio, total FROM census_rows WHERE sexo = 'Ambos sexos'"
    for file, province, town, total in duckdb_rows(odd, lines)[1]:
        number = (total or "").strip().replace(".", "")
        if province is not None and town is not None and re.fullmatch(r"[+-]?[0-9]+", number) and abs(int(number)) < 1 << 63:
            own = values[file, province]
            own[town] = max(own.get(town, -math.inf), int(number))
    found = trends.approx_population_quantiles(spark, odd).collect()
    assert {(r.source_file, r.provincia): r.n for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        ordered = sorted(values[r.source_file, r.provincia].values())
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(ordered, 1) if v == value]
            assert ranks and min(abs(i - math.ceil(share * r.n)) for i in ranks) <= 0.01 * r.n


def test_fingerprint_depends_on_the_lines_alone(spark, odd):
    rows = [("a", "p", "m", "s", str(i % 50)) for i in range(200)] + [("a", None, "m", "s", "1"), ("a", "m", None, "s", "1")]
    schema = "source_file string, provincia string, municipio string, sexo string, total string"
    prints = lambda rows, tasks: deliveries.snapshot_fingerprints(spark.createDataFrame(rows, schema).repartition(tasks)).collect()
    first = prints(rows, 1)
    assert (first[0].line_count, first[0].distinct_lines) == (202, 52)
    assert prints(rows[::-1], 5) == first
    for changed in (rows[1:], rows + rows[:1], rows[:-1] + [rows[-2]], rows[1:] + [("a", "p", "m", "s", "1")]):
        assert prints(changed, 2)[0].fingerprint != first[0].fingerprint
    per_file = " UNION ALL ".join(f"SELECT source_file FROM {t}" for t in ("census_rows", "census_revisions"))
    found = deliveries.snapshot_fingerprint(spark, odd).collect()
    assert {(r.source_file, r.line_count) for r in found} == set(duckdb_rows(odd, f"SELECT source_file, count(*) FROM ({per_file}) GROUP BY 1")[1])


def test_every_output_of_a_valid_document_is_reported(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    valid = {r.doc_id for r in loads.dataflow_document_check(spark, root).where("valid").collect()}
    documents = duckdb_rows(root, "SELECT doc_id, document FROM dataflow_docs")[1]
    outputs = {doc: sum(len(flow["outputs"]) for flow in json.loads(text)["dataflows"]) for doc, text in documents if doc in valid}
    found = loads.dataflow_document_run(spark, root).collect()
    assert Counter(r.doc_id for r in found) == Counter(outputs) and sum(outputs.values())
    assert {r.status for r in found} <= {"written", "failed", "not_run"}
    assert all((r.error is None) == (r.status != "failed") and (r.rows_written is None) == (r.status != "written") for r in found)
    assert any(r.rows_written for r in found)
