"""Jobs that only report: rows per failing check, what a yearly run's outputs did, and the history folder as rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyloom.plans.blocks import offending_row_counts
from tallyloom.plans.consistency import year_violations
from tallyloom.plans.diffs import revision_diff
from tallyloom.plans.loads import population_dataflow_run_report


def test_each_check_counts_its_offending_rows(spark, sf001):
    got = {r.check: r.rows for r in offending_row_counts(spark, sf001).collect()}
    assert got == {"sex_consistency": year_violations(spark, sf001).count(), "revision_diff": revision_diff(spark, sf001).count()}
    assert all(got.values())


def test_one_dataset_feeds_every_output_up_to_a_conflict(spark, sf001):
    rows = population_dataflow_run_report(spark, sf001).orderBy("output_index").collect()
    lines = spark.read.parquet(f"{sf001}/census_rows.parquet").where(F.col("source_file") == "poblacion2024.csv").count()
    assert [(r.kind, r.status) for r in rows] == [("file", "written"), ("file", "written"), ("delta", "failed"), ("delta", "not_run")]
    assert [r.rows_written for r in rows[:2]] == [lines, lines]
