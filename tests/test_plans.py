"""Plan shape: filters reach the scan, work stays in the JVM, no cartesian products."""

from __future__ import annotations

import pytest

from tallyloom.plans import consistency, deliveries, diffs, loads, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(consistency.sex_pivot_wide(spark, sf001))
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,poblacion2024.csv)]" in plan
    assert "ReadSchema: struct<source_file:string,provincia:string,municipio:string,sexo:string,total:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        consistency.sex_consistency_all_files,
        consistency.current_sex_consistency,
        diffs.revision_diff_summary,
        diffs.year_over_year_diff_all,
        deliveries.census_current_rows,
        deliveries.census_normalized,
        trends.municipal_population_wide,
        trends.approx_distinct_municipalities,
        loads.window_field_rank,
    ],
)
def test_no_python_and_no_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_current_lines_combine_before_the_shuffle(spark, sf001):
    plan = _plan(deliveries.census_current_rows(spark, sf001))
    assert "partial_max" in plan


def test_rank_limit_is_applied_before_the_window_shuffle(spark, sf001):
    plan = _plan(trends.top_municipalities_per_province(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_diff_summary_needs_no_join(spark, sf001):
    plan = _plan(diffs.revision_diff_summary(spark, sf001))
    assert "Join" not in plan


def test_upsert_plan_is_skew_splittable_and_broadcasts_small_sources_at_run_time(spark, sf001):
    from tallyloom.operators.merge import merge_upsert
    from tallyloom.sources.census import census_table

    target = census_table(spark, sf001, "census_keyed")
    source = census_table(spark, sf001, "census_revisions").select("provincia", "municipio", "sexo", "total")
    merged = merge_upsert(target, source, ["provincia", "municipio", "sexo"])
    planned = _plan(merged)
    assert "FullOuter" not in planned
    assert "LeftOuter" in planned and "LeftAnti" in planned
    merged.write.format("noop").mode("overwrite").save()
    final = merged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final


def test_all_yearly_comparisons_read_the_lines_once(spark, sf001):
    plan = _plan(diffs.year_over_year_diff_all(spark, sf001))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_diff_rows_use_splittable_joins_only(spark, sf001):
    plan = _plan(diffs.revision_diff(spark, sf001))
    assert "FullOuter" not in plan and "LeftAnti" in plan and "LeftOuter" in plan
    assert plan.count("FileScan") <= 4


def test_corrected_lines_are_widened_in_one_shuffle(spark, sf001):
    plan = _plan(consistency.current_sex_consistency(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
