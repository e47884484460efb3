"""Jobs that move each row no more often, and to no fewer tasks, than they need; all rows here are made up."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from tallyloom.operators.diff import consecutive_summary, diff_summary
from tallyloom.operators.merge import merge_upsert
from tallyloom.plans.changes import suspect_row_trace
from tallyloom.plans.deliveries import _most_frequent, duplicate_line_report
from tallyloom.plans.diffs import year_over_year_diff_all
from tallyloom.plans.loads import _newest_delivery
from tallyloom.plans.recovery import migrated_history
from tallyloom.sinks import tables
from tallyloom.sinks.tables import TableStore

KEYS, LINE = ["provincia", "municipio", "sexo"], "provincia string, municipio string, sexo string, total string"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_migration_keeps_a_load_date_spread_over_tasks(spark):
    lines = spark.createDataFrame([("2024-01-01", "f", '{"total": 1}')], "load_date string, file_name string, line string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the history were large
    try:
        new = migrated_history(lines)
        assert "BroadcastHashJoin" in plan(new) and "SortMergeJoin" not in plan(new)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_whole_load_merges_alike_with_fewer_shuffles(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 3, "z"), (None, 4, "n")], "k string, v int, flag string")
    source = spark.createDataFrame([("a", None, "s"), ("c", 9, "t"), (None, 8, "u")], "k string, v int, added string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        two_joins, one_join = merge_upsert(target, source, ["k"]), merge_upsert(target, source, ["k"], whole_load=True)
        shuffles = [plan(df).count("Exchange hashpartitioning") for df in (one_join, two_joins)]
        rows = lambda df: sorted(map(str, df.collect()))
        assert one_join.columns == two_joins.columns and rows(one_join) == rows(two_joins)
        assert shuffles[0] == 2 < shuffles[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_whole_load_moves_its_lines_only_once(spark, tmp_dir):
    rows = [("a", "m", "H", "1", "f", dt.datetime(2024, 1, 1), 1), ("a", "m", "H", "2", "f", dt.datetime(2024, 1, 2), 2),
            (None, "m", "H", "3", "f", dt.datetime(2024, 1, 1), 3), (None, "m", "H", "3", "f", dt.datetime(2024, 1, 1), 4)]
    lines = spark.createDataFrame(rows, f"{LINE}, source_file string, ingested_at timestamp_ntz, row_id bigint")
    table = spark.createDataFrame([("a", "m", "H", "0", "ok"), (None, "m", "H", "9", "ok")], f"{LINE}, flag string")
    newest, keyless = _newest_delivery(lines)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both were large
    try:
        assert plan(merge_upsert(table, newest, KEYS, whole_load=True)).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    store = TableStore(spark, tmp_dir)
    store.adopt("t", table)
    record = store.upsert("t", newest, KEYS, unique_source=True, whole_load=True, only_inserted=keyless)
    assert (record.rows_in, record.rows_after) == (3, 4)
    assert sorted(map(str, store.read("t").select("provincia", "total", "flag").collect())) == sorted(
        str(Row(provincia=p, total=t, flag=f)) for p, t, f in [("a", "2", "ok"), (None, "9", "ok"), (None, "3", None), (None, "3", None)])


def test_next_whole_load_leaves_the_table_where_it_is(spark, tmp_dir, monkeypatch):
    plans = []

    def seen(*args):
        merged = merge_upsert(*args)
        plans.append(plan(merged))
        return merged

    monkeypatch.setattr(tables, "merge_upsert", seen)
    store, named = TableStore(spark, tmp_dir), len(spark.catalog.listTables())
    store.adopt("t", spark.createDataFrame([("a", "m", "H", "0", "ok"), ("a", "m", "H", "1", "copy"), (None, "m", "H", "9", "ok")], f"{LINE}, flag string"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both were large
    try:
        for total in ("2", "3"):
            load = spark.createDataFrame([("a", "m", "H", total), ("b", "m", total, total)], LINE)
            keyless = spark.createDataFrame([(None, "m", "H", total)], LINE)
            store.upsert("t", load, KEYS, unique_source=True, whole_load=True, only_inserted=keyless)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [p.count("Exchange hashpartitioning") for p in plans] == [2, 1]
    rows = lambda version: sorted((r.provincia or "", r.sexo, r.total, r.flag or "") for r in TableStore(spark, tmp_dir).read("t", version).collect())
    first = [("", "H", "2", ""), ("", "H", "9", "ok"), ("a", "H", "2", "copy"), ("a", "H", "2", "ok"), ("b", "2", "2", "")]
    assert rows(2) == first
    assert rows(3) == sorted([("", "H", "2", ""), ("", "H", "3", ""), ("", "H", "9", "ok"), ("a", "H", "3", "copy"), ("a", "H", "3", "ok"),
                              ("b", "2", "2", ""), ("b", "3", "3", "")])
    assert len(spark.catalog.listTables()) == named


def test_consecutive_summary_counts_as_single_comparisons_do(spark):
    rows = [(2020, "p", "m", "H", "1"), (2020, "p", "m", "H", "2"), (2020, None, "m", "H", "1"), (2020, "p", "gone", "H", None),
            (2021, "p", "m", "H", "1"), (2021, None, "m", "H", "1"), (2021, "p", "new", "H", None),
            (2022, "p", "m", "H", "3"), (2022, "p", "new", "H", None), (2022, "p", "new", "H", None)]
    lines = spark.createDataFrame(rows, f"year int, {LINE}")
    got = {tuple(r) for r in consecutive_summary(lines, "year", KEYS, [*KEYS, "total"], 2021, 2022).collect()}
    of = lambda year: lines.where(F.col("year") == year).drop("year")
    assert got == {(year, *r) for year in (2021, 2022) for r in diff_summary(of(year - 1), of(year), KEYS).collect()}


def test_yearly_comparison_takes_only_the_yearly_files(spark, tmp_dir):
    rows = [("poblacion2023.csv", "p", "m", "H", "1"), ("poblacion2024.csv", "p", "m", "H", "2"), ("poblacion2024_rev1.csv", "p", "m", "H", "3")]
    spark.createDataFrame(rows, f"source_file string, {LINE}").write.parquet(f"{tmp_dir}/census_rows.parquet")
    got = {tuple(r) for r in year_over_year_diff_all(spark, tmp_dir).collect()}
    assert got == {(2023, "NUEVO", 1), (2024, "MODIFICADO", 1)}


def test_only_lines_with_a_repeated_hash_are_compared_as_text(spark, tmp_dir):
    at = lambda day: dt.datetime(2024, 1, day)
    # The third and fourth line differ only in which column is NULL, so their hashes are equal.
    rows = [(at(2), "f", "p", None, "H", "1"), (at(1), "f", "p", None, "H", "1"), (at(3), "f", "x", None, "H", "1"), (at(4), "f", None, "x", "H", "1")]
    spark.createDataFrame(rows, f"ingested_at timestamp_ntz, source_file string, {LINE}").write.parquet(f"{tmp_dir}/census_rows.parquet")
    report = duplicate_line_report(spark, tmp_dir)
    assert [tuple(r) for r in report.collect()] == [("f", "p", None, "H", "1", 2, at(1), at(2))]
    assert "LeftSemi" in plan(report)


def test_most_frequent_text_counts_lines(spark):
    counted = spark.createDataFrame([("1", "b", 5), ("1", "a", 2), ("1", "a", 2), ("2", "d", 1), ("2", "c", 1)], "code string, name string, lines bigint")
    assert {tuple(r) for r in _most_frequent(counted, "name").collect()} == {("1", "b"), ("2", "c")}


def test_trace_leaves_lines_of_other_keys_where_they_are(spark, tmp_dir):
    at = dt.datetime(2024, 1, 1)
    keyed = [("p", "m", "H", "1", "suspect"), ("p", "n", "H", "1", None)]
    spark.createDataFrame(keyed, f"{LINE}, quality_flag string").write.parquet(f"{tmp_dir}/census_keyed.parquet")
    for table, when in (("census_rows", "ingested_at"), ("census_revisions", "published_at")):
        lines = [(1, "f", at, "p", "m", "H", "1"), (2, "f", at, "p", "m", "H", None), (3, "f", at, "p", "n", "H", "1")]
        spark.createDataFrame(lines, f"row_id bigint, source_file string, {when} timestamp_ntz, {LINE}").write.parquet(f"{tmp_dir}/{table}.parquet")
    found = suspect_row_trace(spark, tmp_dir)
    first_plan = plan(found)
    assert sorted((r.source, r.row_id, r.in_table) for r in found.collect()) == [
        ("census_revisions", 1, True), ("census_revisions", 2, False), ("census_rows", 1, True), ("census_rows", 2, False)]
    assert "LeftSemi, BuildRight" in first_plan
