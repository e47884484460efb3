"""Keyed upsert semantics through the table store."""

from __future__ import annotations

import pytest

from tallyloom.operators.merge import MergeConflictError, SchemaMismatchError
from tallyloom.sinks.tables import TableStore


def _store(spark, tmp_dir, target):
    store = TableStore(spark, tmp_dir)
    if target is not None:
        store.adopt("t", target)
    return store


def _rows(store):
    return sorted(tuple(r) for r in store.read("t").collect())


def test_absent_table_takes_source_as_is(spark, tmp_dir):
    store = _store(spark, tmp_dir, None)
    store.upsert("t", spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string"), ["k"])
    assert _rows(store) == [(1, "a"), (1, "b")]


@pytest.mark.parametrize(
    "target,source,expected",
    [
        ([(1, "a"), (2, "b")], [(2, "c"), (3, "d")], [(1, "a"), (2, "c"), (3, "d")]),
        ([(1, "a")], [(1, None)], [(1, None)]),
        ([(None, "a")], [(None, "a")], [(None, "a"), (None, "a")]),
        ([(1, "a")], [(2, "b"), (2, "c")], [(1, "a"), (2, "b"), (2, "c")]),
        ([(1, "a"), (1, "b")], [(1, "c")], [(1, "c"), (1, "c")]),
    ],
)
def test_upsert_cases(spark, tmp_dir, target, source, expected):
    schema = "k int, v string"
    store = _store(spark, tmp_dir, spark.createDataFrame(target, schema))
    store.upsert("t", spark.createDataFrame(source, schema), ["k"])
    assert _rows(store) == sorted(expected, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))


def test_repeated_source_key_matching_fails_and_keeps_table(spark, tmp_dir):
    schema = "k int, v string"
    store = _store(spark, tmp_dir, spark.createDataFrame([(1, "a")], schema))
    with pytest.raises(MergeConflictError):
        store.upsert("t", spark.createDataFrame([(1, "b"), (1, "c")], schema), ["k"])
    assert _rows(store) == [(1, "a")]
    assert store.current_version("t") == 1


def test_source_only_column_widens_table(spark, tmp_dir):
    store = _store(spark, tmp_dir, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    store.upsert("t", spark.createDataFrame([(2, "c", "x")], "k int, v string, w string"), ["k"])
    assert _rows(store) == [(1, "a", None), (2, "c", "x")]


def test_target_only_column_kept_on_update_null_on_insert(spark, tmp_dir):
    store = _store(spark, tmp_dir, spark.createDataFrame([(1, "a", "x")], "k int, v string, w string"))
    store.upsert("t", spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string"), ["k"])
    assert _rows(store) == [(1, "b", "x"), (2, "c", None)]


def test_upsert_is_idempotent_for_unique_keys(spark, tmp_dir):
    schema = "k int, v string"
    store = _store(spark, tmp_dir, spark.createDataFrame([(1, "a"), (2, "b")], schema))
    src = spark.createDataFrame([(2, "c"), (3, "d")], schema)
    store.upsert("t", src, ["k"])
    once = _rows(store)
    store.upsert("t", src, ["k"])
    assert _rows(store) == once


def test_incompatible_type_is_an_error(spark, tmp_dir):
    store = _store(spark, tmp_dir, spark.createDataFrame([(1, "a")], "k int, v string"))
    with pytest.raises(SchemaMismatchError):
        store.upsert("t", spark.createDataFrame([(1, 2.5)], "k int, v double"), ["k"])


def test_overwrite_keeps_previous_version_and_columns(spark, tmp_dir):
    store = _store(spark, tmp_dir, spark.createDataFrame([(1, "a", "x")], "k int, v string, w string"))
    store.overwrite("t", spark.createDataFrame([(5, "e")], "k int, v string"))
    assert _rows(store) == [(5, "e", None)]
    assert sorted(tuple(r) for r in store.read("t", version=1).collect()) == [(1, "a", "x")]


def test_append_twice_doubles_and_audits(spark, tmp_dir):
    store = _store(spark, tmp_dir, None)
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    store.append("t", df)
    store.append("t", df)
    assert len(_rows(store)) == 4
    audit = [(r.operation, r.rows_in, r.rows_after) for r in store.history().collect()]
    assert audit == [("append", 2, 2), ("append", 2, 4)]


def test_write_failing_midway_leaves_previous_version_current(spark, tmp_dir):
    from pyspark.sql import functions as F

    store = _store(spark, tmp_dir, spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    # made-up failure: the new rows raise while being computed, after some were written
    broken = spark.range(0, 1000, numPartitions=4).select(
        F.col("id").cast("int").alias("k"),
        F.when(F.col("id") == 999, F.raise_error(F.lit("disk lost"))).otherwise(F.lit("x")).alias("v"),
    )
    with pytest.raises(Exception):
        store.overwrite("t", broken)
    assert store.current_version("t") == 1
    assert _rows(store) == [(1, "a"), (2, "b")]
    with pytest.raises(Exception):
        store.upsert("t", broken, ["k"])
    assert _rows(store) == [(1, "a"), (2, "b")]
    store.overwrite("t", spark.createDataFrame([(3, "c")], "k int, v string"))
    assert _rows(store) == [(3, "c")]


def test_history_interleaves_tables_in_write_order(spark, tmp_dir):
    import threading

    store = _store(spark, tmp_dir, None)
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    store.append("a", df)
    store.append("b", df)
    store.upsert("a", spark.createDataFrame([(1, "z")], "k int, v string"), ["k"])
    threads = [threading.Thread(target=store.append, args=(name, df)) for name in ("c", "d")]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    audit = [(r.seq, r.table_name, r.operation) for r in store.history().collect()]
    assert [a[0] for a in audit] == [1, 2, 3, 4, 5]
    assert audit[:3] == [(1, "a", "append"), (2, "b", "append"), (3, "a", "merge")]
    assert sorted(a[1] for a in audit[3:]) == ["c", "d"]


def test_two_stores_on_one_folder(spark, tmp_dir):
    from tallyloom.sinks.tables import StaleTableError, TableStore

    a, b = TableStore(spark, tmp_dir), TableStore(spark, tmp_dir)
    a.first_load("t", spark.createDataFrame([("k", 1)], "k string, v int"))
    b.append("t", spark.createDataFrame([("l", 2, "new")], "k string, v int, extra string"))
    a.upsert("t", spark.createDataFrame([("k", 3)], "k string, v int"), ["k"])
    assert {tuple(r) for r in b.read("t").select("k", "v", "extra").collect()} == {("k", 3, None), ("l", 2, "new")}
    assert [r.seq for r in a.history().collect()] == [1, 2, 3]
    with pytest.raises(StaleTableError):
        a._write_version("t", spark.range(1), read=1)


def test_attached_data_is_read_but_never_changed(spark, tmp_dir):
    from tallyloom.sinks.tables import TableStore

    start = f"{tmp_dir}/elsewhere"
    spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int").write.parquet(start)
    store = TableStore(spark, f"{tmp_dir}/tables")
    store.attach("appended", start)
    store.attach("merged", start)
    store.append("appended", spark.createDataFrame([("a", 3)], "k string, v int"))
    store.upsert("merged", spark.createDataFrame([("a", 3)], "k string, v int"), ["k"])
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(store.read("appended")) == [("a", 1), ("a", 3), ("b", 2)]
    assert rows(store.read("merged")) == [("a", 3), ("b", 2)]
    assert rows(store.read("merged", 0)) == rows(spark.read.parquet(start)) == [("a", 1), ("b", 2)]
