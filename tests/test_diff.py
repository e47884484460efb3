"""Keyed snapshot diff: edge cases and properties."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.operators.diff import DiffSchemaError, diff_summary, snapshot_diff
from tallyloom.operators.unchanged import without_unchanged_parts
from tests.oracle import canon

SCHEMA = "k1 string, k2 string, v string"
KEYS = ["k1", "k2"]


def _labels(spark, old, new, keys=KEYS, schema=SCHEMA):
    o = spark.createDataFrame(old, schema)
    n = spark.createDataFrame(new, schema)
    return sorted(r.TIPO_CAMBIO for r in snapshot_diff(o, n, keys).collect())


@pytest.mark.parametrize(
    "old,new,expected",
    [
        ([("a", "1", "x")], [("a", "1", "x")], []),
        ([("a", "1", None)], [("a", "1", None)], []),
        ([("a", "1", None)], [("a", "1", "x")], ["MODIFICADO"]),
        ([("a", "1", "1.000")], [("a", "1", "1000")], ["MODIFICADO"]),
        ([("a", "1", "x")], [], ["ELIMINADO"]),
        ([], [("a", "1", "x")], ["NUEVO"]),
        ([("a", None, "x")], [("a", None, "x")], ["ELIMINADO", "NUEVO"]),
        ([("a", "1", "x"), ("a", "1", "y")], [("a", "1", "x"), ("a", "1", "y")], ["MODIFICADO", "MODIFICADO"]),
        ([(None, None, "x")], [], ["ELIMINADO"]),
    ],
)
def test_diff_cases(spark, old, new, expected):
    assert _labels(spark, old, new) == expected


def test_key_only_table_is_never_modified(spark):
    schema = "k1 string, k2 string"
    old = [("a", "1"), ("b", "2")]
    new = [("a", "1"), ("c", "3")]
    assert _labels(spark, old, new, schema=schema) == ["ELIMINADO", "NUEVO"]


def test_extra_new_column_is_ignored_and_missing_one_fails(spark):
    o = spark.createDataFrame([("a", "1", "x")], SCHEMA)
    n = spark.createDataFrame([("a", "1", "x", "extra")], SCHEMA + ", w string")
    assert snapshot_diff(o, n, KEYS).count() == 0
    with pytest.raises(DiffSchemaError):
        snapshot_diff(n, o, KEYS)


def test_output_columns(spark):
    o = spark.createDataFrame([("a", "1", "x")], SCHEMA)
    n = spark.createDataFrame([("a", "1", "y")], SCHEMA)
    cols = snapshot_diff(o, n, KEYS).columns
    assert cols == ["old_k1", "old_k2", "old_v", "new_k1", "new_k2", "new_v", "TIPO_CAMBIO"]


def test_repeated_keys_give_every_pairing(spark):
    # 3 old and 2 new lines on one key, totals all different: 6 modified pairs.
    old = [("a", "1", str(i)) for i in range(3)]
    new = [("a", "1", str(10 + i)) for i in range(2)]
    assert _labels(spark, old, new) == ["MODIFICADO"] * 6


def test_heavy_repeats_expand_across_chunks(spark):
    # one identical old line repeated 5000 times, removed: 5000 ELIMINADO rows.
    o = spark.createDataFrame([("a", "1", "x")] * 5000, SCHEMA)
    n = spark.createDataFrame([], SCHEMA)
    assert snapshot_diff(o, n, KEYS).count() == 5000
    assert diff_summary(o, n, KEYS).collect()[0]["count"] == 5000


rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["1", "2"]), st.sampled_from(["x", "y", None])),
    max_size=8,
    unique=True,
)


@settings(max_examples=15, deadline=None)
@given(old=rows, new=rows)
def test_properties_on_unique_keys(spark, old, new):
    old = list({(a, b): (a, b, v) for a, b, v in old}.values())
    new = list({(a, b): (a, b, v) for a, b, v in new}.values())
    assert _labels(spark, old, old) == []
    forward = _labels(spark, old, new)
    backward = _labels(spark, new, old)
    swap = {"NUEVO": "ELIMINADO", "ELIMINADO": "NUEVO", "MODIFICADO": "MODIFICADO"}
    assert sorted(swap[x] for x in forward) == backward


repeated = st.lists(
    st.tuples(st.sampled_from(["a", None]), st.sampled_from(["1", "2"]), st.sampled_from(["x", "y", None])),
    max_size=10,
)


@settings(max_examples=15, deadline=None)
@given(old=repeated, new=repeated)
def test_summary_counts_equal_change_rows(spark, old, new):
    o = spark.createDataFrame(old, SCHEMA)
    n = spark.createDataFrame(new, SCHEMA)
    rows = Counter(r.TIPO_CAMBIO for r in snapshot_diff(o, n, KEYS).collect())
    summary = {r.TIPO_CAMBIO: r["count"] for r in diff_summary(o, n, KEYS).collect()}
    assert summary == dict(rows)


keyed_rows = st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["x", "y", None]), max_size=4)


@settings(max_examples=15, deadline=None)
@given(old=keyed_rows, new=keyed_rows)
def test_upserted_table_differs_from_source_only_by_removed_rows(spark, old, new):
    from tallyloom.operators.merge import merge_upsert

    schema = "k string, v string"
    o = spark.createDataFrame(list(old.items()), schema)
    n = spark.createDataFrame(list(new.items()), schema)
    merged = merge_upsert(o, n, ["k"])
    labels = Counter(r.TIPO_CAMBIO for r in snapshot_diff(merged, n, ["k"]).collect())
    assert set(labels) <= {"ELIMINADO"}
    assert labels.get("ELIMINADO", 0) == len(set(old) - set(new))


def test_unchanged_parts_stay_out_of_the_join(spark):
    same = [(f"p{i % 7}", f"m{i}", str(i)) for i in range(3000)]
    odd = [(None, "m1", "5"), ("p1", "twice", "1"), ("p1", "twice", "2"), ("p1", "again", "3"), ("p1", "again", "3")]
    schema = "p string, m string, total string"
    old = spark.createDataFrame(same + odd + [("p", "x", None), ("p", "gone", "1")], schema)
    new = spark.createDataFrame(same[::-1] + odd + [("p", "x", ""), ("p", "fresh", "1")], schema)
    left, right = without_unchanged_parts(old, new, ["p", "m"])
    assert left.count() < 20 and right.count() < 20
    found, expected = snapshot_diff(left, right, ["p", "m"]), snapshot_diff(old, new, ["p", "m"])
    assert canon(found.collect()) == canon(expected.collect())
    assert found.count() == 7  # one modified, one gone, one fresh, two of the NULL key, two of the key with two lines
