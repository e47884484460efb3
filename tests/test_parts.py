"""Keyed tables in parts: what an upsert writes and what a reader sees."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.merge import MergeConflictError
from tallyloom.session import new_run_dir
from tallyloom.sinks.parts import PartedTable, hashed_parts, value_parts

SCHEMA = "town string, sex string, total string"


def _table(spark, parts=64, base=None):
    return PartedTable(spark, new_run_dir(spark, "parts"), ["town", "sex"], hashed_parts(["town", "sex"], parts, "total"), base)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_an_upsert_writes_only_the_buckets_of_its_keys(spark):
    table = _table(spark)
    first = [(f"t{i}", "H", str(i)) for i in range(500)]
    assert table.upsert(spark.createDataFrame(first, SCHEMA)) == 1
    assert len(table.parts_written(1)) == 64
    assert table.upsert(spark.createDataFrame([("t7", "H", "new")], SCHEMA)) == 2
    assert len(table.parts_written(2)) == 1
    assert table.written(2).count() < 40
    assert _rows(table.read()) == sorted(first[:7] + [("t7", "H", "new")] + first[8:], key=str)
    assert table.upsert(spark.createDataFrame([], SCHEMA)) is None and table.versions() == [1, 2]


def test_base_rows_count_until_their_part_is_written(spark):
    base = new_run_dir(spark, "base")
    old = [("a", "H", "1"), ("a", "H", "2"), ("b", "H", "3"), (None, "H", "4"), (None, "H", "4")]
    spark.createDataFrame(old, SCHEMA).write.parquet(base)
    table = _table(spark, base=base)
    assert _rows(table.read()) == sorted(old, key=str)
    table.upsert(spark.createDataFrame([("a", "H", "9", "x"), (None, "H", "5", "y")], SCHEMA + ", note string"))
    assert _rows(table.read()) == sorted(
        [("a", "H", "9", "x")] * 2 + [("b", "H", "3", None), (None, "H", "5", "y")] + [(None, "H", "4", None)] * 2, key=str)
    table.upsert(spark.createDataFrame([("b", "H", "0")], SCHEMA))
    assert ("b", "H", "0", None) in _rows(table.read()) and table.read().count() == 6


def test_conflicts_are_found_before_anything_is_written(spark):
    table = _table(spark, 4)
    table.upsert(spark.createDataFrame([("a", "H", "1")], SCHEMA))
    with pytest.raises(MergeConflictError):
        table.upsert(spark.createDataFrame([("a", "H", "2"), ("a", "H", "3")], SCHEMA))
    assert table.versions() == [1]


def test_rows_without_a_key_are_spread(spark):
    rows = spark.range(1000).select(F.lit(None).cast("string").alias("town"), F.lit("H").alias("sex"), F.col("id").cast("string").alias("total"))
    assert rows.select(hashed_parts(["town", "sex"], 8, "total")).distinct().count() == 8


def test_parts_by_value_tell_null_and_letter_case_apart(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a",), ("A",), ("none",)], "town string")
    assert rows.select(value_parts("town")).distinct().count() == 5
