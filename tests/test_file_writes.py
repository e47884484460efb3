"""What writing a partitioned file dataset again leaves there."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow as pa

from tallyloom.sinks.files import write_file


def test_loading_a_date_again_replaces_only_that_date(spark, tmp_dir):
    path, schema = f"{tmp_dir}/history", "town string, total string, load_date string"
    load = lambda rows: write_file(spark.createDataFrame(rows, schema), path, "json", "overwrite", "load_date",
                                   {"partitionOverwriteMode": "dynamic"})
    load([("a", "1", "2024-01-01"), ("b", "2", "2024-01-01"), ("a", "3", "2024-01-02")])
    before = {f.name: f.stat().st_mtime_ns for f in Path(path, "load_date=2024-01-01").iterdir()}
    for _ in range(2):
        load([("a", "4", "2024-01-02"), ("b", "5", "2024-01-02")])
    assert {f.name: f.stat().st_mtime_ns for f in Path(path, "load_date=2024-01-01").iterdir()} == before
    found = spark.read.schema(schema).json(path).collect()
    assert sorted((r.town, r.total) for r in found) == [("a", "1"), ("a", "4"), ("b", "2"), ("b", "5")]


def test_rows_reach_their_partition_before_the_last_one_is_read(spark, tmp_dir):
    path = f"{tmp_dir}/history"

    def rows(_):
        for _ in range(2):  # the second pushes the first out of Python's buffer
            yield pa.RecordBatch.from_pydict({"n": list(range(50_000)), "opened": [False] * 50_000, "day": ["a"] * 50_000})
        end, opened = time.monotonic() + 20, False
        while not opened and time.monotonic() < end:  # the file of the first rows
            opened = any(Path(path).rglob("part-*"))
            time.sleep(0.05)
        yield pa.RecordBatch.from_pydict({"n": [-1], "opened": [opened], "day": ["b"]})

    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_file(spark.range(1).coalesce(1).mapInArrow(rows, "n bigint, opened boolean, day string"), path, "json", "append", "day")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    found = spark.read.schema("n bigint, opened boolean, day string").json(path)
    assert found.count() == 100_001 and [r.opened for r in found.where("day = 'b'").collect()] == [True]
