"""Documents dealt into bundles that later steps can address without moving the texts.

A bundle holds whole documents of one task's input, up to a size in bytes.  The
bundles are written once, bucketed by bundle number, so grouping them again or
joining small results back to them shuffles only the small side.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import new_run_dir

# Bundles that one task of a later step reads, on average.
_BUNDLES_PER_BUCKET = 4


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def write_bundles(docs: DataFrame, text: str, bundle: str, bundle_bytes: int) -> tuple[DataFrame, int]:
    """``docs`` with a bundle number, stored under the shared folder; and their total text bytes."""
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, -(-total // (bundle_bytes * _BUNDLES_PER_BUCKET)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, task = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            upto = before + np.cumsum(sizes + 1)
            numbers = pa.array(task + upto // bundle_bytes, pa.int64())
            before = int(upto[-1]) if len(upto) else before
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers], [*batch.schema.names, bundle])

    table = f"bundles_{uuid.uuid4().hex}"
    dealt = docs.mapInArrow(deal, docs.withColumn(bundle, F.lit(0).cast("long")).schema)
    (dealt.write.format("parquet").bucketBy(buckets, bundle).option("compression", "zstd")
     .option("path", f"{new_run_dir(spark, 'bundles')}/table").saveAsTable(table))
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # an external table: the name goes, the files stay
    return stored, total


def packed(numbers: np.ndarray) -> bytes:
    """Rising whole numbers as compressed gaps."""
    gaps = np.diff(numbers.astype(np.uint64), prepend=np.uint64(0))
    width = int(np.min_scalar_type(int(gaps.max())).itemsize) if len(gaps) else 1
    planes = gaps.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    return b"%d %d " % (len(gaps), width) + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that :func:`packed` was given."""
    n, width, body = data.split(b" ", 2)
    n, width = int(n), int(width)
    planes = np.frombuffer(pa.decompress(body, n * width, codec="zstd", asbytes=True), np.uint8)
    gaps = np.ascontiguousarray(planes.reshape(width, n).T).view(f"<u{width}").reshape(-1)
    return np.cumsum(gaps, dtype=np.uint64)
