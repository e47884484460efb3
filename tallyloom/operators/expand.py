"""Turning (row, multiplicity) back into repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows produced per generated chunk; bounds the array a single row expands into.
CHUNK_ROWS = 4096


def expand_counts(df: DataFrame, count_col: str, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Repeat every row ``count_col`` times and drop the count column.

    Operators pre-aggregate identical rows before a shuffle and carry a count; this
    restores the rows.  Expansion happens in two generator steps (chunks, then rows
    within a chunk) so no single row materialises an array larger than ``chunk``;
    the chunks are dealt anew in between, so the copies of one row spread over tasks.
    """
    n = F.col(count_col).cast("bigint")
    chunked = df.filter(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint")))
    )
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)
    return chunked.withColumn("_size", size).hint("rebalance").withColumn("_rep", F.explode(F.sequence(F.lit(1).cast("bigint"), "_size"))).drop(
        "_chunk", "_rep", "_size", count_col
    )
