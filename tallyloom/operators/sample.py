"""Samples that every task can start and that do not depend on how the data lies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.keys import col_of


def sample_per_group(df: DataFrame, group: str, identity: list[str], k: int, seed: int = 0) -> DataFrame:
    """``k`` rows of each value of ``group``, or all if there are fewer, each equally likely over many seeds.

    The rows with the smallest hashes of seed and ``identity`` (columns that tell rows
    apart; NULL is a value) are taken.  So the same rows come out however the data is
    stored, and a task sends no more than ``k`` rows of a group on.
    """
    parts = [part for c in identity for part in (col_of(c).isNull(), col_of(c))]
    order = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), *parts), *[col_of(c) for c in identity])
    return df.withColumn("_drawn", F.row_number().over(order)).where(F.col("_drawn") <= k).drop("_drawn")
