"""Places and running sums over an order that spans many tasks.

A window over all rows, or over one group that holds most of them, is sorted in a
single task.  Here rows are dealt to tasks by ranges of the order, each range is
summed once, and every range starts from the sums of those before it.  So a large
group is spread over all tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.keys import col_of
from tallyloom.session import new_run_dir

_GROUP, _RANGE, _ROW = "_group", "_range", "_row"


def running_totals(df: DataFrame, groups: list[str], order: list[Column], sums: dict[str, Column] | None = None,
                   place: str = "place") -> DataFrame:
    """``df`` with each row's place in its group and sums of the rows up to it.

    Rows of equal ``groups`` (NULL is a value; no groups means all rows) are put in
    ``order``; rows that tie on it follow each other in any order.  ``place`` counts
    from 1.  For each ``name`` in ``sums``, the column ``name`` is the sum of its
    expression over the rows up to and with this one, and ``name_whole`` over the
    whole group.  NULLs add nothing; a sum of NULLs alone is NULL.
    """
    spark, sums = df.sparkSession, sums or {}
    group = F.struct(*[col_of(g) for g in groups]) if groups else F.struct(F.lit(0))
    rows = df.select("*", group.alias(_GROUP), *[value.alias(f"_of_{name}") for name, value in sums.items()],
                     F.monotonically_increasing_id().alias(_ROW))
    order = [*order, F.col(_ROW)]
    dealt = rows.repartitionByRange(F.col(_GROUP), *order).withColumn(_RANGE, F.spark_partition_id())
    path = new_run_dir(spark, "running-totals")
    dealt.write.parquet(path)  # all steps below must see the same ranges
    dealt = spark.read.schema(dealt.schema).parquet(path)

    of_range = dealt.groupBy(_GROUP, _RANGE).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_of_{name}").alias(f"_sum_{name}") for name in sums])
    ranges = Window.partitionBy(_GROUP)
    before = ranges.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = of_range.select(
        _GROUP, _RANGE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        *[F.sum(f"_sum_{name}").over(before).alias(f"_before_{name}") for name in sums],
        *[F.sum(f"_sum_{name}").over(ranges).alias(f"{name}_whole") for name in sums])

    inside = Window.partitionBy(_GROUP, _RANGE).orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = dealt.select("*", F.row_number().over(inside).alias("_at"),
                         *[F.sum(f"_of_{name}").over(so_far).alias(f"_here_{name}") for name in sums])
    here, there = [lambda n, p=p: F.col(f"_{p}_{n}") for p in ("here", "before")]
    total = lambda n: F.coalesce(here(n) + there(n), here(n), there(n))
    return local.join(carried, [_GROUP, _RANGE]).select(
        *[col_of(c) for c in df.columns], (F.col("_before") + F.col("_at")).alias(place),
        *[c for name in sums for c in (total(name).alias(name), F.col(f"{name}_whole"))])
