"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read again, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, component)`` for each node of ``links``; ``component`` is one of its nodes.

    Every round, each node merges into the neighbour that comes first in an order
    drawn anew for the round, if that neighbour precedes it.  Chains as well as
    stars shrink by a constant factor a round, so the rounds grow with the
    logarithm of the largest component.  A node with very many neighbours is a
    grouped minimum with partial sums and a join that Spark can split.  Links with
    a NULL end or from a node to itself connect nothing.
    """
    edges = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    member = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), c.alias("node"))
        both = edges.union(edges.select("b", "a"))
        into = both.groupBy("a").agg(F.least(F.min(rank(F.col("b"))), rank(F.col("a")))["node"].alias("into"))
        into = stored(into, "merges")
        member = stored(
            member.join(into.withColumnRenamed("a", "component"), "component", "left")
            .select("node", F.coalesce("into", "component").alias("component")), "members")
        ends = edges.join(into, "a").select(F.col("into").alias("a"), F.col("b").alias("other"))
        ends = ends.join(into.select(F.col("a").alias("other"), F.col("into").alias("b")), "other")
        edges = stored(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .where("a != b").distinct(), "links")
    return member
