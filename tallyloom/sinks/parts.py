"""Keyed tables kept in parts, of which an upsert writes only those it touches.

A part holds all rows with one value of an expression over the key: a bucket of its
hash, or a column's value.  The table is a folder ``version=<n>`` for each write with a
folder for every part written then.  Of each part the newest version counts.  Nothing is
deleted, and a version counts once Spark has committed it, so readers never see half a
write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.keys import any_null, col_of
from tallyloom.operators.merge import check_no_conflicts, merge_upsert
from tallyloom.sinks.folders import committed, folders_named

_PART = "_part"


def hashed_parts(keys: list[str], parts: int, spread: str) -> Column:
    """One of ``parts`` buckets by the hash of the key.

    Rows with a NULL key part match nothing and can lie anywhere, so the column
    ``spread`` takes part in their hash; otherwise they would fill few buckets.
    """
    extra = F.when(any_null(keys), F.xxhash64(col_of(spread)))
    return F.pmod(F.xxhash64(*[col_of(k) for k in keys], extra), F.lit(parts)).cast("string")


def value_parts(column: str) -> Column:
    """A part for each value of a column, NULL included; letter case and symbols tell values apart."""
    return F.when(col_of(column).isNull(), "none").otherwise(F.concat(F.lit("v"), F.hex(col_of(column))))


class PartedTable:
    """A keyed table under ``path``, cut into parts by the column expression ``part``.

    ``base`` names Parquet data that the table starts from.  It is only read: its rows
    count for every part that no upsert has written yet.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], part: Column, base: str | None = None):
        self.spark, self.path, self.keys, self.part, self.base = spark, path.rstrip("/"), keys, part, base

    def versions(self) -> list[int]:
        """The committed versions, oldest first."""
        return sorted(map(int, committed(self.spark, self.path, "version=")))

    def parts_written(self, version: int) -> list[str]:
        """The parts that a version wrote."""
        return sorted(folders_named(self.spark, f"{self.path}/version={version}", f"{_PART}="))

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """The table's rows: the newest version of every part, or of those in ``parts``.

        Rows written before the table had a column show NULL in it.
        """
        newest, versions = {}, self.versions()
        for version in versions:
            newest |= folders_named(self.spark, f"{self.path}/version={version}", f"{_PART}=")
        wanted = list(newest.values()) if parts is None else [newest[p] for p in parts if p in newest]
        found = []
        if self.base is not None:
            rows = self.spark.read.parquet(self.base)
            if parts is not None:
                rows = rows.where(self.part.isin(parts))
            found.append(rows.where(~self.part.isin(list(newest))) if newest else rows)
        if versions:
            schema = self.spark.read.parquet(f"{self.path}/version={versions[-1]}").drop(_PART).schema
            found.append(self.spark.read.schema(schema).parquet(*wanted) if wanted else self.spark.createDataFrame([], schema))
        if not found:
            raise LookupError(f"no table under {self.path}")
        return found[0] if len(found) == 1 else found[0].unionByName(found[1], allowMissingColumns=True)

    def written(self, version: int) -> DataFrame:
        """The rows that a version wrote."""
        return self.spark.read.parquet(f"{self.path}/version={version}").drop(_PART)

    def upsert(self, source: DataFrame, unique_source: bool = False) -> int | None:
        """Update the rows whose key matches, insert the others, and write the parts that hold such keys.

        Returns the new version, or None if ``source`` has no rows and nothing was
        written.  A repeated key that matches the table raises ``MergeConflictError``
        before anything is written, unless ``unique_source`` says that there is none.
        The first upsert creates the table.
        """
        source = source.checkpoint()
        touched = [r[0] for r in source.select(self.part).distinct().collect()]  # no more than there are parts
        if not touched:
            return None
        versions = self.versions()
        if versions or self.base is not None:
            target = self.read(touched)
            if not unique_source:
                check_no_conflicts(source, target, self.keys)
            source = merge_upsert(target, source, self.keys)
        version = versions[-1] + 1 if versions else 1
        rows = source.withColumn(_PART, self.part).hint("rebalance", F.col(_PART))
        rows.write.partitionBy(_PART).mode("errorifexists").parquet(f"{self.path}/version={version}")
        return version
