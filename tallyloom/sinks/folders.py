"""Looking into folders of any Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def folders_named(spark: SparkSession, path: str, prefix: str) -> dict[str, str]:
    """What follows ``prefix`` in the names of the files and folders in ``path``, and their full paths."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark._jsc.hadoopConfiguration())
    inside = [s.getPath() for s in (fs.listStatus(where) if fs.exists(where) else [])]
    return {p.getName().removeprefix(prefix): p.toString() for p in inside if p.getName().startswith(prefix)}


def committed(spark: SparkSession, path: str, prefix: str) -> dict[str, str]:
    """Those of :func:`folders_named` that Spark has finished writing."""
    return {name: folder for name, folder in folders_named(spark, path, prefix).items() if folders_named(spark, folder, "_SUCCESS")}
