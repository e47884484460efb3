"""Folders of delivered CSV files whose columns and lines are not all alike.

Each file names its columns in its own order.  Lines with too few or too many fields are
kept whole instead of being padded or cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.keys import col_of

_RAW = "_raw"


class HeaderError(ValueError):
    """A delivered file does not name all columns."""


def _layouts(spark: SparkSession, folder: str) -> dict[tuple[str, bool], list[str]]:
    """The files by header line and by whether a value holds a line break; one row a file comes to the driver."""
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("path"), "value",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("at"),
        (F.regexp_count("value", F.lit('"')) % 2 == 1).alias("open"))
    files = lines.groupBy("path").agg(F.min_by("value", "at").alias("header"), F.max("open").alias("breaks"))
    out = {}
    for file in files.collect():
        out.setdefault((file.header, file.breaks), []).append(file.path)
    return out


def read_deliveries(spark: SparkSession, folder: str, columns: list[str], sep: str = ";") -> DataFrame:
    """All lines of the files in ``folder``: ``source_file``, ``columns`` by header name, ``raw``.

    ``raw`` is NULL for a line with as many fields as its file's header.  Any other line has
    NULL in all columns and its whole text in ``raw``.  Values stay text as written, but
    for empty ones, which are NULL; quotes stand around values and are doubled inside them.
    Lines of white space alone are skipped.  A file that lacks one of the columns raises
    ``HeaderError``.

    Spark refuses to read ``raw`` alone from the files; write the lines first.  Files are
    read in splits, except those with a line break inside a value, which take a
    task each.
    """
    found = None
    for (header, breaks), paths in _layouts(spark, folder).items():
        names = [n.strip('"') for n in header.split(sep)]
        if not set(columns) <= set(names):
            raise HeaderError(f"{paths[0]} has the columns {names}, not all of {columns}")
        schema = ", ".join(f"`{n}` string" for n in [*names, _RAW])
        lines = spark.read.schema(schema).csv(
            paths, sep=sep, header=True, quote='"', escape='"', multiLine=breaks, mode="PERMISSIVE",
            columnNameOfCorruptRecord=_RAW, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        value = lambda c: F.when(F.col(_RAW).isNull() & (col_of(c) != ""), col_of(c)).alias(c)
        lines = lines.select(F.col("_metadata.file_name").alias("source_file"), *map(value, columns), F.col(_RAW).alias("raw"))
        found = lines if found is None else found.unionByName(lines)
    if found is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ["source_file", *columns, "raw"]))
    return found
