"""File sinks: any format, any save mode, optional partition columns."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Save modes a file output may name.
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

# CSV writer options that keep text exactly: no trimming, quoted empty strings
# distinct from NULL, every field quoted when it needs to be.
EXACT_CSV = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escapeQuotes": "true",
}

# Partitions that a task writes side by side.  Spark sorts only the rows of further ones.
OPEN_PARTITIONS = 8


@contextmanager
def unsorted_parts(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks write rows to their partitions or buckets as they come.

    Sorting them first, as Spark does by default, would hold all rows of a task in memory
    even if they share one partition.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(max(int(previous), OPEN_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def write_file(
    df: DataFrame,
    path: str,
    fmt: str,
    mode: str = "errorifexists",
    partition_by: str | Sequence[str] | None = None,
    options: Mapping[str, object] | None = None,
) -> None:
    """Write ``df`` as a file dataset.

    ``partition_by`` takes one column name or a list.  Overwrite of a partitioned
    path replaces every partition (static overwrite), as a plain overwrite does; with
    the option ``partitionOverwriteMode`` set to ``dynamic`` it replaces only those that
    ``df`` has rows for, so loading a date again leaves one copy of it and all others.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        writer = writer.partitionBy(*cols)
    for key, value in (options or {}).items():
        writer = writer.option(key, str(value))
    if not partition_by:
        writer.save(path)
        return
    with unsorted_parts(df.sparkSession):
        writer.save(path)


def export_report(df: DataFrame, path: str, sep: str = ";", single_file: bool = False) -> None:
    """Replace the CSV report at ``path`` with the rows of ``df``, header included.

    Each task writes its own part file.  With ``single_file``, for small reports that
    people open, the rows are moved to one writer task after being computed in parallel
    (``repartition(1)``, not ``coalesce(1)``, so upstream stages keep their parallelism).
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite").option("header", "true").option("sep", sep)
    for key, value in EXACT_CSV.items():
        writer = writer.option(key, value)
    writer.csv(path)
