"""Checks of the file sinks: save modes and format round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.plans.loads import stamp
from tallyloom.session import new_run_dir
from tallyloom.sinks.files import SAVE_MODES, write_file
from tallyloom.sources.census import census_table, year_lines

ROUNDTRIP_FORMATS = ["json", "parquet", "orc", "csv"]
# Reader and writer options per format that keep every value exactly: explicit
# NULLs in JSON; in CSV a header, no trimming, empty strings written as "" and
# NULL written as the marker \N.  Texts that start with a backslash get another one
# in front, so none of them equals the marker.
CSV_NULL_MARKER = "\\N"
EXACT_WRITE = {
    "json": {"ignoreNullFields": "false"},
    "csv": {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "emptyValue": '""', "escape": '"', "nullValue": CSV_NULL_MARKER},
}
EXACT_READ = {
    "csv": {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "multiLine": "true", "escape": '"', "nullValue": CSV_NULL_MARKER},
}


def escaped(df: DataFrame) -> DataFrame:
    """Text columns as they go into a CSV file."""
    return df.select(*[F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)).alias(c) for c in df.columns])


def unescaped(df: DataFrame) -> DataFrame:
    """Text columns of a CSV file as they were before ``escaped``."""
    return df.select(*[F.when(F.col(c).startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(F.col(c)).alias(c) for c in df.columns])


def _multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same rows the same number of times (NULL equal to NULL)."""
    cols = a.columns
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    cb = b.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_b"))
    on = [ca[c].eqNullSafe(cb[c]) for c in cols]
    diff = ca.join(cb, on, "full").filter(~F.col("_a").eqNullSafe(F.col("_b")))
    return not diff.limit(1).take(1)


def export_format_roundtrip(spark: SparkSession, root: str, year: object = "2024") -> DataFrame:
    """Write a yearly file as JSON, Parquet, ORC and CSV, read each back and compare.

    Comparison is of multisets of rows, exact: NULLs, empty strings, padding and
    Unicode form must all survive.  Rows: format, rows_written, rows_read, same_values.
    """
    run = new_run_dir(spark, "export-roundtrip")
    lines = year_lines(census_table(spark, root, "census_rows"), year)
    schema = lines.schema
    out = []
    for fmt in ROUNDTRIP_FORMATS:
        path = f"{run}/{fmt}"
        written = lines.count() if not out else out[0][1]
        write_file(escaped(lines) if fmt == "csv" else lines, path, fmt, "errorifexists", options=EXACT_WRITE.get(fmt))
        reader = spark.read.format(fmt).schema(schema)
        for k, v in EXACT_READ.get(fmt, {}).items():
            reader = reader.option(k, v)
        back = unescaped(reader.load(path)) if fmt == "csv" else reader.load(path)
        out.append((fmt, written, back.count(), _multiset_equal(lines, back)))
    schema_out = T.StructType(
        [T.StructField("format", T.StringType()), T.StructField("rows_written", T.LongType()),
         T.StructField("rows_read", T.LongType()), T.StructField("same_values", T.BooleanType())]
    )
    return spark.createDataFrame(out, schema_out)


def sink_save_mode_check(spark: SparkSession, root: str, year: object = "2023",
                         existing_year: object = "2022") -> DataFrame:
    """What each save mode leaves at an existing and at a missing path.

    Rows R (a yearly file, stamped) are written under every save mode onto a path
    pre-filled with another year's rows P, and onto a missing path.  Rows:
    save_mode, path_state, outcome ('written' or 'failed'), rows_after.
    """
    run = new_run_dir(spark, "sink-save-modes")
    lines = census_table(spark, root, "census_rows")
    rows = stamp(year_lines(lines, year))
    prior = stamp(year_lines(lines, existing_year))
    result = []
    for mode in SAVE_MODES:
        for state in ("existing", "missing"):
            path = f"{run}/{mode}-{state}"
            if state == "existing":
                write_file(prior, path, "parquet", "errorifexists")
            try:
                write_file(rows, path, "parquet", mode)
                outcome = "written"
            except Exception:
                outcome = "failed"
            try:
                after = spark.read.parquet(path).count()
            except Exception:
                after = None
            result.append((mode, state, outcome, after))
    schema = T.StructType(
        [T.StructField("save_mode", T.StringType()), T.StructField("path_state", T.StringType()),
         T.StructField("outcome", T.StringType()), T.StructField("rows_after", T.LongType())]
    )
    return spark.createDataFrame(result, schema)


SINK_SAVE_MODE_CHECK_SQL = (
    "WITH r AS (SELECT COUNT(*) AS n FROM census_rows WHERE source_file = 'poblacion2023.csv'), "
    "p AS (SELECT COUNT(*) AS n FROM census_rows WHERE source_file = 'poblacion2022.csv') "
    "SELECT m.save_mode, s.path_state, CASE WHEN s.path_state = 'existing' AND m.save_mode IN ('error', 'errorifexists') "
    "THEN 'failed' ELSE 'written' END AS outcome, CASE WHEN s.path_state = 'missing' THEN r.n "
    "WHEN m.save_mode = 'overwrite' THEN r.n WHEN m.save_mode = 'append' THEN p.n + r.n ELSE p.n END AS rows_after "
    "FROM (VALUES ('overwrite'), ('append'), ('ignore'), ('error'), ('errorifexists')) m(save_mode), "
    "(VALUES ('existing'), ('missing')) s(path_state), r, p"
)
EXPORT_FORMAT_ROUNDTRIP_SQL = (
    "SELECT f.format, n AS rows_written, n AS rows_read, true AS same_values FROM "
    "(VALUES ('json'), ('parquet'), ('orc'), ('csv')) f(format), "
    "(SELECT COUNT(*) AS n FROM census_rows WHERE source_file = 'poblacion2024.csv') c"
)
