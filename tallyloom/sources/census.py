"""The census tables and the yearly files they hold.

Delivered yearly files are kept as a line table: one row per delivered line with
the file it came from (``source_file``) and when it landed.  A yearly file is the
set of lines whose ``source_file`` equals ``poblacion<year>.csv`` exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.files import fill_placeholders

# The four columns of a delivered population file, in file order.
FILE_COLUMNS = ["provincia", "municipio", "sexo", "total"]
# Key of a population line: province, municipality and sex label.
KEY_COLUMNS = ["provincia", "municipio", "sexo"]
# Sex labels exactly as published: both sexes (the total), men, women.
BOTH_SEXES = "Ambos sexos"
MEN = "Hombres"
WOMEN = "Mujeres"
# Name template of a yearly population file.
YEAR_FILE_TEMPLATE = "poblacion{{ year }}.csv"
FIRST_YEAR = 2015
LAST_YEAR = 2024


class MissingFileError(LookupError):
    """A requested yearly file has no delivered lines."""


def census_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the census tables stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def year_file_name(year: object, template: str = YEAR_FILE_TEMPLATE) -> str:
    """File name of a year, the year text inserted exactly as given."""
    return fill_placeholders(template, {"year": year})


def file_year(source_file_col: str = "source_file"):
    """The four-digit year inside a file name, as an int column."""
    return F.regexp_extract(F.col(source_file_col), r"([0-9]{4})", 1).try_cast("int")


def lines_of_file(lines: DataFrame, file_name: str, columns: list[str] | None = None) -> DataFrame:
    """Lines delivered in one file, repeats kept, optionally projected."""
    df = lines.filter(F.col("source_file") == F.lit(file_name))
    return df.select(*columns) if columns else df


def year_lines(lines: DataFrame, year: object, columns: list[str] | None = FILE_COLUMNS) -> DataFrame:
    """Lines of the yearly file of ``year`` (the file's four columns by default)."""
    return lines_of_file(lines, year_file_name(year), columns)


def by_sex(df: DataFrame) -> DataFrame:
    """Rows split by sex: ``sexo`` present and not exactly the both-sexes label."""
    return df.filter(F.col("sexo") != F.lit(BOTH_SEXES))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail fast when ``df`` is empty (one-row probe, pushed to the scan)."""
    if not df.limit(1).take(1):
        raise MissingFileError(f"no delivered lines for {what}")
    return df


class LineTableLanding:
    """Serve file paths from a line table instead of a folder of files.

    A path's last segment is looked up in ``file_column``; the lines found are the
    file's rows, projected to ``columns``.  This lets a dataflow document that
    names ``/landing/census/poblacion2024.csv`` run over lines kept in a table.
    """

    def __init__(self, lines: DataFrame, prefix: str = "", columns: list[str] | None = None,
                 file_column: str = "source_file"):
        self.lines = lines
        self.prefix = prefix
        self.columns = columns or FILE_COLUMNS
        self.file_column = file_column

    def serves(self, path: str) -> bool:
        return path.startswith(self.prefix)

    def read(self, path: str) -> DataFrame:
        name = path.rstrip("/").rsplit("/", 1)[-1]
        df = self.lines.filter(F.col(self.file_column) == F.lit(name)).select(*self.columns)
        return require_rows(df, name)
