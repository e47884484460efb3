"""Repairing the JSON history folder, and rebuilding the keyed table from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.operators.latest import pick_per_key
from tallyloom.plans.loads import DOMAIN, KEYED_TABLE, STAMPED_COLUMNS
from tallyloom.session import new_run_dir
from tallyloom.sinks.tables import TableStore
from tallyloom.sources.census import KEY_COLUMNS, by_sex, census_table
from tallyloom.sources.history import parsed_object, split_history

# What Spark puts before a run's own name in the names of the files that the run writes.
_FILE_NUMBER = "^part-[0-9]+-"


def repaired_lines(lines: DataFrame) -> DataFrame:
    """History lines with ``kept``: false for what a stopped run left behind.

    Files of one run share their name but for the file number.  Where a load date
    has a run whose lines are all complete objects, runs with a broken line go whole,
    as the complete one holds their objects too.  Elsewhere only broken lines go.
    """
    numbered = F.col("file_name").rlike(_FILE_NUMBER)
    tagged = lines.select("*", F.struct(numbered.alias("numbered"), F.regexp_replace("file_name", _FILE_NUMBER, "").alias("name"))
                          .alias("run"), parsed_object(F.col("line")).isNotNull().alias("complete"))
    runs = tagged.groupBy("load_date", "run").agg(F.min("complete").alias("whole_run"))
    dates = runs.groupBy("load_date").agg(F.max("whole_run").alias("has_whole_run"))
    kept = F.when(F.col("has_whole_run"), F.col("whole_run")).otherwise(F.col("complete"))
    return tagged.join(runs.join(dates, "load_date"), ["load_date", "run"]).select(*lines.columns, kept.alias("kept"))


def history_partition_repair(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The history folder's lines without those of stopped runs.

    Lines are written under ``out_dir`` in the folders ``kept=true`` and
    ``kept=false``; the second is the quarantine.
    """
    out = f"{out_dir or new_run_dir(spark, 'history-partition-repair')}/lines"
    judged = repaired_lines(census_table(spark, root, "history_lines").select("load_date", "file_name", "line"))
    judged.write.partitionBy("kept").parquet(out)
    return spark.read.schema(judged.schema).parquet(out).where("kept").drop("kept")


_WHOLE_SQL = "(json_valid(line) AND starts_with(trim(line), '{'))"
HISTORY_PARTITION_REPAIR_SQL = (
    f"WITH l AS (SELECT *, {_WHOLE_SQL} AS whole, CASE WHEN regexp_matches(file_name, '^part-[0-9]+-') "
    "THEN 'run ' || regexp_replace(file_name, '^part-[0-9]+-', '') ELSE 'file ' || file_name END AS run FROM history_lines), "
    "r AS (SELECT load_date, run, BOOL_AND(whole) AS whole_run FROM l GROUP BY ALL), "
    "d AS (SELECT load_date, BOOL_OR(whole_run) AS has_whole_run FROM r GROUP BY ALL) "
    "SELECT load_date, file_name, line FROM l JOIN r USING (load_date, run) JOIN d USING (load_date) "
    "WHERE CASE WHEN has_whole_run THEN whole_run ELSE whole END"
)


def keyed_table_recovery(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The keyed table rebuilt from the history folder: each key as its newest load left it.

    Where a load date holds several totals of a key, the largest number counts, then
    the text that sorts last.  Lines that are no complete object are written to the
    ``quarantine`` folder.  Objects with a NULL key part stay one by one.
    """
    run = out_dir or new_run_dir(spark, "keyed-table-recovery")
    objects, broken = split_history(census_table(spark, root, "history_lines"))
    broken.write.parquet(f"{run}/quarantine")
    dated = by_sex(objects).select(*KEY_COLUMNS, F.to_date("load_date").alias("load_date"),
                                   parse_grouped_int("total").alias("number"), "total")
    newest = pick_per_key(dated, KEY_COLUMNS, ["load_date", "number", "total"])
    store = TableStore(spark, f"{run}/tables")
    store.first_load(KEYED_TABLE, newest.withColumn("domain", F.lit(DOMAIN)).select(*STAMPED_COLUMNS))
    return store.read(KEYED_TABLE)


# Types that a JSON number can have; text and objects have others.
_NUMBER_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
_TOTAL_DIGITS = r'"total"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def grouped_number(digits: Column) -> Column:
    """A number's text as published: whole numbers with '.' between thousands, others as they stand."""
    whole = F.regexp_replace(digits, r"(?<=[0-9])(?=([0-9]{3})+$)", ".")
    return F.when(digits.rlike("^-?[0-9]+$"), whole).otherwise(digits)


def migrated_history(lines: DataFrame) -> DataFrame:
    """The history partitions that hold an object of the older form, with all objects in today's.

    Old objects lack ``domain`` or carry ``total`` as a number.  ``line`` is NULL for lines
    that are no complete object; ``was`` keeps every line as it stood.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("line"), "$.total", "variant"))
    read = lines.withColumn("object", parsed_object(F.col("line"))).withColumn(
        "numeric", F.col("object").isNotNull() & F.coalesce(kind.rlike(_NUMBER_TYPES), F.lit(False)))
    old = F.col("object").isNotNull() & (F.col("object")["domain"].isNull() | F.col("numeric"))
    dates = read.groupBy("load_date").agg(F.max(old).alias("old")).where("old").select("load_date")
    total = F.when(F.col("numeric"), grouped_number(F.regexp_extract("line", _TOTAL_DIGITS, 1))).otherwise(F.col("object")["total"])
    renewed = {"domain": F.coalesce(F.col("object")["domain"], F.lit(DOMAIN)), "total": total}
    others = F.map_filter("object", lambda name, value: ~name.isin(list(renewed)) & value.isNotNull())
    new = F.map_filter(F.create_map(*[x for name, value in renewed.items() for x in (F.lit(name), value)]), lambda _, v: v.isNotNull())
    # A row for each date: a join by shuffle would send a whole partition to one task.
    return read.join(F.broadcast(dates), "load_date").select(
        "load_date", "file_name", F.to_json(F.map_concat(others, new)).alias("line"), F.col("line").alias("was"))


def history_format_migration(spark: SparkSession, root: str) -> DataFrame:
    """Every object of the history folder after its older partitions were brought to today's form.

    The folder is laid out by load date.  Partitions that need it are written anew in
    place of the old ones, in one step at the end; the others' files stay as they are.
    Lines of rewritten partitions that are no complete object go to ``quarantine``.
    """
    run = new_run_dir(spark, "history-format-migration")
    folder, columns = f"{run}/history", ["load_date", "file_name", "line"]
    stored = census_table(spark, root, "history_lines").select(columns)
    stored.write.partitionBy("load_date").parquet(folder)
    history = spark.read.schema(stored.schema).parquet(folder)

    changed = migrated_history(history).checkpoint()
    changed.where("line IS NULL").select("load_date", "file_name", F.col("was").alias("line")).write.parquet(f"{run}/quarantine")
    changed.where("line IS NOT NULL").select(columns).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(folder)

    dates = [r[0] for r in changed.select("load_date").distinct().collect()]  # one for each rewritten partition
    objects, _ = split_history(spark.read.schema(stored.schema).parquet(folder))
    return objects.drop("file_name").withColumn("rewritten", F.col("load_date").isin(dates))
