"""Continuous versions of the landing jobs.

Every job reads delivered lines as a stream (``line_stream``), keeps its progress
in a checkpoint folder and writes to a sink that tolerates a batch being replayed
after a failure, so stopping and restarting from the checkpoint never loses or
duplicates a line:

* raw landing      - file sink (exactly once through its commit log);
* keyed upsert     - each batch merged newest-wins into a versioned table;
* line dedup       - each batch's first copies appended unless already landed;
* running counts   - a stateful aggregation whose complete result replaces a
  versioned table each batch;
* consistency      - each batch lands its largest numbers per group, from which the
  violations of the files it brought lines of are found anew;
* hourly counts    - event-time windows with a watermark; lines later than the
  allowed delay are dropped by Spark;
* episodes         - each batch lands the newest number of every group, date and
  label; when a group's numbers stopped adding up is read from those;
* sending periods  - each batch lands what every file sent in each stretch of time,
  from which unbroken periods are read however late a line arrives.

Sinks written batch by batch keep a folder for each batch.  ``compact`` joins them
into one, between two runs or while the stream goes on.

``run_until_caught_up`` drains what is available (``availableNow``) and returns,
which is how a scheduled job or a test drives a stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions.keys import all_not_null
from tallyloom.functions.numbers import parse_grouped_int
from tallyloom.operators.consistency import SEX_LABELS, SEX_PARTS, SEX_TOTAL, holds, sex_wide, violations
from tallyloom.operators.latest import pick_per_key
from tallyloom.sinks.folders import committed
from tallyloom.sinks.tables import TableStore
from tallyloom.sources.census import BOTH_SEXES, FILE_COLUMNS, KEY_COLUMNS

LINE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("provincia", T.StringType()),
        T.StructField("municipio", T.StringType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("total", T.StringType()),
    ]
)
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]
CONTENT_COLUMNS = ["source_file"] + FILE_COLUMNS
GROUPS = ["source_file", "provincia", "municipio"]
_WIDE = "source_file string, provincia string, municipio string, ambos_sexos bigint, hombres bigint, mujeres bigint"


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines arriving as Parquet files in ``landing_dir`` (oldest files first)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def land_raw(lines: DataFrame, raw_dir: str, checkpoint: str) -> StreamingQuery:
    """Append every line, untouched, to the raw table folder exactly once."""
    return (
        lines.select(*LINE_COLUMNS)
        .writeStream.format("parquet")
        .option("path", raw_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw table as committed by the stream's file sink."""
    return spark.read.schema(LINE_SCHEMA).parquet(raw_dir)


def newest_per_key(lines: DataFrame) -> DataFrame:
    """The newest line (ingested_at, row_id) of each key; lines with a NULL key part all stay, once each."""
    keyed = pick_per_key(lines.filter(all_not_null(KEY_COLUMNS)), KEY_COLUMNS, ["ingested_at", "row_id"],
                         keep_null_keys=False)
    return keyed.unionByName(lines.filter(~all_not_null(KEY_COLUMNS)).dropDuplicates(["row_id"]))


KEYED_STREAM_COLUMNS = ["row_id", "provincia", "municipio", "sexo", "total", "source_file", "ingested_at"]


def _land_batches(rows: DataFrame, reduce_batch, out_dir: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Write what ``reduce_batch`` leaves of each batch to its own folder; a batch that runs again replaces its own."""
    return (
        rows.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, number: reduce_batch(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={number}"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _landed_folders(spark: SparkSession, out_dir: str) -> tuple[int, list[str]]:
    """The number of the last batch, and the folders that hold all batches: the newest compacted one and those after it."""
    batches = {int(n): folder for n, folder in committed(spark, out_dir, "batch=").items()}
    compacted = {int(n.split("-")[0]): folder for n, folder in committed(spark, out_dir, "compacted=").items()}
    upto = max(compacted, default=-1)
    after = [folder for n, folder in sorted(batches.items()) if n > upto]
    return max([upto, *batches]), ([compacted[upto]] if compacted else []) + after


def read_landed(spark: SparkSession, out_dir: str, schema: T.StructType | str) -> DataFrame:
    """The rows of all batches so far, or what a compaction left of them; none yet give no rows."""
    _, folders = _landed_folders(spark, out_dir)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def compact(spark: SparkSession, out_dir: str, read: Callable[[SparkSession, str], DataFrame]) -> None:
    """Store what ``read`` makes of the batches so far, so that readers need those no more.

    ``read`` must give the same when its own result takes the place of the batches, as
    :func:`read_keyed` and the other readers here do.  The new folder counts once it is
    complete; until then, and for readers that have started, the batches' folders stay.
    Batches that land meanwhile are read after it.
    """
    last, folders = _landed_folders(spark, out_dir)
    if len(folders) > 1:
        read(spark, out_dir).write.parquet(f"{out_dir}/compacted={last}-{uuid.uuid4().hex}")


def upsert_keyed(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep a by-sex keyed table current: each batch appends its newest line per key.

    ``read_keyed`` takes the newest line over all batches, so a batch costs only its
    own rows.
    """
    by_sex = lines.filter(F.col("sexo") != F.lit(BOTH_SEXES)).select(*KEYED_STREAM_COLUMNS)
    return _land_batches(by_sex, newest_per_key, out_dir, checkpoint)


def read_keyed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The keyed table as the batches so far leave it."""
    return newest_per_key(read_landed(spark, out_dir, LINE_SCHEMA).select(*KEYED_STREAM_COLUMNS))


def first_copies(lines: DataFrame) -> DataFrame:
    """The first line (ingested_at, then row_id) of each content, NULL equal to NULL."""
    # The lines get sorted by these columns: what tells most apart comes first.
    first = lines.groupBy("municipio", "source_file", "sexo", "total", "provincia").agg(F.min(F.struct("ingested_at", "row_id")).alias("first"))
    return first.select("first.row_id", "source_file", "first.ingested_at", *FILE_COLUMNS).select(*LINE_COLUMNS)


def dedup_lines(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Land the first line of each content in every batch; ``read_dedup`` keeps the first of all batches."""
    return _land_batches(lines, first_copies, out_dir, checkpoint)


def read_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The first copy of each content, whatever the batches were."""
    return first_copies(read_landed(spark, out_dir, LINE_SCHEMA))


def _snapshot_sink(result: DataFrame, store: TableStore, table: str, checkpoint: str) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        store.overwrite(table, batch, run_id=batch_id)

    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def running_file_counts(lines: DataFrame, store: TableStore, table: str, checkpoint: str) -> StreamingQuery:
    """Running lines, first and last landing time per file (state in the checkpoint)."""
    counts = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")
    )
    return _snapshot_sink(counts, store, table, checkpoint)


def running_sex_consistency(lines: DataFrame, store: TableStore, table: str, checkpoint: str) -> StreamingQuery:
    """Current consistency violations per file, (province, municipality), as lines arrive.

    Each batch lands its largest numbers per group in the folder ``<table>_numbers``
    beside the table, so late lines count whenever they arrive and nothing has to stay in
    memory between batches.  The violations of the files that a batch has lines of are then
    found anew from all numbers landed; those of other files stay as they are.
    """
    numbers = f"{store.root}/{table}_numbers"

    def apply(batch: DataFrame, batch_id: int) -> None:
        landed = f"{numbers}/batch={batch_id}"
        sex_wide(batch, GROUPS).write.mode("overwrite").parquet(landed)
        files = F.broadcast(batch.sparkSession.read.schema(_WIDE).parquet(landed).select(F.col("source_file").alias("_file")).distinct())
        of_batch = F.col("source_file").eqNullSafe(F.col("_file"))
        found = violations(_largest_numbers(read_landed(batch.sparkSession, numbers, _WIDE).join(files, of_batch, "left_semi")),
                           SEX_TOTAL, SEX_PARTS)
        if store.exists(table):
            found = store.read(table).join(files, of_batch, "left_anti").unionByName(found)
        store.overwrite(table, found, run_id=batch_id)

    return (
        lines.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _largest_numbers(wide: DataFrame) -> DataFrame:
    return wide.groupBy(*GROUPS).agg(*[F.max(name).alias(name) for name in SEX_LABELS.values()])


def hourly_counts(lines: DataFrame, out_dir: str, checkpoint: str, delay: str = "2 hours") -> StreamingQuery:
    """Lines per file and landing hour, with an event-time watermark on ``ingested_at``.

    The landing time is stored without a zone; it is read as a session-zone
    timestamp for the watermark and the hour bounds are returned without a zone.

    A line whose landing time is older than the watermark (the latest landing
    seen minus ``delay``) when it arrives is dropped.  Every batch appends the new
    counts of the hours it changed, so hours still open when the stream stops are
    there too; ``read_hourly`` takes the newest count of each hour.
    """
    counts = (
        lines.withColumn("_event", F.col("ingested_at").cast("timestamp"))
        .withWatermark("_event", delay)
        .groupBy("source_file", F.window("_event", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "source_file",
            F.col("hour.start").cast("timestamp_ntz").alias("hour_start"),
            F.col("hour.end").cast("timestamp_ntz").alias("hour_end"),
            "lines",
        )
    )
    return _land_batches(counts, lambda batch: batch, out_dir, checkpoint, mode="update")


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines per file and hour; counts only grow, so the newest is the largest."""
    landed = read_landed(spark, out_dir, "source_file string, hour_start timestamp_ntz, hour_end timestamp_ntz, lines bigint")
    return landed.groupBy("source_file", "hour_start", "hour_end").agg(F.max("lines").alias("lines"))


_DAILY = ("source_file string, provincia string, municipio string, day date, sexo string, "
          "newest struct<ingested_at:timestamp_ntz,row_id:bigint,number:bigint>")


def land_daily_numbers(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Land each batch's newest number of every group, date and label.

    Groups with a NULL part are left out.  Other labels than the three known ones only
    say that the group exists.
    """
    known = F.when(F.col("sexo").isin(list(SEX_LABELS)), F.col("sexo"))
    rows = lines.where(all_not_null(GROUPS)).select(
        *GROUPS, F.to_date("ingested_at").alias("day"), known.alias("sexo"),
        F.struct("ingested_at", "row_id", parse_grouped_int("total").alias("number")).alias("newest"))
    return _land_batches(rows, _newest_numbers, out_dir, checkpoint)


def _newest_numbers(rows: DataFrame) -> DataFrame:
    # The rows get sorted by these columns: what tells most apart comes first.
    newest = rows.groupBy("municipio", "source_file", "day", "sexo", "provincia").agg(F.max("newest").alias("newest"))
    return newest.select(*GROUPS, "day", "sexo", "newest")


def read_daily_numbers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest number of every group, date and label over all batches."""
    return _newest_numbers(read_landed(spark, out_dir, _DAILY))


def violation_episodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """When each group's numbers stopped adding up (``opened_on``), and when they did again (``closed_on``).

    At the end of a date each label counts with its newest line so far, so a correction
    can lower a number or make it unreadable.  ``closed_on`` is NULL while a period lasts.
    A period that opens and closes within a date leaves no trace.
    """
    days = read_daily_numbers(spark, out_dir).groupBy(*GROUPS, "day").agg(
        *[F.max(F.when(F.col("sexo") == label, F.col("newest"))).alias(name) for label, name in SEX_LABELS.items()])
    order = Window.partitionBy(*GROUPS).orderBy("day")
    # The struct is there even if its number is NULL, so an unreadable correction replaces what it corrects.
    as_of = [F.last(name, ignorenulls=True).over(order)["number"].alias(name) for name in SEX_LABELS.values()]
    judged = days.select(*GROUPS, "day", *as_of).select(*GROUPS, "day", (~holds(SEX_TOTAL, SEX_PARTS)).alias("broken"))
    turns = judged.withColumn("before", F.lag("broken", 1, False).over(order)).where("broken <> before")
    return turns.select(*GROUPS, F.col("day").alias("opened_on"), F.lead("day").over(order).alias("closed_on"), "broken").where(
        "broken").drop("broken")


_SENT = ("source_file string, stretch bigint, first struct<micros:bigint,at:timestamp_ntz>, "
         "last struct<micros:bigint,at:timestamp_ntz>, lines bigint, arrived timestamp_ntz")
ARRIVAL_SCHEMA = "arrival_id bigint, source_file string, sent_at timestamp_ntz, arrived_at timestamp_ntz"


def _micros(at: str) -> Column:
    """Microseconds since 1970 of a time without a zone."""
    return (F.unix_date(F.to_date(at)).cast("bigint") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60) * 1_000_000 + (
        F.expr(f"extract(SECOND FROM {at})") * 1_000_000).cast("bigint")


def land_sending(arrivals: DataFrame, out_dir: str, checkpoint: str, gap_seconds: int = 3600) -> StreamingQuery:
    """Land what each batch adds to every stretch of ``gap_seconds`` of every file.

    Lines of one stretch are never further apart than the gap, so only the stretches'
    ends are needed to tell periods apart.
    """
    at = F.struct(_micros("sent_at").alias("micros"), F.col("sent_at").alias("at"))
    rows = arrivals.select("source_file", F.floor(_micros("sent_at") / (gap_seconds * 1_000_000)).alias("stretch"),
                           at.alias("first"), at.alias("last"), F.lit(1).cast("bigint").alias("lines"), F.col("arrived_at").alias("arrived"))
    return _land_batches(rows, _joined_stretches, out_dir, checkpoint)


def _joined_stretches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source_file", "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("lines").alias("lines"), F.max("arrived").alias("arrived"))


def read_sending(spark: SparkSession, out_dir: str) -> DataFrame:
    """What every file sent in each stretch of time, over all batches."""
    return _joined_stretches(read_landed(spark, out_dir, _SENT))


def sending_periods(spark: SparkSession, out_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Periods in which each file's lines follow each other by at most the gap that they were landed with."""
    order = Window.partitionBy("source_file").orderBy("stretch")  # as many rows as the feed has stretches
    pause = F.col("first.micros") - F.lag("last.micros").over(order) > gap_seconds * 1_000_000
    numbered = read_sending(spark, out_dir).withColumn("new", F.coalesce(pause, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("period", F.sum("new").over(order))
    return numbered.groupBy("source_file", "period").agg(
        F.min("first")["at"].alias("started_at"), F.max("last")["at"].alias("ended_at"), F.sum("lines").alias("lines"),
        F.max("arrived").alias("complete_at")).drop("period")
