"""Named tables stored as Parquet under a root folder.

A table is a folder ``<root>/<name>`` of complete versions ``v000001``,
``v000002``...  A version is current once Spark's job commit has written its
``_SUCCESS`` marker; readers always take the newest committed version.  Upsert,
overwrite and first load write a whole new version next to the current one, so
a failed or interrupted write leaves the previous version current and a table is
never overwritten while it is being read.  Appends add files to the current
version (Spark's commit protocol publishes them only when the job succeeds).

Earlier versions are kept, like a table's history; nothing here deletes files.
Every write appends one record to the table's ``_audit`` folder (sequence,
table, operation, rows in, rows after), counted while the data is written; each
table keeps its own audit so writers of different tables never share a folder.

Loads that replace most of a table would move all its rows to join them by key, each time
anew.  So the versions that they write are bucketed by the key (``bucketBy``), and the next
load of the same store joins them where they are.  To readers they are plain Parquet.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.operators.merge import align_to, check_no_conflicts, merge_upsert
from tallyloom.sinks.files import unsorted_parts

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)


class StaleTableError(RuntimeError):
    """Another writer committed a version after this write had read the table."""


class TableExistsError(RuntimeError):
    """A first load found the table already present."""


@dataclass
class WriteRecord:
    table_name: str
    operation: str
    version: int
    rows_in: int
    rows_after: int


class TableStore:
    """Tables by name under ``root`` (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._lock = threading.Lock()
        self._attached: dict[str, str] = {}
        # The newest bucketed version of each table: its number, its key and its rows.
        self._bucketed: dict[str, tuple[int, list[str], DataFrame]] = {}

    # -- file system -------------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _versions(self, name: str, committed: bool = True) -> list[int]:
        """Version numbers present; only committed ones (``_SUCCESS`` written) by default."""
        fs, p = self._fs_path(f"{self.root}/{name}")
        found = [0] if name in self._attached else []
        if not fs.exists(p):
            return found
        for st in fs.listStatus(p):
            child = st.getPath()
            n = child.getName()
            if st.isDirectory() and n.startswith("v") and n[1:].isdigit():
                if not committed or fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                    found.append(int(n[1:]))
        return sorted(found)

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}" if version else self._attached[name]

    # -- reading -----------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def current_version(self, name: str) -> int | None:
        v = self._versions(name)
        return v[-1] if v else None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The table's rows (newest committed version unless ``version`` is given).

        Files appended with new columns are read with schema merging, so rows
        written before a column existed show NULL in it.
        """
        v = self.current_version(name) if version is None else version
        if v is None:
            raise LookupError(f"table {name!r} does not exist under {self.root}")
        path = self._version_path(name, v)
        if not v:
            return self.spark.read.parquet(path)
        fs, marker = self._fs_path(f"{path}/_WIDENED")
        reader = self.spark.read.option("mergeSchema", "true") if fs.exists(marker) else self.spark.read
        return reader.parquet(path)

    def history(self) -> DataFrame:
        """The audit records of every table's writes, in write order."""
        fs, p = self._fs_path(self.root)
        paths = []
        if fs.exists(p):
            for st in fs.listStatus(p):
                audit = self.spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_audit")
                if st.isDirectory() and fs.exists(audit):
                    paths.append(audit.toString())
        if not paths:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(*paths).orderBy("seq")

    # -- writing -----------------------------------------------------------------
    def _next_seq(self) -> int:
        return (self.history().agg(F.max("seq")).first()[0] or 0) + 1

    def _audit(self, name: str, operation: str, version: int, rows_in: int, rows_after: int,
               run_id: int | None) -> WriteRecord:
        with self._lock:  # the next number is known once the record before it is written
            rec = [(self._next_seq(), run_id, name, operation, version, rows_in, rows_after,
                    _dt.datetime.now().replace(tzinfo=None))]
            self.spark.createDataFrame(rec, AUDIT_SCHEMA).write.mode("append").parquet(f"{self.root}/{name}/_audit")
        return WriteRecord(name, operation, version, rows_in, rows_after)

    def _write_bucketed(self, name: str, version: int, df: DataFrame, keys: list[str]) -> None:
        """Write ``df`` bucketed by ``keys``, in as many buckets as a join by key has partitions.

        Spark takes and gives buckets only by a table's name.  The name is dropped at once;
        that leaves the files, and the rows read by it stay readable.
        """
        buckets, by_name = int(self.spark.conf.get("spark.sql.shuffle.partitions")), f"bucketed_{uuid.uuid4().hex}"
        with unsorted_parts(self.spark):
            df.write.format("parquet").mode("errorifexists").bucketBy(buckets, *keys).option(
                "path", self._version_path(name, version)).saveAsTable(by_name)
        self._bucketed[name] = version, keys, self.spark.table(by_name)
        self.spark.sql(f"DROP TABLE {by_name}")

    def _write_version(self, name: str, df: DataFrame, read: int | None = None,
                       bucket_by: list[str] | None = None) -> tuple[int, int]:
        """Write ``df`` as the next version; ``read`` is the version it was made from."""
        if self.current_version(name) != read:
            raise StaleTableError(f"table {name!r} moved on from version {read}; read it again")
        # Past any folder a failed write left behind, committed or not.
        version = max(self._versions(name, committed=False), default=0) + 1
        obs = Observation(f"rows_{name}_{version}_{id(df)}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if bucket_by:
            self._write_bucketed(name, version, observed, bucket_by)
        else:
            observed.write.mode("errorifexists").parquet(self._version_path(name, version))
        rows = int(obs.get["rows"])
        return version, rows

    def first_load(self, name: str, df: DataFrame, run_id: int | None = None) -> WriteRecord:
        """Create the table from ``df`` as delivered (no deduplication); fails if it exists."""
        if self.exists(name):
            raise TableExistsError(f"table {name!r} already exists")
        version, rows = self._write_version(name, df)
        return self._audit(name, "create", version, rows, rows, run_id)

    def adopt(self, name: str, df: DataFrame) -> int:
        """Register existing rows as the table's next version, without an audit record.

        Used to start a store from a table kept elsewhere.  Returns the version.
        """
        version, _ = self._write_version(name, df, self.current_version(name))
        return version

    def attach(self, name: str, path: str) -> None:
        """Start the table from Parquet data kept elsewhere, as version 0.

        The data is only read, never copied or changed, and only this store knows of it.
        """
        self._attached[name] = path

    def overwrite(self, name: str, df: DataFrame, run_id: int | None = None) -> WriteRecord:
        """Replace the table's rows with ``df``; the old version stays current until the new one commits.

        The table keeps its columns: ones ``df`` lacks are NULL, new ones are added.
        """
        base = self.current_version(name)
        if base is not None:
            current = self.read(name, base)
            aligned = align_to(current.schema, df)
            present = {c.lower() for c in aligned.columns}
            missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in current.schema.fields
                       if f.name.lower() not in present]
            df = aligned.select(*aligned.columns, *missing).select(
                *[f.name for f in current.schema.fields],
                *[c for c in aligned.columns if c.lower() not in {f.name.lower() for f in current.schema.fields}],
            )
        version, rows = self._write_version(name, df, base)
        return self._audit(name, "overwrite", version, rows, rows, run_id)

    def append(self, name: str, df: DataFrame, run_id: int | None = None) -> WriteRecord:
        """Add ``df``'s rows, creating the table if absent; new columns widen the table."""
        current = self.current_version(name)
        if current is None:
            version, rows = self._write_version(name, df)
            return self._audit(name, "append", version, rows, rows, run_id)
        if current == 0:  # attached data is not to be added to
            current = self.adopt(name, self.read(name))
        before = self.read(name).count()
        table_schema = self.read(name).schema
        aligned = align_to(table_schema, df)
        # Every file holds all the table's columns, so any of them tells the schema.
        own = {c.lower() for c in aligned.columns}
        aligned = aligned.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in table_schema.fields
                                        if f.name.lower() not in own])
        path = self._version_path(name, current)
        present = {f.name.lower() for f in table_schema.fields}
        added = [f for f in aligned.schema.fields if f.name.lower() not in present]
        if added:
            self.spark.createDataFrame([("widened",)], "note string").write.mode("overwrite").text(
                f"{path}/_WIDENED"
            )
        obs = Observation(f"append_{name}_{current}_{before}_{id(df)}")
        aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
        rows = int(obs.get["rows"])
        return self._audit(name, "append", current, rows, before + rows, run_id)

    def upsert(self, name: str, df: DataFrame, keys: list[str], run_id: int | None = None,
               rows_in: int | None = None, unique_source: bool = False, whole_load: bool = False,
               only_inserted: DataFrame | None = None) -> WriteRecord:
        """Update rows whose key matches, insert the rest; never delete.

        When the table is absent the source is written as the first version, as is.
        A repeated source key that matches the table raises ``MergeConflictError``
        before anything is written; ``unique_source`` skips that check for a source
        already reduced to one row per key.  ``rows_in`` overrides the audited input
        count (for a source reduced from more delivered lines).  ``whole_load`` says that
        the source is about as large as the table (see ``merge_upsert``); the new version is
        then bucketed by ``keys``, so that the next such load need not move it.  ``only_inserted``
        are further rows of the source that match nothing, having a NULL key part; they are
        added without taking part in the join.  They have the source's columns.
        """
        base, bucket_by = self.current_version(name), keys if whole_load else None
        if only_inserted is not None and whole_load:
            # Few tasks write these rows, or each would add a file to every bucket.
            only_inserted = only_inserted.hint("rebalance")
        if base is None:
            df = df if only_inserted is None else df.unionByName(only_inserted)
            version, rows = self._write_version(name, df, bucket_by=bucket_by)
            return self._audit(name, "create", version, rows if rows_in is None else rows_in, rows, run_id)
        bucketed = self._bucketed.get(name)
        if whole_load and bucketed is not None and bucketed[:2] == (base, keys):
            target = bucketed[2]
        else:
            target = self.read(name, base)
        if not unique_source:
            # The source is read by the check, the count and the merge: compute it once.
            df = df.checkpoint(eager=True)
            check_no_conflicts(df, target, keys)
        merged = merge_upsert(target, df, keys, whole_load)
        if only_inserted is not None:
            merged = merged.unionByName(align_to(target.schema, only_inserted), allowMissingColumns=True)
        if rows_in is None:
            rows_in = df.count() + (0 if only_inserted is None else only_inserted.count())
        version, after = self._write_version(name, merged, base, bucket_by)
        return self._audit(name, "merge", version, rows_in, after, run_id)
