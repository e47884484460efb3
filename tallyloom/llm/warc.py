"""Web archives (WARC files) written by many tasks and read back.

Pages are sorted by address and cut into shards of equal size.  A task writes the
files of its shards under temporary names and reports them; only the files in the
stored report are given their final names, so a task that ran twice leaves no second
copy that anyone reads.  The same pages give the same files, byte for byte.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.components import stored
from tallyloom.operators.running import running_totals

MANIFEST = "manifest"
# The most shards of an archive; where each starts is known to every task.
_SHARDS = 50_000
_FILES = "shard bigint, number int, name string, records bigint, bytes bigint, sha256 string, written_as string"
_RECORDS = ("source_id string, url string, record_type string, refers_to string, payload_bytes bigint, "
            "payload_digest string")
# Characters that would end a header line or part an address.
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark knows as ``path``, and the folder's name there."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def record_name(source_id: str | None, place: str, copy: int) -> str:
    """A record's id.  It tells the row's id, so readers need no table to find the row again."""
    own = "none" if source_id is None else f"id.{quote(source_id, safe='')}"
    return f"<urn:record:{own}:{hashlib.sha256(place.encode()).hexdigest()[:32]}:{copy}>"


def source_of(record: str) -> str | None:
    """The row's id in a record's id."""
    own = record.split(":")[2]
    return None if own == "none" else unquote(own.removeprefix("id."))


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One record, compressed by itself so that readers can start at any of them."""
    sha1 = base64.b32encode(hashlib.sha1(block).digest()).decode()
    headers |= {"WARC-Block-Digest": f"sha1:{sha1}", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def _page_record(row: dict, copy: int, date: str) -> bytes:
    """A page in full, or a reference to the record that holds the same payload."""
    digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    first, url = row["first"], row["url"]
    revisit = first is not None and (copy > 0 or first["place"] != row["place"])
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": record_name(row["id"], row["place"], copy),
        "WARC-Date": date, "WARC-Target-URI": None if url is None else _UNSAFE.sub(lambda c: quote(c[0]), url),
        "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    if revisit:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    "WARC-Refers-To": record_name(first["id"], first["place"], 0)}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    return _record(headers, http.encode() + (b"" if revisit else row["payload"]))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", html: str = "html",
                   file_bytes: int = 1 << 28, shard_bytes: int = 1 << 25, revisit_from: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page to ``.warc.gz`` files in the new folder ``folder``; returns their manifest.

    A shard, the work of one task, holds about ``shard_bytes`` of pages, or more where
    that would make over 50,000 shards; within it a new file starts once one has
    ``file_bytes``, compressed.  Of pages with equal payloads of at least
    ``revisit_from`` bytes, the one with the smallest id (then address) is written in
    full and the others refer to it.  ``date`` stands in every record, as the pages do
    not say when they were fetched.

    A NULL payload is empty, a NULL address gives no target header, and rows without
    an id are told apart by address and payload and come last when a full copy is
    chosen.  Rows that repeat in all three are written as often as they occur; equal
    ones are one task's work.  No pages give an empty manifest.  Other columns are not
    written.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    id_text = F.col(id_col).cast("string")
    place = F.concat_ws("\n", F.coalesce(url, F.lit("")), F.coalesce(id_text, F.lit("")), F.sha2(payload, 256))
    rank = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"))
    known = stored(pages.select(place.alias("key"), id_text.alias("id"), rank.alias("rank"), F.sha2(payload, 256).alias("sha256"),
                                F.octet_length(payload).cast("long").alias("size")), "archive-order")

    ordered = running_totals(known.select("key", "size"), [], [F.col("key")], {"upto": F.col("size") + 1024})
    shard = F.floor((F.col("upto") - F.col("size") - 1024) / F.greatest(F.lit(shard_bytes), F.col("upto_whole") / _SHARDS))
    starts = sorted(r[0] for r in ordered.groupBy(shard).agg(F.min("key").alias("start")).select("start").collect())

    @F.pandas_udf("int")
    def shard_of(places: pd.Series) -> pd.Series:
        return places.map(lambda p: bisect.bisect_right(starts, p) - 1).astype("int32")

    # Pages go to their shards once; what repeats is told by small rows that stand before them there.
    firsts = known.where(F.col("size") >= revisit_from).groupBy("sha256").agg(
        F.min(F.struct("rank", "key", "id")).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    notes = known.join(firsts, "sha256").select(
        shard_of("key").alias("shard"), F.col("key").alias("place"), F.struct("first.id", F.col("first.key").alias("place")).alias("first"))
    told = pages.select(
        shard_of(place).alias("shard"), place.alias("place"), id_text.alias("id"), F.col(url).alias("url"),
        F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("sha1"), payload.alias("payload"))
    told = told.unionByName(notes, allowMissingColumns=True)
    dealt = told.repartitionById(max(1, len(starts)), "shard").sortWithinPartitions("shard", "place", F.col("first").isNull())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(f"{root}/_temporary", recursive=True)
        out, shard, number, before, copy, noted, first = None, None, 0, None, 0, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["first"] is not None:
                    noted, first = row["place"], row["first"]
                    continue
                if out is not None and (row["shard"] != shard or out.bytes >= file_bytes):
                    yield out.close()
                    out = None
                if row["shard"] != shard:
                    shard, number = row["shard"], 0
                if out is None:
                    out, number = _ArchiveFile(store, root, shard, number, date), number + 1
                copy = copy + 1 if row["place"] == before else 0
                before = row["place"]
                out.add(_page_record(row | {"first": first if noted == before else None}, copy, date))
        if out is not None:
            yield out.close()

    written = f"{folder}/_temporary/written"
    dealt.mapInArrow(write, _FILES).write.parquet(written)

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for file in batch.to_pylist():
                if store.get_file_info(f"{root}/{file['written_as']}").type != fs.FileType.NotFound:
                    store.move(f"{root}/{file['written_as']}", f"{root}/{file['name']}")
            yield batch

    spark.read.schema(_FILES).parquet(written).mapInArrow(commit, _FILES).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(_FILES).parquet(f"{folder}/{MANIFEST}").drop("written_as")


class _ArchiveFile:
    """An archive file that is being written under a temporary name."""

    def __init__(self, store: fs.FileSystem, root: str, shard: int, number: int, date: str):
        self.at, self.name = (shard, number), f"pages-{shard:06d}-{number:04d}.warc.gz"
        self.written_as = f"_temporary/{uuid.uuid4().hex}.warc.gz"
        self.stream, self.sha256 = store.open_output_stream(f"{root}/{self.written_as}", compression=None), hashlib.sha256()
        self.records = self.bytes = 0
        self.add(_record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": date,
                          "WARC-Filename": self.name, "Content-Type": "application/warc-fields"},
                         b"format: WARC File Format 1.1\r\n"))

    def add(self, record: bytes) -> None:
        self.stream.write(record)
        self.sha256.update(record)
        self.records += 1
        self.bytes += len(record)

    def close(self) -> pa.RecordBatch:
        self.stream.close()
        values = [*self.at, self.name, self.records, self.bytes, self.sha256.hexdigest(), self.written_as]
        types = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        names = [part.split()[0] for part in _FILES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)


class DamagedArchiveError(ValueError):
    """A record's payload does not have the digest that its header states."""


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, unpacked one by one."""
    rest = b""
    while rest := rest or stream.read(1 << 20):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not rest:
                raise DamagedArchiveError("the archive ends within a record")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data if unpacker.eof else stream.read(1 << 20)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict | None:
    """What a record says of its page, with the payload of full copies; None for records that hold no page."""
    head, body = record.split(b"\r\n\r\n", 1)
    head = _fields(head)
    if head["WARC-Type"] not in ("response", "revisit"):
        return None
    http, payload = body[: int(head["Content-Length"])].split(b"\r\n\r\n", 1)
    digest, full = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
    if full and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise DamagedArchiveError(head["WARC-Record-ID"])
    refers = head.get("WARC-Refers-To")
    return {"source_id": source_of(head["WARC-Record-ID"]), "url": head.get("WARC-Target-URI"),
            "record_type": head["WARC-Type"], "refers_to": refers and source_of(refers),
            "payload_bytes": len(payload) if full else int(_fields(http)["Content-Length"]),
            "payload_digest": digest, "payload": payload if full else None}


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """A row for each page in the archives that the manifest of ``folder`` names.

    ``source_id`` is the page's id as text, ``refers_to`` that of the page whose record
    holds the payload (NULL for full copies).  ``payload_bytes`` and ``payload_digest``
    describe the whole payload either way; digests of full copies are checked.  With
    ``payloads`` there is a column with the payloads of full copies.
    """
    files = spark.read.schema(_FILES).parquet(f"{folder}/{MANIFEST}").select("name")
    schema = _RECORDS + (", payload binary" if payloads else "")
    arrow = pa.schema([(part.split()[0], {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[part.split()[1]])
                       for part in schema.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for row in filter(None, map(parse_record, _members(stream))):
                    rows.append(row)
                    held += 200 + (len(row["payload"] or b"") if payloads else 0)
                    if not payloads:
                        del row["payload"]
                    if held > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow)

    return files.repartition(max(1, files.count()), "name").mapInArrow(read, schema)
