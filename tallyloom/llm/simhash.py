"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyloom.llm.components import connected_components, stored

_BITS = 64
# Members of a bucket that are compared pair by pair; larger buckets are walked link by link.
_SMALL_BUCKET = 8


def text_fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The majority, bit by bit, of the XXH64 hashes of a text's word shingles.

    A-Z are lower-cased and words are split at ASCII white space.  Repeated
    shingles count as often as they occur; a text with fewer words than a shingle
    has one shingle, a text without words the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    shingles = [joined[a:b] for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:], strict=False)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(shingles))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect what is connected within each run of equal keys."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    near = lambda x, y: np.bitwise_count(x ^ y) <= max_bits
    small, found = np.repeat(np.where(sizes <= _SMALL_BUCKET, sizes, 0), sizes), [np.zeros((0, 2), np.uint64)]
    place = np.arange(len(keys)) - np.repeat(starts, sizes)
    for step in range(1, min(_SMALL_BUCKET, len(keys))):
        i = np.flatnonzero(place + step < small)
        i = i[near(prints[i], prints[i + step])]
        found.append(np.stack((prints[i], prints[i + step]), axis=1))
    for start, size in zip(starts[sizes > _SMALL_BUCKET], sizes[sizes > _SMALL_BUCKET], strict=True):
        left = prints[start : start + size]
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                here = reached.pop()
                hit = near(left, here)
                new, left = left[hit], left[~hit]
                found.append(np.stack((np.full(len(new), here), new), axis=1))
                reached.extend(new)
    return np.unique(np.concatenate(found), axis=0)


def fingerprint_links(prints: DataFrame, fingerprint: str, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect distinct fingerprints differing in at most ``max_bits`` bits.

    Fingerprints are cut into so many segments that close ones agree in one of them
    but for two bits.  Each enters a bucket for every value within one bit of each
    of its segments; segments up to two bits apart meet in a bucket.  The whole
    fingerprints there are compared, and only links that connect something new are
    returned, so a group of near copies yields about one link a member and bucket.
    """
    segments = max_bits // 3 + 1
    cuts = [i * _BITS // segments for i in range(segments + 1)]

    def ball(low: int, high: int) -> Column:
        """A key for each value within one bit of the segment."""
        width = high - low
        part = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1 if width < _BITS else -1))
        flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(width)))
        return F.transform(flips, lambda flip: F.xxhash64(F.lit(low), part.bitwiseXOR(flip)))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((keys, batch["key"].to_numpy(zero_copy_only=False)))
            prints = np.concatenate((prints, batch["print"].to_numpy(zero_copy_only=False).view(np.uint64)))
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
            if whole:
                yield _pairs(_links(keys[:whole], prints[:whole], max_bits))
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield _pairs(_links(keys, prints, max_bits))

    keys = F.concat(*(ball(low, high) for low, high in zip(cuts[:-1], cuts[1:], strict=True)))
    buckets = prints.select(F.explode(keys).alias("key"), F.col(fingerprint).alias("print"))
    return (buckets.repartition("key").sortWithinPartitions("key")
            .mapInArrow(link, "a long, b long").distinct())


def _pairs(links: np.ndarray) -> pa.RecordBatch:
    links = links.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Each row's id, ``fingerprint`` (64 bits as a long) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, the row's own included.
    Equal texts share a fingerprint, so copies cost no links.  Texts without words,
    NULL included, have the fingerprint 0 and are linked like any other.  Rows that
    repeat an id stay separate rows; a group without any id has a NULL component.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(text).alias("fingerprint")), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "classes")
    groups = connected_components(fingerprint_links(classes, "fingerprint", max_bits))
    linked = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("fingerprint", "component_id")
    classes = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
