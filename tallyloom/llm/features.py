"""Sparse features of texts, and the labelled sample that classifiers learn from."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.words import Words


@dataclass
class Sparse:
    """A sparse matrix by its entries, sorted by row and column."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Matrix product with a vector of column weights."""
        return np.bincount(self.row, self.value * weights[self.column], minlength=self.rows)


def counted(row: np.ndarray, column: np.ndarray, rows: int) -> Sparse:
    """How often each column occurs in each row."""
    keys = np.sort((row.astype(np.uint64) << np.uint64(32)) | column.astype(np.uint64))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(keys))).astype(np.float32)
    keys = keys[first]
    return Sparse((keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), counts, rows)


def word_buckets(words: Words, bits: int, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed bucket of every word, and of its first bytes for each length in ``prefixes``."""
    shift = np.uint64(64 - bits)
    rows, buckets = [words.row], [words.hashes() >> shift]
    for n in prefixes:
        longer = words.ends - words.starts > n
        starts = words.starts[longer]
        rows.append(words.row[longer])
        buckets.append(Words(words.data, starts, starts + n, words.row[longer], words.rows).hashes(seed=n) >> shift)
    return np.concatenate(rows), np.concatenate(buckets)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text: str, label: str, at_most: int, numbers: tuple[str, ...] = ()
) -> tuple[DataFrame, float]:
    """Up to ``at_most`` labelled documents, half of each label if there are as many; and the share labelled 1.

    Columns: ``label``, ``text`` and ``numbers``, an array of those columns of ``docs``.  The
    choice depends on the ids alone, so it is the same on every run.  Labels other than 0
    and 1 and labels without a document are left out.  An id that repeats counts once, with
    its smallest label and text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"),
                        F.array(*[F.col(n).cast("double") for n in numbers]).cast("array<double>").alias("numbers"))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    known = known.groupBy("id").agg(F.min("label").alias("label")).join(texts.select("id"), "id", "left_semi")
    share = known.agg(F.avg("label")).first()[0]
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(at_most // 2)
        chosen = part if chosen is None else chosen.union(part)
    found = texts.join(F.broadcast(chosen), "id")  # at most ``at_most`` small rows
    once = found.groupBy("id", "label").agg(F.min(F.struct("text", "numbers")).alias("row"))
    return once.select("label", "row.text", "row.numbers"), share or 0.0


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def from_sample(bias: float, share_sampled: float, share: float) -> float:
    """A bias learnt where labels had one share, moved to where they have another."""
    odds = lambda p: np.log(np.clip(p, 1e-4, 1 - 1e-4) / (1 - np.clip(p, 1e-4, 1 - 1e-4)))
    return float(bias + odds(share) - odds(share_sampled))


def texts_of(column: pa.Array) -> pa.Array:
    """A text column with NULL as an empty text."""
    return column.cast(pa.large_string()).fill_null("")


class Adam:
    """Adam steps for one parameter array."""

    def __init__(self, values: np.ndarray, rate: float):
        self.values, self.rate, self.turn = values, rate, 0
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def step(self, gradient: np.ndarray) -> None:
        self.turn += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        mean, square = self.mean / (1 - 0.9**self.turn), self.square / (1 - 0.99**self.turn)
        self.values -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(self.values.dtype)
