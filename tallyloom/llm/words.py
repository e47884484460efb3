"""Words of many texts at once, as numpy arrays over one Arrow text column.

Splitting and hashing work on the column's bytes as a whole, so a task spends a
few nanoseconds a character instead of a Python call a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes that separate words when words are runs of anything but white space.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
# Multiplier of the polynomial word hash, and the finaliser's constants (SplitMix64).
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Bytes hashed at a time; arrays of eight times this size stay in the processor's cache.
_BLOCK = 1 << 17
# Longest word whose hash is a sum over its bytes.
_SUMMED = 48


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def separated_by(separators: bytes) -> np.ndarray:
    """Table over all byte values: true for the bytes of words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


@dataclass
class Words:
    """Byte ranges of the words of a text column and the row each belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    rows: int

    def per_row(self) -> np.ndarray:
        """Number of words in each row."""
        return np.bincount(self.row, minlength=self.rows)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        letters = mixed(np.arange(256, dtype=np.uint64) + np.uint64(1 + 1000 * seed))
        out = np.empty(len(self.starts), np.uint64)
        powers, inverses, at = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK), 0
        while at < len(out):
            first = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, first + _BLOCK - 1, side="right")))
            values = letters[self.data[first : self.ends[to - 1]]]
            n = len(values) + 1
            if n > len(powers):  # a word longer than a block
                powers, inverses = _powers(_BASE, n), _powers(_INVERSE, n)
            values *= powers[: n - 1]
            sums = np.zeros(n, np.uint64)
            np.cumsum(values, out=sums[1:])
            begin, end = self.starts[at:to] - first, self.ends[at:to] - first
            out[at:to] = (sums[end] - sums[begin]) * inverses[begin]
            at = to
        out = mixed(out + (self.ends - self.starts).astype(np.uint64))
        # Long words can be built to agree in such a sum, so they are hashed one by one.
        for i in np.flatnonzero(self.ends - self.starts > _SUMMED):
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]].tobytes(), seed)
        return out


def find_words(texts: pa.Array | pa.ChunkedArray, is_word: np.ndarray) -> Words:
    """The words of a text column; a NULL text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.cast(pa.large_string()).combine_chunks()
        texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, none, len(texts))
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    row = np.searchsorted(bounds[1:], starts, side="right")
    return Words(data, starts, ends, row, len(texts))


def portions(texts: pa.Array, at_most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Offset and length of runs of rows with about ``at_most`` bytes of text, one row at least.

    Features take many times the memory of the texts, so large batches are worked
    through run by run.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    run = (np.cumsum(sizes + 1) - 1) // at_most
    starts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1]))) if len(run) else np.zeros(0, np.int64)
    for start, end in zip(starts, np.append(starts[1:], len(run)), strict=True):
        yield int(start), int(end - start)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive word hashes, by its first word.

    Runs are joined from runs of powers of two, so a window costs about
    ``2 * log2(n)`` operations instead of ``n``.
    """
    total = len(words) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64)
    out, done, run, length, base = None, 0, words, 1, int(_BASE)
    while True:
        if n & length:
            part = run[done : done + total]
            out = part.copy() if out is None else out + part * np.uint64(pow(base, done, 1 << 64))
            done += length
        if done == n:
            return mixed(out)
        run = run[:-length] + run[length:] * np.uint64(pow(base, length, 1 << 64))
        length *= 2
