"""Removing passages that an earlier document, or an earlier place in it, already holds.

A window is a run of consecutive words.  Most windows of a corpus occur once, so
exact grouping of all of them would move far more data than the texts themselves:

1. Every bundle of documents adds its windows to a count-min table whose size
   follows the corpus.  The table is split into blocks, each merged by one task;
   a bundle sends a block the cells it touches, about a byte and a half a window.
2. A block answers which of a bundle's cells other bundles touch too.  Counts can
   only be too high, so a window with a single-bundle cell in any row of the table
   occurs nowhere else.
3. The windows left are grouped exactly by a 96-bit key, one entry for each bundle
   however often it repeats them, and all but the earliest place are removed.

Texts are written once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyloom.llm.bundles import packed, unpacked, unused_name, write_bundles
from tallyloom.llm.words import WHITE_SPACE, Words, find_words, mixed, separated_by, window_hashes

_LAST_ID = np.iinfo(np.int64).max
# Cells of one block of the count-min table, and windows that one exact grouping task gets at most on average.
_BLOCK_CELLS = 1 << 25
_GROUP_WINDOWS = 1 << 21


@dataclass(frozen=True)
class CountMinTable:
    """Shape of the count-min table: independent rows of ``blocks`` blocks each."""

    rows: int
    blocks: int
    block_cells: int

    @classmethod
    def for_windows(cls, windows: int, rows: int, cells_per_window: int) -> CountMinTable:
        cells = max(1024, windows * cells_per_window)
        blocks = -(-cells // _BLOCK_CELLS)
        return cls(rows, blocks, -(-cells // blocks))

    def cells(self, windows: np.ndarray, row: int) -> np.ndarray:
        """The cell of each window in one row; rows hash independently."""
        return mixed(windows + np.uint64(row + 1)) % np.uint64(self.blocks * self.block_cells)

    def by_block(self, cells: np.ndarray, row: int) -> list[tuple[int, slice, np.ndarray]]:
        """Sorted cells cut into (block, place in ``cells``, cells within the block)."""
        cuts = np.searchsorted(cells, np.arange(self.blocks + 1, dtype=np.uint64) * np.uint64(self.block_cells))
        return [
            (row * self.blocks + b, slice(i, j), cells[i:j] - np.uint64(b * self.block_cells))
            for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if i < j
        ]


class _Windows:
    """The windows of one bundle, documents in the order of their ids."""

    def __init__(self, docs: pa.Table, id_col: str, text: str, length: int):
        ids = docs[id_col].cast(pa.int64()).fill_null(_LAST_ID).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        self.words: Words = find_words(docs[text].cast(pa.large_string()).take(self.order), separated_by(WHITE_SPACE))
        self.length = length
        keys = window_hashes(self.words.hashes(), length)
        row = self.words.row
        self.at = np.flatnonzero(row[: len(keys)] == row[length - 1 :]) if len(keys) else np.zeros(0, np.int64)
        self.keys = keys[self.at]

    def second_keys(self) -> np.ndarray:
        """A further 32 bits of key, from another word hash."""
        return (window_hashes(self.words.hashes(seed=1), self.length)[self.at] >> np.uint64(32)).astype(np.uint32)

    def repeats(self, second: np.ndarray) -> np.ndarray:
        """True for each window that occurs earlier in the bundle."""
        order = np.argsort(self.keys, kind="stable")
        keys, more = self.keys[order], second[order]
        out = np.zeros(len(order), bool)
        out[order[1:]] = (keys[1:] == keys[:-1]) & (more[1:] == more[:-1])
        return out


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    window: int = 20,
    table_rows: int = 2,
    cells_per_window: int = 16,
    bundle_bytes: int = 8 << 20,
) -> DataFrame:
    """``docs`` without the words that any repeated window covers.

    A window repeats if its word sequence also starts earlier: in a row with a
    smaller id, or further up in the same text.  All windows are judged on the
    texts as given.  Two columns are added: ``n_words``, the words a text had, and
    ``n_removed``.  A text that loses words keeps the others joined by single
    spaces (possibly none: an empty text); any other text, NULL included, stays as
    it is.  Ids are whole numbers; others raise a TypeError.  Words are runs of characters other than ASCII white space, so an empty
    text or one shorter than a window loses nothing.  NULL ids count as the
    largest; rows that share an id follow each other in a fixed but arbitrary
    order.  Columns of ``docs`` called ``n_words`` or ``n_removed`` are replaced.
    """
    if not isinstance(docs.schema[id_col].dataType, IntegralType):
        raise TypeError(f"column {id_col!r} holds no whole numbers")
    docs = docs.drop("n_words", "n_removed")
    bundle = unused_name(docs, "bundle")
    stored, total_bytes = write_bundles(docs, text, bundle, bundle_bytes)
    most_windows = total_bytes // 4  # words of three letters and a space; a worse guess only costs time
    table = CountMinTable.for_windows(most_windows, table_rows, cells_per_window)
    groups = -(-most_windows // _GROUP_WINDOWS) or 1

    def sketch(rows: pa.Table) -> pa.Table:
        found = _Windows(rows, id_col, text, window)
        number, out = rows[bundle][0].as_py(), []
        for r in range(table.rows):
            cells = np.sort(table.cells(found.keys, r))
            cells = cells[np.concatenate(([True], cells[1:] != cells[:-1]))] if len(cells) else cells
            out += [(block, number, packed(own)) for block, _, own in table.by_block(cells, r)]
        return _table(out, ("block", pa.int64()), (bundle, pa.int64()), ("cells", pa.binary()))

    def merge(rows: pa.Table) -> pa.Table:
        once, more = np.zeros(table.block_cells, bool), np.zeros(table.block_cells, bool)
        for data in rows["cells"]:
            cells = unpacked(data.as_py())
            more[cells] |= once[cells]
            once[cells] = True
        shared = [np.packbits(more[unpacked(data.as_py())]).tobytes() for data in rows["cells"]]
        return pa.table({"block": rows["block"], bundle: rows[bundle], "shared": pa.array(shared, pa.binary())})

    def candidates(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = _Windows(rows, id_col, text, window) if rows.num_rows else None
        if not found or not len(found.keys):
            return _table([], ("part", pa.int64()), *_place_columns(bundle))
        shared = dict(zip(answers["block"].to_pylist(), answers["shared"], strict=True))
        left = np.ones(len(found.keys), bool)
        for r in range(table.rows):
            cells = table.cells(found.keys, r)
            order = np.argsort(cells)
            cells = cells[order]
            new = np.concatenate(([True], cells[1:] != cells[:-1]))
            flags = [
                np.unpackbits(np.frombuffer(shared[block].as_py(), np.uint8), count=place.stop - place.start)
                for block, place, _ in table.by_block(cells[new], r)
            ]
            left[order] &= np.concatenate(flags).astype(bool)[np.cumsum(new) - 1]
        second = found.second_keys()
        left = np.flatnonzero(left & ~found.repeats(second))
        keys, ids = found.keys[left], found.ids[found.words.row[found.at[left]]]
        part, number, out = keys % np.uint64(groups), rows[bundle][0].as_py(), []
        order = np.argsort(part, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
            out.append((int(part[own[0]]), number, keys[own].tobytes(), second[left[own]].tobytes(),
                        packed(ids[own]), packed(left[own])))
        return _table(out, ("part", pa.int64()), *_place_columns(bundle))

    def later(rows: pa.Table) -> pa.Table:
        places = [unpacked(x.as_py()) for x in rows["places"]]
        owner = np.repeat(np.arange(len(places)), [len(x) for x in places])
        place = np.concatenate(places)
        keys = np.frombuffer(b"".join(x.as_py() for x in rows["keys"]), np.uint64)
        second = np.frombuffer(b"".join(x.as_py() for x in rows["second"]), np.uint32)
        ids = np.concatenate([unpacked(x.as_py()).astype(np.int64) for x in rows["ids"]])
        order = np.lexsort((place, ids, second, keys))
        keys, second = keys[order], second[order]
        again = order[1:][(keys[1:] == keys[:-1]) & (second[1:] == second[:-1])]
        again = again[np.lexsort((place[again], owner[again]))]
        cuts = np.searchsorted(owner[again], np.arange(len(places) + 1))
        out = [(rows[bundle][b].as_py(), packed(place[again[i:j]]))
               for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if i < j]
        return _table(out, (bundle, pa.int64()), ("places", pa.binary()))

    def without(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = _Windows(rows, id_col, text, window)
        gone = found.repeats(found.second_keys())
        for data in answers["places"]:
            gone[unpacked(data.as_py())] = True
        n = len(found.words.starts)
        edges = np.zeros(n + 1, np.int64)
        starts = found.at[gone]
        edges[: n + 1] += np.bincount(starts, minlength=n + 1)
        edges -= np.bincount(starts + window, minlength=n + 1)
        covered = np.cumsum(edges[:n]) > 0
        n_words = found.words.per_row()
        n_removed = np.bincount(found.words.row[covered], minlength=rows.num_rows)
        rows = rows.drop_columns([bundle]).take(found.order)
        texts = rows[text].to_pylist()
        upto = np.cumsum(n_words)
        for i in np.flatnonzero(n_removed):
            keep = np.flatnonzero(~covered[upto[i] - n_words[i] : upto[i]])
            words = texts[i].encode().split()
            texts[i] = b" ".join([words[k] for k in keep]).decode()
        rows = rows.set_column(rows.schema.get_field_index(text), text, pa.array(texts, rows.schema.field(text).type))
        return rows.append_column("n_words", pa.array(n_words)).append_column("n_removed", pa.array(n_removed))

    cells = stored.select(bundle, id_col, text).groupBy(bundle).applyInArrow(
        sketch, f"block long, `{bundle}` long, cells binary")
    shared = cells.groupBy("block").applyInArrow(merge, f"block long, `{bundle}` long, shared binary")
    places = stored.select(bundle, id_col, text).groupBy(bundle).cogroup(shared.groupBy(bundle)).applyInArrow(
        candidates, f"part long, `{bundle}` long, keys binary, second binary, ids binary, places binary")
    repeated = places.groupBy("part").applyInArrow(later, f"`{bundle}` long, places binary")
    result = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return stored.groupBy(bundle).cogroup(repeated.groupBy(bundle)).applyInArrow(without, result)


def _place_columns(bundle: str) -> list[tuple[str, pa.DataType]]:
    return [(bundle, pa.int64()), *((c, pa.binary()) for c in ("keys", "second", "ids", "places"))]


def _table(rows: list[tuple], *columns: tuple[str, pa.DataType]) -> pa.Table:
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(columns)})
