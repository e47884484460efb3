"""The tree of shared beginnings of conversations.

Conversations are sorted turn by turn, so those with a common beginning stand
together.  Each row's common length with the row before it says how far two
neighbours agree; a beginning of ``d`` turns belongs to the widest run of rows around
it in which no neighbours agree on fewer.  A sparse table of minima finds both ends of
that run by binary search, for every beginning by itself.

The sorted rows are worked through in blocks.  Beginnings that reach over the edge of a
block, a handful for each, are put together from the blocks' parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.components import stored

_NODES = ("node binary, parent binary, part int, block int, depth bigint, conv_id bigint, parent_conv_id bigint, "
          "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends string")
_NO_ID = np.iinfo(np.int64).max
_NO_ENDS = hashlib.sha256().hexdigest()
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class RangeMinimum:
    """Minima of any stretch of an array, from those of stretches as long as powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum from ``first`` to ``last``, both included."""
        out, level = np.empty(len(first), self.levels[0].dtype), np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << k)])
        return out


def extents(agree: RangeMinimum, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row around ``row`` of the run in which all neighbours agree on ``depth`` turns.

    ``agree`` holds at ``i`` what row ``i + 1`` shares with row ``i``.
    """
    first, last = row.copy(), row.copy()
    for k in range(len(agree.levels) - 1, -1, -1):
        level, step = agree.levels[k], 1 << k
        if not len(level):
            continue
        at = np.minimum(last, len(level) - 1)
        last += step * ((last < len(level)) & (level[at] >= depth))
        at = np.maximum(first - step, 0)
        first -= step * ((first >= step) & (level[at] >= depth))
    return first, last


def _digests(keys: bytes) -> np.ndarray:
    """One row of two numbers for each turn's digest."""
    return np.frombuffer(keys, np.uint64).reshape(-1, 2) if keys else np.zeros((0, 2), np.uint64)


@dataclass
class Block:
    """Sorted conversations: digests of all their turns one after another, bytes of text, and ids."""

    keys: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    @staticmethod
    def of(batches: list[pa.RecordBatch]) -> Block:
        table = pa.Table.from_batches(batches)
        keys = _digests(b"".join(table["keys"].to_pylist()))
        sizes = pa.concat_arrays([c.flatten() for c in table["sizes"].chunks]).to_numpy(zero_copy_only=False)
        lengths = table["n_turns"].to_numpy().astype(np.int64)
        return Block(keys, sizes.astype(np.int64), lengths, table["conv_id"].fill_null(_NO_ID).to_numpy())

    def turns(self, row: int) -> np.ndarray:
        end = int(self.lengths[: row + 1].sum())
        return self.keys[end - int(self.lengths[row]) : end]


def common_length(one: np.ndarray, other: np.ndarray) -> int:
    n = min(len(one), len(other))
    different = np.flatnonzero((one[:n] != other[:n]).any(axis=1))
    return int(different[0]) if len(different) else n


def _agreement(block: Block, starts: np.ndarray) -> np.ndarray:
    """How many turns each row but the first shares with the row before it."""
    shared = np.minimum(block.lengths[1:], block.lengths[:-1])
    pair = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = (block.keys[starts[1:][pair] + turn] != block.keys[starts[:-1][pair] + turn]).any(axis=1)
    differ = np.flatnonzero(differ)[::-1]
    shared = shared.copy()
    shared[pair[differ]] = turn[differ]  # the first difference of a pair is written last
    return shared


def _beginnings(turns: np.ndarray, upto: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``upto`` turns."""
    digest, out = hashlib.blake2b(digest_size=20), []
    for depth in range(upto + 1):
        if depth:
            digest.update(turns[depth - 1].tobytes())
        out.append(digest.digest())
    return out


def block_nodes(block: Block, before: int, after: int) -> dict[str, np.ndarray | list]:
    """The nodes of a block's conversations, each once, with what the block adds to their figures.

    ``before`` and ``after`` are the turns that the first row shares with the row before
    the block and the last with the one after it, -1 at the ends of the table.  Nodes that
    reach over an edge have their digest in ``node``; ``parent`` is that of the parent,
    where it does.
    """
    n = len(block.lengths)
    starts = np.cumsum(block.lengths) - block.lengths
    shared = _agreement(block, starts)
    agree, ids = RangeMinimum(shared), RangeMinimum(block.ids)
    with_before, with_after = np.append(before, shared), np.append(shared, after)

    # Whole conversations, and what neighbours share: every run of rows is that of one of these beginnings.
    row = np.concatenate((np.arange(n), np.arange(1, n)))
    depth = np.concatenate((block.lengths, shared))
    first, last = extents(agree, row, depth)
    _, chosen, run = np.unique(first * n + last, return_index=True, return_inverse=True)
    first, last, depth = first[chosen], last[chosen], depth[chosen]
    # Beginnings of all depths above the next wider run's have the same rows.
    limit = np.maximum(np.where(first > 0, with_before[first], -1), np.where(last < n - 1, with_after[last], -1))

    new_child = block.lengths[1:] > shared
    children = np.bincount(run[n:], weights=new_child, minlength=len(first)).astype(np.int64)
    leaves = np.concatenate(([0], np.cumsum(with_after < block.lengths)))
    upto = np.concatenate(([0], np.cumsum(block.sizes)))
    bytes_shared = upto[starts + np.maximum(with_before, 0)] - upto[starts]
    saved = np.concatenate(([0], np.cumsum(bytes_shared)))

    at = np.repeat(np.arange(len(first)), depth - limit)
    level = depth[at] - (np.arange(len(at)) - np.repeat(np.cumsum(depth - limit) - (depth - limit), depth - limit))
    left, right, deepest = first[at], last[at], level == depth[at]
    from_before, to_after = (left == 0) & (level <= before), (right == n - 1) & (level <= after)
    longer = block.lengths[left] > level
    begins_here = longer & ((left > 0) | (before <= level))
    above = upto[starts[left] + np.maximum(level - 1, 0)] - upto[starts[left]]
    repeats = right - left + from_before

    p_first, p_last = extents(agree, first, np.maximum(limit, 0))
    wider = level - 1 <= limit[at]
    p_left, p_right = np.where(wider, p_first[at], left), np.where(wider, p_last[at], right)
    parent_id = ids.of(p_left, p_right)
    above_first, above_last = (p_left == 0) & (level - 1 <= before), (p_right == n - 1) & (level - 1 <= after)

    head, tail = _beginnings(block.turns(0), max(before, 0)), _beginnings(block.turns(n - 1), max(after, 0))
    name = lambda d, by_head, by_tail: head[d] if by_head else tail[d] if by_tail else None
    node = [name(*x) if x[1] or x[2] else None for x in zip(level.tolist(), from_before.tolist(), to_after.tolist(), strict=True)]
    parent = [name(d - 1, x, y) if d and (x or y) else None
              for d, x, y in zip(level.tolist(), above_first.tolist(), above_last.tolist(), strict=True)]

    # Conversations that end at a node stand first in its run.
    last_equal = np.flatnonzero(np.append((shared < block.lengths[1:]) | (shared < block.lengths[:-1]), True))
    last_equal, ends = last_equal[np.searchsorted(last_equal, left)], [""] * len(left)
    for i in np.flatnonzero(deepest & ~longer).tolist():
        ends[i] = ",".join(str(c) for c in block.ids[left[i] : last_equal[i] + 1].tolist() if c != _NO_ID)
    return {
        "node": node, "parent": parent, "depth": level, "conv_id": ids.of(left, right), "parent_conv_id": parent_id,
        "n_convs": right - left + 1, "n_children": np.where(deepest, children[at], 0) + begins_here,
        "n_leaves": leaves[right + 1] - leaves[left],
        "saved_tokens": saved[right + 1] - saved[left + ~from_before] - repeats * above,
        "ends_sha256": [None if k is not None else hashlib.sha256(e.encode()).hexdigest() if e else _NO_ENDS
                        for k, e in zip(node, ends, strict=True)],
        "ends": [e if k is not None and e else None for k, e in zip(node, ends, strict=True)]}


def _sorted_conversations(turns: DataFrame) -> DataFrame:
    """A row for each conversation in the order of its turns' digests; ``part`` numbers the tasks' shares."""
    role, text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.when(F.col("turn").isNotNull(), turn))).alias("turns"))
    rows = rows.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("keys"), F.col("turns.size").alias("sizes"),
                       F.size("turns").alias("n_turns"))
    order = [F.col("keys"), F.col("conv_id").asc_nulls_last()]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.withColumn("part", F.spark_partition_id()).checkpoint()


def _edges(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """For each task's share, the turns that its first and last rows have in common with their outer neighbours."""
    ends = rows.groupBy("part").agg(F.min("keys").alias("first"), F.max("keys").alias("last"))

    @F.pandas_udf("int")
    def common(one: pd.Series, other: pd.Series) -> pd.Series:
            return pd.Series([-1 if a is None or b is None else common_length(_digests(a), _digests(b))
                          for a, b in zip(one, other, strict=True)], dtype="int32")

    order = Window.orderBy("part")  # as many rows as tasks
    ends = ends.select("part", "first", "last", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    return {r[0]: (r[1], r[2]) for r in ends.select("part", common("before", "first"), common("last", "after")).collect()}


def prefix_trie(turns: DataFrame, block_turns: int = 1 << 18) -> DataFrame:
    """A row for each distinct beginning of conversations, from the empty one (depth 0) on.

    ``turns`` has ``conv_id`` (a whole number), ``turn`` (its place, unique in its
    conversation), ``role`` and ``text``.  NULL roles and texts are empty.  A row with a NULL
    ``turn`` only says that its conversation exists, which may have no turn at all.  Rows
    without ``conv_id`` form one conversation, which comes last and is in no list of ids.
    Other columns are ignored; no rows give no nodes.

    A node's members are the conversations that begin with it.  ``conv_id`` is the smallest
    of them and ``parent_conv_id`` that of the parent; ``n_convs`` counts the members,
    ``n_children`` the nodes one turn longer, ``n_leaves`` the childless nodes from this one
    down.  ``saved_tokens`` are the bytes of text saved from this node down if members
    shared their turns.  ``ends_sha256`` is the digest of the comma-separated ids of the
    members that end here.  One conversation's digests (24 bytes a turn) and ``block_turns``
    turns fit in a task's memory; texts are not moved.
    """
    rows = _sorted_conversations(turns)
    edges = _edges(rows)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"binary": pa.binary(), "int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[
            f.split()[1]]) for f in _NODES.split(", ")])
        last, part, number, before = None, None, 0, -1
        for block in _blocks(batches, block_turns):
            if last is not None:
                shared = common_length(last.turns(len(last.lengths) - 1), block.turns(0))
                yield _as_batch(block_nodes(last, before, shared), part, number, schema)
                before, number = shared, number + 1
            else:
                part = block.part
                before = edges[part][0]
            last = block
        if last is not None:
            yield _as_batch(block_nodes(last, before, edges[part][1]), part, number, schema)

    found = stored(rows.mapInArrow(nodes, _NODES), "beginnings")
    wide = stored(_joined_parts(found.where("node IS NOT NULL")), "wide-beginnings")
    names = wide.select(F.col("node").alias("parent"), F.col("conv_id").alias("known"))
    own = found.where("node IS NULL")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    waiting = own.where("parent IS NOT NULL").unionByName(wide.where("depth > 0"), allowMissingColumns=True)
    out = own.where("parent IS NULL").select(columns).unionByName(
        waiting.join(names, "parent").withColumn("parent_conv_id", F.col("known")).select(columns)).unionByName(
        wide.where("depth = 0").select(columns))
    told = lambda c: F.when(F.col(c) != int(_NO_ID), F.col(c)).alias(c)
    return out.select(told("conv_id"), "depth", F.when(F.col("depth") > 0, told("parent_conv_id")).alias("parent_conv_id"),
                      *_SUMS, "ends_sha256")


def _joined_parts(parts: DataFrame) -> DataFrame:
    """Nodes that several blocks hold a part of."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda node, digest: pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]},
                                                              pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))
        node, digest = None, None
        for batch in batches:
            for name, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                if name != node:
                    if node is not None:
                        yield out(node, digest)
                    node, digest = name, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ends.encode())
        if node is not None:
            yield out(node, digest)

    # The ids that end at a node run through its digest in order, block by block.
    ends = parts.where("ends IS NOT NULL").select("node", "part", "block", "ends").repartition("node").sortWithinPartitions(
        "node", "part", "block").mapInArrow(digests, "node binary, ends_sha256 string")
    whole = parts.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in _SUMS])
    return whole.join(ends, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))


def _blocks(batches: Iterator[pa.RecordBatch], at_most: int) -> Iterator[Block]:
    """The rows in blocks of about ``at_most`` turns, one conversation at least."""
    held, turns = [], 0
    for batch in batches:
        upto = np.cumsum(batch["n_turns"].to_numpy().astype(np.int64) + 1)
        start = 0
        while start < len(upto):
            done = int(upto[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(upto, done + at_most - turns, side="right")))
            held.append(batch.slice(start, end - start))
            turns, start = turns + int(upto[end - 1]) - done, end
            if turns >= at_most:
                yield _block(held)
                held, turns = [], 0
    if held:
        yield _block(held)


def _block(held: list[pa.RecordBatch]) -> Block:
    block = Block.of(held)
    block.part = held[0]["part"][0].as_py()
    return block


def _as_batch(nodes: dict, part: int, number: int, schema: pa.Schema) -> pa.RecordBatch:
    n = len(nodes["node"])
    nodes = nodes | {"part": np.full(n, part, np.int32), "block": np.full(n, number, np.int32)}
    return pa.RecordBatch.from_arrays([pa.array(nodes[f.name], f.type) for f in schema], schema=schema)
