"""Nearest neighbours by inner product, from a low-dimensional projection and a kd-tree.

Vectors are projected onto a few random directions, which keeps the distance
between two of them up to a chi-square factor.  A kd-tree over the projections of all
vectors deals them to parts, and each part has a tree of its own.  A query searches the
parts nearest to it, and in each the leaves from the nearest on, where it measures the
whole vectors.  It goes on to further leaves and parts only while a chi-square test says
that a vector nearer than the worst result so far could, with more than the allowed
probability, have been projected there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.components import numbered, stored

# Queries that search a block together, and that one task gets.
_TOGETHER, _QUERIES = 256, 1 << 15
# Numbers that a matrix can have: that of the sampled vectors on the driver, or of distances from parts in a task.
_SAMPLE_NUMBERS = 1 << 23


def chi_square_share(x: np.ndarray, even: int) -> np.ndarray:
    """Probability that a chi-square value with an even number of degrees is at most ``x``."""
    half = np.minimum(x / 2, 700.0)
    terms = sum(half**i / math.factorial(i) for i in range(even // 2))
    return 1 - np.exp(-half) * terms


def kd_leaves(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree: halves along the widest direction, again and again."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        own = points[rows]
        along = own[:, np.argmax(own.max(0) - own.min(0))]
        half = np.argpartition(along, len(rows) // 2)
        todo += [rows[half[: len(rows) // 2]], rows[half[len(rows) // 2 :]]]
    return leaves


def usable(vector: Column) -> Column:
    """True for vectors with finite components, not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


class _Block:
    """One block of candidates with its projections and tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dimensions: int, leaf: int, seed: int):
        self.ids, self.vectors = ids, vectors
        squares = (vectors**2).sum(1)
        self.longest = squares.max()
        # One more component makes all candidates equally long; the largest inner product is then the nearest.
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, dimensions))
        points = np.column_stack((vectors, np.sqrt(np.maximum(self.longest - squares, 0)))) @ self.directions
        self.leaves = kd_leaves(points, leaf)
        self.low = np.array([points[rows].min(0) for rows in self.leaves])
        self.high = np.array([points[rows].max(0) for rows in self.leaves])

    def search(self, ids: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int, certainty: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and products of each query's best ``k``; rows of -1 fill up.

        ``known`` are products that each query has ``k`` results above already.
        """
        scale = math.sqrt(self.longest) / np.sqrt((queries**2).sum(1, keepdims=True))
        gaps = squared_gaps((queries * scale) @ self.directions[:-1], self.low, self.high)
        order = np.argsort(gaps, axis=1)
        best = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
        for q in range(len(queries)):
            rows, products, done = np.zeros(0, int), np.zeros(0), 0
            step = max(1, 2 * k // len(self.leaves[0]))
            while done < len(order[q]):
                enough = max(known[q], products[-1] if len(rows) == k else -np.inf)
                if enough > -np.inf:
                    worst = max(2 * (self.longest - enough * scale[q, 0]), 1e-12)
                    if chi_square_share(gaps[q, order[q][done]] / worst, self.directions.shape[1]) >= certainty:
                        break
                new = np.concatenate([self.leaves[i] for i in order[q][done : done + step]])
                new = new[self.ids[new] != ids[q]]
                rows = np.concatenate((rows, new))
                products = np.concatenate((products, self.vectors[new] @ queries[q]))
                top = np.lexsort((self.ids[rows], -products))[:k]
                rows, products, done = rows[top], products[top], done + step
                step = max(step, done // 2)
            best[0][q, : len(rows)], best[1][q, : len(rows)] = rows, products
        return best


def squared_gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every box."""
    gaps = np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0)
    return (gaps**2).sum(2)


class PartTree:
    """The upper levels of the kd-tree over all vectors of one length: which part a vector belongs to.

    ``cuts`` come from a sample; each part's count and the box around its projections cover
    all vectors.
    """

    def __init__(self, sample: np.ndarray, longest: float, levels: int, first_part: int, dimensions: int, seed: int):
        self.longest, self.levels, self.first_part = longest, levels, first_part
        self.directions = np.random.default_rng(seed).normal(size=(sample.shape[1] + 1, dimensions))
        self.along, self.cuts = np.zeros(1 << levels, int), np.zeros(1 << levels)
        todo = {1: self.project(sample)}
        for node in range(1, 1 << levels):
            points = todo.pop(node)
            along = int(np.argmax(points.max(0) - points.min(0))) if len(points) else 0
            cut = float(np.median(points[:, along])) if len(points) else 0.0
            self.along[node], self.cuts[node] = along, cut
            above = points[:, along] >= cut
            todo[2 * node], todo[2 * node + 1] = points[~above], points[above]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0))
        return np.column_stack((vectors, rest)) @ self.directions

    def parts(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.along[node]] >= self.cuts[node])
        return node - (1 << self.levels) + self.first_part

    def measured(self, parts: dict[int, tuple[int, list[float], list[float]]]) -> None:
        """Take over count, lower and upper corner of the parts that hold vectors."""
        own = sorted(p for p in parts if self.first_part <= p < self.first_part + (1 << self.levels))
        self.numbers, self.counts = np.array(own, int), np.array([parts[p][0] for p in own])
        self.low, self.high = np.array([parts[p][1] for p in own]), np.array([parts[p][2] for p in own])

    def to_visit(self, queries: np.ndarray, known: np.ndarray | None, k: int, certainty: float) -> list[np.ndarray]:
        """The parts each query searches: first the nearest with a few times ``k`` vectors, then all that may hold better ones."""
        together = max(1, _SAMPLE_NUMBERS // self.low.size)
        if len(queries) > together:
            some = [slice(i, i + together) for i in range(0, len(queries), together)]
            return [row for rows in some for row in self.to_visit(queries[rows], None if known is None else known[rows], k, certainty)]
        scale = math.sqrt(self.longest) / np.sqrt((queries**2).sum(1))
        gaps = squared_gaps((queries * scale[:, None]) @ self.directions[:-1], self.low, self.high)
        order = np.argsort(gaps, axis=1, kind="stable")
        held = np.cumsum(self.counts[order], axis=1) - self.counts[order]  # vectors in the parts before
        first = np.zeros(gaps.shape, bool)
        np.put_along_axis(first, order, held < 4 * k, axis=1)
        if known is None:
            return [self.numbers[row] for row in first]
        worst = np.maximum(2 * (self.longest - known * scale), 1e-12)
        open_ = chi_square_share(gaps / worst[:, None], self.directions.shape[1]) < certainty
        return [self.numbers[row] for row in open_ & ~first]


def _trees(base: DataFrame, dimensions: int, block_rows: int, sample: int, seed: int) -> dict[int, PartTree]:
    """A tree for each length of vectors."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    trees, first_part = {}, 0
    for size, n, longest in base.groupBy(F.size("vector")).agg(F.count(F.lit(1)), F.max(squares)).collect():
        at_most = max(1, min(sample, _SAMPLE_NUMBERS // size))
        levels = max(0, min(math.ceil(math.log2(n / block_rows)), int(math.log2(at_most / 16 + 1))))
        chosen = base.where(F.size("vector") == size).orderBy(F.xxhash64("id"), "id").limit(at_most if levels else 1)
        trees[size] = PartTree(_matrix(chosen.select("vector").toArrow()), longest, levels, first_part, dimensions, seed)
        first_part += 1 << levels
    return trees


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector: str = "embedding", k: int = 20,
    dimensions: int = 8, certainty: float = 0.9, leaf: int = 64, block_rows: int = 4096, sample: int = 100_000, seed: int = 0,
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query: ``(query_id, rank, <id>, score)``.

    ``queries`` has the same columns as ``vectors``; candidates with the query's own
    id are left out, and each row of ``queries`` has a list of its own.  Products are in
    double precision, equal ones rank the smaller id first.  Vectors that are NULL, all
    zero or have NULL, NaN or infinite components take no part, nor do rows without an
    id, and a query only meets vectors of its own length.  Other columns are ignored.

    All vectors are indexed; only where the parts are cut comes from at most ``sample`` of
    them.  Parts aim at ``block_rows`` vectors.  Larger ones, as equal vectors make them, are
    searched in blocks.  ``certainty`` is the chance the stopping test asks for; 1 measures
    everything.
    """
    clean = lambda df: df.where(usable(F.col(vector)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector"))
    base, asked = clean(vectors), numbered(clean(queries), "query")
    trees = _trees(base, dimensions, block_rows, sample, seed)
    if not trees:
        return base.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")

    @F.arrow_udf("struct<part:int,point:array<double>>")
    def placed(column: pa.Array) -> pa.Array:
        parts, points = np.zeros(len(column), np.int32), np.zeros((len(column), dimensions))
        for size, rows in _by_length(column):
            points[rows] = trees[size].project(_matrix_of(column.take(pa.array(rows))))
            parts[rows] = trees[size].parts(points[rows])
        return pa.StructArray.from_arrays([pa.array(parts), pa.array(list(points), pa.list_(pa.float64()))], ["part", "point"])

    base = base.withColumn("placed", placed("vector"))
    corner = lambda pick: F.array(*[pick(F.col("placed.point")[i]) for i in range(dimensions)])
    measured = {r[0]: (r[1], r[2], r[3]) for r in base.groupBy("placed.part").agg(
        F.count(F.lit(1)), corner(F.min), corner(F.max)).collect()}  # a row for each part
    for tree in trees.values():
        tree.measured(measured)
    base = base.select("id", "vector", F.col("placed.part").alias("part"))
    blocks = {part: -(-count // block_rows) for part, (count, _, _) in measured.items()}

    def visits(asked: DataFrame, again: bool) -> DataFrame:
        """A row for each query and part that it searches."""

        @F.arrow_udf("array<int>")
        def parts(column: pa.Array, known: pa.Array) -> pa.Array:
            out = [np.zeros(0, np.int32)] * len(column)
            for size, rows in _by_length(column):
                if size in trees:
                    floor = known.to_numpy(zero_copy_only=False)[rows] if again else None
                    found = trees[size].to_visit(_matrix_of(column.take(pa.array(rows))), floor, k, certainty)
                    for row, own in zip(rows, found, strict=True):
                        out[row] = own.astype(np.int32)
            return pa.array(out, pa.list_(pa.int32()))

        return asked.withColumn("part", F.explode(parts("vector", "known")))

    def searched(visits: DataFrame) -> DataFrame:
        """The best candidates of each part for the queries that visit it."""
        many = {r[0]: -(-r[1] // _QUERIES) for r in visits.groupBy("part").count().collect()}
        sizes = base.sparkSession.createDataFrame([(p, blocks[p], n) for p, n in many.items()], "part int, blocks int, turns int")
        upto = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
        deal = lambda row, c: F.pmod(F.xxhash64(row), F.col(c)).cast("int")
        left = base.join(F.broadcast(sizes), "part").select("*", deal("id", "blocks").alias("block"), upto("turns").alias("turn"))
        right = visits.join(F.broadcast(sizes), "part").select("*", deal("query", "turns").alias("turn"), upto("blocks").alias("block"))
        group = ["part", "block", "turn"]
        return left.select("id", "vector", *group).groupBy(*group).cogroup(
            right.select("query", "id", "vector", "known", *group).groupBy(*group)).applyInArrow(
            search, "query long, found long, score double")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            ids, wanted = left["id"].to_numpy(), _matrix(right)
            block = _Block(ids, _matrix(left), dimensions, leaf, seed)
            numbers, own, known = (right[c].to_numpy() for c in ("query", "id", "known"))
            for i in range(0, len(wanted), _TOGETHER):
                some = slice(i, i + _TOGETHER)
                rows, products = block.search(own[some], wanted[some], known[some], k, certainty)
                hit = rows >= 0
                found.append((np.repeat(numbers[some], hit.sum(1)), ids[rows[hit]], products[hit]))
        return pa.table(dict(zip(("query", "found", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    best = lambda rows: rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    nearby = stored(best(searched(visits(asked.withColumn("known", F.lit(float("-inf"))), False))), "nearest")
    worst = nearby.where(F.col("rank") == k).select("query", F.col("score").alias("known"))
    asked = asked.join(worst, "query", "left").withColumn("known", F.coalesce("known", F.lit(float("-inf"))))
    further = searched(visits(asked, True))
    return best(nearby.drop("rank").unionByName(further)).join(asked.select("query", F.col("id").alias("query_id")), "query").select(
        "query_id", "rank", F.col("found").alias(id_col), "score")


def _by_length(column: pa.Array) -> list[tuple[int, np.ndarray]]:
    """Row numbers by the length of their vectors."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return [(int(size), np.flatnonzero(sizes == size)) for size in np.unique(sizes)]


def _matrix_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _matrix(table: pa.Table) -> np.ndarray:
    return np.concatenate([_matrix_of(chunk) for chunk in table["vector"].chunks if len(chunk)])
