"""Best-scoring documents for each of many queries, by the words they share.

Every task keeps its documents' share of each word's impact list: the documents that
hold the word, the one that it speaks for most first.  A query reads the lists of its
words from the top, all at once, and looks up each document it meets in the other lists
directly.  These look-ups also fill in places further down, so each list has a best
position: the last place before which everything has been seen.  A document that no list
has shown yet cannot score more than the impacts at the best positions add up to, so a
query stops once its k-th best score is above that sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyloom.llm.components import stored
from tallyloom.llm.words import Words, find_words, portions

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
_IN_TERMS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# Postings that a task ranks at a time.
_POSTINGS = 1 << 22


def find_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The terms of a text column and their hashes, letters A-Z in lower case."""
    terms = find_words(texts, _IN_TERMS)
    terms.data = _LOWER[terms.data]
    return terms, terms.hashes()


class ImpactLists:
    """The words of some documents: by word and document, and by word and falling impact."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        self.n_docs = n_docs
        self.key = term * n_docs + doc
        order = np.argsort(self.key)
        self.key, self.impact = self.key[order], impact[order]
        self.size = np.bincount(term, minlength=n_terms)
        self.start = np.cumsum(self.size) - self.size
        self.ranked = np.lexsort((-self.impact, self.key // max(n_docs, 1)))
        self.place = np.empty(len(order), np.int64)
        self.place[self.ranked] = np.arange(len(order)) - np.repeat(self.start, self.size)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0, and these; equal scores by document.

        A score adds up the impacts of ``terms``, each as often as ``times`` says.
        """
        held = self.size[terms] > 0
        terms, times = terms[held], times[held]
        start, size = self.start[terms], self.size[terms]
        first = np.cumsum(size) - size  # where each list stands in ``seen``
        seen, met = np.zeros(int(size.sum()), bool), np.zeros(self.n_docs, bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, 4 * k
        while len(terms) and depth < size.max():
            read = np.clip(size - depth, 0, step)
            at = np.repeat(start + depth - (np.cumsum(read) - read), read) + np.arange(read.sum())
            new = np.unique(self.key[self.ranked[at]] % self.n_docs)
            new = new[~met[new]]
            met[new] = True
            wanted = terms[:, None] * self.n_docs + new
            at = np.minimum(np.searchsorted(self.key, wanted), len(self.key) - 1)
            there = self.key[at] == wanted
            docs = np.append(docs, new)
            scores = np.append(scores, (self.impact[at] * there * times[:, None]).sum(axis=0))
            seen[(first[:, None] + self.place[at])[there]] = True
            depth, step = depth + step, 2 * step
            if (scores > 0).sum() >= k:
                unseen = np.append(np.flatnonzero(~seen), len(seen))
                best_position = np.minimum(unseen[np.searchsorted(unseen, first)] - first, size)
                last = self.impact[self.ranked[start + np.maximum(best_position - 1, 0)]]
                if (last * times)[best_position < size].sum() < np.partition(scores, -k)[-k]:
                    break
        order = np.lexsort((docs, -scores))[:k]
        order = order[scores[order] > 0]
        return docs[order], scores[order]


def _query_blocks(queries: DataFrame, query_id: str, text: str, at_most: int) -> Iterator[list[Row]]:
    """Queries in blocks of about ``at_most`` characters, one query at least."""
    block, held = [], 0
    for row in queries.select(F.col(query_id).alias("id"), F.col(text).alias("text")).toLocalIterator():
        block.append(row)
        held += len(row.text or "") + 16
        if held >= at_most:
            yield block
            block, held = [], 0
    if block:
        yield block


def _indexed(docs: DataFrame, id_col: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which terms of the queries it holds how often."""
    id_type = docs.schema[id_col].dataType
    docs = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in portions(batch["text"]):
                part = batch.slice(start, length)
                terms, hashes = find_terms(part["text"])
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[at] == hashes
                pairs, times = np.unique(terms.row[hit] * len(vocabulary) + at[hit], return_counts=True)
                offsets = np.searchsorted(pairs, np.arange(length + 1) * len(vocabulary)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))
                         for values in (pairs % len(vocabulary), times)]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(terms.per_row().astype(np.int64)), *lists],
                                                 ["id", "n", "terms", "times"])

    schema = f"id {id_type.simpleString()}, n bigint, terms array<int>, times array<int>"
    return stored(docs.mapInArrow(index, schema), "lexical-index")


def _documents_with(index: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term of the queries stands."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "docs"])

    out = np.zeros(n_terms, np.int64)
    parts = index.select("terms").mapInArrow(counts, "term bigint, docs bigint")
    for row in parts.groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        out[row.term] = row.docs
    return out


def _search_block(docs: DataFrame, id_col: str, text: str, queries: list[Row], id_type: str, k: int) -> DataFrame:
    found, hashes = find_terms(pa.array([q.text for q in queries], pa.string()))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    wanted = []
    for part in np.split(term, np.searchsorted(found.row, np.arange(1, len(queries)))):
        wanted.append(np.unique(part, return_counts=True))
    if not len(vocabulary):
        vocabulary = np.zeros(1, np.uint64)
    index = _indexed(docs, id_col, text, vocabulary)
    n_docs, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = _documents_with(index, len(vocabulary)).tolist()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df], np.int64)
    doc_type = index.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch["terms"].flatten())
            if postings >= _POSTINGS:
                yield ranked(held)
                held, postings = [], 0
        if held:
            yield ranked(held)

    def ranked(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        table = table.take(pc.sort_indices(table["id"], null_placement="at_end"))
        terms, times = [pa.concat_arrays(table[c].chunks) for c in ("terms", "times")]
        doc = np.repeat(np.arange(len(table)), pc.list_value_length(terms).to_numpy())
        term, times = terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)
        damping = 100 - 75 + (75 * table["n"].to_numpy() * n_docs) // max(length, 1)
        impact = weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * damping[doc]))
        lists = ImpactLists(term, doc, impact, len(table), len(weight))
        results = [lists.best(*terms, k) for terms in wanted]
        rows = np.concatenate([docs for docs, _ in results])
        query = np.repeat(np.arange(len(results)), [len(docs) for docs, _ in results])
        return pa.RecordBatch.from_arrays(
            [pa.array(query), pa.concat_arrays(table["id"].chunks).take(pa.array(rows)),
             pa.array(np.concatenate([scores for _, scores in results]))], ["query", "doc_id", "score"])

    best = index.mapInArrow(search, f"query bigint, doc_id {doc_type}, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, q.id) for i, q in enumerate(queries)],
                                              f"query bigint, query_id {id_type}")
    return best.join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text: str = "text",
           query_id: str = "item_id", query_text: str = "text", block_chars: int = 1 << 23) -> DataFrame:
    """The ``k`` best documents of each query: ``query_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Scores are whole numbers of the BM25 kind: rare terms weigh more, repeats add less and
    less, and terms of long documents count less.  A query's repeated term counts each
    time.  Equal scores are ranked by document id, NULL last.  Only scores above 0 count, so a
    query can have fewer rows or none.

    A NULL or empty text has no terms.  Rows that repeat are documents of their own, and so
    are queries.  Other columns are ignored.  Queries are known to all tasks, so they are
    searched in blocks of ``block_chars`` characters; the documents are read once a block.
    """
    query_type, doc_type = queries.schema[query_id].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    found = [_search_block(docs, id_col, text, block, query_type, k)
             for block in _query_blocks(queries, query_id, query_text, block_chars)]
    if found:
        return reduce(DataFrame.unionByName, found)
    return docs.sparkSession.createDataFrame([], f"query_id {query_type}, rank int, doc_id {doc_type}, score bigint")
