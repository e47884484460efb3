"""The stages of the corpus pipeline on rows whose ids are missing or repeat."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyloom.llm import jobs

rng = random.Random(11)
A, B, C, D, ITEM = (" ".join(f"{name}{rng.randrange(1000)}" for _ in range(40)) for name in "abcdi")
# Made-up rows: copies that share an id, other texts under one id, and rows without any.
ROWS = [(1, A), (1, A), (2, A), (3, B), (3, f"{C} {ITEM}"), (None, D), (None, f"{ITEM} z"), (4, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in ROWS]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def judged(spark, tmp_path_factory):
    """Made-up labelled texts: one word makes them toxic."""
    path, words = str(tmp_path_factory.mktemp("judged")), " ".join(t or "" for _, t in ROWS).split()
    rows = [(i, " ".join(rng.choices(words, k=20) + ["vile"] * (i % 2) * 3), i % 2) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, toxic int").write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "toxic").write.parquet(f"{path}/labels.parquet")
    return path


def _left(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return Counter((r.doc_id, r.text) for r in stage(spark, docs, folder).collect())


def test_toxic_rows_go_whatever_their_id(spark, judged):
    docs = spark.createDataFrame([*ROWS, (None, "vile vile vile"), (1, "vile vile vile")], "doc_id long, text string")
    assert Counter(map(tuple, corpus_pipeline.drop_toxic(spark, docs, judged).collect())) == Counter(ROWS)


def test_stages_tell_rows_apart_without_ids(spark, folder):
    every = Counter(ROWS)
    assert _left(spark, folder, corpus_pipeline.drop_near_duplicates) == every - Counter([(1, A), (2, A)])
    passages = _left(spark, folder, corpus_pipeline.drop_repeated_passages)
    assert passages == Counter([(1, A), (3, B), (3, f"{C} {ITEM}"), (None, D), (None, "z"), (4, None)])
    clean = _left(spark, folder, corpus_pipeline.drop_contaminated)
    assert clean == every - Counter([(3, f"{C} {ITEM}"), (None, f"{ITEM} z")])
    mixed = _left(spark, folder, corpus_pipeline.mix_sources)
    assert mixed == every - Counter([(4, None)])


def test_jobs_report_rows_without_ids(spark, folder):
    found = Counter((r.doc_id, r.n_words, r.n_hit) for r in jobs.benchmark_contamination(spark, folder).collect())
    hits = lambda t: 40 if ITEM in (t or "") else 0
    assert found == Counter((i, len((t or "").split()), hits(t)) for i, t in ROWS)
    taken = Counter((r.doc_id, r["size"], r.taken) for r in jobs.source_mix(spark, folder).collect())
    assert taken == Counter((i, len((t or "").split()), len((t or "").split())) for i, t in ROWS)
