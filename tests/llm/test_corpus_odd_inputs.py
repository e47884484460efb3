"""Inputs that are easy to get wrong: rare languages, labels without documents, endless white space, NULL and repeated keys."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import chat, language, neighbours, quality, substring_dedup, token_counts, toxicity
from tallyloom.llm.words import find_words, separated_by

GOOD, BAD = "The river runs to the sea, and boats follow it.", "BUY NOW!!! $$$ click click click 1234"


def test_labels_without_documents_do_not_crowd_out_others(spark):
    # The text column is called like the label column of the sample.
    docs = spark.createDataFrame([(i, f"{GOOD if i % 2 else BAD} {i}", i) for i in range(60)], "doc_id long, label string, n_chars long")
    labels = spark.range(100_000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"), (1 - F.col("id") % 2).alias("toxic"))
    model = quality.fit_quality(docs, labels, text="label", metadata=("n_chars",), at_most=50)
    scores = docs.select("doc_id", quality.quality_score("label", model, ("n_chars",)).alias("s")).collect()
    assert all((r.s > 0.5) == bool(r.doc_id % 2) for r in scores)
    toxic = toxicity.fit_toxicity(docs, labels, text="label", at_most=50)
    assert all((r.s > 0.5) != bool(r.doc_id % 2)
               for r in docs.select("doc_id", toxicity.toxicity_score("label", toxic).alias("s")).collect())


def test_metadata_alone_can_tell_quality(spark):
    docs = spark.createDataFrame([(i, "the same words", None if i % 7 == 0 else i % 2 * 100) for i in range(200)],
                                 "doc_id long, text string, stars int")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality.fit_quality(docs, labels, metadata=("stars",))
    scores = docs.where("stars IS NOT NULL").select("stars", quality.quality_score("text", model, ("stars",)).alias("s")).collect()
    assert all((r.s > 0.5) == (r.stars == 100) for r in scores)


def test_a_repeated_id_is_sampled_once(spark):
    docs = spark.createDataFrame([(1, GOOD)] * 500 + [(2, BAD)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    from tallyloom.llm.features import labelled_sample
    assert labelled_sample(docs, labels, "doc_id", "text", "quality", 10)[0].count() == 2


def test_a_language_of_one_document_is_known(spark):
    docs = [(i, "the water and the land of that country", "en") for i in range(400)] + [(400, "vesi maa metsä järvi lumi", "fi")]
    model = language.fit_languages(spark.createDataFrame(docs, "doc_id long, text string, lang string"), at_most=40)
    assert model.names == ["en", "fi"]
    pages = spark.createDataFrame([(1, None, "<p>metsä järvi lumi vesi maa</p>"), (1, None, "<p>that land</p>")],
                                  "page_id long, url string, html string")
    assert sorted(r.text_lang for r in language.identify_languages(pages, model).collect()) == ["en", "fi"]


def test_without_a_known_language_pages_have_none(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.test", '<html lang="EN">x')], "page_id long, url string, html string")
    row = language.identify_languages(pages, language.fit_languages(docs)).first()
    assert (row.page_id, row.lang, row.confidence, row.declared) == (1, None, None, "en")


def test_unclosed_markup_takes_no_longer_than_its_length():
    start = time.time()
    assert language.visible_text("seen " + "<!-- " * 100_000).strip() == "seen"
    assert language.visible_text("a <b title='x'>b</b> <script>no</script> c <style> d").split() == ["a", "b", "c"]
    assert language.visible_text("<" * 200_000)
    assert time.time() - start < 5


def test_long_words_that_agree_in_a_sum_have_other_hashes():
    """Words after the Thue-Morse sequence and its complement collide in every polynomial modulo a power of two."""
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    for seed in (0, 1):
        assert len(np.unique(find_words(pa.array([f"{one} {other} {one}"]), separated_by(b" ")).hashes(seed))) == 2


def test_passages_need_whole_number_ids(spark):
    with pytest.raises(TypeError):
        substring_dedup.remove_repeated_passages(spark.createDataFrame([("a", "b")], "doc_id string, text string"))


@pytest.mark.parametrize("unit", [" ", "\n", "\n\n ", "\t \n", " ", "\r\n"])
def test_white_space_cut_in_parts_has_the_same_tokens(unit, monkeypatch):
    count = token_counts.load_counter(token_counts.rank_file())
    for n in (8192, 20_011, 30_000):
        text = "word" + (unit * n)[:n] + "word end"
        parts = count(text)
        with monkeypatch.context() as whole:
            whole.setattr(token_counts, "_LONG_SPACE", token_counts.re.compile("(?!)"))
            assert parts == count(text)
    assert count("a" + unit * 1_000_000 + "b") > 1000


def test_nameless_trees_and_repeated_messages(spark):
    # Made-up messages; the first is there three times.
    rows = [(None, 1, None, "user", "hi", 1.0)] * 3 + [(None, 2, 1, "assistant", "yes", 1.0), (5, 1, None, "user", "alone", None)]
    out = chat.format_conversations(spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double"))
    assert {r.tree: chat.read_turns(r.formatted) for r in out.collect()} == {
        None: [("user", "hi"), ("assistant", "yes")], 5: [("user", "alone")]}


def test_neighbours_of_equal_and_repeated_rows(spark):
    # Half of all vectors are equal, so no cut can part them; one id is there twice, and one length is rare.
    gen = np.random.default_rng(1)
    x = np.where(np.arange(600)[:, None] % 2, 1.0, gen.normal(size=(600, 8)))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(20, x[40].tolist(), "x"), (None, x[0].tolist(), "x"), (900, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, query string")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5, block_rows=50, certainty=1).collect()
    lists = {}
    for r in got:
        lists.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    assert 900 not in lists and sorted(rank for rank, _ in lists[20]) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    full = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if i is not None and len(v) == 8]
    for q in (0, 40, 580):
        best = sorted((-(v @ full[q][1]), i) for i, v in full if i != q)[:5]
        assert [i for _, i in sorted(lists[q])] == [i for _, i in best]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
    assert neighbours.nearest_neighbours(table, table.limit(0)).count() == 0


def test_only_the_best_paths_are_written_out(spark, monkeypatch):
    # Made-up thread: a chain of 300 messages, each also answered by one that nobody answers; 900 and 901 form a circle.
    rows = [(1, i, i - 1, "user", str(i), 0.5) for i in range(300)] + [(1, 1000 + i, i, "assistant", "a", i / 300) for i in range(299)]
    rows += [(1, 900, 901, "user", "x", 9.0), (1, 901, 900, "user", "x", 9.0)]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    written = []
    paths = chat.reply_paths
    monkeypatch.setattr(chat, "reply_paths", lambda *args: written.append(paths(*args)) or written[0])
    out = chat.format_conversations(messages, best=1).collect()
    mean = {i: (0.5 * (i + 1) + i / 300) / (i + 2) for i in range(299)}
    best = max(mean, key=lambda i: (round(mean[i], 12), -i))
    assert [(r.rank, r.leaf) for r in out] == [(1, 1000 + best)] and written[0].count() == best + 2
    monkeypatch.undo()
    assert chat.format_conversations(messages).count() == 300
