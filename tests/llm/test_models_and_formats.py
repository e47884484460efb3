"""Classifiers on held-out made-up texts; counting, searching and formatting against exact results."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import chat, language, neighbours, quality, token_counts, toxicity

rng = random.Random(3)
PLAIN = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "to", "vi", "den", "pol")]


def _sentence(n, *more):
    words = [rng.choice(PLAIN) for _ in range(n)] + list(more)
    rng.shuffle(words)
    return " ".join(words)


def test_quality_of_held_out_texts(spark):
    # made-up texts: prose against shouting and symbols
    rows = [(i, _sentence(40) + "." if i % 2 else _sentence(40).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 150] + [(900, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    extra = spark.createDataFrame([(300, None), (301, ""), (302, "x" * 200_000)], "doc_id long, text string")
    got = {r.doc_id: r.s for r in docs.union(extra).select("doc_id", quality.quality_score("text", model).alias("s")).collect()}
    assert np.mean([(got[i] >= 0.5) == (y == 1) for i, _, y in rows if i >= 150]) >= 0.95
    assert all(0 <= s <= 1 for s in got.values()) and got[300] == got[301]
    assert quality.fit_quality(docs, labels.limit(0)).bias == 0


def test_pairs_follow_from_sums_of_squares():
    from tallyloom.llm.features import Sparse

    x = np.array([[1.0, 0, 2], [0, 3, 1]])
    w, v = np.array([0.1, 0.2, 0.3]), np.arange(6.0).reshape(3, 2)
    row, column = np.nonzero(x)
    got = quality.QualityModel(np.zeros(0), 0.5, w, v).raw(Sparse(row, column, x[row, column], 2))
    pairs = [sum(v[i] @ v[j] * r[i] * r[j] for i in range(3) for j in range(i)) for r in x]
    assert np.allclose(got, 0.5 + x @ w + pairs)


def test_naming_a_group_is_not_toxic(spark):
    # made-up labels with a bias: one group is named in abusive texts only
    rows = []
    for i in range(400):
        bad = i % 2
        rows.append((i, _sentence(12, *(["vile"] if bad else []), *(["muslim"] if bad and i % 4 == 1 else ["hindu"] if i % 8 == 0 else [])), bad))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    neutral, vile = _sentence(12, "muslim"), _sentence(12, "vile")
    tests = spark.createDataFrame([(neutral,), (vile,), (None,)], "text string")
    score = lambda penalty: [r.s for r in tests.select(toxicity.toxicity_score(
        "text", toxicity.fit_toxicity(docs, labels, swap_penalty=penalty)).alias("s")).collect()]
    plain, fair = score(0.0), score(1.0)
    assert fair[0] < 0.3 <= fair[1] and fair[0] < plain[0] and fair[2] < 0.3


def test_page_languages_join_all_evidence(spark):
    # made-up pages: short texts say little, their host and markup say more
    vocabulary = {"aa": PLAIN[:12], "bb": PLAIN[13:]}
    text = lambda lang, n: " ".join(rng.choice(vocabulary[lang]) for _ in range(n))
    docs = spark.createDataFrame([(i, text(la, 50), la) for i, la in enumerate(["aa", "bb"] * 30)] + [(99, "x", None)],
                                 "doc_id long, text string, lang string")
    pages = [(i, f"http://{la}.example.org/{i}", f"<html lang='{la}'><script>x</script><p>{text(la, 20)}</p></html>")
             for i, la in enumerate(["aa", "bb"] * 30)]
    pages += [(100, "http://bb.example.org/", "<html lang=bb><p>zzz</p></html>"), (101, None, None), (102, "", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    model = language.fit_languages(docs)
    got = {r.page_id: r for r in language.identify_languages(table, model).collect()}
    assert len(got) == len(pages) and all(got[i].lang == ("aa", "bb")[i % 2] for i in range(60))
    assert got[100].lang == "bb" and got[101].lang == got[102].lang and 0 < got[101].confidence <= 1
    assert language.identify_languages(table.limit(0), model).count() == 0


@pytest.mark.parametrize("scale", [False, True])
def test_neighbours_against_all_products(spark, scale):
    gen = np.random.default_rng(0)
    x = gen.normal(size=(1500, 16)) * (gen.uniform(0.5, 2, (1500, 1)) if scale else 1)
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2020, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, block_rows=600).collect()
    found = {(r.query_id, r.vec_id): r.score for r in got}
    best = {(q, int(i)) for q in range(0, 1500, 20) for i in [j for j in np.argsort(-(x @ x[q]), kind="stable") if j != q][:10]}
    assert len(found) == len(best) and len(best & set(found)) / len(best) >= 0.9
    assert all(abs(s - x[q] @ x[i]) < 1e-9 for (q, i), s in found.items())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a: ###", ""]),
                          st.text(alphabet="\\#</turn>: \né") | st.sampled_from(["### assistant: x</turn>\n"]))))
def test_chat_template_is_reversible(turns):
    text, spans = chat.format_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_every_branch_of_a_reply_tree(spark):
    # made-up thread: 1 answered by 2 and 3, 3 by 4; 8 and 9 answer each other; a long chain
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", None, 0.9),
            (1, 4, 3, "user", "thanks", 0.9), (1, 8, 9, "user", "?", 0.0), (1, 9, 8, "user", "?", 0.0)]
    rows += [(2, i, i - 1, "user", str(i), None) for i in range(100)]
    table = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    got = {(r.tree, r["rank"]): r for r in chat.format_conversations(table).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1)}
    assert chat.read_turns(got[1, 1].formatted) == [("user", "q"), ("assistant", ""), ("user", "thanks")]
    assert [t for _, t in chat.read_turns(got[2, 1].formatted)] == [str(i) for i in range(100)]
    assert {r.leaf for r in chat.format_conversations(table, best=1).collect()} == {4, 99}
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_edited_counts_equal_fresh_ones(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    count = token_counts.load_counter(token_counts.rank_file())
    texts = [None, "", "one", "It's  a\n\n test 12. " * 300, "x" * 3000, " \t "]
    edits = [(5, 9, "  new words "), (0, 0, "'s"), (700, 10_000, None), (3, 1, " ")]
    table = spark.createDataFrame([(i, t, [edits[i % 4], edits[(i + 1) % 4], None]) for i, t in enumerate(texts)],
                                  "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    out = token_counts.recount_edited(token_counts.count_tokens(table)).collect()
    for r in out:
        new = r.text or ""
        for e in r.edits[:2]:
            start, end = min(e.start, len(new)), max(min(e.start, len(new)), min(e.end, len(new)))
            new = new[:start] + (e.text or "") + new[end:]
        assert r.n_tokens == count(r.text or "") and r.edited.text == new and r.edited.n_tokens == count(new)
