"""Web archives, the tree of shared beginnings and lexical search against plain Python on built rows."""

from __future__ import annotations

import base64
import hashlib
import io
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tallyloom.llm import lexical_search, prefix_trie, warc
from tallyloom.session import new_run_dir

PAGES = "page_id bigint, url string, html string, source_id string"


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_archives_hold_every_page_and_refer_to_equal_ones(spark):
    # Made-up pages: copies, an address with a line break, NULL and empty payloads, a NULL id, a long text.
    rows = [(1, "http://b.test/", "same", "x"), (2, "http://a.test/", "same", None), (3, "http://c.test/\r\nX: y", "é \r\n\r\n", None),
            (4, None, None, None), (5, "http://d.test/", "", None), (None, "http://a.test/", "same", None),
            (6, "http://e.test/", "long " * 200_000, None)] + [(100 + i, f"http://h.test/{i}", f"page {i}" * 50, None) for i in range(60)]
    folder = new_run_dir(spark, "archives")
    files = warc.write_archives(spark.createDataFrame(rows, PAGES), folder, file_bytes=1500, shard_bytes=20_000).collect()
    got = {r.source_id: r for r in warc.read_archives(spark, folder, payloads=True).collect()}
    assert len(got) == len(rows) and len(files) > 3 and sum(f.records - 1 for f in files) == len(rows)
    first = {"same": "1", "": "4"}
    for page_id, _, html, _ in rows:
        row, payload = got[None if page_id is None else str(page_id)], (html or "").encode()
        full = first.get(html or "", row.source_id) == row.source_id
        assert (row.payload_bytes, row.payload_digest) == (len(payload), _sha1(payload))
        assert (row.record_type, row.refers_to) == (("response", None) if full else ("revisit", first[html or ""]))
        assert row.payload is None if not full else bytes(row.payload) == payload


def test_archives_are_the_same_however_the_pages_are_stored(spark):
    rows = [(i % 90, f"http://h.test/{i % 7}", f"page {i % 40}" * 30, None) for i in range(100)]
    files = []
    for parts in (1, 5):
        random.Random(parts).shuffle(rows)
        pages = spark.createDataFrame(rows, PAGES).repartition(parts)
        made = warc.write_archives(pages, new_run_dir(spark, "archives"), file_bytes=3000, shard_bytes=30_000)
        files.append(sorted((f.name, f.records, f.sha256) for f in made.collect()))
    assert files[0] == files[1] and sum(f[1] - 1 for f in files[0]) == 100


def test_only_payloads_of_a_size_are_referred_to_and_no_pages_give_no_files(spark):
    folder = new_run_dir(spark, "archives")
    rows = [(1, "u", "ab", None), (2, "u", "ab", None), (3, "u", "abc", None), (4, "u", "abc", None)]
    warc.write_archives(spark.createDataFrame(rows, PAGES), folder, revisit_from=3)
    assert {r.source_id: r.refers_to for r in warc.read_archives(spark, folder).collect()} == {"1": None, "2": None, "3": None, "4": "3"}
    empty = new_run_dir(spark, "archives")
    assert warc.write_archives(spark.createDataFrame([], PAGES), empty).count() == 0
    assert warc.read_archives(spark, empty).count() == 0


def test_damaged_payloads_are_found(spark):
    row = {"id": "1", "url": "u", "place": "p", "size": 3, "sha1": hashlib.sha1(b"abd").hexdigest(), "first": None, "payload": b"abc"}
    record = next(warc._members(io.BytesIO(warc._page_record(row, 0, "2020-01-01T00:00:00Z"))))
    with pytest.raises(warc.DamagedArchiveError):
        warc.parse_record(record)


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node by brute force."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += not children[node]
    ends = lambda node, own: ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), children[node], leaves[node], saved[node],
                   hashlib.sha256(ends(node, own).encode()).hexdigest()) for node, own in members.items())


@pytest.mark.parametrize("block_turns", [1, 7, 1 << 18])
def test_shared_beginnings_equal_brute_force(spark, block_turns):
    draw = random.Random(3)
    # Few different turns, so that beginnings are shared deeply; a third of all conversations are one copy.
    talks = {c: [("user", draw.choice("aé")) for _ in range(draw.randrange(7))] for c in range(-5, 80)}
    talks |= {c: [("user", "a"), ("assistant", ""), ("", "b")] for c in range(100, 140)} | {200: [("user", "a")] * 300}
    rows = [(c, i, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x") for c in talks]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth string")
    got = prefix_trie.prefix_trie(turns, block_turns).collect()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in got) == _trie(talks)


def test_beginnings_of_no_or_nameless_conversations(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    rows = prefix_trie.prefix_trie(spark.createDataFrame([(None, 0, "user", "a"), (3, 0, "user", "a")], schema)).collect()
    assert {(r.depth, r.conv_id, r.n_convs) for r in rows} == {(0, 3, 2), (1, 3, 2)}
    assert hashlib.sha256(b"3").hexdigest() in {r.ends_sha256 for r in rows}


def _ranked(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Every document scored for every query."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    texts = [(i, Counter(t), len(t)) for i, t in ((i, terms(text)) for i, text, *_ in docs) if t]
    held, length, out = Counter(w for _, t, _ in texts for w in t), sum(n for *_, n in texts), []
    weight = {w: math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * d + 1))) for w, d in held.items()}
    for query, text in queries:
        scores = []
        for i, own, n in texts:
            m = 100 - 75 + 75 * n * len(texts) // length
            scores.append((-sum(weight[w] * (10**9 * own[w] // (1000 * own[w] + 8 * m)) for w in terms(text) if w in own), i))
        best = sorted(s for s in scores if s[0])[:k]
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


def test_search_equals_scoring_everything(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "Straße", "UP"]
    pick = lambda n: " ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, pick(draw.randrange(1, 60)), "x") for i in range(400)]
    docs += [(1000 + i, "w1 w2 up", "x") for i in range(200)]  # ties beyond the tenth place
    docs += [(2000, None, "x"), (2001, "", "x"), (2002, "--- !", "x"), (2003, "w3 " * 50_000, "x")]
    queries = [(i, pick(draw.randrange(1, 25))) for i in range(40)] + [(90, "w1 w2 Up w1"), (91, None), (92, "unheard of"), (93, "w5." * 3)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, score string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    expected = _ranked(docs, queries, 10)
    assert sorted(map(tuple, lexical_search.search(table, asked).collect())) == expected
    monkeypatch.setattr(lexical_search, "_POSTINGS", 500)
    assert sorted(map(tuple, lexical_search.search(table, asked, block_chars=300).collect())) == expected
    assert lexical_search.search(table, asked.limit(0)).count() == 0
    assert lexical_search.search(table.limit(0), asked).count() == 0


def test_reading_stops_before_the_end_of_the_lists(monkeypatch):
    """With one document far ahead, the lists below it are not read."""
    import numpy as np
    n = 20_000
    impact = np.concatenate((np.full(20, 10**6), np.arange(n - 20) % 100))
    lists = lexical_search.ImpactLists(np.repeat([0, 1], n), np.tile(np.arange(n), 2), np.tile(impact, 2), n, 2)
    looked_up = []
    search = np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda a, v, **k: looked_up.append(np.size(v)) or search(a, v, **k))
    docs, scores = lists.best(np.array([0, 1]), np.array([1, 1]), 10)
    assert docs.tolist() == list(range(10)) and set(scores.tolist()) == {2 * 10**6} and sum(looked_up) < 1000
