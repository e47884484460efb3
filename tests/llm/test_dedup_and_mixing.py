"""Deduplication, decontamination and mixing against plain Python on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyloom.llm import components, decontaminate, mixing, simhash, substring_dedup

WORDS = [f"w{i}" for i in range(60)] + ["Éa", "ß", "x-y", "A"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, shared passages, a long text, and NULL and empty ones."""
    rng = random.Random(5)
    passage = [rng.choice(WORDS) for _ in range(30)]
    out = {i: " ".join(rng.choice(WORDS) for _ in range(rng.randrange(60))) for i in range(60)}
    for i in range(60, 90):
        out[i] = " ".join([rng.choice(WORDS) for _ in range(rng.randrange(9))] + passage + ["end"] * rng.randrange(30))
    out |= {90: out[5], 91: out[5], 92: None, 93: "", 94: " \t\n", 95: "one", 96: "q " * 3000, 97: out[70] + "\n" + out[70]}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "a" if i % 3 else None, i, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, bundle int, key string").repartition(5)


def test_repeated_passages_against_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = (text or "").split()
        gone = set()
        for j in range(len(words) - 7):
            window = tuple(words[j : j + 8])
            if window in seen:
                gone |= set(range(j, j + 8))
            seen.add(window)
        kept = " ".join(w for j, w in enumerate(words) if j not in gone) if gone else text
        expected[i] = (kept, len(words), len(gone))
    out = substring_dedup.remove_repeated_passages(docs, window=8, bundle_bytes=2000)
    assert out.columns == [*docs.columns, "n_words", "n_removed"]
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in out.collect()} == expected


def test_repeated_passages_of_an_empty_table(docs):
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_fingerprint_follows_its_definition():
    text = "The cat  sat\ton THE mat É"
    words = ["the", "cat", "sat", "on", "the", "mat", "É"]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.text_fingerprint(text, 4) == expected
    assert simhash.text_fingerprint("A b", 4) == xxh64_intdigest(b"a b", 42)
    assert simhash.text_fingerprint(None, 4) == simhash.text_fingerprint(" ", 4) == 0


@pytest.mark.parametrize("max_bits", [2, 4, 7])
def test_close_fingerprints_are_connected(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, 1, (1 << 64) - 1}
    for _ in range(20):
        base = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 40])):
            base_copy = base
            for b in rng.sample(range(64), rng.randrange(max_bits + 2)):
                base_copy ^= 1 << b
            prints.add(base_copy)
    values = np.array(sorted(prints), np.uint64)
    group = {int(v): int(v) for v in values}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, v in enumerate(values):
        for other in values[i + 1 :][np.bitwise_count(values[i + 1 :] ^ v) <= max_bits]:
            group[root(int(other))] = root(int(v))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "p long")
    found = components.connected_components(simhash.fingerprint_links(table, "p", max_bits))
    parts = defaultdict(set)
    for r in found.collect():
        parts[r.component].add(r.node % (1 << 64))
    expected = defaultdict(set)
    for v in group:
        expected[root(v)].add(v)
    assert sorted(map(sorted, parts.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 260)] + [(300, 300), (None, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    sizes = Counter(r.component for r in found.collect())
    assert sorted(sizes.values()) == [60, 101]


def test_near_duplicates_of_odd_rows(spark, docs, texts):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert len(found) == len(texts)
    assert found[90].component_id == found[91].component_id == found[5].component_id
    assert found[92].fingerprint == found[93].fingerprint == 0
    assert found[94].component_id == min(i for i, t in texts.items() if not (t or "").split())
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_contamination_against_brute_force(spark, docs, texts):
    items = [(1, texts[70]), (2, "W3, w4!"), (3, None), (4, "?!"), (5, texts[70]), (6, "éa ß"), (10, "Éa ß"), (None, "w1 w2 w3")]
    windows = defaultdict(set)
    fold = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for item, text in items:
        words = fold(text)
        for i in range(max(1, len(words) - 4) if words else 0):
            windows[tuple(words[i : i + 5])] |= {str(item)} - {"None"}
    expected = {}
    for doc, text in texts.items():
        words, hit, found = fold(text), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        if hit:
            expected[doc] = (len(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs, table, window=5)
    assert {r.doc_id: (r.n_hit, r["items"]) for r in got.collect()} == expected
    split = docs.withColumn("text", decontaminate.plain_words(docs["text"]))
    assert sorted(decontaminate.contamination(split, table, window=5).collect()) == sorted(got.collect())
    assert decontaminate.contamination(docs, table.limit(0)).count() == 0
    assert decontaminate.contamination(docs.limit(0), table).count() == 0
    plan = got._jdf.queryExecution().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan


def test_mix_meets_its_targets(spark, docs, texts):
    weights = spark.createDataFrame([("a", 1), (None, 9)], "source string, weight int")
    planned, pieces = mixing.mixing_schedule(docs, weights, block_words=50)
    size = {i: len((t or "").split()) for i, t in texts.items()}
    source = {i: "a" if i % 3 else None for i in texts}
    total = Counter()
    for i, n in size.items():
        total[source[i]] += n
    everything = sum(total.values())
    capped = min(0.9 * everything, 3 * total[None])
    target = {None: capped, "a": everything - capped}
    rows = {r.id: r for r in planned.collect()}
    assert len(rows) == len(texts)
    assert all(abs(r.target - target[source[i]]) < 1e-6 and r.source_size == total[source[i]] for i, r in rows.items())
    taken, by_source, used = Counter(), Counter(), pieces.collect()
    for p in used:
        assert 0 <= p.start and p.start + p.words <= size[p.id]
        taken[p.id] += p.words
        by_source[source[p.id]] += p.words
    assert all(taken[i] <= 3 * size[i] for i in size)
    assert all(abs(by_source[s] - target[s]) <= 1 for s in target)
    assert sorted(map(tuple, used)) == sorted(map(tuple, mixing.mixing_schedule(docs, weights, block_words=50)[1].collect()))
    assert mixing.mixing_schedule(docs.limit(0), weights)[1].count() == 0


def test_mixed_texts_hold_the_words_of_the_mix(spark, docs, texts):
    # made-up rows whose ids are missing or repeat, besides the others
    odd = [(i, t, None, 0, "x") for i, t in [(None, " none\tof these\n"), (None, "has an id"), (6, "again six"), (6, texts[6])]]
    rows = docs.union(spark.createDataFrame(odd, docs.schema))
    weights = spark.createDataFrame([("a", 1), (None, 9)], "source string, weight int")
    mix = mixing.mixed_texts(rows, weights, block_words=50)
    assert mix.columns == [*docs.columns, "slot", "start", "words"]
    target = {r.source: r.target for r in mixing.mixing_schedule(rows, weights)[0].collect()}
    full, got, used = defaultdict(list), Counter(), Counter()
    for r in rows.collect():
        full[r.doc_id].append(r.text or "")
    for r in mix.collect():
        assert len(r.text.split()) == r.words
        assert any(t.split()[r.start : r.start + r.words] == r.text.split() and r.text in t for t in full[r.doc_id])
        got[r.source] += r.words
        used.update(r.text.split())
    assert all(abs(got[s] - target[s]) <= 1 for s in target)
    given = Counter(w for r in rows.where("source IS NULL").collect() for w in (r.text or "").split())
    assert all(1 <= used[w] <= 3 for w in ("none", "these", "has", "again", "six")) and used["q"] > given["q"]
