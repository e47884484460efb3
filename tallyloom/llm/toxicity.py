"""Toxicity by a word classifier that is held to the same score when groups are swapped.

Labelled texts that name a group of people are also seen with another group of the
same kind in its place.  Changes of the score between the two are penalised, so
naming a group carries no weight of its own and neutral mentions stay clean.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.features import Adam, Sparse, counted, from_sample, labelled_sample, sigmoid, texts_of, word_buckets
from tallyloom.llm.words import find_words, portions, separated_by

_BITS = 18
# Longer words also count by their first bytes, which catches inflected and joined forms.
_PREFIXES = (4, 5)
# Groups of people by kind; a term is swapped with the next of its kind.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("gay", "lesbian", "straight", "bisexual"), ("transgender", "cisgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "natives"), ("immigrant", "refugee", "native"),
    ("disabled", "blind", "deaf"), ("elderly", "young"),
)
_NON_WORD = bytes(b for b in range(128) if not chr(b).isalnum())


def swapped(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str | None:
    """``text`` with each identity term replaced by the next of its kind; None if it has none."""
    other = {term: kind[(i + 1) % len(kind)] for kind in terms for i, term in enumerate(kind)}
    pattern = r"\b(" + "|".join(map(re.escape, sorted(other, key=len, reverse=True))) + r")\b"
    out, n = re.subn(pattern, lambda m: other[m[0].lower()], text, flags=re.IGNORECASE)
    return out if n else None


def _presence(texts: pa.Array) -> Sparse:
    lower = pa.array([t.encode().lower().decode() for t in texts_of(texts).to_pylist()], pa.large_string())
    words = find_words(lower, separated_by(_NON_WORD))
    found = counted(*word_buckets(words, _BITS, _PREFIXES), words.rows)
    found.value[:] = 1
    return found


@dataclass
class ToxicityModel:
    """A fitted classifier; ``score`` gives 0 to 1 for each text."""

    bias: float
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        found = [_presence(texts.slice(*run)).times(self.weights) for run in portions(texts)]
        return sigmoid(self.bias + np.concatenate([np.zeros(0), *found]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
    at_most: int = 6000, swap_penalty: float = 1.0, screen: float = 4.0, rounds: int = 200,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model on at most ``at_most`` labelled documents, brought to the driver as hashed words.

    ``swap_penalty`` weighs the mean squared change of the raw score under a swap of
    ``terms``; 0 switches the rule off.  Only words whose share among the two labels
    differs by ``screen`` standard errors get a weight, so rare words that happen to
    stand in one toxic text add no noise to long texts.  Without labelled documents
    every text scores a half.
    """
    chosen, share = labelled_sample(docs, labels, id_col, text, label, at_most)

    def extract(batches):
        for batch in (whole.slice(*run) for whole in batches for run in portions(whole["text"])):
            texts = texts_of(batch["text"])
            others = pa.array([swapped(t, terms) for t in texts.to_pylist()], pa.large_string())
            lists = []
            for found in (_presence(texts), _presence(others)):
                cuts = pa.array(np.searchsorted(found.row, np.arange(found.rows + 1)), pa.int32())
                lists.append(pa.ListArray.from_arrays(cuts, pa.array(found.column, pa.int32())))
            yield pa.RecordBatch.from_arrays([batch["label"], *lists, others.is_valid()],
                                             ["label", "columns", "others", "named"])

    sample = chosen.select("label", "text").mapInArrow(
        extract, "label int, columns array<int>, others array<int>, named boolean").toArrow()
    y = sample["label"].to_numpy().astype(float)
    if not len(y):
        return ToxicityModel(0.0, np.zeros(1 << _BITS, np.float32))

    def matrix(table: pa.Table, name: str) -> Sparse:
        sizes = np.array([len(c) for c in table[name]], int)
        columns = np.concatenate([c.flatten().to_numpy() for c in table[name].chunks] or [np.zeros(0)]).astype(np.int64)
        return Sparse(np.repeat(np.arange(len(sizes)), sizes), columns, np.ones(len(columns), np.float32), len(sizes))

    named = sample.filter(sample["named"])
    x, before, after = matrix(sample, "columns"), matrix(named, "columns"), matrix(named, "others")
    size = 1 << _BITS
    toxic, total = np.bincount(x.column, y[x.row], minlength=size), np.bincount(x.column, minlength=size)
    n, p = np.maximum([(1 - y).sum(), y.sum()], 1), total / len(y)
    gap = np.abs(toxic / n[1] - (total - toxic) / n[0])
    kept = gap > screen * np.sqrt(p * (1 - p) * (1 / n).sum())
    x, before, after = (_only(m, kept) for m in (x, before, after))
    back = lambda m, error: np.bincount(m.column, error[m.row], minlength=int(kept.sum()))
    weights, bias = Adam(np.zeros(int(kept.sum())), 0.05), Adam(np.zeros(1), 0.05)
    for _ in range(rounds):
        error = (sigmoid(bias.values[0] + x.times(weights.values)) - y) / len(y)
        slope = back(x, error) + 1e-4 * weights.values
        if named.num_rows and swap_penalty:
            change = (before.times(weights.values) - after.times(weights.values)) * 2 * swap_penalty / named.num_rows
            slope += back(before, change) - back(after, change)
        weights.step(slope)
        bias.step(np.array([error.sum()]))
    full = np.zeros(size, np.float32)
    full[kept] = weights.values
    return ToxicityModel(from_sample(float(bias.values[0]), float(y.mean()), share), full)


def _only(m: Sparse, kept: np.ndarray) -> Sparse:
    """The kept columns of a matrix, numbered anew."""
    number, own = np.cumsum(kept) - 1, kept[m.column]
    return Sparse(m.row[own], number[m.column[own]], m.value[own], m.rows)


def toxicity_score(text: str, model: ToxicityModel) -> Column:
    """A column with the toxicity of each whole text, 0 to 1; NULL scores like an empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)
