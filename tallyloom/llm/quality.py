"""Text quality by a factorisation machine over words, structure and metadata.

Every feature has a weight and a short vector; the score adds the weights and the
products of all pairs of vectors.  The pairs cost no more than the features, since
their sum is half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.features import Adam, Sparse, counted, from_sample, labelled_sample, sigmoid, texts_of, word_buckets
from tallyloom.llm.words import WHITE_SPACE, find_words, portions, separated_by

_BINS = 16


def structure(texts: pa.Array) -> tuple[np.ndarray, Sparse, int]:
    """Per text: shares of kinds of bytes and words, and sizes; and its hashed words."""
    words = find_words(texts, separated_by(WHITE_SPACE))
    rows, buckets = word_buckets(words, bits=16)
    hashed = counted(rows, buckets, words.rows)
    lengths = words.ends - words.starts
    n, size = np.maximum(words.per_row(), 1), np.maximum(np.bincount(words.row, lengths, minlength=words.rows), 1)
    punctuation = np.zeros(256, bool)
    punctuation[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
    capitals, digits = np.zeros(256, bool), np.zeros(256, bool)
    capitals[65:91], digits[48:58] = True, True
    stats = []
    for kind in (punctuation, capitals, digits):
        upto = np.concatenate(([0], np.cumsum(kind[words.data])))
        stats.append(np.bincount(words.row, upto[words.ends] - upto[words.starts], minlength=words.rows) / size)
    last = punctuation[words.data[words.ends - 1]] if len(words.ends) else np.zeros(0)
    stats += [
        np.bincount(words.row, last, minlength=words.rows) / n,  # words that end in punctuation
        np.bincount(hashed.row, minlength=words.rows) / n,  # distinct words
        np.bincount(hashed.row, hashed.value**2, minlength=words.rows) / n**2,  # chance that two words agree
        size / n,
        np.log1p(words.per_row()),
        np.log1p(size),
    ]
    return np.stack(stats, axis=1), hashed, words.rows


@dataclass
class QualityModel:
    """A fitted factorisation machine; ``score`` gives 0 to 1 for each text."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def features(stats: np.ndarray, hashed: Sparse, edges: np.ndarray) -> Sparse:
        """Words by the root of their share, then one column for the bin of each statistic."""
        total = np.bincount(hashed.row, hashed.value, minlength=hashed.rows)
        words = np.sqrt(hashed.value / total[hashed.row])
        bins = np.stack([np.searchsorted(edges[:, i], stats[:, i]) for i in range(stats.shape[1])], axis=1)
        columns = (1 << 16) + np.arange(stats.shape[1]) * _BINS + bins
        row = np.concatenate((hashed.row, np.repeat(np.arange(hashed.rows), stats.shape[1])))
        return Sparse(row, np.concatenate((hashed.column, columns.ravel())),
                      np.concatenate((words, np.ones(columns.size))).astype(np.float32), hashed.rows)

    def raw(self, x: Sparse) -> np.ndarray:
        pairs = np.zeros(x.rows)
        for v in self.vectors.T:
            own = v[x.column] * x.value
            pairs += np.bincount(x.row, own, minlength=x.rows) ** 2 - np.bincount(x.row, own**2, minlength=x.rows)
        return self.bias + x.times(self.weights) + pairs / 2

    def score(self, texts: pa.Array, *numbers: pa.Array) -> np.ndarray:
        """Scores of texts; ``numbers`` are the metadata columns that the model was fitted with."""
        out, columns = [np.zeros(0)], [n.to_numpy(zero_copy_only=False).astype(float) for n in numbers]
        for start, length in portions(texts):
            stats, hashed, _ = structure(texts_of(texts.slice(start, length)))
            stats = np.column_stack([stats, *[c[start : start + length] for c in columns]])
            out.append(sigmoid(self.raw(self.features(stats, hashed, self.edges))))
        return np.concatenate(out)


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "quality",
    metadata: tuple[str, ...] = (), at_most: int = 4000, factors: int = 6, rounds: int = 60, seed: int = 0,
) -> QualityModel:
    """Fit a model on at most ``at_most`` labelled documents, brought to the driver as counted features.

    ``metadata`` names columns of numbers, which are cut into bins like the statistics
    of the text; NULLs fall into the last bin.
    Without labelled documents every text scores a half; with one label only, all
    texts score near it.
    """
    chosen, share = labelled_sample(docs, labels, id_col, text, label, at_most, metadata)
    schema = "label int, stats array<double>, columns array<int>, counts array<float>"

    def extract(batches):
        for batch in (whole.slice(*run) for whole in batches for run in portions(whole["text"])):
            stats, hashed, rows = structure(texts_of(batch["text"]))
            own = np.array(batch["numbers"].to_pylist(), float).reshape(rows, len(metadata))
            stats = np.column_stack([stats, own])
            cuts = pa.array(np.searchsorted(hashed.row, np.arange(rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch["label"], pa.array(list(stats), pa.list_(pa.float64())),
                pa.ListArray.from_arrays(cuts, pa.array(hashed.column, pa.int32())),
                pa.ListArray.from_arrays(cuts, pa.array(hashed.value, pa.float32())),
            ], ["label", "stats", "columns", "counts"])

    sample = chosen.mapInArrow(extract, schema).toArrow()
    n_stats = 9 + len(metadata)
    width = (1 << 16) + n_stats * _BINS
    y = sample["label"].to_numpy().astype(float)
    if not len(y):
        return QualityModel(np.zeros((_BINS - 1, n_stats)), 0.0, np.zeros(width, np.float32), np.zeros((width, factors), np.float32))
    stats = np.array(sample["stats"].to_pylist())
    sizes = np.array([len(c) for c in sample["columns"]])
    join = lambda name: np.concatenate([c.flatten().to_numpy() for c in sample[name].chunks])
    hashed = Sparse(np.repeat(np.arange(len(y)), sizes), join("columns").astype(np.int64), join("counts"), len(y))
    edges = np.nan_to_num(np.nanquantile(stats, np.linspace(0, 1, _BINS + 1)[1:-1], axis=0))
    x = QualityModel.features(stats, hashed, edges)

    start = np.random.default_rng(seed).normal(0, 0.01, (width, factors)).astype(np.float32)
    model = QualityModel(edges, 0.0, np.zeros(width, np.float32), start)
    weights, vectors, bias = Adam(model.weights, 0.05), Adam(model.vectors, 0.02), Adam(np.zeros(1), 0.05)
    for _ in range(rounds):
        model.bias = float(bias.values[0])
        error = (sigmoid(model.raw(x)) - y) / len(y)
        pull = x.value * error[x.row]
        bias.step(np.array([error.sum()]))
        square = np.bincount(x.column, pull * x.value, minlength=width)
        slopes = np.empty_like(vectors.values)
        for f in range(factors):
            v = vectors.values[:, f]
            sums = np.bincount(x.row, v[x.column] * x.value, minlength=x.rows)
            slopes[:, f] = np.bincount(x.column, pull * sums[x.row], minlength=width) - v * square
        weights.step((np.bincount(x.column, pull, minlength=width) + 1e-5 * weights.values).astype(np.float32))
        vectors.step(slopes + 1e-4 * vectors.values)
    model.bias = from_sample(float(bias.values[0]), float(y.mean()), share)
    return model


def quality_score(text: str, model: QualityModel, metadata: tuple[str, ...] = ()) -> Column:
    """A column with the quality of each whole text, 0 to 1; NULL scores like an empty text.

    ``metadata`` names the same columns as in :func:`fit_quality`.
    """

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        return pa.array(model.score(*columns), pa.float64())

    return score(text, *[F.col(c).cast("double") for c in metadata])
