"""Languages of web pages from their text, their markup, their address and their host's other pages.

Every kind of evidence gives a likelihood for each language and Bayes' rule joins
them.  How far a declared language or an address suffix can be trusted, and what
hosts publish, is counted over all pages; hosts with few pages lean on their
domain, and domains on the whole corpus.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.components import stored
from tallyloom.llm.features import counted, texts_of, word_buckets
from tallyloom.llm.words import find_words, portions, separated_by

_BITS = 16
_BETWEEN = bytes(b for b in range(128) if not chr(b).isalpha())
# What is not closed hides the rest of the page, so that no text is read twice.
_HIDDEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>", re.DOTALL | re.IGNORECASE)


def visible_text(html: str) -> str:
    """The text of a page without tags, scripts, styles and comments."""
    return entities.unescape(_HIDDEN.sub(" ", html))


@dataclass
class TextLanguages:
    """Log probability of each hashed word in each language."""

    names: list[str]
    words: np.ndarray

    def likelihoods(self, texts: pa.Array, most_words: int) -> np.ndarray:
        """Log likelihood of each text in each language, as if it had ``most_words`` words at most.

        Words of a text are far from independent; without that bound a long text
        would outvote everything else however mixed it is.
        """
        lower = pa.array([t.lower() for t in texts_of(texts).to_pylist()], pa.large_string())
        words = find_words(lower, separated_by(_BETWEEN))
        row, bucket = word_buckets(words, _BITS)
        sums = np.stack([np.bincount(row, own[bucket], minlength=words.rows) for own in self.words], axis=1)
        n = np.maximum(words.per_row(), 1)
        return sums * np.minimum(1, most_words / n)[:, None]


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", lang: str = "lang", at_most: int = 3000
) -> TextLanguages:
    """Word probabilities from at most ``at_most`` documents whose language is known.

    Every language that a document has is known to the model, however rare; each gives
    an equal share of the sample, or all its documents if they are fewer, one at least.
    Rows that share an id and a language count once.  Without any known language the
    model has none.
    """
    rows = docs.where(F.col(lang).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    names = sorted(r.lang for r in rows.select("lang").distinct().collect())
    if not names:
        return TextLanguages([], np.zeros((0, 1 << _BITS)))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= max(1, at_most // len(names))).select("id", "lang").distinct()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(*run) for whole in batches for run in portions(whole["text"])):
            lower = pa.array([t.lower() for t in texts_of(batch["text"]).to_pylist()], pa.large_string())
            words = find_words(lower, separated_by(_BETWEEN))
            found = counted(*word_buckets(words, _BITS), words.rows)
            cuts = pa.array(np.searchsorted(found.row, np.arange(found.rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.ListArray.from_arrays(cuts, pa.array(found.column, pa.int32()))], ["lang", "words"])

    same = F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.lang") == F.col("b.lang"))
    sample = rows.alias("a").join(F.broadcast(chosen).alias("b"), same, "left_semi")
    sample = sample.groupBy("id", "lang").agg(F.min("text").alias("text")).select("lang", "text")
    sample = sample.mapInArrow(extract, "lang string, words array<int>").toArrow()
    counts = np.full((len(names), 1 << _BITS), 0.05)
    for name, words in zip(sample["lang"].to_pylist(), sample["words"], strict=True):
        counts[names.index(name), words.values.to_numpy()] += 1
    return TextLanguages(names, np.log(counts / counts.sum(1, keepdims=True)))


def identify_languages(
    pages: DataFrame, model: TextLanguages, id_col: str = "page_id", url: str = "url", html: str = "html",
    most_words: int = 40, prior_pages: float = 5.0,
) -> DataFrame:
    """Each page's id, ``lang``, ``confidence`` (its probability), ``text_lang`` and ``declared``.

    ``text_lang`` goes by the text alone.  ``prior_pages`` is how many pages' worth of
    belief a host takes over from its domain, and a domain from the corpus.  A page
    without text, address or declaration is judged by what it has; with nothing at
    all it gets the commonest language.  Equal probabilities go to the language that
    sorts first.  A model without languages gives NULL for all but ``declared``.
    """
    k = len(model.names)
    names = F.array(*map(F.lit, model.names))

    @F.arrow_udf("array<double>")
    def read(column: pa.Array) -> pa.Array:
        out = []
        for run in portions(column):
            texts = pa.array([visible_text(t) for t in texts_of(column.slice(*run)).to_pylist()], pa.large_string())
            out += list(model.likelihoods(texts, most_words))
        return pa.array(out, pa.list_(pa.float64()))

    tag = F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-zA-Z]+)", 1)
    if not k:
        none = F.lit(None)
        return pages.select(F.col(id_col), none.cast("string").alias("lang"), none.cast("double").alias("confidence"),
                            none.cast("string").alias("text_lang"), F.nullif(F.lower(tag), F.lit("")).alias("declared"))
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    read_pages = stored(
        pages.select(F.col(id_col).alias("id"), F.coalesce(host, F.lit("")).alias("host"),
                     F.coalesce(F.lower(tag), F.lit("")).alias("declared"), read(html).alias("text"))
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
        .withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1)), "pages")

    odds = F.transform("text", lambda x: F.exp(x - F.array_max("text")))
    total = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
    believed = read_pages.withColumn("own", F.transform(odds, lambda x: x / total))
    sums = F.array(*(F.sum(F.col("own")[i]) for i in range(k)))
    whole = believed.agg(sums.alias("c")).first()["c"] or [0.0] * k
    corpus = [(c or 0.0) + 1 for c in whole]

    def counts(key: str) -> DataFrame:
        return believed.groupBy(key).agg(sums.alias(f"by_{key}"))

    joined = believed
    for key in ("declared", "suffix", "domain", "host"):
        joined = joined.join(counts(key), key)
    # A page's own belief is taken out of what its group says about it.
    others = lambda key: F.zip_with(f"by_{key}", "own", lambda c, p: F.greatest(c - p, F.lit(0.0)))
    size = lambda counts: F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    share = F.array(*(F.lit(c / sum(corpus)) for c in corpus))

    def leaning(counts: Column, prior: Column) -> Column:
        return F.zip_with(counts, prior, lambda c, p: (c + prior_pages * p) / (size(counts) + prior_pages))

    def trust(key: str) -> Column:
        """Log likelihood of the value a page has, by language; the same for all where it has none."""
        per_language = F.zip_with(others(key), F.array(*map(F.lit, corpus)), lambda c, n: F.log((c + 0.5) / (n + 1)))
        return F.when(F.col(key) == "", F.array_repeat(F.lit(0.0), k)).otherwise(per_language)

    joined = joined.withColumn("domain_prior", F.when(F.col("domain") == "", share).otherwise(leaning(others("domain"), share)))
    joined = joined.withColumn("prior", F.when(F.col("host") == "", share).otherwise(leaning(others("host"), F.col("domain_prior"))))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    joined = joined.withColumn("score", add(add("text", F.transform("prior", lambda p: F.log(p))), add(trust("declared"), trust("suffix"))))
    best = F.array_max("score")
    return joined.select(
        F.col("id").alias(id_col), names[F.array_position("score", best).cast("int") - 1].alias("lang"),
        (1 / size(F.transform("score", lambda x: F.exp(x - best)))).alias("confidence"),
        names[F.array_position("text", F.array_max("text")).cast("int") - 1].alias("text_lang"),
        F.nullif(F.col("declared"), F.lit("")).alias("declared"))
