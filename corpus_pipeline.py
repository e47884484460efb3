"""Cleaning and mixing a text corpus in five stages.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a folder of
Parquet tables.  Every stage works on what the one before it kept and is written
before the next one starts, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import decontaminate, mixing, simhash, substring_dedup, toxicity
from tallyloom.llm.components import numbered
from tallyloom.llm.jobs import TOXIC_FROM, source_weights
from tallyloom.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts; it learns from all labels there are."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return docs.where(toxicity.toxicity_score("text", model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, the first of several rows with it.

    Rows without an id stay.
    """
    rows = numbered(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = simhash.near_duplicate_groups(rows.select(place.alias("place"), "text"), "place")
    others = groups.where((F.col("place") != F.col("component_id")) & ~F.col("place.no_id")).select("place.row")
    return rows.join(others, "row", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those with no words left go."""
    left = substring_dedup.remove_repeated_passages(docs)
    left = left.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    changed = F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows = numbered(docs)
    found = decontaminate.contamination(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), "row")
    return rows.join(found.select("row"), "row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: a row for each piece of a document in it, with the text of just that piece.

    ``slot`` is its place in the training order, ``start`` and ``words`` say which words
    of the document it holds.  A document that the mix repeats has its pieces repeated.
    """
    mix = mixing.mixed_texts(docs, source_weights(docs))
    return mix.withColumn("n_chars", F.char_length("text").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mix made of ``<folder>/documents.parquet``; stages are kept in a new folder under ``spark.checkpoint.dir``."""
    folder = folder.rstrip("/")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{kept}/{name}")
        docs = spark.read.parquet(f"{kept}/{name}")
    return docs
