"""Text corpus jobs over the tables of one folder.

Each job is a function ``(spark, root)`` that reads ``<root>/<table>.parquet`` whole
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm import (
    decontaminate,
    language,
    lexical_search,
    mixing,
    neighbours,
    quality,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)
from tallyloom.llm.components import numbered
from tallyloom.session import new_run_dir

# Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_FROM = 0.3
GOOD_FROM = 0.5


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(folds: int, held_out: int) -> Column:
    """True for the documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its text and stated length, learnt from two thirds of the labels."""
    docs, labels, held_out = _table(spark, root, "documents"), _table(spark, root, "labels"), _fold(3, 1)
    model = quality.fit_quality(docs, labels.where(~held_out), metadata=("n_chars",))
    score = quality.quality_score("text", model, ("n_chars",))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs, labels, held_out = _table(spark, root, "documents"), _table(spark, root, "labels"), _fold(4, 2)
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page; word probabilities come from the documents of known language."""
    model = language.fit_languages(_table(spark, root, "documents"))
    return language.identify_languages(_table(spark, root, "pages"), model)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses to passages that stand elsewhere, and a digest of the rest."""
    left = substring_dedup.remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.btrim("text", F.lit("\t\n\x0b\x0c\r ")), r"[\x20\x09-\x0D]+", " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce(words, F.lit("")), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    docs = numbered(_table(spark, root, "documents").select("doc_id", decontaminate.plain_words(F.col("text")).alias("words")))
    found = decontaminate.contamination(docs, _table(spark, root, "benchmark"), "row", "words")
    sizes = docs.select("row", "doc_id", F.size("words").cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return sizes.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def source_weights(docs: DataFrame) -> DataFrame:
    """The weight of each source: 5, 2, 1 and so on in the order of their names, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return docs.select("source").distinct().withColumn("weight", weights[place % len(SOURCE_WEIGHTS)])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    docs = _table(spark, root, "documents")
    planned, pieces = mixing.mixing_schedule(docs, source_weights(docs))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return planned.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        "first_slot")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicate_groups(_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every web page as its record in newly written archives describes it."""
    folder = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), folder)
    whole = lambda c: F.col(c).cast("bigint")
    return warc.read_archives(spark, folder).select(
        whole("source_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", whole("refers_to").alias("refers_to"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    found = lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")
