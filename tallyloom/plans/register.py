"""Jobs over the yearly register of municipalities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import match_key
from tallyloom.operators.components import connected_components
from tallyloom.sources.census import census_table


def _succeeded(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Codes that may go on under a new one (``old_code``, ``new_code``, ``year``), and both sides' population then."""
    entries = census_table(spark, root, "municipal_register").where("code IS NOT NULL")
    spans = entries.groupBy("code").agg(F.min("edition").alias("first"), F.max("edition").alias("last"))
    keyed = entries.join(spans, "code").where("edition = first OR edition = last").select(
        "code", "edition", "first", "last", "name", "population", match_key("provincia").alias("province"))

    def side(edition: str, prefix: str, year, names) -> tuple[DataFrame, DataFrame]:
        own = keyed.where(F.col("edition") == F.col(edition))
        named = own.select(F.col("code").alias(f"{prefix}_code"), year.alias("year"), "province",
                           F.explode(names).alias("match")).where("province != '' AND match != ''").distinct()
        return named, own.groupBy(F.col("code").alias(f"{prefix}_code")).agg(F.max("population").alias(f"{prefix}_population"))

    parts = F.transform(F.concat(F.array("name"), F.split("name", "-")), match_key)
    old, old_people = side("last", "old", F.col("last") + 1, F.array(match_key("name")))
    new, new_people = side("first", "new", F.col("first"), parts)
    return old.join(new, ["year", "province", "match"]).select("old_code", "new_code", "year").distinct(), old_people, new_people


def municipality_merge_history(spark: SparkSession, root: str) -> DataFrame:
    """Codes that vanish while a matching name appears under a new code the year after.

    A name matches the whole new name or one of its parts between ``-``, in the same
    province, without regard to case, accents and white space.  Two or more old codes
    behind a new one make a ``merger``, a single one a ``recoding``.  Names can be
    equal by chance, so every row is a candidate.
    """
    pairs, old_people, new_people = _succeeded(spark, root)
    merged = F.count("*").over(Window.partitionBy("new_code")) > 1
    return (pairs.withColumn("kind", F.when(merged, "merger").otherwise("recoding"))
            .join(old_people, "old_code").join(new_people, "new_code")
            .select("old_code", "new_code", "year", "kind", "old_population", "new_population"))


def constant_boundary_series(spark: SparkSession, root: str) -> DataFrame:
    """Population by edition of areas whose boundaries stay the same.

    Municipalities that merged or changed their code, directly or through others, make one
    area, called by its smallest code.  ``missing`` counts its codes without a population
    in an edition; ``population`` is NULL if none has one.
    """
    pairs, _, _ = _succeeded(spark, root)
    linked = connected_components(pairs, "old_code", "new_code")
    names = linked.groupBy("component").agg(F.min("node").alias("area")).join(linked, "component").select(F.col("node").alias("code"), "area")
    codes = census_table(spark, root, "municipal_register").where("code IS NOT NULL").groupBy("code", "edition").agg(
        F.max("population").alias("population"))
    return codes.join(names, "code", "left").groupBy(F.coalesce("area", "code").alias("area"), "edition").agg(
        F.count(F.lit(1)).alias("codes"), F.sum("population").alias("population"), F.count_if(F.col("population").isNull()).alias("missing"))
