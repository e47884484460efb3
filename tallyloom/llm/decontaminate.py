"""Finding benchmark items inside documents by a prefix-filtered containment join.

Only DataFrame functions run here.  A window of an item occurs in a text only if
every word of it does, so looking for its rarest word is enough: the join prefix is
one word long.  Every place where a text has that word fixes where the window would
start; places that would run over either end of the text are left out, and the
words there are compared with the window's.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyloom.llm.components import stored

# Words are runs of ASCII digits and letters and of any character beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows sent to every executor at a time, a few hundred bytes each.
_WINDOWS_PER_PASS = 100_000


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def plain_words(text: Column) -> Column:
    """The lower-cased words of a text without punctuation; none for NULL."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), _BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct windows of the items: ``words`` and the ``items`` that have them.

    An item shorter than a window is one window; an item without words has none.
    """
    words = items.select(F.col(item_id).alias("item"), plain_words(F.col(text)).alias("all")).where("size(all) > 0")
    last = F.greatest(F.size("all") - window + 1, F.lit(1))
    starts = words.select("item", "all", F.explode(F.sequence(F.lit(1), last)).alias("start"))
    return (starts.select("item", F.slice("all", F.col("start"), F.lit(window)).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items")))


def benchmark_hits(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", window: int = 10,
) -> DataFrame:
    """Every place where a text holds an item's window: ``(id, start, length, items)``.

    ``start`` counts words from 0.  A window occurs if its words follow each other
    in the text, whatever their case (A-Z) and the punctuation between them.  NULL
    and empty texts and items hold nothing; equal items are reported together, and
    NULL item ids are left out of ``items``.  The column ``text`` can also hold lists of
    words made by ``plain_words``: texts are read twice, and a caller that has stored
    their words spares splitting them each time.
    """
    windows = stored(item_windows(items, item_id, item_text, window).withColumn("nr", F.monotonically_increasing_id()),
                     "windows")
    vocabulary = stored(windows.select(F.explode("words").alias("word")).distinct(), "vocabulary")
    split = isinstance(docs.schema[text].dataType, ArrayType)
    texts = docs.select(F.col(id_col).alias("id"), (F.col(text) if split else plain_words(F.col(text))).alias("all"))
    passes = -(-windows.count() // _WINDOWS_PER_PASS)
    if not passes:
        return docs.select(F.col(id_col).alias("id"), F.lit(0).alias("start"), F.lit(0).alias("length"),
                           F.array().cast(windows.schema["items"].dataType).alias("items")).limit(0)

    found = None
    share = lambda df, key, i: F.broadcast(df.where(F.pmod(F.xxhash64(key), F.lit(passes)) == i))
    seen = [texts.select(F.explode("all").alias("word")).join(share(vocabulary, "word", i), "word").groupBy("word").count()
            for i in range(passes)]
    counts = seen[0]
    for more in seen[1:]:
        counts = counts.union(more)
    counts = stored(counts, "word-counts")
    rarest = Window.partitionBy("nr").orderBy("count", "word", "place")
    keyed = windows.select("*", F.posexplode("words").alias("place", "word")).join(counts, "word")
    # A window with a word that no text has cannot occur.
    complete = keyed.groupBy("nr").agg(F.count("*").alias("known"))
    keyed = stored(
        keyed.withColumn("rank", F.row_number().over(rarest)).where("rank = 1").join(complete, "nr")
        .where(F.col("known") == F.size("words")).select("nr", "word", "place", "words"), "prefixes")

    for i in range(passes):
        places = texts.select("id", "all", F.posexplode("all").alias("at", "word"))
        start = F.col("at") - F.col("place")
        here = (
            places.join(share(keyed, "nr", i), "word")
            .where((start >= 0) & (start + F.size("words") <= F.size("all")))
            .where(F.slice("all", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words"))
            .select("id", start.alias("start"), F.size("words").alias("length"), "nr"))
        found = here if found is None else found.union(here)
    # Any number of items can share a window, so their ids are not sent along with the windows.
    return found.join(windows.select("nr", "items"), "nr").select("id", "start", "length", "items")


def contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", window: int = 10,
) -> DataFrame:
    """One row for each document that holds a benchmark window.

    Columns: the id, ``n_hit`` (words inside any occurrence, counted once) and
    ``items`` (the ids found, sorted as text).  Documents without hits have no row.
    """
    hits = stored(benchmark_hits(docs, items, id_col, text, item_id, item_text, window), "hits")
    covered = hits.select("id", F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("at")).distinct()
    covered = covered.groupBy("id").agg(F.count("*").alias("n_hit"))
    named = hits.select("id", F.explode(F.col("items").cast("array<string>")).alias("item")).distinct()
    named = named.groupBy("id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    found = covered.join(named, covered["id"].eqNullSafe(named["id"]), "left")
    return found.select(covered["id"].alias(id_col), "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"))
