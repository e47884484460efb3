"""Chat training texts from reply trees.

Messages that answer each other form trees.  Every way from a first message to one
that nobody answered is a conversation; the best of them by score are formatted.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.components import stored

START, END = "### ", "</turn>\n"
# A backslash goes before every backslash, before each # that would complete ###, before the slash of
# </turn> and, in roles, before colons.  So no text can hold a mark, and dropping the backslashes restores it.
_TO_ESCAPE = re.compile(r"\\|(?<=##)#|(?<=<)/(?=turn>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_HEADER = re.compile(r"### ((?:[^:\\]|\\.)*): ", re.DOTALL)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where in it the texts of the role ``learn`` stand."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace(':', chr(92) + ':')}: ", escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`format_turns` was given."""
    out = []
    for turn in formatted.split(END)[:-1]:
        head = _HEADER.match(turn)
        out.append((unescape(head[1]), unescape(turn[head.end() :])))
    return out


def leaf_scores(messages: DataFrame) -> DataFrame:
    """The mean score of the path to each unanswered message: ``(tree, leaf, score)``.

    No path is written out: every message keeps the sum of the scores up to some message
    above it, and each round takes over the sum that this one has.  Messages whose path
    never ends, as they answer each other in a circle, are left out.
    """
    own = messages.select("tree", "id", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).alias("n"))
    ids = own.select("tree", F.col("id").alias("up"), F.lit(True).alias("there"))
    answered = own.select("tree", F.col("up").alias("id")).distinct()
    state = stored(own.join(ids, ["tree", "up"], "left").select(
        "tree", "id", F.when(F.col("there"), F.col("up")).alias("up"), "total", "n"), "sums")
    most = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    for _ in range(most.bit_length()):
        above = state.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("n").alias("m"))
        state = stored(state.join(above, ["tree", "up"], "left").select(
            "tree", "id", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
            (F.col("n") + F.coalesce("m", F.lit(0))).alias("n")), "sums")
    ended = state.where("up IS NULL").join(answered, ["tree", "id"], "left_anti")
    return ended.select("tree", F.col("id").alias("leaf"), (F.col("total") / F.col("n")).alias("score"))


def reply_paths(messages: DataFrame, leaves: DataFrame | None = None) -> DataFrame:
    """Every message of every path from a first message to an unanswered one.

    ``messages`` has ``tree``, ``id`` (unique in its tree) and ``parent``; the result
    ``(tree, leaf, node, above)`` counts in ``above`` the answers that follow a node
    on the way to the leaf.  Each round joins the paths so far with links twice as
    long, so a thread of a thousand answers takes ten rounds.  A message whose parent
    is missing starts a path; messages that answer each other in a circle have none.
    ``leaves`` (``tree``, ``leaf``) chooses paths; without it there are all.
    """
    links = stored(messages.select("tree", "id", F.col("parent").alias("up")), "replies")
    known = links.select("tree", F.col("id").alias("up"))
    links = stored(links.join(known, ["tree", "up"], "left_semi").select("tree", "id", "up"), "replies")
    answered = links.select("tree", F.col("up").alias("id")).distinct()
    most = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    ends = messages.join(answered, ["tree", "id"], "left_anti")
    if leaves is not None:
        ends = ends.join(leaves.select("tree", F.col("leaf").alias("id")), ["tree", "id"], "left_semi")
    paths = stored(ends.select(
        "tree", F.col("id").alias("leaf"), F.col("id").alias("node"), F.lit(0).cast("long").alias("above")), "paths")
    parts, length = [paths], 1
    while length <= most:
        step = links.withColumnRenamed("id", "node")
        longer = None
        for part in parts:
            more = part.join(step, ["tree", "node"]).select(
                "tree", "leaf", F.col("up").alias("node"), (F.col("above") + length).alias("above"))
            longer = more if longer is None else longer.union(more)
        longer = stored(longer, "paths")
        if longer.isEmpty():
            break
        parts.append(longer)
        onward = links.select("tree", F.col("id").alias("up"), F.col("up").alias("further"))
        links = stored(links.join(onward, ["tree", "up"]).select("tree", "id", F.col("further").alias("up")), "replies")
        length *= 2
    paths = parts[0]
    for part in parts[1:]:
        paths = paths.union(part)
    circles = paths.where(F.col("above") >= most).select("tree", "leaf").distinct()
    return paths.join(circles, ["tree", "leaf"], "left_anti")


def format_conversations(messages: DataFrame, best: int | None = None, learn: str = "assistant") -> DataFrame:
    """One row for each chosen path: ``tree``, ``rank``, ``leaf``, ``formatted``, ``loss_spans``.

    ``messages`` has ``tree``, ``id``, ``parent``, ``role``, ``text`` and ``score``.  The
    paths of a tree are ranked by their mean score (NULL scores count as 0), equal
    ones by the smaller leaf; ``best`` keeps that many, None all.  ``loss_spans`` are
    the character ranges of ``formatted`` that hold the texts of the role ``learn``.
    NULL roles and texts are empty; further columns are ignored.  Messages with a NULL
    ``tree`` form one tree.  Of rows that share ``tree`` and ``id`` one counts, the
    smallest by parent, role, text and score.
    """
    row = F.struct("parent", "role", "text", "score")
    messages = messages.groupBy(F.struct("tree").alias("tree"), "id").agg(F.min(row).alias("row"))  # a struct of NULL equals itself
    messages = stored(messages.select("tree", "id", "row.*"), "messages")
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = None
    if best is not None:  # ranked before any path is written out
        chosen = leaf_scores(messages).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    paths = reply_paths(messages, chosen)
    score = messages.select("tree", F.col("id").alias("node"), F.coalesce("score", F.lit(0.0)).alias("score"),
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.array_sort(F.collect_list(F.struct((-F.col("above")).alias("place"), "role", "text")))
    whole = paths.join(score, ["tree", "node"]).groupBy("tree", "leaf").agg(
        F.avg("score").alias("score"), turns.alias("turns"))
    ranked = whole.withColumn("rank", F.row_number().over(order))

    @F.pandas_udf("formatted string, loss_spans array<struct<begin:int,end:int>>")
    def rendered(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [format_turns(list(zip(r, t, strict=True)), learn) for r, t in zip(roles, texts, strict=True)]
        return pd.DataFrame({"formatted": [text for text, _ in rows],
                             "loss_spans": [[{"begin": a, "end": b} for a, b in spans] for _, spans in rows]})

    ranked = ranked.withColumn("out", rendered(F.col("turns.role"), F.col("turns.text")))
    return ranked.select("tree.tree", "rank", "leaf", "out.formatted", "out.loss_spans")


def read_back(formatted: Column, spans: Column) -> Column:
    """Turns and learnt texts of formatted conversations: ``roles``, ``texts``, ``learnt``."""

    @F.pandas_udf("roles array<string>, texts array<string>, learnt array<string>")
    def read(formatted: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        turns = [read_turns(text) for text in formatted]
        return pd.DataFrame({
            "roles": [[r for r, _ in t] for t in turns], "texts": [[x for _, x in t] for t in turns],
            "learnt": [[unescape(text[a:b]) for a, b in zip(begin, end, strict=True)]
                       for text, begin, end in zip(formatted, begins, ends, strict=True)]})

    return read(formatted, spans["begin"], spans["end"])


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given turn by turn and describe what can be read back from the output.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; each turn answers the one
    before it (NULL turns come first; equal turns follow each other by role and text).
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    messages = rows.select(F.col("conv_id").alias("tree"), place.alias("id"), (place - 1).alias("parent"),
                           "role", "text", F.lit(0.0).alias("score"))
    out = format_conversations(messages).withColumn("read", read_back(F.col("formatted"), F.col("loss_spans")))
    turns = F.array_join(F.transform(F.arrays_zip("read.roles", "read.texts"),
                                     lambda t: F.concat(t["roles"], F.lit("\n"), t["texts"], F.lit("\n"))), "")
    learnt = F.array_join("read.learnt", "")
    return out.select(
        F.col("tree").alias("conv_id"), F.size("read.roles").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"), F.char_length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"))
