"""Token counts of documents that stay right under edits without encoding them anew.

A text is cut into segments at places where the tokenizer always starts afresh.  A
tree over the segments holds the characters and tokens below each of its nodes, so
an edit finds its segments, encodes those again and corrects the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# One space between two other characters always begins a new piece, whatever stands around them.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_SEGMENT = 512
# White space that is encoded in parts, as one piece of a million characters is more than an encoder takes.
_LONG_SPACE = re.compile(r"\s{8192,}")
_STRETCH = re.compile(r"(.)\1*", re.DOTALL)
_SPACE_PART = 4096


def cut(text: str, size: int = _SEGMENT) -> list[str]:
    """``text`` in segments of about ``size`` characters that can be encoded one by one."""
    parts, at = [], 0
    while at < len(text):
        next_cut = _CUT.search(text, at + size)
        end = next_cut.start() if next_cut else len(text)
        parts.append(text[at:end])
        at = end
    return parts


def space_cuts(space: str, joined: set[str]) -> Iterator[int]:
    """Where a long run of white space can be cut without changing its tokens.

    No token reaches over two characters that are not in ``joined``.  A stretch of one
    repeated character is merged from its start in blocks of powers of two.  The last
    two characters stay together, as the next word can take the last.
    """
    last = 0
    for stretch in _STRETCH.finditer(space):
        begin, end = stretch.span()
        if begin and space[begin - 1 : begin + 1] in joined:
            continue
        for at in range(begin, min(end, len(space) - 2), _SPACE_PART):
            if at - last >= _SPACE_PART:
                yield at
                last = at


class TokenTree:
    """Characters and tokens of a text's segments, with the sums of every subtree."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        fill = [0] * (self.size - len(chars))
        self.chars, self.tokens = [0] * self.size + chars + fill, [0] * self.size + tokens + fill
        for i in range(self.size - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def segment_at(self, char: int) -> tuple[int, int]:
        """The segment that holds a character, and the segment's first character."""
        i, before = 1, 0
        while i < self.size:
            i *= 2
            if char >= before + self.chars[i] and self.chars[i + 1]:
                before += self.chars[i]
                i += 1
        return i - self.size, before

    def put(self, segment: int, chars: int, tokens: int) -> None:
        i = segment + self.size
        self.chars[i], self.tokens[i] = chars, tokens
        while i > 1:
            i //= 2
            self._add_up(i)

    def edit(self, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``; the new text and the characters encoded for it.

        A cut is safe while the characters on both sides of its space are, so the
        segments within two characters of the edit are joined and encoded again.
        """
        end = max(start, min(end, len(text)))
        start = min(start, end)
        first, begin = self.segment_at(max(0, start - 2))
        last, last_begin = self.segment_at(max(0, min(end + 1, len(text) - 1)))
        stop = last_begin + self.chars[last + self.size]
        region = text[begin:start] + new + text[end:stop]
        self.put(first, len(region), count(region))
        for i in range(first + 1, last + 1):
            self.put(i, 0, 0)
        return text[:start] + new + text[end:], len(region)


def load_counter(ranks: bytes) -> Callable[[str], int]:
    """A token counter from the contents of a ``.tiktoken`` rank file."""
    import tiktoken

    table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    spaces = [piece.decode() for piece in table if len(piece) > 1 and piece.decode(errors="replace").isspace()]
    joined = {space[i : i + 2] for space in spaces for i in range(len(space) - 1)}

    def count(text: str) -> int:
        total, at = 0, 0
        for run in _LONG_SPACE.finditer(text):
            for place in space_cuts(run[0], joined):
                total += len(encoding.encode_ordinary(text[at : run.start() + place]))
                at = run.start() + place
        return total + len(encoding.encode_ordinary(text[at:]))

    return count


def rank_file(path: str | None = None) -> bytes:
    """A rank file's contents; by default the 50k vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def count_tokens(docs: DataFrame, text: str = "text", ranks: bytes | None = None) -> DataFrame:
    """Adds ``n_tokens`` and ``segments``, the characters and tokens of each segment.

    NULL and empty texts have 0 tokens and no segments.  Columns of these names are
    replaced.
    """
    ranks = ranks or rank_file()

    @F.arrow_udf("array<struct<chars:int,tokens:int>>")
    def segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load_counter(ranks)
        for texts in batches:
            yield pa.array([[{"chars": len(p), "tokens": count(p)} for p in cut(t or "")] for t in texts.to_pylist()],
                           pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())])))

    docs = docs.drop("segments", "n_tokens").withColumn("segments", segments(text))
    return docs.withColumn("n_tokens", F.aggregate("segments.tokens", F.lit(0).cast("long"), lambda a, b: a + b))


def recount_edited(docs: DataFrame, edits: str = "edits", text: str = "text", ranks: bytes | None = None) -> DataFrame:
    """Apply each document's edits and correct its token count.

    ``docs`` comes from :func:`count_tokens`, with a column of edits: an array of
    ``(start, end, text)``, applied one after another, each to the text as the ones
    before it left it.  Ranges beyond the text are cut to it; NULL edits change
    nothing.  The result adds ``edited`` with the new ``text``, its ``n_tokens`` and
    ``n_encoded``, the characters that had to be encoded.  A NULL text is edited like
    an empty one.
    """
    ranks = ranks or rank_file()
    kind = pa.struct([("text", pa.string()), ("n_tokens", pa.int64()), ("n_encoded", pa.int64())])

    @F.arrow_udf("struct<text:string,n_tokens:bigint,n_encoded:bigint>")
    def apply(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        count = load_counter(ranks)
        for texts, segments, changes in batches:
            out = []
            for old, parts, todo in zip(texts.to_pylist(), segments.to_pylist(), changes.to_pylist(), strict=True):
                tree = TokenTree([p["chars"] for p in parts] or [0], [p["tokens"] for p in parts] or [0])
                new, encoded = old or "", 0
                for e in todo or []:
                    if e is not None:
                        new, n = tree.edit(new, max(0, e["start"] or 0), e["end"] or 0, e["text"] or "", count)
                        encoded += n
                out.append({"text": new, "n_tokens": tree.total, "n_encoded": encoded})
            yield pa.array(out, kind)

    return docs.withColumn("edited", apply(text, "segments", edits))
