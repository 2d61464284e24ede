"""Which tokens of two tokenizers cover the same text.

Both sides cut the same bytes. For the start of each token the covering token of the other side is looked up by an as-of
merge, in both directions; together these are all overlaps. Where two overlapping tokens end at the same byte, so does a
group of tokens that can be exchanged for one another.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tollgate.llm.common import materialise

CHUNK = 1_000_000   # characters of text that a task aligns at a time; a longer text is aligned alone

# How byte-level BPE splits a text before it merges bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_MARK = "▁"
WORD_ENDS = re.compile(r" (?<=\S )(?=\S)")   # single spaces; others may share a token with their neighbours

SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,n:int>>, "
          "overlaps array<struct<a:int,b:int>>")
COLUMNS = [column.split()[0] for column in SCHEMA.replace("<struct<", "").split(", ")]


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer's file, small enough to travel with a task."""

    content: bytes
    pieces: bool   # a sentencepiece model, not the JSON file of a byte-level BPE

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Reads a ``.json`` or ``.model`` file from any storage that Spark reads."""
        content = spark.read.format("binaryFile").load(path).first().content
        return cls(bytes(content), path.endswith(".model"))

    def open(self) -> Tokenizer:
        """The tokenizer, ready to encode texts."""
        return _piece_tokenizer(self.content) if self.pieces else _byte_tokenizer(self.content)


@dataclass(frozen=True)
class Tokenizer:
    """Encodes texts, each with a space before it; ``spelling`` has the bytes of each token."""

    encode: Callable[[list[str]], list[list[int]]]
    spelling: list[bytes]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of bytes of each token."""
        return np.array([len(token) for token in self.spelling])


def _byte_tokenizer(content: bytes) -> Tokenizer:
    """Byte-level BPE. Special tokens inside a text are plain text."""
    import tiktoken

    model = json.loads(content)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]   # bytes that stand for themselves in the file
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    order = [model["vocab"][left + right] for left, right in merged]
    if order != sorted(order):
        raise ValueError("the ids of this tokenizer do not follow the order of its merges")
    spelling = [b""] * (max(model["vocab"].values()) + 1)
    for token, i in model["vocab"].items():
        spelling[i] = bytes(byte[c] for c in token)
    learnt = {token: i for i, token in enumerate(spelling) if len(token) == 1 or token and i <= order[-1]}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLITS, mergeable_ranks=learnt, special_tokens={})
    return Tokenizer(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], spelling)


def _piece_tokenizer(content: bytes) -> Tokenizer:
    """Sentencepiece BPE, which puts a space before each text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    names = [model.id_to_piece(i) for i in range(len(model))]
    if any(WORD_MARK in name.lstrip(WORD_MARK) for name in names):
        raise ValueError("this tokenizer has tokens that span words")
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), [
        bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(WORD_MARK, " ").encode()
        for i, name in enumerate(names)])


class WordTokens(dict):
    """The tokens of each word by two tokenizers, as 32-bit numbers; none if either side's do not spell the word.

    No token goes on from a word into the next one, so words can be encoded apart. Most of them come again.
    """

    MOST_CHARACTERS = 2_000_000   # of all words kept

    def __init__(self, *sides: Tokenizer):
        super().__init__()
        self.sides = sides
        self.characters = 0

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """The tokens on both sides of each text with a space before it."""
        split = [WORD_ENDS.split(text) if text else [] for text in texts]
        if self.characters > self.MOST_CHARACTERS:
            self.clear()
            self.characters = 0
        self._learn(list(set(chain.from_iterable(split)).difference(self)))
        found = [[self[word] for word in words] for words in split]
        return [(b"", b"") if None in own else (b"".join([w[0] for w in own]), b"".join([w[1] for w in own])) for own in found]

    def _learn(self, words: list[str]) -> None:
        self.characters += sum(map(len, words))
        (a, b), (spell_a, spell_b) = ((side.encode(words) for side in self.sides),
                                      (side.spelling.__getitem__ for side in self.sides))
        for word, own_a, own_b in zip(words, a, b):
            spelled = b"".join(map(spell_a, own_a)) == b"".join(map(spell_b, own_b)) == b" " + word.encode()
            self[word] = (array("i", own_a).tobytes(), array("i", own_b).tobytes()) if spelled else None


def align_tokens(docs: DataFrame, a: TokenizerFile, b: TokenizerFile, overlaps: bool = True) -> DataFrame:
    """The tokens of each text of ``docs`` (``doc_id``, ``text``) by ``a`` and ``b``, in groups that cover the same bytes.

    Returns a row for each row of ``docs``: ``doc_id``; the numbers of tokens (``n_a``, ``n_b``) and groups; ``groups``, as in
    ``1,2|7;3|8,9``, the ids in ``a`` and in ``b`` of each group's tokens; ``links``, how often two tokens end together; and
    ``overlaps``, the places (from 0) of any two tokens that share a byte, or null if they are not wanted. Both tokenizers
    read a space before the text. Null and empty texts have no groups, nor have texts that one of the tokenizers changes, so
    that its tokens do not spell them.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(a.open(), b.open())
        spelling = GroupText(words.sides)
        for batch in batches:
            ids, texts = batch.columns
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
            chunks = np.flatnonzero(np.diff(sizes // CHUNK, append=-1)) + 1
            for first, end in zip([0, *chunks], chunks):
                columns = _align(texts.slice(first, end - first).to_pylist(), words, spelling, overlaps)
                yield pa.RecordBatch.from_arrays([ids.slice(first, end - first), *columns], names=COLUMNS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, SCHEMA)


def _align(texts: list, words: WordTokens, spelling: GroupText, with_overlaps: bool) -> list[pa.Array]:
    """All columns but the first for some texts."""
    found = words.encode(texts)
    left, right = (Tokens([pair[i] for pair in found], side) for i, side in enumerate(words.sides))

    # For each token the one of the other side that covers its first byte. Tokens that start together find each other.
    in_right, in_left = (
        pd.merge_asof(own.starts, other.starts, on="start", by="document", suffixes=("", "_covering")).place_covering.to_numpy()
        for own, other in ((left, right), (right, left)))
    later = np.flatnonzero(left.start[in_left] < right.start)
    pairs = np.concatenate([left.places, in_left[later]]), np.concatenate([in_right, later])

    together = left.end[pairs[0]] == right.end[pairs[1]]
    last = [np.sort(places[together]) for places in pairs]   # tokens keep their order, so groups do
    document = left.document[last[0]]
    links = np.stack([document, left.ids[last[0]], right.ids[last[1]]])
    links, times = _distinct(links, [len(texts), *(len(side.spelling) for side in words.sides)])
    counts = [np.bincount(documents, minlength=len(texts)) for documents in (left.document, right.document, document)]
    shared = pa.nulls(len(texts), pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))
    if with_overlaps:
        order = np.lexsort(pairs[::-1])
        own = left.document[pairs[0]][order]
        shared = _lists(own, len(texts), a=(pairs[0] - left.first[left.document[pairs[0]]])[order],
                        b=(pairs[1] - right.first[left.document[pairs[0]]])[order])
    return [*map(pa.array, counts), spelling.write(left, right, last, len(texts)),
            _lists(links[0], len(texts), a=links[1], b=links[2], n=times), shared]


class Tokens:
    """The tokens of some texts; ``start`` and ``end`` count bytes from the first text on."""

    def __init__(self, ids: list[bytes], side: Tokenizer):
        counts = np.array([len(own) // 4 for own in ids])
        self.ids = np.frombuffer(b"".join(ids), np.int32)
        self.first = np.cumsum(counts) - counts   # by text, the place of its first token
        self.last = (np.cumsum(counts) - 1)[counts > 0]
        self.places = np.arange(len(self.ids))
        self.document = np.repeat(np.arange(len(ids)), counts)
        self.end = np.cumsum(side.lengths[self.ids])
        self.start = self.end - side.lengths[self.ids]

    @property
    def starts(self) -> pd.DataFrame:
        return pd.DataFrame({"start": self.start, "document": self.document, "place": self.places}, copy=False)


def _distinct(rows: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of an array of numbers below ``sizes``, in order, and how often each occurs."""
    codes, times = np.unique(np.ravel_multi_index(tuple(rows), sizes), return_counts=True)
    return np.stack(np.unravel_index(codes, sizes)), times


def _lists(documents: np.ndarray, texts: int, **fields: np.ndarray) -> pa.Array:
    """A list of structs for each of ``texts`` documents, from values in the order of their documents."""
    ends = np.cumsum(np.bincount(documents, minlength=texts))
    values = pa.StructArray.from_arrays([pa.array(values, pa.int32()) for values in fields.values()], names=list(fields))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


class GroupText:
    """Writes groups of tokens as text. An id is written in a way for each place: inside a group, or last on its side."""

    def __init__(self, sides: tuple[Tokenizer, Tokenizer]):
        self.sizes = [len(side.spelling) for side in sides]
        marks = ((size, mark) for size, own in zip(self.sizes, (",|", (",", ";", ""))) for mark in own)
        self.written = pa.array([f"{i}{mark}" for size, mark in marks for i in range(size)])

    def write(self, left: Tokens, right: Tokens, last: list[np.ndarray], n: int) -> pa.Array:
        """The groups of each of ``n`` texts, given the last token of each group on both sides."""
        kinds = [np.zeros(len(tokens.ids), np.int64) for tokens in (left, right)]
        groups = []
        for kind, ends in zip(kinds, last):
            kind[ends] = 1
            groups.append(np.cumsum(kind) - kind)   # by token, the number of its group
        kinds[1][right.last] = 2   # nothing follows the last group of a text
        size_a, size_b = self.sizes
        order = np.empty(len(left.ids) + len(right.ids), np.int64)
        # Before a token stand those before it on its own side, and the other side's up to its group.
        order[left.places + np.append(0, last[1] + 1)[groups[0]]] = left.ids + size_a * kinds[0]
        order[right.places + (last[0] + 1)[groups[1]]] = right.ids + size_b * kinds[1] + 2 * size_a
        text = self.written.take(pa.array(order))
        starts = np.frombuffer(text.buffers()[1], np.int32, len(order) + 1)
        tokens = np.append(0, np.cumsum(np.bincount(left.document, minlength=n) + np.bincount(right.document, minlength=n)))
        return pa.StringArray.from_buffers(n, pa.py_buffer(starts[tokens].copy()), text.buffers()[2])


def alignment_digests(docs: DataFrame, a: TokenizerFile, b: TokenizerFile) -> DataFrame:
    """How well the tokens of ``a`` foretell those of ``b`` in each text.

    Two tokens are linked where they end together. A link is best if no other token of ``a`` is linked more often, in all
    texts, with its token of ``b``. Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups, links and best links,
    ``count_sum`` (how often the pairs of all its links are linked in all texts) and a digest of the groups.
    """
    aligned = align_tokens(docs, a, b, overlaps=False).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "links",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
    aligned = materialise(aligned)
    links = aligned.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = (F.col("count") == F.max("count").over(Window.partitionBy("b"))).cast("long").alias("best")
    # One of two tokens that end together ends with the other, so there are at most as many pairs as the vocabularies
    # have bytes: about half a million, whatever the number of texts.
    counts = F.broadcast(materialise(counts.select("*", best)))
    totals = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.col("n") * F.col("best")).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return aligned.join(totals, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")),
        "groups_sha256")
