"""Pack documents into fixed training windows next to lexically similar ones."""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrecon.llm.shared import annotated, slices, utf8
from fundrecon.llm.words import NOT_SPACE, hash_words

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a worker keeps; the frequent ones come first.
CACHED_WORDS = 1_000_000
#: Documents that one shard of the inverted index covers, and the most entries it holds before it is closed early.
SHARD_DOCS, SHARD_ENTRIES = 1024, 1 << 21
#: Smallest word hashes of a text that decide its place in the corpus, and so its shard.
SKETCH = 4
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

_K1, _B = 1.2, 0.75
_FIRST = 16


#: Text that byte-level vocabularies reserve for the end of a document.
END_OF_TEXT = "<|endoftext|>"


class _WordIds(dict):
    """32-bit token ids of a word with a space before it."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.encode(" " + word)).tobytes()
        if len(self) < CACHED_WORDS and len(word) < 64:
            self[word] = ids
        return ids


class Tokens:
    """Token ids of texts by a byte-level vocabulary in rank format, a word at a time.

    The vocabulary never merges across a space that white space doesn't follow, so a text's ids
    are those of its words, and repeated words are looked up. ``END_OF_TEXT`` is one token wherever
    it stands; its id follows those of the ranks.
    """

    def __init__(self, ranks: list[tuple[bytes, int]]):
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=dict(ranks), special_tokens={})
        self.encode = encoding.encode_ordinary
        self.words = _WordIds(self.encode)
        self.double = re.compile(r" (?!\S)")
        self.end = array("I", [len(ranks)]).tobytes()

    def __call__(self, text: str) -> bytes:
        return self.end.join(map(self._plain, text.split(END_OF_TEXT))) if END_OF_TEXT in text else self._plain(text)

    def _plain(self, text: str) -> bytes:
        first, *rest = re.split(r" (?=\S)", text) if self.double.search(text) else text.split(" ")
        return array("I", self.encode(first)).tobytes() + b"".join(map(self.words.__getitem__, rest))


class _Tail(NamedTuple):
    """What full windows leave of a document, with the distinct ids of all of it and their counts."""

    doc: tuple[int, int]
    ids: np.ndarray
    terms: np.ndarray
    times: np.ndarray


class _Shard:
    """BM25 inverted index over whole documents.

    What ids that over an eighth of the documents have add to the scores is one matrix product; all
    others are looked up in lists.
    """

    def __init__(self, tails: list[_Tail]):
        number, kinds = len(tails), [len(x.terms) for x in tails]
        terms, docs = np.concatenate([x.terms for x in tails]), np.repeat(np.arange(number), kinds)
        order = np.argsort(terms, kind="stable")
        terms, docs = terms[order], docs[order]
        times, sizes = np.concatenate([x.times for x in tails])[order], np.array([x.doc[1] for x in tails])
        starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
        spread = np.diff(starts, append=len(terms))
        rarity = np.log1p((number - spread + 0.5) / (spread + 0.5))
        weights = times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * sizes[docs] / sizes.mean())) * np.repeat(rarity, spread)
        self.tails, self.docs, self.weights = tails, docs, weights
        self.known, self.starts, self.spread = terms[starts], starts, spread
        frequent = spread > number // 8
        inside = np.repeat(frequent, spread)
        table = np.zeros((frequent.sum(), number), np.float32)
        table[np.repeat(np.cumsum(frequent) - 1, spread)[inside], docs[inside]] = weights[inside]
        self.frequent, self.by_frequent = frequent, (table > 0).astype(np.float32).T @ table

    def neighbours(self, doc: int, free: np.ndarray) -> Iterator[int]:
        """All free documents, those that match ``doc`` best first; the few that a window takes are sorted first."""
        found = np.searchsorted(self.known, self.tails[doc].terms)
        found = found[~self.frequent[found]]
        number = self.spread[found]
        places = np.repeat(self.starts[found] - (np.cumsum(number) - number), number) + np.arange(number.sum())
        scores = self.by_frequent[doc] + np.bincount(self.docs[places], self.weights[places], len(free))
        left = np.flatnonzero(free)
        order = np.argpartition(-scores[left], _FIRST) if len(left) > _FIRST else np.arange(len(left))
        for part in (left[order[:_FIRST]], left[order[_FIRST:]]):
            yield from part[np.argsort(-scores[part], kind="stable")].tolist()


class _Windows:
    """Pieces of documents placed in windows, numbered from ``first``."""

    def __init__(self, size: int, first: int):
        self.size, self.numbers = size, count(first)
        self.open, self.filled = next(self.numbers), 0
        self.pieces: list[tuple] = []

    def add(self, doc: tuple, ids: np.ndarray, start: int, sequence: int, offset: int) -> None:
        self.pieces.append((doc[0], start, len(ids), zlib.crc32(ids.tobytes()), doc[1], sequence, offset))

    def take(self, doc: tuple, ids: np.ndarray) -> np.ndarray:
        """Give a document's full windows to sequences of their own; returns the ids left over."""
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self.add(doc, ids[start:start + self.size], start, next(self.numbers), 0)
        return ids[whole:]

    def append(self, doc: tuple, ids: np.ndarray, start: int) -> int:
        """Put as many ids as fit at the end of the open window; returns how many."""
        ids = ids[:self.size - self.filled]
        self.add(doc, ids, start, self.open, self.filled)
        self.filled += len(ids)
        if self.filled == self.size:
            self.open, self.filled = next(self.numbers), 0
        return len(ids)

    def pack(self, tails: list[_Tail]) -> None:
        """Fill windows with what is left of documents: a seed, then its best unused neighbours.

        The document that overflows a window is cut, and its rest seeds the next one.
        """
        shard, free = _Shard(tails), np.ones(len(tails), bool)
        seeds, near = iter(range(1, len(tails))), None
        current, done = 0, 0
        while current is not None:
            doc, ids = tails[current][:2]
            done += self.append(doc, ids[done:], doc[1] - len(ids) + done)
            if not self.filled:
                near = None
            if done < len(ids):
                continue
            free[current], done = False, 0
            if self.filled and near is None:
                near = shard.neighbours(current, free)
            current = next((k for k in near or () if free[k]), None)
            if current is None:
                current = next((k for k in seeds if free[k]), None)

    def result(self) -> pa.RecordBatch:
        columns = list(zip(*self.pieces, strict=True)) or [()] * 7
        self.pieces = []
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                          [field.split()[0] for field in PIECES.split(", ")])


def _packer(vocabulary: Broadcast, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = vocabulary.value  # stays in the worker, and the words looked up with it
        tokens = held.setdefault("tokens", None) or Tokens(held["ranks"])
        held["tokens"] = tokens
        windows = _Windows(size, TaskContext.get().partitionId() << 33)
        tails, entries = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.frombuffer(tokens(text or "") + bytes(4), "<u4")
                    doc = doc_id, len(ids)
                    if len(left := windows.take(doc, ids)):
                        terms, times = np.unique(ids, return_counts=True)
                        tails.append(_Tail(doc, left.copy(), terms, times.astype(np.uint32)))
                        entries += len(terms)
                    if len(tails) == SHARD_DOCS or entries > SHARD_ENTRIES:
                        windows.pack(tails)
                        tails, entries = [], 0
                yield windows.result()
        if tails:
            windows.pack(tails)
        yield windows.result()
    return run


def _sketches(text: pa.Array) -> dict[str, pa.Array]:
    """The smallest distinct word hashes of each text, in order; texts that share many words often share the first."""
    hashes, rows = hash_words(*utf8(text), NOT_SPACE)
    filled, last = np.diff(rows) > 0, np.iinfo(np.uint64).max
    found = np.full((SKETCH, len(text)), last)
    for smallest in found:
        if filled.any():
            smallest[filled] = np.minimum.reduceat(hashes, rows[:-1][filled])
            hashes = np.where(hashes == np.repeat(smallest, np.diff(rows)), last, hashes)
    return {f"near{k}": pa.array(row.view(np.int64)) for k, row in enumerate(found)}


def _similar_together(docs: DataFrame) -> DataFrame:
    """``docs(id, text)`` sorted by what their texts share, in tasks of like size.

    The id comes last in the order, so that copies of one text can fill several tasks.
    """
    names = [f"near{k}" for k in range(SKETCH)]
    placed = annotated(docs, "text", ", ".join(f"{name} long" for name in names), _sketches).select("row.*", *names)
    return placed.repartitionByRange(*names, "id").sortWithinPartitions(*names, "id").select("id", "text")


def packed(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", *,
           window: int = 1024) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most ``window`` tokens.

    ``vocabulary`` is a rank file of a byte-level BPE vocabulary (base64 token and rank a line),
    read on the driver. A document's ids are those of its text and a 0 that ends it. Returns one
    row per piece: document, ``start`` and ``length`` within its ids, ``ids_crc32`` over the ids as
    little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Full windows of a long document stand alone. What is left of documents fills further windows:
    a seed, then the unused documents that a BM25 index ranks nearest, the last of them cut where
    the window ends. The index covers whole documents and is sharded, ``SHARD_DOCS`` at a time.
    Documents are first sorted by their smallest word hashes, so that a shard holds similar ones from
    anywhere in the corpus. Only a task's last window can be short. Null and empty texts
    have one id, the 0. Null and repeated ids are carried along as they are.
    """
    with open(vocabulary, "rb") as lines:
        ranks = [(base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, lines)]
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return _similar_together(docs).mapInArrow(_packer(docs.sparkSession.sparkContext.broadcast({"ranks": ranks}), window), PIECES)
