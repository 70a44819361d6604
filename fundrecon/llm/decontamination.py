"""Benchmark text inside training documents, found by binary search in suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrecon.llm.shared import annotated, utf8
from fundrecon.llm.words import ALPHANUMERIC, hash_words, mix

#: Benchmark words that one broadcast block holds (8 bytes each, and about as much for its windows).
BLOCK_WORDS = 1 << 21
_SIEVE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Windows(NamedTuple):
    """Benchmark windows: words (padded with 0), their number, start within the item, and item."""

    words: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    names: list[str]


def _lead(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A sieve position for the first two words of a suffix."""
    return (mix(first * _STEP + second) % np.uint64(_SIEVE)).astype(np.int64)


def _suffixes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The first ``width`` words from each start, 0 beyond the text's end."""
    places = starts[:, None] + np.arange(width)
    return np.where(places < ends[:, None], words[np.minimum(places, len(words) - 1)], np.uint64(0))


def windows_of(texts: list[str | None], names: list[str], width: int) -> Windows:
    """All windows of ``width`` words; an item of fewer words is one window, one without words none."""
    words, rows = hash_words(*utf8(pa.array(texts, pa.string())), ALPHANUMERIC)
    counts = np.diff(rows)
    number = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    items = np.repeat(np.arange(len(texts)), number)
    starts = np.arange(len(items)) - np.repeat(np.cumsum(number) - number, number)
    table = (_suffixes(words, starts + rows[items], rows[items + 1], width) if len(items)
             else np.zeros((0, width), np.uint64))
    return Windows(table, np.minimum(counts[items], width), starts, items, names)


def _bound(suffixes: np.ndarray, windows: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of every window among sorted suffixes; ``after`` gives the end of its matches."""
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(suffixes))
    inside = np.arange(windows.shape[1]) < lengths[:, None]
    rows = np.arange(len(windows))
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        found = suffixes[middle]
        differ = (found != windows) & inside
        column = differ.argmax(1)
        right = np.where(differ.any(1), found[rows, column] < windows[rows, column], after) & open_
        low = np.where(right, middle + 1, low)
        high = np.where(right | ~open_, high, middle)
    return low


def _search(words: np.ndarray, rows: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a window in the texts, as (word position, window).

    The suffix array holds the positions whose first two words begin some window; others can't match.
    """
    width = windows.words.shape[1]
    if not len(words) or not len(windows.items):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    following = np.append(words[1:], np.uint64(0))
    starts_pair, starts_one = np.zeros(_SIEVE, bool), np.zeros(_SIEVE, bool)
    single = windows.lengths == 1
    starts_pair[_lead(windows.words[~single, 0], windows.words[~single, 1])] = True
    starts_one[(windows.words[single, 0] % np.uint64(_SIEVE)).astype(np.int64)] = True
    usable = starts_pair[_lead(words, following)]
    if single.any():
        usable |= starts_one[(words % np.uint64(_SIEVE)).astype(np.int64)]
    places = np.flatnonzero(usable)
    ends = rows[np.searchsorted(rows, places, "right")]
    suffixes = _suffixes(words, places, ends, width)
    order = np.lexsort(suffixes.T[::-1])
    places, suffixes = places[order], suffixes[order]
    asked = np.flatnonzero(np.isin(windows.words[:, 0], suffixes[:, 0]))
    table, lengths = windows.words[asked], windows.lengths[asked]
    low, high = (_bound(suffixes, table, lengths, after) for after in (False, True))
    number = high - low
    picked = np.repeat(low - (np.cumsum(number) - number), number) + np.arange(number.sum())
    return places[picked], np.repeat(asked, number)


def _longest(places: np.ndarray, found: np.ndarray, owner: np.ndarray, rows: np.ndarray,
             windows: Windows) -> Iterator[tuple[int, str, int, int]]:
    """Join windows that follow each other in a text and in an item to (row, item, first word, words)."""
    if not len(places):
        return
    item, shift = windows.items[found], places - windows.starts[found]
    order = np.lexsort((places, shift, item, owner))
    places, item, shift, owner, found = (x[order] for x in (places, item, shift, owner, found))
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(places) != 1) | (np.diff(shift) != 0) | (np.diff(item) != 0) | (np.diff(owner) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(places)) - 1
    lengths = places[last] + windows.lengths[found[last]] - places[first]
    for k, length in zip(first.tolist(), lengths.tolist(), strict=True):
        yield owner[k], windows.names[item[k]], int(places[k] - rows[owner[k]]), length


def _marker(blocks: list[Broadcast]):
    def describe(text: pa.Array) -> dict[str, pa.Array]:
        words, rows = hash_words(*utf8(text), ALPHANUMERIC)
        hit = np.zeros(len(words) + 1, bool)
        matches: list[list[dict]] = [[] for _ in range(len(text))]
        for block in blocks:
            windows = Windows(*block.value)
            places, found = _search(words, rows, windows)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, places, 1)
            np.add.at(change, places + windows.lengths[found], -1)
            hit |= np.cumsum(change) > 0
            owner = np.searchsorted(rows, places, "right") - 1
            for row, name, start, length in _longest(places, found, owner, rows, windows):
                matches[row].append({"item_id": name, "start": start, "length": length})
        hits = np.concatenate([[0], np.cumsum(hit)])
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
        return {"n_words": pa.array(np.diff(rows)), "n_hit": pa.array(hits[rows[1:]] - hits[rows[:-1]]),
                "matches": pa.array(matches, kind)}
    return describe


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", *, item_column: str = "item_id",
                      item_text_column: str = "text", window: int = 10) -> DataFrame:
    """Verbatim benchmark passages in every document.

    Returns ``row`` (the document's own columns as a struct), ``n_words``, ``n_hit`` (words inside
    any occurrence of ``window`` consecutive words of an item) and ``matches``, the longest common
    runs with their item, first word in the document and number of words. An item of fewer words
    matches as a whole. Words are runs of digits, letters and non-ASCII characters, A-Z lowered.

    Each task builds suffix arrays over its own documents, some megabytes at a time, and looks up
    every benchmark suffix in them; documents are not shuffled. The benchmark travels in blocks of
    a fixed size, however many it needs. Null and empty texts have no words. An item without an id
    is matched and named by an empty string; an empty benchmark matches nothing.
    """
    blocks, names, texts, size = [], [], [], 0
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("name"),
                             F.col(item_text_column).alias("text")).where("text is not null")
    for item in items.toLocalIterator():
        names.append(item["name"])
        texts.append(item["text"])
        size += len(item["text"]) // 4 + 1
        if size >= BLOCK_WORDS:
            blocks.append(context.broadcast(tuple(windows_of(texts, names, window))))
            names, texts, size = [], [], 0
    if texts:
        blocks.append(context.broadcast(tuple(windows_of(texts, names, window))))
    return annotated(docs, text_column, "n_words long, n_hit long, "
                     "matches array<struct<item_id: string, start: long, length: long>>", _marker(blocks))


def decontaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The documents without any benchmark passage, unchanged."""
    return benchmark_matches(docs, benchmark, text_column, **options).where("n_hit = 0").select("row.*")
