"""Passages that an earlier document already has, found by windows of doubling length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrecon.llm.shared import slices, utf8
from fundrecon.llm.words import NOT_SPACE, hash_words, mix

#: Windows of fewer than twice as many words are compared at once, longer ones at half their length first.
SHORTEST = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ASKED = "open boolean, at long, id long, settled array<long>"
_SPANS = pa.struct([("start", pa.int64()), ("length", pa.int64())])


def window_lengths(window: int) -> list[int]:
    """Lengths to compare one after another, each at most twice the one before, up to ``window``."""
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _rolled(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, put together from hashes of doubling length."""
    part, size, whole, done = words, 1, None, 0
    while True:
        if length & size:
            whole = part if whole is None else mix(whole[:max(0, len(part) - done)] * _STEP + part[done:])
            done += size
        if done == length:
            return whole[:max(0, len(words) - length + 1)]
        part = mix(part[:-size] * _STEP + part[size:])
        size *= 2


def _keys(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """For every window, the least hash of ``length`` consecutive words in it.

    Equal windows have equal keys. Neighbouring windows mostly share theirs, so a text has far
    fewer keys than windows.
    """
    rolled = _rolled(words, length)
    count = max(0, len(words) - window + 1)
    least = rolled[:count].copy()
    for k in range(1, window - length + 1):
        np.minimum(least, rolled[k:k + count], out=least)
    return least


def _among(keys: np.ndarray, owner: np.ndarray, found: pa.ListArray) -> np.ndarray:
    """Whether each key is in the list that ``found`` has for its row."""
    sizes = found.value_lengths().fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(found)), sizes).astype(np.uint64)
    listed = found.flatten().to_numpy().view(np.uint64)
    return np.isin(mix(keys ^ mix(owner.astype(np.uint64) + _STEP)), mix(listed ^ mix(rows + _STEP)))


def _repeated(part: pa.RecordBatch, words: np.ndarray, rows: np.ndarray, length: int,
              window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and rows of the windows whose key at ``length`` was found elsewhere; all if ``length`` is 0."""
    starts = np.arange(max(0, len(words) - window + 1))
    owner = np.searchsorted(rows, starts, "right") - 1
    inside = starts + window <= rows[owner + 1]
    if length:
        inside[inside] = _among(_keys(words, length, window)[inside], owner[inside], part.column("found"))
    return starts[inside], owner[inside]


def _ask(before: int, length: int, window: int):
    """What a slice of texts has to ask others about its windows, and what it can settle itself.

    Every key is asked once a slice, for the smallest id that has it, however many copies the
    slice holds. The other ids have an earlier document beside them, so theirs are settled; so is
    the smallest id's while it only matters whether a key is repeated at all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, rows = hash_words(*utf8(part.column("text")), NOT_SPACE, lower=False)
                starts, owner = _repeated(part, words, rows, before, window)
                keys, ids = _keys(words, length, window)[starts], part.column("id").fill_null(0).to_numpy()[owner]
                order = np.lexsort((ids, keys))
                keys, ids = keys[order], ids[order]
                new = np.append(True, (np.diff(keys) != 0) | (np.diff(ids) != 0))[:len(keys)]
                keys, ids = keys[new].view(np.int64), ids[new]
                first = np.append(True, np.diff(keys) != 0)[:len(keys)]
                settled = ~first
                if length < window:
                    settled[:-1] |= settled[1:]
                asked = int(first.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.ones(asked, bool)), pa.array(keys[first]), pa.array(ids[first]),
                     pa.nulls(asked, pa.list_(pa.int64()))], ["open", "at", "id", "settled"])
                order = np.argsort(ids[settled], kind="stable")
                keys, ids = keys[settled][order], ids[settled][order]
                each = np.flatnonzero(np.append(True, np.diff(ids) != 0)[:len(ids)])
                lists = pa.ListArray.from_arrays(pa.array(np.append(each, len(ids)), pa.int32()), pa.array(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.zeros(len(each), bool)), pa.array(ids[each]), pa.array(ids[each]), lists],
                    ["open", "at", "id", "settled"])
    return run


def _cut(text: pa.Array, rows: np.ndarray, removed: np.ndarray) -> pa.Array:
    """The words that are not removed, joined by one space."""
    data, bounds = utf8(text)
    inside = np.append(NOT_SPACE[data], False)
    row_start = np.zeros(len(data) + 1, bool)
    row_start[bounds] = True
    begins = np.flatnonzero(inside[:-1] & (row_start[:-1] | ~np.append(False, inside[:-2])))
    ends = np.flatnonzero(inside[:-1] & (row_start[1:] | ~inside[1:])) + 1
    kept = np.flatnonzero(~removed)
    owner = np.searchsorted(rows, kept, "right") - 1
    followed = np.append(owner[1:] == owner[:-1], False)[:len(kept)]
    change = np.zeros(len(data) + 2, np.int8)
    change[begins[kept]] += 1
    np.add.at(change, ends[kept] + followed, -1)
    take = np.cumsum(change[:len(data)], dtype=np.int8) > 0
    out = np.where(inside[:-1], data, np.uint8(32))[take]
    offsets = np.append(0, np.cumsum(take))[bounds]
    return pa.LargeStringArray.from_buffers(len(text), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def _spans(rows: np.ndarray, removed: np.ndarray) -> pa.Array:
    """Runs of removed words in every row, as first word and number of words."""
    edge = np.zeros(len(removed) + 1, bool)
    edge[rows] = True
    first = np.flatnonzero(removed & (edge[:-1] | ~np.append(False, removed[:-1])[:len(removed)]))
    last = np.flatnonzero(removed & (edge[1:] | ~np.append(removed[1:], False)[:len(removed)]))
    owner = np.searchsorted(rows, first, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - rows[owner]), pa.array(last - first + 1)], fields=list(_SPANS))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, rows), pa.int32()), spans)


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, rows = hash_words(*utf8(part.column("text")), NOT_SPACE, lower=False)
                starts, _ = _repeated(part, words, rows, window, window)
                change = np.zeros(len(words) + 1, np.int64)
                change[starts] += 1
                change[starts + window] -= 1
                removed = np.cumsum(change[:-1]) > 0
                before = np.append(0, np.cumsum(removed))[rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(rows)), pa.array(np.diff(before)), _spans(rows, removed),
                     _cut(part.column("text"), rows, removed)], ["id", "n_words", "n_removed", "removed", "text"])
    return run


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                              window: int = 13) -> DataFrame:
    """Every document without the passages that a document with a smaller id already has.

    A word is removed if some ``window`` consecutive words around it also stand, exactly alike, in
    a document with a smaller id. Documents are judged as given, not by what is left of others.
    Returns the id column, ``n_words``, ``n_removed``, ``removed`` (runs of removed words: first
    word and number of words) and ``text`` (the words left, joined by one space).

    Windows are first compared at a fraction of their length. Those that no other document
    repeats drop out, the rest are compared at up to twice that length, and so on until the whole
    windows are compared. Texts are shuffled once, windows never all at once. A passage that very
    many documents share is asked about once per slice of some megabytes, not once per document.

    Null and blank texts have no words and become empty. Documents without an id keep all words
    and take none from others. Rows that repeat an id count as parts of one document and are each
    returned. Further columns are ignored. Windows are told apart by 64-bit hashes at every length.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    source, before = docs.where("id is not null"), 0
    for length in window_lengths(window):
        same = Window.partitionBy("open", "at")
        asked = source.mapInArrow(_ask(before, length, window), _ASKED).select(
            "*", F.min("id").over(same).alias("least"), F.max("id").over(same).alias("most"))
        repeated = F.col("least") < F.col("id" if length == window else "most")
        found = (asked.where(~F.col("open") | repeated).groupBy("id")
                 .agg(F.flatten(F.collect_list(F.coalesce("settled", F.array("at")))).alias("found")))
        source, before = docs.join(found, "id", "left"), length
    return source.mapInArrow(_remove(window), f"id long, n_words long, n_removed long, "
                             "removed array<struct<start: long, length: long>>, text string").withColumnRenamed("id", id_column)
