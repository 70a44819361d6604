"""Near-duplicate documents by SuperMinHash signatures, banding and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrecon.llm.components import connected_components, local_roots
from fundrecon.llm.shared import saved, slices, utf8, with_ids
from fundrecon.llm.words import NOT_SPACE, hash_words, mix

#: Signature: BANDS x BAND_ROWS slots. Two documents of similarity 0.8 share no band once in 16,000 times.
BANDS, BAND_ROWS = 32, 6
SLOTS = BANDS * BAND_ROWS

#: Documents in a block, and shingles whose presence is multiplied at a time, when blocks are compared.
BLOCK, COLUMNS = 512, 4096
DESCRIBED = "id long, size long, set_key binary, sketch array<long>, bands array<long>"

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Random orders of the slots; an element picks one of them and a rotation of it.
_ORDERS = np.random.default_rng(20).permuted(np.tile(np.arange(SLOTS, dtype=np.uint16), (1024, 1)), axis=1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted 64-bit hashes, and row boundaries.

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """
    words, rows = hash_words(*utf8(column), NOT_SPACE)
    counts = np.diff(rows)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = mix(rolled * _GOLDEN + words[k:k + len(rolled)])
    sets = []
    for start, end, count in zip(rows[:-1].tolist(), rows[1:].tolist(), counts.tolist(), strict=True):
        if count >= size:
            sets.append(np.unique(rolled[start:end - size + 1]))
        elif count:
            whole = np.zeros(1, np.uint64)
            for k in range(start, end):
                whole = mix(whole * _GOLDEN + words[k:k + 1])
            sets.append(whole ^ np.uint64(count))
        else:
            sets.append(words[:0])
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets], dtype=np.int64)])
    return np.concatenate([*sets, words[:0]]), bounds


def super_min_hash(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One signature row of ``SLOTS`` values for each set; similar sets agree in many slots.

    Every element visits all slots in a random order of its own, and its value in the slot it
    visits at rank j lies between j and j + 1. A slot keeps its smallest value. Ranks are taken
    one after another for all sets of the batch; a set drops out as soon as all its slots are
    filled, because later ranks have only larger values.
    """
    sets = len(bounds) - 1
    signature = np.full(sets * SLOTS, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = (elements & np.uint64(1023)).astype(np.int64)
    turn = ((elements >> np.uint64(10)) % np.uint64(SLOTS)).astype(np.int64)
    steps = np.arange(1, SLOTS + 1, dtype=np.uint64) * _GOLDEN
    for rank in range(SLOTS):
        if not len(elements):
            break
        slot = (_ORDERS[order, rank] + turn) % SLOTS
        value = mix(elements + steps[rank]) >> np.uint64(16)
        np.minimum.at(signature, owner * SLOTS + slot, value | np.uint64(rank << 48))
        open_sets = (signature.reshape(sets, SLOTS) == _EMPTY).any(1)
        left = open_sets[owner]
        elements, owner, order, turn = elements[left], owner[left], order[left], turn[left]
    return signature.reshape(sets, SLOTS)


def _set_keys(elements: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """128 bits that tell equal sets from different ones; none for an empty set."""
    keys = np.zeros((len(bounds) - 1, 2), np.uint64)
    full = np.flatnonzero(np.diff(bounds))
    for k in range(2):
        if len(full):
            keys[full, k] = np.add.reduceat(mix(elements ^ np.uint64(k + 1)), bounds[full])
    known = np.diff(bounds) > 0
    return [key.tobytes() if some else None for key, some in zip(keys, known, strict=True)]


def _lists(rows: np.ndarray) -> pa.Array:
    """A two-dimensional array as lists of longs."""
    longs = np.ascontiguousarray(rows).view(np.int64)
    ends = np.arange(0, longs.size + 1, longs.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(longs.ravel()))


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                elements, bounds = shingle_sets(part.column("text"), size)
                signature = super_min_hash(elements, bounds)
                bands = np.zeros((part.num_rows, BANDS), np.uint64)
                for k in range(BAND_ROWS):
                    bands = mix(bands * _GOLDEN + signature[:, k::BAND_ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64) * _GOLDEN)
                sketch = np.packbits(np.concatenate([signature & np.uint64(1), signature >> np.uint64(1) & np.uint64(1)], 1)
                                     .astype(np.uint8), axis=1)
                yield pa.RecordBatch.from_arrays([
                    part.column("id").cast(pa.int64()), pa.array(np.diff(bounds)),
                    pa.array(_set_keys(elements, bounds), pa.binary()),
                    _lists(sketch), _lists(bands)], ["id", "size", "set_key", "sketch", "bands"])
    return run


def _confirm(size: int, percent: int):
    """Compare both full sets of every candidate pair; yield what links the same documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for half in slices(batch, "text_a"):
                for part in slices(half, "text_b"):
                    a, a_bounds = shingle_sets(part.column("text_a"), size)
                    b, b_bounds = shingle_sets(part.column("text_b"), size)
                    keys = zip(_set_keys(a, a_bounds), part.column("key_a").to_pylist(),
                               _set_keys(b, b_bounds), part.column("key_b").to_pylist(), strict=True)
                    ids = zip(part.column("a").to_pylist(), part.column("b").to_pylist(), strict=True)
                    for row, ((own_a, key_a, own_b, key_b), (id_a, id_b)) in enumerate(zip(keys, ids, strict=True)):
                        if own_a != key_a or own_b != key_b:
                            continue
                        x, y = a[a_bounds[row]:a_bounds[row + 1]], b[b_bounds[row]:b_bounds[row + 1]]
                        both = len(np.intersect1d(x, y, assume_unique=True))
                        if 100 * both >= percent * (len(x) + len(y) - both):
                            left.append(id_a)
                            right.append(id_b)
            nodes, roots = local_roots(np.array(left, np.int64), np.array(right, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], ["a", "b"])
    return run


def _links(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Candidate ``pairs(a, b)`` of classes whose documents are similar enough, as links (a, b)."""
    pairs = saved(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"),
                               F.col("a.set_key").alias("key_a"), F.col("b.set_key").alias("key_b")))
    wanted = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = with_ids(docs, wanted, "id")
    joined = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return saved(joined.mapInArrow(_confirm(size, percent), "a long, b long"))


def _compare_blocks(size: int, percent: int):
    """Link each document of the first block with those of the second that are similar enough."""
    def run(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        elements, bounds = shingle_sets(batch.column("text"), size)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        keys = _set_keys(elements, bounds)
        valid = np.array([a == b for a, b in zip(keys, batch.column("set_key").to_pylist(), strict=True)])
        _, place, times = np.unique(elements, return_inverse=True, return_counts=True)
        common = (times > 1)[place]
        place, owner = (np.cumsum(times > 1) - 1)[place[common]], owner[common]
        order = np.argsort(place, kind="stable")
        place, owner = place[order], owner[order]
        first = batch.column("first").to_numpy(zero_copy_only=False)
        one, two = np.flatnonzero(first & valid), np.flatnonzero(~first & valid)
        both = np.zeros((len(one), len(two)), np.float32)
        for start in range(0, int(place[-1]) + 1 if len(place) else 0, COLUMNS):
            low, high = np.searchsorted(place, [start, start + COLUMNS])
            held = np.zeros((batch.num_rows, COLUMNS), np.float32)
            held[owner[low:high], place[low:high] - start] = 1
            both += held[one] @ held[two].T
        sizes = np.diff(bounds)
        union = sizes[one][:, None] + sizes[two][None, :] - both
        x, y = np.nonzero(100 * both >= percent * union)
        ids = batch.column("id").to_numpy()
        nodes, roots = local_roots(ids[one[x]], ids[two[y]])
        return pa.table({"a": pa.array(nodes, pa.int64()), "b": pa.array(roots, pa.int64())})
    return run


def _links_within(docs: DataFrame, near_centre: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between documents that share a centre but that comparing with it left in different groups.

    Those outside the centre's group (usually few) are compared with all that share the centre,
    block against block, so no task holds more than two blocks and no pair becomes a row.
    """
    group = F.coalesce("component", "id")
    rows = (near_centre.select("a.id", "a.set_key", F.col("b.id").alias("centre"))
            .join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", group).drop("component"))
    own = groups.select(F.col("node").alias("centre"), F.col("component").alias("centre_group"))
    rows = saved(rows.join(own, "centre", "left")
                 .withColumn("outside", F.col("group") != F.coalesce("centre_group", "centre")))
    blocks = (rows.groupBy("centre").agg(F.ceil(F.count_if("outside") / BLOCK).alias("outer_blocks"),
                                         F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("members"))
              .where("outer_blocks > 0 and members > 1"))
    rows = rows.join(blocks, "centre")
    part = F.xxhash64("id")
    columns = ["centre", "id", "set_key"]
    outside = rows.where("outside").select(
        *columns, F.lit(True).alias("first"), F.pmod(part, "outer_blocks").alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("j"))
    everyone = rows.select(
        *columns, F.lit(False).alias("first"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("outer_blocks") - 1)).alias("i"), F.pmod(part, "blocks").alias("j"))
    placed = saved(outside.union(everyone))
    texts = with_ids(docs, placed.select("id").distinct(), "id")
    return saved(placed.join(texts, "id").groupBy("centre", "i", "j")
                 .applyInArrow(_compare_blocks(size, percent), "a long, b long"))


def _promising(percent: int) -> Column:
    """Sizes and sketches of the classes ``a`` and ``b`` allow a similarity of ``percent``.

    The sizes bound the similarity exactly. The sketches hold two bits of each signature slot;
    pairs similar enough differ in more slots than allowed here less than once in a million.
    """
    fits = 100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size")
    half = SLOTS // 64
    differ = sum((F.bit_count(F.col("a.sketch")[k].bitwiseXOR(F.col("b.sketch")[k])
                              .bitwiseOR(F.col("a.sketch")[k + half].bitwiseXOR(F.col("b.sketch")[k + half])))
                  for k in range(half)), F.lit(0))
    agree = percent / 100 + (1 - percent / 100) / 4
    return fits & (differ <= SLOTS * (1 - agree) + 5 * (SLOTS * agree * (1 - agree)) ** 0.5)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are alike, one row per document.

    Returns the id column, ``n_shingles`` (distinct shingles), ``component_id`` (smallest id that
    links lead to, the document's own included) and ``kept`` (whether it is that document). Two
    documents are linked when ``100 * shared >= percent * united`` over their whole shingle sets.

    Documents with equal sets form one class, and one document stands for each class, so a group
    of exact copies costs no comparisons. In every band bucket all members are compared with its
    most central one; only members that this leaves in different groups are compared with each
    other. No group is gathered in one task, and pairs within a group that is already connected
    are never formed.

    Null, empty and blank texts have no shingles and link with nothing. A document without an id
    is described but starts no link; its component is that of documents with the same set, or
    null. Rows that repeat an id are each returned. Further columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = saved(docs.mapInArrow(_describe(shingle_words), DESCRIBED))
    classes = saved(described.where("set_key is not null and id is not null").groupBy("set_key")
                    .agg(F.min("id").alias("id"), F.min_by(F.struct("size", "sketch", "bands"), "id").alias("x"))
                    .select("id", "set_key", "x.*"))
    traits = classes.select(F.struct("id", "set_key", "size", "sketch").alias("a"))
    rows = classes.select("id", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    shared = saved(rows.join(sizes, "bucket"))
    weight = shared.groupBy("id").agg(F.sum("members").alias("weight"))
    centres = (shared.join(weight, "id").groupBy("bucket")
               .agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("centre")))
    near_centre = saved(shared.join(centres, "bucket").where("id != centre").select("id", "centre").distinct()
                        .join(traits, F.col("id") == F.col("a.id"))
                        .join(traits.withColumnRenamed("a", "b"), F.col("centre") == F.col("b.id"))
                        .select("a", "b"))
    first = _links(docs, near_centre.where(_promising(percent)), shingle_words, percent)
    second = _links_within(docs, near_centre, connected_components(first), shingle_words, percent)
    groups = connected_components(first.union(second))

    result = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return described.join(result, "set_key", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))
