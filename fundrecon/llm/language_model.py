"""Score texts with a smoothed backoff automaton over the word pairs, words and characters of a corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, compress
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fundrecon.llm.shared import read_table, shared_folder, slices, utf8
from fundrecon.llm.symbols import CODE_POINTS, code_points
from fundrecon.llm.words import NOT_SPACE, hash_words, mix

#: Frequent words whose counts are broadcast; the counts of all others are looked up in shards.
COMMON_WORDS = 1 << 17
#: The most frequent words, whose pairs are broadcast too: no other pair is frequent enough to burden a shard.
TOP_WORDS = 1 << 10
#: Word pairs of the training texts that one shard counts, roughly.
SHARD_PAIRS = 1 << 21
#: How many words seen after a context weigh as much as the word counts of the whole corpus.
PRIOR = 200
#: Symbols (a gap, the most frequent characters, and one for all others) and order of the automaton.
SYMBOLS, ORDER = 48, 4

_GAP, _OTHER = 0, SYMBOLS - 1
_DISCOUNT = 0.75
_SPACES = " \t\n\r\x0b\x0c"


def _split(texts: pa.Array) -> Iterator[list[bytes]]:
    """Words of each text: what white space separates, A-Z lowered."""
    for text in texts.cast(pa.binary()).to_pylist():
        yield (text or b"").lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 16 << 20):
            found: Counter[bytes] = Counter()
            for words in _split(part.column("text")):
                found.update(words)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                             ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for every distinct word of ``docs(text)``, written once to the shared folder."""
    folder, name = shared_folder(docs.sparkSession), f"words-{uuid4()}"
    counts = docs.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts.write.option("compression", "zstd").parquet(f"{folder}/{name}.parquet")
    return read_table(docs.sparkSession, folder, name)


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CODE_POINTS)
    for batch in batches:
        points, rows = code_points(*utf8(batch.column("word").cast(pa.string())))
        total += np.bincount(points, np.repeat(batch.column("n").to_numpy(), np.diff(rows)), CODE_POINTS)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found].astype(np.int64))], ["point", "n"])


def _contexts(symbols: np.ndarray) -> np.ndarray:
    """For each symbol, the automaton's arc that reads it: the symbols before it in its word, and itself."""
    code, before, inside = symbols.astype(np.int64), symbols.astype(np.int64), np.ones(len(symbols), bool)
    for place in range(1, ORDER):
        before = np.concatenate([[_GAP], before[:-1]])
        inside = inside & (before != _GAP)
        code += np.where(inside, before, _GAP) * SYMBOLS ** place
    return code


def _count_arcs(held: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** ORDER)
        for batch in batches:
            points, rows = code_points(*utf8(batch.column("word").cast(pa.string())))
            ends = rows[1:] + np.arange(batch.num_rows)
            symbols = np.zeros(len(points) + batch.num_rows, np.uint8)
            inner = np.ones(len(symbols), bool)
            inner[ends] = False
            symbols[inner] = held.value[points]
            total += np.bincount(_contexts(symbols), minlength=len(total))
        arcs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(arcs), pa.array(total[arcs].astype(np.int64))], ["arc", "n"])
    return run


def automaton(arcs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 probability of each symbol in each state, a state being the last ORDER - 1 symbols.

    A state keeps discounted counts of the symbols seen in it; the mass taken from them goes along
    its failure arc, to the state without the oldest symbol. The weights on the failure arcs are
    multiplied out here, shortest states first, so that reading a symbol takes one step.
    """
    full = np.zeros(SYMBOLS ** ORDER)
    full[arcs] = counts
    full = full.reshape((SYMBOLS,) * ORDER)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        seen = full.sum(tuple(range(ORDER - order)))
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        kept = np.maximum(seen - _DISCOUNT, 0) + _DISCOUNT * kinds * chance
        chance = np.where(total > 0, kept / np.maximum(total, 1), np.broadcast_to(chance, seen.shape))
    return np.log10(chance).ravel().astype(np.float32)


class _Model(NamedTuple):
    """What scoring needs of the training texts, apart from the pairs and words that the shards count.

    Ranks number the common words by frequency from 1; 0 is the boundary before and after a text.
    """

    hashes: np.ndarray  # of the common words, sorted
    ranks: np.ndarray  # of these hashes
    counts: np.ndarray  # by rank
    tokens: int
    failure: float
    symbol_of: np.ndarray
    letters: np.ndarray
    top_gains: np.ndarray  # by rank of the context and of the word


class _Pairs(NamedTuple):
    """Every word and text end with what stands before it; rank -1 is a word that isn't common."""

    words: np.ndarray
    before: np.ndarray
    ranks: np.ndarray
    ranks_before: np.ndarray
    rows: np.ndarray


#: A pair on its way to its shard: how many times to count it, and the text of the block that asks for it.
_RECORD = np.dtype([("word", "<u8"), ("before", "<u8"), ("times", "<u4"), ("text", "<u4"), ("fallback", "<f4")])
#: What a text gains in a shard.
_ANSWER = np.dtype([("text", "<u4"), ("known", "<u4"), ("logs", "<f8"), ("gain", "<f4")])
_SENT = "shard int, block long, size long, data binary"


def _look_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray, missing: int) -> np.ndarray:
    """The value of each asked key; ``keys`` are sorted."""
    if not len(keys):
        return np.full(len(asked), missing, np.int64)
    places = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[places] == asked, values[places], missing)


def _pairs(text: pa.Array, hashes: np.ndarray, ranks: np.ndarray) -> _Pairs:
    found, rows = hash_words(*utf8(text), NOT_SPACE)
    rows = rows + np.arange(len(rows))
    inner = np.ones(rows[-1], bool)
    inner[rows[1:] - 1] = False
    words, rank = np.zeros(len(inner), np.uint64), np.zeros(len(inner), np.int64)
    words[inner], rank[inner] = found, _look_up(hashes, ranks, found, -1)
    return _Pairs(words, np.append(np.uint64(0), words[:-1]), rank, np.append(0, rank[:-1]), rows)


def _pair_hashes(records: np.ndarray) -> np.ndarray:
    return mix(mix(records["word"]) + records["before"])


def _dealt(records: np.ndarray, common: np.ndarray, block: int, shards: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Rows of ``_SENT``: pairs go by both words, but those that end in a rarer word go by that word."""
    order = np.argsort(records["word"])
    records, common = records[order], common[order]
    shard = (np.where(common, _pair_hashes(records), records["word"]) % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    records, bounds = records[order], np.searchsorted(shard[order], np.arange(shards + 1))
    for k in np.flatnonzero(np.diff(bounds)).tolist():
        part = records[bounds[k]:bounds[k + 1]]
        yield k, block, len(part), _packed(part)


def _packed(records: np.ndarray) -> bytes:
    """Compressed records, like bytes side by side."""
    columns = np.ascontiguousarray(records.view(np.uint8).reshape(-1, records.itemsize).T)
    return pa.compress(columns, "zstd", asbytes=True)


def _unpacked(size: int, data: bytes, kind: np.dtype) -> np.ndarray:
    columns = np.frombuffer(pa.decompress(data, size * kind.itemsize, "zstd"), np.uint8)
    return np.ascontiguousarray(columns.reshape(kind.itemsize, -1).T).view(kind).ravel()


def _sent(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                                      ["shard", "block", "size", "data"])


def _count_top_pairs(held: Broadcast, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(top * top, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                pairs = _pairs(part.column("text"), *held.value)
                both = (pairs.ranks >= 0) & (pairs.ranks_before >= 0)
                total += np.bincount(pairs.ranks_before[both] * top + pairs.ranks[both], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])
    return run


def _records(pairs: _Pairs, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that aren't both among the top words, and where they are."""
    places = np.flatnonzero((pairs.ranks < 0) | (pairs.ranks >= top) | (pairs.ranks_before < 0) | (pairs.ranks_before >= top))
    records = np.zeros(len(places), _RECORD)
    records["word"], records["before"] = pairs.words[places], pairs.before[places] >> np.uint64(16)
    return records, places


def _send_training(held: Broadcast, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _Model(*held.value)
        for batch in batches:
            for part in slices(batch, "text"):
                pairs = _pairs(part.column("text"), model.hashes, model.ranks)
                records, places = _records(pairs, len(model.top_gains))
                _, first, number = np.unique(_pair_hashes(records), return_index=True, return_counts=True)
                records = records[first]
                records["times"] = number
                yield _sent(list(_dealt(records, pairs.ranks[places[first]] >= 0, -1, shards)))
    return run


def _send_texts(held: Broadcast, shards: int):
    """What each block of texts can tell alone, as one row, and the pairs that it asks the shards for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, block = _Model(*held.value), TaskContext.get().partitionId() << 33
        top = len(model.top_gains)
        for batch in batches:
            for part in slices(batch, "text"):
                pairs = _pairs(part.column("text"), model.hashes, model.ranks)
                common, rare = pairs.ranks >= 0, pairs.ranks < 0
                counts = model.counts[pairs.ranks] * common
                score = np.zeros(len(counts))
                score[common] = _word_score(counts[common], model)
                inner = np.ones(len(counts), bool)
                inner[pairs.rows[1:] - 1] = False
                spelled = _spelled(list(compress(chain.from_iterable(_split(part.column("text"))), rare[inner].tolist())), model)
                score[rare] = spelled
                records, places = _records(pairs, top)
                frequent = np.ones(len(counts), bool)
                frequent[places] = False
                score[frequent] += model.top_gains[pairs.ranks_before[frequent], pairs.ranks[frequent]]
                texts = np.repeat(np.arange(part.num_rows), np.diff(pairs.rows))[places]
                records["text"], records["times"] = texts, part.column("learn").to_numpy(zero_copy_only=False)[texts]
                fallback = np.zeros(len(counts), np.float32)
                fallback[rare] = spelled
                records["fallback"] = fallback[places]
                told = pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(np.diff(pairs.rows)), pa.array(_sums(counts > 0, pairs.rows)),
                     pa.array(_sums(np.log10(counts + 1), pairs.rows)), pa.array(_sums(score, pairs.rows))],
                    ["row", "n_tokens", "known", "logs", "score"])
                with pa.BufferOutputStream() as out:
                    with pa.ipc.new_stream(out, told.schema) as writer:
                        writer.write_batch(told)
                    yield _sent([(block % shards, block, -1, out.getvalue().to_pybytes()),
                                 *_dealt(records, common[places], block, shards)])
                block += 1
    return run


def _word_score(counts: np.ndarray, model: _Model) -> np.ndarray:
    """log10 of a known word's probability and of the weight of the failure arc that it leaves as a context."""
    if not model.tokens:
        return np.full(len(counts), float(model.letters[0]))
    return np.log10((counts - _DISCOUNT) / model.tokens) + np.log10(PRIOR / (counts + PRIOR))


def _pair_gain(number: np.ndarray, counts: np.ndarray, tokens: int) -> np.ndarray:
    """log10 of how much likelier a word is after a context that it followed ``number`` times."""
    return np.log10(1 + number / (PRIOR * (np.maximum(counts, 1) - _DISCOUNT) / max(tokens, 1)))


def _spelled(words: list[bytes], model: _Model) -> np.ndarray:
    """log10 probability of each word as a new one."""
    if not words:
        return np.zeros(0)
    points, _ = code_points(*utf8(pa.array([b" ".join(words) + b" "], pa.binary()).cast(pa.string())))
    symbols = model.symbol_of[points]
    letters = model.letters[_contexts(symbols)] - np.log10(CODE_POINTS - SYMBOLS) * (symbols == _OTHER)
    return model.failure + _sums(letters, np.append(0, np.flatnonzero(symbols == _GAP) + 1))


def _answer(held: Broadcast):
    """Count the training pairs of a shard, and add up for every text what its pairs and rarer words gain."""
    def run(shard: pa.Table) -> pa.Table:
        model, rows, pairs, words = _Model(*held.value), [], [], []
        received = list(zip(*(shard.column(n).to_pylist() for n in ("block", "size", "data")), strict=True))
        for _, size, data in received:
            if size > 0:
                records = _unpacked(size, data, _RECORD)
                records = records[records["times"] > 0]
                pairs.append((_pair_hashes(records), records["times"]))
                words.append((records["word"], records["times"]))
        pairs, words = _summed(pairs), _summed(words)
        for block, size, data in received:
            if size < 0:
                rows.append((0, block, size, data))
            if size < 0 or block < 0:
                continue
            records = _unpacked(size, data, _RECORD)
            rank = _look_up(model.hashes, model.ranks, records["word"], -1)
            rare = (rank < 0) & (records["word"] != 0)
            counts = np.where(rare, _look_up(*words, records["word"], 0), model.counts[np.maximum(rank, 0)])
            gain = _pair_gain(_look_up(*pairs, _pair_hashes(records), 0), counts, model.tokens)
            known = rare & (counts > 0)
            gain[known] += _word_score(counts[known], model) - records["fallback"][known]
            texts, owner = np.unique(records["text"], return_inverse=True)
            sums = np.zeros(len(texts), _ANSWER)
            sums["text"], sums["gain"] = texts, np.bincount(owner, gain)
            sums["known"], sums["logs"] = np.bincount(owner, known), np.bincount(owner, np.log10(counts + 1) * known)
            rows.append((0, block, len(sums), _packed(sums)))
        return pa.Table.from_batches([_sent(rows)])
    return run


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of each one's numbers."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys, numbers = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(numbers[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)


def _gather(block: pa.Table) -> pa.Table:
    """The texts of a block with the sums over all shards."""
    sizes, data = block.column("size").to_pylist(), block.column("data").to_pylist()
    told = pa.ipc.open_stream(data[sizes.index(-1)]).read_all()
    known, logs, score = (told.column(n).to_numpy().copy() for n in ("known", "logs", "score"))
    for size, answer in zip(sizes, data, strict=True):
        if size >= 0:
            sums = _unpacked(size, answer, _ANSWER)
            known[sums["text"]] += sums["known"]
            logs[sums["text"]] += sums["logs"]
            score[sums["text"]] += sums["gain"]
    return pa.table([told.column("row"), told.column("n_tokens"), pa.array(known.astype(np.int64)), pa.array(logs), pa.array(score)],
                    ["row", "n_tokens", "n_known", "logs", "score"])


def _sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[rows[1:]] - total[rows[:-1]]


def language_model_scores(docs: DataFrame, training: DataFrame | Column, text_column: str = "text", *,
                          keep: Sequence[str] | None = None) -> DataFrame:
    """Log10 probabilities of every whole text after learning from all of ``training``.

    ``training`` is a table of texts, or a condition for the rows of ``docs`` to learn from; then
    their pairs travel only once.

    Returns ``row`` (the document's own columns as a struct, or those that ``keep`` names),
    ``n_tokens`` (words and one end), ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (add-one unigram model over tokens) and ``score``, the automaton's probability
    of the text. Its states are the words before: it has an arc for every pair of neighbours in
    training, text boundaries included. Other words take the failure arc to the state without
    context, which has an arc for every training word; a new word is spelled from there, character
    by character, with further failure arcs to shorter contexts. Probabilities are interpolated: in
    each context the words seen there count together with ``PRIOR`` words dealt as in the whole corpus.
    Characters beyond the most frequent share one symbol, and each of them costs the same.

    Only ``COMMON_WORDS`` word arcs, the arcs between ``TOP_WORDS`` and an automaton of fixed size
    are broadcast. All other pairs and words are counted in shards, which answer blocks of texts,
    so scores don't depend on how many are broadcast. Null and blank texts have only the end.
    Without training texts all tokens are unknown and all symbols equally likely.
    """
    context = docs.sparkSession.sparkContext
    learn = F.coalesce(training, F.lit(False)) if isinstance(training, Column) else F.lit(False)
    source = docs.where(learn) if isinstance(training, Column) else training
    apart, training = source is training, source.select(F.col(text_column).alias("text"))
    counts, texts = word_counts(training), training.count()
    size = counts.agg(F.sum("n"), F.count("*")).first()
    train_tokens, kinds = (size[0] or 0) + texts, size[1] + (texts > 0)

    letters = (counts.mapInArrow(_count_characters, "point long, n long").groupBy("point").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "point").limit(SYMBOLS - 2))
    symbol_of = np.full(CODE_POINTS, _OTHER, np.uint8)
    symbol_of[[ord(c) for c in _SPACES]] = _GAP
    for symbol, row in enumerate(letters.collect(), 1):
        symbol_of[row["point"]] = symbol
    symbol_of[ord("A"):ord("Z") + 1] = symbol_of[ord("a"):ord("z") + 1]
    arcs = (counts.mapInArrow(_count_arcs(context.broadcast(symbol_of)), "arc long, n long")
            .groupBy("arc").agg(F.sum("n").alias("n")).toPandas())
    failure = float(np.log10(_DISCOUNT * kinds / train_tokens)) if train_tokens else 0.0

    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    hashes = hash_words(*utf8(common.column("word").combine_chunks().cast(pa.string())), NOT_SPACE).hashes
    order = np.argsort(hashes)
    hashes, ranks, common_counts = hashes[order], order + 1, np.append(texts, common.column("n").to_numpy())
    top = min(TOP_WORDS, len(common_counts))
    inside = ranks < top
    frequent = (training.mapInArrow(_count_top_pairs(context.broadcast((hashes[inside], ranks[inside])), top), "pair long, n long")
                .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    top_pairs = np.zeros(top * top)
    top_pairs[frequent["pair"]] = frequent["n"]
    gains = _pair_gain(top_pairs.reshape(top, top), common_counts[:top], train_tokens).astype(np.float32)
    model = context.broadcast(tuple(_Model(hashes, ranks, common_counts, train_tokens, failure, symbol_of,
                                           automaton(arcs["arc"].to_numpy(), arcs["n"].to_numpy()), gains)))

    shards = 1 + train_tokens // SHARD_PAIRS
    row = F.struct(*(docs[f"`{c}`"] for c in (docs.columns if keep is None else keep))).alias("row")
    asked = docs.select(row, docs[f"`{text_column}`"].alias("text"), learn.alias("learn"))
    sent = asked.mapInArrow(_send_texts(model, shards), _SENT)
    if apart:
        sent = sent.union(training.mapInArrow(_send_training(model, shards), _SENT))
    answers = sent.groupBy("shard").applyInArrow(_answer(model), _SENT)
    result = StructType([StructField("row", asked.schema["row"].dataType),
                         *StructType.fromDDL("n_tokens long, n_known long, logs double, score double").fields])
    return answers.groupBy("block").applyInArrow(_gather, result).select(
        "row", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(train_tokens + kinds + 1))).alias("base_score"), "score")
