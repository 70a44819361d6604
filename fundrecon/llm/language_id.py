"""Language of a text by cross-parsing against labelled text of each language."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundrecon.llm.shared import annotated, utf8
from fundrecon.llm.symbols import CODE_POINTS, code_points, squeezed

#: Distinct labelled texts per language that it is learned from, and characters of each one's excerpt.
SAMPLES, EXCERPT = 80, 256
#: One sample in so many stays out of the reference text and tells how well the language's other texts parse.
HELD_BACK = 5
#: How many times the median rate of those a text may need before it counts as foreign, apart from some phrases
#: that any short text may need.
MARGIN, SPARE = 2.5, 4
#: Returned for texts without any letter.
UNDETERMINED = "und"

_GAP = 0
_STEPS = 128


class Automaton(NamedTuple):
    """Sparse transitions: state ``s`` reads symbol ``c`` if ``owner[base[s] + c]`` is ``s``."""

    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray


class Model(NamedTuple):
    """symbols: one per code point; limits: phrases per symbol that a text of each language needs at most."""

    languages: list[str]
    symbols: np.ndarray
    automata: list[Automaton]
    limits: np.ndarray


def suffix_automaton(text: list[int], width: int) -> Automaton:
    """The automaton that reads exactly the substrings of ``text``, from state 1; symbols are below ``width``."""
    moves: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(1)
        state = last
        while state and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
        last = new
    return _interleaved(moves, width)


def _interleaved(moves: list[dict[int, int]], width: int) -> Automaton:
    """Lay the states' rows over each other so that no two transitions share a slot.

    The fullest rows come first; states with one transition fill what is left.
    """
    base = np.zeros(len(moves), np.int32)
    owner = np.zeros(2 * (sum(map(len, moves)) + width), np.int32)
    target = np.zeros_like(owner)
    low = width
    for state in sorted((k for k, out in enumerate(moves) if len(out) > 1), key=lambda k: -len(moves[k])):
        symbols = np.fromiter(moves[state], np.int64)
        at = low
        while True:
            if at + 2 * width + _STEPS > len(owner):
                owner, target = (np.concatenate([x, np.zeros_like(x)]) for x in (owner, target))
            free = at + np.flatnonzero(owner[at:at + _STEPS] == 0)
            fits = free[(owner[free[:, None] - symbols[0] + symbols] == 0).all(1)]
            if len(fits):
                break
            if at == low and len(free) < _STEPS // 4:
                low += _STEPS
            at += _STEPS
        base[state] = fits[0] - symbols[0]
        owner[base[state] + symbols] = state
        target[base[state] + symbols] = list(moves[state].values())
    single = np.array([(k, *next(iter(out.items()))) for k, out in enumerate(moves) if len(out) == 1], np.int64).reshape(-1, 3)
    slots = width + np.flatnonzero(owner[width:] == 0)[:len(single)]
    base[single[:, 0]], owner[slots], target[slots] = slots - single[:, 1], single[:, 0], single[:, 2]
    end = np.flatnonzero(owner).max(initial=0) + width + 1
    return Automaton(base, owner[:end].copy(), target[:end].copy())


def train(samples: dict[str, list[str]]) -> Model:
    """Build one automaton per language from its labelled texts.

    Every letter that they hold is a symbol of its own, whatever its script. All others share one
    that no automaton reads.
    """
    languages = sorted(samples)
    letters = sorted({c for texts in samples.values() for text in texts for c in text.lower() if c.isalpha()})
    known = {c: k for k, c in enumerate(letters, 1)}
    other = len(letters) + 1
    symbols = np.zeros(CODE_POINTS, np.int32)
    for point in range(CODE_POINTS):
        if (c := chr(point)).isalpha():
            symbols[point] = known.get(c.lower(), other)
    automata = []
    for language in languages:
        joined = " ".join(text for k, text in enumerate(samples[language], 1) if k % HELD_BACK)
        text = symbols[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        automata.append(suffix_automaton(squeezed(text, np.array([0, len(text)]), _GAP)[0].tolist(), other + 1))
    model = Model(languages, symbols, automata, np.full(len(languages), np.inf))
    for column, language in enumerate(languages):
        if held := samples[language][HELD_BACK - 1::HELD_BACK]:
            counts, sizes = phrases(pa.array(held, pa.string()), model)
            model.limits[column] = MARGIN * np.median(counts[:, column] / np.maximum(sizes, 1))
    return model


def phrases(text: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text (row) needs in each language (column), and the symbols of each text.

    A phrase is the longest piece from the current place that the language's reference text
    contains. Texts are read in strips of equal length, all strips a symbol at a time.
    """
    points, rows = code_points(*utf8(text))
    symbols, rows = squeezed(model.symbols[points], rows, _GAP)
    sizes = np.diff(rows)
    strips = -(-sizes // _STEPS)
    first = np.concatenate([[0], np.cumsum(strips)])
    table = np.zeros(first[-1] * _STEPS, np.int32)
    table[np.arange(len(symbols)) + np.repeat(first[:-1] * _STEPS - rows[:-1], sizes)] = symbols
    lengths = np.full(first[-1], _STEPS)
    lengths[first[1:][sizes > 0] - 1] = (sizes[sizes > 0] - 1) % _STEPS + 1
    longest = np.argsort(-lengths, kind="stable")
    steps = np.ascontiguousarray(table.reshape(-1, _STEPS)[longest].T)
    reading = np.searchsorted(-lengths[longest], -np.arange(_STEPS), "left")
    counts, width = np.zeros((len(text), len(model.languages)), np.int64), model.symbols.max() + 1
    for column, (base, owner, target) in enumerate(model.automata):
        begin = slice(base[1], base[1] + width)
        fresh = np.where(owner[begin] == 1, target[begin], 1)
        state, ended = np.ones(first[-1], np.int32), np.ones(first[-1], np.int32)
        for step, number in zip(steps, reading.tolist(), strict=True):
            now, symbol = state[:number], step[:number]
            slot = base[now] + symbol
            reads = owner[slot] == now
            ended[:number] += ~reads
            state[:number] = np.where(reads, target[slot], fresh[symbol])
        total = np.zeros(first[-1] + 1, np.int64)
        total[longest + 1] = ended
        total = np.cumsum(total)
        counts[:, column] = total[first[1:]] - total[first[:-1]]
    return counts, sizes


def _judge(held: Broadcast):
    def describe(text: pa.Array) -> dict[str, pa.Array]:
        model = Model(*held.value)
        counts, sizes = phrases(text, model)
        best = counts.argmin(1)
        chance = np.exp((counts.min(1)[:, None] - counts).astype(float))
        points, rows = code_points(*utf8(text))
        letters = np.concatenate([[0], np.cumsum(model.symbols[points] != _GAP)])[rows]
        known = np.diff(letters) > 0
        names = np.array([*model.languages, UNDETERMINED], object)
        return {"lang_pred": pa.array(names[np.where(known, best, -1)], pa.string()),
                "score": pa.array(np.where(known, 1 / chance.sum(1), 0.0)),
                "foreign": pa.array(known & (counts.min(1) - SPARE > model.limits[best] * np.maximum(sizes, 1)))}
    return describe


def _first_by_hash(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What a task's rows can contribute to the samples: the distinct texts with the smallest hashes."""
    held = None
    for frame in frames:
        held = pd.concat([held, frame]).drop_duplicates(["language", "chosen"]).sort_values("chosen")
        held = held.groupby("language").head(SAMPLES)
    if held is not None:
        yield held


def labelled_samples(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> dict[str, list[str]]:
    """Excerpts of up to ``SAMPLES`` distinct texts for every language among the labels, chosen by hash.

    An excerpt is ``EXCERPT`` characters from a place that the hash also picks.
    """
    text, chosen = F.col(text_column), F.xxhash64(text_column)
    place = F.pmod(F.shiftright(chosen, 8), F.greatest(F.length(text) - EXCERPT, F.lit(1)))
    excerpts = (docs.where(text.rlike(r"\p{L}") & F.col(language_column).isNotNull())
                .select(F.col(language_column).alias("language"), chosen.alias("chosen"),
                        text.substr(place.cast("int") + 1, F.lit(EXCERPT)).alias("excerpt"))
                .mapInPandas(_first_by_hash, "language string, chosen long, excerpt string")
                .dropDuplicates(["language", "chosen"]))
    order = F.row_number().over(Window.partitionBy("language").orderBy("chosen", "excerpt"))
    samples: dict[str, list[str]] = {}
    for row in excerpts.withColumn("place", order).where(F.col("place") <= SAMPLES).orderBy("language", "place").collect():
        samples.setdefault(row["language"], []).append(row["excerpt"])
    return samples


def with_language(docs: DataFrame, labelled: DataFrame, text_column: str = "text",
                  language_column: str = "lang") -> DataFrame:
    """Predict the language of every whole text from ``labelled`` documents.

    Returns ``row`` (the document's own columns as a struct), ``lang_pred``, ``score`` and
    ``foreign``: the language whose reference text needs the fewest phrases to spell the text, how
    likely it is when every further phrase makes a language e times less likely, and whether even
    that language needs far more phrases than for its own labelled texts, so that the text is
    probably in none of those learned. Ties go to the language that sorts first.

    The reference text is a bounded sample: excerpts of ``EXCERPT`` characters of ``SAMPLES`` texts
    per language, of which every fifth only sets the limit for foreign texts. The broadcast automata
    take about 0.3 MB per language. Null texts and those without a letter are ``und`` with score 0
    and not foreign; so is everything if no labelled text has a letter. A language with fewer than
    ``HELD_BACK`` labelled texts sets no limit.
    """
    samples = labelled_samples(labelled, text_column, language_column) or {UNDETERMINED: [""]}
    model = docs.sparkSession.sparkContext.broadcast(tuple(train(samples)))
    return annotated(docs, text_column, "lang_pred string, score double, foreign boolean", _judge(model))
