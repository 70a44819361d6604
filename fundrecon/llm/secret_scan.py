"""Secrets in text: known formats, and strings that look random to character Markov models."""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrecon.llm.shared import saved
from fundrecon.llm.spans import SPAN, pattern_spans

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of the known formats, in the order that breaks ties between spans of equal start.
KNOWN = ["assign", "access", "hex"]
#: Strings the models judge. Those of fewer different characters are patterns, not secrets.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
LEAST_CHARACTERS = 8
#: The least log-likelihood ratio of a random string, and the share of ordinary strings that may exceed the one in use.
LEAST_RATIO, FALSE_ALARMS = 12.0, 0.001
#: The least ratio per character. Words that the corpus lacks add a little at every character, keys twice this.
LEAST_AVERAGE = 1.05
#: Generated strings of each sort; their number doesn't depend on the corpus.
GENERATED = 4000

_FIRST, _RANGE = ord("+"), ord("z") - ord("+") + 1


class RandomnessModel(NamedTuple):
    """``ratios``: for each pair of characters, how much likelier the second is after the first in
    random than in ordinary strings, as logarithm; ``least``: the sum from which a string is random."""

    ratios: list[float]
    least: float


def known_spans(text: Column) -> Column:
    """Assigned values, access keys and long hexadecimal strings."""
    return F.concat(
        pattern_spans(text, ASSIGNED, "assign", lambda match: F.length(F.regexp_extract(match, ASSIGNED, 1)) >= 12),
        pattern_spans(text, "AKIA[A-Z0-9]{14,}", "access", hint="AKIA"),
        pattern_spans(text, "[0-9a-f]{16,}", "hex"))


def _generated(docs: DataFrame) -> DataFrame:
    """Random keys of several alphabets, and UUIDs and numbers as ordinary strings."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    key = F.substring(F.base64(F.unhex(digest)), F.lit(1), (F.col("id") % 25 + 16).cast("int"))
    plain = F.translate(key, "+/", "xQ")
    uuid = F.concat_ws("-", *(F.substring(digest, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))))
    random = F.array(key, F.translate(key, "+/", "-_"), plain, F.lower(plain), F.upper(plain))
    ordinary = F.array(uuid, F.upper(uuid), F.translate(F.substring(digest, 1, 20), "abcdef", "314159"))
    rows = docs.sparkSession.range(GENERATED)
    return (rows.select(F.explode(random).alias("value"), F.lit(True).alias("random"))
            .union(rows.select(F.explode(ordinary), F.lit(False))))


def labelled_strings(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``value`` and ``random``: generated keys, and ordinary identifiers.

    Identifiers are the long words of the documents, each distinct one once: as they stand, in
    capitals, and put together the way programs, paths and file names do.
    """
    words = docs.select(F.explode(F.regexp_extract_all(
        F.coalesce(F.col(text_column), F.lit("")), F.lit(r"\b(?:[A-Za-z][a-z]{15,}|[A-Z]{16,})\b"), F.lit(0))).alias("w")).distinct()
    small = F.lower("w")
    a, b, c = F.substring(small, 1, 5), F.substring(small, 6, 6), F.substring(small, F.lit(12), F.length("w"))
    number = F.pmod(F.xxhash64("w"), F.lit(2100)).cast("string")
    shapes = F.array(F.col("w"), small, F.upper("w"), F.concat(a, F.initcap(b), F.initcap(c)), F.concat(F.initcap(a), F.initcap(b), number),
                     F.concat_ws("_", a, b, c), F.concat_ws("_", F.upper(a), F.upper(b), number), F.concat_ws("-", a, b, c, number),
                     F.concat_ws("/", F.lit(""), a, b, c))
    return words.select(F.explode(shapes).alias("value"), F.lit(False).alias("random")).union(_generated(docs))


def _pairs(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda k: F.substring(value, k, F.lit(2)))


def ratio(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a string of characters from ``+`` to ``z``: random against ordinary."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def step(done: Column, character: Column) -> Column:
        code = F.ascii(character) - _FIRST
        fresh = F.when(done["before"] >= 0, table[done["before"] * _RANGE + code]).otherwise(0.0)
        return F.struct(code.alias("before"), (done["total"] + fresh).alias("total"))

    start = F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("total"))
    return F.aggregate(F.split(value, ""), start, step, lambda done: done["total"])


def train(samples: DataFrame) -> RandomnessModel:
    """Fit the model to ``samples`` with ``value`` and ``random``.

    A character's chance depends on the one before it; all counts start at one. A fifth of the
    samples is kept aside: the ratio that ``FALSE_ALARMS`` of its ordinary strings exceed, or
    ``LEAST_RATIO`` if that is more, becomes the least one of a random string. The model has one
    number per pair of characters, whatever the samples' size.
    """
    samples = saved(samples.where(F.col("value").rlike("^[+-z]{2,}$")).withColumn("aside", F.pmod(F.xxhash64("value"), F.lit(5)) == 0))
    pairs = samples.where("not aside").select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    place = (F.ascii("pair") - _FIRST) * _RANGE + F.ascii(F.substring("pair", 2, 1)) - _FIRST
    seen = {kind: [1.0] * _RANGE ** 2 for kind in (True, False)}
    for row in pairs.groupBy("random", place.alias("place")).count().collect():
        seen[row["random"]][row["place"]] += row["count"]
    ratios = []
    for first in range(0, _RANGE ** 2, _RANGE):
        random, ordinary = (seen[kind][first:first + _RANGE] for kind in (True, False))
        ratios += [round(math.log(r / sum(random)) - math.log(o / sum(ordinary)), 4) for r, o in zip(random, ordinary, strict=True)]
    highest = samples.where("aside and not random").agg(
        F.percentile_approx(ratio(F.col("value"), ratios), 1 - FALSE_ALARMS, 10_000)).first()[0]
    return RandomnessModel(ratios, max(LEAST_RATIO, highest or 0.0))


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """All secrets of a text by start: those of known formats, and ``random`` strings beside them.

    A string is random if it reaches the model's least ratio and ``LEAST_AVERAGE`` per character.
    ``score`` holds the log-likelihood ratio of the whole string, case included.
    Null and empty texts have no secrets.
    """
    text = F.coalesce(text, F.lit(""))
    known = known_spans(text)
    guessed = pattern_spans(text, CANDIDATE, "random", lambda match: F.size(F.array_distinct(F.split(match, ""))) >= LEAST_CHARACTERS,
                            lambda match, before, after: ratio(match, model.ratios))
    guessed = F.filter(guessed, lambda x: x["score"] >= F.greatest(F.lit(model.least), LEAST_AVERAGE * (x["end"] - x["start"])))
    apart = F.filter(guessed, lambda x: ~F.exists(known, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    order = F.array(*map(F.lit, [*KNOWN, "random"]))
    ranked = F.transform(F.concat(known, F.when(F.size(guessed) > 0, apart).otherwise(guessed)), lambda x: F.struct(
        x["start"].alias("start"), F.array_position(order, x["kind"]).alias("rank"), x.alias("span")))
    return F.transform(F.array_sort(ranked), lambda x: x["span"]).cast(f"array<{SPAN}>")
