"""Spans of text that match patterns, found with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind: string, start: int, end: int, score: double>"
#: Matches that are placed together.
BLOCK = 256


def pattern_spans(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None,
                  score: Callable[[Column, Column, Column], Column] | float = 1.0, hint: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of spans.

    Positions count code points, the end is exclusive. ``keep`` tells of a matched text whether it
    stays. ``score`` gives a number for the match, the text since the match before it and the text
    up to the next one. Where ``hint`` is given, only texts that contain it are searched.

    Matches are placed a block at a time, so the work grows with their number, not with its square.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    rated = score if callable(score) else lambda match, before, after: F.lit(float(score))
    none = F.array().cast(f"array<{SPAN}>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["before"])
        end = start + F.length(x["match"])
        span = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                                rated(x["match"], x["before"], x["after"]).cast("double").alias("score")))
        kept = span if keep is None else F.when(keep(x["match"]), span).otherwise(none)
        return F.struct(end.alias("at"), F.concat(done["spans"], kept).alias("spans"))

    def block_step(done: Column, block: Column) -> Column:
        placed = F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("spans")), step)
        return F.transform(F.array(placed), lambda x: F.struct(
            x["at"].alias("at"), F.array_append(done["blocks"], x["spans"]).alias("blocks")))[0]

    def blocks(matches: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(matches) - 1) / BLOCK).cast("int")),
                           lambda k: F.slice(matches, k * BLOCK + 1, BLOCK))

    matches = F.filter(F.arrays_zip(found.alias("match"), between.alias("before"), F.slice(between, 2, 1 << 30).alias("after")),
                       lambda x: x["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
    placed = F.transform(F.array(matches), lambda x: F.aggregate(blocks(x), start, block_step, lambda done: F.flatten(done["blocks"])))[0]
    some = text.rlike(pattern) if hint is None else text.contains(hint) & text.rlike(pattern)
    return F.when(some, placed).otherwise(none)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def joined(spans: Column) -> Column:
    """All spans as ``kind:start:end``, with commas between them."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with every span, in order of its start, replaced by its kind in brackets."""
    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        fresh = F.concat(done["text"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], fresh).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
