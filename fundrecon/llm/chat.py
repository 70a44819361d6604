"""Logged conversations to training text, without the snapshots that longer logs contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundrecon.llm.shared import saved


def rendered(turns: Column) -> Column:
    """Turns as text: a line with the role, the message, and a mark where the turn ends."""
    return F.array_join(F.transform(turns, lambda x: F.concat(F.lit("<|"), x["role"], F.lit("|>\n"), x["text"], F.lit("<|end|>\n"))), "")


def maximal_conversations(messages: DataFrame) -> DataFrame:
    """``messages(conv_id, turn, role, text)`` to one row per conversation that no other one continues.

    A service that logs a conversation after every turn leaves snapshots, each the beginning of
    the next. A rolling hash over the turns names every beginning, so a conversation is dropped
    when its whole hash is the hash of a beginning elsewhere. Of equal conversations the one with
    the smallest id stays.

    Returns ``conv_id``, ``n_turns``, ``n_copies`` (logs with exactly these turns) and ``text``.
    Turns are ordered by number, then role and text; turns without a number come last and repeated
    rows count once. A missing role is written as ``unknown`` and a missing text as empty.
    Messages without a conversation id are ignored, and so are further columns.
    """
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = (messages.where("conv_id is not null").select("conv_id", turn.alias("x"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_set("x")).alias("turns")))

    def longer(hashes: Column, x: Column) -> Column:
        before = F.coalesce(F.try_element_at(hashes, F.lit(-1)), F.lit(""))
        role = F.concat(F.length(x["role"]).cast("string"), F.lit(":"), x["role"])
        return F.concat(hashes, F.array(F.sha2(F.concat(before, role, x["text"]), 256)))

    hashes = F.aggregate("turns", F.array().cast("array<string>"), longer)
    talks = saved(talks.select("conv_id", "turns", hashes.alias("hashes")).select(
        "conv_id", "turns", F.element_at("hashes", -1).alias("whole"), F.slice("hashes", 1, F.size("hashes") - 1).alias("beginnings")))
    stay = talks.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    beginnings = talks.select(F.explode("beginnings").alias("whole")).distinct()
    stay = stay.join(beginnings, "whole", "left_anti").select("conv_id", "n_copies")
    return talks.join(stay, "conv_id").select("conv_id", F.size("turns").cast("long").alias("n_turns"), "n_copies",
                                              rendered(F.col("turns")).alias("text"))
