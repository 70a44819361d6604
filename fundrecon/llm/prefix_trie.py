"""The trie of all beginnings that conversations share, aggregated with SQL rollups."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundrecon.llm.shared import saved

#: Turns of a conversation that stand side by side in the columns of one block.
WIDTH = 8
#: Ids are put together in ranges of two to this power, so that no task holds all ids of a large group.
_RANGE_BITS = 12


class PrefixTrie(NamedTuple):
    """``nodes``: one row per distinct beginning; ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _slots(name: str) -> list[str]:
    return [f"{name}{k}" for k in range(1, WIDTH + 1)]


def _united(turns: list[Column], part: str, start: Column) -> Column:
    """The key of a beginning after these turns; missing turns change nothing."""
    for turn in turns:
        start = start.bitwiseXOR(F.coalesce(turn[part], F.lit(0).cast("long")))
    return start


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and ``WIDTH`` turns: their ids in columns, and the node they follow.

    A node's key is the union of hashes of its turns and their positions, 128 bits in ``a`` and ``b``.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    hashes = [F.xxhash64(F.lit(k), "depth", "role", "text").alias(name) for k, name in enumerate("ab")]
    numbered = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = numbered.select("*", F.row_number().over(order).alias("depth"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    rows = (numbered.select("conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"), *hashes)
            .select("conv_id", F.floor((F.col("depth") - 1) / WIDTH).alias("block"), F.pmod(F.col("depth") - 1, F.lit(WIDTH)).alias("slot"),
                    F.struct("a", "b", "bytes").alias("t"),
                    *(F.coalesce(F.bit_xor(name).over(so_far), F.lit(0)).alias(f"after_{name}") for name in "ab")))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            "conv_id", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("after_a"), F.lit(0).cast("long").alias("after_b")),
            allowMissingColumns=True)
    first = F.coalesce("slot", F.lit(0)) == 0
    return rows.groupBy("conv_id", "block").agg(
        *(F.max(F.when(first, F.col(f"after_{name}"))).alias(f"after_{name}") for name in "ab"),
        *(F.max(F.when(F.col("slot") == k, F.col("t"))).alias(name) for k, name in enumerate(_slots("t"))))


def _all_prefixes(blocks: DataFrame, totals: str) -> DataFrame:
    """Aggregate every beginning of every block together; ``totals`` are SQL aggregates."""
    columns = ", ".join(_slots("t"))
    grouped = blocks.sparkSession.sql(f"""
        SELECT block, after_a, after_b, {columns}, {WIDTH} - bit_count(grouping_id()) AS level, {totals}
        FROM {{blocks}} GROUP BY block, after_a, after_b, ROLLUP ({columns})""", blocks=blocks)
    turns = [F.col(name) for name in _slots("t")]
    last = F.get(F.array(*turns), F.col("level") - 1)
    keys = [_united(turns, part, F.col(f"after_{part}")).alias(part) for part in "ab"]
    others = grouped.columns[grouped.columns.index("level") + 1:]
    return (grouped.select((F.col("block") * WIDTH + F.col("level")).alias("depth"), "block", "level", last.alias("last"), *keys, *others)
            .where("last is not null or level = 0 and block = 0")
            .select("depth", "a", "b", *(F.col(part).bitwiseXOR(F.col("last")[part]).alias(f"parent_{part}") for part in "ab"),
                    F.coalesce("last.bytes", F.lit(0)).alias("bytes"), *others))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """``turns(conv_id, turn, role, text)`` to the trie of their beginnings.

    Every distinct sequence of first turns is a node, from the root without turns; conversations
    that begin with it are its members. ``conv_id`` (the smallest member) and ``depth`` (turns)
    name a node: its turns are the first ``depth`` of that conversation. Further columns of
    ``nodes``: ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree) and ``saved_bytes``, the text that its subtree would not repeat if each
    node's last text were stored once. ``ends`` has ``conv_id``, ``node_conv_id`` and ``depth``.

    Turns stand in columns, some at a time, and one rollup over these columns aggregates all
    beginnings together; later columns follow the node where the ones before end. Equal
    beginnings are merged before the shuffle, however many conversations share them.

    Turns are ordered by number (null first), role and text; repeated rows are turns of their own.
    A missing role or text is empty. Conversations without turns are known from ``conversations``
    (``conv_id``) and end at the root. Rows without a conversation id and further columns are ignored.
    """
    blocks = saved(_blocks(turns, conversations))
    nodes = saved(_all_prefixes(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = saved(nodes.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).select(
        "*", F.sum((F.col("n_convs") - 1) * F.col("bytes")).over(below).alias("own_saved"),
        F.sum((F.col("n_children") == 0).cast("long")).over(below).alias("own_leaves")))
    # The nodes named after a conversation lie below one another; other members of a node branch off further down.
    owned = nodes.groupBy("conv_id").agg(F.max("own_saved").alias("all_saved"), F.max("own_leaves").alias("all_leaves"))
    sums = _all_prefixes(blocks.join(owned, "conv_id", "left"), "sum(all_saved) AS members_saved, sum(all_leaves) AS members_leaves")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    result = (nodes.join(sums.select("a", "b", "members_saved", "members_leaves"), ["a", "b"]).join(owned, "conv_id")
              .join(parents, ["parent_a", "parent_b"], "left").select(
                  "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                  (F.col("members_leaves") - F.col("all_leaves") + F.col("own_leaves")).alias("n_leaves"),
                  (F.col("members_saved") - F.col("all_saved") + F.col("own_saved")).alias("saved_bytes")))
    keys = [_united([F.col(name) for name in _slots("t")], part, F.col(f"after_{part}")).alias(part) for part in "ab"]
    ends = (blocks.select("conv_id", "block", F.struct(*keys).alias("end")).groupBy("conv_id").agg(F.max_by("end", "block").alias("end"))
            .select("conv_id", "end.*").join(nodes.select("a", "b", F.col("conv_id").alias("node_conv_id"), "depth"), ["a", "b"])
            .select("conv_id", "node_conv_id", "depth"))
    return PrefixTrie(result, ends)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per run of equal (node_conv_id, depth), over its texts joined by commas."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv_id, depth, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if node != (conv_id, depth):
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(text.encode())
            else:
                digest.update(f",{text}".encode())
        yield _digests(done)
    yield _digests([(*node, digest.hexdigest())] if node else [])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"node_conv_id": pa.int64(), "depth": pa.int64(), "digest": pa.string()}
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds.values(), strict=True)], list(kinds))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the rising ids, joined by commas, of the conversations that end at each node.

    Ids are joined in ranges first and the ranges streamed through the digest, so a node at which
    very many conversations end needs no more memory than others.
    """
    ranges = ends.groupBy("node_conv_id", "depth", F.shiftright("conv_id", _RANGE_BITS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (ranges.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "part")
            .select("node_conv_id", "depth", "ids").mapInArrow(_digest, "node_conv_id long, depth long, digest string"))
