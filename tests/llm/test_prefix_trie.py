"""The trie of conversations against brute force. All chat turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from fundrecon.llm import prefix_trie as module
from fundrecon.llm.prefix_trie import end_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"  # the last name clashes with a result


def expected(rows, turnless):
    talks = defaultdict(list, {k: [] for k in turnless if k is not None})
    for k, turn, role, text, _ in rows:
        if k is not None:
            talks[k].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for k in sorted(talks):
        path = tuple(turn[2:] for turn in sorted(talks[k]))
        ends[path].append(k)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(k)
    parents = {path[:-1] for path in members if path}
    result = set()
    for path, found in members.items():
        below = [other for other in members if other[:len(path)] == path]
        result.add((found[0], len(path), members[path[:-1]][0] if path else None, len(found),
                    sum(len(other) == len(path) + 1 for other in below), sum(other not in parents for other in below),
                    sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)))
    digests = {(members[path][0], len(path)): hashlib.sha256(",".join(map(str, found)).encode()).hexdigest()
               for path, found in ends.items()}
    return result, digests


@pytest.mark.parametrize("range_bits", [12, 1])
def test_nodes_and_ends_are_those_of_brute_force(spark, range_bits, monkeypatch):
    monkeypatch.setattr(module, "_RANGE_BITS", range_bits)
    rng = random.Random(11)
    rows = []
    for k in range(120):
        length = rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 30])
        turns = [("user" if n % 2 else None, "ü" * (1 if rng.random() < 0.9 else rng.randint(0, 3))) for n in range(length)]
        rows += [(k, n if n else None, *turn, "") for n, turn in enumerate(turns)]
    rows += rows[:3] + [(None, 1, "user", "nobody's", ""), (7, None, None, None, ""), (-5, 1, "user", "ab", ""), (-6, 1, "usera", "b", "")]
    rng.shuffle(rows)
    turnless = [500, 501, 3, None]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(k,) for k in turnless], "conv_id long"))
    nodes, digests = expected(rows, turnless)
    given = [tuple(row) for row in found.nodes.collect()]
    assert len(given) == len(nodes)
    assert set(given) == nodes
    assert {(row["node_conv_id"], row["depth"]): row["digest"] for row in end_digests(found.ends).collect()} == digests


def test_no_conversations(spark):
    found = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert found.nodes.collect() == found.ends.collect() == end_digests(found.ends).collect() == []
