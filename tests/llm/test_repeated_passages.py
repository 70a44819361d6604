"""Removal of repeated passages against brute force. All text is made up."""

import random
import re

import pytest

from fundrecon.llm.repeated_passages import window_lengths, without_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"  # the last name clashes with a result


def expected(rows, window):
    words = [(k, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for k, text in rows]
    first = {}
    for k, found in sorted((w for w in words if w[0] is not None), key=lambda w: w[0]):
        for start in range(len(found) - window + 1):
            first.setdefault(tuple(found[start:start + window]), k)
    result = []
    for k, found in words:
        removed = set()
        for start in range(len(found) - window + 1):
            if k is not None and first[tuple(found[start:start + window])] < k:
                removed |= set(range(start, start + window))
        runs = [x for x in sorted(removed) if x - 1 not in removed]
        spans = [(x, next(n for n in range(1, len(found) + 1) if x + n not in removed)) for x in runs]
        result.append((k, len(found), len(removed), spans, " ".join(w for x, w in enumerate(found) if x not in removed)))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def rows():
    """Few different words, so that passages repeat by chance; copies, parts of copies, odd texts and ids."""
    rng = random.Random(7)

    def sentence(n):
        return [rng.choice(["a", "A", "bb", "ü", "x" * 50]) for _ in range(n)]

    passage = [str(rng.random()) for _ in range(60)]
    texts = [" ".join(sentence(rng.randint(0, 40))) for _ in range(80)]
    for _ in range(40):
        start = rng.randint(0, 40)
        texts.append("\n\t ".join(sentence(5) + passage[start:start + rng.randint(3, 60)] + sentence(3)))
    texts += [texts[90]] * 3 + [None, "", " \n ", "word", "y" * 70_000, " ".join(passage * 40)]
    found = list(enumerate(texts))
    rng.shuffle(found)
    return found + [found[5], (found[6][0], " ".join(passage)), (None, " ".join(passage)), (None, None), (-3, " ".join(passage[:20]))]


@pytest.mark.parametrize("window", [1, 4, 13, 30])
def test_words_removed_are_those_of_brute_force(spark, rows, window):
    docs = spark.createDataFrame([(*row, "") for row in rows], SCHEMA).repartition(3)
    found = without_repeated_passages(docs, window=window)
    assert found.columns == ["doc_id", "n_words", "n_removed", "removed", "text"]
    assert sorted(((k, n, m, [tuple(x) for x in spans], text) for k, n, m, spans, text in found.collect()), key=str) == expected(rows, window)


def test_lengths_at_most_double():
    assert window_lengths(13) == [7, 13]
    assert window_lengths(50) == [7, 13, 25, 50]
    assert window_lengths(3) == [3]


def test_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
