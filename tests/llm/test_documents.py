"""Operators on documents against brute force, over small rows that the tests build. All text is made up."""

import hashlib
import os
import random
import zlib
from collections import Counter
from math import isclose, log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundrecon.llm import language_model, packing, text_duplicates
from fundrecon.llm.decontamination import benchmark_matches, decontaminated
from fundrecon.llm.language_id import SAMPLES, UNDETERMINED, labelled_samples, suffix_automaton, with_language
from fundrecon.llm.language_model import language_model_scores
from fundrecon.llm.packing import packed
from fundrecon.llm.text_duplicates import near_duplicates

ODD = [None, "", " \n\t ", "word", "ÄÖ ß", "a b", "x" * 70_000, "two  spaces \n and lines ", "<|endoftext|> é🙂", "a <|endoftext|><|endoftext|>  b<|endoftext|>"]


def sentence(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Unrelated texts, a group around one text whose members change ever more of it, copies, odd texts."""
    rng = random.Random(4)
    base = sentence(rng, 120)
    found = [" ".join(sentence(rng, rng.randint(1, 90))) for _ in range(60)]
    for changed in range(0, 22, 2):
        copy = list(base)
        for place in rng.sample(range(120), changed):
            copy[place] = "new" + str(rng.random())[2:8]
        found += [" ".join(copy)] * 2
    return found + ODD


def documents(spark, texts):
    rows = [(k, text, k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long")  # the last name clashes with a result


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("block", [512, 4])
def test_groups_are_those_of_all_pairs(spark, texts, block, monkeypatch):
    monkeypatch.setattr(text_duplicates, "BLOCK", block)
    sets = [shingles(text, 2) for text in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if x == high else x for x in component]
    found = {row["doc_id"]: row for row in near_duplicates(documents(spark, texts), shingle_words=2).collect()}
    assert [found[k]["component_id"] for k in range(len(texts))] == component
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(x) for x in sets]
    assert all(row["kept"] == (row["component_id"] == row["doc_id"]) for row in found.values())


def test_groups_of_no_documents(spark, texts):
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_passages_are_found_whole_and_only_there(spark, texts):
    item = texts[60]
    words = item.split()
    docs = documents(spark, [*texts, "before " + " ".join(words[30:50]).upper() + " after", " ".join(words[30:39])])
    items = spark.createDataFrame([(1, item), (2, "Word!"), (3, None), (4, "--")], "item_id long, text string")
    found = {row["row"]["doc_id"]: row for row in benchmark_matches(docs, items).collect()}
    passage, shorter = found[len(texts)], found[len(texts) + 1]
    assert [tuple(x) for x in passage["matches"]] == [("1", 1, 20)]
    assert (passage["n_words"], passage["n_hit"], shorter["n_hit"]) == (22, 20, 0)
    assert [tuple(x) for x in found[texts.index("word")]["matches"]] == [("2", 0, 1)]
    assert found[texts.index(None)]["n_words"] == 0
    clean = decontaminated(docs, items)
    assert clean.columns == docs.columns and {row["doc_id"] for row in clean.collect()} == {
        k for k, row in found.items() if not row["n_hit"]}
    assert decontaminated(docs, items.limit(0)).count() == docs.count()


@pytest.mark.parametrize(("common", "apart"), [(1 << 17, True), (3, True), (3, False)])
def test_scores_equal_a_plain_count_of_words_and_pairs(spark, texts, common, apart, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    monkeypatch.setattr(language_model, "TOP_WORDS", min(common, 40))
    monkeypatch.setattr(language_model, "SHARD_PAIRS", 500)
    docs = documents(spark, texts)
    found = language_model_scores(docs, docs.where("doc_id % 2 = 0") if apart else F.expr("doc_id % 2 = 0")).collect()
    tokens = {k: [*(text or "").encode().lower().split(), None] for k, text in enumerate(texts)}
    counts = Counter(x for k, row in tokens.items() if k % 2 == 0 for x in row)
    pairs = Counter(x for k, row in tokens.items() if k % 2 == 0 for x in zip([None, *row], row, strict=False))
    total, prior = sum(counts.values()), language_model.PRIOR
    assert len(found) == len(texts)
    for row in found:
        own = tokens[row["row"]["doc_id"]]
        expected = sum(log10((counts[x] + 1) / (total + len(counts) + 1)) for x in own)
        assert isclose(row["base_score"], expected, rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[x] > 0 for x in own), total)
        assert np.isfinite(row["score"]) and row["score"] < 0
        if row["n_known"] == len(own):
            expected = sum(log10((pairs[v, w] + prior * (counts[w] - 0.75) / total) / (counts[v] + prior))
                           for v, w in zip([None, *own], own, strict=False))
            assert isclose(row["score"], expected, rel_tol=1e-6)


def test_order_of_words_changes_the_score(spark):
    docs = spark.createDataFrame([(k, "the cat sat on a mat") for k in range(20)] + [(20, "mat a on sat cat the")],
                                 "doc_id long, text string")
    score = {row["row"]["doc_id"]: row["score"] for row in language_model_scores(docs, docs.where("doc_id < 20")).collect()}
    assert score[0] > score[20] + 0.5


def test_automaton_gives_probabilities():
    size = language_model.SYMBOLS ** language_model.ORDER
    arcs = np.random.default_rng(1).choice(size, 500, replace=False)
    chance = 10.0 ** language_model.automaton(arcs, np.arange(1, 501)).reshape(-1, language_model.SYMBOLS)
    assert np.allclose(chance.sum(1), 1, atol=1e-4)


def test_pieces_rebuild_every_document(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packed(documents(spark, texts).coalesce(1), f"{folder}/byte_bpe_50k.tiktoken", window=64).collect()
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for piece in sorted((x for x in pieces if x["doc_id"] == k), key=lambda x: x["start"]):
            part = ids[at:at + piece["length"]]
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += piece["length"]
        assert at == len(ids)
    filled = Counter()
    for piece in sorted(pieces, key=lambda x: (x["sequence_id"], x["offset"])):
        assert piece["offset"] == filled[piece["sequence_id"]]
        filled[piece["sequence_id"]] += piece["length"]
    assert sum(size < 64 for size in filled.values()) <= 4  # one for each task


def test_similar_documents_from_all_over_the_corpus_share_windows(spark):
    """Twelve subjects with words of their own; each document is in another partition than the one before."""
    rng = random.Random(6)
    subjects = [sentence(rng, 25) for _ in range(12)]
    common = sentence(rng, 5)
    docs = documents(spark, [" ".join(rng.choices(subjects[k % 12] + common, k=60)) for k in range(600)]).repartition(7)
    pieces = packed(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken").collect()
    windows = {}
    for piece in pieces:
        windows.setdefault(piece["sequence_id"], []).append(piece["doc_id"] % 12)
    alike = sum(max(Counter(x).values()) for x in windows.values())
    assert len(pieces) >= 600 and alike > 0.8 * len(pieces)


def test_neighbours_are_ranked_as_by_the_formula():
    rng = np.random.default_rng(7)
    texts = [rng.zipf(1.5, rng.integers(5, 60)) % 90 for _ in range(40)]
    shard = packing._Shard([packing._Tail((k, len(x)), x, *np.unique(x, return_counts=True)) for k, x in enumerate(texts)])
    free = rng.random(40) < 0.7
    mean = np.mean([len(x) for x in texts])
    for doc, own in enumerate(texts):
        scores = np.zeros(40)
        for term in set(own.tolist()):
            times = np.array([(x == term).sum() for x in texts])
            spread, sizes = (times > 0).sum(), np.array([len(x) for x in texts])
            scores += np.log1p((40 - spread + 0.5) / (spread + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * sizes / mean))
        ranked = list(shard.neighbours(doc, free))
        assert sorted(ranked) == np.flatnonzero(free).tolist() and (np.diff(scores[ranked]) < 1e-4).all()


def test_languages_of_held_out_texts(spark):
    words = {"xx": ["lorem", "ipsum", "dolor", "amet"], "yy": ["blar", "strun", "vekt", "ømpel"]}
    rng = random.Random(2)
    rows = [(k, " ".join(rng.choices(words[lang], k=12)), lang) for k, lang in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame([*rows, (80, None, "xx"), (81, "12 + 3", None), (82, "你好", None)],
                                 "doc_id long, text string, lang string")
    found = {row["row"]["doc_id"]: row for row in with_language(docs, docs.where("doc_id < 40")).collect()}
    assert all(found[k]["lang_pred"] == lang and found[k]["score"] > 0.9 for k, _, lang in rows)
    assert [found[k]["lang_pred"] for k in (80, 81)] == [UNDETERMINED] * 2 and found[82]["lang_pred"] in words
    assert with_language(docs, docs.limit(0)).where(F.col("lang_pred") != UNDETERMINED).count() == 0


def test_languages_of_every_script_and_foreign_texts(spark):
    """Made-up texts: each language strings together words of letters from its own part of a script."""
    rng = random.Random(3)
    scripts = {"han a": 0x4E00, "han b": 0x5600, "hangul": 0xAC00, "latin": ord("a")}
    words = {lang: ["".join(chr(first + rng.randrange(26 if lang == "latin" else 900)) for _ in range(3)) for _ in range(150)]
             for lang, first in scripts.items()}
    rows = [(k, "".join(rng.choices(words[lang], k=80)), lang) for k, lang in enumerate(sorted(scripts) * 50)]
    foreign = [(1000 + k, "".join(chr(0x0531 + rng.randrange(38)) for _ in range(60)), None) for k in range(4)]
    docs = spark.createDataFrame(rows + foreign, "doc_id long, text string, lang string")
    found = {row["row"]["doc_id"]: row for row in with_language(docs, docs.where("doc_id < 120")).collect()}
    assert [found[k]["lang_pred"] for k, _, _ in rows] == [lang for _, _, lang in rows]
    assert {k for k, row in found.items() if row["foreign"]} == {k for k, _, _ in foreign}


def test_automaton_reads_exactly_the_substrings():
    rng = random.Random(5)
    text = rng.choices(range(9), [9, 5, 3, 2, 1, 1, 1, 1, 1], k=400)
    base, owner, target = suffix_automaton(text, 12)
    held = {tuple(text[a:a + size]) for size in range(1, 7) for a in range(len(text) - size + 1)}
    for size in (1, 2, 3, 6):
        for asked in [rng.choices(range(12), k=size) for _ in range(300)] + [text[a:a + size] for a in range(300)]:
            state = 1
            for symbol in asked:
                slot = base[state] + symbol
                state = target[slot] if state and owner[slot] == state else 0
            assert (state > 0) == (tuple(asked) in held)


def test_copies_take_one_place_in_the_language_sample(spark):
    texts = [f"text {'abcdefgh'[k]}" for k in range(8)]
    docs = spark.createDataFrame([(text, "xx") for text in texts for _ in range(SAMPLES)], "text string, lang string")
    assert sorted(labelled_samples(docs)["xx"]) == texts


def test_hashes_are_those_of_the_whole_set(spark):
    """Equal words hash alike wherever a batch places them."""
    from fundrecon.llm.words import NOT_SPACE, hash_words
    text = ("alpha beta " * 150_000).encode()
    hashes, rows = hash_words(np.frombuffer(text, np.uint8), np.array([0, 11, len(text)]), NOT_SPACE)
    assert len(set(hashes.tolist())) == 2 and rows.tolist() == [0, 2, 300_000]
    assert hashlib.sha256(hashes[:2].tobytes()).digest() == hashlib.sha256(hashes[-2:].tobytes()).digest()
