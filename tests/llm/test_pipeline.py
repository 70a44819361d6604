"""The whole corpus pipeline and its stages over small tables. All text and credentials are made up."""

import random

import pytest

import corpus_pipeline
from fundrecon.llm.shared import read_table

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "lang_pred string, text_a string, kept boolean, matches int")  # the last four clash with working names


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    item = prose(100, 15)
    texts = {1: prose(1), 2: prose(2), 3: prose(2), 4: prose(2) + " more", 5: prose(5) + " " + item + " " + prose(6),
             6: prose(7) + " password=Zx81kQ0pLm42 " + prose(8), 7: None, 8: "", 9: "12 + 3", 10: prose(9, 9000), None: prose(10)}
    rows = [(k, text, "xx" if k and k % 2 else None, None, len(text or ""), "old", "a", False, 1) for k, text in texts.items()]
    at = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = read_table(spark, folder, "documents")
    before, left = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == before.columns
        left.append({row["doc_id"] for row in docs.collect()})
    assert left == [{1, 2, 3, 4, 5, 6, 10, None}, {1, 2, 5, 6, 10, None}, {1, 2, 6, 10, None}, {1, 2, 6, 10, None}]
    old, new = ({row["doc_id"]: row for row in x.collect()} for x in (before, docs))
    assert new[6]["text"] == old[6]["text"].replace("password=Zx81kQ0pLm42", "[assign]")
    assert new[6]["n_chars"] == len(new[6]["text"]) and new[6]["lang"] == "xx"
    assert all(new[k]["text"] == old[k]["text"] and new[k]["lang_pred"] == "old" for k in (1, 2, 10, None))


def test_languages_mend_labels_and_reject_foreign_texts(spark):
    other = str.maketrans("abcdefghij", "klmnopqrst")
    rows = [(k, prose(k) if k % 2 else prose(k).translate(other), "odd" if k % 2 else "even") for k in range(40)]
    rows[7] = (7, prose(7, 600), "even")  # a wrong label; its excerpt is a small part of the text
    docs = spark.createDataFrame([*rows, (40, rows[1][1], None), (41, "你好世界" * 9, None)], "doc_id long, text string, lang string")
    found = {row["doc_id"]: row["lang"] for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert found == {k: "odd" if k % 2 else "even" for k in range(40)} | {40: "odd"}


def test_a_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {row["doc_id"] for row in pieces} == {1, 2, 6, 10, None}
    sizes = {row["doc_id"]: row["doc_tokens"] for row in pieces}
    for doc_id, size in sizes.items():
        assert sum(row["length"] for row in pieces if row["doc_id"] == doc_id) == size


def test_an_empty_corpus(spark, folder, tmp_path):
    read_table(spark, folder, "documents").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, folder, "benchmark").limit(0).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
