"""Secret and personal-data scans, vectors, conversations and web records. Every value here is made up for the test."""

import json
import re
import string
import time
import uuid
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundrecon.llm.chat import maximal_conversations
from fundrecon.llm.personal_data import personal_spans
from fundrecon.llm.secret_scan import KNOWN, LEAST_RATIO, labelled_strings, secret_spans, train
from fundrecon.llm.spans import joined, replaced
from fundrecon.llm.vector_duplicates import near_duplicate_vectors
from fundrecon.llm.web_archive import derived_records, warc_text


def found(spark, texts, spans):
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select(
        "k", spans.alias("spans"), "text").select("k", joined(F.col("spans")).alias("all"),
                                                  replaced(F.col("text"), F.col("spans")).alias("masked")).orderBy("k").collect()
    return [row["all"] for row in rows], [row["masked"] for row in rows]


def words(rng, number):
    """Long made-up words in which vowels and consonants take turns."""
    return ["".join(rng.choice(list("bdfglmnrst" if k % 2 else "aeiou")) for k in range(rng.integers(16, 24))) for _ in range(number)]


@pytest.fixture(scope="module")
def model(spark):
    corpus = " ".join([*words(np.random.default_rng(1), 2000), "internationalization communicationsofficer"])
    return train(labelled_strings(spark.createDataFrame([(corpus,), (corpus,), (None,), ("",)], "text string")))


def test_secrets(spark, model):
    # Invented credentials.
    texts = ["é Password: 'abcdefghijkl' and token=short", "AKIA" + "A1" * 7, None, "", "x" * 50_000,
             "0123456789abcdef0", "key q7Zx9Kf2Lw8Rt5Vb3Nm1Pc6Yd4 here", "internationalization of communications"]
    spans, masked = found(spark, texts, secret_spans(F.col("text"), model))
    assert spans == ["assign:2:25", "access:0:18", "", "", "", "hex:0:17", "random:4:30", ""]
    assert masked[0] == "é [assign]' and token=short" and masked[2] is None and masked[6] == "key [random] here"
    empty = train(spark.createDataFrame([], "value string, random boolean"))
    assert set(empty.ratios) == {0.0} and empty.least == LEAST_RATIO
    assert spark.createDataFrame([], "text string").select(secret_spans(F.col("text"), model)).collect() == []


def test_random_strings_are_told_from_identifiers(spark, model):
    # Invented keys, new to the model, and identifiers of words that it hasn't seen.
    rng = np.random.default_rng(9)
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits]
    keys = ["".join(rng.choice(list(rng.choice(alphabets)), rng.integers(20, 40))) for _ in range(300)]
    new = words(rng, 300)
    plain = [*new, *(f"{w[:6]}_{w[6:11]}_{w[11:]}" for w in new), *(f"/{w[:5]}/{w[5:]}/{n}" for n, w in enumerate(new)),
             *(w[:6] + w[6:].capitalize() for w in new), *(str(uuid.UUID(int=int(rng.integers(1 << 62)) << 60)) for _ in range(100)), "=" * 50, "ab" * 20]
    hits = []
    for texts in (keys, plain):
        rows = spark.createDataFrame([(f"see {t} here",) for t in texts], "text string").select(
            F.exists(secret_spans(F.col("text"), model), lambda x: x["kind"] == "random").alias("hit")).collect()
        hits.append(sum(row["hit"] for row in rows) / len(texts))
    assert hits[0] >= 0.95 and hits[1] <= 0.002


def python_spans(kind, pattern, text, keep=lambda match: True):
    return [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if keep(m)]


def luhn_valid(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_known_formats_equal_plain_patterns(spark, model):
    # Pieces of invented secrets and personal data, put together at random.
    rng = np.random.default_rng(4)
    pieces = ["password", "API_key", "token", ":", "=", " ", '"', "AKIA", "A1B2C3D4E5F6A7", "0123456789abcdef", "deadbeef", "é", "🙂", "x.y", "@", "a-b",
              ".org", ".", "1.2.3.4", "255", "4111 1111 1111 1111", "4111111111111112", "-", "+", "(030)", "12345678", "9", "\n", "mail"]
    texts = ["".join(rng.choice(pieces, rng.integers(1, 40))) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select(
        "k", joined(F.filter(secret_spans(F.col("text"), model), lambda x: x["kind"].isin(KNOWN))).alias("secret"),
        joined(F.filter(personal_spans(F.col("text")), lambda x: x["kind"].isin("email", "ip", "card", "phone"))).alias("personal"))
    got = {row["k"]: (row["secret"], row["personal"]) for row in rows.collect()}
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for k, text in enumerate(texts):
        secrets = [*python_spans("assign", assign, text, lambda m: len(m[2]) >= 12),
                   *python_spans("access", "AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 18),
                   *python_spans("hex", "[0-9a-f]+", text, lambda m: len(m[0]) >= 16)]
        secrets.sort(key=lambda x: int(x.split(":")[1]))
        digits = [*python_spans("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text),
                  *python_spans("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(x) <= 255 for x in m[0].split("."))),
                  *python_spans("card", r"[0-9]([\x20-]?[0-9])+", text, lambda m: 16 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn_valid(d)),
                  *python_spans("phone", r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15)]
        assert got[k] == (",".join(secrets), ",".join(digits)), text


def test_very_many_matches_in_one_text(spark):
    text = "ab@c.de, " * 200_000
    started = time.monotonic()
    spans = spark.createDataFrame([(text,)], "text string").select(personal_spans(F.col("text")).alias("s")).select(
        F.size("s"), F.element_at("s", -1)["start"]).first()
    assert tuple(spans) == (200_000, 9 * 199_999)
    assert time.monotonic() - started < 60


def test_personal_data(spark):
    # Invented people and numbers; card and account numbers only have valid check digits.
    texts = ["mail a.b@c-d.example.org_x@y.zz now", "1.2.3.4.5 and 300.1.1.1 and 001.2.3.255",
             "4111 1111-1111 1111, 4111111111111112", "+1 (555) 123-4567. +12", "IBAN GB82 WEST 1234 5698 7654 32.",
             "ssn 123-45-6789", "part 123-45-6789", None, "123-45-6789 is my SSN", "a" * 60_000 + "@", "x@a" + ".b" * 20_000]
    spans, _ = found(spark, texts, personal_spans(F.col("text")))
    assert spans == ["email:5:24,email:24:31", "ip:0:7,ip:28:39", "card:0:19", "phone:0:17", "iban:5:32",
                     "national_id:4:15", "", "", "national_id:0:11", "", "email:0:40003"]


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 8))
    vectors = [(centres[k % 6] + rng.standard_normal(8) * 0.2).tolist() for k in range(90)]
    vectors += [vectors[0]] * 3 + [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None], [1.0, 2.0]]
    rows = [(k, v, None if k == 5 else k % 2) for k, v in enumerate(vectors)]
    got = {row["vec_id"]: row for row in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    links, component = [0] * len(rows), list(range(len(rows)))
    usable = [k for k, v, label in rows if label is not None and v and len(v) == 8 and np.isfinite(v).all() and any(v)]
    for a in usable:
        for b in usable:
            x, y = np.array(vectors[a]), np.array(vectors[b])
            if a < b and a % 2 == b % 2 and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                links[a] += 1
                links[b] += 1
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert sum(links) > 50
    assert [got[k]["n_links"] for k in range(len(rows))] == links
    assert [got[k]["component_id"] for k in range(len(rows))] == component


def test_only_whole_conversations_stay(spark):
    # Invented conversations: 2 continues 1, 3 repeats 2, 4 only begins like them.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    rows = [(1, k, *x) for k, x in enumerate(talk[:2])] + [(c, k, *x) for c in (2, 3) for k, x in enumerate(talk)]
    rows += [(4, 0, "user", "hi"), (4, 1, None, None), (4, 1, None, None), (None, 0, "user", "lost")]
    talks = maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {row["conv_id"]: row for row in talks.collect()}
    assert {k: (row["n_turns"], row["n_copies"]) for k, row in got.items()} == {2: (3, 2), 4: (2, 1)}
    assert got[4]["text"] == "<|user|>\nhi<|end|>\n<|unknown|>\n<|end|>\n"


def test_web_records(spark):
    page = ("<html><head><title>A &amp; B</title><script>var x='<p>no</p>';</script></head><!-- <b>ad</b> -->"
            "<body><p>One <b>two</b></p><a href='/x?a=1&amp;b=2'>three</a><style>p{}</style> &lt;four</body>")
    rows = [(1, "http://a.example/", page), (2, None, None), (3, "http://b.example/", "<" * 50_000)]
    records = derived_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {(row["response"]["page_id"], row["warc_type"]): row for row in records.select("*", warc_text().alias("file")).collect()}
    about, text = got[1, "metadata"], got[1, "conversion"]
    assert json.loads(about["content"]) == {"title": "A & B", "links": ["/x?a=1&b=2"], "text_length": len(text["content"])}
    assert text["content"] == "One two\nthree <four" and about["refers_to"] == text["refers_to"] != text["record_id"]
    assert len(got) == 6 and got[2, "conversion"]["content"] == ""
    head, body = text["file"].split("\r\n\r\n", 1)
    assert re.search(r"Content-Length: (\d+)", head)[1] == str(len(body.removesuffix("\r\n\r\n").encode()))


def test_web_records_of_repeated_captures(spark):
    # Invented captures: one page twice, without and with an id, and one without anything.
    schema = "url string, html string, id string, sent map<string, string>, at timestamp, record_id string"  # the last name clashes
    at = datetime(2023, 5, 6, 7, 8, 9)
    rows = [("http://a.example/", "<p>x</p>", None, None, None, "old")] * 2 + [
        ("http://a.example/", "<p>x</p>", "urn:uuid:1", {"Server": "a\r\nb", "Via": None}, at, "old"), (None,) * 6]
    found = derived_records(spark.createDataFrame(rows, schema), record_id="id", headers="sent", date="at")
    got = found.select("*", warc_text().alias("file")).collect()
    assert len({row["record_id"] for row in got}) == len(got) == 8
    assert len({row["refers_to"] for row in got}) == 3
    dated = [row["file"] for row in got if row["refers_to"] == "urn:uuid:1"]
    assert all("\r\nWARC-Date: 2023-05-06T07:08:09Z\r\n" in file and "\r\nSource-Header: Server: a b\r\n" in file for file in dated)
    assert all(re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", row["file"]) for row in got)
    assert derived_records(spark.createDataFrame([], schema)).collect() == []
