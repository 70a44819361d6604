"""Whole jobs over a folder of corpus tables, as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.chat import maximal_conversations
from fundrecon.llm.decontamination import benchmark_matches
from fundrecon.llm.language_id import with_language
from fundrecon.llm.language_model import language_model_scores
from fundrecon.llm.packing import packed
from fundrecon.llm.personal_data import personal_spans
from fundrecon.llm.prefix_trie import end_digests, prefix_trie
from fundrecon.llm.repeated_passages import without_repeated_passages
from fundrecon.llm.secret_scan import KNOWN, labelled_strings, secret_spans, train
from fundrecon.llm.shared import read_table
from fundrecon.llm.spans import count_kind, joined
from fundrecon.llm.text_duplicates import near_duplicates
from fundrecon.llm.vector_duplicates import near_duplicate_vectors
from fundrecon.llm.web_archive import derived_records
from fundrecon.llm.whitening import fit_whitening, fixed_point, whitened


def _share(parts: int) -> Column:
    """A fixed part of the documents, from 0 to ``parts`` - 1, by their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _digest(docs: DataFrame, spans: Column, kinds: list[str]) -> DataFrame:
    """Counts per kind, a digest of the spans of these kinds, and all spans as text."""
    found = docs.select("doc_id", spans.alias("found"))
    base = F.filter("found", lambda x: x["kind"].isin(kinds))
    return found.select("doc_id", *(count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in kinds),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, the Markov models trained on the same corpus."""
    docs = read_table(spark, folder, "documents")
    return _digest(docs, secret_spans(F.col("text"), train(labelled_strings(docs))), KNOWN)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is held out to measure accuracy."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _share(4) == 2
    labelled = docs.where(~held_out | F.col("doc_id").isNull())
    return (with_language(docs.select("doc_id", "text"), labelled).select("row.doc_id", "lang_pred", "score")
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, folder, "documents")
    return _digest(docs, personal_spans(F.col("text")), ["email", "ip", "card", "phone"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into windows of 1024 tokens."""
    return packed(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under models of the corpus; a seventh is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_share(7) == 2, F.lit(False))
    scores = language_model_scores(docs, ~held_out, keep=["doc_id"])
    return scores.select("row.doc_id", *scores.columns[1:]).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their two-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = benchmark_matches(read_table(spark, folder, "documents").select("doc_id", "text"),
                              read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training text of every conversation that no longer log contains."""
    return maximal_conversations(read_table(spark, folder, "conversations"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and text records of every archived page."""
    return derived_records(read_table(spark, folder, "pages")).select("response.page_id", "*").drop("response")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    found = without_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 directions in which embeddings differ most, scaled to unit variance."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("x")).where("x is not null")
    fitted = fit_whitening(rows, "x")
    shares = F.lit([float(v / fitted.total_variance) for v in fitted.variances] if fitted else []).cast("array<double>")
    return (whitened(rows, "x", fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count if fitted else 0).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, "place").alias("explained"),
                    F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning that conversations share, with a digest of the ids of those that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    digests = end_digests(ends).withColumnRenamed("node_conv_id", "conv_id")
    return nodes.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
