"""A corpus from raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet and read again, and returns the
columns of the documents; the last returns the pieces of the training sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundrecon.llm.decontamination import decontaminated
from fundrecon.llm.language_id import UNDETERMINED, with_language
from fundrecon.llm.packing import packed
from fundrecon.llm.secret_scan import labelled_strings, secret_spans, train
from fundrecon.llm.shared import read_table, shared_folder
from fundrecon.llm.spans import replaced
from fundrecon.llm.text_duplicates import near_duplicates

#: How likely a predicted language must be to replace a document's label.
SURE_LANGUAGE = 0.999

def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter or in none of the labelled languages; mend the labels of the others.

    A missing label becomes the predicted language, and so does one that a prediction of
    ``SURE_LANGUAGE`` or more contradicts. The languages are learned from a sample of the same labels.
    """
    found = with_language(docs, docs).where((F.col("lang_pred") != UNDETERMINED) & ~F.col("foreign"))
    doubtful = F.col("row.lang").isNotNull() & (F.col("score") < SURE_LANGUAGE)
    lang = F.when(doubtful, F.col("row.lang")).otherwise(F.col("lang_pred"))
    return found.select(F.col("row").withField("lang", lang).alias("row")).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group that shares 0.8 of its five-word shingles.

    Rows that repeat an id stay or go together. Documents without an id can't be named as the
    copy of another and stay.
    """
    dropped = near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontaminated(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by its kind; documents stay."""
    spans = secret_spans(F.col("text"), train(labelled_strings(docs)))
    masked = docs.withColumn("text", replaced(F.col("text"), spans))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and pack the documents into windows of 1024 tokens."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("language", keep_known_languages), ("near_duplicates", keep_one_of_each_group),
          ("benchmarks", drop_benchmark_passages), ("secrets", mask_secrets), ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is written to the shared folder."""
    docs, at = read_table(spark, folder, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{at}/{name}")
        docs = spark.read.parquet(f"{at}/{name}")
    return docs
