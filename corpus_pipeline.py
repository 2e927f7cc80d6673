"""Clean a document collection and pack it into training sequences, stage by stage.

``STAGES`` lists ``(name, function)``.  Each function takes ``(spark, docs, folder)``
and returns the next stage's documents, with the columns of ``docs``; the last returns the pieces of
the packed sequences with their token ids.  ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import leaks, packing, quality, repeats, simhash
from cardflow.llm.common import stored
from cardflow.llm.queries import table, vocabulary
from cardflow.operators.joins import small_side


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on the labelled ones, rejects."""
    model = quality.fit(quality.with_labels(docs, table(spark, folder, "labels"), "quality"))
    return quality.classify(docs, model).where("predicted = 1").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document with the smallest id of each group of SimHash near-duplicates."""
    return simhash.keep_first(docs, stored(simhash.grouped(docs), "near-duplicates"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 35 and more words that occur elsewhere too; the documents stay, ``n_chars`` follows the text."""
    rest = [F.col(f"rest.{c}").alias(c) for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    return repeats.remove_repeats(docs).select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), *rest).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, also those without a ``doc_id`` and only those among rows that share one."""
    key = F.xxhash64("doc_id", "text")
    found = leaks.find_leaks(docs.select(key.alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    leaked = stored(found.select(F.col("doc_id").alias("leaked_key")).distinct(), "leaked")
    return docs.join(small_side(leaked), key == leaked["leaked_key"], "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("quality", reject_low_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
