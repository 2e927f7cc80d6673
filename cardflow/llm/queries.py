"""The corpus operators applied to a folder of Parquet tables.

Every function takes ``(spark, folder)``, reads whole tables and returns one row per
document, page, conversation, piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, cross_entropy, language, leaks, nearest, packing, quality, repeats, rules, simhash
from .common import stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out_by_id(parts: int, rest: int) -> F.Column:
    """True for the rows kept from training: the checksum of the id's text leaves ``rest``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == rest, F.lit(False))


def cross_entropy_difference(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document is like the ones labelled good than like the whole corpus."""
    return cross_entropy.score(table(spark, folder, "documents"), table(spark, folder, "labels").where("quality = 1"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is known."""
    docs, held_out = table(spark, folder, "documents"), held_out_by_id(4, 2)
    trees = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), trees).select("row.doc_id", "row.held_out", "lang_pred", "score")


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors, by inner product, of every hundredth vector."""
    return nearest.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out_by_id(5, 0))
    model = quality.fit(quality.with_labels(docs, labels, "quality"))
    return quality.classify(docs, model).select("row.doc_id", "score", "predicted").select("doc_id", held_out_by_id(5, 0).alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of every document and whether the rules learned from the labelled ones keep it."""
    measured = stored(rules.measure(table(spark, folder, "documents")), "statistics")
    judged = rules.judge(measured, rules.fit(measured, table(spark, folder, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash of four-word shingles and the group it belongs to (at most four different bits a link)."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses with the passages of 35 and more words that occur elsewhere, and the digest of the rest."""
    return repeats.remove_repeats(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the edits between the two."""
    return leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 tokens."""
    return packing.pack(table(spark, folder, "documents"), vocabulary(), with_ids=False)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document, by what is linked most in the corpus."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = stored(alignment.align(table(spark, folder, "documents"), vocabulary(), pieces, digest=True), "aligned")
    return alignment.score_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
