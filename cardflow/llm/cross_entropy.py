"""Cross-entropy difference: how much better a target language model predicts a text than a background model.

Both are interpolated word bigram models with one vocabulary, every word of the
corpus.  Their n-gram counts grow with the corpus and stay distributed:

1. Documents are dealt into chunks of bounded size.  Each chunk counts its own
   n-grams, so a frequent n-gram is sent once a chunk and not once an occurrence.
2. The n-grams are dealt into as many ranges as there are chunks.  A range adds up the
   counts of all chunks and answers each one with the totals it asked about.
3. Each chunk scores its documents with the totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import small_side

from .common import mix, slices, word_hashes


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").split()


def _grams(texts: list[str | None], ranges: int) -> tuple[np.ndarray, ...]:
    """``doc, word, grams, place`` of a chunk.

    Every text is a start mark and its words: ``doc`` has the text of each of these, ``word`` the
    positions of the words.  ``grams`` are all words and word pairs in order, and ``place``
    finds there first each mark and word, then the pair that ends at each word.

    An n-gram is its range, in the upper half, and a 32-bit hash within the range.  Ranges grow in number and
    not in size, so at every size of corpus about one n-gram in 3,000 shares its counts with another one.
    """
    hashes = [word_hashes([b"", *_words(t)]) for t in texts]
    h, doc = np.concatenate(hashes), np.repeat(np.arange(len(hashes)), [len(x) for x in hashes])
    word = np.flatnonzero(np.r_[False, doc[1:] == doc[:-1]])
    hashed, half = np.r_[h, mix(h[word - 1] * np.uint64(31) + h[word])], np.uint64(32)
    part = (hashed >> half) * np.uint64(ranges) >> half
    grams, place = np.unique(part << half | hashed & np.uint64(0xFFFFFFFF), return_inverse=True)
    return doc, word, grams, place


def _lists(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """``values`` cut at ``starts`` (the first is 0)."""
    return pa.ListArray.from_arrays(pa.array(np.r_[starts, len(values)].astype(np.int32)), pa.array(values))


def _sizes(docs: DataFrame) -> tuple[int, int, int]:
    """Characters, words and words in target documents of all ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(3, np.int64)
        for b in slices(batches):
            for text, target in zip(b.column("text").to_pylist(), b.column("in_target").to_pylist()):
                n = len(_words(text))
                sums += len(text or ""), n, n * target
        yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in sums], names=["chars", "words", "target"])

    found = docs.select("text", "in_target").mapInArrow(run, "chars long, words long, target long").agg(F.sum("chars"), F.sum("words"), F.sum("target")).first()
    return tuple(x or 0 for x in found)


def _totals(docs: DataFrame, ranges: int) -> DataFrame:
    """``chunk, part, target, every``: the counts of each chunk's n-grams over all chunks, in target documents and in all.

    The lists follow the sorted n-grams of the chunk, cut into ``part``s at the borders of the ranges.
    """

    def ask(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        doc, word, grams, place = _grams(rows.column("text").to_pylist(), ranges)
        target = rows.column("in_target").to_numpy()[doc]
        part = (grams >> np.uint64(32)).astype(np.int32)
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        counts = np.bincount(place, np.r_[target, target[word]]), np.bincount(place)
        return pa.table({
            "chunk": pa.array(np.full(len(starts), key[0].as_py()), pa.int32()), "part": pa.array(part[starts]),
            "grams": _lists(starts, grams.astype(np.uint32).view(np.int32)), "target": _lists(starts, counts[0].astype(np.int32)), "every": _lists(starts, counts[1].astype(np.int32)),
        })

    def answer(asked: pa.Table) -> pa.Table:
        asked = asked.combine_chunks()
        grams, target, every = (asked.column(c).combine_chunks() for c in ("grams", "target", "every"))
        starts = np.r_[0, np.cumsum(grams.value_lengths().to_numpy())[:-1]]
        _, place = np.unique(grams.flatten().to_numpy(), return_inverse=True)
        sums = (np.bincount(place, x.flatten().to_numpy())[place].astype(np.float32) for x in (target, every))
        return pa.table([asked.column("chunk"), asked.column("part"), *(_lists(starts, s) for s in sums)], names=["chunk", "part", "target", "every"])

    asked = docs.groupBy("chunk").applyInArrow(ask, "chunk int, part int, grams array<int>, target array<int>, every array<int>")
    return asked.groupBy("part").applyInArrow(answer, "chunk int, part int, target array<float>, every array<float>")


def score(docs: DataFrame, target_ids: DataFrame, weight: float = 4.0, novel: float = 0.05, chunk_chars: int = 8_000_000) -> DataFrame:
    """``doc_id, n_words, target_bits, background_bits, score`` for every document.

    The target model counts the documents whose ``doc_id`` is in ``target_ids``, the background model all of ``docs``.
    A target document is scored without its own n-grams in the target model, as any other document is.
    A word's probability after another one counts like ``weight`` more occurrences of the first, spread
    as words are in general; ``novel`` is the share of the target model's words that go by the background.
    The bits are means over the words of the whole text.  ``score`` is target minus background: the lower,
    the more the text is like the target documents.  A text that is NULL or has no words has zeros, repeated rows count each
    time, and an empty table gives an empty result.
    """
    ids = small_side(target_ids.where("doc_id is not null").select("doc_id").distinct().withColumn("found", F.lit(True)))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(ids, "doc_id", "left")
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("found").isNotNull().cast("int").alias("in_target"))
    chars, all_words, target_words = _sizes(rows)
    chunks = chars // chunk_chars + 1
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))
    prior = novel * target_words + 1

    def rate(texts: pa.Table, totals: pa.Table) -> pa.Table:
        doc, word, grams, place = _grams(texts.column("text").to_pylist(), chunks)
        totals = totals.sort_by("part").combine_chunks()
        target, every = (totals.column(c).combine_chunks().flatten().to_numpy().astype(np.float64)[place] for c in ("target", "every"))
        in_target = texts.column("in_target").to_numpy()
        holder = np.r_[doc, doc[word]]
        own = np.flatnonzero(in_target[holder])
        _, same, times = np.unique(holder[own] * len(grams) + place[own], return_inverse=True, return_counts=True)
        target[own] -= times[same]
        general = every[word] / max(1, all_words)
        n = np.bincount(doc[word], minlength=len(texts))
        others = target_words - (n * in_target)[doc[word]]
        bits = []
        for counts, alone in ((target, (target[word] + prior * general) / (others + prior)), (every, general)):
            lost = -np.log2((counts[len(doc):] + weight * alone) / (counts[word - 1] + weight))
            bits.append(np.bincount(doc[word], lost, len(texts)) / np.maximum(n, 1))
        return pa.table([texts.column("doc_id"), pa.array(n), pa.array(bits[0]), pa.array(bits[1]), pa.array(bits[0] - bits[1])],
                        names=["doc_id", "n_words", "target_bits", "background_bits", "score"])

    return chunked.groupBy("chunk").cogroup(_totals(chunked, chunks).groupBy("chunk")).applyInArrow(
        rate, "doc_id long, n_words long, target_bits double, background_bits double, score double")
