"""Language identification by prediction by partial matching (PPM).

For each language, a tree of byte contexts of up to three bytes is counted on
sample texts and then frozen.  The code length of a text in a language is the sum over its
bytes of -log2 of the byte's share in the longest context known, with an escape
for every longer context that was known but never had this byte next.  The
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_ORDER = 3
_START = b"\n\n\n"


def _grams(text: str) -> np.ndarray:
    """Every byte of the text with the three before it, as one number each; the byte itself is the lowest."""
    b = np.frombuffer(_START + text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted ``known`` would have each of ``wanted``, and whether it does."""
    at = np.searchsorted(known[:-1], wanted)
    return at, known[at] == wanted


@dataclass
class Level:
    """The contexts of one length that the samples have, and the bytes seen after them.

    ``costs`` has the bits of each of ``grams`` (a context and its next byte) in each language,
    ``escapes`` the bits that any other byte adds to its cost after the shorter context.
    """

    grams: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class ContextTrees:
    """Frozen trees: a ``Level`` for each length of context, the longest first."""

    languages: list[str]
    levels: list[Level]

    def code_lengths(self, text: str) -> np.ndarray:
        """The bits that the whole text takes in each language."""
        left, bits = np.sort(_grams(text)), np.zeros(len(self.languages))
        for order, level in zip(range(_ORDER, -1, -1), self.levels):
            at, known = _find(level.grams, left)
            bits += level.costs[at[known]].sum(axis=0, dtype=np.float64)
            left = left[~known]
            at, known = _find(level.contexts, left >> 8)
            bits += level.escapes[at[known]].sum(axis=0, dtype=np.float64)
            left = left & np.uint32((1 << 8 * order) - 1)
        return bits + 8.0 * len(left)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its probability if all languages are equally frequent."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def build(samples: dict[str, list[str]]) -> ContextTrees:
    """Count and freeze the trees of the sample texts of each language."""
    languages = sorted(samples)
    whole = [np.concatenate([np.empty(0, np.uint32), *map(_grams, samples[k])]) for k in languages]
    if not sum(map(len, whole)):
        return ContextTrees([], [])
    levels: list[Level] = []
    for order in range(_ORDER + 1):
        counted = [np.unique(g & np.uint32((1 << 8 * (order + 1)) - 1), return_counts=True) for g in whole]
        grams = np.unique(np.concatenate([g for g, _ in counted]))
        contexts, context = np.unique(grams >> 8, return_inverse=True)
        costs, escapes = np.empty((len(grams), len(languages)), np.float32), np.empty((len(contexts), len(languages)), np.float32)
        # The end of a gram was counted as a gram of the shorter context.
        shorter = levels[0].costs[_find(levels[0].grams, grams & np.uint32((1 << 8 * order) - 1))[0]] if levels else np.full_like(costs, 8)
        for k, (seen, count) in enumerate(counted):
            counts = np.zeros(len(grams))
            counts[np.searchsorted(grams, seen)] = count
            total, kinds = np.bincount(context, counts), np.bincount(context, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes[:, k] = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
                known = -np.log2(counts / (total + kinds)[context])
            costs[:, k] = np.where(counts > 0, known, escapes[context, k] + shorter[:, k])
        levels.insert(0, Level(grams, costs, contexts, escapes))
    return ContextTrees(languages, levels)


def fit(labelled: DataFrame, texts_per_language: int = 250) -> ContextTrees:
    """Trees from about ``texts_per_language`` whole texts of each ``lang``, picked by a hash of ``doc_id``.

    Rows with a NULL text or ``lang`` are left out.  Without rows the trees know no language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    share = {r["lang"]: texts_per_language / r["count"] for r in labelled.groupBy("lang").count().toLocalIterator()}
    if not share:
        return build({})
    limit = F.element_at(F.create_map(*(F.lit(x) for pair in share.items() for x in pair)), F.col("lang"))
    picked = labelled.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < limit * 1_000_000)
    samples: dict[str, list[str]] = {k: [] for k in share}
    for row in picked.select("lang", "text").limit(2 * texts_per_language * len(share)).toLocalIterator():
        samples[row["lang"]].append(row["text"])
    return build(samples)


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``row`` (a struct of the columns of ``docs``), ``lang_pred`` and ``score`` (0 to 1), from the whole text alone.

    A NULL text and one without letters are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            found = [shared.value.predict(t.as_py()) for t in part]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    return docs.select(F.struct("*").alias("row"), predict(F.col("text").cast("string")).alias("p")).select("row", "p.lang_pred", "p.score")
