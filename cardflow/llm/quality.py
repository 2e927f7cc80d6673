"""Quality classifier: a linear support vector machine over naive Bayes scaled n-gram indicators."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import small_side

from .common import slices

_RUNS = re.compile(r"(.)\1+")
_LETTERS = re.compile(r"[^\W\d_]")
_CACHED_WORDS = 250_000
_LONG_WORD = 40  # characters; longer words are not kept, and their pairs of characters count too


def _shape(word: str) -> str:
    """The word's outline: A for capitals, a for other letters, 0 for digits, other characters as they are; runs count once."""
    outline = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return _RUNS.sub(r"\1", outline)


class Indicators:
    """The 64-bit hashes of a text's n-grams, each once: its words, and the pairs and triples of its words' outlines.

    A word that repeats the one before it has the outline ``=``.  Outlines are kept
    for the words seen last, since most words of a corpus are seen again.  Text without
    spaces is one long word that is never seen again, so long words also
    have an indicator for each pair of neighbouring characters.
    """

    def __init__(self) -> None:
        self._known: dict[str, tuple[int, int]] = {}

    def _look_up(self, word: str) -> tuple[int, int]:
        found = (
            xxhash.xxh3_64_intdigest(word.lower().encode("utf-8", "replace")),
            xxhash.xxh3_64_intdigest(_shape(word).encode("utf-8", "replace")),
        )
        if len(word) <= _LONG_WORD:
            if len(self._known) >= _CACHED_WORDS:
                self._known.clear()
            self._known[word] = found
        return found

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if not words:
            return np.empty(0, np.uint64)
        known = self._known
        pairs = np.array([known.get(w) or self._look_up(w) for w in words], np.uint64)
        shapes = pairs[:, 1].copy()
        shapes[1:][np.fromiter((a == b for a, b in pairwise(words)), bool, len(words) - 1)] = 61
        two = shapes[1:] * 31 + shapes[:-1]
        three = two[1:] * 31 + shapes[:-2]
        inner = {a + b for w in words if len(w) > _LONG_WORD for a, b in pairwise(w.lower())}
        inside = np.array([xxhash.xxh3_64_intdigest(x.encode("utf-8", "replace"), 1) for x in inner], np.uint64)
        return np.unique(np.concatenate([pairs[:, 0], inside, *(x ^ (x >> 29) for x in (shapes, two, three))]))


def _places(known: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Where the sorted hashes ``known`` have those of ``features`` that are among them."""
    at = np.searchsorted(known[:-1], features)
    return at[known[at] == features] if len(known) else at[:0]


@dataclass
class QualityModel:
    """``weights`` of the n-grams ``known`` (sorted hashes), and the slope and offset that turn a margin into a probability."""

    known: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[_places(self.known, features)].sum() / max(1.0, len(features)) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def dual_coordinate_descent(rows: list[np.ndarray], scaled: np.ndarray, y: np.ndarray, costs: np.ndarray, epochs: int = 12, seed: int = 7) -> np.ndarray:
    """Weights that minimise ``|w|^2 / 2 + sum(costs * hinge loss)``.

    Row i has the value ``scaled[f] / sqrt(number of features)`` at each feature f in ``rows[i]``.
    """
    w, alpha, rng = np.zeros(len(scaled)), np.zeros(len(rows)), np.random.default_rng(seed)
    values = [scaled[r] / max(1, len(r)) ** 0.5 for r in rows]
    norms = [float(v @ v) for v in values]
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            if norms[i]:
                step = np.clip(alpha[i] - (y[i] * (w[rows[i]] @ values[i]) - 1) / norms[i], 0, costs[i]) - alpha[i]
                if step:
                    alpha[i] += step
                    w[rows[i]] += step * y[i] * values[i]
    return w


def _probability(margins: np.ndarray, y: np.ndarray, weights: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the weighted margins (Newton steps with a small ridge)."""
    x, t, ab = np.c_[margins, np.ones(len(margins))], (y > 0).astype(float), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        ab -= np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (weights * (p - t)) + 0.1 * (ab - [1, 0]))
    return max(float(ab[0]), 1e-3), float(ab[1])


def _class_counts(labelled: DataFrame, known: np.ndarray) -> np.ndarray:
    """Documents with each n-gram of ``known``, by class (row 0: label 0), over all labelled rows; the last column counts documents.

    Every task adds up its own rows first, so the driver gets at most one row per n-gram.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, indicators = shared.value, Indicators()
        counts = np.zeros((2, len(known) + 1), np.int64)
        for b in slices(batches):
            for text, label in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                counts[label, _places(known, indicators(text))] += 1
                counts[label, -1] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], names=["f", "c0", "c1"])

    sums = labelled.select("text", "label").mapInArrow(run, "f long, c0 long, c1 long").groupBy("f").agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1"))
    counts, table = np.zeros((2, len(known) + 1)), sums.toArrow()
    counts[:, table.column("f").to_numpy()] = [table.column("c0").to_numpy(), table.column("c1").to_numpy()]
    return counts


def fit(labelled: DataFrame, rows_per_class: int = 3000, cost: float = 1.0) -> QualityModel:
    """Fit on rows ``(doc_id, text, label)`` with label 0 or 1; other labels and NULL texts are left out.

    The class log-count ratios are exact and count every row, for the n-grams of the
    fitted rows; no others can have a weight.  The support vector machine is
    fitted on about ``rows_per_class`` rows of each class (all, if fewer), picked by a hash of ``doc_id``;
    for the probabilities these rows weigh as much as all rows of their class.
    With rows of one class only, or none, the model gives every text that class's share.
    """
    labelled = labelled.where("label in (0, 1) and text is not null").select("doc_id", "text", F.col("label").cast("int").alias("label"))
    # Only the rows picked leave their tasks, so no task reads more texts than the machine is fitted on.
    total = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, rows_per_class / total.get(1, 1)).otherwise(rows_per_class / total.get(0, 1))
    few = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).orderBy("label", F.xxhash64("doc_id"), "doc_id", "text")
    rows, y, indicators = [], [], Indicators()
    for row in few.toLocalIterator():
        rows.append(indicators(row["text"]))
        y.append(2.0 * row["label"] - 1)
    y = np.array(y)
    if len(set(y)) < 2:
        return QualityModel(np.empty(0, np.uint64), np.empty(0), 1.0, 5.0 * y[0] if len(y) else 0.0)
    known = np.unique(np.concatenate(rows))
    rows = [_places(known, r) for r in rows]
    counts = _class_counts(labelled, known)
    n0, n1 = counts[:, -1]
    p1, p0 = ((counts[i, :-1] + 1) / (counts[i, :-1].sum() + len(known)) for i in (1, 0))
    ratio = np.log(p1 / p0)
    share = np.where(y > 0, (y > 0).mean(), (y < 0).mean())
    w = dual_coordinate_descent(rows, ratio, y, cost * 0.5 / share) * ratio
    model = QualityModel(known, w, 1.0, 0.0)
    margins = np.array([w[r].sum() / max(1, len(r)) ** 0.5 for r in rows])
    stands_for = np.where(y > 0, n1 / (y > 0).sum(), n0 / (y < 0).sum())
    model.slope, model.offset = _probability(margins, y, stands_for / stands_for.mean())
    return model


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``row`` (a struct of the columns of ``docs``), ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 if score >= threshold).

    Scores use whole texts and nothing but the text; a NULL or empty text gets the score of a text without n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indicators, m = Indicators(), shared.value
        for part in texts:
            yield pa.array([m.score(indicators(t.as_py())) for t in part], pa.float64())

    scored = docs.select(F.struct("*").alias("row"), score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def with_labels(docs: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """``doc_id, text, label`` of the documents that ``labels`` gives one definite value of ``column``.

    Labels that contradict each other for one ``doc_id`` are left out.
    """
    one = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(column).alias("label"), F.max(column).alias("most")
    ).where("label = most").select("doc_id", "label")
    return docs.select("doc_id", "text").join(small_side(one), "doc_id")
