"""Quality rules: boosted trees over statistics of a document.

Every document is measured once: words, symbols, repeated lines and repeated
three-word windows.  Trees are boosted on the statistics of labelled documents and flattened
into arrays of nodes, so a whole batch of documents walks down all trees at
once.  For some statistics the score can only fall as they rise: more
repetition never makes a document better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import small_side

from .common import mix, slices, word_hashes

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\x0b\x0c\r"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks")
# What the trees see: shares that do not depend on the length of the text, and
# the direction in which the score may move as they rise (0: either).
FEATURES = {
    "word_chars / n_words": 0,
    "n_symbols / word_chars": -1,
    "n_dup_lines / n_lines": -1,
    "n_repeat_words / n_words": -1,
    "n_words / n_lines": 0,
    "n_distinct_words / n_words": 0,
    "n_upper / word_chars": 0,
    "n_digits / word_chars": 0,
    "n_marks / word_chars": 0,
}


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a window of three words that occurs at least twice; ``words`` are their hashes."""
    if len(words) < 4:
        return 0
    windows = mix(mix(words[:-2]) + words[1:-1]) + words[2:]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    covered, again = np.zeros(len(words), bool), times[which] > 1
    for k in range(3):
        covered[k:len(words) - 2 + k] |= again
    return int(covered.sum())


def statistics(text: bytes | None) -> tuple[int, ...]:
    """The values of ``_COUNTS`` for a whole text in UTF-8; NULL and a text without words have no words and lines.

    Lines are those with a word, and a line counts as a repeated one from its second time on.
    """
    text = text or b""
    words = text.split()
    if not words:
        return (0,) * len(_COUNTS)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, digits = int(seen[65:91].sum()), int(seen[48:58].sum())
    # Bytes 128 to 191 continue a character that another byte began.
    characters = len(text) - int(seen[128:192].sum()) - int(seen[list(_SPACE)].sum())
    marks = int(seen[33:127].sum()) - upper - digits - int(seen[97:123].sum())
    return (
        len(words), characters, int(seen[list(SYMBOLS)].sum()), len(lines) - len(set(lines)), repeated_words(word_hashes(words)),
        len(lines), len(set(words)), upper, digits, marks,
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of the whole text of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            found = np.array([statistics(t) for t in b.column(1).to_pylist()], np.int64).reshape(-1, len(_COUNTS))
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, found.T)], names=["doc_id", *_COUNTS])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(run, ", ".join(f"{c} long" for c in ("doc_id", *_COUNTS)))


def features(measured: pd.DataFrame) -> np.ndarray:
    """The columns of ``FEATURES``, one row per document."""
    parts = [name.split(" / ") for name in FEATURES]
    return np.stack([measured[a].to_numpy(float) / np.maximum(measured[b].to_numpy(float), 1) for a, b in parts], axis=1)


@dataclass
class Forest:
    """All nodes of all trees in shared arrays.  A leaf has itself as both children; ``roots`` has the trees' first nodes."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of ``x``."""
        rows, at = np.arange(len(x))[:, None], np.tile(self.roots, (len(x), 1))
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-np.clip(self.base + self.value[at].sum(axis=1), -500, 500)))


class _Grower:
    """Grows trees on binned features by the gradients of the logistic loss."""

    def __init__(self, x: np.ndarray, directions: list[int], bins: int, depth: int, rate: float, least: float) -> None:
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in x.T]
        self.binned = np.stack([np.searchsorted(c, column) for c, column in zip(self.cuts, x.T)], axis=1)
        self.directions, self.depth, self.rate, self.least = directions, depth, rate, least
        self.nodes: list[list[float]] = []  # feature, threshold, left, right, value

    def _best_split(self, rows: np.ndarray, g: np.ndarray, h: np.ndarray, low: float, high: float) -> tuple[float, int, int, float, float]:
        """``gain, feature, bin, left value, right value`` of the best split that keeps to the directions."""
        whole = g[rows].sum() ** 2 / (h[rows].sum() + 1)
        best = (1e-6, -1, 0, 0.0, 0.0)
        for f, direction in enumerate(self.directions):
            b, size = self.binned[rows, f], len(self.cuts[f]) + 1
            gl, hl = (np.cumsum(np.bincount(b, part[rows], size))[:-1] for part in (g, h))
            gr, hr = g[rows].sum() - gl, h[rows].sum() - hl
            vl, vr = np.clip(-gl / (hl + 1), low, high), np.clip(-gr / (hr + 1), low, high)
            gain = gl ** 2 / (hl + 1) + gr ** 2 / (hr + 1) - whole
            gain[(hl < self.least) | (hr < self.least) | ((vr - vl) * direction < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), f, k, float(vl[k]), float(vr[k]))
        return best

    def grow(self, rows: np.ndarray, g: np.ndarray, h: np.ndarray, out: np.ndarray, depth: int = 0, low: float = -np.inf, high: float = np.inf) -> int:
        """Add the subtree of ``rows`` and its values to ``out``; gives its first node.

        Values stay between ``low`` and ``high``: below a split on a feature with a
        direction, neither side may cross the middle between the two.
        """
        own = len(self.nodes)
        self.nodes.append([0, 0.0, own, own, 0.0])
        gain, f, k, vl, vr = self._best_split(rows, g, h, low, high) if depth < self.depth else (0.0, -1, 0, 0.0, 0.0)
        if f < 0:
            value = self.rate * float(np.clip(-g[rows].sum() / (h[rows].sum() + 1), low, high))
            self.nodes[own][4] = value
            out[rows] += value
            return own
        left, middle = self.binned[rows, f] <= k, (vl + vr) / 2
        ranges = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[self.directions[f]]
        children = [self.grow(part, g, h, out, depth + 1, *r) for part, r in zip((rows[left], rows[~left]), ranges)]
        self.nodes[own][:4] = [f, float(self.cuts[f][k]), *children]
        return own


def boost(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, least: float = 2.0) -> Forest:
    """Boosted trees for labels ``y`` (0 or 1).  ``least`` is the weight that either side of a split must have.

    With one label only, or no rows, the forest has no splits and every document gets the share of label 1 (no rows: 1).
    """
    share = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 1 - 1e-6
    base, roots = float(np.log(share / (1 - share))), []
    grower, out = _Grower(x if len(x) else np.zeros((1, len(directions))), directions, bins, depth, rate, least), np.full(len(y), base)
    for _ in range(trees if len(np.unique(y)) > 1 else 0):
        p = 1 / (1 + np.exp(-out))
        roots.append(grower.grow(np.arange(len(y)), p - y, p * (1 - p), out))
    if not roots:
        roots, grower.nodes = [0], [[0, 0.0, 0, 0, 0.0]]
    feature, threshold, left, right, value = map(np.array, zip(*grower.nodes))
    return Forest(feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), depth, base)


def fit(measured: DataFrame, labels: DataFrame, column: str = "quality", sample_rows: int = 50_000) -> Forest:
    """Trees from the statistics of about ``sample_rows`` labelled documents, picked by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and the 0 or 1 of ``column``.  Documents with contradicting labels are left out.
    """
    one = labels.where(F.col(column).isNotNull()).groupBy("doc_id").agg(F.min(column).alias("label"), F.max(column).alias("most")).where("label = most")
    labelled = measured.join(small_side(one.select("doc_id", "label")), "doc_id")
    share = min(1.0, sample_rows / max(1, labelled.count()))
    picked = labelled.where(F.pmod(F.xxhash64(F.lit("rules"), "doc_id"), F.lit(1_000_000)) < F.lit(share * 1_000_000)).orderBy("doc_id", *_COUNTS)
    rows = picked.select("label", *_COUNTS).toPandas()
    return boost(features(rows), rows["label"].to_numpy(float), list(FEATURES.values()))


def judge(measured: DataFrame, forest: Forest, min_words: int = 50, max_repeated: int = 50, threshold: float = 0.3) -> DataFrame:
    """The rows of ``measured`` with ``base_failed``, the trees' ``score`` (0 to 1) and ``kept``.

    A document with fewer than ``min_words`` words, or with over ``max_repeated`` percent of them in
    repeated windows, fails at once; any other is kept if its score reaches ``threshold``.
    """
    shared = measured.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(shared.value.score(features(pd.DataFrame(dict(zip(_COUNTS, columns))))))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "score": score(*_COUNTS)}).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
