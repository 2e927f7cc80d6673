"""Hard negatives for contrastive training, scored by Kronecker-packed products.

Vectors of whole numbers are made non-negative by a bias, and the same component of
several candidates is laid side by side into fields of one wide integer.
One multiplication per component of the anchor then scores all of them, since the fields are
wide enough never to run into each other; the sums are cut apart again and the bias is taken off.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.sources.statements import spread_files

from .common import stored

_DOUBLE_BITS = 53  # whole numbers of so many bits are exact as doubles, which multiply fastest
_WIDE_FIELDS = 8  # fields of one integer where a double is too narrow
_LOWEST = -(1 << 63)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact inner product of each anchor with each row (whole numbers, results below 2^63)."""
    dim, (m, n) = anchors.shape[1], (len(anchors), len(rows))
    if not (dim and m and n):
        return np.zeros((m, n), np.int64)
    a, r = (max(1, int(np.abs(x).max())) for x in (anchors, rows))
    bits = (4 * dim * a * r).bit_length()
    kind, fields = (np.float64, _DOUBLE_BITS // bits) if bits <= _DOUBLE_BITS else (object, _WIDE_FIELDS)
    each = -(-n // fields)
    biased = np.zeros((each * fields, dim), kind)
    biased[:n] = rows.astype(kind) + r
    wide = sum(part * (1 << bits * k) for k, part in enumerate(biased.reshape(fields, each, dim)))
    sums = (anchors.astype(kind) + a) @ wide.T
    sums = sums.astype(np.int64) if kind is np.float64 else sums
    parts = [((sums >> bits * k) & ((1 << bits) - 1)) for k in range(fields)]
    # (x + a)(y + r) = xy + r x + a y + a r, summed over the components
    of_anchor = r * anchors.astype(object if kind is object else np.int64).sum(axis=1) + dim * a * r
    of_row = a * rows.astype(object if kind is object else np.int64).sum(axis=1)
    return (np.concatenate(parts, axis=1)[:, :n] - of_anchor[:, None] - of_row).astype(np.int64)


@dataclass
class Leaders:
    """The ``k`` best scores of each of ``m`` questions and the ids that have them.  Ids are offered in ascending order."""

    m: int
    k: int
    scores: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.scores, self.ids = np.full((self.m, self.k), _LOWEST), np.zeros((self.m, self.k), np.int64)

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Candidates ``ids`` for the questions from ``first`` on, where ``allowed``.  A tie never displaces a smaller id."""
        held = slice(first, first + len(scores))
        q, c = np.nonzero(allowed & (scores > self.scores[held, -1:]))
        if not len(q):
            return
        asked = np.unique(q)
        q = np.r_[np.repeat(asked, self.k), q]
        s, i = np.r_[self.scores[held][asked].ravel(), scores[q[len(asked) * self.k:], c]], np.r_[self.ids[held][asked].ravel(), ids[c]]
        order = np.lexsort((np.arange(len(s)), ~s, q))  # ~s falls as s rises and never overflows
        place = np.arange(len(s)) - np.searchsorted(q[order], q[order])
        best = order[place < self.k]
        self.scores[first + asked], self.ids[first + asked] = s[best].reshape(-1, self.k), i[best].reshape(-1, self.k)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``question, id, score`` of everything held."""
        q, k = np.nonzero(self.scores != _LOWEST)
        return q, self.ids[q, k], self.scores[q, k]


@dataclass
class Anchors:
    """One block of anchors of one length, with the scores of their positives (none: ``_LOWEST``)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray


def _share(scores: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of each score, rounded down, without leaving 64 bits."""
    return percent * (scores // 100) + percent * (scores % 100) // 100


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _search(rows: DataFrame, anchors: Anchors, k: int, wanted: Callable[..., Iterator[tuple[int, np.ndarray]]], at_once: int = 512) -> DataFrame:
    """``question, id, score``: the ``k`` best rows of each task for every question about an anchor.

    ``wanted`` gets a stretch of the anchors, the labels and ids of some rows and the scores, and gives the number of
    each question's kind with the mask of the rows that may answer it.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_anchors = shared.value
        kinds, m = all_anchors.positives.shape[1] or 1, len(all_anchors.ids)
        best = [Leaders(m, k) for _ in range(kinds)]
        for b in batches:
            for start in range(0, b.num_rows, 2048):
                part = b.slice(start, 2048)
                ids, labels, vectors = part.column(0).to_numpy(), part.column(1).to_numpy(), _vectors(part.column(2))
                for first in range(0, m, at_once):
                    some = Anchors(*(x[first:first + at_once] for x in (all_anchors.ids, all_anchors.labels, all_anchors.vectors, all_anchors.positives)))
                    scores = packed_products(some.vectors, vectors)
                    for kind, allowed in wanted(some, ids, labels, scores):
                        best[kind].offer(first, scores, ids, allowed)
        for kind, leaders in enumerate(best):
            q, i, s = leaders.found()
            yield pa.RecordBatch.from_arrays([pa.array(all_anchors.ids[q]), pa.array(np.full(len(q), kind)), pa.array(i), pa.array(s)], names=["anchor_id", "kind", "id", "score"])

    return rows.select("vec_id", "label", "v").mapInArrow(run, "anchor_id long, kind long, id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and kind over all tasks, numbered from 1."""
    best = Window.partitionBy("anchor_id", "kind").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _of_same_label(some: Anchors, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    yield 0, (some.labels[:, None] == labels) & (some.ids[:, None] != ids)


def mine(vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 3, scale: int = 256, band: tuple[int, int] = (50, 95),
         block_bytes: int = 32 << 20) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows of ``vectors``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Components x count as ``floor(scale * x)``, and a
    score is the inner product.  An anchor's positives are the ``positives`` best other rows of its label.  For
    each of them, the negatives are the best ``negatives`` rows of other labels whose score lies between the shares ``band`` (in
    percent) of the positive's score.  Ties go to the smaller ``vec_id``.

    Rows with a NULL id, label or vector take no part, nor do those with a NULL or not finite component or one so large that
    scores could leave the range of a long (2^28 for 64 components).  Vectors are compared with those of
    the same length.  Repeated rows all count as candidates; an id that repeats is one anchor, with its
    least label and vector.  An empty table gives an empty result.

    The anchors are sent to the tasks in blocks of at most ``block_bytes``.  Each
    block reads the rows twice, for positives and for negatives, and every task keeps
    only the best of its rows for each anchor.
    """
    spark, low, high = vectors.sparkSession, *band
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    largest = F.sqrt(F.lit(2.0 ** 62) / F.greatest(F.size("embedding"), F.lit(1)))
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * scale) < largest), F.lit(False)))
    given = vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable)
    rows = stored(given.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("v"), is_anchor.alias("asks")), "vectors")

    def of_other_labels(some: Anchors, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        other = some.labels[:, None] != labels
        for kind, score in enumerate(some.positives.T[:, :, None]):
            yield kind, other & (score != _LOWEST) & (scores >= -_share(-score, low)) & (scores <= _share(score, high))

    asking, out = rows.where("asks"), []
    for dim, count in asking.groupBy(F.size("v")).count().sort(F.size("v")).toLocalIterator():
        blocks = -(-count * max(dim, 1) * 8 // block_bytes)
        # In ascending order of the ids, so that a tie is settled by who came first.
        same = spread_files(rows.where(F.size("v") == dim)).sortWithinPartitions("vec_id")
        for k in range(blocks):
            block = asking.where((F.size("v") == dim) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k))
            block = block.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("q")).select("vec_id", "q.*").orderBy("vec_id").toArrow().combine_chunks()
            ids, labels = (block[c].to_numpy() for c in ("vec_id", "label"))
            own = Anchors(ids, labels, np.array(block["v"].to_pylist(), np.int64).reshape(len(ids), dim), np.empty((len(ids), 0), np.int64))
            near = stored(_ranked(_search(same, own, positives, _of_same_label), positives), "positives")
            own.positives = np.full((len(ids), positives), _LOWEST)
            for part in near.select("anchor_id", "rank", "score").toArrow().to_batches():
                own.positives[np.searchsorted(ids, part[0].to_numpy()), part[1].to_numpy() - 1] = part[2].to_numpy()
            far = _ranked(_search(same, own, negatives, of_other_labels), negatives)
            pairs = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("kind"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            out.append(stored(far.join(pairs, ["anchor_id", "kind"]).select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
            ), "negatives"))
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in out:
        empty = empty.unionByName(part)
    return empty
