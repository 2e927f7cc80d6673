"""Exact top-k inner-product search with ball trees.

All vectors share the top of one tree, which cuts space into regions; a region with many rows is several
shards.  A task builds the ball tree of one shard and answers queries from it by branch and bound: it
opens nodes in the order of their upper bound of the inner product and stops at the query's current k-th
score.  A query first searches the most promising shard.  With the k-th score found there it
goes on to those shards only whose region can hold a better row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import slices, stored

_LEAF = 64
# Components in the sample whose medians cut space into regions: 16 MB, however large the table is.
SAMPLE_COMPONENTS = 1 << 21
_EXACT = 2.0**53  # whole numbers below it are exact as doubles


def upper_bounds(q: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """What the inner product of ``q`` with any point of each ball can reach, rounding errors included."""
    length, value = float(np.sqrt(q @ q)), centres @ q
    value = value + length * radii
    return value + 1e-9 * (np.abs(value) + length * (radii + np.sqrt((centres**2).sum(axis=1)))) + 1e-6


class Regions:
    """Space cut in half again and again at the medians of ``sample``, until a region has ``leaf_rows`` of its rows or fewer."""

    def __init__(self, sample: np.ndarray, leaf_rows: int) -> None:
        self._cuts: list[tuple[int, float, int, int]] = []
        self.centres: list[np.ndarray] = []
        self._root = self._add(sample, leaf_rows)

    def _add(self, v: np.ndarray, leaf_rows: int) -> int:
        """Number of the cut through ``v``, or minus one minus the number of its region."""
        widths = np.ptp(v, axis=0) if len(v) > leaf_rows else np.zeros(0)
        if not widths.any():
            self.centres.append(v.mean(axis=0) if len(v) else np.zeros(v.shape[1]))
            return -len(self.centres)
        axis = int(widths.argmax())
        x = v[:, axis]
        at, own = min(float(np.median(x)), float(x[x < x.max()].max())), len(self._cuts)
        self._cuts.append((axis, at, 0, 0))
        self._cuts[own] = axis, at, self._add(v[x <= at], leaf_rows), self._add(v[x > at], leaf_rows)
        return own

    def place(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The region of each vector, and its distance from the region's centre."""
        node = np.full(len(v), self._root)
        axes, ats, low, high = (np.array(c) for c in zip(*self._cuts or [(0, 0.0, 0, 0)]))
        while len(rows := np.flatnonzero(node >= 0)):
            cut = node[rows]
            node[rows] = np.where(v[rows, axes[cut]] <= ats[cut], low[cut], high[cut])
        region = -node - 1
        return region, np.sqrt(((v - np.array(self.centres)[region]) ** 2).sum(axis=1))


class Balls:
    """The regions of vectors of one length that hold rows, as balls, with the numbers of their shards."""

    def __init__(self, centres: np.ndarray, radii: np.ndarray, first: np.ndarray, parts: np.ndarray) -> None:
        self._centres, self._radii, self._first, self._parts = centres, radii, first, parts

    def home(self, query_id: int, q: np.ndarray) -> int:
        """The shard to search first."""
        best = int(upper_bounds(q, self._centres, self._radii).argmax())
        return int(self._first[best] + query_id % self._parts[best])

    def others(self, query_id: int, q: np.ndarray, least: float) -> list[int]:
        """All other shards that can hold a score of ``least`` and more."""
        open_ = ~(upper_bounds(q, self._centres, self._radii) < least)
        home = self.home(query_id, q)
        return [s for f, n in zip(self._first[open_].tolist(), self._parts[open_].tolist()) for s in range(f, f + n) if s != home]


class BallTree:
    """A tree of balls around ``vectors`` (whole numbers as doubles) with ids ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors, self._nodes = ids, vectors, []
        self._largest = float(np.abs(vectors).max(initial=0))
        self._add(np.arange(len(ids)))
        self._centres, self._radii = np.array([n[0] for n in self._nodes]), np.array([n[1] for n in self._nodes])

    def _add(self, rows: np.ndarray) -> int:
        """Add the node of ``rows``, cut in half along the widest dimension unless it is a leaf; gives its number."""
        own, v = len(self._nodes), self._vectors[rows]
        centre = v.mean(axis=0) if len(rows) else np.zeros(v.shape[1])
        self._nodes.append([centre, float(np.sqrt(((v - centre) ** 2).sum(axis=1)).max(initial=0)), rows, None])
        if len(rows) > _LEAF and v.shape[1]:
            order = np.argpartition(v[:, np.ptp(v, axis=0).argmax()], len(rows) // 2)
            self._nodes[own][2:] = None, [self._add(rows[part]) for part in np.array_split(order, 2)]
        return own

    def search(self, query_id: int, q: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """``(score, -id)`` of the k best rows with a score of ``least`` and more; ties go to the smaller id."""
        best: list[tuple[int, int]] = []
        exact = self._largest * float(np.abs(q).max(initial=0)) * max(1, len(q)) < _EXACT

        bounds = upper_bounds(q, self._centres, self._radii).tolist()
        waiting = [(-bounds[0], 0)]
        while waiting:
            upper, node = heapq.heappop(waiting)
            needed = best[0][0] if len(best) == k else least
            if -upper < needed:
                break
            _, _, rows, children = self._nodes[node]
            if children:
                for child in children:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            if exact:
                scores = (self._vectors[rows] @ q).astype(np.int64)
            else:
                scores = np.array([sum(int(a) * int(b) for a, b in zip(v, q)) for v in self._vectors[rows]], object)
            enough = np.flatnonzero(scores >= needed)
            for s, i in zip(scores[enough], self._ids[rows][enough]):
                if i != query_id:
                    found = (int(s), -int(i))
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
        return best


def _answers(candidates: DataFrame, queries: DataFrame, k: int, shards: int) -> DataFrame:
    """``query_id, vec_id, score``: the best rows of each query's shard.

    In a task the rows of a shard come first and make the tree; the queries follow and are answered one by one.
    """
    columns = ["dim", "shard", "is_query", "vec_id", "v", "least"]
    rows = candidates.withColumns({"is_query": F.lit(0), "least": F.lit(None).cast("long")}).select(columns).unionByName(queries.withColumn("is_query", F.lit(1)).select(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, vectors, tree, out = None, [], [], None, []
        for b in batches:
            for dim, shard, is_query, i, v, least in zip(*(b.column(c).to_pylist() for c in range(6))):
                if (dim, shard) != key:
                    key, ids, vectors, tree = (dim, shard), [], [], None
                if not is_query:
                    ids.append(i)
                    vectors.append(np.array(v, np.float64))
                elif ids:
                    tree = tree or BallTree(np.array(ids, np.int64), np.array(vectors).reshape(len(ids), dim))
                    found = tree.search(i, np.array(v, np.float64), k, -np.inf if least is None else least)
                    out += [(i, -n, min(max(s, -(1 << 63)), (1 << 63) - 1)) for s, n in found]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["query_id", "vec_id", "score"])
                out = []

    # Shards cost time, not bytes: they are dealt out evenly instead of being merged by size.
    dealt = rows.repartitionById(min(shards, 50_000), F.pmod("shard", F.lit(min(shards, 50_000))).cast("int"))
    return dealt.sortWithinPartitions("dim", "shard", "is_query").mapInArrow(run, "query_id long, vec_id long, score long")


def _placed(rows: DataFrame, regions: dict[int, Regions]) -> DataFrame:
    """``rows`` with the ``region`` of each vector and its ``distance`` from the centre."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            dims = b.column("dim").to_numpy()
            region, distance = np.zeros(len(dims), np.int32), np.zeros(len(dims))
            for dim in np.unique(dims).tolist():
                at = np.flatnonzero(dims == dim)
                v = b.column("v").take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), dim)
                region[at], distance[at] = (regions.get(dim) or Regions(np.zeros((0, dim)), 1)).place(v)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(region), pa.array(distance)], names=[*b.schema.names, "region", "distance"])

    return rows.mapInArrow(run, "vec_id long, v array<double>, dim int, asks boolean, row long, region int, distance double")


def _sent(queries: DataFrame, balls: dict[int, Balls], first: bool) -> DataFrame:
    """``queries`` (``vec_id, dim, v, least``) once for each ``shard`` that they have to search: the ``first``, or all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            shards = []
            for i, dim, v, least in zip(*(b.column(c).to_pylist() for c in range(4))):
                q = np.array(v, np.float64)
                shards.append([balls[dim].home(i, q)] if first else balls[dim].others(i, q, -np.inf if least is None else least))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(shards, pa.list_(pa.int32()))], names=[*b.schema.names, "shards"])

    found = queries.select("vec_id", "dim", "v", "least").mapInArrow(run, "vec_id long, dim int, v array<double>, least long, shards array<int>")
    return found.select("vec_id", "dim", "v", "least", F.explode("shards").alias("shard"))


def divide(rows: DataFrame, shard_rows: int) -> tuple[DataFrame, dict[int, Balls], int]:
    """``rows`` (``vec_id, v, dim, asks``) stored with their ``shard``, the balls of all regions by length, and the number of shards.

    Regions are cut by a sample of at most about ``SAMPLE_COMPONENTS`` components, but their balls are measured over all rows.
    """
    n, components = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("dim"), F.lit(0))).first()
    share = min(1.0, SAMPLE_COMPONENTS / max(components, 1))
    sample = rows.where(F.rand(1) < share).select("dim", "v").toArrow()
    dims, vectors = sample.column("dim").to_numpy(), sample.column("v").combine_chunks()
    regions = {}
    for dim in np.unique(dims).tolist():
        at = np.flatnonzero(dims == dim)
        regions[dim] = Regions(vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), dim), max(8, int(shard_rows * share)))
    placed = stored(_placed(rows.withColumn("row", F.monotonically_increasing_id()), regions), "vectors")
    sizes = placed.groupBy("dim", "region").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("parts"), F.max("distance").alias("radius")).orderBy("dim", "region").collect()
    shards, balls, cut = 0, {}, []
    for r in sizes:
        centre = regions[r["dim"]].centres[r["region"]] if r["dim"] in regions else np.zeros(r["dim"])
        balls.setdefault(r["dim"], []).append((centre, r["radius"], shards, r["parts"]))
        cut.append((r["dim"], r["region"], shards, r["parts"]))
        shards += r["parts"]
    numbered = placed.sparkSession.createDataFrame(cut, "dim int, region int, first int, parts int")
    # One row for each region, whose number the sample bounds.
    in_shards = placed.join(F.broadcast(numbered), ["dim", "region"]).withColumn("shard", (F.col("first") + F.pmod(F.xxhash64("row"), F.col("parts"))).cast("int"))
    return in_shards, {dim: Balls(*(np.array(c) for c in zip(*b))) for dim, b in balls.items()}, max(1, shards)


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 10, scale: int = 1024, shard_rows: int = 4096) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query, the ``k`` other rows with the highest inner products.

    Components x count as the whole number ``floor(scale * x)``, so scores are exact; one that leaves 64 bits counts
    as the nearest 64-bit number.  ``vectors`` has ``vec_id`` and ``embedding``; rows where either is NULL, or a
    component is NULL or not finite, take no part.  Vectors are compared with those of the same length.  Ties go to
    the smaller ``vec_id``; a query with fewer than ``k`` other rows gets them all.  Every row counts, repeated
    ones too, but none with the query's own id; an id that asks twice asks with its least vector.  An empty table gives an empty result.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"), F.size("embedding").alias("dim"), is_query.alias("asks")
    )
    candidates, balls, shards = divide(rows, shard_rows)
    queries = candidates.where("asks").groupBy("vec_id").agg(F.min(F.struct("dim", "v")).alias("q")).select("vec_id", "q.*")
    first = stored(_answers(candidates, _sent(queries.withColumn("least", F.lit(None).cast("long")), balls, True), k, shards), "first-shard")
    kth = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("vec_id") >= k, F.min("score")).alias("least"))
    found = first.unionByName(_answers(candidates, _sent(queries.join(kth, "vec_id", "left"), balls, False), k, shards))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
