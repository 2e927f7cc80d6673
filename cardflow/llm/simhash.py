"""SimHash near-duplicates, found by multi-index hashing.

A 64-bit fingerprint is cut into segments.  If two fingerprints differ in at
most ``max_bits`` bits, then in one of the segments they differ in no more
than that segment's share of the bits.  So each fingerprint is filed in one
table per segment under the segment's value, and looks up every value in a small
Hamming ball around its own; complete distances are checked on what it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import small_side

from .common import slices, stored
from .graph import components

# _BITS[v] are the eight bits of the byte v, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMNS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The text's SimHash: bit i is 1 if it is set in over half of the shingles' XXH64 hashes (seed 42).

    A-Z are lower-cased and words are separated by ASCII white space.  Repeated
    shingles count each time.  A text with fewer words is one shingle; a NULL
    text and one without words have fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.dtype("<u8"), n)
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _COLUMNS).ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fp`` (a signed long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            fps = [fingerprint(t, shingle_words) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps, pa.int64())], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, fp long")


def _tables(max_bits: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """``first bit, value mask, flips`` of each segment; flips are the XOR masks of its Hamming ball.

    With ``max_bits = radius * segments + rest``, either one of the first
    ``rest + 1`` segments differs in at most ``radius`` bits or one of the others
    in at most ``radius - 1``.  A ball of radius -1 is empty: that segment needs no table.
    """
    radius, rest = divmod(max_bits, segments)
    edges = [64 * i // segments for i in range(segments + 1)]
    out = []
    for i, (first, end) in enumerate(zip(edges, edges[1:])):
        r = radius if i <= rest else radius - 1
        if r >= 0:
            flips = [sum(1 << b for b in bits) for k in range(r + 1) for bits in combinations(range(end - first), k)]
            out.append((first, (1 << (end - first)) - 1, flips))
    return out


def _filed(nodes: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """``key, fp``: each fingerprint under the table and value of every segment, and under the values it looks up.

    Of two values that differ, only the smaller one's ball is needed to find the pair.
    """
    tables = _tables(max_bits, segments)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 4096):
            fps = b.column(0).to_numpy().view(np.uint64)
            for i, (first, mask, flips) in enumerate(tables):
                own = (fps >> np.uint64(first)) & np.uint64(mask)
                found = own[:, None] ^ np.array(flips, np.uint64)
                row, flip = np.nonzero(found >= own[:, None])
                keys = found[row, flip] * np.uint64(len(tables)) + np.uint64(i)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(fps[row].view(np.int64))], names=["key", "fp"])

    return nodes.select("fp").mapInArrow(run, "key long, fp long")


def _group_links(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, directly or through others, all pairs of ``fps`` within ``max_bits``.

    A search over the group: each fingerprint is compared with those not yet
    reached, so a dense group gives one link per member and not one per pair.
    """
    left, us, vs = np.unique(fps), [], []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            u = front.pop()
            near = np.bitwise_count(left ^ u) <= max_bits
            if near.any():
                vs.append(left[near])
                us.append(np.full(len(vs[-1]), u))
                front.extend(vs[-1])
                left = left[~near]
    return (np.concatenate(us), np.concatenate(vs)) if us else (left, left)


def _links(filed: DataFrame, max_bits: int, group_rows: int) -> DataFrame:
    """``u, v``: links between fingerprints filed under one key and at most ``max_bits`` apart.

    A key with more than ``group_rows`` rows is dealt into blocks, and each
    pair of blocks is a group of its own; no pair is left out.
    """
    blocks = filed.groupBy("key").count().where(F.col("count") > group_rows).select("key", F.ceil(F.col("count") / group_rows).cast("int").alias("blocks"))
    n, own = F.coalesce("blocks", F.lit(1)), F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), n - 1))
    dealt = filed.join(blocks, "key", "left").select("key", "fp", own.alias("own"), other.alias("other")).select(
        "key", (F.least("own", "other") * 1_000_003 + F.greatest("own", "other")).cast("long").alias("cell"), "fp"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty((3, 0), np.int64)]

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            fps = rows[2].view(np.uint64)
            ends = np.flatnonzero(np.r_[(rows[:2, 1:] != rows[:2, :-1]).any(axis=0), True]) + 1
            starts = np.r_[0, ends[:-1]]
            size = ends - starts
            us, vs = [], []
            for k in range(2, 9):  # the many small groups: all pairs at once
                first = starts[size == k]
                for i, j in combinations(range(k), 2):
                    near = np.bitwise_count(fps[first + i] ^ fps[first + j]) <= max_bits
                    us.append(fps[first[near] + i])
                    vs.append(fps[first[near] + j])
            for first, end in zip(starts[size > 8], ends[size > 8]):
                u, v = _group_links(fps[first:end], max_bits)
                us.append(u)
                vs.append(v)
            u, v = (np.concatenate(x).view(np.int64) for x in (us, vs))
            return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])

        for b in batches:
            if b.num_rows:
                held.append(np.array([b.column(i).to_numpy() for i in range(3)]))
                last = held[-1][:2, -1:]
                if (held[-1][:2, :1] != last).any():  # a group ends in this batch: link all but the last group
                    rows = np.concatenate(held, axis=1)
                    cut = int(np.flatnonzero((rows[:2] != last).any(axis=0))[-1]) + 1
                    held = [rows[:, cut:]]
                    yield linked(rows[:, :cut])
        rows = np.concatenate(held, axis=1)
        if rows.shape[1]:
            yield linked(rows)

    return dealt.repartition("key", "cell").sortWithinPartitions("key", "cell").mapInArrow(run, "u long, v long").where("u <> v").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int = 3, group_rows: int = 4096) -> DataFrame:
    """``doc_id, fingerprint`` (hexadecimal) and ``component_id`` of ``grouped`` for every row of ``docs``."""
    groups = grouped(docs, shingle_words, max_bits, segments, group_rows)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def grouped(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int = 3, group_rows: int = 4096) -> DataFrame:
    """``doc_id, fp, root, component_id`` for every row of ``docs``; ``root`` is a fingerprint that names the component.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, the
    row's own included.  Equal fingerprints are looked up once, however many
    documents have them.  Rows with equal ``doc_id`` are separate documents; a
    component whose rows all lack a ``doc_id`` has a NULL id; an empty table
    gives an empty result.  More ``segments`` mean fewer look-ups but fuller tables:
    3 suit up to some hundred million fingerprints, 2 suit more.
    """
    fps = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(fps.groupBy("fp").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("rows")), "nodes")
    links = _links(stored(_filed(nodes, max_bits, segments), "filed"), max_bits, group_rows)
    roots = stored(nodes.join(components(links), nodes["fp"] == F.col("node"), "left").select("fp", "least", "rows", F.coalesce("root", "fp").alias("root")), "roots")
    least = roots.groupBy("root").agg(F.min("least").alias("component_id"), F.count(F.lit(1)).alias("members"))
    ids = stored(_join_groups(roots, stored(least, "components"), "root", "members", group_rows).select("fp", "root", "component_id", "rows"), "ids")
    return _join_groups(fps, ids, "fp", "rows", group_rows).select("doc_id", "fp", "root", "component_id")


def _join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, group_rows: int) -> DataFrame:
    """``rows`` with the columns of their group, where a group may have very many rows.

    Groups of more than ``group_rows`` rows are few: they go to the rows, which stay where they are.  Only
    the rows of the others are shuffled, by ``key``.
    """
    large = small_side(groups.where(F.col(size) > group_rows))
    rest = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col(size) <= group_rows), key)
    return rows.join(large, key).select(rest.columns).unionByName(rest)


def keep_first(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that have an earlier near-duplicate.

    ``groups`` comes from ``grouped(docs)``.  Of each group one row stays whose ``doc_id`` is the
    ``component_id``; rows without a ``doc_id`` stay.  Rows that share a ``doc_id`` are
    told apart by their fingerprints, so unrelated texts under one id do not replace each other.
    """
    first = F.col("doc_id") == F.col("component_id")
    gone = groups.where(~first).select("doc_id").distinct()
    shared = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if shared.isEmpty():
        return docs.join(small_side(gone), "doc_id", "left_anti").select(docs.columns)
    shared = stored(shared, "shared-ids")

    @F.arrow_udf("long")
    def fp(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in texts:
            yield pa.array([fingerprint(t.as_py()) for t in part], pa.int64())

    alone = docs.join(shared, "doc_id", "left_anti").join(small_side(gone), "doc_id", "left_anti").select(docs.columns)
    rows = docs.join(shared, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"), "doc_id", fp(F.col("text").cast("string")).alias("fp"))
    stay = groups.where(first).join(shared, "doc_id", "left_semi").groupBy("doc_id", "root").agg(F.min("fp").alias("fp")).select("doc_id", "fp")
    return alone.unionByName(rows.join(stay, ["doc_id", "fp"], "left_semi").dropDuplicates(["doc_id", "fp"]).select("row.*"))
