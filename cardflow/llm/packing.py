"""Pack tokenised documents into training sequences of equal length.

Documents are cut into pieces, and Karmarkar-Karp differencing deals the pieces
of a batch into windows whose totals are nearly equal: it keeps merging the two
partial partitions with the widest imbalance, the fullest window of one with the
emptiest of the other.
"""

from __future__ import annotations

import base64
import heapq
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices

_CACHED_WORDS = 400_000
# Strings that the byte-level vocabulary has as one token, beside those it merges from bytes.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# How the vocabulary's byte-level tokenizer splits text before it merges bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class CachedTokenizer:
    """Token ids of whole texts as little-endian 32-bit bytes, with the ids of words seen before kept.

    ``path`` names the vocabulary: one line per token with its bytes in base64
    and its id, which is also its merge rank.  A string in ``special_tokens`` is one token wherever it stands.

    A byte-level tokenizer never joins text across a single space between two other
    characters, so each word can be encoded alone, with its space.  White
    space beside a space is matched with it: such a text is encoded whole.
    """

    def __init__(self, path: str, special_tokens: dict[str, int]) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens)
        self._known: dict[str, bytes | None] = {}

    def _encode(self, text: str) -> bytes:
        ids = self._encoding.encode(text, allowed_special="all")
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        first, *words = text.split(" ")
        known = self._known
        if len(known) > _CACHED_WORDS:
            known.clear()
        for w in set(words).difference(known):
            known[w] = None if not w or w[0].isspace() else self._encode(" " + w)
        ids = [known[w] for w in words]
        return self._encode(text) if None in ids else self._encode(first) + b"".join(ids)


@lru_cache(maxsize=1)
def _tokenizer(path: str, special_tokens: tuple[tuple[str, int], ...]) -> CachedTokenizer:
    """One tokenizer for all tasks of a Python worker, so that later tasks find its words known."""
    return CachedTokenizer(path, dict(special_tokens))


def karmarkar_karp(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items into ``windows`` groups with nearly equal totals; gives the items' positions, group by group."""
    heap = []
    for i, n in enumerate(lengths):
        heap.append((-n, i, [0] * (windows - 1) + [n], [[] for _ in range(windows - 1)] + [[i]]))
    heapq.heapify(heap)
    ties = len(lengths)
    while len(heap) > 1:
        _, _, sums, groups = heapq.heappop(heap)
        _, _, other_sums, other_groups = heapq.heappop(heap)
        merged = sorted(((a + b, k) for k, (a, b) in enumerate(zip(sums, reversed(other_sums)))))
        joined = [g + h for g, h in zip(groups, reversed(other_groups))]
        ties += 1
        heapq.heappush(heap, (merged[0][0] - merged[-1][0], ties, [s for s, _ in merged], [joined[k] for _, k in merged]))
    return heap[0][3] if heap else [[] for _ in range(windows)]


def near_equal_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """The fewest windows, from the total's share up, for which the differencing stays within ``capacity``."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        groups = karmarkar_karp(lengths, windows)
        if max((sum(lengths[i] for i in g) for g in groups), default=0) <= capacity:
            return [g for g in groups if g]
        windows += 1


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, windows: int = 8, slack: int = 4,
         end_id: int = 0, with_ids: bool = True, special_tokens: dict[str, int] | None = None) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, if asked, ``ids``.

    A document's ids are those of its whole text (NULL: empty) and ``end_id``.  ``special_tokens`` gives the
    ids of strings that are one token each; by default those of the vocabulary, ``SPECIAL_TOKENS``.
    Full stretches of ``capacity`` ids are sequences of their own.  The rests of
    the documents are dealt out by differencing, ``windows`` sequences at a time with ``slack``
    ids a sequence left free.  Every second rest stays whole; the others are halved again
    and again, for the small pieces that even out the windows.  What remains at
    a task's end is cut to sequences whose lengths are powers of two, which need no padding.
    ``sequence_id`` is unique over all tasks, and every task packs its own rows:
    there is no shuffle, and a task that runs again gives the same sequences.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]
    end = np.array([end_id], "<u4").tobytes()
    special = tuple((SPECIAL_TOKENS if special_tokens is None else special_tokens).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence, goal = _tokenizer(tokenizer_path, special), TaskContext.get().partitionId() << 36, windows * (capacity - slack)
        held: list[tuple[int | None, int, bytes, int]] = []  # pieces that wait: document, start, ids, ids of the document
        total, whole, out = 0, False, []

        def put(group: list[tuple[int | None, int, bytes, int]]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, n in group:
                out.append((doc, start, len(ids) // 4, zlib.crc32(ids), n, sequence, offset, *([np.frombuffer(ids, "<i4")] * with_ids)))
                offset += len(ids) // 4
            sequence += 1

        def record() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * len(names)
            types = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for b in slices(batches):
            for doc, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids = encode(text or "") + end
                n, full = len(ids) // 4, len(ids) // 4 // capacity * capacity
                for start in range(0, full, capacity):
                    put([(doc, start, ids[4 * start:4 * (start + capacity)], n)])
                start, whole = full, not whole
                while start < n:
                    size = min(n - start if whole or n - start <= slack else (n - start + 1) // 2, goal - total)
                    held.append((doc, start, ids[4 * start:4 * (start + size)], n))
                    start, total = start + size, total + size
                    if total == goal:
                        for group in near_equal_windows([len(p[2]) // 4 for p in held], capacity):
                            put([held[i] for i in group])
                        held, total = [], 0
            yield record()
        while total:  # the last pieces: the largest power of two that they fill
            size, group = min(capacity, 1 << (total.bit_length() - 1)), []
            total -= size
            while size:
                doc, start, ids, n = held.pop()
                group.append((doc, start, ids[:4 * size], n))
                if len(ids) > 4 * size:
                    held.append((doc, start + size, ids[4 * size:], n))
                size -= len(group[-1][2]) // 4
            put(group)
        yield record()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, schema)
