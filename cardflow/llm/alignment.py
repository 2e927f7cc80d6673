"""Align the tokens of two tokenizers and count which ids stand for each other.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same byte, a
group ends, and all tokens of a group are linked.  Tokens live in Arrow arrays from
end to end: lists of ids are flattened with their parents, running sums of token
lengths give the bytes where tokens end, hash joins on those bytes find the ends in
common, and grouped tables count the links, which Spark then adds up over the corpus.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.joins import small_side

from .common import stored
from .packing import CachedTokenizer

_CACHED_CHUNKS = 200_000
_CHUNK = re.compile(" *[^ ]+| +")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_TEXT_BYTES = 2 << 20  # text aligned at once


class PieceTokenizer:
    """Ids of whole texts by a piece vocabulary, as little-endian 32-bit bytes; ids of words seen before are kept.

    No piece goes on past a space that follows another character, so every word is encoded
    alone, with the spaces before it.  The library itself puts a space before each text.
    """

    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self._by_word = not any("▁" in p.lstrip("▁") for p in self.pieces)
        self._known: dict[str, bytes] = {" ": struct.pack("<I", self._model.piece_to_id("▁"))}

    def _encode(self, text: str) -> bytes:
        ids = self._model.encode(text, num_threads=1)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        if not self._by_word:
            return self._encode(text)
        known, chunks = self._known, _CHUNK.findall(" " + text)
        for c in set(chunks).difference(known):
            known[c] = self._encode(c[1:])
        ids = b"".join([known[c] for c in chunks])
        if len(known) > _CACHED_CHUNKS:
            self._known = {" ": known[" "]}
        return ids

    def token_bytes(self) -> pa.Array:
        """The bytes that each id stands for."""
        return pa.array([bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in self.pieces], pa.binary())


class ByteTokenizer(CachedTokenizer):
    """A byte-level vocabulary that takes the strings of special tokens as plain text."""

    def __init__(self, path: str) -> None:
        super().__init__(path, {})

    def token_bytes(self) -> pa.Array:
        known = dict(zip(self._encoding.token_byte_values(), range(self._encoding.n_vocab)))
        by_id = {self._encoding.encode_single_token(t): t for t in known}
        return pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.binary())


@lru_cache(maxsize=4)
def _side(kind: type, path: str) -> tuple[Callable[[str], bytes], pa.Array, pa.Array]:
    """A tokenizer, the bytes of its ids, and the ids in decimal before each separator, once for all tasks of a worker."""
    tokenizer = kind(path)
    spelled = tokenizer.token_bytes()
    return tokenizer, spelled, pa.array([f"{i}{s}" for s in ",|;" for i in range(len(spelled))], pa.binary())


def _data(a: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Offsets and bytes of a binary array."""
    _, offsets, data = a.buffers()
    return np.frombuffer(offsets, np.int32)[a.offset:a.offset + len(a) + 1], memoryview(data or b"").cast("B")


def _lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _spells(tokens: pa.ListArray, spelled: pa.Array, texts: list[bytes]) -> np.ndarray:
    """Whether the tokens' bytes, joined, are the text, for each text."""
    ends, data = _data(spelled.take(tokens.flatten()))
    cuts = ends[tokens.offsets.to_numpy()]
    return np.array([data[a:b] == t for a, b, t in zip(cuts, cuts[1:], texts)], bool)


@dataclass
class Side:
    """All tokens of one tokenizer over some texts: their ids and groups, and the groups' sizes."""

    ids: pa.Array
    group: np.ndarray
    sizes: np.ndarray


def _ends(tokens: pa.ListArray, spelled: pa.Array) -> pa.Array:
    """The byte where each token ends, counted over all texts: both tokenizers cut every text into the same bytes."""
    return pc.cumulative_sum(pc.binary_length(spelled.take(tokens.flatten())).cast(pa.int64()))


def groups(a: pa.ListArray, b: pa.ListArray, spelled_a: pa.Array, spelled_b: pa.Array) -> tuple[Side, Side]:
    """The tokens of both sides with their groups, numbered over all texts; a text's end always ends a group."""
    ends = [_ends(t, s) for t, s in ((a, spelled_a), (b, spelled_b))]
    tables = [pa.table({"end": e, name: np.arange(len(e))}) for e, name in zip(ends, "ab")]
    common = tables[0].join(tables[1], "end", join_type="inner", use_threads=False)
    sides = []
    for tokens, name in ((a, "a"), (b, "b")):
        last = np.zeros(len(tokens.flatten()), np.int64)
        last[common[name].to_numpy()] = 1
        group = np.cumsum(last) - last
        sides.append(Side(tokens.flatten(), group, np.bincount(group, minlength=common.num_rows)))
    return sides[0], sides[1]


def links(a: Side, b: Side, doc_of_group: np.ndarray) -> pa.Table:
    """``doc, pair, times``: how often each pair of ids is linked in each document.

    A pair is ``a << 32 | b``.  Repeated ids are counted before the join, so a long
    group of few different ids stays small.
    """
    single = (a.sizes == 1) & (b.sizes == 1)
    one = pa.table({"group": np.flatnonzero(single), "a": a.ids.filter(pa.array(single[a.group])), "b": b.ids.filter(pa.array(single[b.group])), "times": np.ones(int(single.sum()), np.int64)})
    counted = []
    for side, name in ((a, "a"), (b, "b")):
        rest = pa.array(~single[side.group])
        tokens = pa.table({"group": pa.array(side.group).filter(rest), name: side.ids.filter(rest)})
        counted.append(tokens.group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"n{name}"]))
    many = counted[0].join(counted[1], "group", join_type="inner", use_threads=False)
    many = pa.table({"group": many["group"], "a": many["a"], "b": many["b"], "times": pc.multiply(many["na"], many["nb"])})
    both = pa.concat_tables([one, many])
    pair = pc.bit_wise_or(pc.shift_left(both["a"].cast(pa.int64()), 32), both["b"].cast(pa.int64()))
    found = pa.table({"doc": doc_of_group[both["group"].to_numpy()], "pair": pair, "times": both["times"]})
    return found.group_by(["doc", "pair"], use_threads=False).aggregate([("times", "sum")]).rename_columns(["doc", "pair", "times"])


def _written(a: Side, b: Side, decimal_a: pa.Array, decimal_b: pa.Array) -> tuple[np.ndarray, memoryview]:
    """Offsets and bytes of all groups as text, ``a1,a2|b1;``: the tokens of both sides, group by group, each with what follows it."""
    def placed(side: Side, before: np.ndarray, last: int, decimals: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        follows = np.zeros(len(side.group), np.int64)
        follows[np.cumsum(side.sizes) - 1] = last
        return np.arange(len(side.group)) + before[side.group], side.ids.to_numpy() + follows * (len(decimals) // 3)

    until_a, until_b = np.cumsum(a.sizes), np.cumsum(b.sizes)
    at_a, text_a = placed(a, until_b - b.sizes, 1, decimal_a)
    at_b, text_b = placed(b, until_a, 2, decimal_b)
    order = np.empty(len(at_a) + len(at_b), np.int64)
    order[at_a], order[at_b] = text_a, text_b + len(decimal_a)
    return _data(pa.concat_arrays([decimal_a, decimal_b]).take(pa.array(order)))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut where ``_TEXT_BYTES`` of text are full; a longer text is a batch of its own."""
    for b in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(b.column(1)), 0).to_numpy().astype(np.int64)) // _TEXT_BYTES
        cuts = [0, *np.flatnonzero(np.diff(size)) + 1, b.num_rows]
        for first, end in zip(cuts, cuts[1:]):
            yield b.slice(first, end - first)


_ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def align(docs: DataFrame, byte_path: str, piece_path: str, digest: bool = False) -> DataFrame:
    """The aligned tokens of every row of ``docs``: one row with its counts, groups and linked ``pairs`` of ids.

    ``byte_path`` names a byte-level vocabulary (A, as ranks) that encodes the text after a space,
    ``piece_path`` a piece vocabulary (B), which adds that space itself.  ``groups`` is
    ``a1,a2|b1;a3|b2,b3``, or with ``digest`` its SHA-256; ``pairs`` are ``a << 32 | b``, each linked ``times``
    times.  A text that is NULL or empty, or that either side cannot spell byte for byte, has no tokens.
    ``row`` is a key of its own, since ids may repeat.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, spelled_a, decimal_a = _side(ByteTokenizer, byte_path)
        encode_b, spelled_b, decimal_b = _side(PieceTokenizer, piece_path)
        row = TaskContext.get().partitionId() << 36
        for batch in _batches(batches):
            n, texts = batch.num_rows, batch.column(1).to_pylist()
            at = np.array([i for i, t in enumerate(texts) if t], np.int64)
            texts = [" " + texts[i] for i in at]
            a, b = _lists([encode_a(t) for t in texts]), _lists([encode_b(t[1:]) for t in texts])
            plain = [t.encode() for t in texts]
            good = _spells(a, spelled_a, plain) & _spells(b, spelled_b, plain)
            at, a, b = at[good], (a.filter(pa.array(good))), (b.filter(pa.array(good)))
            left, right = groups(a, b, spelled_a, spelled_b)
            doc_of_group = np.empty(len(left.sizes), np.int64)
            doc_of_group[left.group] = at[pc.list_parent_indices(a).to_numpy()]
            linked = links(left, right, doc_of_group).sort_by("doc").combine_chunks()

            ends, written = _written(left, right, decimal_a, decimal_b)
            tokens = np.cumsum([0, *(pc.list_value_length(a).to_numpy() + pc.list_value_length(b).to_numpy())])
            text = [""] * n
            for i, first, end in zip(at, ends[tokens], ends[tokens[1:]] - 1):
                text[i] = hashlib.sha256(written[first:end]).hexdigest() if digest else str(written[first:end], "ascii")

            def per_doc(values: np.ndarray, where: np.ndarray) -> pa.Array:
                out = np.zeros(n, np.int64)
                out[where] = values
                return pa.array(out)

            doc = linked["doc"].to_numpy()
            starts = pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32))
            pairs, times = (pa.ListArray.from_arrays(starts, pa.array(linked[c].to_numpy())) for c in ("pair", "times"))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + n)), batch.column(0), per_doc(pc.list_value_length(a).to_numpy(), at), per_doc(pc.list_value_length(b).to_numpy(), at),
                pa.array(np.bincount(doc_of_group, minlength=n)), pa.array(np.bincount(doc_of_group, left.sizes * right.sizes, minlength=n).astype(np.int64)),
                pa.array(text), pairs, times,
            ], names=[c.split()[0] for c in _ALIGNED.split(", ")])
            row += n

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, docs, best``: in how many documents each pair is linked, and whether no pair with the same A id is in more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counted = pa.table({"pair": b.column(0).flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from counted.select(["pair", "count_all"]).rename_columns(["pair", "docs"]).to_batches()

    counts = aligned.select("pairs").mapInArrow(run, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(same_a))


def score_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``align`` without their pairs, with ``n_best`` (links whose pair is a best one) and ``count_sum`` (over all links).

    The rows are read twice, so ``aligned`` should be stored.
    """
    columns = [c for c in aligned.columns if c not in ("pairs", "times")]
    each = aligned.select(*columns, F.inline_outer(F.arrays_zip("pairs", "times")))
    counted = each.join(small_side(stored(pair_counts(aligned), "pair-counts")), each["pairs"] == F.col("pair"), "left")
    return counted.groupBy(*columns).agg(
        F.coalesce(F.sum(F.when(F.col("best"), F.col("times"))), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(F.col("times") * F.col("docs")), F.lit(0)).alias("count_sum"),
    )
