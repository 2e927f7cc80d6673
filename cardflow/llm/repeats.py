"""Remove passages that occur more than once, by grouping hashes of word runs.

A window of ``window`` words is repeated if its word sequence also starts
anywhere else:

1. Windows are filed under a short piece that equal windows share, their anchor:
   the ``ANCHOR_WORDS`` words with the least hash in the window.  Stretches
   of windows with one anchor travel as one row.  Stretches that occur nowhere else in
   the whole corpus under their anchor, which are most, are done with;
   equal stretches are repeated throughout.
2. Only where one anchor has different stretches, at the ends of passages, are
   single windows written out.  They are sorted and split into groups of equal size, so that each
   group fits in a task's memory, and neighbours that agree in ``window`` words are repeated.

Hot passages are spread by document and position, since the order goes on after
equal words, and are compared across the group borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import mix, slices, stored, word_hashes

ANCHOR_WORDS = 8
_DEPTH = 5  # symbols of a suffix, each a run of words
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _run_hashes(h: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of words ``starts[i]:ends[i]``; equal runs have equal hashes wherever they stand."""
    sums = np.r_[np.uint64(0), np.cumsum(h * _powers(_BASE, len(h)), dtype=np.uint64)]
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(h) + 1)[starts] + (ends - starts).astype(np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[:-step], values[step:]), have + step
    return values


def _stretches(h: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``anchor, digest, start, n, cyclic``: runs of at most as many windows with one anchor as a window has places for it.

    ``cyclic`` stretches hold their anchor twice within a window, so that windows of one stretch may be equal.
    """
    places = window - ANCHOR_WORDS + 1
    at = np.arange(len(h) - ANCHOR_WORDS + 1)
    pieces, low = _run_hashes(h, at, at + ANCHOR_WORDS) & ~np.uint64(1023), (at & 1023).astype(np.uint64)
    left, right = _least(pieces | low, places), _least(pieces | (np.uint64(1023) - low), places)
    anchors = left >> np.uint64(10)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    length = np.diff(np.r_[first, len(anchors)])
    cuts = -(-length // places)  # a text that repeats one word has the same anchor throughout
    nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    start = np.repeat(first, cuts) + nth * places
    n = np.minimum(np.repeat(first + length, cuts) - start, places)
    cyclic = np.logical_or.reduceat((left & np.uint64(1023)) + (right & np.uint64(1023)) != 1023, start)
    return anchors[start], _run_hashes(h, start, start + n + window - 1), start, n, cyclic


def _documents(docs: DataFrame) -> DataFrame:
    """``doc_id, th, text, rest``; ``th`` tells rows with the same ``doc_id`` and other text apart."""
    text = F.col("text").cast("string")
    rest = F.struct(F.lit(None).alias("_"), *(c for c in docs.columns if c not in ("doc_id", "text")))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("th"), text.alias("text"), rest.alias("rest"))


def _filed(docs: DataFrame, window: int) -> DataFrame:
    names = ["anchor", "digest", "doc_id", "th", "start", "n", "cyclic"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            rows, found = [], []
            for i, text in enumerate(b.column(2).to_pylist()):
                words = text.encode("utf-8", "replace").split() if text else ()
                if len(words) >= window:
                    found.append(_stretches(word_hashes(words), window))
                    rows.append(np.full(len(found[-1][0]), i))
            if found:
                anchor, digest, start, n, cyclic = (np.concatenate(x) for x in zip(*found))
                at = pa.array(np.concatenate(rows))
                columns = [pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64)), b.column(0).take(at), b.column(1).take(at), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(cyclic)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "th", "text").mapInArrow(run, "anchor long, digest long, doc_id long, th int, start int, n int, cyclic boolean")


def _groups(differs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row of each group of equal neighbours, each row's group, each group's size; ``differs[i]``: rows i and i + 1 do."""
    first = np.r_[0, np.flatnonzero(differs) + 1]
    size = np.diff(np.r_[first, len(differs) + 1])
    return first, np.repeat(np.arange(len(first)), size), size


def _settled(filed: DataFrame) -> DataFrame:
    """``doc_id, th, start, n, repeated, open``: stretches that occur again, and those whose suffixes must be compared.

    One of several equal stretches stands for all of them in the comparison.  The first and
    last stretch of a sorted group may go on in the next group and are always compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        anchor, digest = (rows.column(i).to_numpy() for i in (0, 1))
        other = anchor[1:] != anchor[:-1]
        first, group, size = _groups(other | (digest[1:] != digest[:-1]))
        shared = anchor[first[1:]] == anchor[first[:-1]]
        compare = np.r_[True, shared] | np.r_[shared, True] | rows.column("cyclic").to_numpy()[first]
        is_open = np.zeros(len(anchor), bool)
        is_open[first[compare]] = True
        repeated = size[group] > 1
        keep = np.flatnonzero(repeated | is_open)
        out = rows.select([2, 3, 4, 5]).take(pa.array(keep))
        out = out.append_column("repeated", pa.array(repeated[keep])).append_column("open", pa.array(is_open[keep]))
        yield from out.to_batches()

    order = ["anchor", "digest", "doc_id", "th", "start"]
    return filed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "doc_id long, th int, start int, n int, repeated boolean, open boolean")


def _suffixes(docs: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """``suffix, doc_id, th, start``: the first ``window`` words of every suffix that starts in the stretches.

    A suffix is written as the hashes of ``_DEPTH`` runs of words, one symbol after the other.
    """
    edges = np.array([window * i // _DEPTH for i in range(_DEPTH + 1)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            for i, (text, spans) in enumerate(zip(b.column(2).to_pylist(), b.column(3).to_pylist())):
                h = word_hashes(text.encode("utf-8", "replace").split())
                at = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["n"]) for s in spans]))
                symbols = np.stack([_run_hashes(h, at + s, at + e) for s, e in zip(edges, edges[1:])], axis=1)
                strings = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * _DEPTH), len(at), [None, pa.py_buffer((symbols >> np.uint64(32)).astype(">u4").tobytes())])
                rows = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays([strings.cast(pa.binary()), b.column(0).take(rows), b.column(1).take(rows), pa.array(at.astype(np.int32))], names=["suffix", "doc_id", "th", "start"])

    return _with_spans(docs.select("doc_id", "th", "text"), stretches, "inner").mapInArrow(run, "suffix binary, doc_id long, th int, start int")


def _with_spans(docs: DataFrame, stretches: DataFrame, how: str) -> DataFrame:
    """``docs`` with ``spans``: the stretches of each document beside it."""
    spans = stretches.groupBy("doc_id", "th").agg(F.collect_list(F.struct("start", "n")).alias("spans")).select(F.col("doc_id").alias("d"), F.col("th").alias("h"), "spans")
    return docs.join(spans, docs["doc_id"].eqNullSafe(F.col("d")) & (docs["th"] == F.col("h")), how).drop("d", "h")


def _deep(suffixes: DataFrame) -> DataFrame:
    """``doc_id, th, start`` of suffixes that share all their symbols with another one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        strings = rows.column(0).combine_chunks()
        text = np.frombuffer(strings.buffers()[2], ">u4", len(strings) * _DEPTH, int(np.frombuffer(strings.buffers()[1], np.int32, 1, 4 * strings.offset)[0])).reshape(-1, _DEPTH)
        common = np.cumprod(text[1:] == text[:-1], axis=1).sum(axis=1)  # symbols that neighbours have in common
        _, group, size = _groups(common < _DEPTH)
        deep = size[group] > 1
        border = np.zeros(len(group), bool)
        border[[0, -1]] = True  # may have its like in the next group
        keep = np.flatnonzero(deep | border)
        out = rows.take(pa.array(keep)).append_column("deep", pa.array(deep[keep])).append_column("border", pa.array(border[keep]))
        yield from out.to_batches()

    order = ["suffix", "doc_id", "th", "start"]
    found = stored(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, "suffix binary, doc_id long, th int, start int, deep boolean, border boolean"), "suffix-groups"
    )
    border = found.where("border")  # at most two rows a group
    again = border.groupBy("suffix").count().where("count > 1").select("suffix")
    return found.where("deep").select("doc_id", "th", "start").unionByName(border.join(again, "suffix").select("doc_id", "th", "start"))


def repeated_stretches(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, th, start, n``: the windows that start at words ``start`` to ``start + n - 1`` are repeated."""
    settled = stored(_settled(stored(_filed(docs, window), "stretches")), "settled")
    suffixes = stored(_suffixes(docs, settled.where("open"), window), "suffixes")
    return settled.where("repeated").select("doc_id", "th", "start", "n").unionByName(_deep(suffixes).withColumn("n", F.lit(1)))


def kept_words(text: str | None, spans: list[dict] | None, window: int) -> tuple[int, list[bytes]]:
    """The text's number of words, and those that no repeated window covers."""
    words = text.encode("utf-8", "replace").split() if text else []
    if not spans:
        return len(words), words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, [s["start"] for s in spans], 1)
    np.add.at(change, [s["start"] + s["n"] + window - 1 for s in spans], -1)
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, text, n_words, n_removed, kept_sha256, rest``: each document without its repeated passages.

    Words are what ASCII white space separates.  Each word that a repeated window of
    ``window`` words covers is removed, in every place where the passage stands;
    windows are judged on the input and not on what is left.  ``kept_sha256`` is the
    digest of the other words, joined by one space.  ``text`` holds them in that form, or the
    whole text as it was if it loses nothing; ``rest`` holds the input's other columns.  Repeated rows repeat each other.  A NULL text has no words; an empty table gives an empty result.
    """
    docs = _documents(docs)
    edited = "struct<n_words: long, n_removed: long, kept_sha256: string, text: string>"

    @F.arrow_udf(edited)
    def edit(parts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in parts:
            n, removed, digests, kept = [], [], [], []
            for i in range(len(texts)):
                count, words = kept_words(texts[i].as_py(), spans[i].as_py(), window)
                left = b" ".join(words)
                n.append(count)
                removed.append(count - len(words))
                digests.append(hashlib.sha256(left).hexdigest())
                kept.append(left.decode() if len(words) < count else texts[i].as_py())
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(kept, pa.string())],
                                             ["n_words", "n_removed", "kept_sha256", "text"])

    spread = _with_spans(docs, repeated_stretches(docs, window), "left")
    return spread.select("doc_id", edit("text", "spans").alias("e"), "rest").select("doc_id", "e.text", "e.n_words", "e.n_removed", "e.kept_sha256", "rest")
