"""Find benchmark items in documents, with a few edits allowed, by pigeonhole matching.

An item with an error budget of k edits is cut into k + 1 pieces: whatever the
edits are, one piece is left as it was.  All pieces of all items are searched for at once,
and the text around each exact piece hit is compared with the whole
item by Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices

_ITEMS_AT_ONCE = 20_000
_BYTES_AT_ONCE = 16 << 20


def plain(text: str | None) -> str:
    """Lower-case, with white space as single spaces."""
    return " ".join((text or "").lower().split())


def best_match(item_bits: dict[str, int], m: int, text: str) -> int:
    """The fewest edits between an item of ``m`` characters and any part of ``text``.

    ``item_bits`` has, for each character, a bit for every place where the item has it.
    Each step brings one column of the edit-distance table up to date, 64 or more cells in one integer operation.
    """
    mask, top = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score, best = mask, 0, m, m
    for c in text:
        eq = item_bits.get(c, 0)
        diagonal = ((((eq & plus) + plus) ^ plus) | eq | minus) & mask
        up = minus | (mask & ~(diagonal | plus))
        down = plus & diagonal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            if score < best:
                best = score
        up, down = (up << 1) & mask, (down << 1) & mask
        plus, minus = down | (mask & ~(diagonal | up)), up & diagonal
    return best


class ItemMatcher:
    """Finds items in a text: ``matcher(text)`` gives the edits of the best match of each item found."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        self._items, pieces = [], defaultdict(list)
        for item_id, text in items:
            if text := plain(text):
                budget, bits = int(len(text) * error_rate), defaultdict(int)
                for i, c in enumerate(text):
                    bits[c] |= 1 << i
                cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
                for a, b in zip(cuts, cuts[1:]):
                    pieces[text[a:b]].append((len(self._items), a))
                self._items.append((item_id, len(text), budget, dict(bits)))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        self._pieces.make_automaton()

    def __call__(self, text: str | None) -> dict[int, int]:
        text, found, tried = plain(text), {}, set()
        if not text or not self._items:
            return found
        for end, (length, places) in self._pieces.iter(text):
            for i, offset in places:
                item_id, m, budget, bits = self._items[i]
                start = end + 1 - length - offset  # where the item would start without edits
                if not budget and text[max(0, start - 1):start].isalnum() | text[start + m:start + m + 1].isalnum():
                    continue  # without edits to spare, the item must not be part of longer words
                block = start // (budget + 1)  # hits whose starts are this close are one place
                if found.get(item_id) != 0 and (i, block) not in tried:
                    tried.add((i, block))
                    first = block * (budget + 1)
                    edits = best_match(bits, m, text[max(0, first - budget):first + m + 2 * budget + 1])
                    if edits <= min(budget, found.get(item_id, budget)):
                        found[item_id] = edits
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.08, min_chars: int = 12) -> DataFrame:
    """``doc_id, item_id, edits, item_chars``: every document that holds a benchmark item, and the edits of its best match.

    Texts are compared in lower case with white space as single spaces.  An item of
    n characters may have ``error_rate * n`` edits (rounded down); one too short for any must stand
    between word borders.  Items of fewer than ``min_chars`` characters, which ordinary text holds by chance,
    match nothing; a NULL text holds nothing; items with one id are one item, and
    repeated documents give repeated rows.  Items are sent to the tasks
    in blocks of about ``_ITEMS_AT_ONCE`` or ``_BYTES_AT_ONCE``, whichever is less, and each block reads the documents once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id is not null and text is not null")
    size = items.agg(F.count(F.lit(1)).alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = max(size["items"] // _ITEMS_AT_ONCE, size["bytes"] // _BYTES_AT_ONCE) + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for k in range(blocks):
        block = [(r["item_id"], r["text"]) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).toLocalIterator() if len(plain(r["text"])) >= min_chars]
        part = _find(texts, block, error_rate)
        found = part if found is None else found.unionByName(part)
    return found


def _find(texts: DataFrame, items: list[tuple[int, str]], error_rate: float) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, length = ItemMatcher(shared.value, error_rate), {i: len(plain(t)) for i, t in shared.value}
        for b in slices(batches):
            rows = [(d, i, e, length[i]) for d, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()) for i, e in matcher(t).items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "item_id", "edits", "item_chars"])

    return texts.mapInArrow(run, "doc_id long, item_id long, edits long, item_chars long")
