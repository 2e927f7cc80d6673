"""Aligned tokens against the plain tokenizers and a byte-by-byte walk.  All texts are made up for the tests."""

import os
import random
from collections import Counter
from itertools import product

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cardflow.llm.alignment import PieceTokenizer, align, score_links
from cardflow.llm.common import stored

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


def some_texts():
    rng = random.Random(9)
    parts = ["the", "Öl", " ", "  ", "\n", "\t", "héllo", "日本語", "123456", "don't", "<s>", "<|endoftext|>", "<0x41>", "🙂", "zzzzzzzz", " ", "a,b", "\x00", "é", "ﬁ"]
    mixed = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 40))) for _ in range(150)]
    return [*mixed, None, "", " ", "   ", "a", " a ", "held ▁ mark", "aaaaaaa" * 3000, "the cat " * 2000, mixed[0], mixed[0]]


def brute_force(texts):
    """Per text the tokens' ids and groups by walking both token lists, and the links counted over all texts."""
    by_bytes = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    by_bytes.encode_special_tokens = True
    # The printable character that the byte-level vocabulary writes for each byte.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    char = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    out, docs = [], Counter()
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(char[c] for c in by_bytes.id_to_token(i))) for i in by_bytes.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
            if b"".join(s for _, s in a) == b"".join(s for _, s in b) == (" " + text).encode():
                sides, done = [a, b], [0, 0]
                while sides[0] or sides[1]:
                    cut = [[], []]
                    while not cut[0] or done[0] != done[1]:
                        k = int(done[1] < done[0])
                        i, s = sides[k].pop(0)
                        cut[k].append(i)
                        done[k] += len(s)
                    groups.append(cut)
        linked = Counter(p for g in groups for p in product(*g))
        docs.update(set(linked))
        out.append((groups, linked))
    best = {}
    for (a, _), n in docs.items():
        best[a] = max(n, best.get(a, 0))
    rows = []
    for groups, linked in out:
        rows.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(linked.values()),
            sum(n for p, n in linked.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in linked.items()),
            ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups),
        ))
    return rows


def test_words_alone_give_the_ids_of_the_whole_text():
    model, cached = sentencepiece.SentencePieceProcessor(model_file=PIECES), PieceTokenizer(PIECES)
    for text in filter(None, some_texts()):
        assert [int.from_bytes(cached(text)[i:i + 4], "little") for i in range(0, len(cached(text)), 4)] == model.encode(text)


def test_equals_brute_force(spark):
    texts = some_texts()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs string, row int").repartition(3)
    found = score_links(stored(align(df, BYTES, PIECES), "aligned")).collect()
    got = {r["doc_id"]: tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")) for r in found}
    assert len(found) == len(texts)
    for i, expected in enumerate(brute_force(texts)):
        assert got[i] == expected, texts[i]
    assert got[texts.index("held ▁ mark")] == (0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, ""), (1, "a b"), (1, "a b")]])
def test_tables_without_texts_and_with_repeated_ids(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_links(stored(align(df, BYTES, PIECES, digest=True), "aligned")).collect()
    assert len(found) == len(rows)
    assert sorted(r["n_a"] for r in found) == [0, 2, 2][:len(rows)]
