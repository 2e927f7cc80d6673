"""Parts of the corpus operators against plain versions that compute the same thing directly.  All texts are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from cardflow.llm import chat, language, leaks, quality


def fewest_edits(item, text):
    """The whole edit-distance table between an item and the parts of a text that may start and end anywhere."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        above, row = row, [0]
        for i, x in enumerate(item):
            row.append(min(above[i] + (x != c), above[i + 1] + 1, row[i] + 1))
        best = min(best, row[-1])
    return best


def test_leaks_equal_the_whole_distance_table():
    rng = random.Random(1)
    found = 0
    for _ in range(300):
        item = "".join(rng.choices("abcd", k=rng.randrange(13, 60)))
        edited = list(item)
        for _ in range(rng.randrange(6)):
            edited[rng.randrange(len(edited))] = rng.choice(["", "a", "bc"])
        text = "".join([*rng.choices("abcd", k=rng.randrange(40)), *edited, *rng.choices("abcd", k=rng.randrange(40))])
        fewest, budget = fewest_edits(item, text), int(len(item) * 0.08)
        assert leaks.ItemMatcher([(7, item)], 0.08)(text) == ({7: fewest} if fewest <= budget else {})
        found += fewest <= budget
    assert 50 < found < 290


def test_items_in_many_blocks(spark, monkeypatch):
    items = [f"the {i}th question of a made-up test" for i in range(40)]
    docs = spark.createDataFrame([(i, f"so {t} it is") for i, t in enumerate(items)] + [(99, "a clean text")], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = lambda: sorted(map(tuple, leaks.find_leaks(docs, benchmark).collect()))
    whole = rows()
    monkeypatch.setattr(leaks, "_BYTES_AT_ONCE", 400)
    assert rows() == whole and {r[:3] for r in whole} >= {(i, i, 0) for i in range(40)}


def test_code_lengths_equal_a_direct_count():
    samples = {"one": ["the cat sat on the mat", "a hat"], "two": ["der hut und die katze", ""]}

    def bits(texts, text):
        seen = [defaultdict(Counter) for _ in range(4)]
        for t in texts:
            b = b"\n\n\n" + t.encode()
            for i in range(3, len(b)):
                for order in range(4):
                    seen[order][b[i - order:i]][b[i]] += 1
        total, b = 0.0, b"\n\n\n" + text.encode()
        for i in range(3, len(b)):
            for order in (3, 2, 1, 0):
                after = seen[order].get(b[i - order:i])
                if after and b[i] in after:
                    total -= log2(after[b[i]] / (after.total() + len(after)))
                    break
                if after:
                    total -= log2(len(after) / (after.total() + len(after)))
            else:
                total += 8
        return total

    trees = language.build(samples)
    for text in ("the hut", "katze", "zzz the", "a", "é the cat"):
        assert trees.code_lengths(text) == pytest.approx([bits(samples[k], text) for k in trees.languages], rel=1e-5)


def test_margin_equals_a_plain_solver():
    rng = np.random.default_rng(2)
    rows = [np.flatnonzero(rng.random(12) < 0.4) for _ in range(40)]
    scaled, y, costs = rng.normal(size=12), np.where(rng.random(40) < 0.5, 1.0, -1.0), rng.uniform(0.3, 2, 40)
    x = np.zeros((40, 12))
    for i, r in enumerate(rows):
        x[i, r] = scaled[r] / max(1, len(r)) ** 0.5
    signed, alpha = x * y[:, None], np.zeros(40)
    step = 1 / np.linalg.norm(signed @ signed.T, 2)
    for _ in range(20_000):  # projected gradient steps on the dual problem
        alpha = np.clip(alpha - step * (signed @ (signed.T @ alpha) - 1), 0, costs)
    found = quality.dual_coordinate_descent(rows, scaled, y, costs, epochs=3_000)
    assert found == pytest.approx(signed.T @ alpha, abs=1e-3)


def test_conversation_digests_equal_the_turns(spark):
    rng = random.Random(3)
    # Pieces that look like turn marks, escapes and line ends.
    parts = ["<turn>", "</turn>", "\n", "\\", "\\n", "\\<", "<", "é", "🙂", "word ", "assistant\n"]
    text = lambda: "".join(rng.choices(parts, k=rng.randrange(9)))
    turns = [(c, t, rng.choice(["user", "assistant", text()]), text()) for c in range(60) for t in range(rng.randrange(1, 6))]
    found = chat.digests(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    expected = {}
    for c in range(60):
        mine = [(r, t) for conv, _, r, t in turns if conv == c]
        learnt = "".join(t for r, t in mine if r == "assistant")
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in mine), learnt)]
        expected[c] = (len(mine), sha[0], len(learnt), sha[1])
    assert {r[0]: tuple(r)[1:5] for r in found} == expected
