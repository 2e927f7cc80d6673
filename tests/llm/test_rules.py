"""Quality rules: statistics against plain Python, trees against their promises.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cardflow.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words, lines, again = WORD.findall(text), Counter(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in lines
            lines[line] += 1
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def some_texts():
    rng = random.Random(4)
    parts = ["a", "b", "c", "é", "##", "x|y", "日本", "\n", "\n\n", "\r\n", "\t", " ", " ", "\x1c", "\x85", "A1."]
    mixed = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(90))) for _ in range(300)]
    return [*mixed, None, "", " \n ", "a a a", "a a a a", "b\nb\n b\nb", "one long line " * 20_000, "x" * 2_000_000]


def test_statistics_equal_brute_force(spark):
    texts = some_texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)
    for r in rules.measure(df).collect():
        assert tuple(r)[1:6] == brute_force(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_flat_trees_equal_a_walk_and_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] < 0.6) ^ (rng.random(4000) < 0.1) | (x[:, 1] > 0.9)).astype(float)
    forest = rules.boost(x, y, [-1, 0, 0], trees=20)

    def walk(row):
        total = forest.base
        for at in forest.roots:
            while forest.left[at] != at:
                at = (forest.left if row[forest.feature[at]] <= forest.threshold[at] else forest.right)[at]
            total += forest.value[at]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(forest.score(x[:200]), [walk(r) for r in x[:200]])
    assert ((forest.score(x) > 0.5) == y).mean() > 0.85
    rising = np.repeat(x[:100], 50, axis=0)
    rising[:, 0] = np.tile(np.linspace(0, 1, 50), 100)
    assert (np.diff(forest.score(rising).reshape(100, 50), axis=1) <= 1e-12).all()


@pytest.mark.parametrize("y", [[], [1.0, 1.0], [0.0]])
def test_one_label_or_none_gives_one_score(y):
    scores = rules.boost(np.zeros((len(y), 2)), np.array(y), [0, -1]).score(np.ones((3, 2)))
    assert len(set(scores)) == 1 and (scores[0] > 0.5) == (not y or y[0] == 1)


def test_learns_from_labelled_documents(spark):
    rng = random.Random(2)
    good = [" ".join(f"word{rng.randrange(900)}" for _ in range(rng.randrange(60, 200))) for _ in range(150)]
    bad = [t.replace(" ", " ## ") for t in good]
    docs = spark.createDataFrame([*enumerate(good + bad), (1000, None), (1001, "short text"), (1002, "again and " * 40), (None, good[0])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(0, 1), (0, 0), (None, 0), (3, None)], "doc_id long, quality int")
    measured = rules.measure(docs)
    judged = {r["doc_id"]: r for r in rules.judge(measured, rules.fit(measured, labels)).collect()}
    assert all(judged[i]["kept"] == (i < 150) for i in range(300))
    assert all(judged[i]["base_failed"] and not judged[i]["kept"] for i in (1000, 1001, 1002))
    empty = measured.limit(0)
    assert rules.judge(empty, rules.fit(empty, labels)).count() == 0
