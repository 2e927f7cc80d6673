"""Hard negatives against a plain double loop.  All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm.hard_negatives import mine, packed_products

ROWS = "vec_id long, label int, embedding array<float>, v string, asks int"


def brute_force(rows, every, positives=5, negatives=3, scale=256):
    kept = [(i, y, [math.floor(scale * x) for x in v]) for i, y, v, *_ in rows
            if None not in (i, y, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, y, v in kept:
        if i % every == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, z) for j, z, w in kept if len(w) == len(v) and j != i)
            for s, j, _ in [x for x in scored if x[2] == y][:positives]:
                near = [x for x in scored if x[2] != y and 50 * -s <= 100 * -x[0] <= 95 * -s][:negatives]
                out += [(i, j, rank, x[1], -s, -x[0]) for rank, x in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("largest", [3, 300, 10**6, 10**8])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = (rng.integers(-largest, largest + 1, (n, 9)) for n in (7, 23))
    assert (packed_products(a, b) == a @ b.T).all()
    assert packed_products(a[:0], b).shape == (0, 23)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(4)]
    near = [(i, rng.randrange(4), [x + rng.gauss(0, 0.2) for x in centres[i % 4]]) for i in range(700)]
    common = [(i, i % 3, centres[0]) for i in range(700, 900)]
    odd = [(900, None, centres[1]), (901, 1, None), (905, 1, [0.1, None]), (910, 2, [float("nan")] * 8), (915, 2, [float("inf")] * 8),
           (920, 1, []), (921, 1, []), (930, 1, [0.5, 0.25]), (931, 1, [0.5, 0.25]), (932, 0, [0.5, 0.125]), (940, 3, [0.0] * 8),
           (950, 1, [70000.0] * 8), (951, 1, [70000.0] * 8), (952, 2, [60000.0] * 8)]
    return [(*r, "clash", 1) for r in near + common + odd]


def test_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, ROWS)
    exact = [(i, y, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, y, v, *_ in rows]
    expected = brute_force(exact, 10)
    assert len(expected) > 500
    for parts, block in ((1, 32 << 20), (5, 1000)):
        found = mine(df.repartition(parts), F.col("vec_id") % 10 == 0, block_bytes=block)
        assert sorted(map(tuple, found.collect())) == expected


def test_empty_and_repeated_rows(spark, rows):
    df = spark.createDataFrame(rows[:60], ROWS)
    assert mine(df.limit(0), F.lit(True)).count() == 0
    twice = mine(df.unionByName(df), F.col("vec_id") % 10 == 0, positives=2).collect()
    assert {r["anchor_id"] for r in twice} <= {0, 10, 20, 30, 40, 50}
    assert all(r["positive_score"] >= r["negative_score"] for r in twice)
