"""Exact inner-product search over shards that follow the vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm import nearest

SCHEMA = "vec_id long, embedding array<double>"


def expected(rows, queries, k=10):
    v = {i: [int(np.floor(x * 1024)) for x in e] for i, e in rows}
    score = lambda a, b: sum(x * y for x, y in zip(v[a], v[b]))
    best = {q: sorted((-score(q, i), i) for i, e in rows if i != q and len(e) == len(v[q]))[:k] for q in queries}
    return {(q, rank + 1, i, -s) for q, found in best.items() for rank, (s, i) in enumerate(found)}


@pytest.fixture(scope="module")
def clustered():
    """Eight far groups of 60 vectors, the last one of equal vectors; and a few of other lengths."""
    rng = np.random.default_rng(4)
    groups = np.repeat([[x, y, z] for x in (-50, 50) for y in (-50, 50) for z in (-50, 50)], 60, axis=0).astype(float)
    groups[:420] += rng.normal(size=(420, 3))
    return [(i, v.tolist()) for i, v in enumerate(groups)] + [(600, [1.0, 2.0]), (601, [3.0, -1.0]), (602, [7.0])] + [(700 + i, []) for i in range(80)]


def test_clusters_and_odd_lengths_equal_brute_force(spark, clustered):
    found = nearest.top_k(spark.createDataFrame(clustered, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0, shard_rows=25)
    assert {tuple(r) for r in found.collect()} == expected(clustered, [i for i, _ in clustered if i % 20 == 0])


def test_far_shards_receive_no_query(spark, clustered):
    rows = spark.createDataFrame(clustered[:480], SCHEMA).selectExpr("vec_id", "transform(embedding, x -> floor(1024 * x) + 0D) v", "size(embedding) dim", "vec_id % 20 = 0 asks")
    in_shards, balls, shards = nearest.divide(rows, 25)
    stored = in_shards.select("vec_id", "shard").collect()
    homes = {r["shard"]: r["vec_id"] // 60 for r in stored}
    assert len(stored) == 480 and len(homes) == shards >= 20
    assert max(np.bincount([r["shard"] for r in stored])) <= 50  # equal vectors are split too
    # Scores within a group are about 7500, those with other groups 2500 at most.
    sent = nearest._sent(in_shards.where("asks").withColumn("least", F.lit(5000 * 1024**2).cast("long")), balls, False).collect()
    assert sent and all(homes[r["shard"]] == r["vec_id"] // 60 for r in sent)
